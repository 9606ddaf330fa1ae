"""Views of scored rows by machine and day, and the tables of fitted models, on hand-built rows."""

import datetime as dt

import pytest

from fleetrisk.operators import cox
from fleetrisk.operators import prioritize as pr

D1, D2, D3 = (dt.date(2015, 7, n) for n in (1, 2, 3))
COMPS = ("comp1", "comp2", "comp3", "comp4")
SENSORS = ("voltage", "rotation", "pressure", "vibration")


@pytest.fixture(scope="module")
def scored(spark):
    """Machine 1 has all four parts on two days (a new comp2 on the second), machine 2 only three."""
    rows = []
    for machine, day, comps in ((1, D1, COMPS), (1, D2, COMPS), (2, D1, COMPS[:3])):
        for i, comp in enumerate(comps):
            number = 2 if (comp, day) == ("comp2", D2) else 1
            # every model scores every row: only the one of the row's own component belongs to the part
            probas = [0.1 * (i + 1) + (0.01 if day == D2 else 0) if c == comp else 0.99 for c in COMPS]
            clock = 1 if number == 2 else 10 * (i + 1) + day.day
            rows.append((f"{machine}-{comp}-{number}", machine, day, comp, str(number), clock - 1, clock, False, "model1", 7, *[float(day.day * 100 + s) for s in range(4)], *probas))
    cols = "component_instance_id string, machineID long, date date, comp string, component_instance string, start int, end int, component_failure boolean, model string, age long, "
    cols += ", ".join(f"mean_daily_{s} double" for s in SENSORS) + ", " + ", ".join(f"{c}_failure_proba double" for c in COMPS)
    return spark.createDataFrame(rows, cols)


@pytest.fixture(scope="module")
def risk(scored):
    return pr.risk_table(pr.with_install_date(scored))


def test_probabilities_come_from_the_rows_of_their_component(scored):
    got = {(r.machineID, r.date): [round(r[f"{c}_failure_proba"], 2) for c in COMPS] for r in pr.component_probabilities_wide(scored).collect()}
    assert got == {(1, D1): [0.1, 0.2, 0.3, 0.4], (1, D2): [0.11, 0.21, 0.31, 0.41]}  # machine 2 lacks comp4


def test_risk_table_has_one_row_per_complete_machine_day(risk):
    rows = {(r.machineID, r.date): r for r in risk.collect()}
    assert set(rows) == {(1, D1), (1, D2)}
    second = rows[1, D2]
    assert [second[f"end_{c}"] for c in COMPS] == [12, 1, 32, 42] and [second[f"component_instance_{c}"] for c in COMPS] == ["1", "2", "1", "1"]
    assert [second[f"component_install_date_{c}"] for c in COMPS] == [D1, D2, D1, D1]
    assert (second.model, second.age, second.mean_daily_pressure) == ("model1", 7, 202.0) and round(second.comp3_failure_proba, 2) == 0.31


def test_machine_level_rows_are_distinct_and_ordered_by_date(scored):
    rows = pr.machine_day_distinct(scored).collect()
    assert [(r.date, r.machineID) for r in rows] == [(D1, 1), (D1, 2), (D2, 1)]
    assert not {"comp", "end", "component_instance_id", "comp1_failure_proba"} & set(rows[0].asDict())


def test_status_is_that_of_the_latest_day_up_to_the_date(risk):
    at = lambda day: {r.comp: r for r in pr.latest_component_status(risk, day).collect()}
    assert at(dt.date(2015, 6, 30)) == {}
    assert (at(D1)["comp2"].days_running, at(D1)["comp2"].install_text) == (21, "Jul 01, 2015")
    late = at(D3)
    assert set(late) == set(COMPS) and {r.row_date for r in late.values()} == {D2}
    assert (late["comp2"].days_running, late["comp2"].component_instance, late["comp2"].install_date) == (1, "2", D2)
    assert round(late["comp4"].failure_proba, 2) == 0.41


def test_history_ends_with_the_chosen_date(risk):
    assert [r.date for r in pr.machine_history(risk, 1, D1).collect()] == [D1]
    assert {r.date for r in pr.machine_history(risk, 1, D2).collect()} == {D1, D2} and pr.machine_history(risk, 2, D2).count() == 0


def test_each_component_is_paired_with_its_own_sensor(risk):
    got = {r.comp: (r.sensor, r.sensor_value, round(r.failure_proba, 2)) for r in pr.component_signal_series(risk).filter("date = '2015-07-01'").collect()}
    assert got == {c: (s, 100.0 + i, round(0.1 * (i + 1), 2)) for i, (c, s) in enumerate(zip(COMPS, SENSORS))}


def test_top_predictors_have_the_smallest_p_values(spark):
    rows = [("a", "x", 1.0, 0.1, 0.2), ("a", "y", 1.0, 0.1, 0.01), ("a", "w", 1.0, 0.1, 0.2), ("a", "z", 0.0, None, None), ("b", "x", 1.0, 0.1, 0.5)]
    top = cox.top_predictors(spark.createDataFrame(rows, "model_key string, term string, coef double, se double, p double"), 2)
    assert sorted((r.model_key, r["rank"], r.term) for r in top.collect()) == [("a", 1, "y"), ("a", 2, "w"), ("b", 1, "x")]


def test_design_describes_the_rows_a_model_is_trained_on(spark):
    rows = [("comp1", 0, 1, 2, 1), ("comp1", 1, 2, 4, 0), ("comp1", 0, 1, 6, 1), ("comp2", 0, 1, 50, 1), ("comp2", 0, 1, 70, 0), ("comp1", 0, 1, None, 0)]
    train = spark.createDataFrame(rows, "comp string, start int, end int, age int, failed int")
    own = [cox.ModelSpec(c, "failed", ["age"], category=None, only=("comp", c)) for c in ("comp1", "comp2")]
    pooled = cox.ModelSpec("all", "failed", ["age"], category=None)
    early = cox.ModelSpec("early", "failed", ["age"], category=None, below=("age", 60))
    got = {r.model_key: (r.train_mean, r.train_std, r.n_rows) for r in cox.fit_cox(train, [*own, pooled, early]).design.collect()}
    assert got["comp1"] == (4.0, 2.0, 3) and got["comp2"] == pytest.approx((60.0, 200**0.5, 2))
    assert (got["all"][0], got["all"][2]) == (26.4, 5) and (got["early"][0], got["early"][2]) == (15.5, 4)


def test_own_risk_set_uses_the_rows_and_failures_of_the_component(spark):
    specs = cox.component_specs("own")
    assert [(s.key, s.event, s.only) for s in specs] == [(c, "component_failure", ("comp", c)) for c in COMPS]
    assert [s.event for s in cox.component_specs()] == [f"{c}_failure" for c in COMPS]
