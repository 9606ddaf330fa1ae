"""Calibrated probabilities: outcomes, the fitted curve and its use, on small built rows."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetrisk.operators import calibration as cal

DAY = dt.date(2015, 7, 1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 9).flatmap(lambda n: st.tuples(st.just(n), st.integers(0, n))), min_size=1, max_size=12))
def test_blocks_equal_the_closest_rising_curve(counts):
    n, k = (np.array(c) for c in zip(*counts))
    mean = lambda i, j: k[i : j + 1].sum() / n[i : j + 1].sum()
    # the closest non-decreasing curve is, at each point, the highest of the lowest means around it
    best = [max(min(mean(i, j) for j in range(at, len(n))) for i in range(at + 1)) for at in range(len(n))]
    got = cal.merged_blocks(n, k)
    assert np.allclose(got, best) and (np.diff(got) >= 0).all()
    assert np.isclose((got * n).sum(), k.sum())


def test_a_row_failed_if_its_own_component_fails_one_or_two_days_later(spark):
    days = [DAY + dt.timedelta(i) for i in range(-1, 5)]
    rows = spark.createDataFrame([(1, c, d, 0.5) for c in ("comp1", "comp2") for d in days], "machineID long, comp string, date date, score double")
    fails = spark.createDataFrame([(1, "comp1", days[4]), (1, "comp1", days[3]), (2, "comp2", days[3])], "machineID long, comp string, date date")
    got = {(r.comp, r.date): r.failed for r in cal.with_outcome(rows, fails).collect()}
    assert len(got) == 12 and {k for k, failed in got.items() if failed} == {("comp1", days[i]) for i in (1, 2, 3)}


def test_each_component_has_its_own_curve_and_unseen_scores_take_the_one_below(spark):
    seen = [("comp1", 0.1, 0), ("comp1", 0.2, 1), ("comp1", 0.3, 0), ("comp1", 0.3, 0), ("comp1", 0.9, 1), ("comp2", 0.1, 1), ("comp2", 0.9, 0)]
    table = cal.calibration_table(spark.createDataFrame(seen, "comp string, score double, failed int"))
    rows = {(r.comp, r.score): (r.n_rows, r.n_failures, r.calibrated_proba) for r in table.collect()}
    assert rows == {
        ("comp1", 0.1): (1, 0, 0.0), ("comp1", 0.2): (1, 1, 1 / 3), ("comp1", 0.3): (2, 0, 1 / 3), ("comp1", 0.9): (1, 1, 1.0),
        ("comp2", 0.1): (1, 1, 0.5), ("comp2", 0.9): (1, 0, 0.5),
    }
    asked = spark.createDataFrame([("comp1", s) for s in (0.0, 0.25, 0.5, 0.95)] + [("comp3", 0.5)], "comp string, score double")
    got = {(r.comp, r.score): r.calibrated_proba for r in cal.calibrated(asked, table).collect()}
    assert got == {("comp1", 0.0): 0.0, ("comp1", 0.25): 1 / 3, ("comp1", 0.5): 1 / 3, ("comp1", 0.95): 1.0, ("comp3", 0.5): None}


def test_own_scores_take_the_model_of_the_parts_component(spark):
    cols = "component_instance_id string, machineID long, comp string, date date, " + ", ".join(f"comp{i}_failure_proba double" for i in range(1, 5))
    rows = [("a", 1, "comp2", DAY, 0.1, 0.2, 0.3, 0.4), ("b", 1, "comp4", DAY, 0.1, 0.2, 0.3, None), ("c", 1, "other", DAY, 0.1, 0.2, 0.3, 0.4)]
    assert [(r.component_instance_id, r.score) for r in cal.own_scores(spark.createDataFrame(rows, cols)).collect()] == [("a", 0.2)]
