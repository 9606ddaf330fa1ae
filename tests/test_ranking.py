"""Work-list ranking rules on a hand-built risk table."""

import datetime as dt

import pytest

from fleetrisk.operators import prioritize as pr

D1, D2 = dt.date(2015, 7, 1), dt.date(2015, 7, 2)


@pytest.fixture(scope="module")
def risk(spark):
    rows = [
        (5, D1, 0.10, 0.50, None, 0.20),
        (3, D1, 0.50, 0.00, 0.00, 0.00),
        (9, D1, 0.20, 0.20, 0.20, 0.20),
        (4, D1, None, None, None, None),
        (1, D1, 0.05, 0.05, 0.05, 0.05),
        (3, D2, 0.90, 0.10, 0.10, 0.10),
    ]
    cols = "machineID bigint, date date, comp1_failure_proba double, comp2_failure_proba double, comp3_failure_proba double, comp4_failure_proba double"
    return spark.createDataFrame(rows, cols)


def test_max_ranking_breaks_ties_by_machine(risk):
    got = [(r["rank"], r.machineID, r.max_failure_proba) for r in pr.top_machines(risk, D1, 3, "max").collect()]
    assert got == [(1, 3, 0.5), (2, 5, 0.5), (3, 9, 0.2)]


def test_mean_ranking_skips_nulls_and_puts_unscored_last(risk):
    got = [(r.machineID, r.mean_failure_proba) for r in pr.top_machines(risk, D1, 5, "mean").collect()]
    assert got[0] == (5, pytest.approx(0.266667, abs=1e-6))
    assert got[-1] == (4, None)


def test_rank_laws_for_every_date(risk):
    rows = pr.ranking_all_dates(risk, 2).orderBy("date", "rank").collect()
    by_date = {}
    for r in rows:
        by_date.setdefault(r.date, []).append(r)
    assert set(by_date) == {D1, D2}
    for rs in by_date.values():
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        vals = [r.max_failure_proba for r in rs]
        assert all(a >= b for a, b in zip(vals, vals[1:]))


def test_top_n_bounds(risk):
    with pytest.raises(ValueError):
        pr.top_machines(risk, D1, 0)
