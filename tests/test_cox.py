"""The distributed Cox fit against worked values, and its edge cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import cox

X_BY_DAY = {"A": [0, 1], "B": [0, 0, 1], "C": [1, 0, 0], "D": [0, 0, 0, 0], "E": [0, 1, 0, 1], "F": [0, 0, 1, 0]}
FAILS = {"A": True, "B": True, "C": True, "D": False, "E": True, "F": False}


@pytest.fixture(scope="module")
def panel(spark):
    rows = []
    for i, xs in X_BY_DAY.items():
        for d, x in enumerate(xs):
            rows.append((i, d, d + 1, x, int(FAILS[i] and d == len(xs) - 1)))
    return spark.createDataFrame(rows, "id string, start int, end int, x int, event int")


SPEC = cox.ModelSpec("m", "event", ["x"], category=None)


@pytest.mark.parametrize(
    "penalizer, beta, se, p, h0",
    [
        (0.0, 1.678066, 1.156315, 0.146719, [0.112463, 0.353794, 0.578719]),
        (0.01, 1.586365, 1.100458, 0.149429, [0.116867, 0.368901, 0.602634]),
    ],
)
def test_worked_fit(panel, penalizer, beta, se, p, h0):
    fit = cox.fit_cox(panel, [SPEC], penalizer=penalizer)
    c = fit.coefficients.first()
    assert (c.coef, c.se, c.p) == pytest.approx((beta, se, p), abs=1e-6)
    assert c.status == "converged"
    base = [r.cum_hazard for r in fit.baseline.orderBy("t").collect()]
    assert base == pytest.approx(h0, abs=1e-6)


def test_fit_ignores_partitioning(panel):
    a = cox.fit_cox(panel.repartition(1), [SPEC]).coefficients.first().coef
    b = cox.fit_cox(panel.repartition(7, "id"), [SPEC]).coefficients.first().coef
    assert a == pytest.approx(b, abs=1e-9)


def test_scores_and_asof_lookup(spark, panel):
    fit = cox.fit_cox(panel, [SPEC], penalizer=0.01)
    rows = spark.createDataFrame(
        [(0, 2), (0, 3), (0, 4), (1, 2), (1, 3), (1, 4), (1, 1), (1, None), (1, 99), (None, 3)], "x int, end int"
    )
    got = [(r.x, r.end, r.m_partial_hazard, r.m_failure_proba) for r in cox.score(fit, rows).collect()]
    table = {(x, e): (ph, pr) for x, e, ph, pr in got}
    assert table[(0, 2)][0] == pytest.approx(0.621320, abs=1e-6)
    assert table[(1, 2)][0] == pytest.approx(3.035741, abs=1e-6)
    assert [table[(0, e)][1] for e in (2, 3, 4)] == [0.07, 0.2, 0.31]
    assert [table[(1, e)][1] for e in (2, 3, 4)] == [0.3, 0.67, 0.84]
    assert table[(1, 1)][1] == 0.0 and table[(1, None)][1] == 0.0 and table[(1, 99)][1] == 0.84
    assert table[(None, 3)] == (None, None)


def test_constant_covariate_and_model_without_events(spark, panel):
    df = panel.withColumn("flat", F.lit(1)).withColumn("never", F.lit(0))
    specs = [cox.ModelSpec("m", "event", ["x", "flat"], category=None), cox.ModelSpec("z", "never", ["x"], category=None)]
    fit = cox.fit_cox(df, specs, penalizer=0.01)
    rows = {(r.model_key, r.term): r for r in fit.coefficients.collect()}
    assert rows[("m", "flat")].coef == 0.0 and rows[("m", "flat")].se is None
    assert rows[("m", "x")].coef == pytest.approx(1.586365, abs=1e-6)
    assert rows[("z", "x")].coef == 0.0 and "no events" in rows[("z", "x")].status
    assert fit.baseline.filter("model_key = 'z'").count() == 0


def test_dummies_and_unseen_level(spark):
    rows = []
    for k in range(60):
        lvl = ["a", "b", "c"][k % 3]
        rows.append((lvl, k % 5, k % 7, k % 7 + 1, int(k % 4 == 0)))
    df = spark.createDataFrame(rows, "model string, age int, start int, end int, event int")
    spec = cox.ModelSpec("m", "event", ["age"])
    fit = cox.fit_cox(df, [spec])
    assert [r.term for r in fit.coefficients.collect()] == ["age", "model[T.b]", "model[T.c]"]
    test = spark.createDataFrame([("a", 1, 3), ("zz", 1, 3), (None, 1, 3)], "model string, age int, end int")
    ph = [r.m_partial_hazard for r in cox.score(fit, test).collect()]
    assert ph[0] is not None and ph[1] is None and ph[2] is None


def test_long_intervals_match_their_one_day_expansion(spark):
    # each subject keeps one covariate value for its whole life: one row over
    # (0, T] is the same counting process as T one-day rows.  Unpenalised,
    # since the penalty and the standardisation are per training row.
    lives = [(1, 2, 1), (1, 3, 1), (1, 1, 1), (1, 4, 0), (0, 5, 1), (0, 6, 0), (0, 4, 1), (0, 7, 1), (1, 3, 0), (0, 2, 0)]
    long_rows = [(x, 0, t, e) for x, t, e in lives]
    day_rows = [(x, d, d + 1, int(e and d == t - 1)) for x, t, e in lives for d in range(t)]
    schema = "x int, start int, end int, event int"
    spec = cox.ModelSpec("m", "event", ["x"], category=None)
    a = cox.fit_cox(spark.createDataFrame(long_rows, schema), [spec], penalizer=0.0)
    b = cox.fit_cox(spark.createDataFrame(day_rows, schema), [spec], penalizer=0.0)
    ca, cb = a.coefficients.first(), b.coefficients.first()
    assert ca.status == cb.status == "converged" and ca.coef > 0.5
    assert (ca.coef, ca.se) == pytest.approx((cb.coef, cb.se), abs=1e-9)
    # the baseline is centred on the row-weighted training mean: compare the
    # cumulative hazard of a subject with x = 0
    ha = [(r.t, r.cum_hazard * math.exp(-ca.train_mean * ca.coef)) for r in a.baseline.orderBy("t").collect()]
    hb = [(r.t, r.cum_hazard * math.exp(-cb.train_mean * cb.coef)) for r in b.baseline.orderBy("t").collect()]
    assert [t for t, _ in ha] == [t for t, _ in hb]
    assert [h for _, h in ha] == pytest.approx([h for _, h in hb], abs=1e-9)


@pytest.mark.parametrize("unit", [True, False])
def test_ties_of_any_number_equal_their_terms_one_by_one(spark, unit):
    rng = np.random.default_rng(2)
    # by time: how many rows of each (z_0, z_1) are at risk, and how many of them fail
    groups = [(t, float(a), b / 3, int(n), int(rng.integers(0, n + 1))) for t, top in enumerate((3, 60, 900, 40_000), 1)
              for a in (-1, 2) for b in (0, 1) for n in rng.integers(1, top, 1)]
    groups += [(5, 0.5, 0.1, 700, 700), (6, 0.5, 0.1, 10**6, 1)]
    rows = spark.createDataFrame([("m", t - 1, t, n, d, a, b) for t, a, b, n, d in groups], "model_key string, start int, end int, rows long, events long, z_0 double, z_1 double")
    gamma = np.array([0.3, -0.7])
    ll, g, info = cox.newton_pass(rows, {("m", 0): gamma}, 2, unit)["m", 0]
    want_ll, want_g, want_info = 0.0, np.zeros(2), np.zeros((2, 2))
    for t in range(1, 7):
        z, n, d = (np.array([x[i] for x in groups if x[0] == t]) for i in (slice(1, 3), 3, 4))
        w = np.exp(z @ gamma)
        sums = lambda c: ((c * w).sum(), (c * w) @ z, (z * (c * w)[:, None]).T @ z)
        (s0, s1, s2), (d0, d1, d2), ties = sums(n), sums(d), int(d.sum())
        want_ll, want_g = want_ll + d @ (z @ gamma), want_g + d @ z
        for share in np.arange(ties) / max(ties, 1):
            a0, a1, a2 = s0 - share * d0, s1 - share * d1, s2 - share * d2
            want_ll, want_g, want_info = want_ll - math.log(a0), want_g - a1 / a0, want_info + a2 / a0 - np.outer(a1 / a0, a1 / a0)
    assert ll == pytest.approx(want_ll, rel=1e-12)
    assert g == pytest.approx(want_g, rel=1e-9, abs=1e-8) and info == pytest.approx(want_info, rel=1e-9)
