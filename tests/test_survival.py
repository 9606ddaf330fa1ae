"""Kaplan-Meier, Nelson-Aalen and Weibull against worked values and a planted fit."""

import numpy as np
import pytest

from fleetrisk.operators import survival as sv

DURATIONS = [2, 3, 3, 5, 6, 8]
OBSERVED = [1, 1, 1, 0, 1, 0]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(
        [("g", float(d), o) for d, o in zip(DURATIONS, OBSERVED)], "grp string, duration double, observed int"
    )


def test_kaplan_meier(six):
    got = {r.t: (r.at_risk, r.events, r.survival) for r in sv.kaplan_meier(six, "duration", "observed", ["grp"]).collect()}
    assert got[2.0][:2] == (6, 1) and got[3.0][:2] == (5, 2) and got[6.0][:2] == (2, 1)
    assert [round(got[t][2], 6) for t in (2.0, 3.0, 5.0, 6.0, 8.0)] == [0.833333, 0.5, 0.5, 0.25, 0.25]


def test_nelson_aalen_both_forms(six):
    tie = {r.t: r.cum_hazard for r in sv.nelson_aalen(six, "duration", "observed", ["grp"]).collect()}
    simple = {r.t: r.cum_hazard for r in sv.nelson_aalen(six, "duration", "observed", ["grp"], tie_corrected=False).collect()}
    assert [round(tie[t], 6) for t in (2.0, 3.0, 6.0)] == [0.166667, 0.616667, 1.116667]
    assert [round(simple[t], 6) for t in (2.0, 3.0, 6.0)] == [0.166667, 0.566667, 1.066667]


def test_weibull_worked_values_and_curves(six):
    fit = sv.weibull_fit(six, "duration", "observed", ["grp"])
    r = fit.first()
    assert (r.n, r.n_events, r.status) == (6, 4, "converged")
    assert r.rho_ == pytest.approx(1.762388, abs=1e-6)
    assert r.lambda_ == pytest.approx(6.100875, abs=1e-6)
    assert r.log_likelihood == pytest.approx(-10.912357, abs=1e-6)
    curve = {c.t: c for c in sv.weibull_curves(fit, ["grp"]).collect()}
    assert curve[5].survival == pytest.approx(0.494508, abs=1e-6)
    assert curve[5].hazard == pytest.approx(0.248212, abs=1e-6)
    for c in curve.values():
        assert 0.0 <= c.survival_lower <= c.survival <= c.survival_upper <= 1.0
        assert 0.0 < c.hazard_lower <= c.hazard <= c.hazard_upper


def test_weibull_without_finite_optimum_gets_nulls(spark):
    df = spark.createDataFrame(
        [("none", 3.0, 0), ("none", 5.0, 0), ("edge", 2.0, 0), ("edge", 9.0, 1), ("edge", 9.0, 1)],
        "grp string, duration double, observed int",
    )
    rows = {r.grp: r for r in sv.weibull_fit(df, "duration", "observed", ["grp"]).collect()}
    for g in ("none", "edge"):
        assert rows[g].lambda_ is None and rows[g].rho_ is None and "no finite optimum" in rows[g].status


def test_weibull_recovers_planted_parameters(spark):
    rng = np.random.default_rng(7)
    t = 35.0 * rng.weibull(2.0, 20000)
    observed = (t <= 45.0).astype(int)
    t = np.ceil(np.minimum(t, 45.0) * 10) / 10  # made-up durations, censored at 45
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(t, observed)], "duration double, observed int")
    r = sv.weibull_fit(df, "duration", "observed").first()
    assert r.rho_ == pytest.approx(2.0, rel=0.03)
    assert r.lambda_ == pytest.approx(35.0, rel=0.02)


def test_weibull_score_vanishes_at_solution():
    t = np.array([2.0, 3.0, 5.0, 6.0, 8.0])
    n = np.array([1, 2, 1, 1, 1])
    d = np.array([1, 2, 0, 1, 0])
    res = sv.weibull_mle(t, n, d)
    lam, rho = res["lambda_"], res["rho_"]
    u = t / lam
    g_lam = -d.sum() * rho / lam + rho / lam * (n * u**rho).sum()
    g_rho = d.sum() / rho + (d * np.log(u)).sum() - (n * u**rho * np.log(u)).sum()
    assert abs(g_lam) < 1e-8 and abs(g_rho) < 1e-8


def test_weibull_fit_says_when_it_stops_early():
    t, n, d = [3, 8, 20, 31], [4, 6, 5, 2], [2, 5, 3, 1]
    assert sv.weibull_mle(t, n, d)["status"] == "converged"
    assert sv.weibull_mle(t, n, d, max_iter=1)["status"] == "maximum iterations reached"
