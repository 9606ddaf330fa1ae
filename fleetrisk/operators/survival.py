"""Univariate survival estimators: Kaplan-Meier, Nelson-Aalen and grouped Weibull.

Durations are collapsed to value counts ``(group, t, rows, events)`` first.
Every estimator then works on that table, whose size per group is bounded
by the number of distinct durations, not by the number of intervals.

* Kaplan-Meier and Nelson-Aalen are running window aggregates over the
  value counts of each group.
* The Weibull maximum-likelihood fit is one ``applyInPandas`` call over the
  value counts of each group: a one-dimensional safeguarded Newton solve on
  at most a few thousand (t, n, d) triples, so every group fits at once in
  a single pass with no driver loop.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.session import ship_package


def value_counts(df: DataFrame, duration: str, observed: str, groups: Sequence[str]) -> DataFrame:
    """Rows and events per group and distinct duration."""
    return df.groupBy(*groups, F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(observed).cast("int") == 1, 1).otherwise(0)).cast("bigint").alias("events"),
    )


def risk_table(df: DataFrame, duration: str, observed: str, groups: Sequence[str]) -> DataFrame:
    """At-risk, event and censored counts per group and distinct duration.

    Rows censored at ``t`` are still at risk at ``t``: at_risk is the count
    of rows with duration >= t, a descending running sum per group.
    """
    vc = value_counts(df, duration, observed, groups)
    later = Window.partitionBy(*groups).orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return vc.select(
        *groups,
        "t",
        F.sum("rows").over(later).cast("bigint").alias("at_risk"),
        F.col("events").cast("bigint").alias("events"),
        (F.col("rows") - F.col("events")).cast("bigint").alias("censored"),
    )


def _running(groups: Sequence[str]):
    return Window.partitionBy(*groups).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def kaplan_meier(df: DataFrame, duration: str, observed: str, groups: Sequence[str] = ()) -> DataFrame:
    """Product-limit survival ``prod_{u <= t} (1 - d_u / n_u)`` per group."""
    rt = risk_table(df, duration, observed, groups)
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    return rt.select(
        *groups, "t", "at_risk", "events", "censored", F.product(factor).over(_running(groups)).alias("survival")
    )


def nelson_aalen(
    df: DataFrame, duration: str, observed: str, groups: Sequence[str] = (), tie_corrected: bool = True
) -> DataFrame:
    """Cumulative hazard per group.

    Tie-corrected: each time adds ``sum_{i < d} 1 / (n - i)``, evaluated with
    the ``aggregate`` higher-order function inside the JVM.  Otherwise the
    textbook ``d / n``.
    """
    rt = risk_table(df, duration, observed, groups)
    if tie_corrected:
        inc = F.aggregate(
            F.sequence(F.lit(0), F.col("events").cast("int") - 1),
            F.lit(0.0),
            lambda acc, i: acc + F.lit(1.0) / (F.col("at_risk") - i),
        )
        inc = F.when(F.col("events") > 0, inc).otherwise(F.lit(0.0))
    else:
        inc = F.col("events") / F.col("at_risk")
    return rt.select(*groups, "t", "at_risk", "events", F.sum(inc).over(_running(groups)).alias("cum_hazard"))


# --- Weibull -----------------------------------------------------------------

WEIBULL_FIELDS = [
    ("n", T.LongType()),
    ("n_events", T.LongType()),
    ("lambda_", T.DoubleType()),
    ("rho_", T.DoubleType()),
    ("var_lambda", T.DoubleType()),
    ("var_rho", T.DoubleType()),
    ("cov_lambda_rho", T.DoubleType()),
    ("log_likelihood", T.DoubleType()),
    ("max_t", T.DoubleType()),
    ("iterations", T.IntegerType()),
    ("status", T.StringType()),
]


def weibull_mle(t: np.ndarray, n: np.ndarray, d: np.ndarray, tol: float = 1e-12, max_iter: int = 200) -> dict:
    """Right-censored Weibull MLE from value counts (t, rows at t, events at t).

    Profiles out the scale: with u = t / max(t) the shape solves
    ``1/rho + sum_d ln u / D - sum n u^rho ln u / sum n u^rho = 0`` (strictly
    decreasing in rho), by Newton steps kept inside a shrinking bracket.
    """
    t = np.asarray(t, dtype=float)
    n = np.asarray(n, dtype=float)
    d = np.asarray(d, dtype=float)
    out = {"n": int(n.sum()), "n_events": int(d.sum()), "max_t": float(t.max()) if len(t) else None}
    big_d = d.sum()
    empty = {"lambda_": None, "rho_": None, "var_lambda": None, "var_rho": None,
             "cov_lambda_rho": None, "log_likelihood": None, "iterations": 0}
    if big_d <= 0:
        return {**out, **empty, "status": "no events: no finite optimum"}
    if np.any(t <= 0):
        return {**out, **empty, "status": "non-positive duration"}
    tmax = t.max()
    lu = np.log(t / tmax)
    if np.all(lu[d > 0] >= 0) and np.all(lu[(n - d) > 0] >= 0):
        return {**out, **empty, "status": "all durations equal: no finite optimum"}
    if np.all(lu[d > 0] >= 0):
        return {**out, **empty, "status": "events only at the longest duration: no finite optimum"}
    mean_ev_lu = float((d * lu).sum() / big_d)

    def score(r):
        e = n * np.exp(r * lu)
        s0, s1, s2 = e.sum(), (e * lu).sum(), (e * lu * lu).sum()
        f = 1.0 / r + mean_ev_lu - s1 / s0
        fp = -1.0 / r**2 - (s2 * s0 - s1 * s1) / s0**2
        return f, fp

    lo, hi = 1e-8, 1.0
    while score(hi)[0] > 0 and hi < 1e8:
        lo, hi = hi, hi * 2.0
    r = 0.5 * (lo + hi)
    it, status = 0, "maximum iterations reached"
    for it in range(1, max_iter + 1):
        f, fp = score(r)
        if f > 0:
            lo = r
        else:
            hi = r
        step = f / fp
        nr = r - step
        if not (lo < nr < hi):
            nr = 0.5 * (lo + hi)
        if abs(nr - r) <= tol * max(1.0, r):
            r, status = nr, "converged"
            break
        r = nr
    e = n * np.exp(r * lu)
    s0 = e.sum()
    lam = tmax * (s0 / big_d) ** (1.0 / r)
    # log-likelihood and observed information in (lambda, rho)
    u = t / lam
    lnu = np.log(u)
    ur = n * u**r
    ll = float((d * (math.log(r) - math.log(lam) + (r - 1.0) * lnu)).sum() - ur.sum())
    s_ur, s_urln, s_urln2 = ur.sum(), (ur * lnu).sum(), (ur * lnu * lnu).sum()
    h_ll = big_d * r / lam**2 - r * (r + 1.0) * s_ur / lam**2
    h_lr = -big_d / lam + s_ur / lam + r * s_urln / lam
    h_rr = -big_d / r**2 - s_urln2
    info = -np.array([[h_ll, h_lr], [h_lr, h_rr]])
    try:
        cov = np.linalg.inv(info)
        var_l, var_r, cov_lr = float(cov[0, 0]), float(cov[1, 1]), float(cov[0, 1])
    except np.linalg.LinAlgError:
        var_l = var_r = cov_lr = None
    return {**out, "lambda_": float(lam), "rho_": float(r), "var_lambda": var_l, "var_rho": var_r,
            "cov_lambda_rho": cov_lr, "log_likelihood": ll, "iterations": it, "status": status}


def weibull_fit(df: DataFrame, duration: str, observed: str, groups: Sequence[str] = ()) -> DataFrame:
    """Weibull fit per group: n, n_events, lambda_, rho_, their covariance,
    log-likelihood, iterations and status.  A group without a finite optimum
    (no events, or all events at its longest duration) gets null parameters
    and a status saying why."""
    ship_package(df.sparkSession)
    vc = value_counts(df, duration, observed, groups)
    key_fields = [vc.schema[g] for g in groups]
    schema = T.StructType(key_fields + [T.StructField(n, t) for n, t in WEIBULL_FIELDS])
    names = list(groups)

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        res = weibull_mle(pdf["t"].to_numpy(), pdf["rows"].to_numpy(), pdf["events"].to_numpy())
        row = {g: k for g, k in zip(names, key)}
        row.update(res)
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    if not names:
        vc = vc.withColumn("__all", F.lit(0))
        out = vc.groupBy("__all").applyInPandas(lambda k, p: fit((), p), schema)
        return out
    return vc.groupBy(*names).applyInPandas(fit, schema)


def weibull_curves(fits: DataFrame, groups: Sequence[str] = (), z: float = 1.959963984540054) -> DataFrame:
    """Survival and hazard on a daily grid ``1..max duration`` with 95% bands.

    Bands come from the delta method on ``log H(t)`` and ``log h(t)``, so they
    always contain the estimate, the hazard band stays positive and the
    survival band stays inside [0, 1].
    """
    ok = fits.filter(F.col("lambda_").isNotNull() & F.col("rho_").isNotNull())
    grid = ok.select(
        *groups, "lambda_", "rho_", "var_lambda", "var_rho", "cov_lambda_rho",
        F.explode(F.sequence(F.lit(1), F.floor("max_t").cast("int"))).alias("t"),
    )
    lam, rho = F.col("lambda_"), F.col("rho_")
    lt = F.log(F.col("t").cast("double")) - F.log(lam)
    cum = F.exp(rho * lt)
    haz = rho / lam * F.exp((rho - F.lit(1.0)) * lt)
    vl, vr, c = F.col("var_lambda"), F.col("var_rho"), F.col("cov_lambda_rho")
    # gradients of log H = rho (ln t - ln lam) and log h = ln rho - ln lam + (rho - 1)(ln t - ln lam)
    g_l = -rho / lam
    se_log_cum = F.sqrt(g_l * g_l * vl + F.lit(2.0) * g_l * lt * c + lt * lt * vr)
    g_r = F.lit(1.0) / rho + lt
    se_log_haz = F.sqrt(g_l * g_l * vl + F.lit(2.0) * g_l * g_r * c + g_r * g_r * vr)
    return grid.select(
        *groups,
        F.col("t").cast("int").alias("t"),
        F.exp(-cum).alias("survival"),
        haz.alias("hazard"),
        F.exp(-cum * F.exp(F.lit(z) * se_log_cum)).alias("survival_lower"),
        F.exp(-cum * F.exp(F.lit(-z) * se_log_cum)).alias("survival_upper"),
        (haz * F.exp(F.lit(-z) * se_log_haz)).alias("hazard_lower"),
        (haz * F.exp(F.lit(z) * se_log_haz)).alias("hazard_upper"),
    )
