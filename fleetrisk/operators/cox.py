"""Ridge-penalised Cox models with time-varying covariates, fitted as Spark jobs.

Design
------
* Covariates are standardised on the training rows of each model.  Rows are
  collapsed to ``(model_key, start, end, x...) -> rows, events`` and
  checkpointed: every Newton pass reads that compact table, not the lineage.
* One Newton pass is one aggregation for **all** models at once, and for
  several step lengths along each model's Newton direction, so the line
  search costs no extra pass when the full step overshoots.  Each row
  adds its weighted sums at ``end`` and subtracts them at ``start``; a
  descending running sum over the per-time totals of one model then gives
  the risk-set sums ``S0, S1, S2`` at each event time (a row is at risk on
  ``(start, end]``).  Efron's tie correction sums the ``d`` terms of an event
  time in closed form.  Only ``1 + p + p(p+1)/2`` numbers per model reach the driver,
  where the p x p Newton step is solved.
* The fitted model is a pair of small tables: coefficients (with training
  means and deviations) and the Breslow baseline.  Scoring is column
  arithmetic with the coefficients as literals plus an as-of lookup of the
  baseline at each row's clock.

Objective for penalty ``lam`` over ``N`` training rows (``gamma`` acts on the
standardised covariates ``z``)::

    L(gamma) = sum_t [ sum_failed z.gamma - sum_{l<d} ln A0_l ] - N*lam/2 * |gamma|^2
    A_l      = S - (l/d) * D         (S: risk-set sums, D: sums over the failed rows)
    coef     = gamma / std,  se = sqrt(diag(I^-1)) / std,  p = erfc(|coef/se| / sqrt 2)
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.columns import COMPONENT_FLAG, COMPONENTS, PENALIZER
from fleetrisk.functions import round_digits

COEF_SCHEMA = T.StructType(
    [
        T.StructField("model_key", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("train_mean", T.DoubleType()),
        T.StructField("train_std", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

DESIGN_SCHEMA = T.StructType(
    [
        T.StructField("model_key", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("train_mean", T.DoubleType()),
        T.StructField("train_std", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


# --- design -------------------------------------------------------------------


@dataclass
class ModelSpec:
    """Rows, event and covariates of one model in a family of Cox models.

    ``numeric`` are numeric covariates; ``category`` is expanded to one 0/1
    dummy per level except the first in sorted order, named
    ``category[T.level]``.
    """

    key: str
    event: str
    numeric: list[str]
    category: str | None = "model"
    only: tuple[str, str] | None = None  # (column, value): restrict the model to those rows
    below: tuple[str, int] | None = None  # (column, value): restrict it to rows with less than the value
    levels: list[str] = field(default_factory=list)

    def columns(self) -> list[str]:
        cols = [self.event, *self.numeric]
        if self.category:
            cols.append(self.category)
        return cols + [limit[0] for limit in (self.only, self.below) if limit]

    def terms(self) -> list[str]:
        dummies = [f"{self.category}[T.{lv}]" for lv in self.levels[1:]] if self.category else []
        return [self.numeric[0], *dummies, *self.numeric[1:]] if self.numeric else dummies

    def term_exprs(self) -> list[Column]:
        """Covariate value of each term; dummies are null for a null or unseen level."""
        dummies = []
        if self.category:
            known = F.col(self.category).isin(self.levels)
            for lv in self.levels[1:]:
                dummies.append(
                    F.when(known, F.when(F.col(self.category) == F.lit(lv), 1.0).otherwise(0.0))
                )
        nums = [F.col(c).cast("double") for c in self.numeric]
        return [nums[0], *dummies, *nums[1:]] if nums else dummies


def component_specs(risk_set: str = "pooled", flags: dict[str, str] = COMPONENT_FLAG) -> list[ModelSpec]:
    """One model per component: ``age + C(model) + <component's anomaly flag>``.

    ``pooled`` trains every model on the rows of all components with the
    machine-level ``compN_failure`` as event; ``own`` restricts model compN
    to compN's rows with the part's own ``component_failure`` as event.
    """
    specs = []
    for comp in COMPONENTS:
        if risk_set == "pooled":
            specs.append(ModelSpec(comp, f"{comp}_failure", ["age", flags[comp]]))
        elif risk_set == "own":
            specs.append(
                ModelSpec(comp, "component_failure", ["age", flags[comp]], only=("comp", comp))
            )
        else:
            raise ValueError(f"unknown risk_set {risk_set!r}")
    return specs


def _model_rows(train: DataFrame, spec: ModelSpec) -> DataFrame:
    rows = train if spec.only is None else train.filter(F.col(spec.only[0]) == F.lit(spec.only[1]))
    return rows if spec.below is None else rows.filter(F.col(spec.below[0]) < F.lit(spec.below[1]))


def resolve_levels(train: DataFrame, specs: Sequence[ModelSpec]) -> list[ModelSpec]:
    """Fill each spec's category levels from its training rows (sorted, non-null).

    Levels are the distinct values of a categorical column: a handful of
    strings, collected like the value list of a pivot.
    """
    cache: dict[tuple, list[str]] = {}
    out = []
    for s in specs:
        if s.category is None:
            out.append(s)
            continue
        key = (s.category, s.only, s.below)
        if key not in cache:
            rows = _model_rows(train, s).filter(F.col(s.category).isNotNull()).select(s.category).distinct()
            cache[key] = sorted(r[0] for r in rows.collect())
        out.append(replace(s, numeric=list(s.numeric), levels=cache[key]))
    return out


def _as_int(name: str, alias: str) -> Column:
    """An integer clock column.  A column already so named is passed as is:
    an alias the optimizer drops would leave a checkpoint's partitioning
    naming a column its output does not carry."""
    return F.col(name) if name == alias else F.col(name).cast("int").alias(alias)


def _stacked(train: DataFrame, specs: Sequence[ModelSpec], p: int, start: str, end: str) -> DataFrame:
    """All models' rows in one table: model_key, start, end, event, x_0..x_{p-1}.

    Models over the same rows are stacked with one ``inline`` of an array of
    structs (a single scan); rows with a null covariate are dropped.
    """
    groups: dict[tuple, list[ModelSpec]] = {}
    for s in specs:
        groups.setdefault((s.only, s.below), []).append(s)
    parts = []
    for members in groups.values():
        rows = _model_rows(train, members[0])
        structs = []
        for s in members:
            xs = s.term_exprs() + [F.lit(0.0)] * (p - len(s.terms()))
            structs.append(
                F.struct(
                    F.lit(s.key).alias("model_key"),
                    (F.col(s.event).cast("int") * F.col("__n")).alias("event"),
                    *[x.alias(f"x_{j}") for j, x in enumerate(xs)],
                )
            )
        parts.append(
            rows.select(
                _as_int(start, "start"),
                _as_int(end, "end"),
                "__n",
                F.inline(F.array(*structs)),
            )
        )
    out = parts[0]
    for prt in parts[1:]:
        out = out.unionByName(prt)
    xs = [F.col(f"x_{j}").isNotNull() for j in range(p)]
    cond = F.col("event").isNotNull()
    for c in xs:
        cond = cond & c
    return out.filter(cond)



def design_table(spark: SparkSession, specs: Sequence[ModelSpec], stats: dict) -> DataFrame:
    rows = []
    for s in specs:
        st = stats.get(s.key)
        for j, term in enumerate(s.terms()):
            rows.append(
                (s.key, term, st["mean"][j] if st else None, st["std"][j] if st else None, st["n"] if st else 0)
            )
    return spark.createDataFrame(rows, DESIGN_SCHEMA)


# --- Newton passes ----------------------------------------------------------------


def _case(keys: Sequence[str], values: Sequence[float]) -> Column:
    expr = None
    for k, v in zip(keys, values):
        cond = F.col("model_key") == F.lit(k)
        expr = F.when(cond, F.lit(float(v))) if expr is None else expr.when(cond, F.lit(float(v)))
    return expr.otherwise(F.lit(0.0))


# Step lengths tried in one pass along a Newton direction, longest first.
STEP_FRACTIONS = (1.0, 0.5, 0.25, 0.125)


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(j, k) for j in range(p) for k in range(j, p)]


def time_table(collapsed: DataFrame, keys: Sequence[str], gammas: dict[str, np.ndarray], p: int) -> DataFrame:
    """Per model and event time: d, risk-set sums S and failed-row sums D at ``gammas``.

    Each collapsed row is emitted twice by one generator: at ``end`` with
    sign +1 (and its events) and at ``start`` with sign -1; one aggregation
    per (model, time) and a descending running sum then give the risk sets.
    """
    z = [F.col(f"z_{j}") for j in range(p)]
    eta = F.lit(0.0)
    for j in range(p):
        eta = eta + z[j] * _case(keys, [gammas[k][j] for k in keys])
    pairs = _pairs(p)
    points = collapsed.select(
        "model_key",
        *z,
        "rows",
        eta.alias("eta"),
        F.inline(
            F.array(
                F.struct(F.col("end").alias("time"), F.lit(1.0).alias("sign"), F.col("events").cast("double").alias("ev")),
                F.struct(F.col("start").alias("time"), F.lit(-1.0).alias("sign"), F.lit(0.0).alias("ev")),
            )
        ),
    )
    w = F.exp(F.col("eta"))
    wr = F.col("sign") * F.col("rows") * w
    we = F.col("ev") * w
    risk_names = ["S0"] + [f"S1_{j}" for j in range(p)] + [f"S2_{j}_{k}" for j, k in pairs]
    aggs = [F.sum(wr).alias("S0")]
    aggs += [F.sum(wr * z[j]).alias(f"S1_{j}") for j in range(p)]
    aggs += [F.sum(wr * z[j] * z[k]).alias(f"S2_{j}_{k}") for j, k in pairs]
    aggs += [F.sum(we).alias("D0")]
    aggs += [F.sum(we * z[j]).alias(f"D1_{j}") for j in range(p)]
    aggs += [F.sum(we * z[j] * z[k]).alias(f"D2_{j}_{k}") for j, k in pairs]
    aggs += [F.sum("ev").alias("d"), F.sum(F.col("ev") * F.col("eta")).alias("eta_ev")]
    aggs += [F.sum(F.col("ev") * z[j]).alias(f"zev_{j}") for j in range(p)]
    per_time = points.groupBy("model_key", "time").agg(*aggs)
    later = Window.partitionBy("model_key").orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_time.select(
        *[F.sum(n).over(later).alias(n) if n in risk_names else F.col(n) for n in per_time.columns]
    ).filter(F.col("d") > 0)


def _eta_sql(p: int) -> str:
    """Each row's linear predictor at every candidate point of its model.

    The ``gammas`` table holds one row per model and candidate ``cand``
    (broadcast: its size is models x candidates, a handful of rows).  A row
    meets each candidate of its model, so one pass evaluates several points.
    Coefficients enter as data, not literals, so every pass runs the same
    generated code and Spark compiles it once per fit."""
    eta = " + ".join(f"c.z_{j} * g.g_{j}" for j in range(p)) or "0D"
    return (
        f"SELECT /*+ BROADCAST(g) */ c.*, g.cand, {eta} AS eta "
        "FROM {collapsed} c JOIN {gammas} g ON c.model_key = g.model_key"
    )


#: Efron terms whose argument is below this are added one by one, so about as many at most.
DIRECT_TERMS = 32


def _ties_sql(p: int) -> str:
    """Likelihood, gradient and information per point from ``event_times``, in closed form.

    With ``d`` failures at one time, ``A_l = h (x - l)`` for ``h = D0 / d`` and
    ``x = S0 / h``, and every other sum is linear in ``A_l``.  So three numbers per event
    time suffice: the sums of ``ln(x - l)``, ``1 / (x - l)`` and ``1 / (x - l)^2``.  They are
    differences of the log-gamma function and its derivatives, taken from their series
    in ``1 / z``; the last terms, where the series is not exact, are added one by
    one.  The work at one time does not grow with its number of failures.
    """
    pairs = _pairs(p)
    series = {
        "c": "(-1 / (24 * {z}) + 7 / (2880 * POWER({z}, 3)) - 31 / (40320 * POWER({z}, 5)))",
        "e": "(1 / (24 * {z} * {z}) - 7 / (960 * POWER({z}, 4)) + 31 / (8064 * POWER({z}, 6)))",
        "q": "(-1 / (12 * POWER({z}, 3)) + 7 / (240 * POWER({z}, 5)) - 31 / (1344 * POWER({z}, 7)))",
    }
    part = lambda name, a, b: f"{series[name].format(z=a)} - {series[name].format(z=b)}"
    rest = lambda term: f"IF(n < d, AGGREGATE(SEQUENCE(CAST(n AS INT), CAST(d AS INT) - 1), 0D, (total, l) -> total + {term}), 0D)"
    lin = [f"S1_{j} - D1_{j} * S0 / D0 AS u_{j}, D1_{j} / D0 AS v_{j}" for j in range(p)]
    totals = ["SUM(eta_ev - d * LN(h) - logs) AS ll"]
    totals += [f"SUM(zev_{j} - u_{j} * r1 - d * v_{j}) AS g_{j}" for j in range(p)]
    totals += [
        f"SUM((S2_{j}_{k} - D2_{j}_{k} * S0 / D0) * r1 + d * D2_{j}_{k} / D0"
        f" - u_{j} * u_{k} * r2 - (u_{j} * v_{k} + u_{k} * v_{j}) * r1 - d * v_{j} * v_{k}) AS i_{j}_{k}"
        for j, k in pairs
    ]
    return f"""
scaled AS (SELECT *, D0 / d AS h, S0 * d / D0 AS x FROM event_times),
split AS (SELECT *, GREATEST(0D, LEAST(d, FLOOR(x - {DIRECT_TERMS}))) AS n FROM scaled),
ends AS (SELECT *, x + 0.5D AS a, x - n + 0.5D AS b FROM split),
ties AS (
    SELECT *, {', '.join(lin)},
        IF(n > 0, n * LN(b) + a * LOG1P(n / b) - n + {part('c', 'a', 'b')}, 0D) + {rest('LN(x - l)')} AS logs,
        (IF(n > 0, LOG1P(n / b) + {part('e', 'a', 'b')}, 0D) + {rest('1 / (x - l)')}) / h AS r1,
        (IF(n > 0, n / (a * b) + {part('q', 'b', 'a')}, 0D) + {rest('1 / ((x - l) * (x - l))')}) / (h * h) AS r2
    FROM ends
)
SELECT model_key, cand, {', '.join(totals)} FROM ties GROUP BY model_key, cand
"""


def _pass_sql(p: int) -> str:
    """One Newton pass for every model as a single SQL statement.

    Generated as text so a pass costs one analysis instead of hundreds of
    expression-building calls.
    """
    pairs = _pairs(p)
    z = [f"z_{j}" for j in range(p)]
    risk = ["sign * rows * w AS r0"] + [f"sign * rows * w * z_{j} AS r1_{j}" for j in range(p)]
    risk += [f"sign * rows * w * z_{j} * z_{k} AS r2_{j}_{k}" for j, k in pairs]
    fail = ["ev * w AS e0"] + [f"ev * w * z_{j} AS e1_{j}" for j in range(p)]
    fail += [f"ev * w * z_{j} * z_{k} AS e2_{j}_{k}" for j, k in pairs]
    risk_names = ["0"] + [f"1_{j}" for j in range(p)] + [f"2_{j}_{k}" for j, k in pairs]
    sums = [f"SUM(r{n}) AS S{n}" for n in risk_names] + [f"SUM(e{n}) AS D{n}" for n in risk_names]
    sums += ["SUM(ev) AS d", "SUM(ev * eta) AS eta_ev"] + [f"SUM(ev * z_{j}) AS zev_{j}" for j in range(p)]
    running = [f"SUM(S{n}) OVER later AS S{n}" for n in risk_names] + [f"D{n}" for n in risk_names]
    running += ["d", "eta_ev"] + [f"zev_{j}" for j in range(p)]
    return f"""
WITH weighted AS (
    SELECT model_key, cand, start, end, rows, events, {', '.join(z)}, eta, EXP(eta) AS w
    FROM ({_eta_sql(p)})
),
points AS (
    SELECT weighted.*, pt.time, pt.sign, pt.ev
    FROM weighted
    LATERAL VIEW inline(array(
        named_struct('time', end, 'sign', 1D, 'ev', CAST(events AS DOUBLE)),
        named_struct('time', start, 'sign', -1D, 'ev', 0D))) pt
),
per_time AS (
    SELECT model_key, cand, time, {', '.join(sums)}
    FROM (SELECT model_key, cand, time, ev, eta, {', '.join(z)}, {', '.join(risk + fail)} FROM points)
    GROUP BY model_key, cand, time
),
event_times AS (
    SELECT * FROM (
        SELECT model_key, cand, time, {', '.join(running)}
        FROM per_time
        WINDOW later AS (PARTITION BY model_key, cand ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) WHERE d > 0
),
{_ties_sql(p)}"""


def _unit_pass_sql(p: int) -> str:
    """One Newton pass when every row spans one clock unit, ``end = start + 1``.

    The risk set at ``t`` is then exactly the rows with ``end = t``: the
    per-time sums are a plain aggregation by ``(model_key, end)``, with no
    running sum.  Over a table partitioned by those keys it runs inside each
    partition, and only one row per model and partition is shuffled.
    """
    pairs = _pairs(p)
    names = ["0"] + [f"1_{j}" for j in range(p)] + [f"2_{j}_{k}" for j, k in pairs]
    prods = ["w"] + [f"w * z_{j}" for j in range(p)] + [f"w * z_{j} * z_{k}" for j, k in pairs]
    sums = [f"SUM(rows * {e}) AS S{n}" for n, e in zip(names, prods)]
    sums += [f"SUM(ev * {e}) AS D{n}" for n, e in zip(names, prods)]
    sums += ["SUM(ev) AS d", "SUM(ev * eta) AS eta_ev"] + [f"SUM(ev * z_{j}) AS zev_{j}" for j in range(p)]
    return f"""
WITH weighted AS (
    SELECT model_key, cand, end, rows, CAST(events AS DOUBLE) AS ev, {', '.join(f'z_{j}' for j in range(p))}, eta, EXP(eta) AS w
    FROM ({_eta_sql(p)})
),
event_times AS (
    SELECT * FROM (SELECT model_key, cand, end, {', '.join(sums)} FROM weighted GROUP BY model_key, cand, end) WHERE d > 0
),
{_ties_sql(p)}"""


def newton_pass(collapsed: DataFrame, points: dict[tuple[str, int], np.ndarray], p: int, unit: bool = False) -> dict:
    """Log-likelihood, gradient and information (unpenalised) at each point.

    ``points`` maps ``(model_key, candidate)`` to a coefficient vector.  One
    aggregation job: per-time risk sums, a running sum per model and
    candidate (not needed when every row spans one clock unit), the sums of the
    Efron terms of each event time, and one row per point back to the driver.
    """
    pairs = _pairs(p)
    spark = collapsed.sparkSession
    schema = T.StructType(
        [T.StructField("model_key", T.StringType()), T.StructField("cand", T.IntegerType())]
        + [T.StructField(f"g_{j}", T.DoubleType()) for j in range(p)]
    )
    gam = spark.createDataFrame([(k, c, *[float(v) for v in g]) for (k, c), g in points.items()], schema)
    sql = _unit_pass_sql(p) if unit else _pass_sql(p)
    totals = spark.sql(sql, collapsed=collapsed, gammas=gam)
    out = {}
    for r in totals.collect():
        g = np.array([r[f"g_{j}"] for j in range(p)])
        info = np.zeros((p, p))
        for j, k in pairs:
            info[j, k] = info[k, j] = r[f"i_{j}_{k}"]
        out[(r["model_key"], r["cand"])] = (r["ll"], g, info)
    return out


def _reliable_copy(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Materialise a fit input: a reliable checkpoint when the session names a
    checkpoint directory, otherwise a persisted copy that Spark can rebuild.

    With ``keep_partitioning`` the checkpoint is taken from a static plan, so
    later queries know how its rows are partitioned (an adaptive plan reports
    its partitioning only after it has run).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        if not keep_partitioning:
            return df.checkpoint(eager=True)
        aqe = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return df.checkpoint(eager=True)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", aqe)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


@dataclass
class CoxFit:
    """A fitted family of Cox models: coefficient table, design table, baseline, status."""

    specs: list[ModelSpec]
    coefficients: DataFrame
    design: DataFrame
    baseline: DataFrame
    params: dict  # model_key -> dict(terms, mean, std, coef, gamma, active)


def fit_cox(
    train: DataFrame,
    specs: Sequence[ModelSpec],
    penalizer: float | Mapping[str, float] = PENALIZER,
    start: str = "start",
    end: str = "end",
    max_iter: int = 50,
    tol: float = 1e-9,
) -> CoxFit:
    """Fit every model in ``specs`` on ``train``; see the module docstring.

    ``penalizer`` is one for all models, or one for each model key.
    The training rows are read once: they are collapsed to counts of
    identical (clock, covariates, events) rows and checkpointed, and every
    later step (category levels, moments, Newton passes, baseline) reads
    that compact table.
    """
    spark = train.sparkSession
    used = sorted({c for s in specs for c in s.columns()})
    base = _reliable_copy(
        train.select(F.col(start).cast("int").alias("start"), F.col(end).cast("int").alias("end"), *used)
        .groupBy("start", "end", *used)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    specs = resolve_levels(base, specs)
    keys = [s.key for s in specs]
    p = max(1, max(len(s.terms()) for s in specs))
    stacked = _stacked(base, specs, p, "start", "end")
    raw = (
        stacked.groupBy("model_key", "start", "end", *[f"x_{j}" for j in range(p)])
        .agg(F.sum("__n").alias("rows"), F.sum("event").alias("events"))
    )
    # partitioned by (model, end): a pass over one-unit rows aggregates per
    # event time inside each partition, with no shuffle before the Efron terms
    raw = _reliable_copy(raw.repartition("model_key", "end"), keep_partitioning=True)
    # row-weighted moments per model from the collapsed counts (sample deviation)
    mom = raw.groupBy("model_key").agg(
        F.sum("rows").alias("n"),
        F.sum("events").alias("n_events"),
        F.min(F.col("end") - F.col("start")).alias("min_span"),
        F.max(F.col("end") - F.col("start")).alias("max_span"),
        *[F.sum(F.col("rows") * F.col(f"x_{j}")).alias(f"s1_{j}") for j in range(p)],
        *[F.sum(F.col("rows") * F.col(f"x_{j}") * F.col(f"x_{j}")).alias(f"s2_{j}") for j in range(p)],
    ).collect()
    stats = {}
    for r in mom:
        n = r["n"]
        means, stds = [], []
        for j in range(p):
            m = r[f"s1_{j}"] / n
            var = (r[f"s2_{j}"] - n * m * m) / (n - 1) if n > 1 else None
            means.append(m)
            stds.append(math.sqrt(max(var, 0.0)) if var is not None else None)
        stats[r["model_key"]] = {"n": n, "events": r["n_events"], "mean": means, "std": stds}
    unit = all(r["min_span"] == 1 and r["max_span"] == 1 for r in mom)

    # a constant covariate carries no information: it is left out of the fit
    active = {}
    for s in specs:
        st = stats.get(s.key)
        nt = len(s.terms())
        active[s.key] = np.array(
            [bool(st) and j < nt and st["std"][j] is not None and st["std"][j] > 1e-12 * max(1.0, abs(st["mean"][j]))
             for j in range(p)]
        )
    zcols = []
    for j in range(p):
        mean = _case(keys, [stats[k]["mean"][j] if k in stats else 0.0 for k in keys])
        inv_sd = _case(keys, [1.0 / stats[k]["std"][j] if k in stats and active[k][j] else 0.0 for k in keys])
        zcols.append(((F.col(f"x_{j}") - mean) * inv_sd).alias(f"z_{j}"))
    collapsed = raw.select("model_key", "start", "end", "rows", "events", *zcols)

    gam = {k: np.zeros(p) for k in keys}
    n_rows = {k: (stats[k]["n"] if k in stats else 0) for k in keys}
    lam = {k: n_rows[k] * (penalizer[k] if isinstance(penalizer, Mapping) else penalizer) for k in keys}

    def penalised(k, point, res):
        ll, g, info = res
        act = active[k]
        return (
            ll - 0.5 * lam[k] * float(point @ point),
            (g - lam[k] * point)[act],
            (info + lam[k] * np.eye(p))[np.ix_(act, act)],
        )

    with_events = [k for k in keys if k in stats and stats[k]["events"] and active[k].any()]
    iters = {k: 0 for k in keys}
    status = {}
    for k in keys:
        if k not in stats:
            status[k] = "no training rows"
        elif not stats[k]["events"]:
            status[k] = "no events: coefficients 0"
        elif not active[k].any():
            status[k] = "all covariates constant: coefficients 0"
    pending = list(with_events)
    cur, cur_raw = {}, {}
    if pending:
        res = newton_pass(collapsed, {(k, 0): gam[k] for k in pending}, p, unit)
        for k in pending:
            if (k, 0) in res:
                cur[k] = penalised(k, gam[k], res[(k, 0)])
                cur_raw[k] = res[(k, 0)]
    while pending:
        direction = {}
        for k in list(pending):
            if k not in cur:
                status[k] = "no event times"
                pending.remove(k)
                continue
            ll, g, info = cur[k]
            act = active[k]
            try:
                d = np.linalg.solve(info, g)
            except np.linalg.LinAlgError:
                status[k] = "singular information"
                pending.remove(k)
                continue
            full = np.zeros(p)
            full[act] = d
            if float(np.max(np.abs(full))) < tol:
                # the next step is below tolerance: take it without another pass
                gam[k] = gam[k] + full
                status[k] = "converged"
                pending.remove(k)
                continue
            direction[k] = full
        if not pending:
            break
        # one pass evaluates several step lengths along each Newton direction and
        # keeps the best; when all lower the objective, shorter ones are tried
        scale = {k: 1.0 for k in pending}
        waiting = list(pending)
        for _ in range(8):
            pts = {(k, i): gam[k] + scale[k] * f * direction[k] for k in waiting for i, f in enumerate(STEP_FRACTIONS)}
            res = newton_pass(collapsed, pts, p, unit)
            shorter = []
            for k in waiting:
                floor = cur[k][0] - 1e-12 * max(1.0, abs(cur[k][0]))
                best = None
                for i in range(len(STEP_FRACTIONS)):
                    if (k, i) in res:
                        new = penalised(k, pts[(k, i)], res[(k, i)])
                        if best is None or new[0] > best[0][0]:
                            best = (new, i)
                if best is None:
                    status[k] = "no event times"
                    continue
                smallest = scale[k] * STEP_FRACTIONS[-1]
                if best[0][0] < floor and smallest > 1e-6:
                    scale[k] = smallest / 2.0
                    shorter.append(k)
                    continue
                new, i = best
                moved = float(np.max(np.abs(pts[(k, i)] - gam[k])))
                gam[k] = pts[(k, i)].copy()
                cur[k] = new
                cur_raw[k] = res[(k, i)]
                iters[k] += 1
                if moved < tol:
                    status[k] = "converged"
                elif iters[k] >= max_iter:
                    status[k] = "maximum iterations reached"
            waiting = shorter
            if not waiting:
                break
        pending = [k for k in pending if k not in status]
    # information at the last evaluated point (within tolerance of the optimum)
    final = {k: cur_raw[k] for k in cur_raw}

    params = {}
    coef_rows = []
    for s in specs:
        k = s.key
        st = stats.get(k)
        terms = s.terms()
        act = active[k]
        se_g = np.full(p, np.nan)
        if k in final and status.get(k) in ("converged", "maximum iterations reached"):
            ll, g, info = final[k]
            ip = (info + lam[k] * np.eye(p))[np.ix_(act, act)]
            try:
                cov = np.linalg.inv(ip)
                se_g[act] = np.sqrt(np.clip(np.diag(cov), 0.0, None))
            except np.linalg.LinAlgError:
                pass
        coefs, mean_l, std_l = [], [], []
        for j, term in enumerate(terms):
            mean = st["mean"][j] if st else None
            std = st["std"][j] if st else None
            if act[j]:
                c = float(gam[k][j] / std)
                se = float(se_g[j] / std) if not np.isnan(se_g[j]) else None
                pv = math.erfc(abs(c / se) / math.sqrt(2.0)) if se else None
            else:
                c, se, pv = 0.0, None, None
            coefs.append(c)
            mean_l.append(mean)
            std_l.append(std)
            coef_rows.append((k, term, c, se, pv, mean, std, int(iters[k]), status.get(k, "converged")))
        params[k] = {"terms": terms, "mean": mean_l, "std": std_l, "coef": coefs, "gamma": gam[k], "active": act}

    coefficients = spark.createDataFrame(coef_rows, COEF_SCHEMA)
    design = design_table(spark, specs, stats)
    tt = time_table(collapsed, keys, gam, p)
    run = Window.partitionBy("model_key").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitted_keys = [k for k in keys if status.get(k) in ("converged", "maximum iterations reached")
                   or (k in stats and stats[k]["events"])]
    baseline = (
        tt.filter(F.col("model_key").isin(fitted_keys))
        .select(
            "model_key",
            F.col("time").cast("int").alias("t"),
            F.col("d").cast("bigint").alias("n_events"),
            F.sum(F.col("d") / F.col("S0")).over(run).alias("cum_hazard"),
        )
    )
    baseline = _reliable_copy(baseline)
    return CoxFit(list(specs), coefficients, design, baseline, params)


def log_likelihoods(
    rows: DataFrame, specs: Sequence[ModelSpec], coefs: dict[tuple[str, int], Sequence[float]], start: str = "start", end: str = "end"
) -> dict[tuple[str, int], float]:
    """The partial log-likelihood, without penalty, of each model's rows under given coefficients.

    ``coefs`` maps ``(model key, number of the candidate)`` to one coefficient
    per term; all candidates share one pass.  Models without events get 0."""
    used = sorted({c for s in specs for c in s.columns()})
    p = max(len(s.terms()) for s in specs)
    counted = rows.groupBy(start, end, *used).agg(F.count("*").alias("__n"))
    stacked = _stacked(counted, specs, p, start, end)
    collapsed = stacked.groupBy("model_key", "start", "end", *[F.col(f"x_{j}").alias(f"z_{j}") for j in range(p)]).agg(
        F.sum("__n").alias("rows"), F.sum("event").alias("events")
    )
    points = {at: np.array([*c, *[0.0] * (p - len(c))]) for at, c in coefs.items()}
    found = newton_pass(collapsed, points, p)
    return {at: found[at][0] if at in found else 0.0 for at in coefs}


def pick_models(fit: CoxFit, names: dict[str, str]) -> CoxFit:
    """Some models of a family under new keys; ``names`` maps old keys to new ones."""
    renamed = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("model_key")]
    own = lambda df: df.filter(F.col("model_key").isin(list(names))).withColumn("model_key", renamed)
    specs = [replace(s, key=names[s.key]) for s in fit.specs if s.key in names]
    params = {new: fit.params[old] for old, new in names.items()}
    return CoxFit(specs, own(fit.coefficients), own(fit.design), own(fit.baseline), params)


# --- scoring ----------------------------------------------------------------------


def linear_predictor(spec: ModelSpec, params: dict) -> Column:
    """``sum_j (x_j - train_mean_j) * coef_j`` with the fitted values as literals.

    Null when any covariate is null or the category level was not seen in
    training.
    """
    expr = F.lit(0.0)
    for x, mean, coef in zip(spec.term_exprs(), params["mean"], params["coef"]):
        m = 0.0 if mean is None else mean
        expr = expr + (x - F.lit(m)) * F.lit(float(coef))
    return expr


def partial_hazard_columns(fit: CoxFit, suffix: str = "_partial_hazard") -> list[Column]:
    return [F.exp(linear_predictor(s, fit.params[s.key])).alias(f"{s.key}{suffix}") for s in fit.specs]


def baseline_asof(baseline: DataFrame, times: DataFrame, keys: Sequence[str], time_col: str = "end") -> DataFrame:
    """Cumulative baseline hazard at the latest event time ``<= t`` per model.

    ``times`` holds the distinct query times (clock values, so bounded by the
    longest part life in days).  Query points and baseline steps of one model
    are ordered together and each point carries the last step before it
    forward: an as-of join without a range join.  0 before the first event
    time and for a null time.
    """
    pts = times.select(F.col(time_col).cast("int").alias("t")).filter(F.col("t").isNotNull()).distinct().select(
        "t", F.explode(F.array(*[F.lit(k) for k in keys])).alias("model_key")
    )
    steps = baseline.select("model_key", "t", F.col("cum_hazard").alias("h"), F.lit(0).alias("kind"))
    allp = steps.unionByName(pts.select("model_key", "t", F.lit(None).cast("double").alias("h"), F.lit(1).alias("kind")))
    w = Window.partitionBy("model_key").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        allp.select("model_key", "t", "kind", F.last("h", ignorenulls=True).over(w).alias("h0"))
        .filter(F.col("kind") == 1)
        .select("model_key", F.col("t").alias(time_col), F.coalesce(F.col("h0"), F.lit(0.0)).alias("h0"))
    )


def failure_probability(h0: Column, partial_hazard: Column, digits: int = 2) -> Column:
    """``1 - exp(-H0(t) * partial hazard)`` to ``digits`` decimals, halves to even
    after scaling in floating point.  A ranking score: hazard accumulated since
    installation, not a conditional short-horizon probability."""
    return round_digits(F.lit(1.0) - F.exp(-h0 * partial_hazard), digits)


def score(fit: CoxFit, rows: DataFrame, time_col: str = "end") -> DataFrame:
    """Every model applied to every row: ``<key>_partial_hazard`` and ``<key>_failure_proba``.

    The baseline is resolved once per distinct clock value, pivoted to one
    column per model, and broadcast back on the clock: the table has one row per
    day of the longest part life, so the scored rows are never shuffled by clock.
    """
    keys = [s.key for s in fit.specs]
    asof = baseline_asof(fit.baseline, rows, keys, time_col)
    wide = asof.groupBy(time_col).agg(
        *[F.max(F.when(F.col("model_key") == F.lit(k), F.col("h0"))).alias(f"__h0_{k}") for k in keys]
    )
    scored = rows.join(F.broadcast(wide), time_col, "left").select("*", *partial_hazard_columns(fit))
    return scored.select(
        *[c for c in scored.columns if not c.startswith("__h0_")],
        *[
            failure_probability(F.coalesce(F.col(f"__h0_{k}"), F.lit(0.0)), F.col(f"{k}_partial_hazard")).alias(
                f"{k}_failure_proba"
            )
            for k in keys
        ],
    )


def top_predictors(coefficients: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` terms per model with the smallest p-values (ties by term)."""
    w = Window.partitionBy("model_key").orderBy(F.col("p").asc(), F.col("term").asc())
    return (
        coefficients.filter(F.col("p").isNotNull())
        .select("model_key", F.row_number().over(w).alias("rank"), "term", "coef", "se", "p")
        .filter(F.col("rank") <= top_n)
    )
