"""How strongly to penalise each component's Cox model, judged on machines left out of the fit."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.columns import SPLIT_DATE
from fleetrisk.operators import cox
from fleetrisk.plans import jobs
from fleetrisk.plans.flow import FleetFlow
from fleetrisk.plans.models import category_levels
from fleetrisk.plans.storage import read_table, write_table

PENALIZERS = (0.0001, 0.001, 0.01, 0.1)
FOLDS = 5


def _with_terms(rows: DataFrame, specs: Sequence[cox.ModelSpec]) -> tuple[DataFrame, list[cox.ModelSpec]]:
    """``rows`` with every category level as a number of its own, and the models over these numbers.

    All folds so have the same terms, also those that lack some level."""
    specs, columns = cox.resolve_levels(rows, specs), {}
    numeric = []
    for s in specs:
        names = [t if t in s.numeric else f"{s.category}_{s.levels.index(t[len(s.category) + 3:-1])}" for t in s.terms()]
        columns |= {n: e for n, t, e in zip(names, s.terms(), s.term_exprs()) if t not in s.numeric}
        numeric.append(replace(s, numeric=names, category=None, levels=[]))
    return rows.withColumns(columns), numeric


def _events(spec: cox.ModelSpec) -> Column:
    """How many rows with all covariates have the model's event."""
    known = F.lit(True)
    for name in spec.columns():
        known &= F.col(name).isNotNull()
    return F.count_if(known & (F.col(spec.event) == 1))


def cross_validate(
    rows: DataFrame, specs: Sequence[cox.ModelSpec], penalizers: Sequence[float] = PENALIZERS, folds: int = FOLDS
) -> tuple[list[tuple[str, float, float]], DataFrame]:
    """``(model key, penalizer, log-likelihood)`` of machines under coefficients fitted without them.

    A machine's fold is its id's remainder.  All folds and components are fitted
    together, once per penalizer; the likelihoods of all penalizers take one
    pass.  Also returns the coefficients of every fold with the state of their fit.
    """
    rows, specs = _with_terms(rows, specs)
    fold = F.pmod("machineID", F.lit(folds)).cast("int")
    used = {c for s in specs for c in s.columns()}
    dealt = rows.select("start", "end", *sorted(used), fold.alias("fold"), *[(fold == f).cast("int").alias(f"fold_{f}") for f in range(folds)])
    others = [replace(s, key=f"{f}/{s.key}", below=(f"fold_{f}", 1)) for f in range(folds) for s in specs]
    coefs, fits = {}, None
    for i, penalizer in enumerate(penalizers):
        fit = cox.fit_cox(dealt, others, penalizer)
        coefs |= {(key, i): found["coef"] for key, found in fit.params.items()}
        mine = fit.coefficients.withColumn("penalizer", F.lit(penalizer))
        fits = mine if fits is None else fits.unionByName(mine)
    own = [replace(s, key=f"{f}/{s.key}", only=("fold", f)) for f in range(folds) for s in specs]
    found = cox.log_likelihoods(dealt, own, coefs)
    sums = [(s.key, p, sum(found[f"{f}/{s.key}", i] for f in range(folds))) for s in specs for i, p in enumerate(penalizers)]
    return sums, fits


def cox_penalty_selection(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, penalizers: Sequence[float] = PENALIZERS, split_date: str = SPLIT_DATE
) -> DataFrame:
    """One row per component and penalizer, the best one of each component marked as chosen.

    Every component's model is fitted again to all rows with its chosen
    penalizer and written to ``penalty_selection`` in the form that scoring
    reads.  ``fold_fits`` there has the coefficients of every fold; fits that did
    not converge are logged, too."""
    root = jobs.model_stage(spark, source_dir, out_dir)
    out, specs = f"{root}/penalty_selection", cox.component_specs()
    flow = FleetFlow(spark, source_dir, split_date=split_date, stages={"model_table": read_table(spark, f"{root}/model_table")})
    used = sorted({c for s in specs for c in s.columns()})
    write_table(flow.lagged.select("machineID", "start", "end", *used), f"{out}/rows")
    rows = read_table(spark, f"{out}/rows")

    sums, fits = cross_validate(rows, specs, penalizers)
    write_table(fits, f"{out}/fold_fits")
    best = {s.key: max((ll, -p) for key, p, ll in sums if key == s.key) for s in specs}
    final = cox.fit_cox(rows, specs, {key: -p for key, (_, p) in best.items()})
    tables = {"cox_fit": final.coefficients, "cox_design": final.design, "cox_baseline_hazard": final.baseline, "cox_levels": category_levels(spark, final)}
    for name, table in tables.items():
        write_table(table, f"{out}/{name}")
    stopped = read_table(spark, f"{out}/fold_fits").select("model_key", "penalizer", "status").unionByName(
        final.coefficients.select("model_key", F.lit(None).cast("double").alias("penalizer"), "status")
    )
    for r in stopped.filter("status in ('maximum iterations reached', 'singular information')").distinct().collect():
        logging.getLogger(__name__).warning("model %s with penalizer %s: %s", r.model_key, r.penalizer, r.status)

    events = rows.agg(*[_events(s).alias(s.key) for s in specs]).first()
    result = [(key, p, events[key], ll, (ll, -p) == best[key]) for key, p, ll in sums]
    return spark.createDataFrame(result, "model_key string, penalizer double, n_events bigint, log_likelihood double, chosen boolean")
