"""Fitted Cox models as written tables, so that later runs can score without fitting.

A model is its coefficients with the training means, its baseline hazard, and
the levels of its categorical covariate: the first level has no coefficient
of its own, but rows of a level that training never saw have no score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators.cox import CoxFit, ModelSpec, component_specs
from fleetrisk.plans.storage import read_table


def category_levels(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """``(model_key, level)``: the levels each model knows."""
    return spark.createDataFrame([(s.key, level) for s in fit.specs for level in s.levels], "model_key string, level string")


def stored_models(spark: SparkSession, root: str, specs: Sequence[ModelSpec] | None = None) -> CoxFit:
    """The models that a scoring stage wrote under ``root``.

    The driver reads one row per term and one per level."""
    tables = {n: read_table(spark, f"{root}/{n}") for n in ("cox_fit", "cox_design", "cox_baseline_hazard", "cox_levels")}
    levels: dict[str, list[str]] = {}
    for key, level in sorted(tables["cox_levels"].select("model_key", "level").collect()):
        levels.setdefault(key, []).append(level)
    terms = {(r.model_key, r.term): r for r in tables["cox_fit"].collect()}
    known = [replace(s, levels=levels.get(s.key, [])) for s in specs or component_specs()]
    params = {
        s.key: {"terms": s.terms(), "mean": [terms[s.key, t].train_mean for t in s.terms()], "coef": [terms[s.key, t].coef for t in s.terms()]}
        for s in known
    }
    return CoxFit(known, tables["cox_fit"], tables["cox_design"], tables["cox_baseline_hazard"], params)
