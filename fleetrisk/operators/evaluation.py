"""Held-out evaluation of fitted risk scores.

Concordance (Harrell's C in counting-process form): at each clock value
``t``, every row that fails at ``t`` is paired with every row at risk at
``t`` that does not fail then; a pair is concordant when the failing row has
the higher score, and a tie counts one half.  ``C = (concordant + tied / 2)
/ comparable``.  0.5 is a random ranking, 1.0 a perfect one.

The pairs are never formed.  Rows are counted per ``(model, t, score)``;
within one model and clock value a running sum over the ordered scores gives,
for each score, the non-failing rows with a lower score.  A window partition
holds the distinct scores at one clock value, so it is bounded by the
covariate patterns, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.operators.cox import ModelSpec

CONCORDANCE_COLUMNS = ("model_key", "n_events", "comparable_pairs", "concordant_pairs", "tied_pairs", "concordance")


def _scored_points(scored: DataFrame, specs: Sequence[ModelSpec], time_col: str, suffix: str) -> DataFrame:
    """model_key, t, score, event for every model, one scan per row subset."""
    groups: dict = {}
    for s in specs:
        groups.setdefault(s.only, []).append(s)
    parts = []
    for only, members in groups.items():
        rows = scored if only is None else scored.filter(F.col(only[0]) == F.lit(only[1]))
        structs = [
            F.struct(
                F.lit(s.key).alias("model_key"),
                F.col(f"{s.key}{suffix}").cast("double").alias("score"),
                F.col(s.event).cast("int").alias("event"),
            )
            for s in members
        ]
        parts.append(rows.select(F.col(time_col).cast("int").alias("t"), F.inline(F.array(*structs))))
    out = parts[0]
    for prt in parts[1:]:
        out = out.unionByName(prt)
    return out.filter(F.col("t").isNotNull() & F.col("score").isNotNull() & F.col("event").isNotNull())


def concordance(
    scored: DataFrame, specs: Sequence[ModelSpec], time_col: str = "end", suffix: str = "_partial_hazard"
) -> DataFrame:
    """Concordance of each model's score ``<key><suffix>`` on ``scored`` rows.

    Each model uses its own rows and event (``spec.only``, ``spec.event``), as
    in training.  Models without comparable pairs get a null concordance.
    """
    counts = (
        _scored_points(scored, specs, time_col, suffix)
        .groupBy("model_key", "t", "score")
        .agg(
            F.sum("event").cast("bigint").alias("n_ev"),
            F.sum(F.lit(1) - F.col("event")).cast("bigint").alias("n_non"),
        )
    )
    at_t = Window.partitionBy("model_key", "t")
    lower = at_t.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    per_score = counts.select(
        "model_key",
        "n_ev",
        "n_non",
        F.coalesce(F.sum("n_non").over(lower), F.lit(0)).alias("lower_non"),
        F.sum("n_non").over(at_t).alias("all_non"),
    ).filter(F.col("n_ev") > 0)
    totals = per_score.groupBy("model_key").agg(
        F.sum("n_ev").alias("n_events"),
        F.sum(F.col("n_ev") * F.col("all_non")).alias("comparable_pairs"),
        F.sum(F.col("n_ev") * F.col("lower_non")).alias("concordant_pairs"),
        F.sum(F.col("n_ev") * F.col("n_non")).alias("tied_pairs"),
    )
    keys = scored.sparkSession.createDataFrame([(s.key,) for s in specs], "model_key string")
    return keys.join(totals, "model_key", "left").select(
        "model_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_events", "comparable_pairs", "concordant_pairs", "tied_pairs")],
        F.try_divide(F.col("concordant_pairs") + F.col("tied_pairs") / F.lit(2.0), F.col("comparable_pairs")).alias("concordance"),
    )
