"""From ranking scores to failure probabilities.

A score orders parts by risk but is no probability.  Calibration counts, for
every distinct score of past rows, how many were followed by a failure, and
fits the non-decreasing curve closest to those outcomes (isotonic regression).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENTS
from fleetrisk.session import ship_package


def own_scores(scored: DataFrame) -> DataFrame:
    """``(machineID, comp, date, score)``: each part's probability under its own component's model."""
    own = F.coalesce(*[F.when(F.col("comp") == F.lit(c), F.col(f"{c}_failure_proba")) for c in COMPONENTS])
    return scored.select("component_instance_id", "machineID", "comp", "date", own.alias("score")).filter("score is not null")


def with_outcome(rows: DataFrame, fail_days: DataFrame, days: int = 2, keys: Sequence[str] = ("machineID", "comp")) -> DataFrame:
    """Adds ``failed``: 1 if what ``keys`` name fails within the ``days`` days after the row's date, else 0."""
    warned = fail_days.select(*keys, F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda n: F.date_sub("date", n))).alias("date"))
    return rows.join(warned.distinct().withColumn("failed", F.lit(1)), [*keys, "date"], "left").fillna(0, ["failed"])


def merged_blocks(n: np.ndarray, events: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to ``events / n``, weighted by ``n``.

    Neighbours whose rates fall are merged into one block of their common rate
    until no rate falls; whole-number products keep the comparison exact."""
    blocks: list[list[int]] = []
    for rows, failed in zip(n.tolist(), events.tolist()):
        blocks.append([rows, failed, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([failed / rows for rows, failed, _ in blocks], [size for *_, size in blocks])


def calibration_table(rows: DataFrame, groups: Sequence[str] = ("comp",)) -> DataFrame:
    """Counts per group and distinct score of ``rows(score, failed)``, with ``calibrated_proba``.

    One task takes the distinct scores of one group: at most 101 when scores
    have two decimals, however many rows there are."""
    ship_package(rows.sparkSession)
    counts = rows.groupBy(*groups, "score").agg(F.count("*").alias("n_rows"), F.sum("failed").cast("long").alias("n_failures"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("score", ignore_index=True)
        return part.assign(calibrated_proba=merged_blocks(part["n_rows"].to_numpy(), part["n_failures"].to_numpy()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema) + ", calibrated_proba double"
    return counts.groupBy(*groups).applyInPandas(fit, schema)


def calibrated(rows: DataFrame, table: DataFrame, groups: Sequence[str] = ("comp",)) -> DataFrame:
    """Adds ``calibrated_proba`` to ``rows(score)``.

    A score takes the value of the nearest calibrated score at or below it, or
    of the lowest one, so the probability never falls as the score rises.  It
    is null for a group that has no calibration rows."""
    scores = rows.select(*groups, "score").distinct()
    both = scores.select("*", F.lit(None).cast("double").alias("p")).unionByName(table.select(*groups, "score", F.col("calibrated_proba").alias("p")))
    merged = both.groupBy(*groups, "score").agg(F.max("p").alias("p"))
    upward = Window.partitionBy(*groups).orderBy("score")
    steps = merged.select(*groups, "score", F.coalesce(F.last("p", True).over(upward), F.min("p").over(Window.partitionBy(*groups))).alias("calibrated_proba"))
    return rows.join(steps, [*groups, "score"], "left")
