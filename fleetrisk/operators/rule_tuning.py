"""How well other settings of the anomaly rule would announce failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENT_SENSOR, zscore
from fleetrisk.operators.features import sensor_anomalies

WINDOWS = (7, 14, 21, 28)
THRESHOLDS = (2.0, 2.3, 2.5, 3.0)


def compare_anomaly_rules(
    timeline: DataFrame, fail_days: DataFrame, windows: Sequence[int] = WINDOWS, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Precision and recall of each component's anomaly flag per window length and threshold.

    A flagged day is a hit when the component fails one or two days later; a
    failure is warned of by a flagged day one or two days before it.  All
    settings are evaluated in one pass: the z-scores of every window length stand
    side by side, and a day was flagged within a span exactly when the largest
    score in the span reaches the threshold.
    """
    scored = timeline.select("machineID", "date", *COMPONENT_SENSOR.values())
    for days in windows:
        scored = sensor_anomalies(scored, window_days=days)
    comps = list(COMPONENT_SENSOR)
    sizes = {(c, w): F.abs(zscore(COMPONENT_SENSOR[c], w)).alias(f"{c}_{w}") for c in comps for w in windows}
    none = F.lit(None).cast("double")
    # failures can fall on days without telemetry, so they are rows of their own
    rows = scored.select("machineID", "date", F.lit(None).cast("string").alias("failed"), *sizes.values()).unionByName(
        fail_days.select("machineID", "date", F.col("comp").alias("failed"), *[none.alias(f"{c}_{w}") for c, w in sizes])
    )
    by_day = Window.partitionBy("machineID").orderBy(F.unix_date("date"))
    before, after = by_day.rangeBetween(-2, -1), by_day.rangeBetween(1, 2)
    spans = rows.select(
        "failed",
        *[f"{c}_{w}" for c, w in sizes],
        *[F.max(f"{c}_{w}").over(before).alias(f"{c}_{w}_before") for c, w in sizes],
        *[F.coalesce(F.max(F.col("failed") == c).over(after), F.lit(False)).alias(f"{c}_next") for c in comps],
    )
    cases = F.array(*[
        F.struct(
            F.lit(c).alias("comp"), F.lit(w).alias("window_days"), F.col(f"{c}_{w}").alias("z"), F.col(f"{c}_{w}_before").alias("before"),
            F.col(f"{c}_next").alias("fails_next"), F.coalesce(F.col("failed") == c, F.lit(False)).alias("fails"),
        )
        for c, w in sizes
    ])
    # a row without values keeps settings listed that no day or failure belongs to
    blank = timeline.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in spans.dtypes])
    counts = spans.unionByName(blank).select(F.inline(cases)).groupBy("comp", "window_days").agg(
        F.count_if("fails").alias("failures"),
        F.array(*[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.count_if(F.col("z") >= t).alias("flagged"),
                F.count_if((F.col("z") >= t) & F.col("fails_next")).alias("hits"),
                F.count_if(F.col("fails") & (F.col("before") >= t)).alias("warned"),
            )
            for t in thresholds
        ]).alias("rules"),
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return counts.select("comp", "window_days", "failures", F.inline("rules")).select(
        "comp", "window_days", "threshold", "flagged", "hits", "failures", "warned",
        share("hits", "flagged").alias("precision"), share("warned", "failures").alias("recall"),
    )
