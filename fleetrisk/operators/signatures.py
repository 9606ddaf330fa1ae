"""Which signals announce a component's failures, and how many days ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.columns import DAILY_MEAN_COLUMNS, ERROR_CODES, SENSOR_NAMES, Z_THRESHOLD, zscore


def failure_signatures(windows: DataFrame, anomalies: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Share of pre-failure days with each signal set, against its usual share.

    ``windows`` holds the days before every failure, ``anomalies`` all
    machine-days.  A sensor signals when ``|z| >= threshold``, an error code
    when its flag is 1.  ``lift`` is null for a signal that is never set.
    The counts of all signals are taken in one aggregation and turned into
    rows afterwards.
    """
    signals = {SENSOR_NAMES[s]: F.abs(zscore(s)) >= threshold for s in DAILY_MEAN_COLUMNS}
    signals |= {code: F.col(code) == 1 for code in ERROR_CODES}
    zscores = {SENSOR_NAMES[s]: F.avg(zscore(s)) for s in DAILY_MEAN_COLUMNS}
    usual = anomalies.agg(F.struct(*[F.avg(F.when(on, 1).otherwise(0)).alias(name) for name, on in signals.items()])).scalar()
    counted = windows.groupBy("comp", "days_before").agg(
        F.count("*").alias("n_days"),
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("signal"),
                    F.count_if(on).alias("n_set"),
                    zscores.get(name, F.lit(None).cast("double")).alias("mean_zscore"),
                )
                for name, on in signals.items()
            ]
        ).alias("signals"),
    )
    shares = F.create_map(*[c for name in signals for c in (F.lit(name), usual[name])])
    return (
        counted.select("comp", "days_before", "n_days", F.inline("signals"))
        .withColumn("share", F.col("n_set") / F.col("n_days"))
        .withColumn("usual_share", F.element_at(shares, F.col("signal")))
        .select(
            "comp", "days_before", "signal", "n_days", "n_set", "share", "usual_share",
            F.when(F.col("usual_share") > 0, F.col("share") / F.col("usual_share")).alias("lift"),
            "mean_zscore",
        )
    )
