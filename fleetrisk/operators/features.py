"""Rolling sensor features over the daily timeline.

All windows are partitioned by machine and ordered by day number, so a
window partition holds one machine's daily rows (bounded by the days of
history, whatever the raw reading rate).  Frames are *calendar* ranges:
missing days shrink the window instead of stretching it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import (
    ANOMALY_FLAG_COLUMNS,
    DAILY_MEAN_COLUMNS,
    ERROR_CODES,
    TIMELINE_FLAGS,
    WINDOW_DAYS,
    Z_THRESHOLD,
    anomaly_flag,
    rolling_avg,
    rolling_std,
    zscore,
)
from fleetrisk.functions import safe_zscore, threshold_flag


def _by_day(key: str = "machineID"):
    return Window.partitionBy(key).orderBy(F.unix_date("date"))


def rolling_sensor_stats(
    timeline: DataFrame,
    sensors: Sequence[str] = DAILY_MEAN_COLUMNS,
    window_days: int = WINDOW_DAYS,
    keep_input: bool = True,
) -> DataFrame:
    """Trailing mean and sample deviation over ``[d - window + 1, d]`` per machine.

    A deviation over a single row is null; it takes the value of the
    machine's nearest later day that has one.  That backfill runs as a
    running ``last(ignorenulls)`` over a descending order: linear per
    partition, where an unbounded-following frame would be quadratic.
    """
    trailing = _by_day().rangeBetween(-(window_days - 1), 0)
    stats = timeline.select(
        "*",
        *[
            e
            for s in sensors
            for e in (
                F.avg(s).over(trailing).alias(rolling_avg(s, window_days)),
                F.stddev_samp(s).over(trailing).alias(f"__std_{s}"),
            )
        ],
    )
    later_first = (
        Window.partitionBy("machineID")
        .orderBy(F.unix_date("date").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = stats.select(
        *[c for c in stats.columns if not c.startswith("__std_")],
        *[
            F.last(f"__std_{s}", ignorenulls=True).over(later_first).alias(rolling_std(s, window_days))
            for s in sensors
        ],
    )
    if keep_input:
        return filled
    cols = ["machineID", "date"]
    for s in sensors:
        cols += [rolling_avg(s, window_days), rolling_std(s, window_days)]
    return filled.select(*cols)


def sensor_anomalies(
    timeline: DataFrame,
    sensors: Sequence[str] = DAILY_MEAN_COLUMNS,
    window_days: int = WINDOW_DAYS,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Timeline plus rolling mean, deviation, z-score and 0/1 anomaly flag per sensor.

    ``z`` is null when the deviation is null or zero (a flat signal is not an
    anomaly); the flag is 1 when ``|z| >= threshold``, else 0.
    """
    stats = rolling_sensor_stats(timeline, sensors, window_days)
    extra = []
    for s in sensors:
        z = safe_zscore(s, rolling_avg(s, window_days), rolling_std(s, window_days))
        extra += [z.alias(zscore(s, window_days))]
    with_z = stats.select("*", *extra)
    return with_z.select(
        "*",
        *[threshold_flag(zscore(s, window_days), threshold).alias(anomaly_flag(s, window_days)) for s in sensors],
    )


def anomaly_machine_days(anomalies: DataFrame) -> DataFrame:
    """Machine-days with at least one anomalous daily sensor mean."""
    any_flag = F.greatest(*[F.col(c) for c in ANOMALY_FLAG_COLUMNS]) == F.lit(1)
    return anomalies.filter(any_flag).select(
        "machineID",
        "date",
        *ANOMALY_FLAG_COLUMNS,
        *[zscore(s) for s in DAILY_MEAN_COLUMNS],
    )


def trailing_error_counts(
    timeline: DataFrame, lookback_days: int = 7, codes: Sequence[str] = ERROR_CODES
) -> DataFrame:
    """Days with each error code over the ``lookback_days + 1`` dates ending each day."""
    w = _by_day().rangeBetween(-lookback_days, 0)
    return timeline.select(
        "machineID",
        "date",
        *[F.sum(c).over(w).cast("bigint").alias(f"{c}_days") for c in codes],
    )


def _flag_kind(flag: str) -> str:
    if flag.endswith("_failure"):
        return "failure"
    if flag.startswith("error"):
        return "error"
    return "maintenance"


def event_markers(timeline: DataFrame, sensors: Sequence[str] = DAILY_MEAN_COLUMNS) -> DataFrame:
    """Every machine-day and flag set to 1, with the machine's sensor ranges.

    The ranges are whole-partition window aggregates over the same machine
    partitioning, and the 13 flags are unpivoted with ``stack``.
    """
    whole = Window.partitionBy("machineID")
    ranged = timeline.select(
        "machineID",
        "date",
        *TIMELINE_FLAGS,
        *[
            e
            for s in sensors
            for e in (F.min(s).over(whole).alias(f"min_{s}"), F.max(s).over(whole).alias(f"max_{s}"))
        ],
    )
    stack = "stack({n}, {args}) as (flag, kind, value)".format(
        n=len(TIMELINE_FLAGS),
        args=", ".join(f"'{f}', '{_flag_kind(f)}', `{f}`" for f in TIMELINE_FLAGS),
    )
    range_cols = [c for s in sensors for c in (f"min_{s}", f"max_{s}")]
    return (
        ranged.selectExpr("machineID", "date", stack, *range_cols)
        .filter(F.col("value") == 1)
        .select("machineID", "date", "flag", "kind", *range_cols)
    )


def machine_window(df: DataFrame, machine_id: int, start_date, days: int = 31) -> DataFrame:
    """One machine's rows with ``start_date <= date <= start_date + days - 1``.

    The machine filter is on the window partition key, so Catalyst pushes it
    through the feature windows down to the telemetry scan.
    """
    start = F.to_date(F.lit(str(start_date)))
    return df.filter(
        (F.col("machineID") == F.lit(machine_id))
        & (F.col("date") >= start)
        & (F.col("date") <= F.date_add(start, days - 1))
    )


def pre_failure_windows(fail_days: DataFrame, anomalies: DataFrame, days_before: int = 30) -> DataFrame:
    """For every failure day, the machine's feature rows over the preceding ``days_before`` days.

    Each failure expands to its ``days_before + 1`` dates, turning the range
    condition into an equi-join on (machineID, date).
    """
    dates = fail_days.select(
        "machineID",
        "comp",
        F.col("date").alias("failure_date"),
        F.explode(F.sequence(F.date_sub("date", days_before), F.col("date"))).alias("date"),
    )
    feats = anomalies.select(
        "machineID",
        "date",
        *DAILY_MEAN_COLUMNS,
        *[zscore(s) for s in DAILY_MEAN_COLUMNS],
        *ERROR_CODES,
    )
    return dates.join(feats, ["machineID", "date"], "inner").select(
        "machineID",
        "comp",
        "failure_date",
        "date",
        F.datediff("failure_date", "date").cast("int").alias("days_before"),
        *DAILY_MEAN_COLUMNS,
        *[zscore(s) for s in DAILY_MEAN_COLUMNS],
        *ERROR_CODES,
    )
