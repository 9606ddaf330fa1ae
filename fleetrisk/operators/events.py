"""Event-log operators: shares, gaps, intervals and the daily machine timeline.

Inputs are cleaned logs (see :mod:`fleetrisk.sources.logs`).  Windows are
always partitioned by machine and component, so a partition holds one
component's replacement history, never the fleet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import (
    COMPONENTS,
    DAILY_MEAN,
    DAILY_MEAN_COLUMNS,
    ERROR_CODES,
    FAILURE_FLAGS,
    SENSOR_COLUMNS,
    TIMELINE_FLAGS,
)
from fleetrisk.functions import whole_days_between


def failure_share(failures: DataFrame, category: str) -> DataFrame:
    """Count and percent of all failure rows per category value.

    The total is a scalar subquery, so the grouped result is never funnelled
    through a single-partition window.
    """
    total = failures.select(F.count(F.lit(1))).scalar()
    return (
        failures.groupBy(category)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            category,
            F.col("count").cast("bigint").alias("count"),
            (F.lit(100.0) * F.col("count") / total).alias("percent"),
        )
    )


def failure_days(failures: DataFrame) -> DataFrame:
    """One row per machine, failed component and calendar date."""
    return (
        failures.filter(F.col("failure").isNotNull())
        .select(
            "machineID",
            F.col("failure").alias("comp"),
            F.to_date("datetime").alias("date"),
        )
        .distinct()
        .select("machineID", "comp", "date", F.lit(True).alias("component_failure"))
    )


def failures_for_component(fail_days: DataFrame, machine_id: int, comp: str) -> DataFrame:
    """Failure days of one machine and one component (exact match)."""
    return fail_days.filter(
        (F.col("machineID") == F.lit(machine_id)) & (F.col("comp") == F.lit(comp))
    )


def maintenance_failure_flag(maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """Each distinct replacement with ``fail_flag`` 1 when a failure has the same
    timestamp, machine and component, and null otherwise."""
    flagged = (
        failures.select("datetime", "machineID", F.col("failure").alias("comp"))
        .distinct()
        .withColumn("fail_flag", F.lit(1))
    )
    return maintenance.select("datetime", "machineID", "comp").distinct().join(
        flagged, ["datetime", "machineID", "comp"], "left"
    )


def with_machine_attributes(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Adds ``model`` and ``age``; rows of unregistered machines drop out."""
    return df.join(machines.select("machineID", "model", "age"), "machineID", "inner")


def time_between_failures(failures: DataFrame, keys: Sequence[str] = ("machineID", "failure")) -> DataFrame:
    """Whole days from each failure to the next one of the same group."""
    w = Window.partitionBy(*keys).orderBy("datetime")
    return (
        failures.select("datetime", "machineID", "failure")
        .withColumn("next_failure_time", F.lead("datetime").over(w))
        .withColumn(
            "time_between_failures",
            whole_days_between("datetime", "next_failure_time").cast("bigint"),
        )
        .dropna()
    )


def maintenance_intervals(
    flagged: DataFrame,
    machines: DataFrame,
    censor_at=None,
    keys: Sequence[str] = ("machineID", "comp"),
) -> DataFrame:
    """Whole days between consecutive replacements of a component.

    ``fail_flag`` is the *next* replacement's flag (null as 0): an interval
    ends in failure when the part that ends it replaced a failed one.  Each
    group's last replacement has no successor and is dropped, unless
    ``censor_at`` (a timestamp column) keeps it as a censored interval.
    Intervals of zero days are dropped.
    """
    w = Window.partitionBy(*keys).orderBy("datetime")
    nxt = F.lead("datetime").over(w)
    nxt_flag = F.lead("fail_flag").over(w)
    if censor_at is not None:
        is_last = nxt.isNull()
        nxt = F.coalesce(nxt, censor_at)
        nxt_flag = F.when(is_last, F.lit(0)).otherwise(nxt_flag)
    out = (
        flagged.select(
            "datetime",
            "machineID",
            "comp",
            F.coalesce(nxt_flag, F.lit(0)).cast("int").alias("fail_flag"),
            nxt.alias("next_replace_time"),
        )
        .withColumn(
            "time_between_maintenance",
            whole_days_between("datetime", "next_replace_time").cast("bigint"),
        )
        .filter(F.col("time_between_maintenance") > 0)
    )
    return with_machine_attributes(out, machines).select(
        "datetime",
        "machineID",
        "comp",
        "fail_flag",
        "next_replace_time",
        "time_between_maintenance",
        "model",
        "age",
    )


def daily_event_flags(
    log: DataFrame, value_col: str, values: Sequence[str], suffix: str = ""
) -> DataFrame:
    """0/1 presence column per listed value, per machine and calendar date.

    A conditional aggregation with the values fixed up front: the same plan
    as a pivot with explicit values, with no pass to discover them.
    """
    vals = list(values)
    return (
        log.filter(F.col(value_col).isin(vals))
        .groupBy("machineID", F.to_date("datetime").alias("date"))
        .agg(
            *[
                F.max(F.when(F.col(value_col) == F.lit(v), F.lit(1)).otherwise(F.lit(0)))
                .cast("int")
                .alias(f"{v}{suffix}")
                for v in vals
            ]
        )
    )


def daily_sensor_means(telemetry: DataFrame) -> DataFrame:
    """Mean of the non-null readings of each sensor per machine and date."""
    day = "date" if "date" in telemetry.columns else F.to_date("datetime").alias("date")
    return telemetry.groupBy("machineID", day).agg(
        *[F.avg(s).alias(DAILY_MEAN[s]) for s in SENSOR_COLUMNS]
    )


def _timeline_events(errors: DataFrame, maintenance: DataFrame, failures: DataFrame) -> DataFrame:
    """The three logs as one long (machineID, date, flag) table of the 13 flags.

    Each log sets the flags of its own codes only."""
    parts = [
        errors.filter(F.col("errorID").isin(list(ERROR_CODES))).select("machineID", "datetime", F.col("errorID").alias("flag")),
        maintenance.filter(F.col("comp").isin(list(COMPONENTS))).select("machineID", "datetime", F.col("comp").alias("flag")),
        failures.filter(F.col("failure").isin(list(COMPONENTS))).select(
            "machineID", "datetime", F.concat(F.col("failure"), F.lit("_failure")).alias("flag")
        ),
    ]
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return daily_event_flags(long, "flag", TIMELINE_FLAGS)


def daily_timeline(
    telemetry: DataFrame, errors: DataFrame, maintenance: DataFrame, failures: DataFrame
) -> DataFrame:
    """One row per machine and telemetry day: four sensor means and 13 event flags.

    Telemetry days are the spine; events on days without telemetry are lost
    and missing values are filled with 0.  The three event logs are unioned
    and aggregated once, and both sides of the join come out of aggregations
    keyed by (machineID, date), so the join reuses their partitioning.
    """
    means = daily_sensor_means(telemetry)
    events = _timeline_events(errors, maintenance, failures)
    joined = means.join(events, ["machineID", "date"], "left")
    return joined.select(
        "machineID",
        "date",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DAILY_MEAN_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in TIMELINE_FLAGS],
    )


def observation_bounds(logs: dict[str, DataFrame]) -> DataFrame:
    """First and last timestamp and date of each log, and the last rankable date."""
    frames = []
    for name, df in logs.items():
        frames.append(
            df.agg(
                F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
            ).select(
                F.lit(name).alias("table_name"),
                "first_time",
                "last_time",
                F.to_date("first_time").alias("first_date"),
                F.to_date("last_time").alias("last_date"),
                F.date_sub(F.to_date("last_time"), 1).alias("last_rank_date"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


__all__ = [
    "COMPONENTS",
    "ERROR_CODES",
    "FAILURE_FLAGS",
    "daily_event_flags",
    "daily_sensor_means",
    "daily_timeline",
    "failure_days",
    "failure_share",
    "failures_for_component",
    "maintenance_failure_flag",
    "maintenance_intervals",
    "observation_bounds",
    "time_between_failures",
    "with_machine_attributes",
]


def error_lead_times(failures: DataFrame, errors: DataFrame, codes: Sequence[str] = ERROR_CODES) -> DataFrame:
    """Per failure: whole days since each error code last fired on the machine.

    One row per distinct ``(machineID, datetime, failure)``; column
    ``days_since_<code>`` is null when the code has not fired on the machine
    at or before the failure instant.  An error at the failure instant counts.

    The lookup is exact and bounded per machine whatever the error rate:

    * errors on the failure's own date join the failure on
      ``(machineID, date)`` and keep those not after it;
    * earlier dates are first reduced to the last instant per machine, code
      and date, and a running ``last`` over the machine's dates (failures
      ordered before that date's errors) carries it forward, so a window
      partition holds at most ``codes x dates`` rows per machine.
    """
    fails = (
        failures.filter(F.col("machineID").isNotNull() & F.col("datetime").isNotNull())
        .select("machineID", "datetime", "failure")
        .distinct()
        .withColumn("date", F.to_date("datetime"))
    )
    errs = errors.filter(
        F.col("machineID").isNotNull() & F.col("datetime").isNotNull() & F.col("errorID").isin(list(codes))
    ).select("machineID", "datetime", "errorID", F.to_date("datetime").alias("date"))
    keys = ["machineID", "datetime", "failure"]

    # same date, not after the failure
    e = errs.select("machineID", "date", F.col("datetime").alias("error_time"), "errorID")
    same_day = (
        fails.join(e, ["machineID", "date"])
        .filter(F.col("error_time") <= F.col("datetime"))
        .groupBy(*keys)
        .agg(*[F.max(F.when(F.col("errorID") == F.lit(c), F.col("error_time"))).alias(f"__same_{c}") for c in codes])
    )

    # earlier dates: last instant per machine, code and date, carried forward
    daily = errs.groupBy("machineID", "date").agg(
        *[F.max(F.when(F.col("errorID") == F.lit(c), F.col("datetime"))).alias(f"__t_{c}") for c in codes]
    )
    points = daily.select(
        "machineID", "date", F.lit(1).alias("__kind"),
        F.lit(None).cast("string").alias("failure"), F.lit(None).alias("datetime").cast(fails.schema["datetime"].dataType),
        *[f"__t_{c}" for c in codes],
    ).unionByName(
        fails.select(
            "machineID", "date", F.lit(0).alias("__kind"), "failure", "datetime",
            *[F.lit(None).cast(daily.schema[f"__t_{c}"].dataType).alias(f"__t_{c}") for c in codes],
        )
    )
    before = Window.partitionBy("machineID").orderBy("date", "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = points.select(
        "machineID", "datetime", "failure", "__kind",
        *[F.last(f"__t_{c}", ignorenulls=True).over(before).alias(f"__prev_{c}") for c in codes],
    ).filter(F.col("__kind") == 0).drop("__kind")

    out = earlier.join(same_day, keys, "left")
    return out.select(
        *keys,
        *[
            whole_days_between(F.coalesce(F.col(f"__same_{c}"), F.col(f"__prev_{c}")), F.col("datetime")).alias(
                f"days_since_{c}"
            )
            for c in codes
        ],
    )
