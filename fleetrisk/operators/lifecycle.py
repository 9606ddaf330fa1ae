"""Component lifetimes: installed parts, the instance-day panel and the model table.

A *component instance* is one physical part, from one replacement of that
component on that machine to the next.  The panel has one row per instance
and in-service day, with a day clock ``(start, end]`` since installation.

The panel is the largest derived table (components x days), so everything
that can be decided per instance is decided before it is expanded: failures
are attached to instances with an as-of pass over the small logs, and the
coverage filter is a predicate on the install date.  The expanded panel is
therefore shuffled only once, by the join that builds the model table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import ANOMALY_FLAG_COLUMNS, COMPONENTS, DAILY_MEAN_COLUMNS, FAILURE_FLAGS

PANEL_COLUMNS = (
    "machineID",
    "comp",
    "component_instance",
    "component_instance_id",
    "date",
    "component_failure",
    "start",
    "end",
)


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.to_date(F.lit(str(value)))


def component_instances(maintenance: DataFrame, end_date) -> DataFrame:
    """Number replacements per machine and component and give each part its lifetime.

    ``end_date`` (a date, or a scalar column such as the last telemetry date)
    ends each component's last part.  The window is per machine and
    component: one component's replacement history.
    """
    w = Window.partitionBy("machineID", "comp").orderBy("datetime")
    n = F.row_number().over(w)
    return (
        maintenance.filter(F.col("comp").isNotNull())
        .select("machineID", "comp", "datetime")
        .distinct()
        .select(
            "machineID",
            "comp",
            n.cast("string").alias("component_instance"),
            F.concat(
                F.col("machineID").cast("string"), F.lit("-"), F.col("comp"), F.lit("-"), n.cast("string")
            ).alias("component_instance_id"),
            F.col("datetime").alias("replace_time"),
            F.to_date("datetime").alias("start_date"),
            F.coalesce(F.to_date(F.lead("datetime").over(w)), _as_date(end_date)).alias("end_date"),
        )
    )


def covered_intervals(instances: DataFrame, first_date) -> DataFrame:
    """Instances whose first in-service day is on or after ``first_date``.

    Equivalent to dropping every instance with a panel day before
    ``first_date``, decided before the panel is expanded.
    """
    return instances.filter(F.date_add("start_date", 1) >= _as_date(first_date))


def _failure_dates_per_instance(instances: DataFrame, fail_days: DataFrame) -> DataFrame:
    """Failure dates grouped by the instance in service on that date.

    An as-of pass: install rows and failure rows of one machine and component
    are ordered by date (failures first on a shared date, since the
    replacement day belongs to the outgoing part) and each failure takes the
    latest install before it.  This assigns each failure to exactly one part
    without emitting part x failure pairs.
    """
    installs = instances.select(
        "machineID",
        "comp",
        F.col("start_date").alias("date"),
        F.lit(1).alias("kind"),
        F.col("component_instance").cast("int").alias("inst"),
    )
    fails = fail_days.select(
        "machineID", "comp", "date", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("inst")
    )
    w = (
        Window.partitionBy("machineID", "comp")
        .orderBy("date", "kind", "inst")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    owned = installs.unionByName(fails).select(
        "machineID", "comp", "date", "kind", F.last("inst", ignorenulls=True).over(w).alias("owner")
    )
    return (
        owned.filter((F.col("kind") == 0) & F.col("owner").isNotNull())
        .groupBy("machineID", "comp", F.col("owner").alias("inst"))
        .agg(F.collect_set("date").alias("failure_dates"))
    )


def _expand(instances: DataFrame, fail_days: DataFrame | None) -> DataFrame:
    """One row per instance and day in ``(start_date, end_date]``, with the clock."""
    live = instances.filter(F.col("end_date") > F.col("start_date"))
    if fail_days is not None:
        fsets = _failure_dates_per_instance(instances, fail_days)
        live = live.withColumn("inst", F.col("component_instance").cast("int")).join(
            fsets, ["machineID", "comp", "inst"], "left"
        )
    days = live.select(
        "*",
        F.posexplode(F.sequence(F.date_add("start_date", 1), F.col("end_date"))).alias("start", "date"),
    )
    cols = [
        "machineID",
        "comp",
        "component_instance",
        "component_instance_id",
        "date",
    ]
    if fail_days is None:
        return days.select(*cols)
    return days.select(
        *cols,
        F.coalesce(F.array_contains("failure_dates", F.col("date")), F.lit(False)).alias("component_failure"),
        F.col("start").cast("int").alias("start"),
        (F.col("start") + 1).cast("int").alias("end"),
    )


def instance_days(instances: DataFrame) -> DataFrame:
    """Each part expanded to one row per date in ``(start_date, end_date]``.

    The replacement day belongs to the outgoing part; a part replaced again
    on its install date has no days but keeps its number.
    """
    return _expand(instances, None)


def component_day_failures(instances: DataFrame, fail_days: DataFrame) -> DataFrame:
    """The instance-day panel with failure flag and clock (first day is (0, 1])."""
    return _expand(instances, fail_days)


def panel_of_day(instances: DataFrame, fail_days: DataFrame, date) -> DataFrame:
    """The rows of :func:`component_day_failures` for one date, without expanding the others."""
    day = _as_date(date)
    failed = fail_days.filter(F.col("date") == day).select("machineID", "comp", F.lit(True).alias("failed")).distinct()
    live = instances.filter((F.col("start_date") < day) & (day <= F.col("end_date"))).join(failed, ["machineID", "comp"], "left")
    clock = F.datediff(day, "start_date")
    return live.select(
        "machineID", "comp", "component_instance", "component_instance_id", day.alias("date"),
        F.coalesce("failed", F.lit(False)).alias("component_failure"), (clock - 1).alias("start"), clock.alias("end"),
    )


def covered_instances(panel: DataFrame, first_date) -> DataFrame:
    """Drop whole instances having any panel day before ``first_date``.

    The clock gives each row its instance's first day (``date - start``), so
    the whole-instance test is a row filter with no anti join.
    """
    return panel.filter(F.date_sub("date", F.col("start")) >= _as_date(first_date))


def instance_ever_failed(panel: DataFrame) -> DataFrame:
    return panel.groupBy("component_instance_id").agg(F.bool_or("component_failure").alias("ever_failed"))


def model_table(panel: DataFrame, anomalies: DataFrame, machines: DataFrame) -> DataFrame:
    """Covered panel joined to the daily features and the machine register.

    Machine attributes are joined at machine-day grain first (four times
    fewer rows than the panel); days without telemetry and unregistered
    machines drop out while the clock keeps counting.

    The panel repeats itself, so its files are tiny and Spark would take it for
    a small table and send all of it to every executor: it is merged instead.
    """
    features = anomalies.join(machines.select("machineID", "model", "age"), "machineID", "inner")
    return panel.hint("merge").join(features, ["machineID", "date"], "inner").select(
        "component_instance_id",
        "date",
        "machineID",
        "comp",
        "component_instance",
        "start",
        "end",
        "component_failure",
        *FAILURE_FLAGS,
        *ANOMALY_FLAG_COLUMNS,
        "model",
        "age",
        *[c for c in features.columns if c not in {"machineID", "date", "model", "age", *FAILURE_FLAGS, *ANOMALY_FLAG_COLUMNS}],
    )


def split_label(split_date) -> Column:
    d = _as_date(split_date)
    return F.when(F.col("date") < d, F.lit("train")).when(F.col("date") > d, F.lit("test"))


def split_train_test(df: DataFrame, split_date) -> DataFrame:
    """Rows labelled 'train' (before the split date) or 'test' (after it).

    Rows dated exactly on the split date belong to neither.
    """
    return df.withColumn("split", split_label(split_date)).filter(F.col("split").isNotNull())


def train_rows(df: DataFrame, split_date) -> DataFrame:
    return df.filter(F.col("date") < _as_date(split_date))


def test_rows(df: DataFrame, split_date) -> DataFrame:
    return df.filter(F.col("date") > _as_date(split_date))


def split_train_calibration_test(df: DataFrame, train_stop, calibration_stop) -> DataFrame:
    """'train' before ``train_stop``, 'calibration' up to ``calibration_stop``
    (exclusive), 'test' after it; rows on ``calibration_stop`` are left out."""
    a, b = _as_date(train_stop), _as_date(calibration_stop)
    label = (
        F.when(F.col("date") < a, F.lit("train"))
        .when(F.col("date") < b, F.lit("calibration"))
        .when(F.col("date") > b, F.lit("test"))
    )
    return df.withColumn("split", label).filter(F.col("split").isNotNull())


def lagged_features(train: DataFrame, flags=ANOMALY_FLAG_COLUMNS, lag_rows: int = 2) -> DataFrame:
    """Shift the anomaly flags ``lag_rows`` rows back within each part's history.

    The lag counts rows, not days.  The first rows of each part take the
    mean of the lagged column over all training rows, cast back to the
    column's integer type (so 0 unless every lagged flag is 1).  The means
    are one scalar subquery over the lagged table.
    """
    w = Window.partitionBy("component_instance_id").orderBy("date")
    lagged = train.select(
        *[c for c in train.columns if c not in flags],
        *[F.lag(c, lag_rows).over(w).alias(c) for c in flags],
    )
    means = lagged.agg(F.struct(*[F.avg(c).alias(c) for c in flags]).alias("means")).scalar()
    return lagged.select(
        *[c for c in lagged.columns if c not in flags],
        *[F.coalesce(F.col(c), means[c].cast("int")).cast("int").alias(c) for c in flags],
    )


__all__ = [
    "COMPONENTS",
    "DAILY_MEAN_COLUMNS",
    "PANEL_COLUMNS",
    "component_day_failures",
    "component_instances",
    "covered_instances",
    "covered_intervals",
    "instance_days",
    "instance_ever_failed",
    "lagged_features",
    "model_table",
    "panel_of_day",
    "split_train_calibration_test",
    "split_train_test",
    "test_rows",
    "train_rows",
]
