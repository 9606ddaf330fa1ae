"""The panels behind the work list: error counts, signal series and event markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENT_SENSOR, ERROR_CODES, TIMELINE_FLAGS


def drilldown_panels(risk: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """``(machineID, panel, item, date, value, failure_proba)`` for every machine
    with a risk-table row on or before ``as_of``.

    * ``errors``: per error code, the days with that code over the
      ``lookback_days + 1`` dates ending at ``as_of``; 0 when there are none,
      also for a machine without rows on those dates.
    * ``series``: per date and component, its sensor's daily mean and its
      failure probability.
    * ``markers``: one row per date and event flag that is set.
    """
    when = F.to_date(F.lit(str(as_of)))
    seen = risk.filter(F.col("date") <= when)
    recent = F.col("date") >= F.date_sub(when, lookback_days)
    nothing = F.lit(None).cast("double")

    def item(panel, name, value, proba=nothing):
        return F.struct(
            F.lit(panel).alias("panel"), F.lit(name).alias("item"),
            value.cast("double").alias("value"), proba.alias("failure_proba"),
        )

    counts = seen.groupBy("machineID").agg(
        *[F.sum(F.when(recent, F.col(e)).otherwise(0)).alias(e) for e in ERROR_CODES]
    )
    errors = counts.select(
        "machineID", when.alias("date"),
        F.inline(F.array(*[item("errors", e, F.coalesce(F.col(e), F.lit(0))) for e in ERROR_CODES])),
    )
    daily = [item("series", c, F.col(s), F.col(f"{c}_failure_proba")) for c, s in COMPONENT_SENSOR.items()]
    daily += [item("markers", f, F.col(f)) for f in TIMELINE_FLAGS]
    days = seen.select("machineID", "date", F.inline(F.array(*daily))).filter("panel = 'series' or value = 1")
    return errors.unionByName(days).select("machineID", "panel", "item", "date", "value", "failure_proba")
