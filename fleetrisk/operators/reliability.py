"""Maintenance planning figures: failure rates in operation, service ages and spare parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENTS
from fleetrisk.functions import whole_days_between
from fleetrisk.operators.survival import kaplan_meier


def reliability_report(timeline: DataFrame, machines: DataFrame) -> DataFrame:
    """Failures, planned replacements and failure rates per month, machine model and component.

    A null month, model or component stands for all of them.  Days are summed
    per machine and month before the subtotals are formed, so what is expanded
    grows with machines and months, not with days.
    """
    failed = {c: F.coalesce(F.col(f"{c}_failure"), F.lit(0)) == 1 for c in COMPONENTS}
    days = timeline.join(machines.select("machineID", "model"), "machineID").groupBy(
        "machineID", "model", F.trunc("date", "month").alias("month")
    )
    months = days.agg(
        F.count("*").alias("days"),
        *[F.count_if(failed[c]).alias(f"{c}_failures") for c in COMPONENTS],
        *[F.count_if((F.col(c) == 1) & ~failed[c]).alias(f"{c}_planned") for c in COMPONENTS],
    )
    totals = months.cube("month", "model").agg(
        F.count_distinct("machineID").alias("machines"),
        F.sum("days").alias("machine_days"),
        *[F.sum(f"{c}_{kind}").alias(f"{c}_{kind}") for c in COMPONENTS for kind in ("failures", "planned")],
    )
    both = lambda c: (F.col(f"{c}_failures").alias("failures"), F.col(f"{c}_planned").alias("planned"))
    every = [sum((F.col(f"{c}_{kind}") for c in COMPONENTS), F.lit(0)).alias(kind) for kind in ("failures", "planned")]
    parts = [F.struct(F.lit(c).alias("comp"), *both(c)) for c in COMPONENTS]
    parts.append(F.struct(F.lit(None).cast("string").alias("comp"), *every))
    # the subtotal of an empty fleet is not a month or model with telemetry
    return totals.filter("machines > 0").select("month", "model", "machines", "machine_days", F.inline(F.array(*parts))).select(
        "month", "model", "comp", "machines", "machine_days", "failures", "planned",
        (1000 * F.col("failures") / F.col("machine_days")).alias("failures_per_1000_days"),
        F.when(F.col("failures") > 0, F.col("machine_days") / F.col("failures")).alias("mean_days_between_failures"),
    )


def replacement_ages(
    intervals: DataFrame,
    duration: str = "time_between_maintenance",
    observed: str = "fail_flag",
    groups: Sequence[str] = ("model", "comp"),
) -> DataFrame:
    """What swapping parts at each age would cost: failures and replacements per 1,000 days in service.

    Parts are swapped at ``age_days`` unless they fail by then, so their mean
    time in service is the area under the product-limit curve up to that age.
    Each duration present fills the ages since the one before it, which gives
    a row for every whole day up to the group's longest duration.
    """
    by_time = Window.partitionBy(*groups).orderBy("t")
    curve = kaplan_meier(intervals, duration, observed, groups).select(
        *groups, "t", "at_risk", "survival",
        F.lag("t", 1, 0).over(by_time).alias("last_t"), F.lag("survival", 1, 1.0).over(by_time).alias("last_survival"),
    )
    days = curve.select("*", F.explode(F.sequence((F.col("last_t") + 1).cast("int"), F.col("t").cast("int"))).alias("age_days")).select(
        *groups, "age_days", "at_risk", F.when(F.col("age_days") == F.col("t"), F.col("survival")).otherwise(F.col("last_survival")).alias("survival")
    )
    before = Window.partitionBy(*groups).orderBy("age_days").rowsBetween(Window.unboundedPreceding, -1)
    mean_days = 1 + F.coalesce(F.sum("survival").over(before), F.lit(0.0))
    return days.withColumn("mean_days", mean_days).select(
        "*",
        (1000 * (1 - F.col("survival")) / F.col("mean_days")).alias("failures_per_1000_days"),
        (1000 / F.col("mean_days")).alias("replacements_per_1000_days"),
    )


def parts_in_service(maintenance: DataFrame, machines: DataFrame, at) -> DataFrame:
    """``(model, comp, age, parts)``: the parts running at the time ``at``, counted by their whole days of age.

    Parts put in less than a day before are not counted yet."""
    last = maintenance.groupBy("machineID", "comp").agg(F.max("datetime").alias("datetime")).withColumn("at", at)
    aged = last.join(machines.select("machineID", "model"), "machineID").withColumn("age", whole_days_between("datetime", "at").cast("bigint"))
    return aged.filter("age > 0").groupBy("model", "comp", "age").agg(F.count("*").alias("parts"))


def expected_failures(fits: DataFrame, in_service: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Parts in service that will fail within 1 to ``days_ahead`` days, per model and component.

    ``fits`` holds the Weibull life of each group.  A part of age ``a`` that has
    lasted until now fails within ``h`` days with probability
    ``1 - S(a + h) / S(a)``.  Groups without a finite fit have a null forecast."""
    risk = lambda days: F.pow(days / F.col("lambda_"), F.col("rho_"))
    chance = -F.expm1(risk(F.col("age")) - risk(F.col("age") + F.col("days_ahead")))
    rows = fits.select("model", "comp", "lambda_", "rho_").join(in_service, ["model", "comp"], "left")
    ahead = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("days_ahead"))
    fitted = F.max(F.col("lambda_").isNotNull() & F.col("rho_").isNotNull())
    return ahead.groupBy("model", "comp", "days_ahead").agg(
        F.coalesce(F.sum("parts"), F.lit(0)).alias("in_service"),
        F.when(fitted, F.coalesce(F.sum(F.col("parts") * chance), F.lit(0.0))).alias("expected_failures"),
    )
