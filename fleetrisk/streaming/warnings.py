"""Warnings of coming component failures, kept current while telemetry and errors arrive.

A component's failures announce themselves by a spike or dip of its sensor
together with certain error codes on the same day.  The warnings are derived
from two tables that their own streams maintain, the sensor anomalies and the
error flags.  Within every batch of either stream, the warnings of the dates it
changed are computed again, so that late rows add and withdraw warnings, and a
batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENT_SENSOR, ERROR_CODES, Z_THRESHOLD, zscore
from fleetrisk.plans.storage import stage_root
from fleetrisk.streaming.daily import (
    ANOMALY_SCHEMA,
    _swap_partitions,
    _table,
    streaming_daily_event_flags,
    streaming_sensor_anomalies,
)

#: For each component, whether its sensor rises (1) or falls (-1), and the error codes of the same day.
SIGNATURES = {
    "comp1": (1, ("error1",)),
    "comp2": (-1, ("error2", "error3")),
    "comp3": (1, ("error4",)),
    "comp4": (1, ("error5",)),
}
WARNING_SCHEMA = "machineID bigint, comp string, date date, zscore double"


def failure_warnings(anomalies: DataFrame, flags: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """``(machineID, comp, date, zscore)`` of the machine-days that show a component's whole signature.

    ``anomalies`` has the daily z-scores, ``flags`` the 0/1 error flags.  A null
    z-score never warns."""
    cases = []
    for comp, (sign, codes) in SIGNATURES.items():
        z, seen = F.col(zscore(COMPONENT_SENSOR[comp])), F.lit(True)
        for code in codes:
            seen &= F.col(code) == 1
        cases.append(F.when(seen & (sign * z >= threshold), F.struct(F.lit(comp).alias("comp"), z.alias("zscore"))))
    days = anomalies.join(flags.select("machineID", "date", *ERROR_CODES), ["machineID", "date"])
    return days.select("machineID", "date", F.inline(F.array_compact(F.array(*cases)))).select("machineID", "comp", "date", "zscore")


def streaming_failure_warnings(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Failure warnings from the telemetry and error streams, written with every batch.

    Returns the warnings once the available input is processed; a later run
    goes on where this one ended."""
    root = f"{stage_root(spark, source_dir, out_dir)}/stream/failure_warnings"
    output = f"{root}/output"
    flag_schema = "machineID bigint, date date, " + ", ".join(f"{c} int" for c in ERROR_CODES)

    def refresh(dates: list) -> None:
        on_dates = F.col("date").isin(dates)
        anomalies = _table(spark, f"{root}/stream/sensor_anomaly_days/output", ANOMALY_SCHEMA).filter(on_dates)
        flags = _table(spark, f"{root}/stream/daily_event_flags/output", flag_schema).filter(on_dates)
        # one row without machine per date, so that a date whose last warning is withdrawn is rewritten too
        marks = spark.createDataFrame([(None, None, d, None) for d in dates], WARNING_SCHEMA)
        _swap_partitions(spark, failure_warnings(anomalies, flags).unionByName(marks), output, None, "date")

    streaming_daily_event_flags(spark, source_dir, root, max_files_per_trigger, refresh)
    streaming_sensor_anomalies(spark, source_dir, root, max_files_per_trigger, refresh)
    return _table(spark, output, WARNING_SCHEMA).filter("machineID is not null").select("machineID", "comp", "date", "zscore")
