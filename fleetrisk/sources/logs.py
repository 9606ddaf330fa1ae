"""Reading, validating and cleaning the five fleet logs.

Every log is read with a declared schema, never an inferred one, so a
malformed file fails at the scan instead of silently changing types
downstream.  Cleaning is one narrow pass per table: NaN sensor readings
become null, exact repeated rows count once, and rows without a machine or
a timestamp are set aside in a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.columns import SENSOR_COLUMNS

LOG_NAMES = ("telemetry", "errors", "maintenance", "failures", "machines")

SCHEMAS = {
    "telemetry": T.StructType(
        [
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("machineID", T.LongType()),
        ]
        + [T.StructField(s, T.DoubleType()) for s in SENSOR_COLUMNS]
    ),
    "errors": T.StructType(
        [
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("machineID", T.LongType()),
            T.StructField("errorID", T.StringType()),
        ]
    ),
    "maintenance": T.StructType(
        [
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("machineID", T.LongType()),
            T.StructField("comp", T.StringType()),
        ]
    ),
    "failures": T.StructType(
        [
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("machineID", T.LongType()),
            T.StructField("failure", T.StringType()),
        ]
    ),
    "machines": T.StructType(
        [
            T.StructField("machineID", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("age", T.LongType()),
        ]
    ),
}


@dataclass(frozen=True)
class FleetLogs:
    """The five inputs of every job, as DataFrames."""

    telemetry: DataFrame
    errors: DataFrame
    maintenance: DataFrame
    failures: DataFrame
    machines: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def log_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_log(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one log with its declared schema (parquet or headed CSV)."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
        ).csv(path)
    return reader.format(fmt).load(path)


def read_logs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> FleetLogs:
    """Read the raw logs stored as ``<source_dir>/<name>.<fmt>``."""
    return FleetLogs(
        **{n: read_log(spark, log_path(source_dir, n, fmt), n, fmt) for n in LOG_NAMES}
    )


def nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def normalize(name: str, df: DataFrame) -> DataFrame:
    """Turn NaN sensor readings into null; other columns pass unchanged."""
    if name != "telemetry":
        return df
    return df.select("datetime", "machineID", *[nan_to_null(s) for s in SENSOR_COLUMNS])


def usable(name: str) -> Column:
    """Rows kept by validation: a machine id and, for event logs, a timestamp."""
    cond = F.col("machineID").isNotNull()
    if name != "machines":
        cond = cond & F.col("datetime").isNotNull()
    return cond


def clean_log(name: str, df: DataFrame) -> DataFrame:
    """Normalised, validated and de-duplicated copy of one log.

    ``dropDuplicates`` hashes on every column, so a machine that sends a third
    of all rows still spreads over all reducers; the partial aggregate drops
    copies map-side before the shuffle.
    """
    return normalize(name, df).filter(usable(name)).dropDuplicates()


def telemetry_by_day(df: DataFrame) -> DataFrame:
    """The rows of :func:`clean_log` for telemetry, with their ``date``, for use per machine and day.

    Copies of a reading share its machine and day, so one shuffle by these
    serves both the removal of copies and the aggregation that follows.
    """
    rows = normalize("telemetry", df).filter(usable("telemetry")).withColumn("date", F.to_date("datetime"))
    return rows.repartition("machineID", "date").dropDuplicates()


def clean_logs(raw: FleetLogs) -> FleetLogs:
    return FleetLogs(**{n: clean_log(n, df) for n, df in raw.items()})


def load_clean_logs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> FleetLogs:
    return clean_logs(read_logs(spark, source_dir, fmt))


def quarantine(name: str, df: DataFrame) -> DataFrame:
    """Rows that cannot be used, tagged with their table and reason."""
    reason = F.when(F.col("machineID").isNull(), F.lit("null machineID"))
    if name != "machines":
        reason = reason.when(F.col("datetime").isNull(), F.lit("null datetime"))
    cols = [F.col(c).cast("string").alias(c) for c in df.columns]
    return normalize(name, df).filter(~usable(name)).select(
        F.lit(name).alias("table_name"),
        reason.alias("reason"),
        F.to_json(F.struct(*cols)).alias("row"),
    )


def ingest_counts(name: str, df: DataFrame) -> DataFrame:
    """rows_in, rows_repeated, rows_quarantined and rows_out of one log.

    One grouping by the whole normalised row gives all counts: each group is a
    distinct row with its number of copies, so the surplus copies and the
    distinct usable rows fall out of a single shuffle with map-side combine.
    """
    norm = normalize(name, df)
    grouped = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("copies"))
    ok = usable(name)
    return grouped.agg(
        F.sum("copies").alias("rows_in"),
        F.sum(F.when(ok, F.col("copies") - 1).otherwise(0)).alias("rows_repeated"),
        F.sum(F.when(~ok, F.col("copies")).otherwise(0)).alias("rows_quarantined"),
        F.sum(F.when(ok, F.lit(1)).otherwise(0)).alias("rows_out"),
    ).select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_in", "rows_repeated", "rows_quarantined", "rows_out")],
    )
