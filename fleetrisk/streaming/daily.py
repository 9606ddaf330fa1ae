"""Structured Streaming jobs that keep the daily tables current as logs arrive.

Logs arrive in arbitrary batches and order: readings can be late by any
amount and can be delivered twice.  A watermark would drop late rows, so
the jobs keep their state in durable tables instead of the state store,
and each micro-batch (``foreachBatch``) does exactly the work its rows
touch:

* **Readings store** (telemetry jobs): every distinct reading, partitioned
  by date.  A batch is first de-duplicated against the store partitions of
  its own dates (anti join), so a replayed batch or a repeated reading adds
  nothing.  This is what makes a restart neither lose nor double count.
* **Outputs** are partitioned by date, and only the dates that a batch changes
  are rewritten, with dynamic partition overwrite.  What is computed from the
  old output goes into a staging copy first and is then swapped in, so no job
  reads and overwrites the same files (daily means, computed from the readings
  store alone, are written in place).  Partitioned writes are rebalanced by the partition
  column (AQE splits a large partition and merges small ones), so a date
  is written as a few right-sized files rather than one file per task.

Progress lives in the stream checkpoint under the stage root; running the
same job again resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.columns import DAILY_MEAN_COLUMNS, ERROR_CODES, SENSOR_COLUMNS, WINDOW_DAYS, anomaly_flag, zscore
from fleetrisk.operators import events as ev
from fleetrisk.operators import features as fe
from fleetrisk.plans.storage import _fs_path, stage_root
from fleetrisk.sources.logs import SCHEMAS, clean_log, log_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _stream(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream over a log: a folder of files, each new file a new arrival.

    A log delivered as one file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one while nothing has been written there."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _swap_partitions(spark: SparkSession, rows: DataFrame, target: str, staging: str | None, partition: str) -> None:
    """Write ``rows`` (complete contents of the partitions they cover) into
    ``target``, replacing only those partitions.

    Rows that read ``target`` itself go through a staging copy first; rows
    computed from other tables (``staging=None``) are written directly.
    """
    if staging is not None:
        rows.write.mode("overwrite").parquet(staging)
        rows = spark.read.parquet(staging)
    rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition
    ).parquet(target)


def _finish_swap(spark: SparkSession, target: str, staging: str, partition: str) -> None:
    """Repeat the last swap, which a stop may have cut between removing the old
    partitions and placing the new ones.  Doing a finished swap again changes nothing."""
    if _exists(spark, f"{staging}/_SUCCESS"):
        _swap_partitions(spark, spark.read.parquet(staging), target, None, partition)


def _null_safe_keys(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _append_new_readings(spark: SparkSession, batch: DataFrame, store: str) -> tuple[DataFrame, list]:
    """Append the batch's distinct clean readings that the store lacks.

    Returns the cleaned batch (still to be read) and its distinct dates.
    The new rows are written before anything reads the store again, so a
    replayed batch finds its rows already stored and appends nothing.
    """
    clean = clean_log("telemetry", batch).withColumn("date", F.to_date("datetime"))
    dates = [r[0] for r in clean.select("date").distinct().collect()]
    new = clean
    if _exists(spark, store) and dates:
        # the declared schema also reads a store whose first write was cut short
        held = spark.read.schema(clean.schema).parquet(store).filter(F.col("date").isin(dates))
        cols = ["datetime", "machineID", *SENSOR_COLUMNS]
        new = clean.join(held, _null_safe_keys(clean, held, cols), "left_anti")
    if dates:
        new.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(store)
    return clean, dates


def _run(query_df: DataFrame, handler, checkpoint: str) -> None:
    q = (
        query_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def streaming_daily_sensor_means(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily sensor means per machine, maintained from a telemetry stream.

    Each batch appends its new distinct readings to the store and recomputes
    the means of every date it touched from the store.  Returns the output
    table once the available input is processed.
    """
    root = f"{stage_root(spark, source_dir, out_dir)}/stream/daily_sensor_means"
    store, output = f"{root}/readings", f"{root}/output"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _, dates = _append_new_readings(spark, batch, store)
        if not dates:
            batch.unpersist()
            return
        touched = spark.read.parquet(store).filter(F.col("date").isin(dates)).drop("date")
        # the means are computed from the store, so they are written in place
        _swap_partitions(spark, ev.daily_sensor_means(touched), output, None, "date")
        batch.unpersist()

    _run(_stream(spark, log_path(source_dir, "telemetry"), "telemetry", max_files_per_trigger), handle, f"{root}/checkpoint")
    means = "machineID bigint, date date, " + ", ".join(f"{c} double" for c in DAILY_MEAN_COLUMNS)
    return _table(spark, output, means).select("machineID", "date", *DAILY_MEAN_COLUMNS)


def streaming_daily_event_flags(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    on_change: Callable[[list], None] | None = None,
) -> DataFrame:
    """Error-code presence flags per machine and date from an error-log stream.

    Presence is a maximum, so a repeated or replayed row changes nothing: a
    batch merges its flags into the rows of the dates it touches.  ``on_change``
    is called with these dates within the batch, after they are written.
    """
    root = f"{stage_root(spark, source_dir, out_dir)}/stream/daily_event_flags"
    output, staging = f"{root}/output", f"{root}/staging"

    def handle(batch: DataFrame, batch_id: int) -> None:
        flags = ev.daily_event_flags(clean_log("errors", batch), "errorID", ERROR_CODES)
        dates = [r[0] for r in flags.select("date").distinct().collect()]
        if not dates:
            return
        merged = flags
        if _exists(spark, output):
            old = spark.read.parquet(output).filter(F.col("date").isin(dates))
            merged = flags.unionByName(old.select(*flags.columns))
        merged = merged.groupBy("machineID", "date").agg(*[F.max(c).cast("int").alias(c) for c in ERROR_CODES])
        _swap_partitions(spark, merged, output, staging, "date")
        if on_change:
            on_change(dates)

    _finish_swap(spark, output, staging, "date")
    _run(_stream(spark, log_path(source_dir, "errors"), "errors", max_files_per_trigger), handle, f"{root}/checkpoint")
    flags = "machineID bigint, date date, " + ", ".join(f"{c} int" for c in ERROR_CODES)
    return _table(spark, output, flags).select("machineID", "date", *ERROR_CODES)


ANOMALY_COLUMNS = [c for s in DAILY_MEAN_COLUMNS for c in (zscore(s), anomaly_flag(s))]
ANOMALY_SCHEMA = "machineID bigint, date date, " + ", ".join(f"{c} {'int' if c.startswith('anomaly') else 'double'}" for c in ANOMALY_COLUMNS)


def _anomaly_days(means: DataFrame) -> DataFrame:
    """Anomalies of daily means, with ``lender``: the day whose deviation a day uses.

    A day alone in its window has no deviation and borrows that of the next
    day that has one; ``lender`` is then later than the day, or null."""
    by_day = Window.partitionBy("machineID").orderBy(F.unix_date("date"))
    later_first = Window.partitionBy("machineID").orderBy(F.unix_date("date").desc())
    alone = F.count("*").over(by_day.rangeBetween(-(WINDOW_DAYS - 1), 0)) == 1
    timeline = means.select("machineID", "date", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DAILY_MEAN_COLUMNS], alone.alias("alone"))
    found = fe.sensor_anomalies(timeline)
    return found.select("machineID", "date", *ANOMALY_COLUMNS, *DAILY_MEAN_COLUMNS, F.last(F.when(~F.col("alone"), F.col("date")), True).over(later_first).alias("lender"))


def _borrowers(output: DataFrame, changed: DataFrame) -> DataFrame:
    """``(machineID, date)`` of the days whose borrowed deviation ``changed(machineID, day)`` can change."""
    waiting = output.filter("lender is null or lender > date").select("machineID", "date", "lender")
    between = (F.col("date") < F.col("day")) & (F.col("lender").isNull() | (F.col("day") <= F.col("lender")))
    return waiting.join(changed, "machineID").filter(between).select("machineID", "date").distinct()


def streaming_sensor_anomalies(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    on_change: Callable[[list], None] | None = None,
) -> DataFrame:
    """Rolling 21-day anomaly flags kept current from a telemetry stream.

    A reading changes its day's mean, the days whose window covers it, and the
    earlier days that borrow their deviation from one of these.  A batch
    recomputes these days of its machines and rewrites the partitions of these
    dates, in which the rows of other machines are kept.  Readings that arrive on
    their day so rewrite that day alone, whatever the length of the history.
    ``on_change`` is called with the rewritten dates within the batch.
    """
    root = f"{stage_root(spark, source_dir, out_dir)}/stream/sensor_anomaly_days"
    store, output, staging = f"{root}/readings", f"{root}/output", f"{root}/staging"
    stored = ", ".join([ANOMALY_SCHEMA, *[f"{c} double" for c in DAILY_MEAN_COLUMNS], "lender date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean, dates = _append_new_readings(spark, batch, store)
        if dates:
            old = _table(spark, output, stored)
            changed = clean.select("machineID", F.col("date").alias("day")).distinct()
            covered = changed.select("machineID", F.explode(F.sequence("day", F.date_add("day", WINDOW_DAYS - 1))).alias("date"))
            days = covered.unionByName(_borrowers(old, changed)).distinct().persist()
            since = days.groupBy("machineID").agg(F.min("date").alias("since"))
            touched = sorted(r[0] for r in days.select("date").distinct().collect())
            # a machine's days are right from ``since`` on, when the window before it is read too
            readings = spark.read.parquet(store).filter(F.col("date").isin(dates)).drop("date")
            known = old.filter(~F.col("date").isin(dates) & (F.col("date") >= F.date_sub(F.lit(touched[0]), WINDOW_DAYS - 1)))
            means = ev.daily_sensor_means(readings).unionByName(known.select("machineID", "date", *DAILY_MEAN_COLUMNS))
            context = means.join(since, "machineID").filter(F.col("date") >= F.date_sub("since", WINDOW_DAYS - 1)).drop("since")
            fresh = _anomaly_days(context).join(since, "machineID").filter("date >= since").drop("since")
            kept = old.join(since, "machineID", "left").filter("since is null or date < since").drop("since")
            rows = fresh.unionByName(kept).filter(F.col("date").isin(touched))
            _swap_partitions(spark, rows, output, staging, "date")
            days.unpersist()
            if on_change:
                on_change(touched)
        batch.unpersist()

    _finish_swap(spark, output, staging, "date")
    _run(_stream(spark, log_path(source_dir, "telemetry"), "telemetry", max_files_per_trigger), handle, f"{root}/checkpoint")
    return _table(spark, output, stored).select("machineID", "date", *ANOMALY_COLUMNS)
