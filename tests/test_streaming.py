"""Streaming jobs end equal to their batch queries, whatever the arrival order."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetrisk.plans import queries
from fleetrisk.sources import SCHEMAS
from fleetrisk.streaming import daily as streaming


def _split_logs(data_root, scratch, parts, seed, repeat_share=0.05):
    """Copy the logs into ``parts`` files each, shuffled, with some rows delivered twice."""
    src = os.path.join(data_root, "sf0.01")
    rng = np.random.default_rng(seed)
    for name in ("telemetry", "errors", "maintenance", "failures", "machines"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "machines":
            pq.write_table(table, os.path.join(scratch, "machines.parquet"))
            continue
        order = rng.permutation(table.num_rows)
        extra = rng.choice(table.num_rows, int(table.num_rows * repeat_share) + 1)
        rows = table.take(np.concatenate([order, extra]))
        os.makedirs(os.path.join(scratch, f"{name}.parquet"))
        for i, chunk in enumerate(np.array_split(np.arange(rows.num_rows), parts)):
            pq.write_table(rows.take(chunk), os.path.join(scratch, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return scratch


def _rounded(df):
    """Doubles to 9 decimals: sums over differently split files differ in the last bits."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _same(a, b):
    a, b = _rounded(a), _rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_anomalies_survive_restart_with_late_files(spark, data_root, scratch):
    src = _split_logs(data_root, os.path.join(scratch, "in"), parts=6, seed=2)
    tel = os.path.join(src, "telemetry.parquet")
    held_back = sorted(os.listdir(tel))[3:]
    parked = os.path.join(scratch, "parked")
    os.makedirs(parked)
    for f in held_back:
        os.rename(os.path.join(tel, f), os.path.join(parked, f))
    out = os.path.join(scratch, "out")
    streaming.streaming_sensor_anomalies(spark, src, out_dir=out, max_files_per_trigger=1)
    for f in held_back:  # the rest arrives after a stop
        os.rename(os.path.join(parked, f), os.path.join(tel, f))
    got = streaming.streaming_sensor_anomalies(spark, src, out_dir=out, max_files_per_trigger=2)
    assert _same(got, queries.sensor_anomalies(spark, src))


def _write(path, rows):
    names = ("datetime", "machineID", "volt", "rotate", "pressure", "vibration")
    pq.write_table(pa.table(dict(zip(names, zip(*rows)))), path)


def test_one_late_reading_rewrites_its_window_and_the_days_that_borrow(spark, scratch):
    at = lambda n: dt.datetime(2015, 1, 1, 6) + dt.timedelta(n)
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(f"{source}/telemetry.parquet")
    for name in ("errors", "maintenance", "failures", "machines"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    rng = np.random.default_rng(4)
    value = lambda: tuple(rng.normal(100, 9, 4).tolist())
    # machine 1 reports on days 0, 40 and 70 and from 100 on; machine 2 on every day
    rows = [(at(n), 1, *value()) for n in (0, 40, 70, *range(100, 140))] + [(at(n), 2, *value()) for n in range(140)]
    _write(f"{source}/telemetry.parquet/a.parquet", rows)
    streaming.streaming_sensor_anomalies(spark, source, out)
    _write(f"{source}/telemetry.parquet/b.parquet", [(at(45), 1, *value())])
    got = streaming.streaming_sensor_anomalies(spark, source, out)
    days = {r.date for r in spark.read.parquet(f"{out}/stream/sensor_anomaly_days/staging").collect()}
    # day 0 and day 40 borrowed their deviation from day 101 and now take that of day 45
    assert days == {at(n).date() for n in (0, 40, *range(45, 66))}
    assert _same(got, queries.sensor_anomalies(spark, source))


def test_streams_of_empty_logs_give_empty_tables(spark, scratch):
    for name in ("telemetry", "errors"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streaming.streaming_daily_sensor_means, streaming.streaming_daily_event_flags, streaming.streaming_sensor_anomalies):
        got = job(spark, scratch, os.path.join(scratch, "out"))
        assert got.count() == 0 and got.columns[:2] == ["machineID", "date"]
