"""Failure warnings: signatures, late rows that add and withdraw them, and restarts."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from test_streaming import _write

from fleetrisk.plans import queries
from fleetrisk.streaming.warnings import failure_warnings, streaming_failure_warnings


def at(n, hour=6):
    return dt.datetime(2015, 1, 1, hour) + dt.timedelta(n)


def _errors(path, rows):
    pq.write_table(pa.table(dict(zip(("datetime", "machineID", "errorID"), zip(*rows)))), path)


def test_late_rows_add_and_withdraw_warnings(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for name in ("telemetry", "errors", "maintenance", "failures"):
        os.makedirs(f"{source}/{name}.parquet")
    rng = np.random.default_rng(5)
    # rotation dips and the other sensors spike on days 30 and 40
    odd = {30: (60, -60, 60, 60), 40: (60, -60, 60, 60)}
    rows = [(at(n), m, *(rng.normal(200, 3, 4) + odd.get(n, 0)).tolist()) for m in (1, 2) for n in range(50)]
    _write(f"{source}/telemetry.parquet/a.parquet", rows)
    first = [(at(30), 1, "error1"), (at(30), 1, "error2"), (at(40), 1, "error4"), (at(40), 2, "error2"), (at(40), 2, "error3"), (at(41), 2, "error5")]
    _errors(f"{source}/errors.parquet/a.parquet", first)
    found = lambda: {(r.machineID, r.comp, (r.date - at(0).date()).days) for r in streaming_failure_warnings(spark, source, out).collect()}
    assert found() == {(1, "comp1", 30), (1, "comp3", 40), (2, "comp2", 40)}
    # the second code of a pair arrives late, and repeated; a late reading brings machine 1's pressure of day 40 back to normal
    _errors(f"{source}/errors.parquet/b.parquet", [(at(30, 9), 1, "error3")] * 2 + first[:1])
    _write(f"{source}/telemetry.parquet/b.parquet", [(at(40, 7), 1, 140.0, 260.0, 140.0, 140.0), rows[3]])
    got = found()
    assert got == {(1, "comp1", 30), (1, "comp2", 30), (2, "comp2", 40)}
    assert found() == got  # nothing new has arrived
    for name, column in (("maintenance", "comp"), ("failures", "failure")):
        spark.createDataFrame([], f"datetime timestamp_ntz, machineID long, {column} string").write.mode("overwrite").parquet(f"{source}/{name}.parquet")
    spark.createDataFrame([], "machineID long, model string, age long").write.parquet(f"{source}/machines.parquet")
    batch = failure_warnings(queries.sensor_anomalies(spark, source), queries.daily_event_flags(spark, source))
    assert {(r.machineID, r.comp, (r.date - at(0).date()).days) for r in batch.collect()} == got
