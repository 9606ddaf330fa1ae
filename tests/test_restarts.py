"""Jobs continue after a stop and notice changed input."""

import os
import shutil

import pyarrow.parquet as pq

from fleetrisk.operators import events
from fleetrisk.plans import jobs, queries
from fleetrisk.plans.storage import stage_mark
from fleetrisk.streaming import daily as streaming


def _copy(data_root, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    for name in ("telemetry", "errors", "maintenance", "failures", "machines"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    return source


def test_ranking_follows_changed_input_and_split_date(spark, data_root, scratch):
    source, out = _copy(data_root, scratch), os.path.join(scratch, "out")
    first = jobs.fleet_risk_ranking(spark, source, out_dir=out).collect()
    top = first[0].machineID
    for name in ("telemetry", "maintenance", "machines"):
        path = os.path.join(source, f"{name}.parquet")
        table = pq.read_table(path)
        pq.write_table(table.filter([m != top for m in table.column("machineID").to_pylist()]), path)
    mark = stage_mark(spark, out, "model")
    second = jobs.fleet_risk_ranking(spark, source, out_dir=out, split_date="2015-07-31").collect()
    assert top not in {r.machineID for r in second} and stage_mark(spark, out, "model") != mark
    assert spark.read.parquet(f"{out}/score_components").filter("date <= '2015-07-31'").count() == 0


def test_flags_survive_a_stop_between_removing_and_placing_a_partition(spark, data_root, scratch):
    source, out = _copy(data_root, scratch), os.path.join(scratch, "out")
    rows = streaming.streaming_daily_event_flags(spark, source, out_dir=out)
    output = f"{out}/stream/daily_event_flags/output"
    days = sorted(d for d in os.listdir(output) if d.startswith("date="))
    os.rename(f"{output}/{days[0]}", f"{scratch}/gone")
    again = streaming.streaming_daily_event_flags(spark, source, out_dir=out)
    assert again.exceptAll(queries.daily_event_flags(spark, source)).count() == 0 and again.count() == queries.daily_event_flags(spark, source).count()


def test_means_start_again_after_a_first_write_cut_short(spark, data_root, scratch):
    source, out = _copy(data_root, scratch), os.path.join(scratch, "out")
    os.makedirs(f"{out}/stream/daily_sensor_means/readings/_temporary/0")
    got = streaming.streaming_daily_sensor_means(spark, source, out_dir=out)
    assert got.count() == queries.daily_sensor_means(spark, source).count()


def test_codes_of_one_log_set_no_flag_of_another(spark):
    at = "timestamp'2015-01-01 06:00:00' as datetime, 1L as machineID"
    telemetry = spark.sql(f"select {at}, 1D volt, 1D rotate, 1D pressure, 1D vibration")
    row = events.daily_timeline(
        telemetry, spark.sql(f"select {at}, 'comp1' errorID"), spark.sql(f"select {at}, 'error3' comp"), spark.sql(f"select {at}, 'error1' failure")
    ).first()
    assert not any(v for k, v in row.asDict().items() if k.startswith(("error", "comp")))
