"""Component lifetimes on one machine with hand-picked replacements and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import hourly, logs, ts
from fleetrisk.plans.flow import FleetFlow


@pytest.fixture(scope="module")
def flow(spark):
    lg = logs(
        spark,
        telemetry=hourly(1, "2015-01-01 00:00", "2015-01-09 23:00"),
        maintenance=[(ts(t), 1, "comp1") for t in
                     ("2014-12-30 06:00", "2015-01-03 06:00", "2015-01-06 06:00", "2015-01-06 18:00")],
        failures=[(ts("2015-01-06 06:00"), 1, "comp1"), (ts("2015-01-08 03:00"), 1, "comp1")],
        machines=[(1, "model1", 5)],
    )
    return FleetFlow(spark, logs=lg)


def test_failure_flag_is_one_or_null(flow):
    rows = flow.maintenance_flagged.orderBy("datetime").collect()
    assert [r.fail_flag for r in rows] == [None, None, 1, None]


def test_failure_gap_truncates_elapsed_days(flow):
    rows = flow.time_between_failures.collect()
    assert [(r.time_between_failures, r.next_failure_time) for r in rows] == [(1, ts("2015-01-08 03:00"))]


def test_maintenance_intervals_and_censoring(flow):
    got = [(r.time_between_maintenance, r.fail_flag) for r in flow.maintenance_intervals.orderBy("datetime").collect()]
    assert got == [(4, 0), (3, 1)]
    cen = [(r.time_between_maintenance, r.fail_flag) for r in flow.maintenance_intervals_censored.orderBy("datetime").collect()]
    assert cen == [(4, 0), (3, 1), (3, 0)]


def test_instances_days_and_failure_clock(flow):
    inst = {r.component_instance_id: r for r in flow.instances.collect()}
    assert sorted(inst) == ["1-comp1-1", "1-comp1-2", "1-comp1-3", "1-comp1-4"]
    days = {k: 0 for k in inst}
    for r in flow.panel.collect():
        days[r.component_instance_id] += 1
    assert days == {"1-comp1-1": 4, "1-comp1-2": 3, "1-comp1-3": 0, "1-comp1-4": 3}
    fails = sorted((r.component_instance_id, r.end) for r in flow.panel.filter("component_failure").collect())
    assert fails == [("1-comp1-2", 3), ("1-comp1-4", 2)]
    first = flow.panel.filter(F.col("component_instance_id") == "1-comp1-2").orderBy("date").first()
    assert (first.date, first.start, first.end) == (dt.date(2015, 1, 4), 0, 1)


def test_coverage_filter_and_model_table(flow):
    covered = flow.covered
    assert {r.component_instance_id for r in covered.collect()} == {"1-comp1-2", "1-comp1-4"}
    assert flow.model_table.count() == 6
