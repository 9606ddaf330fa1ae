"""Reliability report, service ages, spare parts and rule settings on hand-built rows."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from builders import hourly, logs, ts
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENT_SENSOR, COMPONENTS, DAILY_MEAN_COLUMNS, anomaly_flag
from fleetrisk.operators import features as fe
from fleetrisk.operators import reliability as rel
from fleetrisk.operators import survival as sv
from fleetrisk.operators.rule_tuning import THRESHOLDS, WINDOWS, compare_anomaly_rules
from fleetrisk.plans.flow import FleetFlow


def test_report_counts_failures_and_planned_replacements_with_subtotals(spark):
    built = logs(
        spark,
        telemetry=[r for m in (1, 2, 3) for r in hourly(m, "2015-01-30T00:00", "2015-02-02T23:00")] + hourly(9, "2015-01-01T00:00", "2015-01-01T03:00"),
        maintenance=[(ts("2015-01-30T06:00"), 1, "comp1"), (ts("2015-01-31T06:00"), 1, "comp1"), (ts("2015-02-01T06:00"), 2, "comp3")],
        failures=[(ts("2015-01-31T06:00"), 1, "comp1"), (ts("2015-02-02T06:00"), 3, "comp1"), (ts("2015-03-02T06:00"), 3, "comp1")],
        machines=[(1, "model1", 3), (2, "model1", None), (3, "model2", 1)],
    )
    flow = FleetFlow(spark, logs=built)
    rows = rel.reliability_report(flow.timeline, built.machines).collect()
    got = {(r.month and r.month.month, r.model, r.comp): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 3 * 3 * 5  # machine 9 is not registered, March has no telemetry
    assert got[1, "model1", "comp1"] == (2, 4, 1, 1, 250.0, 4.0)
    assert got[2, "model1", "comp3"] == (2, 4, 0, 1, 0.0, None)
    assert got[None, None, "comp1"] == (3, 12, 2, 1, pytest.approx(1000 * 2 / 12), 6.0)
    assert got[None, None, None] == (3, 12, 2, 2, pytest.approx(1000 * 2 / 12), 6.0)
    assert rel.reliability_report(flow.timeline.limit(0), built.machines).count() == 0


def test_service_ages_follow_the_survival_curve(spark):
    rows = [("m", "c", t, f) for t, f in zip((2, 3, 3, 5, 6, 8), (1, 1, 1, 0, 1, 0))] + [("n", "c", 4, 0)]
    intervals = spark.createDataFrame(rows, "model string, comp string, time_between_maintenance long, fail_flag int")
    got = {(r.model, r.age_days): r for r in rel.replacement_ages(intervals).collect()}
    assert sorted(got) == [("m", d) for d in range(1, 9)] + [("n", d) for d in range(1, 5)]
    three = got["m", 3]
    assert (three.mean_days, three.failures_per_1000_days, three.replacements_per_1000_days) == pytest.approx((17 / 6, 176.470588, 352.941176))
    assert [got["m", d].at_risk for d in range(1, 9)] == [6, 6, 5, 3, 3, 2, 1, 1]
    assert [got["m", d].survival for d in range(1, 9)] == pytest.approx([1, 5 / 6, 0.5, 0.5, 0.5, 0.25, 0.25, 0.25])
    assert got["n", 4].failures_per_1000_days == 0 and got["n", 4].mean_days == 4


def test_spare_parts_forecast_sums_each_parts_chance(spark):
    put_in = [("2015-01-01T06:00", 1, "comp1"), ("2015-01-21T06:00", 1, "comp1"), ("2015-01-11T06:00", 2, "comp1"), ("2015-01-30T20:00", 2, "comp2")]
    built = logs(spark, maintenance=[(ts(t), m, c) for t, m, c in put_in], machines=[(1, "model1", 3), (2, "model1", 2)])
    running = rel.parts_in_service(built.maintenance, built.machines, F.lit(ts("2015-01-31T06:00")))
    assert {tuple(r) for r in running.collect()} == {("model1", "comp1", 10, 1), ("model1", "comp1", 20, 1)}
    fits = [("model1", "comp1", 40.0, 2.0), ("model1", "comp2", None, None), ("model2", "comp1", 30.0, 1.5)]
    found = rel.expected_failures(spark.createDataFrame(fits, "model string, comp string, lambda_ double, rho_ double"), running)
    got = {(r.model, r.comp, r.days_ahead): (r.in_service, r.expected_failures) for r in found.collect()}
    assert len(got) == 90
    for ahead in (1, 30):
        want = sum(1 - math.exp((a / 40) ** 2 - ((a + ahead) / 40) ** 2) for a in (10, 20))
        assert got["model1", "comp1", ahead] == (2, pytest.approx(want))
    assert got["model1", "comp2", 5] == (0, None) and got["model2", "comp1", 5] == (0, 0.0)


def test_rule_settings_equal_one_evaluation_each(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2015, 1, 1)
    days = [(m, start + dt.timedelta(d)) for m in (1, 2) for d in range(90) if rng.random() < 0.9]
    rows = [(m, d, *(rng.normal(100, 5, 4) + 25 * (rng.random(4) < 0.1)).tolist()) for m, d in days]
    timeline = spark.createDataFrame(rows, "machineID long, date date, " + ", ".join(f"{c} double" for c in DAILY_MEAN_COLUMNS))
    fails = {(int(m), c, start + dt.timedelta(int(d))) for m, c, d in zip(rng.integers(1, 4, 60), itertools.cycle(COMPONENTS[:3]), rng.integers(0, 95, 60))}
    fail_days = spark.createDataFrame(list(fails), "machineID long, comp string, date date")
    got = {(r.comp, r.window_days, r.threshold): tuple(r)[3:] for r in compare_anomaly_rules(timeline, fail_days).collect()}
    assert len(got) == 64
    near = lambda day, sign: [day + dt.timedelta(sign * n) for n in (1, 2)]
    for window, threshold in [(WINDOWS[0], THRESHOLDS[0]), (21, 2.3), (WINDOWS[-1], THRESHOLDS[1])]:
        anomalies = fe.sensor_anomalies(timeline, window_days=window, threshold=threshold).collect()
        for comp in COMPONENTS:
            flagged = {(r.machineID, r.date) for r in anomalies if r[anomaly_flag(COMPONENT_SENSOR[comp], window)]}
            mine = {(m, d) for m, c, d in fails if c == comp}
            hits = sum(any((m, n) in mine for n in near(d, 1)) for m, d in flagged)
            warned = sum(any((m, n) in flagged for n in near(d, -1)) for m, d in mine)
            shares = (hits / len(flagged) if flagged else None, warned / len(mine) if mine else None)
            assert got[comp, window, threshold] == (len(flagged), hits, len(mine), warned, *shares)
    assert compare_anomaly_rules(timeline.limit(0), fail_days.limit(0)).count() == 64
