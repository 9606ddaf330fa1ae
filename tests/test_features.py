"""Rolling statistics and anomaly flags on constructed daily series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import features as fe


def _series(spark, values, machine=7, start=dt.date(2015, 3, 1), gaps=()):
    rows, d = [], start
    for v in values:
        while d in gaps:
            d += dt.timedelta(days=1)
        rows.append((machine, d, float(v)))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "machineID bigint, date date, s double")


@pytest.mark.parametrize(
    "n, mean, std, z, flag",
    [(7, 11.428571, 3.779645, 2.267787, 0), (8, 11.25, 3.535534, 2.474874, 1), (21, 10.476190, 2.182179, 4.364358, 1)],
)
def test_last_day_of_a_spike(spark, n, mean, std, z, flag):
    df = fe.sensor_anomalies(_series(spark, [10] * (n - 1) + [20]), sensors=["s"])
    last = df.orderBy(F.col("date").desc()).first()
    assert last.rolling_avg_21d_s == pytest.approx(mean, abs=1e-6)
    assert last.rolling_std_21d_s == pytest.approx(std, abs=1e-6)
    assert last.zscore_21d_s == pytest.approx(z, abs=1e-6)
    assert last.anomaly_flag_21d_s == flag


def test_window_is_calendar_range_and_backfills_deviation(spark):
    # a lone first day, then a 30-day gap, then a steady series
    gaps = {dt.date(2015, 3, 2) + dt.timedelta(days=i) for i in range(30)}
    df = fe.sensor_anomalies(_series(spark, [5, 1, 2, 3], gaps=gaps), sensors=["s"]).orderBy("date").collect()
    assert df[0].rolling_avg_21d_s == 5.0
    # the lone day's deviation is taken from the next day that has one
    assert df[0].rolling_std_21d_s == pytest.approx(df[2].rolling_std_21d_s)
    assert df[1].rolling_avg_21d_s == 1.0  # the old reading is outside the 21-day window


def test_flat_signal_is_not_an_anomaly(spark):
    df = fe.sensor_anomalies(_series(spark, [3.0] * 30), sensors=["s"]).collect()
    assert all(r.zscore_21d_s is None and r.anomaly_flag_21d_s == 0 for r in df)


def test_trailing_error_counts_cover_eight_dates(spark):
    rows = [(1, dt.date(2015, 1, 1) + dt.timedelta(days=i), 1, 0, 0, 0, 0) for i in range(10)]
    tl = spark.createDataFrame(rows, "machineID bigint, date date, error1 int, error2 int, error3 int, error4 int, error5 int")
    got = [r.error1_days for r in fe.trailing_error_counts(tl).orderBy("date").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7, 8, 8, 8]
