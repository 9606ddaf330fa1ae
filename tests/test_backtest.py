"""The backtest of the work list: fits of moving splits, and what counts as a hit."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import cox
from fleetrisk.plans import backtest
from fleetrisk.plans.flow import FleetFlow
from fleetrisk.plans.storage import read_table


def test_months_run_over_the_year():
    months = backtest.months_from(dt.date(2015, 11, 1), dt.date(2016, 2, 3))
    assert months == [dt.date(2015, 11, 1), dt.date(2015, 12, 1), dt.date(2016, 1, 1), dt.date(2016, 2, 1)]
    assert backtest.months_from(dt.date(2015, 7, 1), dt.date(2015, 6, 30)) == []


def test_hits_are_listed_machines_that_fail_one_or_two_days_later(spark):
    day = lambda n: dt.date(2015, 7, n)
    risk = spark.createDataFrame([(m, day(d)) for m in (1, 2, 3, 4) for d in (1, 2)], "machineID long, date date")
    lists = spark.createDataFrame([(1, day(1)), (2, day(1)), (1, day(2))], "machineID long, date date")
    fails = spark.createDataFrame([(1, "comp1", day(1)), (2, "comp1", day(3)), (2, "comp2", day(3)), (3, "comp1", day(2)), (4, "comp1", day(5))], "machineID long, comp string, date date")
    got = {r.date: (r.machines, r.failing, r.listed, r.hits) for r in backtest.count_hits(risk, lists, fails).collect()}
    assert got == {day(1): (4, 2, 2, 1), day(2): (4, 1, 1, 0)}


def test_backtest_fits_each_month_like_a_split_of_its_own(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01")
    rows = backtest.work_list_backtest(spark, source, scratch, top_n=2).orderBy("date").collect()
    assert len({r.split_date for r in rows}) > 1 and all(r.split_date == r.date.replace(day=1) - dt.timedelta(1) for r in rows)
    for r in rows:
        assert r.listed == min(2, r.machines) and max(0, r.listed + r.failing - r.machines) <= r.hits <= min(r.listed, r.failing)
    month = rows[-1].date.replace(day=1)
    model_table = read_table(spark, f"{scratch}/model_table")
    alone = FleetFlow(spark, source, split_date=str(month - dt.timedelta(1)), stages={"model_table": model_table})
    want = {(r.model_key, r.term): r.coef for r in alone.fit.coefficients.collect()}
    fits = read_table(spark, f"{scratch}/backtest/cox_fit").filter(F.col("month") == F.lit(month)).collect()
    assert {(r.comp, r.term): r.coef for r in fits} == pytest.approx(want, rel=1e-6, abs=1e-9)
    scores = read_table(spark, f"{scratch}/backtest/probabilities").filter(F.trunc("date", "month") == F.lit(month))
    single = cox.score(alone.fit, alone.held.filter(F.trunc("date", "month") == F.lit(month)))
    mine = {(r.machineID, r.date): r.p for r in single.filter("comp = 'comp2'").select("machineID", "date", F.col("comp2_failure_proba").alias("p")).collect()}
    assert all(r.comp2_failure_proba == pytest.approx(mine[r.machineID, r.date], abs=0.0101) for r in scores.collect())
