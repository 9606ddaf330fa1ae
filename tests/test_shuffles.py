"""Large tables are moved no more often than their aggregates and joins need."""

import os
import re

from pyspark.sql import functions as F

from fleetrisk.operators import lifecycle as lc
from fleetrisk.operators import prioritize as pr
from fleetrisk.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_and_daily_means_share_one_shuffle(spark, data_root):
    means = queries.daily_sensor_means(spark, os.path.join(data_root, "sf0.001"))
    assert len(re.findall(r"\bExchange ", _plan(means))) == 1


def test_install_dates_and_machine_days_share_one_shuffle(spark):
    held = spark.range(10).select(
        F.col("id").alias("machineID"), F.current_date().alias("date"), F.lit("comp1").alias("comp"), F.lit(3).alias("end"),
        F.lit("1").alias("component_instance"), F.concat("id", F.lit("-comp1-1")).alias("component_instance_id"),
    )
    state = pr.component_state_wide(pr.with_install_date(held))
    assert len(re.findall(r"\bExchange ", _plan(state))) == 1 and state.count() == 10


def test_the_panel_is_not_sent_to_every_executor(spark, data_root):
    flow = queries._flow(spark, os.path.join(data_root, "sf0.001"))
    panel, features = flow.panel.limit(5), flow.anomalies.limit(5)
    joined = _plan(lc.model_table(panel, features, flow.logs.machines))
    assert re.search(r"SortMergeJoin \[machineID#\d+L, date#\d+\]", joined)
