"""Physical plans keep the hot paths in the JVM and push filters to the scans."""

import os

from fleetrisk.plans import queries
from fleetrisk.plans.flow import FleetFlow


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_pipeline_has_no_python_evaluation(spark, data_root):
    flow = FleetFlow(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(flow.model_table)
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_machine_filter_reaches_the_telemetry_scan(spark, data_root):
    df = queries.machine_window(spark, os.path.join(data_root, "sf0.01"), machine_id=10000000001, start_date="2015-03-01")
    plan = _plan(df)
    scan = plan[plan.index("telemetry.parquet]"):]
    pushed = scan[scan.index("PushedFilters: [") : scan.index("]", scan.index("PushedFilters: ["))]
    assert "EqualTo(machineID,10000000001)" in pushed


def test_telemetry_scan_reads_only_needed_columns(spark, data_root):
    flow = FleetFlow(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(flow.logs.telemetry.select("machineID"))
    assert "ReadSchema: struct<datetime:timestamp_ntz,machineID:bigint,volt" in plan  # dedupe needs the whole row
    scan = _plan(spark.read.parquet(os.path.join(data_root, "sf0.01", "telemetry.parquet")).select("machineID"))
    assert "ReadSchema: struct<machineID:bigint>" in scan
