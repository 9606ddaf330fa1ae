"""Jobs for maintenance planning: reliability report, service ages, spare parts and rule settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.operators import reliability as rel
from fleetrisk.operators import survival as sv
from fleetrisk.operators.rule_tuning import compare_anomaly_rules
from fleetrisk.plans.flow import FleetFlow
from fleetrisk.plans.storage import read_table, stage_root, write_table


def fleet_reliability_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly failure rates by model and component with all subtotals, written as ``reliability_report``."""
    flow, path = FleetFlow(spark, source_dir), f"{stage_root(spark, source_dir, out_dir)}/reliability_report"
    write_table(rel.reliability_report(flow.timeline, flow.logs.machines), path)
    return read_table(spark, path)


def replacement_age_tradeoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures and replacements to expect if parts were swapped at a given age."""
    return rel.replacement_ages(FleetFlow(spark, source_dir).maintenance_intervals_censored)


def spare_parts_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None, days_ahead: int = 30) -> DataFrame:
    """Failures to expect among the parts now in service, day by day.

    The fitted life of each model's components is written as ``part_life``."""
    flow, path = FleetFlow(spark, source_dir), f"{stage_root(spark, source_dir, out_dir)}/part_life"
    intervals = flow.maintenance_intervals_censored
    write_table(sv.weibull_fit(intervals, "time_between_maintenance", "fail_flag", ["model", "comp"]), path)
    running = rel.parts_in_service(flow.logs.maintenance, flow.logs.machines, flow.last_telemetry_time)
    return rel.expected_failures(read_table(spark, path), running, days_ahead)


def anomaly_rule_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """What other window lengths and thresholds of the anomaly rule would catch and falsely raise."""
    flow = FleetFlow(spark, source_dir)
    return compare_anomaly_rules(flow.timeline, flow.failure_days)
