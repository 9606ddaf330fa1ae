"""Jobs that run on top of stored models: the morning's risk rows and calibrated probabilities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.columns import SPLIT_DATE, WINDOW_DAYS
from fleetrisk.operators import calibration as cal
from fleetrisk.operators import cox
from fleetrisk.operators import events as ev
from fleetrisk.operators import features as fe
from fleetrisk.operators import lifecycle as lc
from fleetrisk.operators import prioritize as pr
from fleetrisk.plans import jobs
from fleetrisk.plans.models import stored_models
from fleetrisk.plans.queries import CALIBRATION_STOP
from fleetrisk.plans.storage import read_table, stage_mark, stage_root, write_table
from fleetrisk.sources import clean_log, read_logs
from fleetrisk.sources.logs import usable


def _scored_day(spark: SparkSession, source_dir: str, root: str, day: dt.date, first: dt.date) -> DataFrame:
    """Every part in service on ``day`` with the scores of the stored models.

    Only the telemetry that the day's rolling window covers is read, and only
    the day's own rows of the panel are made."""
    raw = read_logs(spark, source_dir)
    since = lambda df, start: df.filter((F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(day + dt.timedelta(1))))
    recent = {"telemetry": since(raw.telemetry, day - dt.timedelta(WINDOW_DAYS - 1))}
    recent |= {name: since(getattr(raw, name), day) for name in ("errors", "maintenance", "failures")}
    today = {name: clean_log(name, df) for name, df in recent.items()}
    features = fe.sensor_anomalies(ev.daily_timeline(**today)).filter(F.col("date") == F.lit(day))
    parts = lc.covered_intervals(lc.component_instances(clean_log("maintenance", raw.maintenance), day), first)
    panel = lc.panel_of_day(parts, ev.failure_days(today["failures"]), day)
    rows = lc.model_table(panel, features, clean_log("machines", raw.machines))
    return cox.score(stored_models(spark, root), rows)


def risk_table_daily_append(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Score the newest telemetry day with the stored models and add it to the risk table.

    Returns the day's rows, one per machine; none if the day is not after
    ``split_date``.  The models are never fitted again, even when new logs have
    arrived since; only a first run, with nothing stored yet, builds the stages.
    The risk table has one partition per date and the job writes the newest
    alone, so other dates stay as they are and a second run changes nothing.

    Install dates reach back to earlier days.  They come from the table of the
    parts' first days, to which the job adds the parts that are new today."""
    root = stage_root(spark, source_dir, out_dir)
    if not stage_mark(spark, root, "risk"):
        jobs._risk(spark, source_dir, out_dir, split_date)
    risk = jobs.read_risk(spark, root)
    date = F.to_date("datetime")
    first, day = read_logs(spark, source_dir).telemetry.filter(usable("telemetry")).agg(F.min(date), F.max(date)).first()
    if day is None or day <= dt.date.fromisoformat(split_date):
        return risk.filter("false")
    days = spark.read.schema("component_instance_id string, install_date date").parquet(f"{root}/part_first_days")
    seen = days.filter(F.col("install_date") < F.lit(day))
    scored = _scored_day(spark, source_dir, root, day, first).join(seen, "component_instance_id", "left")
    scored = scored.withColumn("install_date", F.coalesce("install_date", F.lit(day)))
    write_table(scored, f"{root}/scored_day")
    scored = read_table(spark, f"{root}/scored_day")
    write_table(pr.risk_table(scored).select(risk.columns).sortWithinPartitions("machineID"), f"{root}/risk_table", ["date"], keep_others=True)
    new = scored.filter(F.col("install_date") == F.lit(day)).select("component_instance_id", "machineID", "comp", "install_date")
    write_table(new, f"{root}/part_first_days", ["install_date"], keep_others=True)
    return jobs.read_risk(spark, root).filter(F.col("date") == F.lit(day))


def calibrated_failure_risk(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, train_stop: str = SPLIT_DATE, calibration_stop: str = CALIBRATION_STOP
) -> DataFrame:
    """The chance of a failure within two days behind each ranking score.

    Models trained before ``train_stop`` score the rows up to
    ``calibration_stop``; how often each score was followed by a failure gives
    the returned table, one row per component and score.  It is written as
    ``calibration``, and all later rows with their calibrated probability as
    ``calibrated_scores``."""
    root = jobs.scored_stage(spark, source_dir, out_dir, train_stop)
    later = read_table(spark, f"{root}/model_table").filter(F.col("date") >= F.lit(train_stop).cast("date"))
    scores = cal.own_scores(cox.score(stored_models(spark, root), later))
    split = lc.split_train_calibration_test(scores, train_stop, calibration_stop)
    failures = ev.failure_days(clean_log("failures", read_logs(spark, source_dir).failures))
    write_table(cal.calibration_table(cal.with_outcome(split.filter("split = 'calibration'"), failures)), f"{root}/calibration")
    table = read_table(spark, f"{root}/calibration")
    write_table(cal.calibrated(split.filter("split = 'test'").drop("split"), table), f"{root}/calibrated_scores")
    return table
