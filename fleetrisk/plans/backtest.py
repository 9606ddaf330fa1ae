"""How the daily work list would have done on past days.

For every month the component models are fitted on what was known before it,
each of its days is ranked, and the listed machines that fail soon after are
counted.  The training rows of one month contain those of all months before, so
the models of all months are fitted together: rows are collapsed once, with the
period they fall in, and every pass over them serves every model.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.columns import PENALIZER
from fleetrisk.operators import cox
from fleetrisk.operators import events as ev
from fleetrisk.operators import lifecycle as lc
from fleetrisk.operators import prioritize as pr
from fleetrisk.operators.calibration import with_outcome
from fleetrisk.plans import jobs
from fleetrisk.plans.storage import read_table, write_table
from fleetrisk.sources import clean_log, read_logs
from fleetrisk.sources.logs import usable

FIRST_MONTH = "2015-07-01"


def months_from(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to the one of ``last``."""
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(max(0, count))]


def fit_months(model_table: DataFrame, months: list[dt.date], penalizer: float = PENALIZER) -> cox.CoxFit:
    """One family of component models per month, keyed ``<month>/<component>``.

    A month's models are trained on the rows before the last day of the month
    before it, as a single split on that day would do.  The anomaly flags are lagged
    once for all; a part's first rows count as not anomalous."""
    splits = [m - dt.timedelta(1) for m in months]
    period = sum((F.when(F.col("date") >= F.lit(s), 1).otherwise(0) for s in splits), F.lit(0))
    rows = lc.lagged_features(lc.train_rows(model_table, splits[-1])).withColumn("period", period)
    specs = [replace(s, key=f"{m}/{s.key}", below=("period", i + 1)) for i, m in enumerate(months) for s in cox.component_specs()]
    return cox.fit_cox(rows, specs, penalizer=penalizer)


def score_months(fit: cox.CoxFit, model_table: DataFrame, months: list[dt.date]) -> DataFrame:
    """The rows of every month, each scored by its own month's models."""
    out = None
    for month in months:
        mine = cox.pick_models(fit, {s.key: s.key.split("/")[1] for s in fit.specs if s.key.startswith(f"{month}/")})
        scored = cox.score(mine, model_table.filter(F.trunc("date", "month") == F.lit(month)))
        out = scored if out is None else out.unionByName(scored)
    return out


def count_hits(risk: DataFrame, lists: DataFrame, fail_days: DataFrame) -> DataFrame:
    """Per date of ``risk``: its machines, those that fail one or two days later,
    and how many machines are on the date's work list and fail."""
    soon = lambda rows: with_outcome(rows, fail_days, keys=("machineID",))
    days = soon(risk).groupBy("date").agg(F.count("*").alias("machines"), F.sum("failed").cast("long").alias("failing"))
    listed = soon(lists).groupBy("date").agg(F.count("*").alias("listed"), F.sum("failed").cast("long").alias("hits"))
    return days.join(listed, "date")


def work_list_backtest(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, first_month: str = FIRST_MONTH, top_n: int = 10
) -> DataFrame:
    """One row per day that could be ranked, from ``first_month`` to two days before the last telemetry day.

    The coefficients of every month with the state of their fit are written as
    ``backtest/cox_fit``, every day's work list as ``backtest/work_lists``."""
    root = jobs.model_stage(spark, source_dir, out_dir)
    logs = read_logs(spark, source_dir)
    last = logs.telemetry.filter(usable("telemetry")).agg(F.max(F.to_date("datetime"))).first()[0]
    months = months_from(dt.date.fromisoformat(first_month), last) if last else []
    if not months:
        return spark.createDataFrame([], "date date, split_date date, machines bigint, failing bigint, listed bigint, hits bigint")
    used = sorted({c for s in cox.component_specs() for c in s.columns()})
    rows = read_table(spark, f"{root}/model_table").select("component_instance_id", "machineID", "comp", "date", "start", "end", *used)
    fit = fit_months(rows, months)
    key = F.split("model_key", "/")
    coefficients = fit.coefficients.withColumns({"month": key[0].cast("date"), "comp": key[1]}).drop("model_key")
    write_table(coefficients, f"{root}/backtest/cox_fit")
    write_table(pr.component_probabilities_wide(score_months(fit, rows, months)), f"{root}/backtest/probabilities")
    risk = read_table(spark, f"{root}/backtest/probabilities")
    write_table(pr.ranking_all_dates(risk, top_n), f"{root}/backtest/work_lists")
    failures = ev.failure_days(clean_log("failures", logs.failures)).filter(F.col("comp").isin(list(jobs.COMPONENTS)))
    hits = count_hits(risk, read_table(spark, f"{root}/backtest/work_lists"), failures)
    return hits.filter(F.col("date") <= F.lit(last - dt.timedelta(2))).select(
        "date", F.date_sub(F.trunc("date", "month"), 1).alias("split_date"), "machines", "failing", "listed", "hits"
    )
