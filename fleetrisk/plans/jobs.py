"""Stage jobs: each writes its tables and returns a small summary.

The flow runs as four stages, each reading the previous stage's written
tables, so a stage never re-derives its input from the raw logs and a
stopped run resumes from the last completed stage:

1. :func:`eda_tables_build`     logs -> shares, failure gaps, intervals, daily timeline
2. :func:`model_table_build`    timeline + logs -> anomaly features, panel, model table
3. :func:`cox_training_scoring` model table -> coefficients, baseline, status, scored rows
4. :func:`fleet_risk_ranking`   scored rows -> risk table -> ranked work list

Outputs go under :func:`fleetrisk.plans.storage.stage_root`.  Writing a
stage table is also where lineage is cut: downstream stages read files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.columns import COMPONENTS, SPLIT_DATE
from fleetrisk.operators import distributions as dist
from fleetrisk.operators import drilldown as dd
from fleetrisk.operators import events as ev
from fleetrisk.operators import prioritize as pr
from fleetrisk.operators import survival as sv
from fleetrisk.plans import queries as q
from fleetrisk.plans.flow import FleetFlow
from fleetrisk.plans.models import category_levels
from fleetrisk.plans.storage import fingerprint, input_signature, mark_stage, read_table, stage_mark, stage_root, write_table
from fleetrisk.sources import LOG_NAMES, clean_log, ingest_counts, quarantine, read_logs
from fleetrisk.sources.csv import compare_rows, inferred_types, read_csv, read_records, typed_records, write_csv
from fleetrisk.sources.logs import log_path

SUMMARY_SCHEMA = T.StructType([T.StructField("output", T.StringType()), T.StructField("row_count", T.LongType())])

EDA_TABLES = (
    "failure_share_by_component",
    "failure_share_by_machine",
    "time_between_failures",
    "maintenance_intervals",
    "daily_timeline",
)
MODEL_TABLES = ("sensor_anomalies", "component_day_failures", "model_table")
SCORING_TABLES = ("cox_fit", "cox_baseline_hazard", "cox_fit_status", "score_components")
EXPORTED = (*EDA_TABLES, "model_table", "score_components", "risk_table")
STAGES = ("eda", "model", "scoring", "risk")


def _root(spark, source_dir, out_dir):
    return stage_root(spark, source_dir, out_dir)


def _key(spark, source_dir, stage, split_date=SPLIT_DATE) -> str:
    """The input files of a stage and the parameters that matter to it."""
    files = input_signature(spark, [log_path(source_dir, n) for n in LOG_NAMES])
    return fingerprint(files, *([split_date] if stage in ("scoring", "risk") else []))


def _start(spark, root, stage) -> None:
    for later in STAGES[STAGES.index(stage):]:
        if stage_mark(spark, root, later):
            mark_stage(spark, root, later, "")


def _write_all(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    counts = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        write_table(df, path)
        counts.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)


def raw_log_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the five logs with declared schemas and write clean tables plus a
    quarantine of rows without machine or timestamp; returns the counts."""
    root = _root(spark, source_dir, out_dir)
    raw = read_logs(spark, source_dir)
    quar = None
    for name, df in raw.items():
        write_table(clean_log(name, df), f"{root}/clean/{name}")
        qn = quarantine(name, df)
        quar = qn if quar is None else quar.unionByName(qn)
    write_table(quar, f"{root}/clean/quarantine")
    frames = [ingest_counts(n, df) for n, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    write_table(out, f"{root}/clean/ingest_counts")
    return read_table(spark, f"{root}/clean/ingest_counts")


def eda_tables_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 1: failure shares, failure gaps, maintenance intervals and the daily timeline."""
    root, key = _root(spark, source_dir, out_dir), _key(spark, source_dir, "eda")
    _start(spark, root, "eda")
    flow = FleetFlow(spark, source_dir)
    summary = _write_all(
        spark,
        root,
        {
            "failure_share_by_component": ev.failure_share(flow.logs.failures, "failure"),
            "failure_share_by_machine": ev.failure_share(flow.logs.failures, "machineID"),
            "time_between_failures": flow.time_between_failures,
            "maintenance_intervals": flow.maintenance_intervals,
            "daily_timeline": flow.timeline,
        },
    )
    mark_stage(spark, root, "eda", key)
    return summary


def model_table_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage 2: anomaly features, the instance-day panel and the model table,
    starting from the written daily timeline (built first when absent)."""
    root = _root(spark, source_dir, out_dir)
    key = _key(spark, source_dir, "model")
    if stage_mark(spark, root, "eda") != key:
        eda_tables_build(spark, source_dir, out_dir)
    _start(spark, root, "model")
    flow = FleetFlow(spark, source_dir, stages={"daily_timeline": read_table(spark, f"{root}/daily_timeline")})
    summary = _write_all(spark, root, {"sensor_anomalies": flow.anomalies, "component_day_failures": flow.panel})
    staged = FleetFlow(
        spark,
        source_dir,
        stages={
            "sensor_anomalies": read_table(spark, f"{root}/sensor_anomalies"),
            "component_day_failures": read_table(spark, f"{root}/component_day_failures"),
        },
    )
    summary = summary.unionByName(_write_all(spark, root, {"model_table": staged.model_table}))
    mark_stage(spark, root, "model", key)
    return summary


def model_stage(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> str:
    """The folder of the model stage, built first when it does not match the input."""
    root = _root(spark, source_dir, out_dir)
    if stage_mark(spark, root, "model") != _key(spark, source_dir, "model"):
        model_table_build(spark, source_dir, out_dir)
    return root


def _scoring(spark: SparkSession, source_dir: str, out_dir: str | None, split_date: str) -> str:
    root, key = model_stage(spark, source_dir, out_dir), _key(spark, source_dir, "scoring", split_date)
    _start(spark, root, "scoring")
    flow = FleetFlow(spark, source_dir, split_date=split_date,
                     stages={"model_table": read_table(spark, f"{root}/model_table")})
    fit = flow.fit
    status = fit.coefficients.groupBy("model_key").agg(F.first("iterations").alias("iterations"),
                                                        F.first("status").alias("status"))
    _write_all(
        spark,
        root,
        {
            "cox_fit": fit.coefficients,
            "cox_design": fit.design,
            "cox_baseline_hazard": fit.baseline,
            "cox_fit_status": status,
            "cox_levels": category_levels(spark, fit),
            "score_components": flow.scored,
        },
    )
    mark_stage(spark, root, "scoring", key)
    return root


def scored_stage(spark: SparkSession, source_dir: str, out_dir: str | None = None, split_date: str = SPLIT_DATE) -> str:
    """The folder of the scoring stage, built first when it does not match the input."""
    root, key = _root(spark, source_dir, out_dir), _key(spark, source_dir, "scoring", split_date)
    return root if stage_mark(spark, root, "scoring") == key else _scoring(spark, source_dir, out_dir, split_date)


def cox_training_scoring(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Stage 3: split the model table, fit one Cox model per component, score
    every held-out row; returns the scored rows' per-component columns."""
    root = _scoring(spark, source_dir, out_dir, split_date)
    return read_table(spark, f"{root}/score_components").select(
        "component_instance_id", "date", "machineID", *q.HAZARD, *q.PROBA
    )


def _risk(spark: SparkSession, source_dir: str, out_dir: str | None = None, split_date: str = SPLIT_DATE) -> DataFrame:
    """The written risk table, built first when it does not match the input."""
    root, key = scored_stage(spark, source_dir, out_dir, split_date), _key(spark, source_dir, "scoring", split_date)
    if stage_mark(spark, root, "risk") != key:
        _start(spark, root, "risk")
        scored = read_table(spark, f"{root}/score_components")
        risk = pr.risk_table(pr.with_install_date(scored)).hint("rebalance", "date").sortWithinPartitions("date", "machineID")
        write_table(risk, f"{root}/risk_table", ["date"])
        write_table(pr.component_install_date(scored).hint("rebalance", "install_date"), f"{root}/part_first_days", ["install_date"])
        mark_stage(spark, root, "risk", key)
    return read_risk(spark, root)


def read_risk(spark: SparkSession, root: str) -> DataFrame:
    """The written risk table, one partition per date."""
    schema = pr.risk_table(pr.with_install_date(read_table(spark, f"{root}/score_components"))).schema
    return spark.read.schema(schema).parquet(f"{root}/risk_table").select(schema.names)


def fleet_risk_ranking(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    date=None,
    top_n: int = 10,
    split_date: str = SPLIT_DATE,
    resume: bool = True,
) -> DataFrame:
    """The end-to-end job: every stage, the risk table and the ranked list.

    With ``resume``, stages built from the same input files and parameters are
    not rerun, so a job stopped at any point continues from its last completed
    stage, and changed input or another split date gives a new ranking.
    """
    root = _root(spark, source_dir, out_dir)
    if not resume:
        _start(spark, root, "eda")
    risk = _risk(spark, source_dir, out_dir, split_date)
    # without held-out rows every date, the split date too, has an empty list
    when = date if date is not None else q._value(risk.agg(F.max("date"))) or split_date
    ranked_path = f"{root}/ranked/{when}_{top_n}"
    write_table(pr.top_machines(risk, when, top_n, "max"), ranked_path)
    return read_table(spark, ranked_path).orderBy("rank")


def csv_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the derived tables as headed CSV, the form in which other tools take them.

    Every table goes to ``csv/<name>``, replaces its earlier export and is read
    back: the result has one row per table with the rows that came back and
    the rows that came back changed."""
    risk = _risk(spark, source_dir, out_dir)
    root, rows = _root(spark, source_dir, out_dir), []
    for name in EXPORTED:
        table, path = risk if name == "risk_table" else read_table(spark, f"{root}/{name}"), f"{root}/csv/{name}"
        write_csv(table, path)
        rows.append((name, *compare_rows(table, read_csv(spark, path, table.schema))))
    return spark.createDataFrame(rows, "output string, row_count bigint, rows_changed bigint")


def csv_log_ingest(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the five logs from headed CSV files ``<csv_dir>/<name>.csv`` without declared types.

    The types are inferred from all records.  Records with a wrong number of
    fields or a value that does not fit its column go to ``csv_quarantine`` with
    their original text, all others to one typed table per log under
    ``typed``.  Returns one row per table and column."""
    out, broken = None, None
    for name in LOG_NAMES:
        records = read_records(spark, log_path(csv_dir, name, "csv"))
        types = inferred_types(records)
        rows = typed_records(records, types)
        write_table(rows.filter("broken is null").select("row.*"), f"{out_dir}/typed/{name}")
        mine = rows.filter("broken is not null").select(F.lit(name).alias("table_name"), F.col("broken").alias("reason"), "record")
        broken = mine if broken is None else broken.unionAll(mine)
    write_table(broken, f"{out_dir}/csv_quarantine", ["table_name"])
    left = dict(spark.read.schema(broken.schema).parquet(f"{out_dir}/csv_quarantine").groupBy("table_name").count().collect())
    for name in LOG_NAMES:
        table = read_table(spark, f"{out_dir}/typed/{name}")
        n, bad = F.count("*"), F.lit(left.get(name, 0)).cast("long")
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("column_type"), F.count(c).alias("n_filled")) for c, t in table.dtypes])
        mine = table.agg(columns.alias("columns"), n.alias("rows_out")).select(
            F.lit(name).alias("table_name"), F.inline("columns"), (F.col("rows_out") + bad).alias("rows_in"), bad.alias("rows_quarantined"), "rows_out"
        )
        out = mine if out is None else out.unionAll(mine)
    return out


def survival_eda_fits(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weibull fits per machine model with their curves, and the duration
    summaries (box statistics, histogram, density); returns the fits."""
    root = _root(spark, source_dir, out_dir)
    flow = FleetFlow(spark, source_dir)
    intervals = flow.maintenance_intervals
    write_table(sv.weibull_fit(intervals, "time_between_maintenance", "fail_flag", ["model"]), f"{root}/weibull_fit")
    fits = read_table(spark, f"{root}/weibull_fit")
    gaps = flow.time_between_failures
    write_table(sv.weibull_curves(fits, ["model"]), f"{root}/weibull_curves")
    write_table(dist.box_stats(q._box_input(flow), "value", ["measure", "category"]), f"{root}/duration_box_stats")
    write_table(dist.histogram(gaps, "time_between_failures"), f"{root}/duration_histogram")
    width = dist.auto_bin_width(gaps, "time_between_failures")
    write_table(dist.kernel_density(gaps, "time_between_failures", bin_width=width), f"{root}/duration_density")
    return fits.select("model", "n", "n_events", "lambda_", "rho_", "log_likelihood")


def machine_drilldown(
    spark: SparkSession, source_dir: str, machine_id=None, as_of=None, out_dir: str | None = None
) -> DataFrame:
    """Per-component status of one machine as of a date, from its latest risk
    row on or before it.  The error counts, signal series and event markers
    of the same view are written to ``drilldown/<machine>_<date>``.

    Defaults: the lowest machine id of the risk table and its last date."""
    risk = _risk(spark, source_dir, out_dir)
    machine_id = machine_id if machine_id is not None else q._default_machine(risk)
    when = as_of if as_of is not None else q._value(risk.agg(F.max("date"))) or SPLIT_DATE
    mine = risk.filter(F.col("machineID") == F.lit(machine_id))
    write_table(dd.drilldown_panels(mine, when), f"{_root(spark, source_dir, out_dir)}/drilldown/{machine_id}_{when}")
    return pr.component_cards(pr.latest_rows(mine, when)).select(
        "machineID", "comp", F.col("row_date").alias("as_of_row_date"), "failure_proba",
        "component_instance", "install_date", "days_running",
    )


def drilldown_panels(spark: SparkSession, source_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Error counts, signal series and event markers of every machine up to a
    date, by default the last one of the risk table."""
    risk = _risk(spark, source_dir, out_dir)
    return dd.drilldown_panels(risk, as_of if as_of is not None else q._value(risk.agg(F.max("date"))) or SPLIT_DATE)


__all__ = [
    "COMPONENTS",
    "LOG_NAMES",
    "cox_training_scoring",
    "csv_export",
    "csv_log_ingest",
    "drilldown_panels",
    "eda_tables_build",
    "fleet_risk_ranking",
    "machine_drilldown",
    "model_table_build",
    "raw_log_ingest",
    "survival_eda_fits",
]
