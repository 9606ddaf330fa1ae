"""Ready-to-run queries over a folder of fleet logs.

Each function takes a session and the folder holding ``telemetry``,
``errors``, ``maintenance``, ``failures`` and ``machines`` (Parquet by
default) and returns a lazy DataFrame with the documented columns.
Parameters have defaults; where a default depends on the data (a machine,
a date) it is resolved with one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.columns import (
    ANOMALY_FLAG_COLUMNS,
    COMPONENTS,
    DAILY_MEAN_COLUMNS,
    ERROR_CODES,
    SPLIT_DATE,
    rolling_avg,
    rolling_std,
    zscore,
)
from fleetrisk.functions import round_to_step as round_step
from fleetrisk.operators import cox
from fleetrisk.operators import distributions as dist
from fleetrisk.operators import events as ev
from fleetrisk.operators import evaluation
from fleetrisk.operators import features as fe
from fleetrisk.operators import lifecycle as lc
from fleetrisk.operators import prioritize as pr
from fleetrisk.operators import signatures
from fleetrisk.operators import survival as sv
from fleetrisk.plans.flow import FleetFlow
from fleetrisk.sources import LOG_NAMES, ingest_counts, read_logs

PANEL = list(lc.PANEL_COLUMNS)
PROBA = [f"{c}_failure_proba" for c in COMPONENTS]
HAZARD = [f"{c}_partial_hazard" for c in COMPONENTS]
CALIBRATION_STOP = "2015-09-30"


def _flow(spark, source_dir, **kw) -> FleetFlow:
    return FleetFlow(spark, source_dir, **kw)


def _value(df: DataFrame):
    """The single value of a one-row, one-column result."""
    row = df.first()
    return None if row is None else row[0]


def _default_machine(df: DataFrame):
    return _value(df.agg(F.min("machineID")))


def _default_first_date(df: DataFrame, machine_id):
    return _value(df.filter(F.col("machineID") == F.lit(machine_id)).agg(F.min("date")))


# --- ingest and event tables ---------------------------------------------------------


def log_ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, repeated, quarantined and kept per log (no tables written)."""
    raw = read_logs(spark, source_dir)
    frames = [ingest_counts(n, df) for n, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_sensor_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.daily_sensor_means(_flow(spark, source_dir).readings)


def daily_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).timeline


def failure_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).failure_days


def failures_for_component(spark: SparkSession, source_dir: str, machine_id=None, comp=None) -> DataFrame:
    """Defaults: the lowest machine id with a failure and its first component by name."""
    flow = _flow(spark, source_dir)
    days = flow.failure_days
    if machine_id is None:
        machine_id = _default_machine(days)
    if comp is None:
        comp = _value(days.filter(F.col("machineID") == F.lit(machine_id)).agg(F.min("comp")))
    return ev.failures_for_component(days, machine_id, comp)


def failure_share_by_component(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.failure_share(_flow(spark, source_dir).logs.failures, "failure")


def failure_share_by_machine(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.failure_share(_flow(spark, source_dir).logs.failures, "machineID")


def maintenance_failure_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).maintenance_flagged.select("datetime", "machineID", "comp", "fail_flag")


def with_machine_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    lg = _flow(spark, source_dir).logs
    return ev.with_machine_attributes(lg.maintenance, lg.machines).select("datetime", "machineID", "comp", "model", "age")


def time_between_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).time_between_failures


def error_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per failure, whole days since each error code last fired on the machine.

    Quantifies how far ahead of a failure each error code gives warning: a
    code that reliably fires a day or two before failures is a candidate
    feature or alert.
    """
    logs = _flow(spark, source_dir).logs
    return ev.error_lead_times(logs.failures, logs.errors)


def maintenance_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).maintenance_intervals


def maintenance_intervals_censored(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).maintenance_intervals_censored


def daily_event_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.daily_event_flags(_flow(spark, source_dir).logs.errors, "errorID", ERROR_CODES)


def observation_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    lg = _flow(spark, source_dir).logs
    return ev.observation_bounds(
        {"telemetry": lg.telemetry, "errors": lg.errors, "maintenance": lg.maintenance, "failures": lg.failures}
    )


# --- features -------------------------------------------------------------------------


def rolling_sensor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return fe.rolling_sensor_stats(_flow(spark, source_dir).timeline, keep_input=False)


def sensor_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = [c for s in DAILY_MEAN_COLUMNS for c in (zscore(s), f"anomaly_flag_21d_{s}")]
    return _flow(spark, source_dir).anomalies.select("machineID", "date", *cols)


def anomaly_machine_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return fe.anomaly_machine_days(_flow(spark, source_dir).anomalies)


def trailing_error_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fe.trailing_error_counts(_flow(spark, source_dir).timeline)


def event_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    return fe.event_markers(_flow(spark, source_dir).timeline)


def round_to_step(spark: SparkSession, source_dir: str) -> DataFrame:
    means = daily_sensor_means(spark, source_dir)
    return means.select("machineID", "date", *[round_step(c).alias(c) for c in DAILY_MEAN_COLUMNS])


def machine_window(spark: SparkSession, source_dir: str, machine_id=None, start_date=None) -> DataFrame:
    """Defaults: the lowest machine id and its first telemetry day."""
    tl = _flow(spark, source_dir).timeline
    if machine_id is None:
        machine_id = _default_machine(tl)
    if start_date is None:
        start_date = _default_first_date(tl, machine_id)
    return fe.machine_window(tl, machine_id, start_date)


def machine_feature_window(spark: SparkSession, source_dir: str, machine_id=None, start_date=None) -> DataFrame:
    """Defaults: the lowest machine id and its first telemetry day."""
    flow = _flow(spark, source_dir)
    tl = flow.timeline
    if machine_id is None:
        machine_id = _default_machine(tl)
    if start_date is None:
        start_date = _default_first_date(tl, machine_id)
    cols = ["machineID", "date"]
    for i, s in enumerate(DAILY_MEAN_COLUMNS):
        cols += [s]
        if i == 0:
            cols += [rolling_avg(s), rolling_std(s)]
        cols += [zscore(s), f"anomaly_flag_21d_{s}"]
    return fe.machine_window(flow.anomalies, machine_id, start_date).select(*cols)


def pre_failure_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = _flow(spark, source_dir)
    return fe.pre_failure_windows(flow.failure_days, flow.anomalies)


def failure_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which anomalies and error codes announce each component's failures, and how early."""
    flow = _flow(spark, source_dir)
    return signatures.failure_signatures(fe.pre_failure_windows(flow.failure_days, flow.anomalies), flow.anomalies)


# --- lifecycle -------------------------------------------------------------------------


def component_instances(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).instances


def instance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return lc.instance_days(_flow(spark, source_dir).instances)


def component_day_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).panel


def covered_instances(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).covered


def instance_ever_failed(spark: SparkSession, source_dir: str) -> DataFrame:
    return lc.instance_ever_failed(_flow(spark, source_dir).panel)


MODEL_TABLE_COLUMNS = [
    "component_instance_id", "date", "machineID", "comp", "start", "end", "component_failure",
    *[f"{c}_failure" for c in COMPONENTS], *ANOMALY_FLAG_COLUMNS, "model", "age",
]


def model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling table's key, clock, event and covariate columns (the
    full table, with every timeline and rolling column, is ``FleetFlow.model_table``)."""
    return _flow(spark, source_dir).model_table.select(*MODEL_TABLE_COLUMNS)


def split_train_test(spark: SparkSession, source_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    mt = _flow(spark, source_dir).model_table
    return lc.split_train_test(mt, split_date).select("component_instance_id", "date", "machineID", "split")


def split_train_calibration_test(
    spark: SparkSession, source_dir: str, train_stop: str = SPLIT_DATE, calibration_stop: str = CALIBRATION_STOP
) -> DataFrame:
    mt = _flow(spark, source_dir).model_table
    return lc.split_train_calibration_test(mt, train_stop, calibration_stop).select(
        "component_instance_id", "date", "machineID", "split"
    )


def lagged_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).lagged.select("component_instance_id", "date", *ANOMALY_FLAG_COLUMNS)


def component_install_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.component_install_date(_flow(spark, source_dir).held)


# --- univariate survival ------------------------------------------------------------------


def _intervals(spark, source_dir):
    return _flow(spark, source_dir).maintenance_intervals


def weibull_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    fits = sv.weibull_fit(_intervals(spark, source_dir), "time_between_maintenance", "fail_flag", ["model"])
    return fits.select("model", "n", "n_events", "lambda_", "rho_", "log_likelihood", "status")


def weibull_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    fits = sv.weibull_fit(_intervals(spark, source_dir), "time_between_maintenance", "fail_flag", ["model"])
    return sv.weibull_curves(fits, ["model"])


def kaplan_meier(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.kaplan_meier(_intervals(spark, source_dir), "time_between_maintenance", "fail_flag", ["model"])


def nelson_aalen(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.nelson_aalen(_intervals(spark, source_dir), "time_between_maintenance", "fail_flag", ["model"])


def nelson_aalen_simple(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.nelson_aalen(
        _intervals(spark, source_dir), "time_between_maintenance", "fail_flag", ["model"], tie_corrected=False
    )


# --- Cox models ----------------------------------------------------------------------------------


def cox_design(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).fit.design


def cox_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).fit.coefficients.select("model_key", "term", "coef", "se", "p", "iterations", "status")


def cox_fit_own_risk_set(spark: SparkSession, source_dir: str) -> DataFrame:
    fit = _flow(spark, source_dir, risk_set="own").fit
    return fit.coefficients.select("model_key", "term", "coef", "se", "p", "iterations", "status")


def cox_baseline_hazard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).fit.baseline


def cox_top_predictors(spark: SparkSession, source_dir: str, top_n: int = 20) -> DataFrame:
    return cox.top_predictors(_flow(spark, source_dir).fit.coefficients, top_n)


def _long_per_model(scored: DataFrame, suffix: str, name: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("model_key"), F.col(f"{c}{suffix}").alias(name)) for c in COMPONENTS])
    return scored.select("component_instance_id", "date", F.inline(pairs))


def cox_partial_hazard(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = _flow(spark, source_dir)
    return _long_per_model(flow.held.select("component_instance_id", "date", *cox.partial_hazard_columns(flow.fit)),
                           "_partial_hazard", "partial_hazard")


def baseline_hazard_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = _flow(spark, source_dir)
    keys = list(COMPONENTS)
    asof = cox.baseline_asof(flow.fit.baseline, flow.held, keys)
    rows = flow.held.select(
        "component_instance_id", "date", "end", F.explode(F.array(*[F.lit(k) for k in keys])).alias("model_key")
    )
    return rows.join(F.broadcast(asof), ["model_key", "end"], "left").select(
        "component_instance_id", "date", "model_key", "end", F.coalesce(F.col("h0"), F.lit(0.0)).alias("h0")
    )


def failure_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return _long_per_model(_flow(spark, source_dir).scored, "_failure_proba", "failure_proba")


def score_components(spark: SparkSession, source_dir: str) -> DataFrame:
    sc = _flow(spark, source_dir).scored
    return sc.select("component_instance_id", "date", "machineID", "comp", *HAZARD, *PROBA,
                     *[c for c in sc.columns if c not in {"component_instance_id", "date", "machineID", "comp", *HAZARD, *PROBA}])


def held_out_concordance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concordance of each component model's partial hazard on the held-out rows.

    Judges the ranking with the logs alone: at every clock value, does the
    part that fails carry a higher score than the parts at risk that do not?
    Each model is judged on the rows and event it was trained on.
    """
    flow = _flow(spark, source_dir)
    return evaluation.concordance(flow.scored, cox.component_specs(flow.risk_set))


def cox_static_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-fixed Cox model per component, one row per installed part.

    Each part seen in training contributes its whole training life
    ``(0, last clock]``, the event ``ever failed in training`` and time-fixed
    covariates: machine age and model, and the share of its training days
    flagged anomalous on the component's sensor.
    """
    flow = _flow(spark, source_dir)
    parts = flow.lagged.groupBy("component_instance_id", "comp").agg(
        F.max("end").alias("end"),
        F.max(F.col("component_failure").cast("int")).alias("failed"),
        F.first("age").alias("age"),
        F.first("model").alias("model"),
        *[F.avg(c).alias(f"share_{c}") for c in ANOMALY_FLAG_COLUMNS],
    ).withColumn("start", F.lit(0))
    from fleetrisk.columns import COMPONENT_FLAG

    specs = [
        cox.ModelSpec(c, "failed", ["age", f"share_{COMPONENT_FLAG[c]}"], only=("comp", c))
        for c in COMPONENTS
    ]
    fit = cox.fit_cox(parts, specs, penalizer=flow.penalizer)
    return fit.coefficients.select("model_key", "term", "coef", "se", "p", "iterations", "status")


# --- machine-day views and rankings --------------------------------------------------------


def component_probabilities_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.component_probabilities_wide(_flow(spark, source_dir).scored)


def machine_day_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    out = pr.machine_day_distinct(_flow(spark, source_dir).scored)
    lead = ["machineID", "date", "model", "age", *HAZARD]
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def component_state_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.component_state_wide(pr.with_install_date(_flow(spark, source_dir).held)).select(
        "machineID", "date",
        *[F.col(f"end_{c}").cast("int").alias(f"end_{c}") for c in COMPONENTS],
        *[f"component_instance_{c}" for c in COMPONENTS],
        *[f"component_install_date_{c}" for c in COMPONENTS],
    )


def risk_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flow(spark, source_dir).risk.orderBy("machineID", "date")


def _risk_date(flow: FleetFlow, date):
    return date if date is not None else _value(flow.risk.agg(F.max("date")))


def top_machines_by_max_risk(spark: SparkSession, source_dir: str, date=None, top_n: int = 10) -> DataFrame:
    flow = _flow(spark, source_dir)
    flow.risk.persist()  # read for the default date, then ranked
    return pr.top_machines(flow.risk, _risk_date(flow, date), top_n, "max")


def top_machines_by_mean_risk(spark: SparkSession, source_dir: str, date=None, top_n: int = 10) -> DataFrame:
    flow = _flow(spark, source_dir)
    flow.risk.persist()  # read for the default date, then ranked
    return pr.top_machines(flow.risk, _risk_date(flow, date), top_n, "mean")


def risk_ranking_all_dates(spark: SparkSession, source_dir: str, top_n: int = 10) -> DataFrame:
    return pr.ranking_all_dates(_flow(spark, source_dir).risk, top_n)


def latest_component_status(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    flow = _flow(spark, source_dir)
    return pr.latest_component_status(flow.risk, _risk_date(flow, as_of))


def machine_history(spark: SparkSession, source_dir: str, machine_id=None, as_of=None) -> DataFrame:
    """Defaults: the lowest machine id of the risk table and its last date."""
    flow = _flow(spark, source_dir)
    if machine_id is None:
        machine_id = _default_machine(flow.risk)
    return pr.machine_history(flow.risk, machine_id, _risk_date(flow, as_of))


def component_signal_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.component_signal_series(_flow(spark, source_dir).risk)


# --- distributions ---------------------------------------------------------------------------


def _box_input(flow: FleetFlow) -> DataFrame:
    gaps = flow.time_between_failures.select(
        F.lit("time_between_failures").alias("measure"),
        F.col("failure").alias("category"),
        F.col("time_between_failures").cast("double").alias("value"),
    )
    intervals = flow.maintenance_intervals.select(
        F.lit("time_between_maintenance").alias("measure"),
        F.col("fail_flag").cast("string").alias("category"),
        F.col("time_between_maintenance").cast("double").alias("value"),
    )
    return gaps.unionByName(intervals)


def duration_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.box_stats(_box_input(_flow(spark, source_dir)), "value", ["measure", "category"])


def duration_box_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    iv = _flow(spark, source_dir).maintenance_intervals
    return dist.box_stats_approx(iv, "time_between_maintenance", ["model", "fail_flag"])


def duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return dist.histogram(_flow(spark, source_dir).time_between_failures, "time_between_failures")


def maintenance_interval_histogram_by_flag(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    iv = _flow(spark, source_dir).maintenance_intervals
    return dist.histogram(iv, "time_between_maintenance", bins=bins, by="fail_flag", by_values=[0, 1]).select(
        "bin", F.col("fail_flag").cast("int").alias("fail_flag"), "lower", "upper", "count"
    )


def duration_density(spark: SparkSession, source_dir: str) -> DataFrame:
    gaps = _flow(spark, source_dir).time_between_failures
    width = dist.auto_bin_width(gaps, "time_between_failures")
    return dist.kernel_density(gaps, "time_between_failures", bin_width=width)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"annotations", "LOG_NAMES"}]
