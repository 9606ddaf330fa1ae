"""The chain of derived tables, from raw logs to the risk table.

:class:`FleetFlow` names each intermediate table once, lazily: asking for
``flow.risk`` builds the whole plan, asking for ``flow.timeline`` only the
first steps.  Nothing runs until an action, except the Cox fit, whose Newton
passes are actions over a checkpointed compact table.

A flow can start from written stage tables instead of the logs (``stages``),
which is how the stage jobs cut lineage between steps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.columns import PENALIZER, SPLIT_DATE, WINDOW_DAYS, Z_THRESHOLD
from fleetrisk.operators import cox
from fleetrisk.operators import events as ev
from fleetrisk.operators import features as fe
from fleetrisk.operators import lifecycle as lc
from fleetrisk.operators import prioritize as pr
from fleetrisk.sources import FleetLogs, load_clean_logs
from fleetrisk.sources.logs import log_path, read_log, telemetry_by_day


class FleetFlow:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        logs: FleetLogs | None = None,
        fmt: str = "parquet",
        split_date: str = SPLIT_DATE,
        window_days: int = WINDOW_DAYS,
        threshold: float = Z_THRESHOLD,
        penalizer: float = PENALIZER,
        risk_set: str = "pooled",
        stages: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self._logs = logs
        self.fmt = fmt
        self.split_date = split_date
        self.window_days = window_days
        self.threshold = threshold
        self.penalizer = penalizer
        self.risk_set = risk_set
        self.stages = stages or {}

    # --- inputs ---------------------------------------------------------------
    @cached_property
    def logs(self) -> FleetLogs:
        if self._logs is not None:
            return self._logs
        return load_clean_logs(self.spark, self.source_dir, self.fmt)

    @cached_property
    def first_telemetry_date(self) -> Column:
        return self.logs.telemetry.select(F.min(F.to_date("datetime"))).scalar()

    @cached_property
    def last_telemetry_date(self) -> Column:
        return self.logs.telemetry.select(F.max(F.to_date("datetime"))).scalar()

    @cached_property
    def last_telemetry_time(self) -> Column:
        return self.logs.telemetry.select(F.max("datetime")).scalar()

    @cached_property
    def readings(self) -> DataFrame:
        """The clean telemetry, laid out for daily aggregates when it is read from files."""
        if self._logs is not None:
            return self._logs.telemetry
        return telemetry_by_day(read_log(self.spark, log_path(self.source_dir, "telemetry", self.fmt), "telemetry", self.fmt))

    # --- first stage: event tables and the daily timeline ----------------------
    @cached_property
    def failure_days(self) -> DataFrame:
        return ev.failure_days(self.logs.failures)

    @cached_property
    def maintenance_flagged(self) -> DataFrame:
        return ev.maintenance_failure_flag(self.logs.maintenance, self.logs.failures)

    @cached_property
    def maintenance_intervals(self) -> DataFrame:
        return ev.maintenance_intervals(self.maintenance_flagged, self.logs.machines)

    @cached_property
    def maintenance_intervals_censored(self) -> DataFrame:
        return ev.maintenance_intervals(self.maintenance_flagged, self.logs.machines, censor_at=self.last_telemetry_time)

    @cached_property
    def time_between_failures(self) -> DataFrame:
        return ev.time_between_failures(self.logs.failures)

    @cached_property
    def timeline(self) -> DataFrame:
        if "daily_timeline" in self.stages:
            return self.stages["daily_timeline"]
        lg = self.logs
        return ev.daily_timeline(self.readings, lg.errors, lg.maintenance, lg.failures)

    # --- second stage: features, panel, model table ------------------------------
    @cached_property
    def anomalies(self) -> DataFrame:
        if "sensor_anomalies" in self.stages:
            return self.stages["sensor_anomalies"]
        return fe.sensor_anomalies(self.timeline, window_days=self.window_days, threshold=self.threshold)

    @cached_property
    def instances(self) -> DataFrame:
        return lc.component_instances(self.logs.maintenance, self.last_telemetry_date)

    @cached_property
    def panel(self) -> DataFrame:
        return lc.component_day_failures(self.instances, self.failure_days)

    @cached_property
    def covered(self) -> DataFrame:
        """Covered panel, with the coverage filter applied before expansion."""
        if "component_day_failures" in self.stages:
            return lc.covered_instances(self.stages["component_day_failures"], self.first_telemetry_date)
        return lc.component_day_failures(
            lc.covered_intervals(self.instances, self.first_telemetry_date), self.failure_days
        )

    @cached_property
    def model_table(self) -> DataFrame:
        if "model_table" in self.stages:
            return self.stages["model_table"]
        return lc.model_table(self.covered, self.anomalies, self.logs.machines)

    # --- third stage: split, fit, score ------------------------------------------
    @cached_property
    def train(self) -> DataFrame:
        return lc.train_rows(self.model_table, self.split_date)

    @cached_property
    def held(self) -> DataFrame:
        return lc.test_rows(self.model_table, self.split_date)

    @cached_property
    def lagged(self) -> DataFrame:
        return lc.lagged_features(self.train)

    @cached_property
    def fit(self) -> cox.CoxFit:
        return cox.fit_cox(self.lagged, cox.component_specs(self.risk_set), penalizer=self.penalizer)

    @cached_property
    def scored(self) -> DataFrame:
        if "score_components" in self.stages:
            return self.stages["score_components"]
        return cox.score(self.fit, self.held)

    # --- fourth stage: machine-day risk table ------------------------------------
    @cached_property
    def risk(self) -> DataFrame:
        if "risk_table" in self.stages:
            return self.stages["risk_table"]
        return pr.risk_table(pr.with_install_date(self.scored))

    def last_risk_date(self) -> Column:
        return self.risk.select(F.max("date")).scalar()
