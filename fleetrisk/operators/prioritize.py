"""From scored rows to the machine-day risk table and the daily work list.

Scored rows have one row per part and day, with every component model's
score.  All covariates are machine-level, so the machine-day view is one
aggregation keyed by (machineID, date): machine-level columns are constant
within a key, and per-component values become columns through conditional
aggregates (one shuffle, where separate distinct/pivot/join steps would
take five).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.columns import COMPONENT_SENSOR, COMPONENTS, SENSOR_NAMES
from fleetrisk.functions import english_date, round_digits, row_max, row_mean

COMPONENT_LEVEL = (
    "comp",
    "component_instance",
    "component_instance_id",
    "component_failure",
    "start",
    "end",
    *[f"{c}_failure_proba" for c in COMPONENTS],
)
PROBA = [f"{c}_failure_proba" for c in COMPONENTS]


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else F.to_date(F.lit(str(value)))


def component_install_date(held: DataFrame) -> DataFrame:
    """First held-out date of each part (the day after its replacement, or the
    first held-out date for parts installed earlier)."""
    return held.groupBy("component_instance_id", "machineID", "comp").agg(F.min("date").alias("install_date"))


def with_install_date(held: DataFrame) -> DataFrame:
    """Adds ``install_date`` per part as a window over the part's rows.

    A part belongs to one machine, so the rows are shuffled by machine: the
    machine-day views built on them need no second shuffle."""
    part = Window.partitionBy("machineID", "component_instance_id")
    return held.repartition("machineID").withColumn("install_date", F.min("date").over(part))


def machine_day_distinct(scored: DataFrame) -> DataFrame:
    """Distinct machine-level rows of the scored table, ordered by date."""
    keep = [c for c in scored.columns if c not in COMPONENT_LEVEL and c != "install_date"]
    return scored.select(*keep).dropDuplicates().orderBy("date", "machineID")


def _per_component(value: str, comps: Sequence[str] = COMPONENTS, name: str | None = None) -> list[Column]:
    return [
        F.max(F.when(F.col("comp") == F.lit(c), F.col(value))).alias((name or "{v}_{c}").format(v=value, c=c))
        for c in comps
    ]


def _present(comps: Sequence[str] = COMPONENTS) -> list[Column]:
    return [F.max(F.when(F.col("comp") == F.lit(c), F.lit(1)).otherwise(F.lit(0))).alias(f"__has_{c}") for c in comps]


def _all_present(comps: Sequence[str] = COMPONENTS) -> Column:
    cond = F.lit(True)
    for c in comps:
        cond = cond & (F.col(f"__has_{c}") == 1)
    return cond


def component_probabilities_wide(scored: DataFrame) -> DataFrame:
    """Each component's own probability, taken from that component's rows;
    machine-days lacking any component are dropped."""
    out = scored.groupBy("machineID", "date").agg(
        *[F.max(F.when(F.col("comp") == F.lit(c), F.col(f"{c}_failure_proba"))).alias(f"{c}_failure_proba")
          for c in COMPONENTS],
        *_present(),
    )
    return out.filter(_all_present()).select("machineID", "date", *PROBA)


def component_state_wide(held_with_install: DataFrame) -> DataFrame:
    """Days running, instance number and install date per component as columns."""
    return held_with_install.groupBy("machineID", "date").agg(
        *_per_component("end", name="end_{c}"),
        *_per_component("component_instance", name="component_instance_{c}"),
        *_per_component("install_date", name="component_install_date_{c}"),
    )


def risk_table(scored: DataFrame) -> DataFrame:
    """The dashboard table: machine-level features, component state and
    per-component probabilities, one row per machine-day having all four
    components.

    ``scored`` must carry ``install_date`` (see :func:`with_install_date`).
    """
    machine_cols = [c for c in scored.columns if c not in COMPONENT_LEVEL and c not in ("machineID", "date", "install_date")]
    out = scored.groupBy("machineID", "date").agg(
        *[F.first(c).alias(c) for c in machine_cols],
        *_per_component("end", name="end_{c}"),
        *_per_component("component_instance", name="component_instance_{c}"),
        *_per_component("install_date", name="component_install_date_{c}"),
        *[F.max(F.when(F.col("comp") == F.lit(c), F.col(f"{c}_failure_proba"))).alias(f"{c}_failure_proba")
          for c in COMPONENTS],
        *_present(),
    )
    lead = ["machineID", "date", "model", "age"]
    state = [f"{k}_{c}" for k in ("end", "component_instance", "component_install_date") for c in COMPONENTS]
    rest = [c for c in machine_cols if c not in lead]
    return (
        out.filter(_all_present()).select(*lead, *[F.col(f"end_{c}").cast("int").alias(f"end_{c}") for c in COMPONENTS],
                *[s for s in state if not s.startswith("end_")], *PROBA, *rest)
    )


def _rank_score(by: str) -> Column:
    if by == "max":
        return row_max(PROBA)
    if by == "mean":
        return round_digits(row_mean(PROBA), 6)
    raise ValueError(f"unknown ranking {by!r}")


def top_machines(risk: DataFrame, date, top_n: int = 10, by: str = "max") -> DataFrame:
    """The ``top_n`` machines of one date by their highest (``max``) or mean
    (``mean``) component probability; ties go to the lower machine id and
    rows without a score come last.  ``orderBy().limit()`` plans as a top-k
    (no global sort); ranks are numbered on the at most ``top_n`` survivors."""
    if not 1 <= top_n <= 20:
        raise ValueError("top_n must be between 1 and 20")
    name = f"{by}_failure_proba"
    order = [F.col(name).desc_nulls_last(), F.col("machineID").asc()]
    top = (
        risk.filter(F.col("date") == _as_date(date))
        .select("machineID", _rank_score(by).alias(name), *PROBA)
        .orderBy(*order)
        .limit(top_n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "machineID", name, *PROBA
    )


def ranking_all_dates(risk: DataFrame, top_n: int = 10) -> DataFrame:
    """The work list for every date at once.  The rank filter lets Spark insert
    a per-date group limit before the shuffle, so each date moves at most
    ``top_n`` rows per partition."""
    order = [F.col("max_failure_proba").desc_nulls_last(), F.col("machineID").asc()]
    w = Window.partitionBy("date").orderBy(*order)
    return (
        risk.select("date", "machineID", row_max(PROBA).alias("max_failure_proba"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("date", "rank", "machineID", "max_failure_proba")
    )


def latest_rows(risk: DataFrame, as_of) -> DataFrame:
    """Each machine's latest risk-table row on or before ``as_of``.

    ``max_by`` keeps one struct per machine and combines partially before
    the shuffle, so a machine's history never gathers in one task.
    """
    cols = ["date", *PROBA]
    for k in ("end", "component_instance", "component_install_date"):
        cols += [f"{k}_{c}" for c in COMPONENTS]
    return (
        risk.filter(F.col("date") <= _as_date(as_of))
        .groupBy("machineID")
        .agg(F.max_by(F.struct(*cols), F.col("date")).alias("r"))
        .select("machineID", "r.*")
    )


def component_cards(latest: DataFrame) -> DataFrame:
    """One row per machine and component from each machine's latest row."""
    cards = F.array(
        *[
            F.struct(
                F.lit(c).alias("comp"),
                F.col(f"{c}_failure_proba").alias("failure_proba"),
                F.col(f"component_instance_{c}").alias("component_instance"),
                F.col(f"component_install_date_{c}").alias("install_date"),
                F.col(f"end_{c}").cast("int").alias("days_running"),
            )
            for c in COMPONENTS
        ]
    )
    return latest.select("machineID", F.col("date").alias("row_date"), F.inline(cards))


def latest_component_status(risk: DataFrame, as_of) -> DataFrame:
    """Per machine and component: latest probability, install date (also as
    text like 'Jul 01, 2015') and days running as of a date."""
    return component_cards(latest_rows(risk, as_of)).select(
        "machineID",
        "comp",
        "row_date",
        "failure_proba",
        "component_instance",
        "install_date",
        english_date("install_date").alias("install_text"),
        "days_running",
    )


def machine_history(risk: DataFrame, machine_id: int, as_of) -> DataFrame:
    """One machine's rows up to and including ``as_of``."""
    return risk.filter((F.col("machineID") == F.lit(machine_id)) & (F.col("date") <= _as_date(as_of))).select(
        "machineID", "date", *PROBA, *[f"end_{c}" for c in COMPONENTS]
    )


def component_signal_series(risk: DataFrame, sensor_of: dict[str, str] = COMPONENT_SENSOR) -> DataFrame:
    """Each component's probability next to the daily mean of its sensor."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("comp"),
                F.lit(SENSOR_NAMES[s]).alias("sensor"),
                F.col(s).alias("sensor_value"),
                F.col(f"{c}_failure_proba").alias("failure_proba"),
            )
            for c, s in sensor_of.items()
        ]
    )
    return risk.select("machineID", "date", F.inline(pairs))
