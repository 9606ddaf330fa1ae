"""Stage jobs write their tables, rerun to the same result and resume."""

import os

from pyspark.sql import functions as F

from fleetrisk.plans import jobs
from fleetrisk.plans.storage import table_complete


def test_flagship_laws_and_resume(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    first = jobs.fleet_risk_ranking(spark, src, out_dir=scratch).collect()
    assert [r["rank"] for r in first] == list(range(1, len(first) + 1))
    assert len(first) <= 10
    for r in first:
        probs = [p for p in (r.comp1_failure_proba, r.comp2_failure_proba, r.comp3_failure_proba, r.comp4_failure_proba) if p is not None]
        assert r.max_failure_proba == max(probs)
        assert all(0.0 <= p <= 1.0 for p in probs)
    maxes = [r.max_failure_proba for r in first]
    assert all(a >= b for a, b in zip(maxes, maxes[1:]))
    for name in jobs.EDA_TABLES + jobs.MODEL_TABLES + jobs.SCORING_TABLES + ("risk_table",):
        assert table_complete(spark, f"{scratch}/{name}")
    again = jobs.fleet_risk_ranking(spark, src, out_dir=scratch).collect()
    assert again == first


def test_stage_rerun_replaces_outputs(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    a = {r.output: r.row_count for r in jobs.eda_tables_build(spark, src, out_dir=scratch).collect()}
    b = {r.output: r.row_count for r in jobs.eda_tables_build(spark, src, out_dir=scratch).collect()}
    assert a == b and set(a) == set(jobs.EDA_TABLES)
    m = {r.output: r.row_count for r in jobs.model_table_build(spark, src, out_dir=scratch).collect()}
    assert set(m) == set(jobs.MODEL_TABLES) and m["model_table"] > 0


def test_ingest_counts_add_up(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    for r in jobs.raw_log_ingest(spark, src, out_dir=scratch).collect():
        assert r.rows_out == r.rows_in - r.rows_quarantined - r.rows_repeated
    clean = spark.read.parquet(f"{scratch}/clean/telemetry")
    assert clean.count() == clean.distinct().count()
    assert clean.filter(F.isnan("volt")).count() == 0
