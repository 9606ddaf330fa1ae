"""Jobs on stored models: the morning's append and the calibration job."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetrisk.operators import cox
from fleetrisk.operators import prioritize as pr
from fleetrisk.plans import daily, jobs
from fleetrisk.plans.flow import FleetFlow
from fleetrisk.plans.models import stored_models
from fleetrisk.plans.storage import read_table

LOGS = ("telemetry", "errors", "maintenance", "failures", "machines")


def rounded(df):
    """Rows with doubles to 9 decimals: sums over differently split files differ in the last bits."""
    return sorted(df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]).collect(), key=str)


def logs_until(data_root, folder, end):
    os.makedirs(folder, exist_ok=True)
    for name in LOGS:
        table = pq.read_table(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
        if name != "machines":
            table = table.filter(pc.less(table["datetime"], pc.cast(end, table.schema.field("datetime").type)))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    """Stages of the logs up to the day before the last, and all logs since."""
    source, out = str(tmp_path_factory.mktemp("logs")), str(tmp_path_factory.mktemp("stages"))
    last = pc.max(pq.read_table(os.path.join(data_root, "sf0.01", "telemetry.parquet"))["datetime"]).as_py().date()
    logs_until(data_root, source, pa.scalar(dt.datetime.combine(last, dt.time())))
    jobs._risk(spark, source, out)
    before = rounded(jobs.read_risk(spark, out))
    logs_until(data_root, source, pa.scalar(dt.datetime.combine(last + dt.timedelta(1), dt.time())))
    spark.catalog.clearCache()
    return source, out, last, before


def test_append_adds_the_newest_day_as_a_full_build_has_it(spark, stored):
    source, out, last, before = stored
    fitted = rounded(read_table(spark, f"{out}/cox_fit"))
    got = rounded(daily.risk_table_daily_append(spark, source, out))
    scored = cox.score(stored_models(spark, out), FleetFlow(spark, source).held)
    full = pr.risk_table(pr.with_install_date(scored)).select(jobs.read_risk(spark, out).columns)
    assert got == rounded(full.filter(F.col("date") == F.lit(last))) and len(got) > 0
    assert {r.date for r in before} & {last} == set()
    again = rounded(daily.risk_table_daily_append(spark, source, out))
    assert again == got and rounded(jobs.read_risk(spark, out)) == sorted(before + got, key=str)
    assert rounded(read_table(spark, f"{out}/cox_fit")) == fitted


def test_no_rows_when_the_newest_day_is_not_after_the_split(spark, stored):
    source, out, last, _ = stored
    assert daily.risk_table_daily_append(spark, source, out, split_date=str(last)).count() == 0


def test_stored_models_score_like_the_fitted_ones(spark, stored):
    _, out, *_ = stored
    kept = read_table(spark, f"{out}/score_components")
    names = [c for c in kept.columns if c.endswith(("_failure_proba", "_partial_hazard"))]
    again = cox.score(stored_models(spark, out), kept.drop(*names)).select(kept.columns)
    assert rounded(again) == rounded(kept)


def test_calibration_covers_every_scored_row(spark, stored):
    source, out, *_ = stored
    table = daily.calibrated_failure_risk(spark, source, out).collect()
    for comp in {r.comp for r in table}:
        mine = sorted((r for r in table if r.comp == comp), key=lambda r: r.score)
        assert all(a.calibrated_proba <= b.calibrated_proba for a, b in zip(mine, mine[1:]))
        assert sum(r.calibrated_proba * r.n_rows for r in mine) == pytest.approx(sum(r.n_failures for r in mine))
    later = read_table(spark, f"{out}/calibrated_scores")
    assert later.count() > 0 and later.agg(F.min("date")).first()[0] > dt.date(2015, 9, 30)
    assert later.filter("calibrated_proba is null or calibrated_proba not between 0 and 1").count() == 0
