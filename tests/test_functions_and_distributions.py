"""Rounding rules and distribution summaries against worked values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrisk.functions import round_digits, round_to_step, row_max, row_mean
from fleetrisk.operators import distributions as dist


def _vals(spark, xs, name="v"):
    return spark.createDataFrame([(float(x),) for x in xs], f"{name} double")


def test_round_to_step(spark):
    got = [r.r for r in _vals(spark, [1.02, 2.13, 3.27, 0.025, 0.075, 0.125]).select(round_to_step("v").alias("r")).collect()]
    assert got == [1.0, 2.15, 3.25, 0.0, 0.1, 0.1]


def test_probability_rounding_scales_in_floating_point(spark):
    got = [r.r for r in _vals(spark, [0.125, 0.545, 0.575]).select(round_digits("v", 2).alias("r")).collect()]
    assert got == [0.12, 0.55, 0.57]


def test_row_max_and_mean_skip_nulls(spark):
    df = spark.createDataFrame([(0.1, None, 0.3), (None, None, None)], "a double, b double, c double")
    rows = df.select(row_max(["a", "b", "c"]).alias("mx"), row_mean(["a", "b", "c"]).alias("mn")).collect()
    assert rows[0].mx == 0.3 and rows[0].mn == pytest.approx(0.2)
    assert rows[1].mx is None and rows[1].mn is None


def test_box_stats_worked_example(spark):
    df = _vals(spark, [1, 2, 4, 10]).withColumn("g", F.lit("x"))
    r = dist.box_stats(df, "v", ["g"]).first()
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 3.0, 5.5)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 10.0, 0)


def test_box_stats_match_numpy_on_random_values(spark):
    rng = np.random.default_rng(3)
    xs = rng.integers(0, 60, 500)
    r = dist.box_stats(_vals(spark, xs).withColumn("g", F.lit(1)), "v", ["g"]).first()
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = xs[(xs >= lo) & (xs <= hi)]
    assert (r.whisker_low, r.whisker_high) == (inside.min(), inside.max())
    assert r.n_outliers == len(xs) - len(inside)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    for xs in ([1, 2, 4, 10], rng.integers(0, 200, 777), rng.integers(3, 9, 40)):
        xs = np.asarray(xs, dtype=float)
        counts, edges = np.histogram(xs, bins="auto")
        rows = dist.histogram(_vals(spark, xs), "v").orderBy("bin").collect()
        assert [r["count"] for r in rows] == list(counts)
        assert [r.lower for r in rows] == pytest.approx(list(edges[:-1]))
        assert rows[-1].upper == pytest.approx(edges[-1])


def test_fixed_bins_by_group_list_empty_bins(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (10.0, 1)], "v double, flag int")
    rows = dist.histogram(df, "v", bins=30, by="flag", by_values=[0, 1]).collect()
    assert len(rows) == 60 and sum(r["count"] for r in rows) == 3


def test_density_bandwidth_and_shape(spark):
    xs = [1.0, 2.0, 4.0, 10.0]
    rows = dist.kernel_density(_vals(spark, xs), "v", bin_width=F.lit(3.0)).orderBy("point").collect()
    assert len(rows) == 200 and rows[0].x == 1.0 and rows[-1].x == pytest.approx(10.0)
    h = np.std(xs, ddof=1) * len(xs) ** (-0.2)
    assert h == pytest.approx(3.055024, abs=1e-6)
    g = rows[57].x
    expect = np.exp(-(((g - np.array(xs)) / h) ** 2) / 2).sum() / (len(xs) * h * np.sqrt(2 * np.pi))
    assert rows[57].density == pytest.approx(expect)
    assert rows[57].scaled == pytest.approx(expect * 4 * 3.0)


def test_approximate_quartiles_are_close_in_rank(spark):
    rng = np.random.default_rng(11)
    xs = np.sort(rng.integers(0, 1000, 5000)).astype(float)
    df = _vals(spark, xs).withColumn("g", F.lit(1))
    r = dist.box_stats_approx(df, "v", ["g"]).first()
    n = len(xs)
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        ranks = np.nonzero(xs == q)[0] + 1
        assert ranks.size and np.min(np.abs(ranks - p * n)) <= 0.01 * n
