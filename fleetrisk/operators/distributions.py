"""Summaries of duration distributions: box statistics, histograms, densities.

Durations are whole days, so every summary first collapses its values to
``(group, value, count)``.  Exact quantiles use Spark's ``percentile`` with
a frequency column, whose buffer holds one entry per distinct value;
histogram bins and density grids are joined to those counts, never to the
raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def _counts(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, F.col(value).cast("double").alias("x"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def box_stats(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """n, quartiles (linear interpolation at p*(n-1)), whiskers and outlier count per group.

    Whiskers are the most extreme values within 1.5 IQR of the box.
    """
    vc = _counts(df, value, groups)
    q = vc.groupBy(*groups).agg(
        F.sum("cnt").alias("n"),
        F.percentile(F.col("x"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("cnt")).alias("qs"),
    ).select(*groups, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    joined = vc.join(q, list(groups), "inner")
    inside = (F.col("x") >= lo) & (F.col("x") <= hi)
    return joined.groupBy(*groups, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
    ).select(*groups, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def box_stats_approx(df: DataFrame, value: str, groups: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles (``percentile_approx``, rank error
    at most n / accuracy) per group: a fixed-size sketch per group instead of
    the value counts of exact quantiles."""
    qs = F.percentile_approx(F.col(value).cast("double"), QUARTILES, accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
        .select(*groups, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    )


def auto_bin_stats(df: DataFrame, value: str) -> DataFrame:
    """One row: n, min, max and the automatic bin count and width.

    width = min(Sturges, max(Freedman-Diaconis, sqrt rule / 2)); bins =
    ceil(range / width), 1 for a zero range.
    """
    vc = _counts(df, value, [])
    st = vc.agg(
        F.sum("cnt").alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.75)), F.col("cnt")).alias("qs"),
    )
    n = F.col("n").cast("double")
    r = F.col("hi") - F.col("lo")
    sturges = r / (F.log2(n) + F.lit(1.0))
    fd = F.lit(2.0) * (F.col("qs")[1] - F.col("qs")[0]) * F.pow(n, F.lit(-1.0 / 3.0))
    sqrt_w = r / F.sqrt(n)
    width = F.least(sturges, F.greatest(fd, sqrt_w / F.lit(2.0)))
    bins = F.when(r > 0, F.greatest(F.ceil(r / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    return st.filter(F.col("n") > 0).select("n", "lo", "hi", bins.alias("bins"))


def _edges(lo: Column, hi: Column, bins: Column):
    """Histogram range: [lo, hi], widened by 0.5 each side for a zero range."""
    zero = hi <= lo
    first = F.when(zero, lo - F.lit(0.5)).otherwise(lo)
    last = F.when(zero, hi + F.lit(0.5)).otherwise(hi)
    return first, last


def _bin_index(x: Column, first: Column, last: Column, bins: Column) -> Column:
    """1-based bin of ``x``; bins are [lower, upper), the last one closed.

    The index from the scaled offset is corrected against the edges
    themselves, so a value on an edge lands in the bin that edge opens.
    """
    step = (last - first) / bins
    raw = F.least(F.floor((x - first) * bins / (last - first)).cast("int") + F.lit(1), bins)
    raw = F.greatest(raw, F.lit(1))
    lower = first + (raw - F.lit(1)) * step
    upper = F.when(raw == bins, last).otherwise(first + raw * step)
    return (
        F.when((x < lower) & (raw > 1), raw - F.lit(1))
        .when((x >= upper) & (raw < bins), raw + F.lit(1))
        .otherwise(raw)
    )


def histogram(df: DataFrame, value: str, bins: int | None = None, by: str | None = None, by_values=None) -> DataFrame:
    """Equal-width histogram of ``value`` with every bin listed.

    ``bins=None`` chooses the count automatically (see :func:`auto_bin_stats`).
    With ``by``, the bins are shared and counted separately for each of
    ``by_values``.
    """
    groups = [by] if by else []
    vc = _counts(df, value, groups)
    if bins is None:
        st = auto_bin_stats(df, value)
    else:
        st = vc.agg(F.sum("cnt").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).filter(
            F.col("n") > 0
        ).select("n", "lo", "hi", F.lit(int(bins)).alias("bins"))
    first, last = _edges(F.col("lo"), F.col("hi"), F.col("bins"))
    st = st.select("bins", first.alias("first"), last.alias("last"))
    step = (F.col("last") - F.col("first")) / F.col("bins")
    grid = st.select("bins", "first", "last", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    if by:
        grid = grid.select("*", F.explode(F.array(*[F.lit(v) for v in by_values])).alias(by))
    grid = grid.select(
        "bin",
        *groups,
        (F.col("first") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == F.col("bins"), F.col("last")).otherwise(F.col("first") + F.col("bin") * step).alias("upper"),
    )
    binned = vc.select(
        *groups, "cnt", _bin_index(F.col("x"), st.select("first").scalar(), st.select("last").scalar(),
                                   st.select("bins").scalar()).alias("bin")
    ).groupBy("bin", *groups).agg(F.sum("cnt").alias("count"))
    out = grid.join(binned, ["bin", *groups], "left").select(
        F.col("bin").cast("int").alias("bin"),
        *groups,
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.orderBy("bin", *groups)


def kernel_density(df: DataFrame, value: str, points: int = 200, bin_width: Column | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced points over [min, max].

    Bandwidth is Scott's rule ``stddev_samp * n^(-1/5)``.  Each distinct value
    emits its contribution to every grid point and the contributions are
    summed per point (map-side combined), so the work is points x distinct
    values.  ``scaled`` multiplies by ``n * bin_width`` to overlay counts.
    No rows when n < 2 or all values are equal.
    """
    vc = _counts(df, value, [])
    st = vc.agg(
        F.sum("cnt").alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.sum(F.col("cnt") * F.col("x")).alias("s1"),
        F.sum(F.col("cnt") * F.col("x") * F.col("x")).alias("s2"),
    ).filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    n = F.col("n").cast("double")
    mean = F.col("s1") / n
    var = (F.col("s2") - n * mean * mean) / (n - F.lit(1.0))
    st = st.select("n", "lo", "hi", (F.sqrt(F.greatest(var, F.lit(0.0))) * F.pow(n, F.lit(-0.2))).alias("h"))
    st_row = {c: st.select(c).scalar() for c in ("n", "lo", "hi", "h")}
    step = (st_row["hi"] - st_row["lo"]) / F.lit(float(points - 1))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    contrib = vc.select(
        "cnt",
        "x",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("pos", "i"),
    ).select(
        (F.col("i") + 1).alias("point"),
        (F.col("cnt") * norm * F.exp(-F.pow((st_row["lo"] + F.col("i") * step - F.col("x")) / st_row["h"], 2) / 2.0)).alias("k"),
    )
    dens = contrib.groupBy("point").agg(F.sum("k").alias("k")).select(
        F.col("point").cast("int").alias("point"),
        (st_row["lo"] + (F.col("point") - 1) * step).alias("x"),
        (F.col("k") / (st_row["n"] * st_row["h"])).alias("density"),
    ).filter(F.col("density").isNotNull())
    width = bin_width if bin_width is not None else F.lit(None).cast("double")
    return dens.select("point", "x", "density", (F.col("density") * st_row["n"] * width).alias("scaled")).orderBy("point")


def auto_bin_width(df: DataFrame, value: str) -> Column:
    """Scalar column: the width of the automatically chosen histogram bins."""
    st = auto_bin_stats(df, value)
    first, last = _edges(F.col("lo"), F.col("hi"), F.col("bins"))
    return st.select(((last - first) / F.col("bins")).alias("w")).scalar()
