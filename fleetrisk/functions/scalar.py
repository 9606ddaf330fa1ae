"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_scaled(c: Column | str, scale: float) -> Column:
    """``rint(x * scale) / scale``: scale in floating point, then round halves to even.

    This differs from ``round``/``bround``, which round the decimal value:
    0.575 * 100 is 57.49999... in binary, so the result is 0.57.
    """
    return F.rint(col_or_name(c) * F.lit(float(scale))) / F.lit(float(scale))


def round_to_step(c: Column | str, step: float = 0.05) -> Column:
    """Nearest multiple of ``step`` (default 0.05), exact halves to the even multiple."""
    return round_half_even_scaled(c, 1.0 / step)


def round_digits(c: Column | str, digits: int = 2) -> Column:
    return round_half_even_scaled(c, 10.0**digits)


def safe_zscore(x: Column | str, mean: Column | str, std: Column | str) -> Column:
    """(x - mean) / std, null when the deviation is null or zero."""
    return F.try_divide(col_or_name(x) - col_or_name(mean), col_or_name(std))


def threshold_flag(z: Column | str, threshold: float) -> Column:
    """1 when |z| >= threshold, else 0 (null z included)."""
    return F.when(F.abs(col_or_name(z)) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-null values of a row; null when all are null."""
    cs = [col_or_name(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cs), F.lit(0))
    return F.try_divide(total, count)


def row_max(cols: Sequence[Column | str]) -> Column:
    """Largest non-null value of a row (``greatest`` skips nulls)."""
    return F.greatest(*[col_or_name(c) for c in cols])


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed time truncated to whole days (21 hours give 0, 45 hours give 1)."""
    return F.timestamp_diff("DAY", col_or_name(start), col_or_name(end))


def english_date(c: Column | str) -> Column:
    """Format a date like 'Jul 01, 2015'."""
    return F.date_format(col_or_name(c), "MMM dd, yyyy")
