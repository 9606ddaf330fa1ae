"""Failure signatures on a hand-built set of days."""

import pytest

from fleetrisk.columns import ERROR_CODES, ZSCORE_COLUMNS
from fleetrisk.operators.signatures import failure_signatures

FEATURES = ", ".join([*[f"{c} double" for c in ZSCORE_COLUMNS], *[f"{c} int" for c in ERROR_CODES]])


def test_shares_and_lifts(spark):
    spike, dip, calm, unknown = (3.0,), (-2.3,), (1.0,), (None,)
    rest, quiet = (0.0, None, 0.0), (0, 0, 0, 0)
    windows = [("comp1", 1, *z, *rest, e, *quiet) for z, e in [(spike, 1), (dip, 0), (calm, 0), (unknown, 0)]]
    days = [(*z, *rest, e, *quiet) for z, e in [(spike, 1), (calm, 1), (calm, 0), (unknown, 0)]]
    got = {
        r.signal: r
        for r in failure_signatures(
            spark.createDataFrame(windows, f"comp string, days_before int, {FEATURES}"), spark.createDataFrame(days, FEATURES)
        ).collect()
    }
    assert len(got) == 9 and {r.n_days for r in got.values()} == {4}
    volt = got["voltage"]
    assert (volt.n_set, volt.share, volt.usual_share, volt.lift) == (2, 0.5, 0.25, 2.0)
    assert volt.mean_zscore == pytest.approx(1.7 / 3)
    assert (got["error1"].share, got["error1"].lift, got["error1"].mean_zscore) == (0.25, 0.5, None)
    assert (got["rotation"].mean_zscore, got["pressure"].mean_zscore) == (0.0, None)
    assert (got["pressure"].lift, got["error2"].lift) == (None, None)
