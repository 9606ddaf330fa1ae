"""Days from each error code's last firing to a failure, on hand-built logs."""

from builders import logs, ts

from fleetrisk.operators import events as ev


def _lead_times(spark, errors, failures):
    lg = logs(spark, errors=errors, failures=failures)
    rows = ev.error_lead_times(lg.failures, lg.errors).collect()
    return {(r.machineID, r.datetime, r.failure): tuple(r[f"days_since_error{i}"] for i in range(1, 6)) for r in rows}


def test_last_firing_at_or_before_the_failure(spark):
    f1 = ts("2015-03-10 06:00:00")
    errors = [
        (ts("2015-03-01 10:00:00"), 1, "error1"),
        (ts("2015-03-08 07:00:00"), 1, "error1"),  # the later error1 wins
        (ts("2015-03-09 07:00:00"), 1, "error2"),  # 23 hours before: 0 whole days
        (ts("2015-03-10 06:00:00"), 1, "error3"),  # the failure instant counts
        (ts("2015-03-10 05:00:00"), 1, "error4"),  # same day, earlier
        (ts("2015-03-10 09:00:00"), 1, "error5"),  # same day, after: ignored
        (ts("2015-03-10 09:00:00"), 1, "error9"),  # unknown code: ignored
        (ts("2015-03-02 06:00:00"), 2, "error5"),  # another machine
        (ts("2015-03-02 06:00:00"), 1, "error1"),
        (ts("2015-03-02 06:00:00"), 1, "error1"),  # repeated row
    ]
    failures = [(f1, 1, "comp1"), (f1, 1, "comp1"), (f1, 1, "comp2"), (ts("2015-03-05 06:00:00"), 2, "comp3")]
    got = _lead_times(spark, errors, failures)
    assert len(got) == 3
    assert got[(1, f1, "comp1")] == (1, 0, 0, 0, None)
    assert got[(1, f1, "comp2")] == (1, 0, 0, 0, None)
    assert got[(2, ts("2015-03-05 06:00:00"), "comp3")] == (None, None, None, None, 3)


def test_failure_without_any_error(spark):
    got = _lead_times(spark, [], [(ts("2015-01-01 00:00:00"), 5, "comp4")])
    assert got == {(5, ts("2015-01-01 00:00:00"), "comp4"): (None,) * 5}
