"""Drill-down panels on a hand-built risk table."""

import datetime as dt

from fleetrisk.columns import COMPONENT_SENSOR, TIMELINE_FLAGS
from fleetrisk.operators.drilldown import drilldown_panels

SCHEMA = ", ".join(
    ["machineID bigint, date date"]
    + [f"{s} double, {c}_failure_proba double" for c, s in COMPONENT_SENSOR.items()]
    + [f"{f} int" for f in TIMELINE_FLAGS]
)


def day(machine, date, *flags):
    return (machine, dt.date.fromisoformat(date), *[170.0, 0.1, 450.0, 0.2, 100.0, None, 40.0, 0.4], *[int(f in flags) for f in TIMELINE_FLAGS])


def test_panels_up_to_a_date(spark):
    rows = [
        day(1, "2015-07-01", "error1"), day(1, "2015-07-02", "error1", "comp2"), day(1, "2015-07-08", "error1", "comp1_failure"),
        day(1, "2015-07-11", "error1"), day(2, "2015-07-01", "error5"), day(3, "2015-07-11"),
    ]
    got = drilldown_panels(spark.createDataFrame(rows, SCHEMA), "2015-07-09").collect()
    errors = {(r.machineID, r["item"]): r.value for r in got if r.panel == "errors"}
    # eight dates end on the 9th, a day without rows; machine 3 has none yet
    assert errors == {(m, f"error{i}"): 2.0 if (m, i) == (1, 1) else 0.0 for m in (1, 2) for i in range(1, 6)}
    assert {r.date for r in got if r.panel == "errors"} == {dt.date(2015, 7, 9)}
    series = [r for r in got if r.panel == "series"]
    assert len(series) == 16
    assert {(r["item"], r.value, r.failure_proba) for r in series} == {
        ("comp1", 170.0, 0.1), ("comp2", 450.0, 0.2), ("comp3", 100.0, None), ("comp4", 40.0, 0.4)
    }
    markers = sorted((r.machineID, r.date.day, r["item"]) for r in got if r.panel == "markers")
    assert markers == [(1, 1, "error1"), (1, 2, "comp2"), (1, 2, "error1"), (1, 8, "comp1_failure"), (1, 8, "error1"), (2, 1, "error5")]
