"""Small hand-built logs for the tests."""

from __future__ import annotations

import datetime as dt

from fleetrisk.sources import SCHEMAS, FleetLogs, clean_logs


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def logs(spark, telemetry=(), errors=(), maintenance=(), failures=(), machines=()) -> FleetLogs:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return clean_logs(
        FleetLogs(
            telemetry=frame("telemetry", telemetry),
            errors=frame("errors", errors),
            maintenance=frame("maintenance", maintenance),
            failures=frame("failures", failures),
            machines=frame("machines", machines),
        )
    )


def hourly(machine_id: int, start: str, end: str, values=(170.0, 450.0, 100.0, 40.0)):
    t, stop = ts(start), ts(end)
    out = []
    while t <= stop:
        out.append((t, machine_id, *values))
        t += dt.timedelta(hours=1)
    return out
