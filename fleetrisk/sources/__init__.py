"""Log sources and table sinks."""

from fleetrisk.sources.logs import (
    LOG_NAMES,
    SCHEMAS,
    FleetLogs,
    clean_log,
    clean_logs,
    ingest_counts,
    load_clean_logs,
    quarantine,
    read_log,
    read_logs,
)

__all__ = [
    "LOG_NAMES",
    "SCHEMAS",
    "FleetLogs",
    "clean_log",
    "clean_logs",
    "ingest_counts",
    "load_clean_logs",
    "quarantine",
    "read_log",
    "read_logs",
]
