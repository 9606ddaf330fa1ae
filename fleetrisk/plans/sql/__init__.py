"""Reference SQL for the queries whose results plain SQL can state.

Each ``<name>.sql`` file beside this module computes the same result as the
query of that name, over the raw logs registered as views named
``telemetry``, ``errors``, ``maintenance``, ``failures`` and ``machines``.
They are written for DuckDB and serve as independent checks of the Spark
plans; the Spark jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {n: load(n) for n in names()}
