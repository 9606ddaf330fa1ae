"""Compare a Spark query result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LOGS = ("telemetry", "errors", "maintenance", "failures", "machines")


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def compare(spark_df, sql: str, source_dir: str, digits: int = 6) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal).

    Columns are matched by name; rows are compared as sorted multisets with
    doubles rounded to ``digits`` decimals.
    """
    cols, drows = duckdb_rows(sql, source_dir)
    problems = []
    scols = spark_df.columns
    if [c.lower() for c in scols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {scols} vs sql {cols}")
        common = [c for c in scols if c.lower() in {x.lower() for x in cols}]
    else:
        common = scols
    idx = {c.lower(): i for i, c in enumerate(cols)}
    srows = sorted((tuple(_norm(r[c], digits) for c in common) for r in spark_df.collect()), key=_key)
    drows = sorted((tuple(_norm(r[idx[c.lower()]], digits) for c in common) for r in drows), key=_key)
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    diff = 0
    for a, b in zip(srows, drows):
        if a != b:
            close = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 10 ** (-digits + 1) * max(1.0, abs(x)))
                for x, y in zip(a, b)
            )
            if not close:
                diff += 1
                if diff <= 3:
                    problems.append(f"row differs: spark {a} vs sql {b}")
    if diff:
        problems.append(f"{diff} rows differ")
    return problems
