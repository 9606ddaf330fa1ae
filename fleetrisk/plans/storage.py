"""Where stage tables live, and how a job knows a stage is complete.

Stage tables are Parquet directories under one *stage root*.  The root is,
in order: an explicit ``out_dir``; a folder under the session's
``spark.checkpoint.dir`` (the shared folder the cluster names for durable
intermediate data); a folder under ``spark.sql.warehouse.dir``.  The folder
name is a fingerprint of the source and the job parameters, so runs over
different inputs never mix and a rerun over the same input finds its
earlier stages.

Each finished stage leaves a mark that names the input files (path, size and
time) and the parameters it was built from.  A stage is reused only when its
mark matches; a stage that starts again takes back the marks of itself and of
all later ones, so a stopped or outdated stage is redone with all that follow.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def checkpoint_base(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when it has none.

    Spark keeps each application's files in a folder of its own below it."""
    own = spark.sparkContext.getCheckpointDir()
    return own.rstrip("/").rpartition("/")[0] if own else None


def fingerprint(*parts) -> str:
    h = hashlib.sha1("\x1f".join(str(p) for p in parts).encode()).hexdigest()
    return h[:16]


def _abs(path: str) -> str:
    return path if "://" in path else os.path.abspath(path)


def stage_root(spark: SparkSession, source_dir: str, out_dir: str | None = None, **params) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    base = checkpoint_base(spark) or spark.conf.get("spark.sql.warehouse.dir")
    key = fingerprint(_abs(source_dir), *sorted(params.items()))
    return f"{base.rstrip('/')}/fleetrisk-stages/{key}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_complete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(p))


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file of the inputs is added, removed or rewritten."""
    found = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return fingerprint(*sorted(found))


def stage_mark(spark: SparkSession, root: str, stage: str) -> str:
    """What a finished stage was built from; empty when it is not finished."""
    fs, p = _fs_path(spark, f"{root}/_stages/{stage}")
    if not fs.exists(p) or not fs.getFileStatus(p).getLen():
        return ""
    stream = fs.open(p)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def mark_stage(spark: SparkSession, root: str, stage: str, key: str) -> None:
    fs, p = _fs_path(spark, f"{root}/_stages/{stage}")
    stream = fs.create(p, True)
    stream.writeUTF(key)
    stream.close()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, keep_others: bool = False) -> None:
    """Replace the table at ``path`` with ``df``; with ``keep_others``, only the
    partitions that ``df`` has rows for."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
