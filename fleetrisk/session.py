"""Session settings the jobs are tuned for.

On a cluster the session is usually provided; :func:`apply_settings` only
sets what the jobs rely on (ANSI off is *not* assumed, AQE on, UTC) and
leaves resource sizing to the deployment.  :func:`local_session` builds a
single-machine session for development and tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_settings(spark: SparkSession) -> SparkSession:
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int | None = None, app: str = "fleetrisk") -> SparkSession:
    """A local session with the UI off and shuffle partitions sized to the cores."""
    parts = shuffle_partitions or (os.cpu_count() if cores == "*" else int(cores))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.driver.memory", os.environ.get("FLEETRISK_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in SQL_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetrisk`` importable in Python workers (as ``--py-files`` would).

    Only the few operators that run Python inside tasks need it.  The package
    is zipped once per application and added with ``addPyFile``; where the
    package is already installed on the workers this is harmless.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="fleetrisk-pkg-")
    archive = shutil.make_archive(os.path.join(out, "fleetrisk"), "zip", os.path.dirname(pkg_dir), "fleetrisk")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
