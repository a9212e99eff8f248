"""Session settings the monitor relies on.

All times in the logs are UTC wall-clock values, so every job pins the
session time zone to UTC before parsing or formatting timestamps.  Jobs
that must write intermediate state (checkpoints, compacted tables, stream
sinks) put it under the cluster's shared ``spark.checkpoint.dir``; only
when a session has none (local runs and tests) is a private one created.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = "spark.sql.session.timeZone"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def monitor_session(
    app_name: str = "cardwatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session configured for the monitor.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    splits skewed join partitions and switches joins to broadcast only when
    it has measured the build side at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        UTC_CONF: "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the logs carry UTC wall-clock text."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    one gets a private folder; a cluster needs a folder that the driver and all
    executors share, so there a missing setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="cardwatch-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor never recomputes what lies before),
    lets several branches share one computation, and gives Spark the table's
    measured size, on which it decides whether to broadcast it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_CONF = "spark.cardwatch.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make the ``cardwatch`` package importable by Python workers.

    Operators that run Python on executors (the keyed state of the live
    monitor) need the package there.  Deployments normally pass it with
    ``--py-files`` or install it on the nodes; otherwise it is zipped once
    per application and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cardwatch-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "cardwatch"), "zip", root_dir=os.path.dirname(package_dir), base_dir="cardwatch"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
