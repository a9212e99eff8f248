"""Reading the monitor's inputs: record logs and plain tables.

A *record frame* has the columns of a log record - ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` - whether it comes from
Parquet files or from a Kafka topic, so every decoder works on both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import RECORD_FRAME


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole record log from its first record (batch replay).

    ``fmt="parquet"`` reads stored record frames; ``fmt="kafka"`` passes
    ``options`` (``kafka.bootstrap.servers``, ``subscribe``...) to Spark's
    Kafka source with ``startingOffsets=earliest`` and needs the Kafka
    connector on the classpath.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.read.format("kafka").options(**opts).load().select(*RECORD_FRAME.fieldNames())
    return spark.read.format(fmt).options(**(options or {})).load(path).select(*RECORD_FRAME.fieldNames())


def read_log_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow a record log as a stream, starting from its first record.

    File logs are read with the declared record-frame schema (never
    inferred); ``maxFilesPerTrigger`` in ``options`` bounds each micro-batch.
    For Kafka, ``startingOffsets=earliest`` replays the topic from the start
    and the checkpoint resumes it after a stop.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load().select(*RECORD_FRAME.fieldNames())
    return spark.readStream.format(fmt).schema(RECORD_FRAME).options(**(options or {})).load(path)
