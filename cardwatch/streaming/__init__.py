"""Continuous forms of the monitor's jobs (Structured Streaming).

Every query keeps a checkpoint, so a stopped job resumes where it left off.
Outputs that must not duplicate on retry are written per micro-batch with
``foreachBatch`` into ``batch_id=<n>`` folders (overwritten on a retry of
the same batch); readers compact them by key, taking the row from the
highest batch id.  File sinks use Spark's own exactly-once sink log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def compact_batches(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key over ``batch_id=<n>`` folders written by :func:`cardwatch.sinks.write_batch`."""
    rows = spark.read.option("basePath", path).parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def run_available(query_builder) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait until it has drained its input."""
    query = query_builder.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
