"""Streaming jobs built from Spark's own stateful operators.

* :func:`replay_log` - follow a record log from its first record into an
  append-only copy; the file sink's log makes it exactly once.
* :func:`customer_table_stream` - the customer fold as a streaming
  aggregation in update mode (one state row per customer).
* :func:`late_window_totals` - two-hour spend totals with a watermark, so
  late transactions update their window until the grace closes it and the
  window's state is then dropped.
* :func:`push_query` - hand each new micro-batch of a stream to a callback.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import format_time
from cardwatch.operators.changes import latest_non_null
from cardwatch.operators.decode import decode_changes
from cardwatch.schemas import CUSTOMER_ATTRIBUTES, GRACE, WINDOW
from cardwatch.sinks import write_batch
from cardwatch.sources import read_log_stream
from cardwatch.streaming import compact_batches, run_available


def replay_log(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    options: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Copy a record log from its first record to ``sink``, resuming from ``checkpoint``.

    Runs until the currently available input is consumed; rerunning later
    continues after the last committed record without gaps or repeats.
    """
    stream = read_log_stream(spark, source, fmt, options)
    run_available(
        stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode(
            "append"
        )
    )


def customer_table_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, options: dict[str, str] | None = None
) -> None:
    """Maintain the customer fold from the change stream, writing each batch's changed rows."""
    changes = decode_changes(read_log_stream(spark, source, options=options)).where(F.col("id").isNotNull())
    folded = changes.groupBy("id").agg(*[latest_non_null(c) for c in CUSTOMER_ATTRIBUTES])
    folded = folded.withColumnRenamed("id", "customer_id")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_available(
        folded.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    )


def read_customer_table(spark: SparkSession, out: str) -> DataFrame:
    """The current customer table from the stream's per-batch updates."""
    return compact_batches(spark, out, ["customer_id"])


def late_window_totals(
    spark: SparkSession,
    enriched_source: str,
    out: str,
    checkpoint: str,
    grace: str = GRACE,
    window: str = WINDOW,
    options: dict[str, str] | None = None,
) -> None:
    """Two-hour spend totals per account from a stream of enriched transactions.

    The watermark trails the largest event time seen by ``grace``; a window
    keeps accepting late rows until the watermark passes its end, then its
    state is dropped.  Each batch writes the windows it changed.
    """
    schema = spark.read.options(**(options or {})).parquet(enriched_source).schema
    stream = spark.readStream.schema(schema).options(**(options or {})).parquet(enriched_source)
    totals = (
        stream.withWatermark("event_time", grace)
        .groupBy(F.window("event_time", window).alias("w"), "userid")
        .agg(F.sum("amount").alias("total_credit_spend"), F.max("avg_credit_spend").alias("avg_credit_spend"))
        .select(
            format_time(F.col("w.start")).alias("window_start"), "userid", "total_credit_spend", "avg_credit_spend"
        )
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint))


def read_window_totals(spark: SparkSession, out: str) -> DataFrame:
    return compact_batches(spark, out, ["window_start", "userid"])


def push_query(
    stream: DataFrame, callback: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
):
    """Subscribe ``callback(batch_df, batch_id)`` to a stream's new rows.

    With ``available_now`` the subscription drains what is available and
    stops (bounded runs, tests); otherwise it keeps running and the started
    query is returned.
    """
    builder = stream.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint)
    if available_now:
        run_available(builder)
        return None
    return builder.start()


def folder_subscriber(root: str) -> Callable[[DataFrame, int], None]:
    """A callback that keeps each batch it receives in ``root/batch_id=<n>`` (idempotent on retry)."""

    def receive(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.fspath(root), batch_id)

    return receive
