"""Audits of the raw logs and the decoded transaction stream.

These answer operational questions before and around a replay: are the
logs complete, how late do transactions arrive, which payloads were
delivered more than once, which rows a one-day grace would drop.  All are
keyed aggregations or bucketed ordered scans, so none depends on one task
seeing a whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.time import floor_micros, format_time, window_start
from cardwatch.operators.ordered import previous_in_order, running_aggregates

GRACE_SECONDS = 24 * 3600


def refunds(transactions: DataFrame) -> DataFrame:
    """Decoded transactions with a negative amount."""
    return transactions.where(F.col("amount") < 0).select(
        "partition", "offset", "userid", "event_time", "amount", "credit_card_number"
    )


def card_bursts(transactions: DataFrame) -> DataFrame:
    """Several transactions on one card by one account within the same second."""
    groups = (
        transactions.where(F.col("credit_card_number").isNotNull())
        .groupBy("userid", "credit_card_number", "transaction_timestamp")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
    )
    return groups.where(F.col("transactions") >= 2)


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads (exact bytes) the log holds more than once, with first and last record time."""
    groups = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("payload"), "copies", "first_timestamp", "last_timestamp"
    )


def arrival_lag_histogram(transactions: DataFrame) -> DataFrame:
    """Count of transactions per whole hour of lag between event time and record time."""
    lag_us = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))
    hours = F.floor(lag_us / F.lit(3600 * 1_000_000)).cast("long")
    return transactions.groupBy(hours.alias("lag_hours")).agg(F.count(F.lit(1)).alias("transactions"))


def beyond_grace(
    transactions: DataFrame, grace_seconds: int = GRACE_SECONDS, order_bucket_seconds: int = 60
) -> DataFrame:
    """Transactions at least ``grace_seconds`` behind the newest event time already in the log.

    Log order is record time, then partition, then offset; the running
    maximum is computed over record-time buckets so the log is scanned in
    parallel.
    """
    df = transactions.withColumn("_rb", floor_micros(F.col("timestamp"), order_bucket_seconds))
    ran = running_aggregates(
        df, [], ["timestamp", "partition", "offset"], "_rb",
        maxes={"max_prior_event_time": "event_time"}, inclusive=False, exclusive=True,
    )
    late = F.unix_micros(F.col("max_prior_event_time_before")) - F.unix_micros(F.col("event_time"))
    return ran.where(late >= F.lit(grace_seconds * 1_000_000)).select(
        "partition", "offset", "userid", "event_time",
        F.col("max_prior_event_time_before").alias("max_prior_event_time"),
    )


def offset_audit(records: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Per topic and partition: offset range, record count, gaps, repeats and out-of-time records.

    ``late_records`` counts records whose time is earlier than that of the
    record at the next lower offset.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("ts")
    )
    with_prev = previous_in_order(per_offset, ["topic", "partition"], "offset", bucket_width, ["ts"])
    late = F.coalesce(F.col("ts") < F.col("prev_ts"), F.lit(False))
    summary = with_prev.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).alias("late_records"),
    )
    return summary.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        F.col("records").cast("long"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("records") - F.col("distinct_offsets")).cast("long").alias("repeated"),
        F.col("late_records").cast("long"),
    )


def hot_accounts_by_window(transactions: DataFrame, top: int = 10, seconds: int = 2 * 3600) -> DataFrame:
    """Per-window spend of the ``top`` accounts by transaction count (ties: smaller id first).

    The ranking is an aggregate followed by a bounded top-k; the ``top``
    rows are broadcast (their size is fixed by ``top``) to filter the stream.
    """
    counts = transactions.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.orderBy(F.col("n").desc(), F.col("userid").asc()).limit(top)
    ranked = ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("userid").asc())).cast("int")
    )
    hot = transactions.join(F.broadcast(ranked.select("userid", "rank")), "userid")
    per_window = hot.groupBy("rank", "userid", window_start(F.col("event_time"), seconds).alias("w")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount")
    )
    return per_window.select(
        "rank", "userid", format_time(F.col("w")).alias("window_start"), "transactions", "total_amount"
    )
