"""Audit and analysis jobs over the logs and the enriched stream.

Each job takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.json import json_object
from cardwatch.operators import analytics, audits
from cardwatch.operators.components import card_clusters
from cardwatch.plans.monitor import change_records, enriched_full, transactions, tx_records
from cardwatch.schemas import TRANSACTION_FIELDS
from cardwatch.session import checkpoint_root, materialize, scratch_path, use_utc
from cardwatch.sources import table_path
from cardwatch.streaming.landing import land_queue


def refund_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded transactions with negative amounts."""
    return audits.refunds(transactions(spark, source_dir))


def card_burst_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same account, card and second: the bursts the written alert rule adds up."""
    return audits.card_bursts(transactions(spark, source_dir))


def hot_key_spend_by_window(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Per-window spend of the ``top`` busiest accounts."""
    spends = transactions(spark, source_dir).select("userid", "event_time", "amount")
    return audits.hot_accounts_by_window(materialize(spends, "decoded-transactions"), top)


def duplicate_payload_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction payloads the log holds more than once."""
    return audits.duplicate_payloads(tx_records(spark, source_dir))


def log_offset_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offset gaps, repeats and out-of-time records per topic and partition of both logs."""
    both = tx_records(spark, source_dir).unionByName(change_records(spark, source_dir))
    return audits.offset_audit(both)


def arrival_lag_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions per whole hour between event time and arrival in the log."""
    return audits.arrival_lag_histogram(transactions(spark, source_dir))


def beyond_grace_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions a day or more behind the newest event time already in the log."""
    times = transactions(spark, source_dir).select("partition", "offset", "userid", "event_time", "timestamp")
    return audits.beyond_grace(materialize(times, "decoded-transactions"))


def distinct_cards_per_user_window_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cards per account and two-hour window."""
    return analytics.distinct_cards_per_window(transactions(spark, source_dir))


def amount_quantiles_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of each customer's amounts."""
    return analytics.amount_quantiles(transactions(spark, source_dir))


def card_ip_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards clustered by shared source addresses."""
    checkpoint_root(spark)
    return card_clusters(transactions(spark, source_dir))


def spend_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enriched transaction scored against its customer's earlier amounts and cards."""
    return analytics.spend_anomaly_scores(materialize(enriched_full(spark, source_dir), "enriched-transactions"))


def transaction_json_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded transactions encoded back to JSON values (nulls written)."""
    tx = transactions(spark, source_dir)
    value = json_object({name: F.col(name) for name in TRANSACTION_FIELDS})
    return tx.select("partition", "offset", value.alias("value"))


def payload_landing(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append queued payment messages, unchanged, to a landed log; deliveries that it has are not landed again."""
    use_utc(spark)
    log = os.path.join(output_dir or scratch_path(spark, "landing"), "landed_payments")
    return land_queue(spark, table_path(source_dir, "queue_messages"), log)
