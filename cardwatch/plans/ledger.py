"""Exact money and redelivered messages.

Elsewhere amounts are doubles, as the alert rules declare them.  Here they are the
decimal numbers that the payloads hold, so sums don't depend on any order.  Records with
the same payload are copies of one message; they are brought together by a digest of the
payload, combined in each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.time import format_time
from cardwatch.operators import alerts as A
from cardwatch.operators.changes import customer_versions
from cardwatch.operators.decode import classify_transactions
from cardwatch.operators.enrich import enrich_asof, matched
from cardwatch.plans.monitor import changes, tx_records
from cardwatch.session import materialize, scratch_path
from cardwatch.sinks import publish


def account_day_ledger(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write what each account spent and got back on each day, to the cent, and its running balance.

    Amounts that are too large to be payments go to ``rejects/ledger``.
    """
    output_dir = output_dir or scratch_path(spark, "ledger")
    records = classify_transactions(tx_records(spark, source_dir), exact=True)
    counted = records.where(F.col("reason").isNull() & F.col("amount").isNotNull())
    columns = [F.sha2("payload", 256).alias("digest"), "userid", F.to_date("event_time").alias("day"), "cents", "in_range"]
    oversized = F.when(~F.col("in_range"), F.col("payload")).alias("payload")
    counted = materialize(counted.select("topic", "partition", "offset", *columns, oversized), "exact-amounts")
    publish(counted.where("not in_range").select("topic", "partition", "offset", "payload"), output_dir, "rejects/ledger")
    messages = counted.where("in_range").select("digest", "userid", "day", "cents").distinct()
    side = lambda sign: F.coalesce(F.sum(F.when(F.col("cents") * sign > 0, F.col("cents") * sign)), F.lit(0)).cast("decimal(38,2)")
    days = messages.groupBy("userid", "day").agg(side(1).alias("spent"), side(-1).alias("refunded"))
    so_far = Window.partitionBy("userid").orderBy("day")  # one row for each day
    balance = F.sum(F.col("spent") - F.col("refunded")).over(so_far).cast("decimal(38,2)")
    return publish(days.withColumn("balance", balance), output_dir, "ledger")


def redelivery_alert_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account alerts that exist only because messages were delivered twice, and those that a repeated refund hides."""
    records = classify_transactions(tx_records(spark, source_dir)).where(F.col("reason").isNull())
    # copies agree in everything that comes from the payload
    messages = records.groupBy(F.sha2("payload", 256).alias("digest"), "userid", "event_time", "amount").count()
    versions = customer_versions(changes(spark, source_dir))
    enriched = A.with_window(matched(enrich_asof(materialize(messages, "distinct-payments"), versions)))
    totals = enriched.groupBy("window_ts", "userid").agg(
        F.sum(F.col("amount") * F.col("count")).alias("total_with_copies"),
        F.sum("amount").alias("total_without_copies"),
        F.max("avg_credit_spend").alias("avg_credit_spend"),
    )
    alerts = lambda total: F.coalesce(F.col(total) > F.col("avg_credit_spend"), F.lit(False))
    with_copies, without = alerts("total_with_copies"), alerts("total_without_copies")
    effect = F.when(with_copies & ~without, "false_alert").when(without & ~with_copies, "hidden_alert")
    return totals.select(
        format_time(F.col("window_ts")).alias("window_start"), "userid", effect.alias("effect"),
        "total_with_copies", "total_without_copies", "avg_credit_spend",
    ).where(F.col("effect").isNotNull())
