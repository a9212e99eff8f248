"""The whole monitor from its sources: the customer load file, threshold commands and the payment queue.

No change log is needed here.  A customer's threshold at a given time is the loaded
value plus what all commands for its first name have added by then.  That sum is kept
by name and time and joined point-in-time, so no command is ever paired with every
customer it applies to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import full_name
from cardwatch.functions.json import json_object
from cardwatch.operators import alerts as A
from cardwatch.operators.asof import asof_join
from cardwatch.operators.decode import TRANSACTION_COLUMNS, classify_transactions
from cardwatch.plans.customers import holder_table_load, release_daily_versions
from cardwatch.schemas import ALERT_KEYS, ENRICHED_COLUMNS
from cardwatch.session import materialize, scratch_path, use_utc
from cardwatch.sinks import publish
from cardwatch.sources import holders as H
from cardwatch.sources import read_table, table_path
from cardwatch.streaming.landing import land_queue


def with_thresholds(transactions: DataFrame, holders: DataFrame, edits: DataFrame) -> DataFrame:
    """Transactions of known customers, with the threshold in force at their event time."""
    known = transactions.join(holders.withColumnRenamed("id", "userid"), "userid")
    priced = asof_join(
        known, H.deltas_by_name(edits), left_key="first_name", right_key="first_name",
        left_time="event_time", right_time="issued_at", payload=["added"],
    )
    return priced.withColumns(
        {
            "avg_credit_spend": F.col("avg_credit_spend") + F.coalesce("added", F.lit(0.0)),
            "full_name": full_name(F.col("first_name"), F.col("last_name")),
        }
    )


def monitor_from_sources(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load customers, apply threshold commands, land the payment queue and raise stolen-card alerts.

    Writes the customer table with its refused rows, every threshold change with both row
    images, the landed log with its rejects, the enriched transactions, the alerts and
    their documents.
    """
    use_utc(spark)
    output_dir = output_dir or scratch_path(spark, "from-sources")
    holders = holder_table_load(spark, source_dir, output_dir)
    changes = H.threshold_changes(release_daily_versions(spark, source_dir, output_dir))
    images = {name: F.to_json(name, {"ignoreNullFields": "false"}) for name in ("before", "after")}
    publish(changes.withColumns(images), output_dir, "threshold_changes")

    landed = land_queue(spark, table_path(source_dir, "queue_messages"), os.path.join(output_dir, "landed_payments"))
    received = materialize(classify_transactions(landed), "classified-payments")
    refused = received.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "payload")
    publish(refused, output_dir, "rejects/landed_payments")
    transactions = received.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    enriched = with_thresholds(transactions, holders, read_table(spark, source_dir, "holder_edits"))
    enriched = publish(enriched.select(*ENRICHED_COLUMNS, "event_time"), output_dir, "enriched")
    alerts = publish(A.threshold_alerts(A.windowed_spend(enriched, ALERT_KEYS)), output_dir, "stolen_card_alerts")
    key = json_object({name: F.col(name) for name in ["window_start", *ALERT_KEYS]})
    publish(alerts.withColumn("_id", F.sha2(key, 256)), output_dir, "alert_documents", "json")
    return alerts
