"""Named relations, the alert changelog table and date-partitioned alert backfills.

* :func:`relation_registry` runs the batch monitor, registers its
  relations as views, replaces and drops them, and reports what readers
  see by name.
* :func:`alert_table_pull` writes the alert changelog and reads it back
  once, compacted by window and key.
* :func:`build_alert_table` / :func:`backfill_alert_days` keep a
  date-partitioned alert table: a backfill recomputes chosen days (all earlier
  customer changes still apply) and replaces exactly those partitions, so a
  rerun converges to the same table.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators.changes import customer_versions
from cardwatch.operators.decode import decode_transactions
from cardwatch.operators.enrich import enrich_asof, matched
from cardwatch.plans.monitor import (
    account_changelog,
    changes,
    enriched_full,
    register_relations,
    run_monitor,
    tx_records,
)
from cardwatch.session import materialize, scratch_path
from cardwatch.sinks import replace_partitions, write_table
from cardwatch.sinks.releases import Releases


def release_relations(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Run the batch monitor into a new release and let the relations' names lead to it."""
    paths: dict[str, str] = {}
    Releases(output_dir).release(
        spark, "monitor", lambda folder: paths.update(run_monitor(spark, source_dir, folder, register=False))
    )
    register_relations(spark, paths)
    return paths


def relation_registry(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Register the monitor's relations by name, replace one and drop a stale one.

    The relations are released together: their names lead to the release before until
    all of them are written.

    Returns one row per registered relation with the number of rows a
    reader sees through its name.
    """
    paths = release_relations(spark, source_dir, output_dir or scratch_path(spark, "monitor"))
    # replace a relation: readers of the enriched stream by name now see refunds left out
    spark.table("enriched_transactions").where("amount >= 0").createOrReplaceTempView("enriched_transactions")
    # drop a relation: the account rule's alerts are no longer offered by name
    spark.catalog.dropTempView("account_overspend_alerts")
    offered = [name for name in sorted(paths) if spark.catalog.tableExists(name)]
    counts = [spark.sql(f"SELECT '{name}' AS relation, count(*) AS rows FROM {name}") for name in offered]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def alert_table_pull(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the account rule's changelog records, then read the current alerts from them."""
    out = output_dir or scratch_path(spark, "alert-changelog")
    path = os.path.join(out, "alert_changelog")
    write_table(A.changelog_records(account_changelog(spark, source_dir)), path)
    return A.pull_alert_table(spark.read.parquet(path))


def _dated_alerts(enriched: DataFrame) -> DataFrame:
    alerts = A.threshold_alerts(A.windowed_spend(enriched, A.ACCOUNT_KEYS))
    return alerts.withColumn("alert_date", F.to_date(F.to_timestamp("window_start"))).select(
        "alert_date", "window_start", "userid", "total_credit_spend", "avg_credit_spend"
    )


def build_alert_table(spark: SparkSession, source_dir: str, table_dir: str) -> None:
    """(Re)build the whole date-partitioned account alert table."""
    write_table(_dated_alerts(enriched_full(spark, source_dir)), table_dir, partition_by=["alert_date"])


def records_of_days(records: DataFrame, days: list[str]) -> DataFrame:
    """Transaction records that may be of one of the days, found before any is decoded.

    A transaction's time begins with its day as written, unless the payload has escaped characters.
    """
    payload = F.col("value").cast("string")
    return records.where(reduce(lambda found, text: found | F.contains(payload, F.lit(text)), days, F.contains(payload, F.lit("\\"))))


def backfill_alert_days(spark: SparkSession, source_dir: str, table_dir: str, first_day: str, last_day: str) -> DataFrame:
    """Recompute alerts for ``first_day``..``last_day`` and replace exactly those partitions.

    Windows never cross midnight, so only the transactions of the chosen days
    are decoded and enter the join; all customer changes do.  Returns the table's full contents.
    """
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    days = [str(first + timedelta(days=k)) for k in range((last - first).days + 1)]
    chosen = decode_transactions(records_of_days(tx_records(spark, source_dir), days)).where(F.to_date("event_time").between(F.lit(first), F.lit(last)))
    chosen = materialize(chosen, "backfill-transactions")
    enriched = matched(enrich_asof(chosen, customer_versions(changes(spark, source_dir))))
    replace_partitions(materialize(_dated_alerts(enriched), "backfill-alerts"), table_dir, "alert_date", days)
    return spark.read.parquet(table_dir).select(
        "alert_date", "window_start", "userid", "total_credit_spend", "avg_credit_spend"
    )
