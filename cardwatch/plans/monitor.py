"""The monitor's batch jobs, one function per named result.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the record
logs ``tx_records`` and ``holder_changes`` (and the customer load file and
edit commands) as Parquet.  Jobs that take an ``output_dir`` write their tables and
reject logs there, by default to a new folder below the shared checkpoint
folder, and return their result as written.  A repeated run replaces its tables.
The relations under "inputs" are lazy, for jobs to build on.

The flow mirrors the streaming application:

    holder_changes --decode--> changes --fold--> customers
                                    \\--versions--\\
    tx_records --decode--> transactions --as-of join--> enriched
                                                           |
                                   2 h windows, SUM > MAX threshold
                                                           |
                                                        alerts
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.json import json_object
from cardwatch.operators import alerts as A
from cardwatch.operators.asof import asof_join
from cardwatch.operators.changes import customer_versions, fold_customers
from cardwatch.operators.decode import (
    CHANGE_COLUMNS,
    TRANSACTION_COLUMNS,
    change_rejects,
    classify_transactions,
    decode_changes,
    decode_transactions,
    recover_transactions,
)
from cardwatch.operators.decode import transaction_rejects as decode_rejects
from cardwatch.operators.enrich import enrich_asof, enrich_current, enriched_view, matched
from cardwatch.schemas import ALERT_KEYS, CUSTOMER_ATTRIBUTES, CUSTOMER_TABLE
from cardwatch.session import materialize, scratch_path, use_utc
from cardwatch.sinks import publish, write_table
from cardwatch.sources import read_log, table_path
from cardwatch.streaming.landing import land_queue

TX_LOG = "tx_records"
CHANGE_LOG = "holder_changes"


# ---------------------------------------------------------------- inputs


def tx_records(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(source_dir, TX_LOG))


def change_records(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(source_dir, CHANGE_LOG))


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded transactions, with record ``timestamp`` kept for log order."""
    return decode_transactions(tx_records(spark, source_dir))


def changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_changes(change_records(spark, source_dir)).withColumn(
        "topic", F.lit("cdc.public.cardholders")
    )


def split_transactions(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Decode the transaction log in one pass: rejects go to the reject log, the rest is returned as written."""
    rejected = F.col("reason").isNotNull()
    classified = classify_transactions(tx_records(spark, source_dir))
    # only a reject's payload is read again
    classified = materialize(classified.withColumn("payload", F.when(rejected, F.col("payload"))), "classified-transactions")
    rejects = classified.where(rejected).select("topic", "partition", "offset", "reason", "payload")
    publish(rejects, output_dir, "rejects/transactions")
    return classified.where(~rejected).select(*TRANSACTION_COLUMNS, "timestamp")


def split_and_enrich(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """The enriched transactions with every internal column; rejects of both logs are written on the way."""
    change_log_rejects(spark, source_dir, output_dir)
    tx = split_transactions(spark, source_dir, output_dir)
    return matched(enrich_asof(tx, customer_versions(changes(spark, source_dir))))


def customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return fold_customers(changes(spark, source_dir))


def enriched_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All decoded transactions, left-outer as-of joined to customer versions.

    The join reads its left side twice, so the decoded log is written first:
    the raw log is scanned and parsed once, whatever its size.
    """
    decoded = materialize(transactions(spark, source_dir), "decoded-transactions")
    return enrich_asof(decoded, customer_versions(changes(spark, source_dir)))


def enriched_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched transactions with every internal column (event and record time)."""
    return matched(enriched_all(spark, source_dir))


def account_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert changes of the account rule; its ordered totals read the written enriched rows."""
    return A.alert_changelog(materialize(enriched_full(spark, source_dir), "enriched-transactions"))


# ---------------------------------------------------------------- decoding


def transaction_decode(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed transactions with event time; bad records go to the reject log."""
    decoded = split_transactions(spark, source_dir, output_dir or scratch_path(spark, "decode"))
    return decoded.select(*TRANSACTION_COLUMNS)


def transaction_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the reject log of transaction records that fail decoding, with the first failed check."""
    return publish(decode_rejects(tx_records(spark, source_dir)), output_dir, "rejects/transactions")


def rejected_transaction_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected transactions that a lenient reading accepts: names in any case, numbers sent as text."""
    return recover_transactions(tx_records(spark, source_dir))


def change_log_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer change events as operation code and typed row image."""
    return decode_changes(change_records(spark, source_dir)).select(*CHANGE_COLUMNS)


def change_log_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the reject log of customer change records that fail decoding (tombstones are not rejects)."""
    return publish(change_rejects(change_records(spark, source_dir)), output_dir, "rejects/changes")


# ---------------------------------------------------------------- customer table


def customer_table_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current customer table as JSON records: latest non-null value per column, deletes ignored."""
    return publish(customer_table(spark, source_dir), output_dir, "customers", "json")


def holder_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history: each folded version with the span it was in force."""
    return customer_versions(changes(spark, source_dir)).select(
        "customer_id", "valid_from", "valid_to", *CUSTOMER_ATTRIBUTES
    )


def customer_changelog_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The folded customer table as JSON changelog records, one per change row.

    After each change (offset order) the fold of that customer's rows so far
    is published under the key ``{"CUSTOMER_ID": id}``.
    """
    rows = changes(spark, source_dir).where(F.col("id").isNotNull())
    upto = Window.partitionBy("id").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folded = rows.select(
        "partition",
        "offset",
        "id",
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("offset"))).over(upto).alias(c) for c in CUSTOMER_ATTRIBUTES],
    )
    return folded.select(
        "partition",
        "offset",
        json_object({"CUSTOMER_ID": F.col("id")}).alias("key"),
        json_object({c.upper(): F.col(c) for c in CUSTOMER_ATTRIBUTES}).alias("value"),
    )


# ---------------------------------------------------------------- enrichment


def enriched_transactions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the transactions with the customer record in force at their event time, and the rejects of both logs."""
    output_dir = output_dir or scratch_path(spark, "enrichment")
    return publish(enriched_view(split_and_enrich(spark, source_dir, output_dir)), output_dir, "enriched")


def enriched_transactions_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions enriched with the customer's current (folded) record."""
    tx = transactions(spark, source_dir)
    customers = fold_customers(changes(spark, source_dir))
    return enriched_view(enrich_current(tx, customers))


def unmatched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded transactions the point-in-time enrichment drops.

    ``known_later`` tells a customer created after the transaction from one
    the change log never mentions.
    """
    unmatched = enriched_all(spark, source_dir).where(F.col("version_from").isNull())
    known = fold_customers(changes(spark, source_dir)).select("customer_id")
    joined = unmatched.join(known.hint("merge"), unmatched["userid"] == known["customer_id"], "left")
    return joined.select(
        "partition", "offset", "userid", "event_time", F.col("customer_id").isNotNull().alias("known_later")
    )


def enriched_transactions_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every transaction record that enrichment cannot use, with its reason, in one written reject log.

    ``decoded`` tells records without a customer in force from those that fail decoding.
    """
    records = materialize(classify_transactions(tx_records(spark, source_dir)), "classified-transactions")
    columns = ["topic", "partition", "offset", "decoded", "reason", "payload"]
    broken = records.where(F.col("reason").isNotNull()).withColumn("decoded", F.lit(False))
    joined = enrich_asof(records.where(F.col("reason").isNull()), customer_versions(changes(spark, source_dir)))
    unknown = joined.where(F.col("version_from").isNull()).withColumns(
        {"decoded": F.lit(True), "reason": F.lit("no customer")}
    )
    path = os.path.join(output_dir or scratch_path(spark, "rejects"), "unusable_transactions")
    write_table(broken.select(*columns).unionByName(unknown.select(*columns)), path)
    return spark.read.parquet(path)


def deleted_customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched transactions whose customer's latest change at that time was a delete.

    Deletes carry no row image, so a deleted customer still matches the
    fold; this audit finds those rows.  The latest change per record key is
    tracked as of each change time and joined point-in-time.
    """
    ch = changes(spark, source_dir).where(F.col("key_id").isNotNull())
    upto = Window.partitionBy("key_id").orderBy("change_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = ch.select(
        "key_id", "change_ts", "offset", F.max_by(F.struct("op", "change_ts"), F.col("offset")).over(upto).alias("s")
    )
    last_at_time = Window.partitionBy("key_id").orderBy("change_ts", "offset")
    states = (
        states.withColumn("_next", F.lead("change_ts").over(last_at_time))
        .where(F.col("_next").isNull() | (F.col("_next") != F.col("change_ts")))
        .select("key_id", "change_ts", F.col("s.op").alias("last_op"), F.col("s.change_ts").alias("last_change_ts"))
    )
    enriched = materialize(enriched_full(spark, source_dir), "enriched-transactions")
    joined = asof_join(
        enriched,
        states,
        left_key="userid",
        right_key="key_id",
        left_time="event_time",
        right_time="change_ts",
        payload=["last_op", "last_change_ts"],
        matched_time="_state_ts",
    )
    return joined.where(F.col("last_op") == "d").select(
        "partition", "offset", "userid", "transaction_timestamp", "avg_credit_spend",
        F.col("last_change_ts").alias("deleted_at"),
    )


def threshold_asof_vs_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose threshold differs between point-in-time and current enrichment."""
    asof = enriched_full(spark, source_dir).select(
        "partition", "offset", "userid", F.col("avg_credit_spend").alias("asof_threshold")
    )
    current = fold_customers(changes(spark, source_dir)).select(
        "customer_id", F.col("avg_credit_spend").alias("current_threshold")
    )
    joined = asof.join(current.hint("merge"), asof["userid"] == current["customer_id"], "inner")
    return joined.where(~F.col("asof_threshold").eqNullSafe(F.col("current_threshold"))).select(
        "partition", "offset", "userid", "asof_threshold", "current_threshold"
    )


# ---------------------------------------------------------------- alerts


def windowed_spend_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per two-hour window and alert grouping, before the threshold filter."""
    return A.windowed_spend(enriched_full(spark, source_dir), ALERT_KEYS)


def card_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written rule's alerts as a lazy relation."""
    return A.threshold_alerts(A.windowed_spend(enriched_full(spark, source_dir), ALERT_KEYS))


def account_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account rule's alerts as a lazy relation."""
    return A.threshold_alerts(A.windowed_spend(enriched_full(spark, source_dir), A.ACCOUNT_KEYS))


def stolen_card_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Possibly stolen cards: same-card, same-second spend in a window above the threshold in force.

    Runs the whole batch monitor, which writes rejects, customers, enriched rows and
    alerts and registers them as views.
    """
    paths = run_monitor(spark, source_dir, output_dir or scratch_path(spark, "monitor"))
    return spark.read.parquet(paths["stolen_card_alerts"])


def account_overspend_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the accounts whose two-hour spend exceeds the threshold in force (the rule as described)."""
    output_dir = output_dir or scratch_path(spark, "account-alerts")
    totals = A.windowed_spend(split_and_enrich(spark, source_dir, output_dir), A.ACCOUNT_KEYS)
    return publish(A.threshold_alerts(totals), output_dir, "account_overspend_alerts")


def alert_rule_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windows and accounts for which only one of the two alert rules fires."""
    enriched = materialize(enriched_full(spark, source_dir), "enriched-transactions")
    accounts = A.windowed_spend(enriched, A.ACCOUNT_KEYS)
    cards = A.threshold_alerts(A.windowed_spend(enriched, ALERT_KEYS))
    fired = cards.groupBy("window_start", "userid").agg(F.count(F.lit(1)).alias("card_alerts"))
    account_alert = F.coalesce(F.col("total_credit_spend") > F.col("avg_credit_spend"), F.lit(False))
    both = accounts.join(fired, ["window_start", "userid"], "left").withColumns(
        {"account_alert": account_alert, "card_alerts": F.coalesce("card_alerts", F.lit(0))}
    )
    return both.where(F.col("account_alert") != (F.col("card_alerts") > 0)).select(
        "window_start", "userid", "account_alert", "card_alerts", "total_credit_spend", "avg_credit_spend"
    )


def stolen_card_alerts_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written rule evaluated against the current customer table."""
    tx = transactions(spark, source_dir)
    customers = fold_customers(changes(spark, source_dir))
    return A.threshold_alerts(A.windowed_spend(enrich_current(tx, customers), ALERT_KEYS))


def alert_null_key_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the reject log of enriched rows the written rule cannot group (null card or email)."""
    return publish(A.null_key_rows(enriched_full(spark, source_dir)), output_dir, "rejects/alert_keys")


def overspend_alert_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert upserts and withdrawals of the account rule, replayed one transaction at a time."""
    return account_changelog(spark, source_dir).drop("timestamp")


def alert_changelog_records(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write alert changes as a log of JSON key/value records."""
    records = A.changelog_records(account_changelog(spark, source_dir)).select("partition", "offset", "key", "value")
    return publish(records, output_dir, "alert_changelog")


def alert_documents(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write alert upserts as JSON documents with retry-safe ids; a repeated run replaces them."""
    return publish(A.alert_documents(account_changelog(spark, source_dir)), output_dir, "alert_documents", "json")


def alert_documents_value_only(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write alert upserts as JSON documents that hold the value columns alone, under fresh ids."""
    documents = A.value_only_documents(account_changelog(spark, source_dir))
    return publish(documents, output_dir, "alert_values", "json")


def alert_case_files(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a case document for each account alert: the customer and every transaction behind it."""
    enriched = materialize(enriched_full(spark, source_dir).select(*A.CASE_COLUMNS), "enriched-transactions")
    alerts = materialize(A.threshold_alerts(A.windowed_spend(enriched, A.ACCOUNT_KEYS)), "account-alerts")
    return publish(A.case_files(enriched, alerts), output_dir, "alert_cases", "json")


def queue_backlog_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the queue's waiting messages behind the transaction log and report the account alerts they change.

    The landed records continue the offsets of partition 0 in a log of their own, to
    which a repeated run adds only deliveries that are new to the queue.
    Landed records that fail decoding go to ``rejects/landed_payments``, and the
    alert table over the whole log to ``account_overspend_alerts``.
    """
    output_dir = output_dir or scratch_path(spark, "queue-backlog")
    log = tx_records(spark, source_dir)
    last = log.where(F.col("partition") == 0).agg(F.max("offset")).first()[0]
    landed = land_queue(
        spark,
        table_path(source_dir, "queue_messages"),
        os.path.join(output_dir, "landed_payments"),
        first_offset=0 if last is None else last + 1,
    )
    publish(decode_rejects(landed), output_dir, "rejects/landed_payments")
    decoded = decode_transactions(log).withColumn("arrived", F.lit(False)).unionByName(
        decode_transactions(landed).withColumn("arrived", F.lit(True))
    )
    versions = customer_versions(changes(spark, source_dir))
    enriched = matched(enrich_asof(materialize(decoded, "decoded-transactions"), versions))
    totals = materialize(A.totals_with_arrivals(enriched), "account-totals")
    alerts = A.threshold_alerts(totals).drop("previous_total", "previous_threshold")
    publish(alerts, output_dir, "account_overspend_alerts")
    return publish(A.changed_alerts(totals), output_dir, "changed_alerts")


def alert_share_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of enriched transactions in an alerting group of the written rule."""
    return A.alert_share_by_day(enriched_full(spark, source_dir))


def customer_average_window_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's mean spend per active window beside the stored threshold."""
    enriched = A.with_window(enriched_full(spark, source_dir))
    per_window = (
        enriched.groupBy("userid", "window_ts").agg(F.sum("amount").alias("total")).where(F.col("total").isNotNull())
    )
    per_user = per_window.groupBy("userid").agg(
        F.count(F.lit(1)).alias("windows"), F.avg("total").alias("mean_window_spend")
    )
    customers = fold_customers(changes(spark, source_dir)).select(
        "customer_id", F.col("avg_credit_spend").alias("stored_threshold")
    )
    joined = per_user.join(customers.hint("merge"), per_user["userid"] == customers["customer_id"], "left")
    return joined.select("userid", "windows", "mean_window_spend", "stored_threshold")


# ---------------------------------------------------------------- whole monitor


RELATIONS = {
    "customers": "customers",
    "enriched_transactions": "enriched",
    "stolen_card_alerts": "stolen_card_alerts",
    "account_overspend_alerts": "account_overspend_alerts",
}


def run_monitor(spark: SparkSession, source_dir: str, output_dir: str, register: bool = True) -> dict[str, str]:
    """Run the whole batch monitor and write every relation under ``output_dir``.

    The transaction log is decoded once and every table is replaced on rerun.
    Returns relation name -> path.
    """
    use_utc(spark)
    paths = {name: os.path.join(output_dir, sub) for name, sub in RELATIONS.items()}
    write_table(customer_table(spark, source_dir), paths["customers"], fmt="json")
    full = publish(split_and_enrich(spark, source_dir, output_dir), output_dir, RELATIONS["enriched_transactions"])
    write_table(A.threshold_alerts(A.windowed_spend(full, ALERT_KEYS)), paths["stolen_card_alerts"])
    write_table(A.threshold_alerts(A.windowed_spend(full, A.ACCOUNT_KEYS)), paths["account_overspend_alerts"])
    if register:
        register_relations(spark, paths)
    return paths


def register_relations(spark: SparkSession, paths: dict[str, str]) -> None:
    """Name the monitor's relations as temporary views (replacing earlier ones)."""
    for name, path in paths.items():
        if name == "customers":
            relation = spark.read.schema(CUSTOMER_TABLE).json(path)
        else:
            relation = spark.read.parquet(path)
        if name == "enriched_transactions":  # stored with the columns that only the alert rules need
            relation = enriched_view(relation)
        relation.createOrReplaceTempView(name)
