"""The whole monitor as one continuous job.

Each micro-batch of the two record logs runs the batch operators on what
arrived, beside what earlier batches stored:

1. its customer changes join the stored changes;
2. its transactions are enriched with the customer version in force at their
   event time, by the same point-in-time join as the batch jobs (or, in ``live``
   mode, with the customer's latest version that has arrived);
3. its spend continues the stored totals of the windows that it touches, and
   each transaction that makes a window pass its threshold, or stop passing,
   emits an alert upsert or a withdrawal.

Each record is decoded once, into a table of the batch that all later steps read.
Every record that is lost on the way to the alert rule is in one reject log, with its
stage and its unchanged payload.

Changes and window totals are state tables (:mod:`cardwatch.streaming.state`), so
nothing expires: a transaction that arrives weeks late still finds its customer and its
window.  A batch reads the customer buckets and the days of its own transactions only.
Every output has one folder for each batch, so a retried batch replaces its own rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators.changes import customer_versions, fold_customers
from cardwatch.operators.decode import CHANGE_COLUMNS, TRANSACTION_COLUMNS, classify_changes, classify_transactions
from cardwatch.operators.enrich import ENRICHED_COLUMNS, enrich_asof, enrich_current
from cardwatch.operators.ordered import split_marked
from cardwatch.schemas import ALERT_KEYS, CUSTOMER_ATTRIBUTES, TRANSACTION_TOPIC
from cardwatch.sinks import write_batch
from cardwatch.sources import read_log_stream
from cardwatch.streaming import run_available
from cardwatch.streaming.state import StateTable

#: The alert rules by the prefix of their output folders: per account, and per card as the rule is written.
RULES = {"": A.ACCOUNT_KEYS, "card_": ALERT_KEYS}

#: What names a record of a log.
RECORD_KEY = ["topic", "partition", "offset"]

#: Buckets of customers; a state table keeps the number it was started with.
CUSTOMER_BUCKETS = 64

#: Transactions of a batch for each partition of its shuffles.
PARTITION_ROWS = 200_000

_KEY_TYPES = {"userid": "int"}


def change_state(out: str) -> StateTable:
    """All customer changes so far, in buckets of customers."""
    columns = "partition int, offset long, change_ts timestamp, key_id int, op string, id int"
    attributes = ", ".join(f"{c} {'double' if c == 'avg_credit_spend' else 'string'}" for c in CUSTOMER_ATTRIBUTES)
    return StateTable(os.path.join(out, "changes"), "bucket", f"bucket int, {columns}, {attributes}")


def total_state(out: str, prefix: str) -> StateTable:
    """A rule's window totals so far, by day; those of recent batches come from their enriched transactions."""
    keys = RULES[prefix]
    columns = ", ".join(f"{key} {_KEY_TYPES.get(key, 'string')}" for key in keys)
    return StateTable(
        os.path.join(out, f"{prefix}totals"),
        "day",
        f"day date, window_ts timestamp, {columns}, amount double, avg_credit_spend double",
        merge=lambda rows: add_up(rows, keys),
        stored=lambda spark, batch: spent(spark.read.parquet(os.path.join(out, "enriched", f"batch_id={batch}")), keys),
    )


def spent(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Enriched transactions that a rule can group, with their window and its day."""
    return A.with_window(enriched).dropna(subset=keys).withColumn("day", F.to_date("window_ts"))


def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each window and group: the amount spent and the largest threshold."""
    return rows.groupBy("day", "window_ts", *keys).agg(
        F.sum("amount").alias("amount"), F.max("avg_credit_spend").alias("avg_credit_spend")
    )


def _bucket(customer: str) -> Column:
    return F.pmod(F.hash(customer), F.lit(CUSTOMER_BUCKETS)).alias("bucket")


def enrich_batch(records: DataFrame, batch_id: int, out: str, live: bool) -> DataFrame:
    """Decode a batch once, store its customer changes, enrich its transactions and log what is lost."""
    spark = records.sparkSession
    changes = _stored(classify_changes(records).where(~F.col("is_tombstone")), batch_id, out, "decoded_changes")
    received = classify_transactions(records.where(F.col("topic") == TRANSACTION_TOPIC))
    received = _stored(received, batch_id, out, "decoded_transactions")
    customers = change_state(out)
    usable = changes.where(F.col("reason").isNull()).select(*CHANGE_COLUMNS, _bucket("id"))
    customers.add(usable.hint("rebalance", "bucket"), batch_id)

    _fit_partitions(spark, received.count())

    # payloads are long: only those of transactions that are lost in any case go through the join
    unfit = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in ALERT_KEYS if key in TRANSACTION_COLUMNS])
    transactions = received.where(F.col("reason").isNull()).select(
        *TRANSACTION_COLUMNS, "timestamp", F.when(unfit, F.col("payload")).alias("payload")
    )
    buckets = [row.bucket for row in transactions.select(_bucket("userid")).distinct().collect()]  # a fixed number at most
    buyers = transactions.select(F.col("userid").alias("id")).distinct()
    known = customers.read(spark, batch_id + 1, buckets).join(buyers, "id", "left_semi")
    if live:
        found = enrich_current(transactions, fold_customers(known), "left").withColumn("known", F.col("customer_id").isNotNull())
    else:
        found = enrich_asof(transactions, customer_versions(known)).withColumn("known", F.col("version_from").isNotNull())
    columns = dict.fromkeys([*ENRICHED_COLUMNS, "topic", "partition", "offset", "event_time", "timestamp"])
    judged = _stored(with_stage(found).select(*columns, "known", "stage", "payload"), batch_id, out, "judged_transactions")
    write_batch(lost_records(changes, received, judged), os.path.join(out, "rejects"), batch_id)
    return _stored(judged.where("known").select(*columns), batch_id, out, "enriched")


def _fit_partitions(spark: SparkSession, transactions: int) -> None:
    """Let the shuffles of a large batch have enough partitions for each task to sort its rows in memory.

    A stream runs its batches in a session of its own, so no other job is affected.
    """
    needed = transactions // PARTITION_ROWS
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", needed)


def _stored(rows: DataFrame, batch_id: int, out: str, name: str) -> DataFrame:
    """Rows of a batch, written and read again."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_batch(rows, os.path.join(out, name), batch_id))


def with_stage(found: DataFrame) -> DataFrame:
    """Add the ``stage`` that loses a decoded transaction."""
    ungrouped = reduce(lambda a, b: a | b, [F.col(key).isNull() for key in ALERT_KEYS])
    return found.withColumn("stage", F.when(~F.col("known"), "customer").when(ungrouped, "alert"))


def lost_records(changes: DataFrame, received: DataFrame, judged: DataFrame) -> DataFrame:
    """Records that don't reach the written alert rule: ``stage`` says whether the change or transaction
    was broken, its customer unknown, or a grouping column null."""
    broken = [
        rows.where(F.col("reason").isNotNull()).withColumn("stage", F.lit(stage))
        for rows, stage in ((changes, "change"), (received, "transaction"))
    ]
    lost = judged.where(F.col("stage").isNotNull())
    parts = [*broken, lost.where(F.col("payload").isNotNull()), _with_payload(lost.where(F.col("payload").isNull()), received)]
    return reduce(DataFrame.union, [rows.select(*RECORD_KEY, "stage", "payload") for rows in parts])


def _with_payload(lost: DataFrame, received: DataFrame) -> DataFrame:
    """Transactions lost for what their customer lacks, with their payload as received.

    Few customers lack anything, so the payloads are looked for among theirs only.
    """
    theirs, _ = split_marked(received.where(F.col("reason").isNull()), ["userid"], lost.select("userid"))
    # transactions that are equal in all of this are lost alike, and each stays a row of its own
    cause = [*RECORD_KEY, "userid", "event_time", "credit_card_number"]
    stages = lost.select(*[F.col(name).alias(f"_{name}") for name in cause], "stage").distinct()
    return theirs.join(stages, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in cause])


def continue_alerts(enriched: DataFrame, batch_id: int, out: str, prefix: str, keys: list[str]) -> DataFrame:
    """Alert changes of a batch, whose windows start from the totals of earlier batches."""
    windows = spent(enriched, keys)
    totals = total_state(out, prefix)
    totals.add(windows, batch_id)
    if batch_id == 0:
        return A.alert_changelog(enriched, keys)
    days = [row.day for row in windows.select("day").distinct().collect()]  # as many as the batch has dates
    touched = windows.select("window_ts", "userid").distinct()
    earlier = totals.read(enriched.sparkSession, batch_id, days).join(touched, ["window_ts", "userid"], "left_semi")
    carried = (
        add_up(earlier, keys)
        .withColumns(
            {
                "event_time": F.col("window_ts"),
                "timestamp": F.timestamp_seconds(F.lit(0)),
                "partition": F.lit(-1),
                "offset": F.lit(-1).cast("long"),
            }
        )
        .drop("window_ts", "day")
    )
    carried = _stored(carried, batch_id, out, f"{prefix}carried")
    changes = A.alert_changelog(enriched.unionByName(carried, allowMissingColumns=True), keys)
    return changes.where(F.col("partition") >= 0)


def write_monitor_batch(records: DataFrame, batch_id: int, out: str, live: bool) -> None:
    """Write one batch's enriched rows, and each rule's changelog records and alert documents."""
    enriched = enrich_batch(records, batch_id, out, live)
    for prefix, keys in RULES.items():
        changes = continue_alerts(enriched, batch_id, out, prefix, keys)
        path = write_batch(changes, os.path.join(out, f"{prefix}alerts"), batch_id)
        changes = enriched.sparkSession.read.parquet(path)
        write_batch(A.changelog_records(changes, keys), os.path.join(out, f"{prefix}changelog"), batch_id)
        write_batch(A.alert_documents(changes, keys), os.path.join(out, f"{prefix}documents"), batch_id)


def start_monitor_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    live: bool = False,
    options: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Run the continuous monitor over a record-log source until its available input is consumed."""
    run_available(
        read_log_stream(spark, source, fmt, options)
        .writeStream.foreachBatch(lambda batch, batch_id: write_monitor_batch(batch, batch_id, out, live))
        .option("checkpointLocation", checkpoint)
    )


def read_stream_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """All rows a stream wrote under ``out/name`` (one folder per batch id)."""
    path = os.path.join(out, name)
    return spark.read.option("basePath", path).parquet(path).drop("batch_id")


def read_stream_alerts(spark: SparkSession, out: str, prefix: str = "") -> DataFrame:
    """The live alerts of a rule: its latest change per window and group, withdrawals dropped."""
    path = os.path.join(out, f"{prefix}alerts")
    keys = RULES[prefix]
    values = F.struct("kind", "total_credit_spend", "avg_credit_spend")
    order = F.struct("batch_id", "timestamp", "partition", "offset")
    latest = spark.read.option("basePath", path).parquet(path).groupBy("window_start", *keys).agg(F.max_by(values, order).alias("last"))
    return latest.where(F.col("last.kind") == "upsert").select(
        "window_start", *keys, "last.total_credit_spend", "last.avg_credit_spend"
    )
