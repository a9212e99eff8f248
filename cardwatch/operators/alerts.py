"""Windowed spend totals, threshold alerts and the alert changelog.

The alert rule totals enriched spend per two-hour tumbling window and
grouping, and keeps a group when its total is strictly greater than the
largest threshold seen in it.  As the rule is written it groups by window,
account, card, name, email and the one-second transaction time (so it adds
up same-card, same-second bursts); the rule its description intends groups
by window and account only.  Both are the same aggregation with different
keys: partial sums and maxima are combined map-side before the shuffle.

A group can stop passing (a refund or a higher threshold arrives), so the
alert relation is a changelog: an upsert whenever a group passes and a
tombstone when a passing group stops passing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.json import json_object
from cardwatch.functions.time import floor_micros, format_time, window_start
from cardwatch.operators.ordered import running_aggregates
from cardwatch.schemas import ALERT_KEYS, WINDOW_SECONDS

ACCOUNT_KEYS = ["userid"]
LOG_ORDER = ["timestamp", "partition", "offset"]
CASE_ORDER = ["transaction_timestamp", "partition", "offset"]

#: What a case file and its alert need of an enriched transaction.
CASE_COLUMNS = [
    "userid", "event_time", *CASE_ORDER, "amount", "credit_card_number", "ip_address", "full_name", "email", "avg_credit_spend",
]


def with_window(df: DataFrame, seconds: int = WINDOW_SECONDS, time_col: str = "event_time") -> DataFrame:
    """Add ``window_ts``, the start of the epoch-aligned window holding the event time."""
    return df.withColumn("window_ts", window_start(F.col(time_col), seconds))


def windowed_spend(
    enriched: DataFrame,
    keys: list[str] | None = None,
    seconds: int = WINDOW_SECONDS,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Total spend and largest threshold per window and grouping.

    Rows with a null grouping value are left out (as the streaming rule
    cannot key them).  ``total_credit_spend`` sums non-null amounts;
    ``avg_credit_spend`` is the largest threshold in the group, not the
    latest.
    """
    keys = ALERT_KEYS if keys is None else keys
    df = with_window(enriched, seconds)
    if drop_null_keys and keys:
        df = df.dropna(subset=keys)
    totals = df.groupBy("window_ts", *keys).agg(
        F.sum("amount").alias("total_credit_spend"),
        F.max("avg_credit_spend").alias("avg_credit_spend"),
    )
    return totals.select(
        format_time(F.col("window_ts")).alias("window_start"), *keys, "total_credit_spend", "avg_credit_spend"
    )


def threshold_alerts(totals: DataFrame) -> DataFrame:
    """Groups whose total is strictly greater than their threshold (nulls never alert)."""
    return totals.where(F.col("total_credit_spend") > F.col("avg_credit_spend"))


def null_key_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows the written rule cannot group: a null card or a null email."""
    card_missing = F.col("credit_card_number").isNull()
    email_missing = F.col("email").isNull()
    return enriched.where(card_missing | email_missing).select(
        "partition", "offset", "userid", card_missing.alias("card_missing"), email_missing.alias("email_missing")
    )


def alert_changelog(
    enriched: DataFrame,
    keys: list[str] | None = None,
    seconds: int = WINDOW_SECONDS,
    order_bucket_seconds: int = 300,
) -> DataFrame:
    """Replay enriched transactions in log order and emit alert upserts and withdrawals.

    Log order is record time, then partition, then offset.  After each
    transaction its group's running total and running largest threshold
    decide: passing emits ``upsert`` with both values; failing right after a
    passing state emits ``tombstone`` with nulls; otherwise nothing.  The
    running aggregates are computed per group in record-time buckets of
    ``order_bucket_seconds`` so a busy account's window is split over tasks.
    Groups of one card and second mostly hold a single transaction, which needs no order.
    """
    keys = ACCOUNT_KEYS if keys is None else keys
    df = with_window(enriched, seconds).dropna(subset=keys)
    df = df.withColumn("_rb", floor_micros(F.col("timestamp"), order_bucket_seconds))
    ran = running_aggregates(
        df,
        ["window_ts", *keys],
        LOG_ORDER,
        "_rb",
        sums={"_total": "amount"},
        maxes={"_threshold": "avg_credit_spend"},
        inclusive=True,
        exclusive=True,
        mostly_alone="transaction_timestamp" in keys,
    )
    passing = F.coalesce(F.col("_total") > F.col("_threshold"), F.lit(False))
    passed_before = F.coalesce(F.col("_total_before") > F.col("_threshold_before"), F.lit(False))
    kind = F.when(passing, F.lit("upsert")).when(passed_before, F.lit("tombstone"))
    out = ran.withColumn("kind", kind).where(F.col("kind").isNotNull())
    upsert = F.col("kind") == "upsert"
    return out.select(
        "partition",
        "offset",
        "timestamp",
        format_time(F.col("window_ts")).alias("window_start"),
        *keys,
        "kind",
        F.when(upsert, F.col("_total")).alias("total_credit_spend"),
        F.when(upsert, F.col("_threshold")).alias("avg_credit_spend"),
    )


def changelog_records(changelog: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Encode alert changes as JSON records: grouping columns in the key, the rest in the value.

    The value uses upper-case names and writes nulls; a tombstone has a
    null value.  ``window_start`` and ``timestamp`` are kept beside the
    record so a reader can compact windowed keys in log order.
    """
    keys = ACCOUNT_KEYS if keys is None else keys
    key = json_object({k: F.col(k) for k in keys})
    value = json_object(
        {
            "WINDOW_START": F.col("window_start"),
            "TOTAL_CREDIT_SPEND": F.col("total_credit_spend"),
            "AVG_CREDIT_SPEND": F.col("avg_credit_spend"),
        }
    )
    return changelog.select(
        "partition",
        "offset",
        key.alias("key"),
        F.when(F.col("kind") == "upsert", value).alias("value"),
        "window_start",
        "timestamp",
    )


def alert_documents(changelog: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One document per alert upsert, with an id a retried batch reproduces.

    ``_id`` hashes the window, the grouping key and the causing
    transaction's coordinates, so rewriting the same input overwrites rather
    than duplicates.
    """
    keys = ACCOUNT_KEYS if keys is None else keys
    ident = F.concat_ws("|", F.col("window_start"), *[F.col(k).cast("string") for k in keys],
                        F.col("partition").cast("string"), F.col("offset").cast("string"))
    return changelog.where(F.col("kind") == "upsert").select(
        F.sha2(ident, 256).alias("_id"), "window_start", *keys, "total_credit_spend", "avg_credit_spend"
    )


def case_files(enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """One case per account alert: the customer as last seen, and every transaction of the window.

    Only the rows of alerting windows are gathered.  A case holds what one account
    spent in one window, which is what a reader of the case has to look at.
    """
    order = CASE_ORDER
    listed = [*order, "amount", "credit_card_number", "ip_address"]
    shown = ["partition", "offset", "transaction_timestamp", *listed[3:]]
    rows = with_window(enriched).withColumn("window_start", format_time(F.col("window_ts")))
    cases = rows.join(alerts, ["window_start", "userid"], "left_semi").groupBy("window_start", "userid").agg(
        F.max_by(F.struct("full_name", "email"), F.struct(*order)).alias("customer"),
        F.sort_array(F.collect_list(F.struct(*listed))).alias("found"),
    )
    cards = F.array_distinct(F.filter("found.credit_card_number", lambda card: card.isNotNull()))
    return cases.join(alerts, ["window_start", "userid"]).select(
        "window_start",
        "userid",
        "customer.full_name",
        "customer.email",
        "total_credit_spend",
        "avg_credit_spend",
        F.size(cards).cast("long").alias("cards"),
        F.transform("found", lambda t: F.struct(*[t[c].alias(c) for c in shown])).alias("transactions"),
    )


def totals_with_arrivals(enriched: DataFrame, arrived: str = "arrived") -> DataFrame:
    """Account totals and thresholds per window, ``previous_*`` without the rows marked ``arrived``."""
    parts = windowed_spend(enriched, [*ACCOUNT_KEYS, arrived])
    before = lambda column: F.when(~F.col(arrived), F.col(column))
    return parts.groupBy("window_start", *ACCOUNT_KEYS).agg(
        F.sum("total_credit_spend").alias("total_credit_spend"),
        F.max("avg_credit_spend").alias("avg_credit_spend"),
        F.sum(before("total_credit_spend")).alias("previous_total"),
        F.max(before("avg_credit_spend")).alias("previous_threshold"),
    )


def changed_alerts(totals: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Alerts that the arrived rows of :func:`totals_with_arrivals` raise, change or withdraw."""
    now = F.coalesce(F.col("total_credit_spend") > F.col("avg_credit_spend"), F.lit(False))
    before = F.coalesce(F.col("previous_total") > F.col("previous_threshold"), F.lit(False))
    moved = (F.abs(F.col("total_credit_spend") - F.col("previous_total")) > tolerance) | (
        F.col("avg_credit_spend") != F.col("previous_threshold")
    )
    change = F.when(now & ~before, "raised").when(before & ~now, "withdrawn").when(now & before & moved, "changed")
    return totals.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "window_start",
        *ACCOUNT_KEYS,
        "change",
        F.when(now, F.col("total_credit_spend")).alias("total_credit_spend"),
        F.when(now, F.col("avg_credit_spend")).alias("avg_credit_spend"),
        F.when(before, F.col("previous_total")).alias("previous_total"),
    )


def value_only_documents(changelog: DataFrame) -> DataFrame:
    """Alert upserts in the original stored shape: the value columns under a fresh id."""
    return changelog.where(F.col("kind") == "upsert").select(
        F.expr("uuid()").alias("_id"),
        F.col("window_start").alias("WINDOW_START"),
        F.col("total_credit_spend").alias("TOTAL_CREDIT_SPEND"),
        F.col("avg_credit_spend").alias("AVG_CREDIT_SPEND"),
    )


def pull_alert_table(records: DataFrame, keys_schema: str = "userid int") -> DataFrame:
    """Current alerts from changelog records: latest record per window and key, tombstones dropped."""
    latest = records.groupBy("window_start", "key").agg(
        F.max_by(F.col("value"), F.struct(*LOG_ORDER)).alias("value")
    )
    live = latest.where(F.col("value").isNotNull())
    k = F.from_json(F.col("key"), keys_schema)
    v = F.from_json(F.col("value"), "WINDOW_START string, TOTAL_CREDIT_SPEND double, AVG_CREDIT_SPEND double")
    key_names = [f.split()[0] for f in keys_schema.split(",")]
    return live.select(
        v["WINDOW_START"].alias("window_start"),
        *[k[n].alias(n) for n in key_names],
        v["TOTAL_CREDIT_SPEND"].alias("total_credit_spend"),
        v["AVG_CREDIT_SPEND"].alias("avg_credit_spend"),
    )


def alert_share_by_day(enriched: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Daily share of enriched transactions that sit in an alerting group of the written rule.

    One aggregation keyed by the full grouping (null keys kept as their own
    never-alerting group) counts rows and decides alerting; all rows of a
    group share the one-second transaction time and hence the day.
    """
    df = with_window(enriched, seconds).withColumn("day", F.to_date(F.col("event_time")))
    groups = df.groupBy("window_ts", "day", *ALERT_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.max("avg_credit_spend").alias("threshold"),
    )
    has_keys = F.lit(True)
    for k in ALERT_KEYS:
        has_keys = has_keys & F.col(k).isNotNull()
    alerting = has_keys & F.coalesce(F.col("total") > F.col("threshold"), F.lit(False))
    daily = groups.groupBy("day").agg(
        F.sum("n").alias("transactions"),
        F.sum(F.when(alerting, F.col("n")).otherwise(F.lit(0))).alias("alerting"),
    )
    return daily.select(
        "day",
        F.col("transactions").cast("long"),
        F.col("alerting").cast("long"),
        (F.col("alerting") / F.col("transactions")).alias("share"),
    )
