"""Analyst-facing statistics over the decoded and enriched transactions.

Quantile sketches are built-in Spark aggregates with partial aggregation, so a
customer with a third of all transactions is summarised map-side in every
task and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.time import floor_micros, format_time, window_start
from cardwatch.operators.ordered import running_aggregates


def distinct_cards_per_window(transactions: DataFrame, seconds: int = 2 * 3600) -> DataFrame:
    """Distinct card numbers per account and window.

    Most windows hold a few cards, so removing repeats before counting moves
    less data than a sketch for each window would, and is exact.
    """
    df = transactions.where(F.col("credit_card_number").isNotNull())
    cards = df.select("userid", window_start(F.col("event_time"), seconds).alias("w"), "credit_card_number").distinct()
    agg = cards.groupBy("userid", "w").agg(F.count(F.lit(1)).alias("distinct_cards"))
    return agg.select(
        format_time(F.col("w")).alias("window_start"), "userid", F.col("distinct_cards").cast("double")
    )


def amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer: exact count and approximate median and 99th percentile of amounts.

    ``accuracy`` bounds the rank error to ``count / accuracy``.
    """
    df = transactions.where(F.col("amount").isNotNull())
    agg = df.groupBy("userid").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("q"),
    )
    return agg.select("userid", "transactions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def spend_anomaly_scores(
    transactions: DataFrame,
    min_history: int = 5,
    order_bucket_seconds: int = 3600,
) -> DataFrame:
    """Score each transaction against the customer's own earlier history.

    * ``amount_z``: how many standard deviations the amount lies from the
      mean of the customer's earlier amounts (event-time order), null until
      ``min_history`` earlier amounts exist;
    * ``new_card``: the card number was not used by the customer before;
    * ``score``: ``|amount_z|`` plus 1 for a new card.

    Running moments come from a bucketed scan, so a very busy customer is
    split over many tasks; first use of a card is a keyed aggregate.
    """
    df = transactions.withColumn("_amt", F.col("amount")).withColumn(
        "_cnt", F.when(F.col("amount").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    ).withColumn("_sq", F.col("amount") * F.col("amount"))
    df = df.withColumn("_eb", floor_micros(F.col("event_time"), order_bucket_seconds))
    ran = running_aggregates(
        df, ["userid"], ["event_time", "partition", "offset"], "_eb",
        sums={"h_n": "_cnt", "h_sum": "_amt", "h_sq": "_sq"}, inclusive=False, exclusive=True,
    )
    n = F.coalesce(F.col("h_n_before"), F.lit(0))
    mean = F.col("h_sum_before") / n
    var = F.greatest(F.col("h_sq_before") / n - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    z = F.when((n >= min_history) & (std > 0), (F.col("amount") - mean) / std)
    first_use = (
        transactions.where(F.col("credit_card_number").isNotNull())
        .groupBy("userid", "credit_card_number")
        .agg(F.min(F.struct("event_time", "partition", "offset")).alias("_first"))
    )
    scored = ran.join(first_use, ["userid", "credit_card_number"], "left")
    is_first = F.col("_first").isNotNull() & (
        F.struct("event_time", "partition", "offset") == F.col("_first")
    )
    new_card = F.col("credit_card_number").isNotNull() & is_first
    return scored.select(
        "partition",
        "offset",
        "userid",
        "event_time",
        "amount",
        "credit_card_number",
        n.cast("long").alias("history"),
        z.alias("amount_z"),
        new_card.alias("new_card"),
        (F.coalesce(F.abs(z), F.lit(0.0)) + F.when(new_card, F.lit(1.0)).otherwise(F.lit(0.0))).alias("score"),
    )
