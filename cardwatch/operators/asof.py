"""Point-in-time (as-of) join.

For each left row, find the right row with the same key and the greatest
time at or before the left row's time (a right row at the same instant
applies first).  Spark has no native as-of join, and a range join on the
key alone would pair every transaction with every version of its customer.

The join is a composition of public operators that holds up under skew:

1. Left and right rows are unioned and scanned in time order with
   ``last(..., ignorenulls)`` in a window per key.
2. The time of a *busy* key, one with very many left rows, is cut into fixed
   buckets, which are scanned apart, so the key is spread over many tasks.  Each
   bucket that has left rows gets a *carry-in*: the latest right row before the
   bucket starts.  This takes a window over the key's distinct buckets and right
   rows, never over its left rows.

No pair of rows is ever materialised; the plan shuffles the left rows once.  It
reads their keys and times twice more, so a costly left side should be written first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.ordered import BUSY_ROWS, mark_busy

DEFAULT_BUCKET_SECONDS = 15 * 60


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    payload: list[str],
    matched_time: str = "matched_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Left outer as-of join.

    Adds the ``payload`` columns of the matching right row and
    ``matched_time`` (its time); all are null when no right row is at or
    before the left row's time.  The right side must have at most one row
    per ``(right_key, right_time)``.  Left rows with a null key or time never
    match.  Keys with more than about ``busy_rows`` left rows are cut into buckets of time.
    """
    left_cols = left.columns
    lk = left.withColumns({"_k": F.col(left_key), "_t": F.unix_micros(F.col(left_time)), "_tag": F.lit(2)})
    rk = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_k"),
        F.unix_micros(F.col(right_time)).alias("_t"),
        F.lit(1).alias("_tag"),
        F.struct(*[F.col(c) for c in payload], F.col(right_time).alias(matched_time)).alias("_v"),
    )
    rows = mark_busy(lk.unionByName(rk, allowMissingColumns=True), ["_k"], busy_rows, F.col("_tag") == 2)
    start = F.col("_t") - F.pmod("_t", F.lit(bucket_seconds * 1_000_000))
    # rows without a key match nothing, so they may be spread as well
    rows = rows.withColumn("_b", F.when(F.col("_busy") | F.col("_k").isNull(), start))

    # the carry-in of each bucket of a busy key
    busy = rows.where("_busy")
    markers = busy.where("_tag = 2").select("_k", "_b").distinct().withColumns({"_t": F.col("_b"), "_tag": F.lit(0)})
    by_key = Window.partitionBy("_k").orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        markers.unionByName(busy.where("_tag = 1").select("_k", "_b", "_t", "_tag", "_v"), allowMissingColumns=True)
        .withColumn("_v", F.last("_v", ignorenulls=True).over(by_key))
        .where("_tag = 0")
    )

    # right rows before left rows at equal times
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = rows.unionByName(carry, allowMissingColumns=True).withColumn("_m", F.last("_v", ignorenulls=True).over(in_bucket))
    matched = scanned.where("_tag = 2")
    return matched.select(
        *[F.col(c) for c in left_cols],
        *[F.col(f"_m.{c}").alias(c) for c in payload],
        F.col(f"_m.{matched_time}").alias(matched_time),
    )
