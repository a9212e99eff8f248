"""Landing queued payment messages in the transaction log, unchanged.

The queue bridge copies each delivery's body as bytes into the named log:
no parsing, trimming or dropping, redeliveries included.  Offsets number
the deliveries 0, 1, 2... in publication order (ties by delivery tag).  The
numbering is a deterministic bucketed running count, so it is computed in
parallel and reproduced exactly if a task is retried.  ``first_offset`` lets
a landing continue the numbering of an existing log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.time import floor_micros
from cardwatch.operators.ordered import global_position
from cardwatch.schemas import TRANSACTION_TOPIC


def land_payloads(
    messages: DataFrame,
    topic: str = TRANSACTION_TOPIC,
    partition: int = 0,
    first_offset: int = 0,
    order_bucket_seconds: int = 60,
) -> DataFrame:
    """Queue deliveries as log records: ``value`` is the body's UTF-8 bytes, ``key`` null."""
    df = messages.withColumn("_pb", floor_micros(F.col("published_at"), order_bucket_seconds))
    numbered = global_position(df, ["published_at", "delivery_tag"], "_pb")
    return numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("body"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        (F.col("position") + F.lit(first_offset)).cast("long").alias("offset"),
        F.col("published_at").alias("timestamp"),
    )
