"""Continuous landing of queued payment messages behind an existing transaction log.

A stream follows the folder (or table) in which the queue's deliveries arrive.  Each
batch numbers its deliveries where the batch before it stopped and stores the next
free offset beside its records.  A retried batch reads the same number and replaces its
own records, so the log has every delivery once and its offsets have no gaps, however
often the job stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import QUEUE_MESSAGE, RECORD_FRAME
from cardwatch.sinks import write_batch
from cardwatch.sources.landing import land_payloads
from cardwatch.streaming import run_available


def land_queue(
    spark: SparkSession, source: str, log: str, first_offset: int = 0, options: dict[str, str] | None = None
) -> DataFrame:
    """Append the deliveries that are new in ``source`` to ``log`` and return all its records.

    ``first_offset`` numbers the first delivery ever landed there.  The log keeps the
    job's checkpoint, so a log has one source; Spark's readers of ``log`` skip it.
    """
    counters = os.path.join(log, "_next_offset")

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        offset = first_offset
        if batch_id:
            offset = session.read.parquet(os.path.join(counters, f"batch_id={batch_id - 1}")).first()[0]
        path = write_batch(land_payloads(batch, first_offset=offset), os.path.join(log, "records"), batch_id)
        following = offset + session.read.parquet(path).count()
        write_batch(session.createDataFrame([(following,)], "next_offset long"), counters, batch_id)

    options = {"recursiveFileLookup": "true", **(options or {})}  # the source may be a single file
    stream = spark.readStream.schema(QUEUE_MESSAGE).options(**options).parquet(source)
    run_available(stream.writeStream.foreachBatch(land).option("checkpointLocation", os.path.join(log, "_checkpoint")))
    return read_landed(spark, log)


def read_landed(spark: SparkSession, log: str) -> DataFrame:
    """All records of a landed log."""
    return spark.read.schema(RECORD_FRAME).option("recursiveFileLookup", "true").parquet(os.path.join(log, "records"))
