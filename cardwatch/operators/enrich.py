"""Enriching transactions with customer records.

* :func:`enrich_asof` - each transaction sees the customer version in force
  at its event time (the temporal stream-table join of the monitor);
* :func:`enrich_current` - each transaction sees today's customer row (a
  plain sort-merge join, whose skewed partitions Spark splits when adaptive
  execution is on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import full_name
from cardwatch.operators.asof import DEFAULT_BUCKET_SECONDS, asof_join
from cardwatch.schemas import CUSTOMER_ATTRIBUTES, ENRICHED_COLUMNS


def enrich_asof(
    transactions: DataFrame,
    versions: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every transaction with the customer version in force at its event time.

    ``versions`` is :func:`cardwatch.operators.changes.customer_versions`.
    Left outer: unmatched transactions have null customer columns and null
    ``matched_time``.  ``full_name`` joins first and last name with one
    space, leaving a null part out.
    """
    joined = asof_join(
        transactions,
        versions,
        left_key="userid",
        right_key="customer_id",
        left_time="event_time",
        right_time="valid_from",
        payload=CUSTOMER_ATTRIBUTES,
        matched_time="version_from",
        bucket_seconds=bucket_seconds,
    )
    return joined.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))


def matched(asof: DataFrame) -> DataFrame:
    """The transactions that found a customer version."""
    return asof.where(F.col("version_from").isNotNull())


def enrich_current(transactions: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """Every transaction whose customer exists in ``customers``, with that row attached (``how="left"``: the others too).

    A table folded from a log looks far smaller to Spark than it is, so the join is
    told not to broadcast it: the driver would have to hold every customer.
    """
    joined = transactions.join(customers.hint("merge"), transactions["userid"] == customers["customer_id"], how)
    return joined.withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))


def enriched_view(enriched: DataFrame) -> DataFrame:
    """The enriched stream's public columns."""
    return enriched.select(*ENRICHED_COLUMNS)
