"""Turning the customer change log into tables.

Two readings of the same log exist:

* the **fold** (the monitor's customer table): per customer id, each
  attribute is its latest non-null value in log (offset) order, and deletes
  are ignored because they carry no id;
* the **upsert table**: per record key, the last usable record replaces the
  whole row and a tombstone or delete removes it.

Both are keyed aggregations (``max_by`` ordered by offset) with map-side
partial aggregation, so a customer with very many changes is combined
before the shuffle instead of landing whole in one task.  The version
history is a window per customer over the change log only, whose size is
bounded by that customer's number of changes, not by transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.json import get_field, is_json_null, is_object, parse_json
from cardwatch.operators.decode import classify_changes, key_id, with_fields
from cardwatch.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_TOPIC, RECORD_FRAME


def _rank(rank: list[str]) -> Column:
    return F.col(rank[0]) if len(rank) == 1 else F.struct(*rank)


def latest_non_null(column: str, rank: list[str] | None = None) -> Column:
    """Value of ``column`` at the highest ``rank`` among rows where it is not null.

    ``rank`` is the log order (``["offset"]`` by default); several columns
    compare lexicographically.
    """
    r = _rank(rank or ["offset"])
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), r)).alias(column)


def fold_customers(
    changes: DataFrame, attributes: list[str] | None = None, rank: list[str] | None = None
) -> DataFrame:
    """Current customer table: latest non-null value of each attribute per id, deletes ignored."""
    attrs = attributes or CUSTOMER_ATTRIBUTES
    return (
        changes.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(*[latest_non_null(c, rank) for c in attrs])
        .withColumnRenamed("id", "customer_id")
    )


def customer_versions(
    changes: DataFrame, attributes: list[str] | None = None, rank: list[str] | None = None
) -> DataFrame:
    """Each version of a customer's folded record with the span it was in force.

    The version in force from a change time on is the fold (latest non-null
    value by ``rank``, log offset by default) of every row of that id with
    a change time at or before it.  Only times at which the version differs
    (null-safe) from the previous one are kept.  Output: ``customer_id,
    valid_from, valid_to, <attributes>``; ``valid_to`` is null for the
    version in force now.
    """
    attrs = attributes or CUSTOMER_ATTRIBUTES
    rank = rank or ["offset"]
    rows = changes.where(F.col("id").isNotNull()).select("id", "change_ts", *[c for c in rank if c != "change_ts"], *attrs)
    by_id = Window.partitionBy("id")
    upto_time = by_id.orderBy("change_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    r = _rank(rank)
    folded = rows.select(
        "id",
        "change_ts",
        r.alias("_r"),
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), r)).over(upto_time).alias(c) for c in attrs],
    )
    in_order = by_id.orderBy("change_ts", "_r")
    last_at_time = folded.withColumn("_next_ts", F.lead("change_ts").over(in_order)).where(
        F.col("_next_ts").isNull() | (F.col("_next_ts") != F.col("change_ts"))
    )
    by_time = by_id.orderBy("change_ts")
    changed = F.lit(False)
    for c in attrs:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_time))
    first = F.lag("change_ts").over(by_time).isNull()
    versions = last_at_time.withColumn("_keep", first | changed).where("_keep")
    return versions.select(
        F.col("id").alias("customer_id"),
        F.col("change_ts").alias("valid_from"),
        F.lead("change_ts").over(by_time).alias("valid_to"),
        *attrs,
    )


def upsert_by_key(changes: DataFrame, key: str, rank: list[str], attributes: list[str] | None = None) -> DataFrame:
    """Upsert reading of flat change rows: the highest-``rank`` change per key wins.

    A winning change with ``op = "d"`` removes the key; otherwise the row is
    that change's full image, nulls included.
    """
    attrs = attributes or CUSTOMER_ATTRIBUTES
    latest = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct("op", *attrs), _rank(rank)).alias("r"))
    )
    return latest.where(~F.col("r.op").eqNullSafe(F.lit("d"))).select(
        F.col(key).alias("customer_id"), *[F.col(f"r.{c}").alias(c) for c in attrs]
    )


def upsert_table(
    records: DataFrame,
    topic: str = CUSTOMER_TOPIC,
    row_fields: dict[str, str] | None = None,
    check_op: bool = True,
    picked: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Read the change log as an upsert table keyed by the record key's id.

    Records whose non-null value does not decode are ignored.  Per key the
    remaining record with the highest offset wins; a tombstone or an event
    with null ``after`` removes the key, otherwise the row is that event's
    row image as decoded (nulls included, no carry-over).  ``customer_id``
    is the key id as a double, the declared key type.  ``picked`` adds a struct of
    values chosen by path from the same record.
    """
    classified = classify_changes(records, topic, row_fields, check_op, picked).where(F.col("reason").isNull())
    image = [c for c in classified.columns if c not in {
        "topic", "partition", "offset", "change_ts", "key_id", "is_tombstone", "payload", "op", "has_after", "reason", "id",
    }]
    latest = (
        classified.where(F.col("key_id").isNotNull())
        .groupBy("key_id")
        .agg(F.max_by(F.struct("is_tombstone", "has_after", *image), F.col("offset")).alias("r"))
    )
    return latest.where(~F.col("r.is_tombstone") & F.col("r.has_after")).select(
        F.col("key_id").cast("double").alias("customer_id"), *[F.col(f"r.{c}").alias(c) for c in image]
    )


def live_keys(records: DataFrame, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Key-only table: ids whose latest record is present and not a delete.

    Values are not decoded beyond finding ``after``: a value that does not
    parse still counts as present.
    """
    v = parse_json(F.col("value"))
    is_delete = v.isNotNull() & is_object(v) & is_json_null(get_field(v, "$.after"))
    latest = (
        records.where(F.col("topic") == F.lit(topic))
        .select(key_id().alias("k"), "offset", (F.col("value").isNotNull() & ~is_delete).alias("present"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.max_by("present", "offset").alias("present"))
    )
    return latest.where("present").select(F.col("k").cast("double").alias("customer_id"))


def compact_log(records: DataFrame) -> DataFrame:
    """Log compaction: per topic and exact key bytes keep the latest record; drop tombstoned keys.

    Reading the compacted log as an upsert table gives the same table as
    reading the whole log.
    """
    cols = RECORD_FRAME.fieldNames()
    latest = records.groupBy("topic", "key").agg(F.max_by(F.struct(*cols), F.col("offset")).alias("r"))
    return latest.select("r.*").where(F.col("value").isNotNull())


def route_tables(records: DataFrame, prefix: str, include: list[str]) -> DataFrame:
    """Keep change records of the listed ``schema.table`` names and name their log ``prefix.schema.table``.

    The table comes from the value's ``source`` object; for a tombstone or
    an unparsable value it is the last two dot-separated parts of the topic.
    """
    v = parse_json(F.col("value"))
    from_source = F.concat_ws(
        ".",
        F.try_variant_get(v, "$.source.schema", "string"),
        F.try_variant_get(v, "$.source.table", "string"),
    )
    has_source = F.try_variant_get(v, "$.source.schema", "string").isNotNull() & F.try_variant_get(
        v, "$.source.table", "string"
    ).isNotNull()
    from_topic = F.regexp_extract(F.col("topic"), r"([^.]+\.[^.]+)$", 1)
    table = F.when(v.isNull(), from_topic).when(has_source, from_source)
    routed = records.withColumn("_table", table).where(F.col("_table").isin(*include))
    return routed.select(
        "key", "value", F.concat_ws(".", F.lit(prefix), F.col("_table")).alias("topic"), "partition", "offset", "timestamp"
    )


def split_captured(records: DataFrame) -> DataFrame:
    """Change records of any captured table with their row: ``usable``, ``gone`` and ``row_image``.

    A null value or a null ``after`` means that the row is gone.  A record that is no JSON
    object, or whose ``after`` is missing or no object, is not usable.
    """
    after = F.col("_fields.after")
    gone = F.col("value").isNull() | F.coalesce(F.is_variant_null(after), F.lit(False))
    return with_fields(records, ["after"]).select(
        *records.columns, (gone | is_object(after)).alias("usable"), gone.alias("gone"), F.to_json(after).alias("row_image")
    )


def current_rows(split: DataFrame) -> DataFrame:
    """The current rows of every captured table, from :func:`split_captured`: the highest offset of a key decides."""
    latest = split.where("usable").groupBy("topic", "key").agg(F.max_by(F.struct("gone", "row_image"), "offset").alias("last"))
    return latest.where("not last.gone").select(
        F.col("topic").alias("table_name"), F.col("key").cast("string").alias("row_key"), "last.row_image"
    )
