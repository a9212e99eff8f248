"""The typed customer table: loading, mutation and change capture.

The customer table has ``id`` as primary key and length limits on its text
columns.  Parquet enforces neither, so loading validates explicitly and
returns both the rows that load and the rows refused with the rule they
break.  Mutations produce a new version of the table; the difference
between two versions becomes change events with full before and after
images, and a snapshot of a version becomes ``op = "r"`` events - the same
shape a change-data-capture connector publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.json import json_object
from cardwatch.operators.ordered import running_aggregates
from cardwatch.schemas import CUSTOMER_ATTRIBUTES, HOLDER_LIMITS, HOLDER_TABLE

HOLDER_COLUMNS = HOLDER_TABLE.fieldNames()


def _first_broken_rule() -> Column:
    rule = F.when(F.col("id").isNull(), F.lit("null id"))
    for column, limit in HOLDER_LIMITS.items():
        rule = rule.when(F.length(F.col(column)) > limit, F.lit(f"{column} longer than {limit}"))
    return rule


def validate_holders(load_file: DataFrame) -> DataFrame:
    """Every load-file row with ``rule``: null when it loads, else the first rule it breaks.

    Rules in order: null id; first_name, last_name, email longer than 50
    characters; dob longer than 10; then, among rows passing those, an id
    whose rows are not all identical is a duplicate key and none of its rows
    load.  Lengths count Unicode code points; nothing is trimmed.
    """
    rows = load_file.select(*HOLDER_COLUMNS).withColumn("rule", _first_broken_rule())
    passing = rows.where(F.col("rule").isNull())
    variants = passing.select(*HOLDER_COLUMNS).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("_variants"))
    checked = rows.join(variants, "id", "left")
    rule = F.coalesce(
        F.col("rule"), F.when(F.col("_variants") > 1, F.lit("duplicate key"))
    )
    return checked.select(*HOLDER_COLUMNS, rule.alias("rule"))


def load_violations(load_file: DataFrame) -> DataFrame:
    """Load-file rows the typed table refuses, each with the first rule it breaks."""
    return validate_holders(load_file).where(F.col("rule").isNotNull())


def snapshot_events(table: DataFrame) -> DataFrame:
    """Each table row as a snapshot change event: key ``{"id": n}``, value with ``op = "r"``."""
    after = F.struct(*[F.col(c) for c in HOLDER_COLUMNS])
    value = json_object({"op": F.lit("r"), "before": F.lit(None).cast(HOLDER_TABLE), "after": after})
    return table.select("id", json_object({"id": F.col("id")}).alias("key"), value.alias("value"))


def lookup_by_name(table: DataFrame, name: str | DataFrame) -> DataFrame:
    """Rows whose first name equals ``name`` exactly (case, spaces and accents matter).

    ``name`` is a bound value, or a one-row DataFrame with a ``first_name``
    column whose value is joined in (broadcast: it is a single row).
    """
    if isinstance(name, DataFrame):
        return table.join(F.broadcast(name.select("first_name").limit(1)), "first_name").select(*table.columns)
    return table.where(F.col("first_name") == F.lit(name))


def apply_threshold_edits(table: DataFrame, edits: DataFrame) -> DataFrame:
    """Add each edit's delta to the threshold of every row whose first name matches exactly.

    Edits are summed per name first (order-independent); edits with a null
    name or delta change nothing, and a null threshold stays null.  The
    table side is never collected: the per-name sums join it by key, and
    adaptive execution splits partitions of very common names.
    """
    deltas = (
        edits.where(F.col("first_name").isNotNull() & F.col("delta").isNotNull())
        .groupBy("first_name")
        .agg(F.sum("delta").alias("_delta"))
    )
    joined = table.join(deltas, "first_name", "left")
    spend = F.when(F.col("_delta").isNull(), F.col("avg_credit_spend")).otherwise(
        F.col("avg_credit_spend") + F.col("_delta")
    )
    return joined.select(*[spend.alias(c) if c == "avg_credit_spend" else F.col(c) for c in table.columns])


def threshold_changes(versions: DataFrame, version: str = "version_date") -> DataFrame:
    """Customers whose threshold differs from the version before, over dated versions of one table.

    ``before`` and ``after`` are full row images.  A customer has one row in each version,
    so its window is as long as there are versions.
    """
    image = F.struct(*HOLDER_COLUMNS)
    before = F.lag(image).over(Window.partitionBy("id").orderBy(F.asc_nulls_first(version)))
    compared = versions.select(version, "id", before.alias("before"), image.alias("after"))
    changed = ~F.col("before.avg_credit_spend").eqNullSafe(F.col("after.avg_credit_spend"))
    return compared.where(F.col(version).isNotNull() & changed)


def deltas_by_name(edits: DataFrame) -> DataFrame:
    """What all edits up to each time add to the thresholds of a first name: ``first_name, issued_at, added``.

    Times are cut into days, so a name that most edits mention is summed in parallel.
    """
    usable = edits.where(F.col("first_name").isNotNull() & F.col("delta").isNotNull()).withColumn("day", F.to_date("issued_at"))
    summed = running_aggregates(usable, ["first_name"], ["issued_at", "edit_id"], "day", sums={"added": "delta"})
    return summed.groupBy("first_name", "issued_at").agg(F.max_by("added", "edit_id").alias("added"))


def change_feed(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Change events turning ``old`` into ``new``, with full before and after images.

    Rows only in ``new`` are ``c``, only in ``old`` are ``d``, in both with
    any column different (nulls equal each other) are ``u``.  Each ``d`` is
    followed by a tombstone: ``op``, ``before`` and ``after`` all null.
    Output: ``id, op, before, after, seq`` (``seq`` orders a delete before
    its tombstone).
    """
    cols = [c for c in old.columns]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    j = o.join(n, o[f"o_{key}"] == n[f"n_{key}"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    op = (
        F.when(F.col(f"o_{key}").isNull(), F.lit("c"))
        .when(F.col(f"n_{key}").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    before = F.when(F.col(f"o_{key}").isNotNull(), json_object({c: F.col(f"o_{c}") for c in cols}))
    after = F.when(F.col(f"n_{key}").isNotNull(), json_object({c: F.col(f"n_{c}") for c in cols}))
    events = j.select(
        F.coalesce(F.col(f"o_{key}"), F.col(f"n_{key}")).alias(key), op.alias("op"), before.alias("before"),
        after.alias("after"),
    ).where(F.col("op").isNotNull())
    tombstones = events.where(F.col("op") == "d").select(
        key, F.lit(None).cast("string").alias("op"), F.lit(None).cast("string").alias("before"),
        F.lit(None).cast("string").alias("after"),
    )
    return events.withColumn("seq", F.lit(1)).unionByName(tombstones.withColumn("seq", F.lit(2)))


def rebuild_from_events(snapshot: DataFrame, feed: DataFrame, key: str = "id") -> DataFrame:
    """Read a snapshot followed by a change feed as an upsert table keyed by ``key``.

    Per key the last event wins: a tombstone or an event with a null
    ``after`` removes the key, otherwise the row is the event's ``after``
    image, all columns, nulls included.
    """
    snap = snapshot.select(key, F.get_json_object("value", "$.after").alias("after"), F.lit(0).alias("seq"))
    events = feed.select(key, "after", "seq")
    latest = snap.unionByName(events).groupBy(key).agg(F.max_by("after", "seq").alias("after"))
    parsed = latest.where(F.col("after").isNotNull()).select(F.from_json("after", HOLDER_TABLE).alias("r"))
    return parsed.select("r.*")


def table_drift(table: DataFrame, log: DataFrame) -> DataFrame:
    """Compare two customer tables by ``id``: one row per id that one side lacks or whose attributes differ.

    ``differing`` lists those attributes; it is null where a side lacks the id.
    """
    both = table.select("id", F.struct(*CUSTOMER_ATTRIBUTES).alias("t")).join(
        log.select("id", F.struct(*CUSTOMER_ATTRIBUTES).alias("l")), "id", "full"
    )
    in_table, in_log = F.col("t").isNotNull(), F.col("l").isNotNull()
    unequal = [F.when(~F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")), c) for c in CUSTOMER_ATTRIBUTES]
    compared = both.select(
        "id",
        in_table.alias("in_table"),
        in_log.alias("in_log"),
        F.when(in_table & in_log, F.concat_ws(",", *unequal)).alias("differing"),
    )
    return compared.where(F.col("differing").isNull() | (F.col("differing") != ""))
