"""Decoding of the two logs, with rejected records kept queryable.

Each classifier returns every candidate record once, decoded where
possible, with a ``reason`` that is null for accepted records.  Splitting on
``reason`` gives the decoded stream and its reject log, so no record is
ever both accepted and rejected and a bad record never stops the job.
All work is narrow (no shuffle) and JVM-side, so it runs at scan speed and
works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.json import (
    PAYLOAD,
    declared_fields,
    is_complete,
    is_json_null,
    is_object,
    lenient_fields,
    marked_json,
    object_fields,
    parse_json,
    value_at,
)
from cardwatch.functions.time import parse_event_time
from cardwatch.schemas import CUSTOMER_FIELDS, CUSTOMER_TOPIC, TRANSACTION_FIELDS

MALFORMED = "malformed"
MISSING_KEY = "missing key"
BAD_TIME = "bad time"

TRANSACTION_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "userid",
    "transaction_timestamp",
    "amount",
    "ip_address",
    "transaction_id",
    "credit_card_number",
    "event_time",
]

CHANGE_COLUMNS = [
    "partition",
    "offset",
    "change_ts",
    "key_id",
    "op",
    "id",
    "first_name",
    "last_name",
    "dob",
    "email",
    "avg_credit_spend",
]


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, however often they are used.

    They come from a one-element ``explode`` rather than a plain projection.  A
    filter on decoded fields (such as "accepted records only") is otherwise pushed
    below the projection with the parse expression substituted into it once for each
    field check; filters are never pushed below a generator's output.
    """
    for name, column in columns.items():
        df = df.select("*", F.explode(F.array(column)).alias(name))
    return df


def with_fields(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse each record's value: ``_json`` has it marked, ``_fields`` the named fields, null unless it is one JSON object."""
    marked, value = F.col("_json"), F.col("value")
    parsed = once(records, _json=marked_json(value))
    return once(parsed, _fields=F.when(is_complete(marked, value), object_fields(marked, names, PAYLOAD)))


#: Amounts of this size or more are no payments.
AMOUNT_LIMIT = 10**15


def exact_amount(written: Column) -> list[Column]:
    """``cents``, the amount as written, rounded to two decimals half away from zero, and whether it is ``in_range``."""
    size = F.abs(F.try_variant_get(written, "$", "decimal(38,18)"))
    return [
        F.try_variant_get(written, "$", "decimal(38,2)").alias("cents"),
        F.coalesce(size < F.lit(AMOUNT_LIMIT), F.lit(False)).alias("in_range"),
    ]


def classify_transactions(records: DataFrame, lenient: bool = False, exact: bool = False) -> DataFrame:
    """Decode transaction records; ``reason`` is null for accepted ones.

    Records with a null value are neither accepted nor rejected and are
    skipped.  The checks run in order: malformed JSON or a field of the
    wrong type, then a missing ``userid``, then a transaction time that is
    not exactly ``yyyy-MM-dd HH:mm:ss``.  ``timestamp`` (record time) is
    kept for log-order computations.  A ``lenient`` reading also accepts field
    names in any case and numbers sent as text; an ``exact`` one adds the columns of
    :func:`exact_amount`.
    """
    records = records.where(F.col("value").isNotNull())
    if lenient:
        parsed = once(records, _v=parse_json(F.col("value")))
        ok, values = lenient_fields(F.col("_v"), TRANSACTION_FIELDS)
        ok = F.col("_v").isNotNull() & is_object(F.col("_v")) & ok
    else:
        parsed = with_fields(records, TRANSACTION_FIELDS)
        ok, values = declared_fields(F.col("_fields"), TRANSACTION_FIELDS)
        ok = F.col("_fields").isNotNull() & ok
    parsed = parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("payload"),
        ok.alias("_well_formed"),
        *[c.alias(name) for name, c in values.items()],
        *(exact_amount(F.col("_fields.amount")) if exact else []),
    )
    parsed = parsed.withColumn("event_time", parse_event_time(F.col("transaction_timestamp")))
    reason = (
        F.when(~F.col("_well_formed"), F.lit(MALFORMED))
        .when(F.col("userid").isNull(), F.lit(MISSING_KEY))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIME))
    )
    return parsed.withColumn("reason", reason).drop("_well_formed")


def decode_transactions(records: DataFrame) -> DataFrame:
    """Typed transactions with their event time, as the monitor's stream sees them."""
    return classify_transactions(records).where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS, "timestamp")


def transaction_rejects(records: DataFrame) -> DataFrame:
    """Transaction records that cannot be decoded or timed, with the first failed check."""
    return (
        classify_transactions(records)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason", "payload")
    )


def recover_transactions(records: DataFrame) -> DataFrame:
    """Transactions that only the lenient reading accepts, from records that the strict one refuses."""
    refused = classify_transactions(records).where(F.col("reason").isNotNull())
    again = refused.select("topic", "partition", "offset", "timestamp", F.col("payload").alias("value"))
    return classify_transactions(again, lenient=True).where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)


def key_id(key_col: str = "key", field: str = "id"):
    """The integer ``field`` of a JSON record key such as ``{"id": 7}``."""
    return F.try_variant_get(parse_json(F.col(key_col)), f"$.{field}", "int")


def classify_changes(
    records: DataFrame,
    topic: str = CUSTOMER_TOPIC,
    row_fields: dict[str, str] | None = None,
    check_op: bool = True,
    picked: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Decode customer change events of one topic, tombstones included.

    ``row_fields`` is the declared row image inside ``after`` (the full
    customer row by default; a narrower declaration checks and returns only
    its fields).  Output: record coordinates, ``change_ts`` (record time),
    ``key_id``, ``is_tombstone``, ``op``, ``has_after`` and the image fields,
    plus ``reason`` - null for tombstones and accepted events.  ``picked`` names
    further values as ``column: (path, kind)``; they come in the struct ``picked``.
    """
    fields = row_fields if row_fields is not None else CUSTOMER_FIELDS
    event, image = F.col("_fields"), F.col("_image")
    parsed = with_fields(records.where(F.col("topic") == F.lit(topic)), ["op", "after"])
    parsed = once(parsed, _image=object_fields(event["after"], fields))
    no_after = is_json_null(event["after"])
    ok_image, values = declared_fields(image, fields)
    ok_op, op_values = declared_fields(event, {"op": "text"})
    ok = event.isNotNull() & (no_after | image.isNotNull()) & ok_image
    if check_op:
        ok = ok & ok_op
    tombstone = F.col("value").isNull()
    return parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("change_ts"),
        key_id().alias("key_id"),
        tombstone.alias("is_tombstone"),
        F.col("value").cast("string").alias("payload"),
        op_values["op"].alias("op"),
        (~no_after).alias("has_after"),
        *[c.alias(name) for name, c in values.items()],
        F.when(~tombstone & ~ok, F.lit(MALFORMED)).alias("reason"),
        *([F.struct(*[value_at(F.col("_json"), *at, PAYLOAD).alias(name) for name, at in picked.items()]).alias("picked")] if picked else []),
    )


def decode_changes(records: DataFrame, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Customer change events as operation code plus typed row image."""
    return (
        classify_changes(records, topic)
        .where(~F.col("is_tombstone") & F.col("reason").isNull())
        .select(*CHANGE_COLUMNS)
    )


def change_rejects(records: DataFrame, topic: str = CUSTOMER_TOPIC) -> DataFrame:
    """Non-tombstone change records on ``topic`` that cannot be decoded."""
    return (
        classify_changes(records, topic)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "payload")
    )
