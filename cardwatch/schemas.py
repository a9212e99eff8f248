"""Declared schemas and fixed names of the monitor's logs and relations.

Payload schemas are declared, never inferred: each field has a JSON kind
(``int32`` and ``int64`` - an integer literal within so many bits, ``text`` - a JSON
string, ``number`` - any JSON number) and the Spark type it decodes to.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topics of the two logs: customer change events and bridged card transactions.
CUSTOMER_TOPIC = "cdc.public.cardholders"
TRANSACTION_TOPIC = "bridge.card-txs"

# Text layout of transaction times and of formatted window starts.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Alert window and the default lateness grace of the streaming jobs.
WINDOW = "2 hours"
WINDOW_SECONDS = 2 * 3600
GRACE = "24 hours"

SPARK_TYPES = {"int32": T.IntegerType(), "int64": T.LongType(), "text": T.StringType(), "number": T.DoubleType()}

# Transaction payload: field name -> JSON kind.
TRANSACTION_FIELDS = {
    "userid": "int32",
    "transaction_timestamp": "text",
    "amount": "number",
    "ip_address": "text",
    "transaction_id": "int32",
    "credit_card_number": "text",
}

# Customer row image carried in the ``after`` / ``before`` of a change event.
CUSTOMER_FIELDS = {
    "id": "int32",
    "first_name": "text",
    "last_name": "text",
    "dob": "text",
    "email": "text",
    "avg_credit_spend": "number",
}

CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "dob", "email", "avg_credit_spend"]

# Record frame: the columns of a log record (the Kafka source's columns).
RECORD_FRAME = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A delivery of the payment queue, as the queue's reader stores it.
QUEUE_MESSAGE = T.StructType(
    [
        T.StructField("delivery_tag", T.LongType()),
        T.StructField("queue", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("redelivered", T.BooleanType()),
    ]
)

# Customer load file and typed customer table.
HOLDER_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("avg_credit_spend", T.DoubleType()),
    ]
)

# The monitor's current customer table (the fold of the change log).
CUSTOMER_TABLE = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("avg_credit_spend", T.DoubleType()),
    ]
)

# Length limits of the typed customer table, in characters.
HOLDER_LIMITS = {"first_name": 50, "last_name": 50, "email": 50, "dob": 10}

ENRICHED_COLUMNS = [
    "userid",
    "credit_card_number",
    "amount",
    "transaction_timestamp",
    "full_name",
    "avg_credit_spend",
    "email",
    "partition",
    "offset",
]

ALERT_KEYS = ["userid", "credit_card_number", "full_name", "email", "transaction_timestamp"]
