"""Builders for small record frames used by the tests.

Every customer, card number and payload built here is made up for the
tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from cardwatch.schemas import CUSTOMER_TOPIC, RECORD_FRAME, TRANSACTION_TOPIC

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(hms: str, day: datetime = DAY) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return (day + timedelta(hours=h, minutes=m, seconds=s)).replace(tzinfo=None)


def change(offset, time, op, key, first=None, last=None, email=None, spend=None, tombstone=False, partition=0):
    """A customer change record; ``op='d'`` has a null row image."""
    value = None
    if not tombstone:
        after = None if op == "d" else {
            "id": key, "first_name": first, "last_name": last, "dob": "1970-01-01", "email": email,
            "avg_credit_spend": spend,
        }
        value = json.dumps({"before": None, "after": after, "op": op, "ts_ms": 0}).encode()
    return (json.dumps({"id": key}).encode(), value, CUSTOMER_TOPIC, partition, offset, at(time))


def transaction(offset, time, userid, card, amount, record_time=None, partition=0, extra=None):
    """A transaction record whose record time defaults to its transaction time."""
    payload = {
        "userid": userid, "transaction_timestamp": f"2024-01-01 {time}", "amount": amount,
        "ip_address": "10.0.0.1", "transaction_id": 1, "credit_card_number": card,
    }
    payload.update(extra or {})
    return (None, json.dumps(payload).encode(), TRANSACTION_TOPIC, partition, offset, at(record_time or time))


def raw_transaction(offset, value: bytes | None, time="00:00:00"):
    return (None, value, TRANSACTION_TOPIC, 0, offset, at(time))


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_FRAME)
