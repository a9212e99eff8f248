"""Strict decoding: bad and odd records are rejected with a reason, never dropped silently.

Every payload here is made up for the test, including the deliberately
broken ones.
"""

from __future__ import annotations

import json

from cardwatch.operators.decode import classify_changes, classify_transactions
from records import change, frame, raw_transaction


def _tx(**fields):
    base = {
        "userid": 7, "transaction_timestamp": "2024-01-01 00:00:00", "amount": 12.5, "ip_address": "10.0.0.1",
        "transaction_id": 3, "credit_card_number": "4000",
    }
    base.update(fields)
    return json.dumps(base).encode()


CASES = [
    (b"{bad", "malformed"),
    (_tx(userid=3_000_000_000), "malformed"),
    (_tx(userid="1"), "malformed"),
    (_tx(amount="12.5"), "malformed"),
    (_tx(credit_card_number=4000), "malformed"),
    (_tx(userid=1.0), "malformed"),
    (b"[1, 2]", "malformed"),
    (json.dumps({"USERID": 1, "transaction_timestamp": "2024-01-01 00:00:00"}).encode(), "missing key"),
    (_tx(userid=None), "missing key"),
    (_tx(transaction_timestamp="x"), "bad time"),
    (_tx(transaction_timestamp="2024-01-01T00:00:00"), "bad time"),
    (_tx(transaction_timestamp="2024-01-01 00:00:00.5"), "bad time"),
    (_tx(transaction_timestamp="2024-02-30 00:00:00"), "bad time"),
    (json.dumps({"userid": 7, "amount": 1}).encode(), "bad time"),
    (_tx(channel="web", memo="m" * 4000), None),
    (_tx(amount=None, credit_card_number=None), None),
    (_tx(amount=-20), None),
]


def test_transaction_checks_in_order(spark):
    rows = [raw_transaction(i, payload) for i, (payload, _) in enumerate(CASES)]
    rows.append(raw_transaction(len(CASES), None))
    got = {r.offset: r.reason for r in classify_transactions(frame(spark, rows)).collect()}
    assert len(got) == len(CASES), "a null value is neither accepted nor rejected"
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_accepted_values_are_typed_and_unchanged(spark):
    rows = [raw_transaction(0, _tx(amount=-20, credit_card_number=" 4000 1111 "))]
    r = classify_transactions(frame(spark, rows)).collect()[0]
    assert (r.userid, r.amount, r.credit_card_number) == (7, -20.0, " 4000 1111 ")
    assert str(r.event_time) == "2024-01-01 00:00:00"


def test_change_events(spark):
    good = change(0, "00:00:00", "u", 1, "Ann", "Lee", None, 10.0)
    string_id = (good[0], good[1].replace(b'"id": 1', b'"id": "1"'), *good[2:4], 1, good[5])
    truncated = (good[0], good[1][:40], *good[2:4], 2, good[5])
    tombstone = change(3, "00:00:00", None, 1, tombstone=True)
    delete = change(4, "00:00:00", "d", 1)
    rows = classify_changes(frame(spark, [good, string_id, truncated, tombstone, delete])).collect()
    got = {r.offset: (r.reason, r.is_tombstone, r.has_after, r.id if r.reason is None else "-") for r in rows}
    assert got == {
        0: (None, False, True, 1),
        1: ("malformed", False, True, "-"),
        2: ("malformed", False, False, "-"),
        3: (None, True, False, None),
        4: (None, False, False, None),
    }
