"""Exact ledger, redelivered messages, mirrored tables, and audits with hand-worked results; all records are made up."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from cardwatch.plans import customers, ledger, monitor
from cardwatch.schemas import CUSTOMER_TOPIC
from cardwatch.streaming import jobs
from records import at, change, frame, raw_transaction, transaction


def source(spark, path, tx, changes=()):
    frame(spark, tx).coalesce(1).write.parquet(f"{path}/tx_records.parquet")
    frame(spark, list(changes)).coalesce(1).write.parquet(f"{path}/holder_changes.parquet")
    return str(path)


def payment(offset, user, day, amount):
    text = f'{{"userid": {user}, "transaction_timestamp": "2024-01-0{day} 01:00:00", "amount": {amount}}}'
    return raw_transaction(offset, text.encode())


def test_ledger_is_exact_and_counts_a_message_once(spark, tmp_path):
    amounts = [(1, 1, "0.1"), (1, 1, "0.2"), (1, 1, "0.2"), (1, 1, "1.005"), (1, 1, "-2.675"), (1, 3, "1e2"), (1, 3, "1e15"),
               (1, 3, "999999999999999.99"), (2, 2, "null"), (2, 2, "-5"), (3, 1, "1e300")]
    tx = [payment(k, *a) for k, a in enumerate(amounts)]
    found = ledger.account_day_ledger(spark, source(spark, tmp_path / "in", tx), str(tmp_path / "out")).collect()
    assert sorted((r.userid, r.day.day, r.spent, r.refunded, r.balance) for r in found) == [
        (1, 1, Decimal("1.31"), Decimal("2.68"), Decimal("-1.37")),
        (1, 3, Decimal("1000000000000099.99"), Decimal("0.00"), Decimal("1000000000000098.62")),
        (2, 2, Decimal("0.00"), Decimal("5.00"), Decimal("-5.00")),
    ]
    assert sorted(r.offset for r in spark.read.parquet(f"{tmp_path}/out/rejects/ledger").collect()) == [6, 10]


def test_alerts_made_and_hidden_by_copies(spark, tmp_path):
    holders = [change(k, "00:00:00", "c", k, "Ann", "Lee", "a@example.com", 100.0) for k in (1, 2, 3)]
    spend = [(1, 60.0), (1, 60.0), (2, 130.0), (2, -20.0), (2, -20.0), (3, 130.0), (3, 130.0), (4, 500.0), (4, 500.0)]
    tx = [transaction(k, "01:00:00", user, "40", amount) for k, (user, amount) in enumerate(spend)]
    found = ledger.redelivery_alert_effect(spark, source(spark, tmp_path, tx, holders)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("2024-01-01 00:00:00", 1, "false_alert", 120.0, 60.0, 100.0), ("2024-01-01 00:00:00", 2, "hidden_alert", 90.0, 110.0, 100.0),
    ]


def test_captured_tables_are_mirrored_apart(spark, tmp_path):
    def record(topic, offset, key, value):
        return (key.encode(), None if value is None else value.encode(), topic, 0, offset, at("00:00:00"))

    records = [
        record("db.a", 0, "1", '{"after": {"id": 1, "x": null, "n": 1.5}}'), record("db.a", 1, "2", '{"after": {"id": 2}}'),
        record("db.a", 2, "2", None), record("db.a", 3, "3", '{"after": {"id": 3}}'), record("db.a", 4, "3", '{"after": null}'),
        record("db.a", 5, "1", '{"before": {}}'), record("db.a", 6, "1", '{"after": 7}'), record("db.a", 7, "1", "{broken"),
        record("db.b", 0, "1", '{"after": {"new": {"deep": [1, "x"]}}}'),
    ]
    source_dir, out = source(spark, tmp_path / "in", [raw_transaction(0, None)], records), str(tmp_path / "out")
    rows = {(r.table_name, r.row_key): json.loads(r.row_image) for r in customers.captured_table_mirror(spark, source_dir, out).collect()}
    assert rows == {("db.a", "1"): {"id": 1, "x": None, "n": 1.5}, ("db.b", "1"): {"new": {"deep": [1, "x"]}}}
    logs = lambda: {t: spark.read.parquet(f"{out}/logs/table_name={t}") for t in ("db.a", "db.b")}
    assert {t: log.count() for t, log in logs().items()} == {"db.a": 8, "db.b": 1}
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/rejects").collect()) == [5, 6, 7]
    before = set(logs()["db.a"].inputFiles())
    assert customers.captured_table_mirror(spark, source_dir, out, tables=["db.b"]).count() == 1
    assert set(logs()["db.a"].inputFiles()) == before and spark.read.parquet(f"{out}/rows").count() == 2


def test_the_catalog_table_refuses_long_names(spark, tmp_path):
    customers.create_holder_table(spark, "typed_holders", os.path.join(tmp_path, "holders"))
    row = "SELECT 1L, '{}', 'Lee', '1970-01-01', 'a@example.com', 10D"
    spark.sql("INSERT INTO typed_holders " + row.format("x" * 50))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO typed_holders " + row.format("x" * 51))
    assert spark.table("typed_holders").count() == 1
    spark.sql("DROP TABLE typed_holders")


def test_changelog_of_the_folded_table(spark, tmp_path):
    changes = [change(0, "00:00:00", "c", 1, "Ann", "Lee", None, 10.0), change(1, "00:01:00", "u", 1, "Anna", None, "a@example.com", None),
               change(2, "00:02:00", "d", 1), change(3, "00:03:00", "c", 2, "Bo", "Ek", None, None)]
    found = monitor.customer_changelog_records(spark, source(spark, tmp_path, [raw_transaction(0, None)], changes)).collect()
    row = lambda *values: dict(zip(("FIRST_NAME", "LAST_NAME", "DOB", "EMAIL", "AVG_CREDIT_SPEND"), values))
    assert {r.offset: (json.loads(r.key), json.loads(r.value)) for r in found} == {
        0: ({"CUSTOMER_ID": 1}, row("Ann", "Lee", "1970-01-01", None, 10.0)),
        1: ({"CUSTOMER_ID": 1}, row("Anna", "Lee", "1970-01-01", "a@example.com", 10.0)),
        3: ({"CUSTOMER_ID": 2}, row("Bo", "Ek", "1970-01-01", None, None)),
    }


def test_transactions_of_deleted_customers(spark, tmp_path):
    changes = [change(0, "00:00:00", "c", 1, "Ann", "Lee", None, 10.0), change(1, "02:00:00", "d", 1), change(2, "02:00:00", "d", 1, tombstone=True),
               change(3, "04:00:00", "c", 1, "Ann", "Lee", None, 20.0), change(4, "00:00:00", "c", 2, "Bo", "Ek", None, 5.0)]
    tx = [transaction(k, time, user, "40", 1.0) for k, (time, user) in enumerate([("01:59:59", 1), ("02:00:00", 1), ("03:59:59", 1), ("04:00:00", 1), ("03:00:00", 2)])]
    found = monitor.deleted_customer_transactions(spark, source(spark, tmp_path, tx, changes)).collect()
    assert sorted((r.offset, r.avg_credit_spend, r.deleted_at) for r in found) == [(1, 10.0, at("02:00:00")), (2, 10.0, at("02:00:00"))]


def test_a_subscriber_gets_each_new_row_once(spark, tmp_path):
    log, out, checkpoint = (str(tmp_path / p) for p in ("log", "out", "checkpoint"))
    schema = frame(spark, [raw_transaction(0, b"x")]).schema
    for offsets in ((0, 1), (2,), ()):
        if offsets:
            frame(spark, [raw_transaction(k, b"x") for k in offsets]).coalesce(1).write.mode("append").parquet(log)
        jobs.push_query(spark.readStream.schema(schema).parquet(log), jobs.folder_subscriber(out), checkpoint)
    received = spark.read.option("basePath", out).parquet(out).collect()
    assert sorted((r.batch_id, r.offset) for r in received) == [(0, 0), (0, 1), (1, 2)]
    assert {r.topic for r in received}.isdisjoint({CUSTOMER_TOPIC})
