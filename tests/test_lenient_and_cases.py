"""Lenient recovery, columns by path, table drift, case files and the queue backlog.

All customers, cards and payloads here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators.changes import upsert_table
from cardwatch.operators.decode import recover_transactions
from cardwatch.plans import customers, monitor
from cardwatch.schemas import HOLDER_TABLE
from cardwatch.sources.holders import table_drift
from records import at, change, frame, raw_transaction, transaction

TIME = '"transaction_timestamp": "2024-01-01 00:00:00"'


def test_lenient_reading_relaxes_names_and_numbers_only(spark):
    payloads = {
        '{"UserID": 7, "Transaction_Timestamp": "2024-01-01 00:00:00", "AMOUNT": 2}': (7, 2.0),
        f'{{"userid": "-8", "amount": "1.5e2", {TIME}}}': (-8, 150.0),
        f'{{"userid": "0012", "amount": null, {TIME}}}': (12, None),
        f'{{"userid": 1, "amount": 1, {TIME}}}': None,  # accepted by the strict reading already
        f'{{"userid": " 7", {TIME}}}': None,
        f'{{"userid": "7\\n", {TIME}}}': None,
        f'{{"userid": "2147483648", {TIME}}}': None,
        f'{{"userid": "+7", {TIME}}}': None,
        f'{{"userid": 7, "amount": "01", {TIME}}}': None,
        f'{{"userid": 7, "amount": "NaN", {TIME}}}': None,
        f'{{"userid": "7", "ip_address": 5, {TIME}}}': None,
        f'{{"amount": "7", {TIME}}}': None,
        '{"userid": "7", "transaction_timestamp": "2024-01-01T00:00:00"}': None,
        "[7]": None,
        "not json": None,
    }
    rows = [raw_transaction(k, text.encode()) for k, text in enumerate(payloads)]
    got = {r.offset: (r.userid, r.amount) for r in recover_transactions(frame(spark, rows)).collect()}
    assert got == {k: want for k, want in enumerate(payloads.values()) if want}


def test_recovered_and_decoded_records_are_apart(spark, odd_dir):
    key = ["topic", "partition", "offset"]
    recovered = monitor.rejected_transaction_recovery(spark, odd_dir)
    strict = monitor.transaction_decode(spark, odd_dir)
    assert recovered.schema == strict.schema
    rejects = monitor.transaction_rejects(spark, odd_dir).select(*key)
    assert recovered.select(*key).exceptAll(rejects).count() == 0


def test_fields_by_path(spark, medium_dir):
    value = {"before": {"avg_credit_spend": 5}, "after": {"id": 1, "first_name": "Ann", "avg_credit_spend": 7},
             "op": "u", "source": {"ts_ms": 1700000000000}}
    rows = [change(0, "00:00:00", "c", 1, "Old"), list(change(1, "00:00:01", "u", 1)), change(2, "00:00:02", "c", 2, "Bo")]
    rows[1][1] = json.dumps(value).encode()
    table = upsert_table(frame(spark, [tuple(r) for r in rows]), picked=customers.FLAT_COLUMNS)
    got = {tuple(r) for r in table.select("customer_id", "picked.*").collect()}
    assert got == {(1.0, "Ann", 7.0, 5.0, 1700000000000), (2.0, "Bo", None, None, None)}
    names = ["customer_id", "first_name", "avg_credit_spend"]
    flat = customers.customer_fields_by_path(spark, medium_dir).select(*names)
    whole = customers.customer_upsert_table(spark, medium_dir).select(*names)
    assert flat.exceptAll(whole).count() == 0 and whole.exceptAll(flat).count() == 0


def test_table_drift(spark, odd_dir):
    def table(*rows):
        return spark.createDataFrame([(i, *(list(r) + [None] * 5)[:5]) for i, *r in rows], HOLDER_TABLE)

    left = table((1, "Ann"), (2, "Bo", ""), (3, "Cy", "Dee", None, "c@example.com"), (4,))
    right = table((1, "Ann"), (2, "Bo"), (3, "cy", "Dee", None, "C@example.com"), (5,))
    assert {tuple(r) for r in table_drift(left, right).collect()} == {
        (2, True, True, "last_name"), (3, True, True, "first_name,email"), (4, True, False, None), (5, False, True, None),
    }
    drift = customers.customer_table_drift(spark, odd_dir)
    assert drift.groupBy("id").count().where("count > 1").count() == 0


def test_case_files_list_every_transaction_behind_an_alert(spark, small_dir):
    cases = monitor.alert_case_files(spark, small_dir)
    key = ["window_start", "userid", "total_credit_spend", "avg_credit_spend"]
    alerts = {tuple(r[:2]) for r in monitor.account_overspend_alerts(spark, small_dir).select(*key).collect()}
    rows = cases.collect()
    assert len(rows) == len(alerts) and {(r.window_start, r.userid) for r in rows} == alerts
    enriched = A.with_window(monitor.enriched_full(spark, small_dir))
    sizes = {
        (r[0], r[1]): r[2]
        for r in enriched.groupBy(F.date_format("window_ts", "yyyy-MM-dd HH:mm:ss"), "userid").count().collect()
    }
    for r in rows:
        order = [(t.transaction_timestamp, t.partition, t.offset) for t in r.transactions]
        assert order == sorted(order) and len(order) == sizes[r.window_start, r.userid]
        assert abs(sum(t.amount or 0 for t in r.transactions) - r.total_credit_spend) < 1e-6
        assert r.cards == len({t.credit_card_number for t in r.transactions} - {None})


def test_queue_backlog_raises_changes_and_withdraws_alerts(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    frame(spark, [change(k, "00:00:00", "c", k, "Ann", spend=100.0) for k in (1, 2, 3, 4)]).write.parquet(f"{source}/holder_changes.parquet")
    log = [transaction(k + 5, "01:00:00", user, "1", amount) for k, (user, amount) in enumerate([(1, 90), (2, 150), (3, 150), (4, 150)])]
    frame(spark, log).write.parquet(f"{source}/tx_records.parquet")
    bodies = [transaction(0, "01:30:00", user, "1", amount)[1].decode() for user, amount in [(1, 20), (2, 30), (3, -60)]]
    messages = [(k, body, at("02:00:00")) for k, body in enumerate([*bodies, "broken"])]
    spark.createDataFrame(messages, "delivery_tag long, body string, published_at timestamp").write.parquet(f"{source}/queue_messages.parquet")
    expected = {(1, "raised", 110.0, 100.0, None), (2, "changed", 180.0, 100.0, 150.0), (3, "withdrawn", None, None, 150.0)}
    for _ in range(2):  # a restart lands nothing twice
        got = monitor.queue_backlog_alerts(spark, str(source), out)
        assert {tuple(r)[1:] for r in got.collect()} == expected
        assert sorted(r.offset for r in spark.read.parquet(f"{out}/landed_payments").collect()) == [9, 10, 11, 12]
        assert [r.payload for r in spark.read.parquet(f"{out}/rejects/landed_payments").collect()] == ["broken"]
        assert {r.userid for r in spark.read.parquet(f"{out}/account_overspend_alerts").collect()} == {1, 2, 4}
