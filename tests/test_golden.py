"""A hand-built scenario with ties, deletes, nulls, window edges and a withdrawal.

All customers and cards are made up for the test.  Times are on
2024-01-01 (UTC); offsets give log order.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import alerts as A
from cardwatch.operators.changes import customer_versions, fold_customers, upsert_table
from cardwatch.operators.decode import decode_changes, decode_transactions
from cardwatch.operators.enrich import enrich_asof, enrich_current, matched
from cardwatch.schemas import ALERT_KEYS
from records import change, frame, transaction

CHANGES = [
    change(0, "00:00:00", "r", 1, "Ada", "Stone", "ada@example.com", 2000.0),
    change(1, "00:00:00", "r", 2, "Ben", "Reed", "ben@example.com", 3000.0),
    change(2, "00:00:00", "r", 3, "Cy", "Vale", "cy@example.com", 4000.0),
    change(3, "11:00:00", "u", 1, "Ada", "Stone", None, 5000.0),
    change(4, "11:00:00", "d", 3),
    change(5, "11:00:00", None, 3, tombstone=True),
    change(6, "11:30:00", "c", 4, "Di", None, "di@example.com", 100.0),
]

TRANSACTIONS = [
    transaction(0, "10:00:00", 1, "A", 2500.0),
    transaction(1, "10:10:00", 2, "B", 3000.0),
    transaction(2, "10:20:00", 2, "C", 500.0),
    transaction(3, "10:30:00", 4, "E", 900.0),
    transaction(4, "10:40:00", 9, "F", 9999.0),
    transaction(5, "11:00:00", 1, "A", 100.0),
    transaction(6, "11:59:59", 3, "D", 2500.0),
    transaction(7, "11:59:59", 3, "D", 2000.0),
    transaction(8, "12:00:00", 3, "D", 3999.0),
    transaction(9, "12:30:00", 4, "E", 900.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    changes = decode_changes(frame(spark, CHANGES))
    tx = decode_transactions(frame(spark, TRANSACTIONS))
    return changes, tx


@pytest.fixture(scope="module")
def enriched(inputs):
    changes, tx = inputs
    return matched(enrich_asof(tx, customer_versions(changes), bucket_seconds=1800))


def test_fold_ignores_deletes_and_keeps_non_null_values(inputs):
    changes, _ = inputs
    rows = {r.customer_id: r for r in fold_customers(changes).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].email == "ada@example.com"
    assert rows[1].avg_credit_spend == 5000.0


def test_upsert_table_applies_deletes_and_whole_rows(spark):
    rows = {int(r.customer_id): r for r in upsert_table(frame(spark, CHANGES)).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].email is None


def test_point_in_time_thresholds(enriched):
    got = {r.offset: r.avg_credit_spend for r in enriched.collect()}
    assert got == {0: 2000.0, 1: 3000.0, 2: 3000.0, 5: 5000.0, 6: 4000.0, 7: 4000.0, 8: 4000.0, 9: 100.0}
    names = {r.offset: r.full_name for r in enriched.collect()}
    assert names[9] == "Di"


def test_current_table_thresholds(inputs):
    changes, tx = inputs
    got = {r.offset: r.avg_credit_spend for r in enrich_current(tx, fold_customers(changes)).collect()}
    assert got == {0: 5000.0, 1: 3000.0, 2: 3000.0, 3: 100.0, 5: 5000.0, 6: 4000.0, 7: 4000.0, 8: 4000.0, 9: 100.0}


def _alerts(df):
    return sorted((r.window_start[11:16], r.userid, r.total_credit_spend, r.avg_credit_spend) for r in df.collect())


def test_written_rule(enriched):
    got = _alerts(A.threshold_alerts(A.windowed_spend(enriched, ALERT_KEYS)))
    assert got == [("10:00", 1, 2500.0, 2000.0), ("10:00", 3, 4500.0, 4000.0), ("12:00", 4, 900.0, 100.0)]


def test_described_rule(enriched):
    got = _alerts(A.threshold_alerts(A.windowed_spend(enriched, A.ACCOUNT_KEYS)))
    assert got == [("10:00", 2, 3500.0, 3000.0), ("10:00", 3, 4500.0, 4000.0), ("12:00", 4, 900.0, 100.0)]


def test_changelog_emits_upserts_and_a_withdrawal(enriched):
    log = A.alert_changelog(enriched).collect()
    kinds = {r.offset: r.kind for r in log}
    assert kinds == {0: "upsert", 2: "upsert", 5: "tombstone", 7: "upsert", 9: "upsert"}
    tomb = next(r for r in log if r.kind == "tombstone")
    assert tomb.total_credit_spend is None and tomb.avg_credit_spend is None


def test_documents_and_table_pull(spark, enriched, tmp_path):
    changelog = A.alert_changelog(enriched)
    docs = A.alert_documents(changelog).collect()
    assert len(docs) == 4 and len({d["_id"] for d in docs}) == 4
    again = {d["_id"] for d in A.alert_documents(A.alert_changelog(enriched)).collect()}
    assert again == {d["_id"] for d in docs}
    path = str(tmp_path / "changelog")
    A.changelog_records(changelog).write.parquet(path)
    pulled = _alerts(A.pull_alert_table(spark.read.parquet(path)))
    described = _alerts(A.threshold_alerts(A.windowed_spend(enriched, A.ACCOUNT_KEYS)))
    assert pulled == described


def test_null_key_rows_are_left_out_of_written_rule(spark):
    # customer 5 never had an email, so the written rule cannot group its spend
    changes = decode_changes(frame(spark, [change(0, "00:00:00", "r", 5, "Eve", "Moss", None, 10.0)]))
    tx = decode_transactions(frame(spark, [transaction(0, "01:00:00", 5, "Z", 50.0)]))
    enriched = matched(enrich_asof(tx, customer_versions(changes)))
    assert A.threshold_alerts(A.windowed_spend(enriched, ALERT_KEYS)).count() == 0
    assert A.threshold_alerts(A.windowed_spend(enriched, A.ACCOUNT_KEYS)).count() == 1
    assert [tuple(r) for r in A.null_key_rows(enriched).select("card_missing", "email_missing").collect()] == [
        (False, True)
    ]


def test_equal_total_does_not_alert(enriched):
    totals = A.windowed_spend(enriched, A.ACCOUNT_KEYS).where(F.col("userid") == 2).collect()
    assert totals[0].total_credit_spend == 3500.0
