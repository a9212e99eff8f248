"""Each SQL-stated job equals its DuckDB reference statement, row for row.

Runs on the smallest scale and on the odd-row tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from cardwatch.plans import audits, customers, monitor
from cardwatch.plans import sql as reference
from conftest import duck_for, normalise, same_rows

CASES = [
    ("transaction_decode", reference.TRANSACTION_DECODE_SQL),
    ("transaction_rejects", reference.TRANSACTION_REJECTS_SQL),
    ("change_log_decode", reference.CHANGE_LOG_DECODE_SQL),
    ("change_log_rejects", reference.CHANGE_LOG_REJECTS_SQL),
    ("customer_table_build", reference.CUSTOMER_TABLE_BUILD_SQL),
    ("holder_versions", reference.HOLDER_VERSIONS_SQL),
    ("enriched_transactions", reference.ENRICHED_TRANSACTIONS_SQL),
    ("enriched_transactions_current", reference.ENRICHED_TRANSACTIONS_CURRENT_SQL),
    ("windowed_spend_totals", reference.WINDOWED_SPEND_TOTALS_SQL),
    ("stolen_card_alerts", reference.STOLEN_CARD_ALERTS_SQL),
    ("account_overspend_alerts", reference.ACCOUNT_OVERSPEND_ALERTS_SQL),
    ("stolen_card_alerts_current", reference.STOLEN_CARD_ALERTS_CURRENT_SQL),
    ("refund_transactions", reference.REFUND_TRANSACTIONS_SQL),
    ("card_burst_groups", reference.CARD_BURST_GROUPS_SQL),
    ("arrival_lag_histogram", reference.ARRIVAL_LAG_HISTOGRAM_SQL),
    ("duplicate_payload_audit", reference.DUPLICATE_PAYLOAD_AUDIT_SQL),
    ("unmatched_transactions", reference.UNMATCHED_TRANSACTIONS_SQL),
    ("threshold_asof_vs_current", reference.THRESHOLD_ASOF_VS_CURRENT_SQL),
    ("alert_null_key_rows", reference.ALERT_NULL_KEY_ROWS_SQL),
    ("customer_average_window_spend", reference.CUSTOMER_AVERAGE_WINDOW_SPEND_SQL),
    ("alert_share_by_day", reference.ALERT_SHARE_BY_DAY_SQL),
    ("beyond_grace_transactions", reference.BEYOND_GRACE_TRANSACTIONS_SQL),
    ("hot_key_spend_by_window", reference.HOT_KEY_SPEND_BY_WINDOW_SQL),
    ("log_offset_audit", reference.LOG_OFFSET_AUDIT_SQL),
    ("holder_table_load", reference.HOLDER_TABLE_LOAD_SQL),
    ("holder_load_violations", reference.HOLDER_LOAD_VIOLATIONS_SQL),
    ("threshold_bulk_update", reference.THRESHOLD_BULK_UPDATE_SQL),
    ("customer_upsert_table", reference.CUSTOMER_UPSERT_TABLE_SQL),
    ("live_customer_keys", reference.LIVE_CUSTOMER_KEYS_SQL),
]


def _check(spark, source_dir, name, sql):
    job = next(getattr(m, name) for m in (monitor, audits, customers) if hasattr(m, name))
    got = job(spark, source_dir).toPandas()
    want = duck_for(source_dir).execute(sql).df()
    got_rows, got_cols = normalise(got)
    want_rows, want_cols = normalise(want)
    assert got_cols == want_cols
    assert len(got_rows) == len(want_rows)
    assert same_rows(got_rows, want_rows)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, sql):
    _check(spark, small_dir, name, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    _check(spark, odd_dir, name, sql)
