"""Physical plans of the batch jobs: pruned scans, no Python, no pairwise joins.

A keyed job must not gather its whole input into one task, so the only
single-partition exchange allowed is the small per-bucket carry table of the
global log-order scans.
"""

from __future__ import annotations

import re

import pytest

from cardwatch.plans import audits, customers, monitor
from records import change, frame, transaction

KEYED = [
    monitor.enriched_full,
    monitor.card_alerts,
    monitor.account_alerts,
    monitor.stolen_card_alerts_current,
    monitor.overspend_alert_changelog,
    monitor.customer_table,
    customers.customer_upsert_table,
    audits.card_burst_groups,
    audits.spend_anomaly_scores,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", KEYED, ids=[j.__name__ for j in KEYED])
def test_keyed_jobs_stay_parallel_and_jvm_side(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "SinglePartition"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, small_dir):
    df = monitor.card_alerts(spark, small_dir)
    explained = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", explained)
    assert schemas
    for s in schemas:
        assert "key:" not in s, s


def test_global_scan_gathers_only_bucket_totals(spark, small_dir):
    plan = _plan(audits.beyond_grace_transactions(spark, small_dir))
    assert plan.count("SinglePartition") == 1


@pytest.mark.parametrize("job", [monitor.stolen_card_alerts_current, monitor.enriched_transactions_current], ids=lambda job: job.__name__)
def test_the_customer_table_never_passes_through_the_driver(spark, tmp_path, job):
    frame(spark, [transaction(0, "01:00:00", 1, "4000", 20.0)]).write.parquet(f"{tmp_path}/tx_records.parquet")
    frame(spark, [change(0, "00:00:00", "c", 1, "Ann", "Lee", "ann@example.com", 10.0)]).write.parquet(f"{tmp_path}/holder_changes.parquet")
    found = job(spark, str(tmp_path))
    assert "Broadcast" not in _plan(found)
    assert [r.userid for r in found.collect()] == [1]
