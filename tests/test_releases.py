"""Releases of tables, daily versions of the customer table, and the monitor run from its sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import customers, from_sources, monitor, registry
from cardwatch.schemas import HOLDER_TABLE, QUEUE_MESSAGE
from cardwatch.sinks.releases import Releases
from records import at


def test_a_stopped_write_leaves_the_release_before_it_readable(spark, tmp_path):
    releases = Releases(str(tmp_path))
    assert releases.folder(spark) is None
    releases.table(spark.range(3), "first")

    def stop(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("stopped before its end")

    with pytest.raises(RuntimeError):
        releases.release(spark, "second", stop)
    assert spark.read.parquet(releases.folder(spark)).count() == 3
    assert releases.table(spark.range(5), "second").count() == 5
    assert releases.table(spark.range(7), "second").count() == 5  # a label is written once
    assert [r.label for r in releases.listed(spark)] == ["first", "second"]
    assert spark.read.parquet(releases.folder(spark, "first")).count() == 3


def source(spark, path):
    """Made-up customers, threshold commands and queue messages."""
    holders = [(1, "Ann", "Lee", "1970-01-01", "ann@example.com", 10.0), (2, "Ann", None, None, "a2@example.com", None),
               (3, "Bo", "Ek", None, "bo@example.com", 10.0), (None, "Bo", "Ek", None, None, 1.0)]
    spark.createDataFrame(holders, HOLDER_TABLE).write.parquet(f"{path}/cardholders.parquet")
    edits = [(1, at("10:00:00"), "Ann", 5.0), (2, at("12:00:00"), "Ann", -1.0), (3, at("12:00:00"), None, 9.0), (4, at("12:00:00"), "Bo", 0.0)]
    edits += [(5, at("34:00:00"), "Ann", 1.0), (6, at("35:00:00"), "ann", 1.0), (7, at("60:00:00"), "Bo", None)]
    spark.createDataFrame(edits, "edit_id long, issued_at timestamp, first_name string, delta double").write.parquet(f"{path}/holder_edits.parquet")
    body = '{"userid": %d, "transaction_timestamp": "2024-01-01 %s", "amount": %s, "ip_address": "10.0.0.1", "transaction_id": 1, "credit_card_number": "40"}'
    bodies = [body % (1, "09:59:59", 10.5), body % (1, "10:00:00", 14.0), body % (1, "12:00:00", 14.5), body % (3, "12:00:00", 11), "{broken", body % (9, "12:00:00", 99)]
    queue = [(tag, "txs", text, at("13:00:00"), False) for tag, text in enumerate(bodies)]
    spark.createDataFrame(queue, QUEUE_MESSAGE).write.parquet(f"{path}/queue_messages.parquet")
    return str(path)


def test_each_day_of_edits_is_a_version(spark, tmp_path):
    source_dir, out = source(spark, tmp_path / "in"), str(tmp_path / "out")
    for _ in range(2):
        changes = customers.holder_daily_releases(spark, source_dir, out)
        assert sorted((str(r.version_date), r.id, r.previous_spend, r.avg_credit_spend) for r in changes.collect()) == [
            ("2024-01-01", 1, 10.0, 14.0), ("2024-01-02", 1, 14.0, 15.0),
        ]
    releases = Releases(os.path.join(out, "holder_releases"))
    assert [r.label for r in releases.listed(spark)] == ["loaded", "2024-01-01", "2024-01-02", "2024-01-03"]


def test_monitor_from_its_sources(spark, tmp_path):
    source_dir, out = source(spark, tmp_path / "in"), str(tmp_path / "out")
    for _ in range(2):
        alerts = from_sources.monitor_from_sources(spark, source_dir, out).collect()
        assert sorted((r.userid, r.transaction_timestamp[11:], r.total_credit_spend, r.avg_credit_spend) for r in alerts) == [
            (1, "09:59:59", 10.5, 10.0), (1, "12:00:00", 14.5, 14.0), (3, "12:00:00", 11.0, 10.0),
        ]
        assert spark.read.parquet(f"{out}/landed_payments/records").count() == 6
        assert spark.read.parquet(f"{out}/rejects/landed_payments").count() == spark.read.parquet(f"{out}/rejects/holders").count() == 1
        assert spark.read.json(f"{out}/alert_documents").select("_id").distinct().count() == 3


def test_relation_names_lead_to_the_newest_release(spark, small_dir, tmp_path):
    counts = {r.relation: r.rows for r in registry.relation_registry(spark, small_dir, str(tmp_path)).collect()}
    enriched = monitor.enriched_transactions(spark, small_dir)
    assert counts == {
        "customers": monitor.customer_table(spark, small_dir).count(),
        "enriched_transactions": enriched.where("amount >= 0").count(),
        "stolen_card_alerts": monitor.card_alerts(spark, small_dir).count(),
    }
    folder = Releases(str(tmp_path)).folder(spark)
    assert all(f"{folder}/" in file for file in spark.table("stolen_card_alerts").inputFiles())
    assert spark.read.parquet(f"{folder}/enriched").where(F.col("amount") < 0).count() > 0
