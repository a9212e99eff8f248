"""The reject log of the enrichment and the comparison of the two alert rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwatch.plans import monitor


def test_every_record_is_enriched_or_rejected_once(spark, small_dir, odd_dir):
    for source in (small_dir, odd_dir):
        key = ["partition", "offset"]
        rejects = monitor.enriched_transactions_rejects(spark, source)
        records = monitor.tx_records(spark, source).where(F.col("value").isNotNull()).select(*key)
        both = monitor.enriched_transactions(spark, source).select(*key).unionByName(rejects.select(*key))
        assert both.exceptAll(records).count() == 0 and records.exceptAll(both).count() == 0
        assert {r.reason for r in rejects.where("decoded").select("reason").distinct().collect()} == {"no customer"}


def test_disagreements_match_the_two_alert_tables(spark, small_dir):
    key = ["window_start", "userid"]
    account = {tuple(r) for r in monitor.account_overspend_alerts(spark, small_dir).select(*key).collect()}
    card = [tuple(r) for r in monitor.stolen_card_alerts(spark, small_dir).select(*key).collect()]
    found = {(r.window_start, r.userid): r for r in monitor.alert_rule_disagreements(spark, small_dir).collect()}
    assert found.keys() == account ^ set(card) and found
    assert all((k in account) == r.account_alert and r.card_alerts == card.count(k) for k, r in found.items())
