"""Late arrivals, trailing text in payloads, emptied backfill days and reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.json import parse_json
from cardwatch.plans import monitor
from cardwatch.sinks import replace_partitions
from cardwatch.sources import read_log
from cardwatch.streaming import monitor as live


@pytest.mark.parametrize("tail", [" junk", "}", '{"userid": 2}', "] junk", ", 1", ',"end"', ',"end"] junk'])
def test_text_after_the_json_value_rejects_the_record(spark, tail):
    # made-up payloads: one complete object, then something behind it
    payload = '{"userid": 1}'
    rows = spark.createDataFrame([(payload,), (payload + " \n",), (payload + tail,)], "value string")
    assert [r.ok for r in rows.select(parse_json(F.col("value")).isNotNull().alias("ok")).collect()] == [True, True, False]


def test_very_late_transactions_and_both_rules(spark, small_dir, tmp_path):
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    tx, changes = (read_log(spark, f"{small_dir}/{name}.parquet") for name in ("tx_records", "holder_changes"))
    late = F.pmod("offset", F.lit(3)) == 0  # a third of all transactions arrives after everything else
    for part in (changes, tx.where(~late), tx.where(late)):
        part.write.mode("append").parquet(source)
        live.start_monitor_stream(spark, source, out, checkpoint)
    batch = monitor.enriched_transactions(spark, small_dir)
    streamed = live.read_stream_output(spark, out, "enriched").select(*batch.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    for prefix, job in (("", monitor.account_overspend_alerts), ("card_", monitor.stolen_card_alerts)):
        want = job(spark, small_dir).withColumn("total_credit_spend", F.round("total_credit_spend", 6))
        got = live.read_stream_alerts(spark, out, prefix).select(*want.columns)
        got = got.withColumn("total_credit_spend", F.round("total_credit_spend", 6))
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_a_day_that_lost_its_alerts_is_emptied(spark, tmp_path):
    table = str(tmp_path / "alerts")
    rows = spark.createDataFrame([("2026-03-05", 1), ("2026-03-06", 2), ("2026-03-07", 3)], "day string, n int")
    rows = rows.withColumn("day", F.to_date("day"))
    rows.write.partitionBy("day").parquet(table)
    replace_partitions(rows.where("n = 3").withColumn("n", F.lit(9)), table, "day", ["2026-03-06", "2026-03-07"])
    assert sorted((str(r.day), r.n) for r in spark.read.parquet(table).collect()) == [("2026-03-05", 1), ("2026-03-07", 9)]


def test_reruns_leave_the_same_rejects(spark, small_dir, tmp_path):
    counts = []
    for _ in range(2):
        monitor.enriched_transactions(spark, small_dir, str(tmp_path))
        monitor.alert_null_key_rows(spark, small_dir, str(tmp_path))
        counts.append([spark.read.parquet(os.path.join(tmp_path, "rejects", name)).count() for name in ("transactions", "changes", "alert_keys")])
    # these change records all decode, so their reject log is empty
    assert counts[0] == counts[1] and counts[0][0] > 0 and counts[0][2] > 0


def test_stolen_card_alerts_scan_the_raw_log_once(spark, small_dir):
    for job in (monitor.card_alerts, monitor.overspend_alert_changelog):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "tx_records" not in plan  # decoded once, before the join
