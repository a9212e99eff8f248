"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.decode import decode_transactions
from cardwatch.plans import audits, monitor
from cardwatch.sources import read_log
from cardwatch.streaming import jobs
from cardwatch.streaming import monitor as live
from records import frame
from test_golden import CHANGES, TRANSACTIONS

OPTIONS = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}


def _land(df, target, slices, start, stop, time_col):
    bounds = df.agg(F.min(time_col), F.max(time_col)).first()
    lo, hi = bounds[0].timestamp(), bounds[1].timestamp()
    width = (hi - lo) / slices + 1e-6
    idx = F.floor((F.unix_micros(F.col(time_col)) / 1e6 - lo) / width)
    for i in range(start, stop):
        part = df.where(idx == i).drop("_arrival")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, f"slice={i:03d}"))


def _twice(df, source, time_col, run, slices=4):
    _land(df, source, slices, 0, slices // 2, time_col)
    run()
    _land(df, source, slices, slices // 2, slices, time_col)
    run()


def test_replay_is_exactly_once_across_a_restart(spark, small_dir, tmp_path):
    log = read_log(spark, f"{small_dir}/tx_records.parquet")
    source, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    _twice(log, source, "timestamp", lambda: jobs.replay_log(spark, source, sink, ckpt, OPTIONS))
    jobs.replay_log(spark, source, sink, ckpt, OPTIONS)
    out = spark.read.parquet(sink)
    assert out.count() == log.count()
    assert out.exceptAll(log).count() == 0 and log.exceptAll(out).count() == 0


def test_customer_table_stream_equals_batch_fold(spark, small_dir, tmp_path):
    log = read_log(spark, f"{small_dir}/holder_changes.parquet")
    source, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    _twice(log, source, "timestamp", lambda: jobs.customer_table_stream(spark, source, out, ckpt, OPTIONS))
    streamed = jobs.read_customer_table(spark, out)
    batch = monitor.customer_table_build(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _late_windows(spark, source_dir):
    late = audits.beyond_grace_transactions(spark, source_dir)
    return {
        (r.w, r.userid)
        for r in late.select(
            F.date_format(F.window("event_time", "2 hours").start, "yyyy-MM-dd HH:mm:ss").alias("w"), "userid"
        ).collect()
    }


@pytest.fixture(scope="module")
def monitor_run(spark, medium_dir, tmp_path_factory):
    """The continuous monitor over both logs, stopped and restarted once."""
    work = tmp_path_factory.mktemp("monitor")
    source, out, ckpt = (str(work / p) for p in ("src", "out", "ckpt"))
    tx = read_log(spark, f"{medium_dir}/tx_records.parquet")
    ch = read_log(spark, f"{medium_dir}/holder_changes.parquet")
    times = decode_transactions(tx).select("partition", "offset", "event_time")
    tx = tx.join(times, ["partition", "offset"], "left").withColumn(
        "_arrival", F.greatest("timestamp", F.coalesce("event_time", "timestamp"))
    ).drop("event_time")
    both = tx.unionByName(ch.withColumn("_arrival", F.col("timestamp")))
    _twice(both, source, "_arrival", lambda: live.start_monitor_stream(spark, source, out, ckpt, options=OPTIONS), 6)
    return source, out, ckpt


def test_stream_enrichment_equals_batch(spark, medium_dir, monitor_run):
    _, out, _ = monitor_run
    cols = ["userid", "credit_card_number", "amount", "transaction_timestamp", "full_name", "avg_credit_spend",
            "email", "partition", "offset"]
    streamed = live.read_stream_output(spark, out, "enriched").select(*cols)
    batch = monitor.enriched_transactions(spark, medium_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_alerts_equal_batch_outside_late_windows(spark, medium_dir, monitor_run):
    _, out, _ = monitor_run
    streamed = {(r.window_start, r.userid): r for r in live.read_stream_alerts(spark, out).collect()}
    batch = {(r.window_start, r.userid): r for r in monitor.account_overspend_alerts(spark, medium_dir).collect()}
    late = _late_windows(spark, medium_dir)
    differing = {k for k in streamed.keys() ^ batch.keys()}
    for k in streamed.keys() & batch.keys():
        if abs(streamed[k].total_credit_spend - batch[k].total_credit_spend) > 1e-6:
            differing.add(k)
    assert differing <= late


def test_rerunning_a_finished_stream_adds_nothing(spark, monitor_run):
    source, out, ckpt = monitor_run
    before = live.read_stream_output(spark, out, "documents").count()
    live.start_monitor_stream(spark, source, out, ckpt, options=OPTIONS)
    assert live.read_stream_output(spark, out, "documents").count() == before


def test_late_window_totals_equal_batch_outside_late_windows(spark, medium_dir, tmp_path):
    enriched = monitor.enriched_full(spark, medium_dir).select(
        "userid", "amount", "avg_credit_spend", "event_time", "timestamp", "partition", "offset"
    )
    source, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    _twice(enriched, source, "timestamp", lambda: jobs.late_window_totals(spark, source, out, ckpt, options=OPTIONS))
    streamed = {(r.window_start, r.userid): r.total_credit_spend for r in jobs.read_window_totals(spark, out).collect()}
    from cardwatch.operators import alerts as A

    batch = {(r.window_start, r.userid): r.total_credit_spend
             for r in A.windowed_spend(monitor.enriched_full(spark, medium_dir), A.ACCOUNT_KEYS).collect()}
    late = _late_windows(spark, medium_dir)
    differing = {k for k in streamed.keys() ^ batch.keys()}
    differing |= {k for k in streamed.keys() & batch.keys()
                  if (streamed[k] is None) != (batch[k] is None)
                  or (streamed[k] is not None and abs(streamed[k] - batch[k]) > 1e-6)}
    assert differing <= late


def test_golden_withdrawal_one_transaction_per_batch(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    frame(spark, CHANGES).coalesce(1).write.parquet(os.path.join(source, "b000"))
    for i, row in enumerate(TRANSACTIONS):
        frame(spark, [row]).coalesce(1).write.parquet(os.path.join(source, f"b{i + 1:03d}"))
    live.start_monitor_stream(spark, source, out, ckpt, options=OPTIONS)
    log = live.read_stream_output(spark, out, "changelog").collect()
    kinds = {r.offset: ("tombstone" if r.value is None else "upsert") for r in log}
    assert kinds == {0: "upsert", 2: "upsert", 5: "tombstone", 7: "upsert", 9: "upsert"}
    assert live.read_stream_output(spark, out, "documents").count() == 4
