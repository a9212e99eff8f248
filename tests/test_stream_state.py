"""State tables, reject log and queue landing of the continuous jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import audits, monitor
from cardwatch.schemas import QUEUE_MESSAGE
from cardwatch.sources import read_log
from cardwatch.streaming import monitor as live
from cardwatch.streaming.landing import land_queue, read_landed
from cardwatch.streaming.state import StateTable
from records import at, change, frame, raw_transaction, transaction


def test_a_batch_reads_its_own_parts_and_few_files_however_old_the_stream(spark, tmp_path):
    table = StateTable(
        str(tmp_path), "part", "part int, id int, n long", merge_every=3,
        merge=lambda rows: rows.groupBy("part", "id").agg(F.sum("n").alias("n")),
    )
    for batch in range(11):
        rows = spark.createDataFrame([(k % 4, k, 1) for k in range(8)], "part int, id int, n long").coalesce(1)
        table.add(rows, batch)
        if batch in (2, 7):
            table.add(rows, batch)  # a retried batch counts once
        found = table.read(spark, batch + 1, [1, 3])
        totals = {r.id: r.n for r in found.groupBy("id").agg(F.sum("n").alias("n")).collect()}
        assert totals == {k: batch + 1 for k in (1, 3, 5, 7)}
        read = {os.path.relpath(path.removeprefix("file:").removeprefix("//"), tmp_path) for path in found.select(F.input_file_name()).distinct().toPandas()["input_file_name()"]}
        assert {path.split("/")[2] for path in read} == {"part=1", "part=3"} and len(read) <= 2 * 3 + 2
    assert table.read(spark, 0, [1]).isEmpty()


def test_the_reject_log_has_every_lost_record_once(spark, tmp_path):
    # made-up records: two healthy payments, and one lost at each stage
    records = [
        change(0, "00:00:00", "c", 1, "Ann", "Lee", "ann@example.com", 100.0),
        change(1, "00:00:00", "c", 2, "Bo", "Ek", None, 100.0),
        (b'{"id": 3}', b'{"op": "c", "after"', "cdc.public.cardholders", 0, 2, at("00:00:00")),
        change(3, "00:00:00", "d", 4, tombstone=True),
        transaction(0, "01:00:00", 1, "4000", 20.0),
        raw_transaction(1, b"{broken", "01:00:00"),
        transaction(2, "01:00:01", 9, "4001", 20.0),
        transaction(3, "01:00:02", 2, "4002", 20.0),
        transaction(4, "01:00:03", 1, None, 20.0),
        raw_transaction(5, None, "01:00:00"),
    ]
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    for part in (records[:6], records[6:]):
        frame(spark, part).coalesce(1).write.mode("append").parquet(source)
        live.start_monitor_stream(spark, source, out, checkpoint)
    lost = live.read_stream_output(spark, out, "rejects").collect()
    assert sorted((r.stage, r.offset) for r in lost) == [("alert", 3), ("alert", 4), ("change", 2), ("customer", 2), ("transaction", 1)]
    payloads = {(topic, offset): value.decode() for _, value, topic, _, offset, _ in records if value}
    assert all(r.payload == payloads[r.topic, r.offset] for r in lost)


def test_a_record_that_came_twice_is_in_the_reject_log_twice(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    records = [change(0, "00:00:00", "c", 1, "Ann", "Lee", None, 100.0), *[transaction(0, "01:00:00", 1, "4000", 20.0)] * 2]
    frame(spark, records).coalesce(1).write.parquet(source)
    live.start_monitor_stream(spark, source, out, checkpoint)
    assert [r.stage for r in live.read_stream_output(spark, out, "rejects").collect()] == ["alert", "alert"]
    assert not os.path.exists(os.path.join(out, "totals", "deltas"))  # its enriched transactions are the delta


def test_live_enrichment_uses_the_version_that_has_arrived(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    parts = [
        [change(0, "05:00:00", "c", 1, "Ann", "Lee", "ann@example.com", 100.0), transaction(0, "01:00:00", 1, "4000", 20.0)],
        [change(1, "06:00:00", "u", 1, "Ann", "Lee", "ann@example.com", 70.0), transaction(1, "01:00:00", 1, "4000", 5.0)],
        [transaction(2, "07:00:00", 1, "4000", 1.0), transaction(3, "07:00:00", 2, "4000", 1.0)],
    ]
    for part in parts:
        frame(spark, part).coalesce(1).write.mode("append").parquet(source)
        live.start_monitor_stream(spark, source, out, checkpoint, live=True)
    rows = live.read_stream_output(spark, out, "enriched").collect()
    assert {r.offset: (r.full_name, r.avg_credit_spend) for r in rows} == {0: ("Ann Lee", 100.0), 1: ("Ann Lee", 70.0), 2: ("Ann Lee", 70.0)}


def messages(spark, rows):
    return spark.createDataFrame([(tag, "txs", body, at(time), False) for tag, body, time in rows], QUEUE_MESSAGE).coalesce(1)


def test_backlogs_continue_the_offsets_and_a_restart_lands_nothing_twice(spark, tmp_path):
    source, log = str(tmp_path / "queue"), str(tmp_path / "log")
    messages(spark, [(7, "b", "01:00:01"), (5, "a", "01:00:01"), (9, "", "01:00:00")]).write.parquet(source)
    for _ in range(2):
        assert land_queue(spark, source, log, first_offset=40).count() == 3
    messages(spark, [(11, "c", "00:30:00"), (12, "a", "02:00:00")]).write.mode("append").parquet(source)
    landed = land_queue(spark, source, log, first_offset=40)
    assert sorted((r.offset, bytes(r.value)) for r in landed.collect()) == [(40, b""), (41, b"a"), (42, b"b"), (43, b"c"), (44, b"a")]


def test_a_batch_stopped_before_its_end_is_landed_again_in_place(spark, tmp_path, monkeypatch):
    source, log = str(tmp_path / "queue"), str(tmp_path / "log")
    messages(spark, [(1, "a", "01:00:00")]).write.parquet(source)
    land_queue(spark, source, log)
    messages(spark, [(2, "b", "02:00:00"), (3, "c", "02:00:00")]).write.mode("append").parquet(source)
    from cardwatch.streaming import landing

    def stop(df, root, batch_id, write=landing.write_batch):
        if root.endswith("next_offset"):
            raise RuntimeError("stopped")
        return write(df, root, batch_id)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(landing, "write_batch", stop)
        land_queue(spark, source, log)
    assert read_landed(spark, log).count() == 3
    assert sorted(r.offset for r in land_queue(spark, source, log).collect()) == [0, 1, 2]


def test_landed_messages_are_seen_by_later_queries(spark, small_dir, tmp_path):
    before = monitor.queue_backlog_alerts(spark, small_dir, str(tmp_path))
    assert before.count() == monitor.queue_backlog_alerts(spark, small_dir, str(tmp_path)).count() > 0
    log = read_landed(spark, str(tmp_path / "landed_payments"))
    last = read_log(spark, f"{small_dir}/tx_records.parquet").where("partition = 0").agg(F.max("offset")).first()[0]
    bounds = log.agg(F.min("offset"), F.max("offset"), F.count("*")).first()
    assert bounds[0] == last + 1 and bounds[1] - bounds[0] + 1 == bounds[2]
    assert audits.payload_landing(spark, small_dir).count() == bounds[2]


def test_lost_transactions_get_their_own_payload_even_without_an_offset(spark):
    # made-up payments of one customer, two of them lost; none has an offset
    columns = "topic string, partition int, offset long, userid int, event_time timestamp, credit_card_number string"
    rows = [("t", 0, None, 1, at(f"0{hour}:00:00"), "4000") for hour in (1, 2, 3)]
    received = spark.createDataFrame([(*row, None, f"payload {k}") for k, row in enumerate(rows)], f"{columns}, reason string, payload string")
    lost = spark.createDataFrame([(*rows[0], "customer"), (*rows[2], "alert")], f"{columns}, stage string")
    found = live._with_payload(lost, received).select("payload", "stage").collect()
    assert sorted(map(tuple, found)) == [("payload 0", "customer"), ("payload 2", "alert")]


def test_payloads_of_other_customers_stay_where_they_are(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if very many customers had lost transactions
    # made-up payments, one for each customer
    received = session.range(100).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "int(id) AS userid", "timestamp_seconds(id) AS event_time",
        "'4000' AS credit_card_number", "string(null) AS reason", "concat('payload ', id) AS payload",
    )
    lost = received.where("offset % 10 = 0").drop("reason", "payload").withColumn("stage", F.lit("customer"))
    found = live._with_payload(lost, received)
    # the one join that moves payloads is that with the lost transactions themselves
    assert found._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
    assert sorted(r.payload for r in found.collect()) == [f"payload {k}" for k in range(0, 100, 10)]
