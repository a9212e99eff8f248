"""Audits and analytics over the stored logs, checked against pandas brute force."""

from __future__ import annotations

import json

import pandas as pd

from cardwatch.plans import audits as jobs
from cardwatch.plans import monitor


def _tx(spark, source_dir):
    return monitor.transaction_decode(spark, source_dir).join(
        monitor.transactions(spark, source_dir).select("partition", "offset", "timestamp"), ["partition", "offset"]
    ).toPandas()


def test_beyond_grace_matches_sequential_scan(spark, medium_dir):
    tx = _tx(spark, medium_dir).sort_values(["timestamp", "partition", "offset"])
    want, best = set(), None
    for r in tx.itertuples():
        if best is not None and (best - r.event_time) >= pd.Timedelta(hours=24):
            want.add(r.offset)
        best = r.event_time if best is None else max(best, r.event_time)
    got = {r.offset for r in jobs.beyond_grace_transactions(spark, medium_dir).collect()}
    assert got == want and want


def test_offset_audit_matches_pandas(spark, medium_dir):
    got = {(r.topic, r.partition): r for r in jobs.log_offset_audit(spark, medium_dir).collect()}
    for name in ("tx_records", "holder_changes"):
        pdf = pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for (topic, part), g in pdf.groupby(["topic", "partition"]):
            r = got[(topic, part)]
            distinct = g["offset"].nunique()
            assert (r.first_offset, r.last_offset, r.records) == (g["offset"].min(), g["offset"].max(), len(g))
            assert r.missing == g["offset"].max() - g["offset"].min() + 1 - distinct
            assert r.repeated == len(g) - distinct
            per = g.groupby("offset")["timestamp"].max().sort_index()
            late = (per < per.shift(1)).reindex(g["offset"]).fillna(False).sum()
            assert r.late_records == late


def test_duplicates_bursts_lag_and_refunds(spark, medium_dir):
    raw = pd.read_parquet(f"{medium_dir}/tx_records.parquet")
    vals = raw[raw["value"].notna()]["value"].value_counts()
    got = {r.payload: r.copies for r in jobs.duplicate_payload_audit(spark, medium_dir).collect()}
    assert got == {k.decode(): v for k, v in vals.items() if v >= 2}

    tx = _tx(spark, medium_dir)
    bursts = tx[tx.credit_card_number.notna()].groupby(
        ["userid", "credit_card_number", "transaction_timestamp"]).size()
    got = {(r.userid, r.credit_card_number, r.transaction_timestamp): r.transactions
           for r in jobs.card_burst_groups(spark, medium_dir).collect()}
    assert got == {k: v for k, v in bursts.items() if v >= 2}

    lag = ((tx.timestamp - tx.event_time) // pd.Timedelta(hours=1)).value_counts()
    got = {r.lag_hours: r.transactions for r in jobs.arrival_lag_histogram(spark, medium_dir).collect()}
    assert got == dict(lag.items())

    assert {r.offset for r in jobs.refund_transactions(spark, medium_dir).collect()} == set(
        tx[tx.amount < 0].offset
    )


def test_sketches_are_within_their_bounds(spark, medium_dir):
    tx = _tx(spark, medium_dir)
    q = {r.userid: r for r in jobs.amount_quantiles_per_customer(spark, medium_dir).collect()}
    for uid, g in tx[tx.amount.notna()].groupby("userid"):
        amounts = sorted(g.amount)
        n = len(amounts)
        r = q[uid]
        assert r.transactions == n
        for p, got in ((0.5, r.p50), (0.99, r.p99)):
            rank = [i for i, a in enumerate(amounts, 1) if a == got]
            assert rank and min(abs(k - p * n) for k in rank) <= max(1, 0.01 * n) + 1
    d = jobs.distinct_cards_per_user_window_approx(spark, medium_dir).toPandas()
    t = tx[tx.credit_card_number.notna()].copy()
    t["w"] = t.event_time.dt.floor("2h").dt.strftime("%Y-%m-%d %H:%M:%S")
    exact = t.groupby(["w", "userid"]).credit_card_number.nunique()
    merged = d.set_index(["window_start", "userid"]).distinct_cards
    rel = (merged - exact.reindex(merged.index)).abs() / exact.reindex(merged.index)
    assert len(merged) == len(exact)
    assert (rel <= 0.05).mean() >= 0.99 and (rel <= 0.2).all()


def test_hot_keys_are_the_top_ten_by_count(spark, medium_dir):
    tx = _tx(spark, medium_dir)
    counts = tx.groupby("userid").size().reset_index(name="n").sort_values(["n", "userid"], ascending=[False, True])
    top = list(counts.userid[:10])
    rows = jobs.hot_key_spend_by_window(spark, medium_dir).collect()
    assert {r.userid: r.rank for r in rows} == {u: i + 1 for i, u in enumerate(top)}
    assert sum(r.transactions for r in rows) == int(counts.n[:10].sum())


def test_json_encode_round_trips(spark, small_dir):
    decoded = {r.offset: r for r in monitor.transaction_decode(spark, small_dir).collect()}
    for r in jobs.transaction_json_encode(spark, small_dir).collect():
        value = json.loads(r.value)
        assert set(value) == {"userid", "transaction_timestamp", "amount", "ip_address", "transaction_id",
                              "credit_card_number"}
        d = decoded[r.offset]
        assert (value["userid"], value["amount"], value["credit_card_number"]) == (
            d.userid, d.amount, d.credit_card_number)


def test_payload_landing_keeps_bodies_and_numbers_in_order(spark, small_dir):
    landed = jobs.payload_landing(spark, small_dir).toPandas()
    queue = pd.read_parquet(f"{small_dir}/queue_messages.parquet").sort_values(["published_at", "delivery_tag"])
    assert list(landed.sort_values("offset").value.map(bytes.decode)) == list(queue.body)
    assert sorted(landed.offset) == list(range(len(queue)))
