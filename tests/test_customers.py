"""Customer load file, mutation, change capture and the change log's table readings."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from cardwatch.operators.changes import fold_customers
from cardwatch.operators.decode import decode_changes
from cardwatch.plans import customers as jobs
from cardwatch.plans import monitor
from cardwatch.schemas import CUSTOMER_TOPIC, RECORD_FRAME


def test_load_rules_and_coverage(spark, odd_dir):
    loaded = jobs.holder_table_load(spark, odd_dir).toPandas()
    refused = jobs.holder_load_violations(spark, odd_dir).toPandas()
    src = pd.read_parquet(f"{odd_dir}/cardholders.parquet")
    assert loaded.id.is_unique
    assert set(loaded.id) | set(refused.id.dropna()) == set(src.id.dropna())
    assert not set(loaded.id) & set(refused.id.dropna())
    for r in refused.itertuples():
        if r.rule == "duplicate key":
            assert len(src[src.id == r.id].drop_duplicates()) > 1
    long_email = src[src.email.str.len() > 50]
    assert set(long_email.id.dropna()) <= set(refused.id)


def test_snapshot_events_fold_back_to_the_loaded_table(spark, small_dir):
    events = jobs.holder_snapshot_events(spark, small_dir)
    records = events.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(CUSTOMER_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("timestamp"),
    ).select(*RECORD_FRAME.fieldNames())
    folded = fold_customers(decode_changes(records)).withColumnRenamed("customer_id", "id")
    loaded = jobs.holder_table_load(spark, small_dir)
    assert folded.withColumn("id", F.col("id").cast("long")).exceptAll(loaded).count() == 0
    assert loaded.exceptAll(folded.withColumn("id", F.col("id").cast("long"))).count() == 0
    value = json.loads(events.first().value)
    assert value["op"] == "r" and value["before"] is None and set(value["after"]) >= {"id", "email"}


def test_change_feed_rebuilds_the_updated_table(spark, odd_dir):
    rebuilt = jobs.snapshot_feed_rebuild(spark, odd_dir)
    from cardwatch.sources import holders

    old = jobs.holder_table_load(spark, odd_dir)
    updated = holders.apply_threshold_edits(old, spark.read.parquet(f"{odd_dir}/holder_edits.parquet"))
    assert rebuilt.exceptAll(updated).count() == 0 and updated.exceptAll(rebuilt).count() == 0
    feed = jobs.holder_change_feed(spark, odd_dir).collect()
    assert all(r.op in ("u", "c", "d", None) for r in feed)


def test_bulk_update_sums_matching_edits(spark, odd_dir):
    src = pd.read_parquet(f"{odd_dir}/cardholders.parquet")
    edits = pd.read_parquet(f"{odd_dir}/holder_edits.parquet").dropna(subset=["first_name", "delta"])
    sums = edits.groupby("first_name").delta.sum()
    got = jobs.threshold_bulk_update(spark, odd_dir).toPandas()
    assert len(got) == len(src)
    want = src.avg_credit_spend + src.first_name.map(sums).fillna(0)
    assert sorted(got.avg_credit_spend.fillna(-1e18).round(6)) == sorted(want.fillna(-1e18).round(6))


def test_name_lookup_is_exact(spark, small_dir):
    rows = jobs.holder_name_lookup(spark, small_dir).toPandas()
    edits = pd.read_parquet(f"{small_dir}/holder_edits.parquet").dropna(subset=["first_name"])
    counts = edits.groupby("first_name").size().reset_index(name="n").sort_values(["n", "first_name"],
                                                                                    ascending=[False, True])
    name = counts.first_name.iloc[0]
    src = pd.read_parquet(f"{small_dir}/cardholders.parquet")
    assert len(rows) == (src.first_name == name).sum() and set(rows.first_name) <= {name}


def test_compaction_reads_as_the_same_upsert_table(spark, medium_dir, tmp_path):
    """Equal except keys whose latest record does not decode: the whole log falls back
    to an older record for them, the compacted log has none left."""
    from cardwatch.operators.changes import upsert_table
    from cardwatch.operators.decode import classify_changes

    compacted = jobs.change_log_compaction(spark, medium_dir)
    path = str(tmp_path / "compacted.parquet")
    compacted.write.parquet(path)
    from_compacted = upsert_table(spark.read.parquet(path))
    from_log = jobs.customer_upsert_table(spark, medium_dir)
    assert from_compacted.exceptAll(from_log).count() == 0
    classified = classify_changes(monitor.change_records(spark, medium_dir))
    bad_last = {
        r.key_id for r in classified.groupBy("key_id").agg(F.max_by("reason", "offset").alias("reason"))
        .where(F.col("reason").isNotNull()).collect()
    }
    missing = {int(r.customer_id) for r in from_log.exceptAll(from_compacted).collect()}
    assert missing <= bad_last


def test_upsert_tables_and_live_keys_agree(spark, medium_dir):
    full = {r.customer_id for r in jobs.customer_upsert_table(spark, medium_dir).collect()}
    names = {r.customer_id for r in jobs.customer_first_name_table(spark, medium_dir).collect()}
    live = {r.customer_id for r in jobs.live_customer_keys(spark, medium_dir).collect()}
    assert full <= names
    assert full <= live
    folded = {r.customer_id for r in monitor.customer_table_build(spark, medium_dir).collect()}
    assert {int(x) for x in full} <= folded


def test_routing_keeps_listed_tables(spark, medium_dir):
    routed = jobs.cdc_table_routing(spark, medium_dir).toPandas()
    raw = pd.read_parquet(f"{medium_dir}/holder_changes.parquet")
    assert set(routed.topic) == {"cdc.public.cardholders"}
    assert len(routed) == (raw.topic == "cdc.public.cardholders").sum()
