"""Jobs on the customer side: the load file, its mutations and the change log's tables.

Each job takes ``(spark, source_dir)``; those that write a table also take an
``output_dir``, by default a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.changes import compact_log, current_rows, live_keys, route_tables, split_captured, upsert_table
from cardwatch.plans.monitor import change_records
from cardwatch.schemas import HOLDER_LIMITS, HOLDER_TABLE
from cardwatch.session import materialize, scratch_path, use_utc
from cardwatch.sinks import publish, replace_present
from cardwatch.sinks.releases import Releases
from cardwatch.sources import read_table
from cardwatch.sources import holders as H

LOAD_FILE = "cardholders"
EDITS = "holder_edits"


def _load_file(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, LOAD_FILE)


def _edits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EDITS)


def holder_table_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the load file and write the typed customer table, replacing an earlier load.

    Refused rows, each with its rule, are written to ``rejects/holders`` beside it.
    """
    output_dir = output_dir or scratch_path(spark, "holder-load")
    validated = H.validate_holders(_load_file(spark, source_dir))
    publish(validated.where(F.col("rule").isNotNull()), output_dir, "rejects/holders")
    return publish(_valid_holders(validated), output_dir, "holders")


def _valid_holders(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("rule").isNull()).drop("rule").distinct()


def holder_load_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load-file rows the typed table refuses, with the first rule each breaks."""
    return H.load_violations(_load_file(spark, source_dir))


def holder_snapshot_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded customer as a snapshot change event."""
    return H.snapshot_events(_valid_holders(H.validate_holders(_load_file(spark, source_dir))))


def most_frequent_edit_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the first name most edit commands name (ties: smallest in code-point order)."""
    counts = _edits(spark, source_dir).where(F.col("first_name").isNotNull()).groupBy("first_name").count()
    return counts.orderBy(F.col("count").desc(), F.col("first_name").asc()).limit(1).select("first_name")


def holder_name_lookup(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Load-file rows whose first name equals ``name`` (by default the most edited name)."""
    target = name if name is not None else most_frequent_edit_name(spark, source_dir)
    return H.lookup_by_name(_load_file(spark, source_dir).select(*H.HOLDER_COLUMNS), target)


def threshold_bulk_update(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply every threshold edit to the load-file rows whose first name matches; write the new table version."""
    updated = H.apply_threshold_edits(_load_file(spark, source_dir).select(*H.HOLDER_COLUMNS), _edits(spark, source_dir))
    return publish(updated, output_dir, "holders_updated")


def _loaded_versions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The loaded table and its edited version, both as released."""
    releases = Releases(scratch_path(spark, "holder-versions"))
    old = releases.table(_valid_holders(H.validate_holders(_load_file(spark, source_dir))), "loaded")
    return old, releases.table(H.apply_threshold_edits(old, _edits(spark, source_dir)), "edited")


def release_daily_versions(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Release the loaded customer table, then a version for each day of threshold commands.

    Returns the rows of all versions with their ``version_date``, null for the loaded table.
    A repeated run adds only the days that are new.
    """
    use_utc(spark)
    releases = Releases(os.path.join(output_dir, "holder_releases"))
    edits = _edits(spark, source_dir).withColumn("day", F.to_date("issued_at"))
    table = releases.table(_valid_holders(H.validate_holders(_load_file(spark, source_dir))), "loaded")
    versions = table.withColumn("version_date", F.lit(None).cast("date"))
    for day in [row.day for row in edits.select("day").distinct().orderBy("day").collect()]:  # a release for each day
        table = releases.table(H.apply_threshold_edits(table, edits.where(F.col("day") == F.lit(day))), str(day))
        versions = versions.unionByName(table.withColumn("version_date", F.lit(day)))
    return versions


def holder_daily_releases(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Release a version of the customer table for each day of threshold commands and report what each one changed."""
    versions = release_daily_versions(spark, source_dir, output_dir or scratch_path(spark, "daily-releases"))
    return H.threshold_changes(versions).select(
        "version_date", "id", F.col("before.avg_credit_spend").alias("previous_spend"), "after.avg_credit_spend"
    )


def holder_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events from the loaded table to its edited version."""
    old, new = _loaded_versions(spark, source_dir)
    return H.change_feed(old, new).select("id", "op", "before", "after")


def snapshot_feed_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the edited table from a snapshot of the loaded table plus its change feed."""
    old, new = _loaded_versions(spark, source_dir)
    return H.rebuild_from_events(H.snapshot_events(old), H.change_feed(old, new))


def customer_upsert_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log read as an upsert table: last record per key, tombstones delete."""
    return upsert_table(change_records(spark, source_dir))


def customer_first_name_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert table that declares only ``first_name`` inside the row image."""
    return upsert_table(change_records(spark, source_dir), row_fields={"first_name": "text"}, check_op=False)


#: Columns of the flat customer table: where each value stands in a change event, and its JSON kind.
FLAT_COLUMNS = {
    "first_name": ("after->first_name", "text"),
    "avg_credit_spend": ("after->avg_credit_spend", "number"),
    "previous_spend": ("before->avg_credit_spend", "number"),
    "committed_ms": ("source->ts_ms", "int64"),
}


def customer_fields_by_path(
    spark: SparkSession, source_dir: str, columns: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """The upsert table with columns chosen by path from anywhere in the change event."""
    table = upsert_table(change_records(spark, source_dir), picked=columns or FLAT_COLUMNS)
    return table.select("customer_id", "picked.*")


def customer_table_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that the loaded table and the change log don't agree on, with the attributes that differ."""
    loaded = _valid_holders(H.validate_holders(_load_file(spark, source_dir)))
    logged = customer_upsert_table(spark, source_dir).withColumn("id", F.col("customer_id").cast("long"))
    return H.table_drift(loaded, logged)


def live_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids whose latest change record is present and not a delete."""
    return live_keys(change_records(spark, source_dir))


def change_log_compaction(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the change log compacted to each key's latest record, tombstoned keys dropped."""
    return publish(compact_log(change_records(spark, source_dir)), output_dir, "holder_changes_compacted")


def cdc_table_routing(
    spark: SparkSession, source_dir: str, prefix: str = "cdc", include: list[str] | None = None
) -> DataFrame:
    """Change records of the listed tables, each named ``prefix.schema.table``."""
    return route_tables(change_records(spark, source_dir), prefix, include or ["public.cardholders"])


def captured_table_mirror(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, tables: list[str] | None = None
) -> DataFrame:
    """Mirror every captured table: its log, its current rows, and the records passed over, each in a folder of its own.

    With ``tables`` (log topics) only these are read, and only their folders replaced.  New
    tables and columns need no change here.
    """
    output_dir = output_dir or scratch_path(spark, "mirror")
    records = change_records(spark, source_dir)
    if tables is not None:
        records = records.where(F.col("topic").isin(tables))
    split = materialize(split_captured(records).withColumn("table_name", F.col("topic")), "captured-changes")
    replace_present(split.drop("usable", "gone", "row_image"), os.path.join(output_dir, "logs"), "table_name")
    passed_over = split.where("not usable").drop("usable", "gone", "row_image")
    replace_present(passed_over, os.path.join(output_dir, "rejects"), "table_name")
    rows = materialize(current_rows(split), "current-rows")
    replace_present(rows, os.path.join(output_dir, "rows"), "table_name")
    return rows


def create_holder_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the typed customer table in the catalog, which itself refuses values that are too long."""
    kinds = {field.name: field.dataType.simpleString() for field in HOLDER_TABLE} | {c: f"VARCHAR({n})" for c, n in HOLDER_LIMITS.items()}
    columns = ", ".join(f"{column} {kind}" for column, kind in kinds.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
