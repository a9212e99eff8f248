"""Writers for the monitor's relations.

Batch tables are replaced whole (or per date partition); per-batch stream
outputs are written to one folder per batch id with overwrite, so a retried
micro-batch replaces its own output instead of appending a duplicate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import scratch_path

#: Rows of one written file.  A small Parquet file is read by a single task, so tables written
#: by few tasks would otherwise keep all later steps to as few.
FILE_ROWS = 100_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(df: DataFrame, output_dir: str | None, name: str, fmt: str = "parquet") -> DataFrame:
    """Write a job's result to ``<output_dir>/<name>`` and return it as written.

    Without ``output_dir`` it goes to a new folder below the shared checkpoint folder.
    """
    path = os.path.join(output_dir or scratch_path(df.sparkSession, "published"), name)
    write_table(df, path, fmt)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def replace_partitions(df: DataFrame, path: str, column: str, values: list[str], fmt: str = "parquet") -> None:
    """Replace the partitions of ``column`` named in ``values``; others stay untouched.

    Each partition is written even if ``df`` has no rows for it, so rows of an
    earlier run never survive in a partition that has become empty.
    """
    for value in values:
        rows = df.where(F.col(column) == F.lit(value).cast(df.schema[column].dataType)).drop(column)
        rows.write.mode("overwrite").format(fmt).save(os.path.join(path, f"{column}={value}"))


def replace_present(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` in one folder for each value of ``column``; folders of other values stay untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch's output to ``root/batch_id=<n>``, replacing a retried attempt."""
    path = os.path.join(root, f"batch_id={batch_id}")
    writer = df.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", FILE_ROWS)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.save(path)
    return path
