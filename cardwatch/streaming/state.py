"""State of continuous jobs, kept as tables that a batch reads in part.

A state table is cut by one column (a bucket of customers, a day).  Every batch adds
its rows as a small delta, in files as its tasks hold them, unless the job stores them
elsewhere anyway (``stored``).  After so many deltas they are merged with the base before
them into a new base.  Which base and deltas a batch has to read follows from its
number alone, so there is nothing else to keep, and a retried batch reads and writes
the same folders.  What a batch reads thus depends on its own customers and days, not
on the age of the stream.  Bases and deltas that a later base replaced are never read
again; the deployment may delete them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Deltas between two bases.
MERGE_EVERY = 16


@dataclass(frozen=True)
class StateTable:
    """State under ``root``, cut by the column ``part``; ``merge`` may combine rows of a new base.

    ``stored`` reads the rows of one batch that the job has written already; they get no delta then.
    """

    root: str
    part: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    merge_every: int = MERGE_EVERY
    stored: Callable[[SparkSession, int], DataFrame] | None = None

    def _base(self, before: int) -> int:
        """The last batch that the base covers which a reader of all batches before ``before`` needs; -1 if none."""
        return before // self.merge_every * self.merge_every - 1

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, and a new base if enough deltas have come together."""
        columns = [name for name, _ in self._fields()]
        if self.stored is None:
            self._write(rows.select(*columns), self._delta(batch_id))
        if (batch_id + 1) % self.merge_every == 0:
            merged = self.merge(self._read(rows.sparkSession, self._base(batch_id), batch_id + 1)).select(*columns)
            # few files for each part: Spark gathers small parts and splits large ones
            self._write(merged.hint("rebalance", self.part), self._merged(batch_id))

    def read(self, spark: SparkSession, before: int, parts: list) -> DataFrame:
        """The rows of all batches below ``before``, in the given parts only."""
        return self._read(spark, self._base(before), before).where(F.col(self.part).isin(parts))

    def _read(self, spark: SparkSession, base: int, before: int) -> DataFrame:
        found = spark.createDataFrame([], self.schema)
        if base >= 0:
            found = found.unionByName(spark.read.schema(self.schema).parquet(self._merged(base)))
        for batch in range(base + 1, before):  # at most as many as there are deltas between two bases
            rows = self.stored(spark, batch) if self.stored else spark.read.schema(self.schema).parquet(self._delta(batch))
            found = found.unionByName(rows.select(*found.columns))
        return found

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy(self.part).parquet(path)

    def _fields(self) -> list[tuple[str, str]]:
        return [tuple(field.strip().split(" ", 1)) for field in self.schema.split(",")]

    def _delta(self, batch: int) -> str:
        return os.path.join(self.root, "deltas", str(batch))

    def _merged(self, batch: int) -> str:
        return os.path.join(self.root, "bases", str(batch))
