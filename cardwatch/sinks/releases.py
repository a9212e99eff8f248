"""Releases: written tables that readers see only once they are complete.

A release is written to a folder of its own.  When everything in it is there, one row
in the list of releases makes it visible; Spark moves that row into place in one step.
A stopped write so leaves the release before it readable, and older ones stay readable
by their label.  Nothing is ever deleted here; the deployment may remove folders that
are no longer wanted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

_LISTED = "number long, label string, folder string"


@dataclass(frozen=True)
class Releases:
    """The releases below ``root``; one job writes there at a time."""

    root: str

    def listed(self, spark: SparkSession) -> list[Row]:
        """``number, label, folder`` of all complete releases, oldest first."""
        try:
            return spark.read.schema(_LISTED).parquet(os.path.join(self.root, "listed")).orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def folder(self, spark: SparkSession, label: str | None = None) -> str | None:
        """The newest release, or the newest with a label; null if there is none."""
        found = [release.folder for release in self.listed(spark) if label in (None, release.label)]
        return os.path.join(self.root, found[-1]) if found else None

    def release(self, spark: SparkSession, label: str, write: Callable[[str], object]) -> str:
        """Let ``write`` fill a new folder, then make it visible; returns the folder."""
        folder = f"release-{uuid.uuid4().hex[:12]}"
        write(os.path.join(self.root, folder))
        row = spark.createDataFrame([(len(self.listed(spark)), label, folder)], _LISTED)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "listed"))
        return os.path.join(self.root, folder)

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Release a table and return it as written; a label that exists is read, not written again."""
        spark = df.sparkSession
        folder = self.folder(spark, label) or self.release(spark, label, lambda path: df.write.parquet(path))
        return spark.read.schema(df.schema).parquet(folder)
