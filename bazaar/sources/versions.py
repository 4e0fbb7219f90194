"""Sets of tables that a rerun replaces whole, without a moment in which they are missing.

Each write goes to a new version folder. Only when all its tables are complete does one small
row in the ``commits`` table make it the current version, so a run that stops half-way leaves
the previous version in place and readable. Older versions stay until somebody deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.sinks import write_table


class VersionedTables:
    """Named tables under one root folder, read at their last committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _last(self) -> tuple[int, str | None]:
        try:
            commits = self.spark.read.schema("number bigint, version string").parquet(f"{self.root}/commits")
            last = commits.agg(F.max(F.struct("number", "version")).alias("last")).first().last
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            last = None
        return (last.number, last.version) if last else (0, None)

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all ``tables`` and make them the current version together."""
        version = uuid.uuid4().hex
        for name, df in tables.items():
            write_table(df, f"{self.root}/versions/{version}/{name}")
        commit = self.spark.createDataFrame([(self._last()[0] + 1, version)], "number bigint, version string")
        write_table(commit.coalesce(1), f"{self.root}/commits", mode="append")

    def read(self, name: str) -> DataFrame:
        """A table as of the last committed version; ``FileNotFoundError`` before the first."""
        version = self._last()[1]
        if version is None:
            raise FileNotFoundError(f"{self.root} holds no committed version")
        return self.spark.read.parquet(f"{self.root}/versions/{version}/{name}")
