"""Batch results of a stream in runs that are merged as they add up.

Batch n writes one folder, ``runs/n``. It holds the batch's own rows, and every 16th batch also
those of the 15 before it, every 256th those of the 255 before it, and so on. The folders that
together hold all batches to n follow from n alone, at most 15 for each of its digits to base
16, so a batch reads about as many folders after a thousand batches as after ten. No folder is
changed by a later batch: a batch that runs again after a stop finds what it found before and
replaces only its own folder. Merged folders stay until somebody deletes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FAN = 16


def batches_in_run(n: int) -> int:
    """Batches whose rows the run of batch number ``n`` (from 1) holds."""
    size = 1
    while n % (size * FAN) == 0:
        size *= FAN
    return size


def live_runs(n: int) -> list[int]:
    """The runs that together hold batches 1 to ``n`` once each, newest first."""
    runs = []
    while n > 0:
        runs.append(n)
        n -= batches_in_run(n)
    return runs


class RunStore:
    """Rows of one kind under a folder, merged by ``merge``, which must not depend on their order."""

    def __init__(self, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 partition_by: Sequence[str] = ()):
        self.root, self.schema, self.merge, self.partition_by = root.rstrip("/"), schema, merge, list(partition_by)

    def _read(self, spark: SparkSession, runs: Sequence[int]) -> DataFrame:
        found = spark.createDataFrame([], self.schema)
        for run in runs:
            found = found.unionByName(spark.read.schema(self.schema).parquet(f"{self.root}/runs/{run}"))
        return found

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the run of a batch; ``batch_id`` counts from 0 without gaps, as streams do."""
        n = batch_id + 1
        older = [run for run in live_runs(n - 1) if run > n - batches_in_run(n)]
        merged = self.merge(self._read(rows.sparkSession, older).unionByName(rows.select(*self.schema.names)))
        if self.partition_by:
            # One file for a small folder; adaptive execution splits large ones.
            merged = merged.hint("rebalance", *self.partition_by)
        merged.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.root}/runs/{n}")

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Merged rows of all batches up to ``batch_id``, by default the last one that was written whole."""
        return self.merge(self._read(spark, live_runs(self._last(spark) if batch_id is None else batch_id + 1)))

    def _last(self, spark: SparkSession) -> int:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/runs/*/_SUCCESS")
        done = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        return max((int(f.getPath().getParent().getName()) for f in done or ()), default=0)
