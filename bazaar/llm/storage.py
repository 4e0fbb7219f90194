"""Lineage cuts for the corpus operators: tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bazaar.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read the files instead of computing the rows again, also after the
    loss of an executor, and read only the columns they need.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
