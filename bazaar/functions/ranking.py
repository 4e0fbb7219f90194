"""Ranking helpers for small aggregated results (categories, regions, segments)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None,
           rank_col: str = "rank") -> DataFrame:
    """``row_number`` in ``order`` (ties must be broken by the caller's keys), optionally top ``k``.

    Used only on aggregates whose row count is bounded by a dimension (a few
    categories, regions or reasons), where one ordered window is cheap.
    """
    out = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out.where(F.col(rank_col) <= k) if k else out


def flag_first(df: DataFrame, order: Sequence[Column], name: str,
               where: Column | None = None) -> DataFrame:
    """Boolean ``name`` marking the single first row in ``order`` among rows matching ``where``."""
    cond = where if where is not None else F.lit(True)
    key = F.when(cond, F.lit(0)).otherwise(F.lit(1))
    rn = F.row_number().over(Window.orderBy(key, *order))
    return df.withColumn(name, (rn == 1) & cond)
