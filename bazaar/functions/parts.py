"""Partition counts that follow the number of rows, so that a task's memory doesn't grow with the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

# Joining and grouping order lines takes about 450 bytes a row.
ROWS_PER_PART = 500_000


def dealer(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """A function that deals tables by ``key`` over partitions of about ``ROWS_PER_PART`` rows of ``df``.

    Tables dealt by it are joined on ``key`` without another shuffle. It leaves them as they are
    when ``df`` fits one partition. Counting the rows of a stored table reads only its file footers.
    """
    n = -(-df.count() // ROWS_PER_PART)
    return (lambda table: table.repartition(n, key)) if n > 1 else (lambda table: table)
