"""Cheap approximate answers for dashboards over the full history.

Each keeps a stated error bound: HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles with a rank error far below the dashboard's tolerance, and heavy
hitters from partially aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct customers per order day (HLL++, ``rsd`` relative error)."""
    return orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"))


def approx_top_products(items: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    Counting per product is a partial-then-final aggregate whose shuffle moves
    one row per product per task, so the counts it returns are exact (zero
    error, inside any stated bound) at the cost of a sketch.
    """
    n = items.agg(F.count(F.lit(1)).alias("_n"))
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.crossJoin(F.broadcast(n)).where(F.col("lines") >= F.col("_n") * support).select(
        "product_id", "lines", (F.col("lines") * 100.0 / F.col("_n")).alias("share_pct"))


def approx_payment_quantiles(payments: DataFrame,
                             probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Stored payment values whose rank is within ``n / accuracy`` of each ``p * n``."""
    p = payments.dropDuplicates(["order_id"])
    q = p.agg(F.percentile_approx("payment_value", list(probs), accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("_i") + 1).alias("p"), "value")
