"""Products bought together: pair counts over order baskets, with large baskets split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of a basket that one task pairs at a time.
PART_SIZE = 200


def basket_pairs(baskets: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Every pair of products on one order, ``(product_a, product_b)`` with a < b, once per order.

    ``baskets`` holds distinct (order_id, product_id) rows. A basket of more than ``part_size``
    products is dealt into parts, and each pair of parts is joined on its own, so that the
    pairs of one huge basket spread over many tasks.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    parts = F.ceil(F.col("_size") / part_size).cast("int")
    dealt = baskets.join(sizes, "order_id").select(
        "order_id", "product_id", parts.alias("_parts"), F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("_part"))
    each = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    first = dealt.select("order_id", F.col("_part").alias("_i"), each.alias("_j"), F.col("product_id").alias("product_a"))
    second = dealt.select("order_id", each.alias("_i"), F.col("_part").alias("_j"), F.col("product_id").alias("product_b"))
    return first.join(second, ["order_id", "_i", "_j"]).where(F.col("product_a") < F.col("product_b")) \
        .select("product_a", "product_b")


def products_bought_together(items: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Support, confidence both ways and lift of every pair of products that share an order.

    A basket is the set of products on an order's lines, whatever their quantity or repeats.
    Lift above 1 means that the pair is bought together more often than by chance.
    """
    baskets = items.select("order_id", "product_id").dropna().distinct()
    orders = baskets.agg(F.count_distinct("order_id").cast("double").alias("_n"))
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = basket_pairs(baskets, part_size).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    both = pairs \
        .join(per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a")), "product_a") \
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b")), "product_b") \
        .crossJoin(F.broadcast(orders))
    return both.select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b",
        (F.col("pair_orders") / F.col("_n")).alias("support"),
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("pair_orders") / F.col("orders_b")).alias("confidence_b_a"),
        (F.col("pair_orders") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
per_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / n AS support, pair_orders / a.orders AS confidence_a_b, pair_orders / b.orders AS confidence_b_a,
       pair_orders * n / (a.orders::double * b.orders) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b,
     (SELECT count(DISTINCT order_id)::double AS n FROM baskets)
"""
