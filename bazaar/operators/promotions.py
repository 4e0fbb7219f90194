"""Audit of granted promotions against their own terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import exact_sum

BREACHES = ("outside_period", "wrong_category", "not_stackable", "below_minimum")


def promotion_uses(items: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row per promotion id on an order line, with the terms that this use breaks.

    Lines keep all their columns; ``used_id`` is the promotion, ``declared`` whether its terms
    are known, and ``reasons`` lists the broken ones. Order totals come back to the lines by a
    join on the order, which the order date uses too.
    """
    totals = items.groupBy("order_id").agg(exact_sum(F.col("quantity") * F.col("unit_price")).alias("_total"))
    both = F.col("promo_id").isNotNull() & F.col("promo_id_2").isNotNull()
    uses = items.where(F.col("promo_id").isNotNull() | F.col("promo_id_2").isNotNull()) \
        .join(totals, "order_id", "left").join(orders.select("order_id", "order_date"), "order_id", "left") \
        .join(products.select("product_id", "category"), "product_id", "left") \
        .withColumns({"_stacked": both, "used_id": F.explode(F.array_compact(F.array("promo_id", "promo_id_2")))})
    terms = promotions.select(F.col("promo_id").alias("used_id"), "start_date", "end_date", "applicable_category",
                              "stackable_flag", "min_order_value", F.lit(True).alias("_declared"))
    # Promotions are a fixed, small table.
    judged = uses.join(F.broadcast(terms), "used_id", "left")
    cents = F.round(F.col("_total") * 100), F.round(F.col("min_order_value") * 100)
    broken = {
        "outside_period": (F.col("order_date") < F.col("start_date")) | (F.col("order_date") > F.col("end_date")),
        "wrong_category": F.col("applicable_category").isNotNull() & ~F.col("applicable_category").eqNullSafe(F.col("category")),
        "not_stackable": F.col("_stacked") & (F.col("stackable_flag") == 0),
        "below_minimum": cents[0] < cents[1],
    }
    reasons = F.array_compact(F.array(*[F.when(broken[b], F.lit(b)) for b in BREACHES]))
    return judged.select(*items.columns, "order_date", "category", "used_id",
                         F.col("_declared").isNotNull().alias("declared"), reasons.alias("reasons"))


def audit_promotion_use(uses: DataFrame, promotions: DataFrame) -> DataFrame:
    """Uses and breaches of each promotion, declared or not; all uses of an undeclared one are breaches."""
    breached = ~F.col("declared") | (F.size("reasons") > 0)
    found = uses.groupBy(F.col("used_id").alias("promo_id")).agg(
        F.count(F.lit(1)).alias("uses"), *[F.count_if(F.array_contains("reasons", b)).alias(b) for b in BREACHES],
        F.count_if(breached).alias("breached_uses"),
        exact_sum(F.when(breached, F.coalesce("discount_amount", F.lit(0.0))).otherwise(0.0)).alias("breached_discount"))
    known = promotions.select("promo_id", F.lit(True).alias("declared"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("uses", *BREACHES, "breached_uses")]
    return found.join(known, "promo_id", "full").select(
        "promo_id", F.coalesce("declared", F.lit(False)).alias("declared"), *counts,
        F.coalesce("breached_discount", F.lit(0.0)).alias("breached_discount"))


AUDIT_PROMOTION_USE_SQL = """
WITH lines AS (
    SELECT i.*, o.order_date, p.category, sum(i.quantity * i.unit_price) OVER (PARTITION BY i.order_id) AS total
    FROM order_items i LEFT JOIN shop_orders o USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id),
uses AS (
    SELECT promo_id AS used_id, promo_id_2 IS NOT NULL AS stacked, * FROM lines WHERE promo_id IS NOT NULL
    UNION ALL SELECT promo_id_2, promo_id IS NOT NULL, * FROM lines WHERE promo_id_2 IS NOT NULL),
judged AS (
    SELECT coalesce(t.promo_id, used_id) AS promo_id, t.promo_id IS NOT NULL AS declared, used_id IS NOT NULL AS used,
           coalesce(order_date < start_date OR order_date > end_date, false) AS b1,
           used_id IS NOT NULL AND applicable_category IS NOT NULL AND applicable_category IS DISTINCT FROM category AS b2,
           coalesce(stacked AND stackable_flag = 0, false) AS b3,
           coalesce(round(total * 100) < round(min_order_value * 100), false) AS b4, coalesce(discount_amount, 0) AS discount
    FROM uses FULL JOIN promotions t ON t.promo_id = used_id)
SELECT promo_id, declared, count_if(used) AS uses, count_if(b1) AS outside_period, count_if(b2) AS wrong_category,
       count_if(b3) AS not_stackable, count_if(b4) AS below_minimum,
       count_if(used AND (NOT declared OR b1 OR b2 OR b3 OR b4)) AS breached_uses,
       coalesce(sum(discount) FILTER (used AND (NOT declared OR b1 OR b2 OR b3 OR b4)), 0) AS breached_discount
FROM judged GROUP BY 1, 2
"""
