"""Short questions a merchandiser asks of the raw tables, each answered as a small table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import line_revenue, norm_text, safe_div
from bazaar.functions.ranking import ranked
from bazaar.functions.stats import global_rank


def inter_order_gap(orders: DataFrame) -> DataFrame:
    """Median days between consecutive orders of the same customer, pooled over customers.

    A customer may hold a large share of all orders, so consecutive orders are
    found with a distributed global sort by (customer, date, order) and a join
    of each row to the next rank, not with a window per customer. Gaps are whole
    days bounded by the order history, so their exact median is cheap.
    """
    o = orders.select("customer_id", "order_date", "order_id").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    r = global_rank(o, ["customer_id", "order_date", "order_id"], rank_col="_r").checkpoint()
    nxt = r.select(F.col("customer_id").alias("_c"), F.col("order_date").alias("_d"),
                   (F.col("_r") - 1).alias("_r"))
    gaps = r.join(nxt, "_r").where(F.col("customer_id") == F.col("_c")) \
        .select(F.datediff("_d", "order_date").alias("gap"))
    return gaps.agg(F.count(F.lit(1)).alias("gaps"),
                    F.percentile("gap", 0.5).alias("median_gap_days"))


def margin_by_segment(products: DataFrame) -> DataFrame:
    """Mean unit margin rate per segment, ranked from highest."""
    p = products.where(F.col("cogs").isNotNull() & (F.col("price") != 0))
    g = p.groupBy("segment").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg((F.col("price") - F.col("cogs")) / F.col("price")).alias("avg_margin_rate"))
    return ranked(g, [F.desc("avg_margin_rate"), F.asc("segment")])


def top_return_reason(returns: DataFrame, products: DataFrame, category: str = "Streetwear") -> DataFrame:
    """Return records per normalised reason within one category, ranked."""
    in_cat = products.where(F.col("category") == category).select("product_id")
    r = returns.join(in_cat, "product_id", "left_semi")
    g = r.groupBy(norm_text("return_reason").alias("return_reason")).agg(
        F.count(F.lit(1)).alias("returns"))
    return ranked(g, [F.desc("returns"), F.asc("return_reason")])


def promo_line_share(items: DataFrame) -> DataFrame:
    """Lines, promoted lines and the promoted share in percent."""
    return items.agg(F.count(F.lit(1)).alias("lines"), F.count("promo_id").alias("promo_lines")) \
        .withColumn("promo_share_pct", safe_div(F.col("promo_lines") * 100.0, F.col("lines")))


def orders_per_age_group(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per customer per age group, customers without orders included."""
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    c = customers.where(F.col("age_group").isNotNull()).select("customer_id", "age_group") \
        .join(per, "customer_id", "left")
    g = c.groupBy("age_group").agg(F.count(F.lit(1)).alias("customers"),
                                   F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orders"))
    return g.withColumn("orders_per_customer", F.col("orders") / F.col("customers"))


def revenue_by_region(items: DataFrame, orders: DataFrame, zips: DataFrame) -> DataFrame:
    """Line revenue of non-cancelled orders per delivery region, ranked."""
    o = orders.where(norm_text("order_status") != "cancelled").select("order_id", "zip") \
        .join(F.broadcast(zips.select("zip", "region")), "zip")
    g = items.join(o, "order_id").groupBy("region").agg(F.sum(line_revenue()).alias("revenue"))
    return ranked(g, [F.desc("revenue"), F.asc("region")])


def cancelled_payment_methods(orders: DataFrame) -> DataFrame:
    """Payment methods of cancelled orders ranked by orders."""
    g = orders.where(norm_text("order_status") == "cancelled").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"))
    return ranked(g, [F.desc("orders"), F.asc("payment_method")])


def return_rate_by_size(returns: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return records per order line for each product size."""
    sizes = products.where(F.col("size").isNotNull()).select("product_id", "size")
    r = returns.select("product_id").join(sizes, "product_id").groupBy("size").agg(
        F.count(F.lit(1)).alias("returns"))
    ln = items.select("product_id").join(sizes, "product_id").groupBy("size").agg(
        F.count(F.lit(1)).alias("lines"))
    j = r.join(ln, "size", "full")
    return j.select("size", F.coalesce("returns", F.lit(0)).alias("returns"),
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    safe_div(F.coalesce("returns", F.lit(0)).cast("double"), F.col("lines")).alias("return_rate"))


def payment_by_installments(payments: DataFrame) -> DataFrame:
    """Mean payment per instalment plan, ranked from highest (repeated payment rows once)."""
    p = payments.dropDuplicates(["order_id"])
    g = p.groupBy("installments").agg(F.count(F.lit(1)).alias("payments"),
                                      F.avg("payment_value").alias("avg_payment"))
    return ranked(g, [F.desc("avg_payment"), F.asc("installments")])


INTER_ORDER_GAP_SQL = """
SELECT count(gap) AS gaps, median(gap)::DOUBLE AS median_gap_days FROM (
  SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
WHERE gap IS NOT NULL"""

MARGIN_BY_SEGMENT_SQL = """
SELECT segment, count(*) AS products, avg((price - cogs) / price) AS avg_margin_rate,
       CAST(row_number() OVER (ORDER BY avg((price - cogs) / price) DESC, segment) AS INTEGER) AS rank
FROM products WHERE cogs IS NOT NULL AND price <> 0 GROUP BY segment"""

TOP_RETURN_REASON_SQL = """
SELECT lower(trim(return_reason)) AS return_reason, count(*) AS returns,
       CAST(row_number() OVER (ORDER BY count(*) DESC, lower(trim(return_reason))) AS INTEGER) AS rank
FROM product_returns
WHERE product_id IN (SELECT product_id FROM products WHERE category = 'Streetwear')
GROUP BY 1"""

PROMO_LINE_SHARE_SQL = """
SELECT count(*) AS lines, count(promo_id) AS promo_lines, count(promo_id) * 100.0 / nullif(count(*), 0) AS promo_share_pct
FROM order_items"""

ORDERS_PER_AGE_GROUP_SQL = """
SELECT c.age_group, count(*) AS customers, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders,
       coalesce(sum(o.n), 0) / count(*) AS orders_per_customer
FROM customers c LEFT JOIN (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY 1) o
  ON c.customer_id = o.customer_id
WHERE c.age_group IS NOT NULL GROUP BY c.age_group"""

REVENUE_BY_REGION_SQL = """
SELECT z.region, sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0)) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0)) DESC, z.region) AS INTEGER) AS rank
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN zip_areas z ON o.zip = z.zip
WHERE lower(trim(o.order_status)) <> 'cancelled' GROUP BY z.region"""

CANCELLED_PAYMENT_METHODS_SQL = """
SELECT payment_method, count(*) AS orders,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_method) AS INTEGER) AS rank
FROM shop_orders WHERE lower(trim(order_status)) = 'cancelled' GROUP BY payment_method"""

RETURN_RATE_BY_SIZE_SQL = """
WITH r AS (SELECT p.size, count(*) AS returns FROM product_returns x JOIN products p ON x.product_id = p.product_id
           WHERE p.size IS NOT NULL GROUP BY 1),
l AS (SELECT p.size, count(*) AS lines FROM order_items x JOIN products p ON x.product_id = p.product_id
      WHERE p.size IS NOT NULL GROUP BY 1)
SELECT coalesce(r.size, l.size) AS size, coalesce(r.returns, 0) AS returns, coalesce(l.lines, 0) AS lines,
       coalesce(r.returns, 0) / nullif(l.lines, 0) AS return_rate
FROM r FULL JOIN l ON r.size = l.size"""

PAYMENT_BY_INSTALLMENTS_SQL = """
SELECT installments, count(*) AS payments, avg(payment_value) AS avg_payment,
       CAST(row_number() OVER (ORDER BY avg(payment_value) DESC, installments) AS INTEGER) AS rank
FROM (SELECT DISTINCT ON (order_id) * FROM payments) GROUP BY installments"""
