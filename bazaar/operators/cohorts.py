"""Retention of each month's new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import exact_sum, line_revenue, norm_text


def cohort_retention(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order again, month by month.

    Cancelled orders are left out. Lines are summed per order and orders per customer and month
    before anything else, so that a heavy customer or order is small by the time it is joined.
    """
    per_order = items.groupBy("order_id").agg(exact_sum(line_revenue()).alias("_revenue"))
    kept = orders.where(norm_text("order_status") != "cancelled").select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("_month"))
    active = kept.join(per_order, "order_id", "left").groupBy("customer_id", "_month").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(exact_sum("_revenue"), F.lit(0.0)).alias("revenue"))
    first = kept.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    since = ((F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")).cast("int")
    months = active.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), exact_sum("revenue").alias("revenue"))
    # All customers of a cohort order in its first month; a cohort has one row per month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return months.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "orders", "revenue",
                         (F.col("active_customers") / size * 100).alias("retention_pct"))


COHORT_RETENTION_SQL = """
WITH kept AS (
    SELECT o.order_id, o.customer_id, date_trunc('month', o.order_date)::date AS month,
           coalesce((SELECT sum(quantity * unit_price - coalesce(discount_amount, 0)) FROM order_items i
                     WHERE i.order_id = o.order_id), 0) AS revenue
    FROM shop_orders o WHERE lower(trim(order_status)) <> 'cancelled'),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM kept),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::int AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(revenue) AS revenue,
       count(DISTINCT customer_id) / any_value(cohort_size) * 100 AS retention_pct
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""
