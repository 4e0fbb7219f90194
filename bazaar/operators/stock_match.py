"""Units that the warehouse reports as sold against units on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import norm_text


def reconcile_inventory_with_sales(inventory: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Warehouse and shop units per product and month, on either side, and how they compare.

    Repeated inventory rows count once; order lines count as stored, without those of cancelled
    or unknown orders. Both sides are summed before they meet, so each brings one row per
    product and month.
    """
    warehouse = inventory.dropDuplicates(["product_id", "snapshot_date"]) \
        .groupBy("product_id", F.trunc("snapshot_date", "month").alias("month")).agg(F.sum("units_sold").alias("warehouse_units"))
    kept = orders.where(norm_text("order_status") != "cancelled").select("order_id", F.trunc("order_date", "month").alias("month"))
    shop = items.select("order_id", "product_id", "quantity").join(kept, "order_id") \
        .groupBy("product_id", "month").agg(F.sum("quantity").alias("shop_units"))
    difference = F.coalesce("warehouse_units", F.lit(0)) - F.coalesce("shop_units", F.lit(0))
    status = F.when(F.col("_w").isNull(), "no_inventory").when(F.col("_s").isNull(), "no_sales") \
        .when(difference == 0, "match").otherwise("differs")
    return warehouse.withColumn("_w", F.lit(True)).join(shop.withColumn("_s", F.lit(True)), ["product_id", "month"], "full") \
        .select("product_id", "month", "warehouse_units", "shop_units", difference.alias("difference"), status.alias("status"))


RECONCILE_INVENTORY_WITH_SALES_SQL = """
WITH warehouse AS (
    SELECT product_id, date_trunc('month', snapshot_date)::date AS month, sum(units_sold)::bigint AS warehouse_units
    FROM (SELECT DISTINCT ON (product_id, snapshot_date) * FROM inventory) GROUP BY 1, 2),
shop AS (
    SELECT product_id, date_trunc('month', order_date)::date AS month, sum(quantity)::bigint AS shop_units
    FROM order_items JOIN shop_orders USING (order_id) WHERE lower(trim(order_status)) <> 'cancelled' GROUP BY 1, 2)
SELECT product_id, month, warehouse_units, shop_units,
       coalesce(warehouse_units, 0) - coalesce(shop_units, 0) AS difference,
       CASE WHEN warehouse_units IS NULL THEN 'no_inventory' WHEN shop_units IS NULL THEN 'no_sales'
            WHEN warehouse_units = shop_units THEN 'match' ELSE 'differs' END AS status
FROM warehouse FULL JOIN shop USING (product_id, month)
"""
