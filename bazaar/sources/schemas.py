"""Declared schemas of the twelve raw shop tables.

Every job reads with these schemas instead of inferring types, so a file that
changed type or lost a column fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

L, D, S, I, F = T.LongType(), T.DateType(), T.StringType(), T.IntegerType(), T.DoubleType()


def _struct(*cols):
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(
        ("product_id", L), ("product_name", S), ("category", S), ("segment", S),
        ("size", S), ("color", S), ("price", F), ("cogs", F)),
    "customers": _struct(
        ("customer_id", L), ("zip", L), ("city", S), ("signup_date", D),
        ("gender", S), ("age_group", S), ("acquisition_channel", S)),
    "zip_areas": _struct(("zip", L), ("city", S), ("region", S), ("district", S)),
    "shop_orders": _struct(
        ("order_id", L), ("order_date", D), ("customer_id", L), ("zip", L),
        ("order_status", S), ("payment_method", S), ("device_type", S), ("order_source", S)),
    "order_items": _struct(
        ("order_id", L), ("product_id", L), ("quantity", L), ("unit_price", F),
        ("discount_amount", F), ("promo_id", S), ("promo_id_2", S)),
    "promotions": _struct(
        ("promo_id", S), ("promo_name", S), ("promo_type", S), ("discount_value", F),
        ("start_date", D), ("end_date", D), ("applicable_category", S),
        ("promo_channel", S), ("stackable_flag", I), ("min_order_value", F)),
    "payments": _struct(
        ("order_id", L), ("payment_method", S), ("payment_value", F), ("installments", I)),
    "shipments": _struct(
        ("order_id", L), ("ship_date", D), ("delivery_date", D), ("shipping_fee", F)),
    "product_returns": _struct(
        ("order_id", L), ("product_id", L), ("return_date", D), ("return_reason", S),
        ("return_quantity", L), ("refund_amount", F)),
    "reviews": _struct(
        ("order_id", L), ("product_id", L), ("customer_id", L), ("review_date", D),
        ("rating", I)),
    "inventory": _struct(
        ("product_id", L), ("snapshot_date", D), ("stock_on_hand", L), ("units_sold", L),
        ("stockout_days", I), ("fill_rate", F), ("sell_through_rate", F),
        ("stockout_flag", I), ("overstock_flag", I), ("reorder_flag", I)),
    "web_traffic": _struct(
        ("date", D), ("traffic_source", S), ("sessions", L), ("bounce_rate", F),
        ("avg_session_duration_sec", F)),
}

# The twelve tables a shop export holds, in load order.
SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)
