"""Column-level cleaning of the raw tables: types, orders of categories, defaults and derived flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.columns import line_revenue

# Declared orders of the shop's ordered categories, lowest first.
SIZES = ("S", "M", "L", "XL")
AGE_GROUPS = ("18-24", "25-34", "35-44", "45-54", "55+")
ORDER_STATUSES = ("created", "paid", "shipped", "delivered", "returned", "cancelled")

# Alternative names the daily sales exports use for the date and revenue columns.
COLUMN_ALIASES = {"date": "Date", "order_date": "Date", "revenue": "Revenue", "daily_revenue": "Revenue",
                  "net_revenue": "Revenue", "cogs": "COGS"}


def normalize_columns(df: DataFrame, aliases: Mapping[str, str] = COLUMN_ALIASES,
                      date_words: Sequence[str] = ("date", "time", "day")) -> DataFrame:
    """Parse text columns whose name holds a date word to dates (unparsable text becomes null,
    time of day dropped) and rename known aliases."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and any(w in f.name.lower() for w in date_words):
            out = out.withColumn(f.name, F.to_date(F.try_to_timestamp(F.col(f.name))))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            out = out.withColumn(f.name, F.to_date(F.col(f.name)))
    renames = {c: aliases[c.lower()] for c in out.columns
               if c.lower() in aliases and aliases[c.lower()] not in out.columns}
    return out.withColumnsRenamed(renames)


def daily_export(df: DataFrame) -> DataFrame:
    """A daily sales export in the standard form: Date, Revenue, and the year and month of the date."""
    return normalize_columns(df).select("Date", "Revenue", F.year("Date").alias("year"), F.month("Date").alias("month"))


def ordered_category(df: DataFrame, col: str, levels: Sequence[str], rank_col: str | None = None) -> DataFrame:
    """1-based rank of ``col`` in ``levels``; values outside the levels become null in both columns."""
    rank = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)).cast("int")
    rank = F.nullif(rank, F.lit(0))
    return df.withColumns({rank_col or f"{col}_rank": rank,
                           col: F.when(rank.isNotNull(), F.col(col))})


def level_counts(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Rows at each declared level of ``col``, levels without rows too; '(none)' counts all other values."""
    counts = ordered_category(df.select(col), col, levels, "_rank").groupBy(
        F.coalesce(F.col(col), F.lit("(none)")).alias("level")).agg(F.count(F.lit(1)).alias("_n"))
    declared = df.sparkSession.createDataFrame(
        [*((v, i) for i, v in enumerate(levels, 1)), ("(none)", None)], "level string, level_rank int")
    return declared.join(counts, "level", "left").select(
        F.lit(col).alias("column_name"), "level", "level_rank", F.coalesce("_n", F.lit(0)).alias("row_count"))


def derive_line_items(items: DataFrame) -> DataFrame:
    """Line revenue and promotion flags of every order line."""
    p1 = F.col("promo_id").isNotNull().cast("int")
    p2 = F.col("promo_id_2").isNotNull().cast("int")
    return items.withColumns({"line_revenue": line_revenue(), "has_promo": p1, "has_promo_2": p2,
                              "promo_stack_count": p1 + p2})


def clean_shipments(shipments: DataFrame) -> DataFrame:
    """Delivery days (delivery minus ship date) and missing shipping fees as 0."""
    return shipments.withColumns({
        "days_to_deliver": F.datediff("delivery_date", "ship_date"),
        "shipping_fee": F.coalesce(F.col("shipping_fee"), F.lit(0.0))})


def clean_promotions(promotions: DataFrame) -> DataFrame:
    """Duration in days, missing category as 'All', missing minimum order value as 0."""
    return promotions.withColumns({
        "duration_days": F.datediff("end_date", "start_date"),
        "applicable_category": F.coalesce(F.col("applicable_category"), F.lit("All")),
        "min_order_value": F.coalesce(F.col("min_order_value"), F.lit(0.0))})


def inventory_rollup(inv: DataFrame) -> DataFrame:
    """Per product: mean stock, fill rate, stockout days and sell-through; stockout and overstock months."""
    return inv.dropDuplicates(["product_id", "snapshot_date"]).groupBy("product_id").agg(
        F.avg("stock_on_hand").alias("avg_stock"), F.avg("fill_rate").alias("avg_fill_rate"),
        F.avg("stockout_days").alias("avg_stockout_days"), F.avg("sell_through_rate").alias("avg_sell_through"),
        F.sum("stockout_flag").cast("bigint").alias("stockout_months"),
        F.sum("overstock_flag").cast("bigint").alias("overstock_months"))


# What the shop shows where a line has no such promotion, delivery, place or customer detail.
# Dates stay null.
PROMOTION_DEFAULTS = {
    "promo_name": "None", "promo_type": "None", "discount_value": 0.0, "applicable_category": "All",
    "promo_channel": "None", "stackable_flag": 0, "min_order_value": 0.0, "duration_days": 0,
}
MASTER_DEFAULTS = {
    "promo_id": "No Promo", **{f"{c}_p1": v for c, v in PROMOTION_DEFAULTS.items()},
    "promo_id_2": "No Promo", **{f"{c}_p2": v for c, v in PROMOTION_DEFAULTS.items()},
    "zip": "Unknown", "geo_city": "Unknown", "region": "Unknown", "district": "Unknown", "gender": "Unknown",
    "age_group": "Unknown", "acquisition_channel": "Unknown", "days_to_deliver": 0, "shipping_fee": 0.0,
}
MASTER_FACTS = ("order_id", "product_id", "quantity", "unit_price", "order_date", "customer_id", "status", "category",
                "segment", "size", "returned_units", "list_revenue", "discount", "revenue", "cogs_line", "gross_profit",
                "refund", "net_revenue", "net_profit", "is_returned")


def impute_master_defaults(master: DataFrame, promotions: DataFrame) -> DataFrame:
    """The master table with the terms of both promotions of each line and no gaps but dates.

    ``master`` is the full master table with its extra columns. Facts of the line stay as they
    are; a promotion id that ``promotions`` lacks stays too, with default terms.
    """
    terms = promotions.withColumn("duration_days", F.datediff("end_date", "start_date"))
    out = master.withColumn("zip", F.col("zip").cast("string")).withColumnRenamed("city", "geo_city").drop("promo_type")
    for i, promo in ((1, "promo_id"), (2, "promo_id_2")):
        # A fixed, small table.
        out = out.join(F.broadcast(terms.select(F.col("promo_id").alias(promo),
                                                *[F.col(c).alias(f"{c}_p{i}") for c in PROMOTION_DEFAULTS])), promo, "left")
    filled = [c for c in MASTER_DEFAULTS if c not in ("days_to_deliver", "shipping_fee")]
    return out.fillna(MASTER_DEFAULTS).select(
        *MASTER_FACTS, *filled, "ship_date", "delivery_date", "days_to_deliver", "shipping_fee")


def interaction_features(df: DataFrame, date: str = "order_date") -> DataFrame:
    """Weekday x mega-sale flag and month x weekend flag (needs ``is_mega_sale``)."""
    wd = F.weekday(date)
    return df.withColumns({"weekday_x_mega_sale": wd * F.col("is_mega_sale"),
                           "month_x_weekend": F.month(date) * (wd >= 5).cast("int")})


def override_with_truth(series: DataFrame, truth: DataFrame, value: str = "revenue",
                        date: str = "order_date") -> DataFrame:
    """Take the trusted value where the trusted table has the day; ``source`` says which was used."""
    t = truth.select(date, F.col(value).alias("_truth"))
    j = series.join(t, date, "left")
    return j.withColumns({value: F.coalesce("_truth", value),
                          "source": F.when(F.col("_truth").isNotNull(), "GT").otherwise("internal")}).drop("_truth")


def reconcile_summary(reconciled: DataFrame, worst: int = 10) -> DataFrame:
    """Overlap days, total absolute delta, days over tolerance and the ``worst`` days by delta."""
    s = reconciled.agg(F.count(F.lit(1)).alias("overlap_days"), F.sum("abs_delta").alias("total_abs_delta"),
                       F.count_if("over_tolerance").alias("days_over_tolerance"))
    top = reconciled.orderBy(F.desc("abs_delta"), "order_date").limit(worst) \
        .agg(F.collect_list(F.struct("order_date", "abs_delta")).alias("worst_days"))
    return s.crossJoin(top)


DERIVE_LINE_ITEMS_SQL = """
SELECT *, quantity * unit_price - coalesce(discount_amount, 0) AS line_revenue,
       (promo_id IS NOT NULL)::int AS has_promo, (promo_id_2 IS NOT NULL)::int AS has_promo_2,
       (promo_id IS NOT NULL)::int + (promo_id_2 IS NOT NULL)::int AS promo_stack_count
FROM order_items
"""

INTERACTION_FEATURES_SQL = """
SELECT DISTINCT order_date,
       CASE WHEN (month(order_date), day(order_date)) IN ((11, 11), (12, 12))
              OR (month(order_date) = 11 AND day(order_date) BETWEEN 22 AND 28 AND isodow(order_date) = 5)
            THEN isodow(order_date) - 1 ELSE 0 END::int AS weekday_x_mega_sale,
       CASE WHEN isodow(order_date) > 5 THEN month(order_date) ELSE 0 END::int AS month_x_weekend
FROM shop_orders WHERE order_date IS NOT NULL
"""

ORDERED_CATEGORIES_SQL = """
WITH declared AS (
    SELECT 'size' AS column_name, ['S', 'M', 'L', 'XL'] AS levels
    UNION ALL SELECT 'age_group', ['18-24', '25-34', '35-44', '45-54', '55+']
    UNION ALL SELECT 'order_status', ['created', 'paid', 'shipped', 'delivered', 'returned', 'cancelled']),
found AS (
    SELECT 'size' AS column_name, size AS v FROM products
    UNION ALL SELECT 'age_group', age_group FROM customers
    UNION ALL SELECT 'order_status', lower(trim(order_status)) FROM shop_orders),
ranked AS (
    SELECT column_name, nullif(coalesce(list_position(levels, v), 0), 0) AS level_rank
    FROM found JOIN declared USING (column_name)),
places AS (
    SELECT column_name, levels, unnest(range(1, len(levels) + 1)) AS level_rank FROM declared
    UNION ALL SELECT column_name, levels, NULL FROM declared)
SELECT p.column_name, coalesce(p.levels[p.level_rank], '(none)') AS level, p.level_rank::int AS level_rank,
       (SELECT count(*) FROM ranked r WHERE r.column_name = p.column_name
        AND r.level_rank IS NOT DISTINCT FROM p.level_rank) AS row_count
FROM places p
"""

IMPUTE_MASTER_DEFAULTS_SQL = """
WITH terms AS (SELECT *, end_date - start_date AS duration_days FROM promotions),
returned AS (SELECT order_id, product_id, sum(refund_amount) AS refund, sum(return_quantity)::bigint AS units
             FROM product_returns GROUP BY 1, 2)
SELECT i.order_id, i.product_id, quantity, unit_price, order_date, o.customer_id, lower(trim(order_status)) AS status,
       p.category, segment, size, coalesce(r.units, 0) AS returned_units, quantity * unit_price AS list_revenue,
       coalesce(discount_amount, 0) AS discount, list_revenue - discount AS revenue, quantity * cogs AS cogs_line,
       list_revenue - discount - quantity * cogs AS gross_profit, coalesce(r.refund, 0) AS refund,
       CASE WHEN list_revenue - discount - coalesce(r.refund, 0) < 0 THEN 0
            ELSE list_revenue - discount - coalesce(r.refund, 0) END AS net_revenue,
       list_revenue - discount - quantity * cogs - coalesce(r.refund, 0) AS net_profit,
       coalesce(r.refund, 0) > 0 AS is_returned,
       coalesce(i.promo_id, 'No Promo') AS promo_id,
       coalesce(a.promo_name, 'None') AS promo_name_p1, coalesce(a.promo_type, 'None') AS promo_type_p1,
       coalesce(a.discount_value, 0) AS discount_value_p1, coalesce(a.applicable_category, 'All') AS applicable_category_p1,
       coalesce(a.promo_channel, 'None') AS promo_channel_p1, coalesce(a.stackable_flag, 0) AS stackable_flag_p1,
       coalesce(a.min_order_value, 0) AS min_order_value_p1, coalesce(a.duration_days, 0)::int AS duration_days_p1,
       coalesce(i.promo_id_2, 'No Promo') AS promo_id_2,
       coalesce(b.promo_name, 'None') AS promo_name_p2, coalesce(b.promo_type, 'None') AS promo_type_p2,
       coalesce(b.discount_value, 0) AS discount_value_p2, coalesce(b.applicable_category, 'All') AS applicable_category_p2,
       coalesce(b.promo_channel, 'None') AS promo_channel_p2, coalesce(b.stackable_flag, 0) AS stackable_flag_p2,
       coalesce(b.min_order_value, 0) AS min_order_value_p2, coalesce(b.duration_days, 0)::int AS duration_days_p2,
       coalesce(o.zip::varchar, 'Unknown') AS zip, coalesce(z.city, 'Unknown') AS geo_city,
       coalesce(region, 'Unknown') AS region, coalesce(district, 'Unknown') AS district, coalesce(gender, 'Unknown') AS gender,
       coalesce(age_group, 'Unknown') AS age_group, coalesce(acquisition_channel, 'Unknown') AS acquisition_channel,
       ship_date, delivery_date, coalesce(delivery_date - ship_date, 0)::int AS days_to_deliver,
       coalesce(shipping_fee, 0) AS shipping_fee
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id LEFT JOIN products p ON p.product_id = i.product_id
     LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN zip_areas z ON z.zip = o.zip
     LEFT JOIN shipments s ON s.order_id = i.order_id LEFT JOIN terms a ON a.promo_id = i.promo_id
     LEFT JOIN terms b ON b.promo_id = i.promo_id_2
     LEFT JOIN returned r ON r.order_id = i.order_id AND r.product_id = i.product_id
"""
