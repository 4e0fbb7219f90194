"""The line-level master table: each order line with every dimension attached.

Join layout, chosen for very large fact tables:

* order-grain attributes (customer profile, delivery area) are attached to
  ``shop_orders`` first; shipments and returns are keyed by ``order_id`` too,
  so the wide line table is shuffled once, by ``order_id``, and meets all of
  them co-partitioned;
* returns are summed per (order, product) and folded into one small map per
  order, so the line table needs no second shuffle on (order, product);
* ``zip_areas`` and ``promotions`` are fixed-size lookups and are broadcast;
  ``products`` and ``customers`` grow with the shop and are left to AQE, which
  broadcasts them only when their measured size is below the threshold and
  otherwise splits skewed keys (a best-selling product) in a sort-merge join.

``parts`` selects which dimensions to attach, so a query that needs only the
order date and net revenue does not pay for the customer and shipment joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import floor_at, norm_text, round_half_even, safe_div
from bazaar.functions.parts import dealer

ALL_PARTS = ("product", "promo", "customer", "geo", "shipment", "returns")

MASTER_COLUMNS = (
    "order_id", "product_id", "quantity", "unit_price", "order_date", "customer_id", "status",
    "category", "segment", "size", "promo_id", "promo_type", "region", "district", "age_group",
    "gender", "acquisition_channel", "days_to_deliver", "returned_units", "list_revenue",
    "discount", "revenue", "cogs_line", "gross_profit", "refund", "net_revenue", "net_profit",
    "is_returned",
)


def returns_per_line_key(returns: DataFrame) -> DataFrame:
    """Refund and returned units summed per (order_id, product_id)."""
    return returns.groupBy("order_id", "product_id").agg(
        F.sum("refund_amount").alias("refund"), F.sum("return_quantity").alias("returned_units"))


def order_dimension(t: Mapping[str, DataFrame], parts: Iterable[str] = ALL_PARTS) -> DataFrame:
    """One row per order with its customer profile and delivery area (per ``parts``)."""
    parts = set(parts)
    o = t["shop_orders"].select(
        "order_id", "order_date", "customer_id", "zip", norm_text("order_status").alias("status"),
        "payment_method")
    if "customer" in parts:
        c = t["customers"].select("customer_id", "age_group", "gender", "acquisition_channel")
        o = o.join(c, "customer_id", "left")
    if "geo" in parts:
        z = t["zip_areas"].select("zip", F.col("city").alias("city"), "region", "district")
        o = o.join(F.broadcast(z), "zip", "left")
    return o


def order_keyed_lookups(t: Mapping[str, DataFrame], parts: Iterable[str],
                        deal: Callable[[DataFrame], DataFrame] = lambda table: table) -> list[DataFrame]:
    """Shipment and returns keyed by ``order_id``, joined on the line's own order id.

    They attach even to lines whose order is missing, and share the line table's
    ``order_id`` partitioning with the order dimension (given by ``deal``), so they
    cost no extra shuffle of the lines.
    """
    parts = set(parts)
    out = []
    if "shipment" in parts:
        out.append(deal(t["shipments"]).select(
            "order_id", "ship_date", "delivery_date", "shipping_fee",
            F.datediff("delivery_date", "ship_date").alias("days_to_deliver")))
    if "returns" in parts:
        out.append(returns_per_line_key(deal(t["product_returns"]))
                   .groupBy("order_id")
                   .agg(F.map_from_entries(F.collect_list(F.struct(
                       "product_id", F.struct("refund", "returned_units")))).alias("_returns")))
    return out


def line_financials(lines: DataFrame) -> DataFrame:
    """List, discounted and net revenue, cost and profit of each line.

    ``net_revenue`` is floored at 0 but stays null when revenue is null; refunds
    of an (order, product) pair repeat on every line of that pair.
    """
    return lines.withColumns({
        "list_revenue": F.col("quantity") * F.col("unit_price"),
        "discount": F.coalesce(F.col("discount_amount"), F.lit(0.0)),
    }).withColumns({
        "revenue": F.col("list_revenue") - F.col("discount"),
        "cogs_line": F.col("quantity") * F.col("cogs"),
    }).withColumns({
        "gross_profit": F.col("revenue") - F.col("cogs_line"),
        "net_revenue": floor_at(F.col("revenue") - F.col("refund"), 0.0),
        "net_profit": F.col("revenue") - F.col("cogs_line") - F.col("refund"),
        "is_returned": F.col("refund") > 0,
    })


def master_table(t: Mapping[str, DataFrame], parts: Iterable[str] = ALL_PARTS,
                 keep_extra: bool = False) -> DataFrame:
    """Build the master table: one row per ``order_items`` row, repeats kept.

    Lines without a matching order or product keep nulls in those columns. With
    all ``parts`` the output has exactly ``MASTER_COLUMNS``; with fewer, the
    columns of omitted parts are absent and ``refund`` is 0 unless ``returns``
    is included. ``keep_extra`` keeps helper columns (zip, city, ship dates,
    cogs, promo_id_2, payment_method) for analyses that need them.
    """
    parts = set(parts)
    items = t["order_items"]
    deal = dealer(items, "order_id")
    lines = deal(items).join(deal(order_dimension(t, parts)), "order_id", "left")
    for lookup in order_keyed_lookups(t, parts, deal):
        lines = lines.join(lookup, "order_id", "left")
    if "product" in parts:
        p = t["products"].select("product_id", "category", "segment", "size", "cogs", "price")
        lines = lines.join(p, "product_id", "left")
    else:
        lines = lines.withColumn("cogs", F.lit(None).cast("double"))
    if "promo" in parts:
        pr = t["promotions"].select("promo_id", "promo_type")
        lines = lines.join(F.broadcast(pr), "promo_id", "left")
    if "returns" in parts:
        hit = F.try_element_at(F.col("_returns"), F.col("product_id"))
        lines = lines.withColumns({
            "refund": F.coalesce(hit.getField("refund"), F.lit(0.0)),
            "returned_units": F.coalesce(hit.getField("returned_units"), F.lit(0).cast("bigint")),
        }).drop("_returns")
    else:
        lines = lines.withColumns({"refund": F.lit(0.0),
                                   "returned_units": F.lit(0).cast("bigint")})
    lines = line_financials(lines)
    wanted = [c for c in MASTER_COLUMNS if c in lines.columns]
    if keep_extra:
        extra = [c for c in ("zip", "city", "ship_date", "delivery_date", "shipping_fee", "cogs", "price",
                             "promo_id_2", "discount_amount", "payment_method")
                 if c in lines.columns]
        wanted += extra
    return lines.select(*wanted)


def product_margin(products: DataFrame) -> DataFrame:
    """Unit margin rate ``(price - cogs) / price`` rounded to 4; null for null cost or zero price."""
    return products.select(
        "product_id", "price", "cogs",
        round_half_even(safe_div(F.col("price") - F.col("cogs"), F.col("price")), 4).alias("margin_rate"))


def review_sentiment(reviews: DataFrame) -> DataFrame:
    """Right-closed rating bins: (0, 2] Negative, (2, 3] Neutral, (3, 5] Positive, else null."""
    r = F.col("rating")
    label = (F.when((r > 0) & (r <= 2), "Negative")
             .when((r > 2) & (r <= 3), "Neutral")
             .when((r > 3) & (r <= 5), "Positive"))
    return reviews.select("order_id", "product_id", "customer_id", "review_date", "rating",
                          label.alias("sentiment"))


# DuckDB form of the full master table, as a WITH-clause body named ``master``.
MASTER_SQL_CTE = """
master AS (
  SELECT i.order_id, i.product_id, i.quantity, i.unit_price, o.order_date, o.customer_id,
         lower(trim(o.order_status)) AS status, p.category, p.segment, p.size, i.promo_id,
         pr.promo_type, z.region, z.district, c.age_group, c.gender, c.acquisition_channel,
         CAST(s.delivery_date - s.ship_date AS INTEGER) AS days_to_deliver,
         CAST(coalesce(r.returned_units, 0) AS BIGINT) AS returned_units,
         i.quantity * i.unit_price AS list_revenue,
         coalesce(i.discount_amount, 0.0) AS discount,
         i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0) AS revenue,
         i.quantity * p.cogs AS cogs_line,
         i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0) - i.quantity * p.cogs AS gross_profit,
         coalesce(r.refund, 0.0) AS refund,
         CASE WHEN i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0) - coalesce(r.refund, 0.0) < 0
              THEN 0.0
              ELSE i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0) - coalesce(r.refund, 0.0)
         END AS net_revenue,
         i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0) - i.quantity * p.cogs
           - coalesce(r.refund, 0.0) AS net_profit,
         coalesce(r.refund, 0.0) > 0 AS is_returned,
         o.zip AS zip, z.city AS city
  FROM order_items i
  LEFT JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN promotions pr ON i.promo_id = pr.promo_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN zip_areas z ON o.zip = z.zip
  LEFT JOIN shipments s ON i.order_id = s.order_id
  LEFT JOIN (SELECT order_id, product_id, sum(refund_amount) AS refund,
                    sum(return_quantity) AS returned_units
             FROM product_returns GROUP BY order_id, product_id) r
    ON i.order_id = r.order_id AND i.product_id = r.product_id
)"""

MASTER_TABLE_SQL = "WITH " + MASTER_SQL_CTE + """
SELECT * EXCLUDE (zip, city) FROM master"""

PRODUCT_MARGIN_SQL = """
SELECT product_id, price, cogs,
       round_even((price - cogs) / nullif(price, 0) * 10000, 0) / 10000 AS margin_rate
FROM products"""

REVIEW_SENTIMENT_SQL = """
SELECT order_id, product_id, customer_id, review_date, rating,
       CASE WHEN rating > 0 AND rating <= 2 THEN 'Negative'
            WHEN rating > 2 AND rating <= 3 THEN 'Neutral'
            WHEN rating > 3 AND rating <= 5 THEN 'Positive' END AS sentiment
FROM reviews"""
