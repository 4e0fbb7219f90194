"""Customer and product feature tables, labels, encodings, splits and folds for the classifiers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import line_revenue, round_half_even, safe_div
from bazaar.functions.parts import dealer
from bazaar.functions.stats import global_rank, quantile_row
from bazaar.operators.business import gmroi_expr, inventory_per_product, margin_rate

SNAPSHOT = "2021-12-31"


def customer_snapshot(items: DataFrame, orders: DataFrame, snapshot: str = SNAPSHOT) -> DataFrame:
    """RFM-style features up to ``snapshot`` and whether the customer orders again after it.

    Lines are first summed per order, so the per-customer aggregate reads one row
    per order; orders without lines still count in frequency, recency and label.
    """
    deal = dealer(items, "order_id")
    per_order = deal(items).groupBy("order_id").agg(
        F.sum(line_revenue()).alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    o = deal(orders.select("order_id", "customer_id", "order_date")).join(per_order, "order_id", "left")
    snap = F.lit(snapshot).cast("date")
    before = F.col("order_date") <= snap
    after = F.col("order_date") > snap
    g = o.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.when(before, F.col("order_date"))).alias("_last"),
        F.count_distinct(F.when(before, F.col("order_id"))).alias("frequency"),
        F.coalesce(F.sum(F.when(before, F.col("_rev"))), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.sum(F.when(before, F.col("_lines"))), F.lit(0)).alias("_n_lines"),
        F.max(after.cast("int")).alias("label"),
        F.coalesce(F.sum(F.when(after, F.col("_rev"))), F.lit(0.0)).alias("future_spend"))
    return g.where(F.col("_last").isNotNull()).select(
        "customer_id", F.datediff(snap, F.col("_last")).alias("recency_days"), "frequency", "monetary",
        safe_div(F.col("monetary"), F.col("_n_lines")).alias("avg_line_value"),
        safe_div(F.col("monetary"), F.col("frequency")).alias("avg_order_value"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"), "future_spend")


def check_recency(snapshot_table: DataFrame) -> None:
    """Raise when any recency is negative (an order after the snapshot leaked in)."""
    bad = snapshot_table.where(F.col("recency_days") < 0).limit(1).count()
    if bad:
        raise ValueError("negative recency in the customer snapshot")


def customer_experience(snap: DataFrame, orders: DataFrame, reviews: DataFrame, returns: DataFrame,
                        customers: DataFrame, zips: DataFrame, snapshot: str = SNAPSHOT) -> DataFrame:
    """Ratings, returns and profile of each snapshot customer, cut by order date.

    Customers without a rating get the exact median of the others, computed with
    a distributed sort since the number of customers grows with the shop.
    """
    o = orders.where(F.col("order_date") <= F.lit(snapshot).cast("date")).select("order_id", "customer_id")
    ratings = reviews.select("order_id", "rating").join(o, "order_id").groupBy("customer_id").agg(
        F.avg("rating").alias("_rating"))
    returned = returns.select("order_id").distinct().join(o, "order_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("returned_orders"))
    prof = customers.select("customer_id", "gender", "age_group", "acquisition_channel", "zip") \
        .join(F.broadcast(zips.select("zip", "region")), "zip", "left").drop("zip")
    j = snap.select("customer_id", "frequency").join(ratings, "customer_id", "left") \
        .join(returned, "customer_id", "left").join(prof, "customer_id", "left")
    j = j.checkpoint()
    med = quantile_row(j, "_rating", {"_med": 0.5})
    ret = F.coalesce("returned_orders", F.lit(0)).cast("bigint")
    return j.crossJoin(F.broadcast(med)).select(
        "customer_id", F.coalesce("_rating", "_med").alias("avg_rating"), ret.alias("returned_orders"),
        (ret / F.greatest(F.col("frequency"), F.lit(1))).alias("return_rate"),
        "gender", "age_group", "acquisition_channel", "region")


def target_mean_encoding(df: DataFrame, cols: Sequence[str] = ("region", "acquisition_channel"),
                         value: str = "monetary", fit_on: DataFrame | None = None,
                         names: Sequence[str] = ("region_enc", "channel_enc")) -> DataFrame:
    """Replace each category by the mean ``value`` of its rows in ``fit_on`` (all rows by default).

    The per-value means have one row per category value; adaptive execution
    broadcasts them when they are small.
    """
    fit = fit_on if fit_on is not None else df
    out = df
    for c, name in zip(cols, names):
        means = fit.where(F.col(c).isNotNull()).groupBy(c).agg(F.avg(value).alias(name))
        out = out.join(means, c, "left")
    return out.select("customer_id", *names)


def _level_name(prefix: str, value: str) -> str:
    v = value.lower().replace("+", "_plus")
    return prefix + re.sub(r"[^0-9a-z_]+", "_", v).strip("_")


def one_hot(df: DataFrame, cols: dict[str, str], key: str = "customer_id") -> DataFrame:
    """0/1 column per sorted non-null level, first level dropped; null gives all zeros.

    The level sets are distinct values of low-cardinality columns and are read
    on the driver to name the output columns.
    """
    out_cols = []
    for c, prefix in cols.items():
        levels = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect())
        for lv in levels[1:]:
            out_cols.append(F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0))
                            .alias(_level_name(prefix, lv)))
    return df.select(key, *out_cols)


def customer_split(snap: DataFrame, by: str = "recency", days: int = 365) -> DataFrame:
    """'train' when the last purchase is more than ``days`` ago, else 'test' (or split by label)."""
    cond = F.col("recency_days") > days if by == "recency" else F.col("label") == 0
    return snap.select("customer_id", "recency_days", "label",
                       F.when(cond, "train").otherwise("test").alias("split"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "label", key: str = "customer_id",
                     seed: int = 42) -> DataFrame:
    """Shuffled, repeatable folds whose sizes differ by at most one within each label.

    Rows are ranked by (label, hash(seed, key)) with a distributed sort; the
    rank within a label is the global rank minus the broadcast count of rows
    with a smaller label, and the fold is that rank modulo ``k``.
    """
    d = df.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    r = global_rank(d, [label, "_h", key], rank_col="_r")
    counts = d.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    from pyspark.sql import Window
    offsets = counts.select(label, F.coalesce(F.sum("_c").over(
        Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    j = r.join(F.broadcast(offsets), label)
    return j.select(key, label, ((F.col("_r") - F.col("_off") - 1) % k).cast("int").alias("fold"))


def product_stockout_features(inv: DataFrame, products: DataFrame, cover_days: float = 30.0) -> DataFrame:
    """Inventory means, latest stock, margin, velocity, GMROI, days of cover and the stockout label."""
    p = inventory_per_product(inv, products)
    velocity = F.col("avg_units") / 30.0
    cover = F.when(velocity == 0, F.lit(999.0)).otherwise(F.col("latest_stock") / velocity)
    return p.select(
        "product_id", "avg_units", "avg_stock", "avg_fill_rate", "avg_sell_through", "avg_stockout_days",
        "months", "latest_stock", round_half_even(margin_rate(), 4).alias("margin_rate"),
        velocity.alias("velocity"), gmroi_expr().alias("gmroi"), cover.alias("days_of_cover"),
        (cover <= cover_days).cast("int").alias("label"))


def class_balance(labelled: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Positives, negatives, positive rate and the positive-class weight per dataset."""
    frames = []
    for name, df in labelled.items():
        frames.append(df.agg(F.count_if(F.col(label) == 1).alias("positives"),
                             F.count_if(F.col(label) == 0).alias("negatives"))
                      .select(F.lit(name).alias("dataset"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    weight = F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))
    return out.select("dataset", "positives", "negatives",
                      safe_div(F.col("positives"), F.col("positives") + F.col("negatives")).alias("positive_rate"),
                      weight.cast("double").alias("weight"), (weight > 3).alias("imbalanced"))


def sample_rows(df: DataFrame, n: int = 800, key: str = "product_id", seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) distinct rows, without replacement.

    Ordering by a seeded hash of the key is a uniform random permutation, and the
    top ``n`` is a distributed take-ordered, so no full sort reaches one task.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


CUSTOMER_SNAPSHOT_CTE = """
po AS (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0.0)) AS rev, count(*) AS lines
       FROM order_items GROUP BY order_id),
o AS (SELECT s.order_id, s.customer_id, s.order_date, po.rev, po.lines FROM shop_orders s
      LEFT JOIN po ON s.order_id = po.order_id WHERE s.customer_id IS NOT NULL),
cs AS (
  SELECT customer_id, CAST(DATE '2021-12-31' - max(order_date) FILTER (WHERE order_date <= DATE '2021-12-31') AS INTEGER) AS recency_days,
         count(DISTINCT order_id) FILTER (WHERE order_date <= DATE '2021-12-31') AS frequency,
         coalesce(sum(rev) FILTER (WHERE order_date <= DATE '2021-12-31'), 0.0) AS monetary,
         coalesce(sum(rev) FILTER (WHERE order_date <= DATE '2021-12-31'), 0.0)
           / nullif(coalesce(sum(lines) FILTER (WHERE order_date <= DATE '2021-12-31'), 0), 0) AS avg_line_value,
         coalesce(sum(rev) FILTER (WHERE order_date <= DATE '2021-12-31'), 0.0)
           / nullif(count(DISTINCT order_id) FILTER (WHERE order_date <= DATE '2021-12-31'), 0) AS avg_order_value,
         CAST(coalesce(max((order_date > DATE '2021-12-31')::INT), 0) AS INTEGER) AS label,
         coalesce(sum(rev) FILTER (WHERE order_date > DATE '2021-12-31'), 0.0) AS future_spend
  FROM o GROUP BY customer_id
  HAVING max(order_date) FILTER (WHERE order_date <= DATE '2021-12-31') IS NOT NULL)"""

CUSTOMER_SNAPSHOT_SQL = "WITH " + CUSTOMER_SNAPSHOT_CTE + "\nSELECT * FROM cs"

CUSTOMER_EXPERIENCE_CTE = CUSTOMER_SNAPSHOT_CTE + """,
ob AS (SELECT order_id, customer_id FROM shop_orders WHERE order_date <= DATE '2021-12-31'),
rt AS (SELECT ob.customer_id, avg(r.rating) AS rating FROM reviews r JOIN ob ON r.order_id = ob.order_id GROUP BY 1),
rd AS (SELECT ob.customer_id, count(*) AS n FROM (SELECT DISTINCT order_id FROM product_returns) x
       JOIN ob ON x.order_id = ob.order_id GROUP BY 1),
ce0 AS (SELECT cs.customer_id, cs.frequency, rt.rating, rd.n, c.gender, c.age_group, c.acquisition_channel, z.region
        FROM cs LEFT JOIN rt ON cs.customer_id = rt.customer_id LEFT JOIN rd ON cs.customer_id = rd.customer_id
        LEFT JOIN customers c ON cs.customer_id = c.customer_id LEFT JOIN zip_areas z ON c.zip = z.zip),
ce AS (SELECT customer_id, coalesce(rating, (SELECT median(rating) FROM ce0)) AS avg_rating,
              CAST(coalesce(n, 0) AS BIGINT) AS returned_orders, coalesce(n, 0) / greatest(frequency, 1) AS return_rate,
              gender, age_group, acquisition_channel, region FROM ce0)"""

CUSTOMER_EXPERIENCE_SQL = "WITH " + CUSTOMER_EXPERIENCE_CTE + "\nSELECT * FROM ce"

TARGET_MEAN_ENCODING_SQL = "WITH " + CUSTOMER_EXPERIENCE_CTE + """,
j AS (SELECT cs.customer_id, cs.monetary, ce.region, ce.acquisition_channel FROM cs JOIN ce ON cs.customer_id = ce.customer_id)
SELECT customer_id,
       CASE WHEN region IS NOT NULL THEN avg(monetary) OVER (PARTITION BY region) END AS region_enc,
       CASE WHEN acquisition_channel IS NOT NULL THEN avg(monetary) OVER (PARTITION BY acquisition_channel) END AS channel_enc
FROM j"""

ONE_HOT_DEMOGRAPHICS_SQL = "WITH " + CUSTOMER_EXPERIENCE_CTE + """
SELECT customer_id, coalesce((age_group = '25-34')::INT, 0) AS age_25_34, coalesce((age_group = '35-44')::INT, 0) AS age_35_44,
       coalesce((age_group = '45-54')::INT, 0) AS age_45_54, coalesce((age_group = '55+')::INT, 0) AS age_55_plus,
       coalesce((gender = 'Male')::INT, 0) AS gender_male, coalesce((gender = 'Non-binary')::INT, 0) AS gender_non_binary
FROM ce"""

CUSTOMER_SPLIT_SQL = "WITH " + CUSTOMER_SNAPSHOT_CTE + """
SELECT customer_id, recency_days, label, CASE WHEN recency_days > 365 THEN 'train' ELSE 'test' END AS split FROM cs"""

_PRODUCT_FEATURES_CTE = """
inv AS (SELECT DISTINCT ON (product_id, snapshot_date) * FROM inventory),
ip AS (SELECT i.product_id, avg(units_sold) AS avg_units, avg(stock_on_hand) AS avg_stock,
              avg(fill_rate) AS avg_fill_rate, avg(sell_through_rate) AS avg_sell_through,
              avg(stockout_days) AS avg_stockout_days, count(*) AS months, sum(units_sold) AS units,
              arg_max(stock_on_hand, snapshot_date) AS latest_stock, any_value(p.price) AS price, any_value(p.cogs) AS cogs
       FROM inv i JOIN products p ON i.product_id = p.product_id GROUP BY i.product_id),
pf AS (SELECT product_id, avg_units, avg_stock, avg_fill_rate, avg_sell_through, avg_stockout_days, months, latest_stock,
              round_even((price - cogs) / nullif(price, 0) * 10000, 0) / 10000 AS margin_rate, avg_units / 30 AS velocity,
              CASE WHEN avg_stock * cogs IS NULL OR avg_stock * cogs = 0 THEN 0.0 ELSE (price - cogs) * units / (avg_stock * cogs) END AS gmroi,
              CASE WHEN avg_units / 30 = 0 THEN 999.0 ELSE latest_stock / (avg_units / 30) END AS days_of_cover
       FROM ip)"""

PRODUCT_STOCKOUT_FEATURES_SQL = "WITH " + _PRODUCT_FEATURES_CTE + """
SELECT *, (days_of_cover <= 30)::INT AS label FROM pf"""

CLASS_BALANCE_SQL = "WITH " + CUSTOMER_SNAPSHOT_CTE + "," + _PRODUCT_FEATURES_CTE + """,
l AS (SELECT 'customer' AS dataset, label FROM cs UNION ALL SELECT 'product', (days_of_cover <= 30)::INT FROM pf)
SELECT dataset, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) / nullif(count(*), 0) AS positive_rate,
       count(*) FILTER (WHERE label = 0) / greatest(count(*) FILTER (WHERE label = 1), 1) AS weight,
       count(*) FILTER (WHERE label = 0) / greatest(count(*) FILTER (WHERE label = 1), 1) > 3 AS imbalanced
FROM l GROUP BY dataset"""
