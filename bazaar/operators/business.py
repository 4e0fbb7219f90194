"""Business analyses over the master table and the raw tables.

Group results are bounded by a dimension (categories, regions, segments,
quadrants), so shares and rankings over them use small windows; every pass
over lines or orders is a partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import clip, exact_sum, norm_text, round_half_even, safe_div
from bazaar.functions.ranking import flag_first, ranked
from bazaar.functions.stats import quantile_row
from bazaar.operators.master import MASTER_SQL_CTE
from bazaar.operators.timeseries import DAILY_SALES_CTE

def share(c: str, name: str):
    """``c`` as a percentage of its total, over a small aggregate (one unpartitioned window)."""
    return F.try_divide(F.col(c) * 100.0, F.sum(c).over(Window.partitionBy())).alias(name)


# ---------------------------------------------------------------- lines and promotions

def line_return_rate(m: DataFrame, k: int = 10) -> DataFrame:
    """Share of lines refunded per category, top ``k`` by rate."""
    g = m.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_returned").alias("returned_lines"))
    g = g.withColumn("return_rate_pct", F.col("returned_lines") * 100.0 / F.col("lines"))
    return ranked(g, [F.desc("return_rate_pct"), F.asc("category")], k)


def top_by_revenue(m: DataFrame, dims=("category", "city"), k: int = 10) -> DataFrame:
    """Top ``k`` values by net revenue for each dimension, as (dimension, value, net, rank)."""
    frames = []
    for d in dims:
        g = m.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("value")).agg(
            F.sum("net_revenue").alias("net_revenue"))
        r = ranked(g, [F.desc("net_revenue"), F.asc("value")], k)
        frames.append(r.select(F.lit(d).alias("dimension"), "value", "net_revenue", "rank"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def segment_mix(items: DataFrame, products: DataFrame) -> DataFrame:
    """Share of order lines per product segment (lines, not revenue)."""
    j = items.select("product_id").join(products.select("product_id", "segment"), "product_id")
    g = j.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.count(F.lit(1)).alias("lines"))
    return g.select("segment", "lines", share("lines", "share_pct"))


def promo_lift(m: DataFrame) -> DataFrame:
    """Mean line net revenue with and without a promotion, and the lift in percent."""
    promo = F.col("promo_id").isNotNull()
    a = m.agg(F.avg(F.when(promo, F.col("net_revenue"))).alias("_p"),
              F.avg(F.when(~promo, F.col("net_revenue"))).alias("_n"),
              F.count_if(promo).alias("_cp"), F.count_if(~promo).alias("_cn"),
              F.avg("net_revenue").alias("_all"))
    p = F.when(F.col("_cp") > 0, F.col("_p")).otherwise(F.col("_all"))
    n = F.when(F.col("_cn") > 0, F.col("_n")).otherwise(F.col("_all"))
    base = F.when(n == 0, F.col("_all")).otherwise(n)
    return a.select(p.alias("avg_net_promo"), n.alias("avg_net_no_promo"),
                    ((p - base) / (base + F.lit(1e-9)) * 100.0).alias("lift_pct"))


def promo_type_performance(m: DataFrame) -> DataFrame:
    """Revenue, cost, discount and margin per primary promotion type ('None' without one)."""
    g = m.groupBy(F.coalesce("promo_type", F.lit("None")).alias("promo_type")).agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum("cogs_line").alias("cogs"),
        F.sum("discount").alias("discount"), F.sum("list_revenue").alias("list_revenue"),
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("units"))
    gm = F.when(F.col("net_revenue") == 0, F.lit(0.0)).otherwise(round_half_even(
        safe_div((F.col("net_revenue") - F.col("cogs")) * 100.0, F.col("net_revenue")), 1))
    dr = F.when(F.col("list_revenue") == 0, F.lit(0.0)).otherwise(round_half_even(
        safe_div(F.col("discount") * 100.0, F.col("list_revenue")), 1))
    g = g.withColumns({"gross_margin_pct": clip(gm, -100.0, 200.0),
                       "discount_rate_pct": clip(dr, 0.0, 200.0),
                       "revenue_per_order": safe_div(F.col("net_revenue"), F.col("orders"))})
    real = (F.col("promo_type") != "None") & F.col("gross_margin_pct").isNotNull()
    g = flag_first(g, [F.desc("gross_margin_pct"), F.asc("promo_type")], "is_best", real)
    return flag_first(g, [F.asc("gross_margin_pct"), F.asc("promo_type")], "is_worst", real)


def promo_cannibalization(m: DataFrame) -> DataFrame:
    """Per category, promoted (1) against unpromoted (0) lines: revenue lift and margin erosion."""
    p = F.col("promo_id").isNotNull()
    aggs = []
    for side, cond in (("0", ~p), ("1", p)):
        n = F.count_if(cond)
        aggs += [F.when(n > 0, F.avg(F.when(cond, F.col("net_revenue")))).otherwise(0.0).alias(f"net_{side}"),
                 F.when(n > 0, F.avg(F.when(cond, F.col("gross_profit")))).otherwise(0.0).alias(f"gp_{side}"),
                 F.coalesce(F.sum(F.when(cond, F.col("quantity"))), F.lit(0)).cast("bigint").alias(f"units_{side}")]
    g = m.where(F.col("category").isNotNull()).groupBy("category").agg(*aggs)
    return g.select("category", "net_0", "net_1", "gp_0", "gp_1", "units_0", "units_1",
                    safe_div((F.col("net_1") - F.col("net_0")) * 100.0, F.col("net_0")).alias("lift_pct"),
                    safe_div((F.col("gp_0") - F.col("gp_1")) * 100.0, F.col("gp_0")).alias("erosion_pct"))


# ---------------------------------------------------------------- returns

def order_returns(m: DataFrame) -> DataFrame:
    """Order grain: any unit returned, largest line refund, first line's category and profile, net."""
    first = F.min_by(F.struct("category", "gender", "age_group"), F.col("product_id"))
    g = m.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max((F.col("returned_units") > 0).cast("int")).alias("is_returned"),
        F.max("refund").alias("refund"), first.alias("_f"), F.sum("net_revenue").alias("net_revenue"))
    return g.select("order_id", "is_returned", "refund", "_f.category", "_f.gender", "_f.age_group",
                    "net_revenue")


def returns_by_category(orders: DataFrame) -> DataFrame:
    """Order return rate, refunds and refund share per category."""
    total = orders.agg(F.sum("refund").alias("_t"))
    g = orders.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_even(F.avg("is_returned") * 100.0, 2).alias("return_rate_pct"),
        F.sum("refund").alias("total_refund"))
    div = F.when(F.col("_t") > 0, F.col("_t")).otherwise(F.lit(1.0))
    return g.crossJoin(F.broadcast(total)).select(
        "category", "orders", "return_rate_pct", "total_refund",
        round_half_even(F.col("total_refund") * 100.0 / div, 1).alias("refund_share_pct"))


def returns_by_demographic(orders: DataFrame) -> DataFrame:
    """Order return rate per age group and gender, with the worst cell marked."""
    g = orders.where(F.col("gender").isNotNull() & F.col("age_group").isNotNull()) \
        .groupBy("age_group", "gender").agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_even(F.avg("is_returned") * 100.0, 2).alias("return_rate_pct"))
    return flag_first(g, [F.desc("return_rate_pct"), F.asc("age_group"), F.asc("gender")], "is_worst")


def return_reasons(returns: DataFrame) -> DataFrame:
    """Returned units, refunds and refund share per normalised reason."""
    g = returns.groupBy(norm_text("return_reason").alias("return_reason")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("return_quantity").alias("units"),
        F.sum("refund_amount").alias("refund"))
    return g.select("return_reason", "returns", "units", "refund", share("refund", "refund_share_pct"))


# ---------------------------------------------------------------- customers and channels

def channel_ltv(m: DataFrame) -> DataFrame:
    """Per acquisition channel: mean spend and orders per customer, customers, revenue and share."""
    per = m.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "acquisition_channel").agg(
        F.sum("net_revenue").alias("spend"), F.count_distinct("order_id").alias("orders"))
    g = per.where(F.col("acquisition_channel").isNotNull()).groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("spend").alias("avg_spend"),
        F.avg("orders").alias("avg_orders"), F.sum("spend").alias("revenue"))
    return g.select("*", share("revenue", "revenue_share_pct"))


def _traffic_once(traffic: DataFrame) -> DataFrame:
    return traffic.dropDuplicates(["date", "traffic_source"])


def traffic_quality(traffic: DataFrame) -> DataFrame:
    """Per source: sessions, mean bounce (as a fraction) and the estimated conversion rate."""
    t = _traffic_once(traffic).withColumn("_b", clip("bounce_rate", 0.0, 100.0))
    scale = t.agg(F.when(F.max("_b") > 1, F.lit(100.0)).otherwise(F.lit(1.0)).alias("_s"))
    t = t.crossJoin(F.broadcast(scale)).withColumn("_b", F.col("_b") / F.col("_s"))
    conv = round_half_even((F.lit(1.0) - F.col("_b")) * 0.05, 4)
    return t.groupBy("traffic_source").agg(
        F.sum("sessions").alias("sessions"), F.avg("_b").alias("avg_bounce"),
        F.avg(conv).alias("avg_conversion"))


def bounce_by_source(traffic: DataFrame) -> DataFrame:
    """The source with the lowest mean bounce rate (ties to the smaller name)."""
    g = _traffic_once(traffic).groupBy("traffic_source").agg(F.avg("bounce_rate").alias("avg_bounce"))
    return ranked(g.where(F.col("avg_bounce").isNotNull()),
                  [F.asc("avg_bounce"), F.asc("traffic_source")], 1).drop("rank")


def discount_targets(m: DataFrame, k: int = 5) -> DataFrame:
    """Age group x region cells using promotions most relative to their mean line value."""
    g = m.where(F.col("age_group").isNotNull() & F.col("region").isNotNull()) \
        .groupBy("age_group", "region").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net_revenue"),
            (F.count("promo_id") / F.count(F.lit(1))).alias("promo_rate"),
            F.avg("net_revenue").alias("avg_line_net"))
    g = g.withColumn("score", safe_div(F.col("promo_rate"), F.col("avg_line_net")))
    return ranked(g.where(F.col("score").isNotNull()),
                  [F.desc("score"), F.asc("age_group"), F.asc("region")], k)


# ---------------------------------------------------------------- delivery

def _delivered(shipments: DataFrame, max_days: int = 60) -> DataFrame:
    days = F.datediff("delivery_date", "ship_date")
    return shipments.where(F.col("delivery_date").isNotNull()).select("order_id", days.alias("days")) \
        .where(F.col("days").between(0, max_days))


def _order_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(F.avg("rating").alias("order_rating"))


def sla_impact(shipments: DataFrame, reviews: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders, mean rating, return rate and share per delivery-time bucket (0-4, 5-9, 10-60 days)."""
    s = _delivered(shipments)
    returned = returns.select("order_id").distinct().withColumn("_ret", F.lit(1))
    j = s.join(_order_ratings(reviews), "order_id", "left").join(returned, "order_id", "left")
    bucket = (F.when(F.col("days") <= 4, "on_time").when(F.col("days") <= 9, "late")
              .otherwise("very_late"))
    g = j.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_rating").alias("avg_rating"),
        (F.count("_ret") * 100.0 / F.count(F.lit(1))).alias("return_rate_pct"))
    return g.select("*", share("orders", "share_pct"))


def sla_by_region(shipments: DataFrame, orders: DataFrame, zips: DataFrame,
                  reviews: DataFrame) -> DataFrame:
    """Delivery performance per region of the order's zip, with the worst region marked."""
    s = _delivered(shipments).join(orders.select("order_id", "zip"), "order_id") \
        .join(F.broadcast(zips.select("zip", "region")), "zip") \
        .where(F.col("region").isNotNull()) \
        .join(_order_ratings(reviews), "order_id", "left")
    g = s.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"),
        F.avg("order_rating").alias("avg_rating"),
        (F.count_if(F.col("days") >= 5) * 100.0 / F.count(F.lit(1))).alias("late_pct"))
    return flag_first(g, [F.desc("late_pct"), F.asc("region")], "is_worst")


def transit_distribution(shipments: DataFrame, orders: DataFrame, zips: DataFrame,
                         max_days: int = 30) -> DataFrame:
    """Box-plot figures of transit days per region and for all orders ('ALL').

    Transit days take at most ``max_days + 1`` values, so exact percentiles per
    scope hold a tiny value-to-count map.
    """
    s = _delivered(shipments, max_days).join(orders.select("order_id", "zip"), "order_id", "left") \
        .join(F.broadcast(zips.select("zip", "region")), "zip", "left")
    scoped = s.select(F.explode(F.filter(F.array(F.col("region"), F.lit("ALL")),
                                         lambda x: x.isNotNull())).alias("scope"), "days")
    q = scoped.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("days", 0.25).alias("q1"),
        F.percentile("days", 0.5).alias("median"), F.percentile("days", 0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    w = scoped.join(F.broadcast(q.select("scope", "q1", "q3", "iqr")), "scope").groupBy("scope").agg(
        F.min(F.when(F.col("days") >= F.col("q1") - 1.5 * F.col("iqr"), F.col("days"))).alias("whisker_low"),
        F.max(F.when(F.col("days") <= F.col("q3") + 1.5 * F.col("iqr"), F.col("days"))).alias("whisker_high"))
    return q.join(w, "scope").select("scope", "n", "q1", "median", "q3", "iqr",
                                     F.col("whisker_low").cast("int"), F.col("whisker_high").cast("int"))


# ---------------------------------------------------------------- products and portfolio

def product_portfolio(m: DataFrame) -> DataFrame:
    """Per product: revenue, cost, units, orders, margin, share, return rate and BCG-style quadrant.

    The product medians are exact and computed with a distributed sort, since
    the number of products grows with the shop.
    """
    g = m.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        exact_sum("net_revenue").alias("net_revenue"), exact_sum("cogs_line").alias("cogs"),
        F.sum("quantity").alias("units"), F.count_distinct("order_id").alias("orders"),
        (F.count_if("is_returned") / F.count(F.lit(1))).alias("return_rate")).checkpoint()
    total = g.agg(exact_sum("net_revenue").alias("_tot"))
    margin = clip(round_half_even(safe_div((F.col("net_revenue") - F.col("cogs")) * 100.0,
                                           F.col("net_revenue")), 2), -200.0, 200.0)
    g = g.crossJoin(F.broadcast(total)).select(
        "product_id", "net_revenue", "cogs", "units", "orders",
        F.coalesce(margin, F.lit(0.0)).alias("margin_pct"),
        safe_div(F.col("net_revenue") * 100.0, F.col("_tot")).alias("revenue_share_pct"),
        "return_rate")
    med = quantile_row(g, "revenue_share_pct", {"_ms": 0.5}).crossJoin(
        quantile_row(g, "margin_pct", {"_mm": 0.5}))
    hi_s = F.col("revenue_share_pct") > F.col("_ms")
    hi_m = F.col("margin_pct") > F.col("_mm")
    quad = (F.when(hi_s & hi_m, "Stars").when(hi_s, "Cash Cows").when(hi_m, "Question Marks")
            .otherwise("Dogs"))
    return g.crossJoin(F.broadcast(med)).withColumn("quadrant", quad).drop("_ms", "_mm")


def portfolio_summary(portfolio: DataFrame) -> DataFrame:
    """Products, revenue, revenue share, mean margin and mean return rate per quadrant."""
    g = portfolio.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("products"), F.sum("net_revenue").alias("revenue"),
        F.avg("margin_pct").alias("avg_margin_pct"), F.avg("return_rate").alias("avg_return_rate"))
    return g.select("quadrant", "products", "revenue", share("revenue", "revenue_share_pct"),
                    "avg_margin_pct", "avg_return_rate")


def _inventory_once(inv: DataFrame) -> DataFrame:
    return inv.dropDuplicates(["product_id", "snapshot_date"])


def margin_rate(price: str = "price", cogs: str = "cogs"):
    """``(price - cogs) / price``; null when cost is null or the price is 0."""
    return safe_div(F.col(price) - F.col(cogs), F.col(price))


def inventory_per_product(inv: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly stock rolled up per product present in both tables (repeated snapshots once)."""
    i = _inventory_once(inv)
    g = i.groupBy("product_id").agg(
        F.avg("units_sold").alias("avg_units"), F.avg("stock_on_hand").alias("avg_stock"),
        F.avg("fill_rate").alias("avg_fill_rate"), F.avg("sell_through_rate").alias("avg_sell_through"),
        F.avg("stockout_days").alias("avg_stockout_days"), F.count(F.lit(1)).alias("months"),
        F.sum("units_sold").alias("units"),
        F.max_by("stock_on_hand", "snapshot_date").alias("latest_stock"))
    return g.join(products.select("product_id", "category", "price", "cogs"), "product_id")


def gmroi_expr():
    """Lifetime gross margin return on inventory; 0 when the stock cost is 0 or unknown."""
    den = F.col("avg_stock") * F.col("cogs")
    val = (F.col("price") - F.col("cogs")) * F.col("units") / den
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(val)


def zombie_products(inv: DataFrame, products: DataFrame) -> DataFrame:
    """Products at or below the 25th percentile of sell-through and margin that still hold stock."""
    p = inventory_per_product(inv, products).select(
        "product_id", "avg_sell_through", margin_rate().alias("margin_rate"), "latest_stock")
    p = p.checkpoint()
    th = quantile_row(p, "avg_sell_through", {"_ps": 0.25}).crossJoin(
        quantile_row(p, "margin_rate", {"_pm": 0.25}))
    return p.crossJoin(F.broadcast(th)).where(
        (F.col("avg_sell_through") <= F.col("_ps")) & (F.col("margin_rate") <= F.col("_pm"))
        & (F.col("latest_stock") > 0)).drop("_ps", "_pm")


def gmroi_plan(inv: DataFrame, products: DataFrame, lead_days: int = 30, safety_days: int = 15) -> DataFrame:
    """Per category: mean GMROI and summed reorder points (lead time plus safety stock)."""
    p = inventory_per_product(inv, products).where(F.col("category").isNotNull())
    demand = F.col("units") / F.greatest(F.col("months") * 30, F.lit(1))
    p = p.select("category", gmroi_expr().alias("gmroi"),
                 F.ceil(demand * float(lead_days + safety_days)).cast("bigint").alias("reorder_point"))
    return p.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.avg("gmroi").alias("avg_gmroi"),
        F.sum("reorder_point").cast("bigint").alias("total_reorder_point"))


def stockout_by_category(inv: DataFrame, products: DataFrame) -> DataFrame:
    """Mean stockout days and stockout rate per category ('Unknown' when missing) and month."""
    i = _inventory_once(inv).join(products.select("product_id", "category"), "product_id", "left")
    return i.groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"),
                     F.month("snapshot_date").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("stockout_days").alias("avg_stockout_days"),
        F.avg("stockout_flag").alias("stockout_rate"))


# ---------------------------------------------------------------- payments

def _payments_once(payments: DataFrame) -> DataFrame:
    return payments.dropDuplicates(["order_id"])


def free_shipping_threshold(payments: DataFrame, markup: float = 1.15) -> DataFrame:
    """Most common payment (tens, below the 95th percentile) times ``markup``."""
    p = _payments_once(payments).select("payment_value")
    p95 = quantile_row(p, "payment_value", {"p95": 0.95})
    kept = p.crossJoin(F.broadcast(p95)).where(F.col("payment_value") < F.col("p95"))
    counts = kept.groupBy(round_half_even(F.col("payment_value") / 10.0, 0) * 10.0).count() \
        .toDF("v", "cnt")
    mode = counts.agg(F.min_by("v", F.struct(-F.col("cnt"), F.col("v"))).alias("mode_value"))
    return p95.crossJoin(mode).select("p95", "mode_value", (F.col("mode_value") * markup).alias("threshold"))


def payment_histogram(payments: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of payments below their 95th percentile, empty bins included."""
    spark = payments.sparkSession
    p = _payments_once(payments).select("payment_value")
    p95 = quantile_row(p, "payment_value", {"p95": 0.95})
    kept = p.crossJoin(F.broadcast(p95)).where(F.col("payment_value") < F.col("p95"))
    rng = kept.agg(F.min("payment_value").alias("lo"), F.max("payment_value").alias("hi")) \
        .withColumn("width", (F.col("hi") - F.col("lo")) / float(bins))
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(
        F.floor((F.col("payment_value") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins)))
    counts = kept.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


# ---------------------------------------------------------------- regions

def region_performance(m: DataFrame) -> DataFrame:
    """Net revenue, customers, orders, mean line value, share and revenue per customer per region."""
    g = m.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.sum("net_revenue").alias("net_revenue"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"), F.avg("net_revenue").alias("avg_line_value"))
    return g.select("region", "net_revenue", "customers", "orders", "avg_line_value",
                    share("net_revenue", "revenue_share_pct"),
                    safe_div(F.col("net_revenue"), F.col("customers")).alias("revenue_per_customer"))


def top_districts(m: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` region and district pairs with the highest net revenue."""
    g = m.where(F.col("region").isNotNull() & F.col("district").isNotNull()) \
        .groupBy("region", "district").agg(
            F.sum("net_revenue").alias("net_revenue"), F.count_distinct("customer_id").alias("customers"))
    g = g.withColumn("revenue_per_customer", safe_div(F.col("net_revenue"), F.col("customers")))
    return ranked(g, [F.desc("net_revenue"), F.asc("region"), F.asc("district")], k)


def on_time_by_region(shipments: DataFrame, orders: DataFrame, zips: DataFrame,
                      on_time_days: int = 5) -> DataFrame:
    """Share of delivered shipments taking fewer than ``on_time_days`` days, per order region."""
    s = shipments.where(F.col("delivery_date").isNotNull()).select(
        "order_id", F.datediff("delivery_date", "ship_date").alias("days")) \
        .join(orders.select("order_id", "zip"), "order_id") \
        .join(F.broadcast(zips.select("zip", "region")), "zip")
    return s.groupBy("region").agg(
        (F.count_if(F.col("days") < on_time_days) * 100.0 / F.count(F.lit(1))).alias("on_time_pct"))


def market_opportunity(regions: DataFrame, on_time: DataFrame) -> DataFrame:
    """Each region's on-time share beside its revenue per customer; best and worst region marked."""
    j = regions.select("region", "revenue_per_customer").join(on_time, "region", "left")
    j = flag_first(j, [F.desc("revenue_per_customer"), F.asc("region")], "is_best")
    return flag_first(j, [F.asc("revenue_per_customer"), F.asc("region")], "is_worst")


# ---------------------------------------------------------------- time views of revenue

def category_month_revenue(m: DataFrame) -> DataFrame:
    """Net revenue by calendar month and category, pooled over all years."""
    return m.where(F.col("category").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        F.month("order_date").alias("month"), "category").agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("net_revenue"))


def revenue_trend(m: DataFrame) -> DataFrame:
    """Daily net revenue and its trailing 30-row mean (current row included)."""
    d = m.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("daily_net"))
    w = Window.orderBy("order_date").rowsBetween(-29, 0)
    return d.select("order_date", "daily_net", F.avg("daily_net").over(w).alias("trend_30"))


def seasonal_index(daily: DataFrame) -> DataFrame:
    """Month's mean daily revenue over the overall daily mean (3 decimals); peak and low month."""
    overall = daily.agg(F.avg("revenue").alias("_all"))
    g = daily.groupBy(F.month("order_date").alias("month")).agg(F.avg("revenue").alias("_m"))
    g = g.crossJoin(F.broadcast(overall)).select(
        "month", round_half_even(safe_div(F.col("_m"), F.col("_all")), 3).alias("seasonal_index"))
    g = flag_first(g, [F.desc("seasonal_index"), F.asc("month")], "is_peak")
    return flag_first(g, [F.asc("seasonal_index"), F.asc("month")], "is_low")


def yoy_growth(m: DataFrame) -> DataFrame:
    """Yearly net revenue and change on the previous year present, for 'ALL' and per region."""
    scoped = m.where(F.col("order_date").isNotNull()).select(
        F.explode(F.filter(F.array(F.lit("ALL"), F.col("region")), lambda x: x.isNotNull())).alias("scope"),
        F.year("order_date").alias("year"), "net_revenue")
    g = scoped.groupBy("scope", "year").agg(F.sum("net_revenue").alias("net_revenue"))
    prev = F.lag("net_revenue").over(Window.partitionBy("scope").orderBy("year"))
    return g.select("scope", "year", "net_revenue",
                    safe_div((F.col("net_revenue") - prev) * 100.0, prev).alias("growth_pct"))


# ---------------------------------------------------------------- DuckDB statements of the same results

_M = "WITH " + MASTER_SQL_CTE

LINE_RETURN_RATE_SQL = _M + """
SELECT * FROM (
  SELECT category, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned_lines,
         count(*) FILTER (WHERE is_returned) * 100.0 / count(*) AS return_rate_pct,
         CAST(row_number() OVER (ORDER BY count(*) FILTER (WHERE is_returned) * 100.0 / count(*) DESC, category) AS INTEGER) AS rank
  FROM master WHERE category IS NOT NULL GROUP BY category) WHERE rank <= 10"""

TOP_BY_REVENUE_SQL = _M + """
SELECT * FROM (
  SELECT 'category' AS dimension, category AS value, sum(net_revenue) AS net_revenue,
         CAST(row_number() OVER (ORDER BY sum(net_revenue) DESC, category) AS INTEGER) AS rank
  FROM master WHERE category IS NOT NULL GROUP BY category) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'city' AS dimension, city AS value, sum(net_revenue) AS net_revenue,
         CAST(row_number() OVER (ORDER BY sum(net_revenue) DESC, city) AS INTEGER) AS rank
  FROM master WHERE city IS NOT NULL GROUP BY city) WHERE rank <= 10"""

SEGMENT_MIX_SQL = """
SELECT p.segment, count(*) AS lines, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.segment IS NOT NULL GROUP BY p.segment"""

PROMO_LIFT_SQL = _M + """,
a AS (SELECT avg(net_revenue) FILTER (WHERE promo_id IS NOT NULL) AS p,
             avg(net_revenue) FILTER (WHERE promo_id IS NULL) AS n,
             count(*) FILTER (WHERE promo_id IS NOT NULL) AS cp, count(*) FILTER (WHERE promo_id IS NULL) AS cn,
             avg(net_revenue) AS al FROM master),
b AS (SELECT CASE WHEN cp > 0 THEN p ELSE al END AS p, CASE WHEN cn > 0 THEN n ELSE al END AS n, al FROM a)
SELECT p AS avg_net_promo, n AS avg_net_no_promo,
       (p - CASE WHEN n = 0 THEN al ELSE n END) / (CASE WHEN n = 0 THEN al ELSE n END + 1e-9) * 100 AS lift_pct
FROM b"""

PROMO_TYPE_PERFORMANCE_SQL = _M + """,
g AS (SELECT coalesce(promo_type, 'None') AS promo_type, sum(net_revenue) AS net_revenue, sum(cogs_line) AS cogs,
             sum(discount) AS discount, sum(list_revenue) AS list_revenue, count(DISTINCT order_id) AS orders,
             sum(quantity) AS units FROM master GROUP BY 1),
h AS (SELECT *,
        CASE WHEN net_revenue = 0 THEN 0.0 WHEN (net_revenue - cogs) IS NULL THEN NULL ELSE least(greatest(round_even((net_revenue - cogs) * 100.0 / net_revenue * 10, 0) / 10, -100.0), 200.0) END AS gross_margin_pct,
        CASE WHEN list_revenue = 0 THEN 0.0 ELSE least(greatest(round_even(discount * 100.0 / list_revenue * 10, 0) / 10, 0.0), 200.0) END AS discount_rate_pct,
        net_revenue / nullif(orders, 0) AS revenue_per_order FROM g)
SELECT *,
  coalesce(promo_type = (SELECT promo_type FROM h WHERE promo_type <> 'None' AND gross_margin_pct IS NOT NULL
                ORDER BY gross_margin_pct DESC, promo_type LIMIT 1), false) AS is_best,
  coalesce(promo_type = (SELECT promo_type FROM h WHERE promo_type <> 'None' AND gross_margin_pct IS NOT NULL
                ORDER BY gross_margin_pct ASC, promo_type LIMIT 1), false) AS is_worst
FROM h"""

PROMO_CANNIBALIZATION_SQL = _M + """
SELECT category,
  CASE WHEN count(*) FILTER (WHERE promo_id IS NULL) > 0 THEN avg(net_revenue) FILTER (WHERE promo_id IS NULL) ELSE 0.0 END AS net_0,
  CASE WHEN count(*) FILTER (WHERE promo_id IS NOT NULL) > 0 THEN avg(net_revenue) FILTER (WHERE promo_id IS NOT NULL) ELSE 0.0 END AS net_1,
  CASE WHEN count(*) FILTER (WHERE promo_id IS NULL) > 0 THEN avg(gross_profit) FILTER (WHERE promo_id IS NULL) ELSE 0.0 END AS gp_0,
  CASE WHEN count(*) FILTER (WHERE promo_id IS NOT NULL) > 0 THEN avg(gross_profit) FILTER (WHERE promo_id IS NOT NULL) ELSE 0.0 END AS gp_1,
  CAST(coalesce(sum(quantity) FILTER (WHERE promo_id IS NULL), 0) AS BIGINT) AS units_0,
  CAST(coalesce(sum(quantity) FILTER (WHERE promo_id IS NOT NULL), 0) AS BIGINT) AS units_1,
  (net_1 - net_0) * 100.0 / nullif(net_0, 0) AS lift_pct,
  (gp_0 - gp_1) * 100.0 / nullif(gp_0, 0) AS erosion_pct
FROM master WHERE category IS NOT NULL GROUP BY category"""

ORDER_RETURNS_CTE = """,
orders_r AS (
  SELECT order_id, max((returned_units > 0)::INT) AS is_returned, max(refund) AS refund,
         arg_min({'c': category, 'g': gender, 'a': age_group}, product_id) AS f, sum(net_revenue) AS net_revenue
  FROM master WHERE order_id IS NOT NULL GROUP BY order_id),
order_returns AS (SELECT order_id, is_returned, refund, f.c AS category, f.g AS gender, f.a AS age_group, net_revenue
                  FROM orders_r)"""

ORDER_RETURNS_SQL = _M + ORDER_RETURNS_CTE + "\nSELECT * FROM order_returns"

RETURNS_BY_CATEGORY_SQL = _M + ORDER_RETURNS_CTE + """
SELECT category, count(*) AS orders, round_even(avg(is_returned) * 100.0 * 100, 0) / 100 AS return_rate_pct,
       sum(refund) AS total_refund,
       round_even(sum(refund) * 100.0 / (SELECT CASE WHEN sum(refund) > 0 THEN sum(refund) ELSE 1.0 END FROM order_returns) * 10, 0) / 10 AS refund_share_pct
FROM order_returns WHERE category IS NOT NULL GROUP BY category"""

RETURNS_BY_DEMOGRAPHIC_SQL = _M + ORDER_RETURNS_CTE + """
SELECT age_group, gender, orders, return_rate_pct,
       row_number() OVER (ORDER BY return_rate_pct DESC, age_group, gender) = 1 AS is_worst
FROM (SELECT age_group, gender, count(*) AS orders,
             round_even(avg(is_returned) * 100.0 * 100, 0) / 100 AS return_rate_pct
      FROM order_returns WHERE gender IS NOT NULL AND age_group IS NOT NULL GROUP BY 1, 2)"""

RETURN_REASONS_SQL = """
SELECT lower(trim(return_reason)) AS return_reason, count(*) AS returns, sum(return_quantity) AS units,
       sum(refund_amount) AS refund, sum(refund_amount) * 100.0 / nullif(sum(sum(refund_amount)) OVER (), 0) AS refund_share_pct
FROM product_returns GROUP BY 1"""

CHANNEL_LTV_SQL = _M + """,
per AS (SELECT customer_id, acquisition_channel, sum(net_revenue) AS spend, count(DISTINCT order_id) AS orders
        FROM master WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT acquisition_channel, count(*) AS customers, avg(spend) AS avg_spend, avg(orders) AS avg_orders,
       sum(spend) AS revenue, sum(spend) * 100.0 / nullif(sum(sum(spend)) OVER (), 0) AS revenue_share_pct
FROM per WHERE acquisition_channel IS NOT NULL GROUP BY 1"""

TRAFFIC_QUALITY_SQL = """
WITH t AS (SELECT traffic_source, sessions,
                  CASE WHEN bounce_rate < 0 THEN 0.0 WHEN bounce_rate > 100 THEN 100.0 ELSE bounce_rate END AS b
           FROM (SELECT DISTINCT ON (date, traffic_source) * FROM web_traffic)),
s AS (SELECT CASE WHEN max(b) > 1 THEN 100.0 ELSE 1.0 END AS sc FROM t)
SELECT traffic_source, sum(sessions) AS sessions, avg(b / sc) AS avg_bounce,
       avg(round_even((1 - b / sc) * 0.05 * 10000, 0) / 10000) AS avg_conversion
FROM t, s GROUP BY traffic_source"""

BOUNCE_BY_SOURCE_SQL = """
SELECT traffic_source, avg(bounce_rate) AS avg_bounce
FROM (SELECT DISTINCT ON (date, traffic_source) * FROM web_traffic)
GROUP BY 1 HAVING avg(bounce_rate) IS NOT NULL ORDER BY avg_bounce, traffic_source LIMIT 1"""

DISCOUNT_TARGETS_SQL = _M + """
SELECT * FROM (
  SELECT age_group, region, count(*) AS lines, sum(net_revenue) AS net_revenue,
         count(promo_id) / count(*) AS promo_rate, avg(net_revenue) AS avg_line_net,
         (count(promo_id) / count(*)) / nullif(avg(net_revenue), 0) AS score,
         CAST(row_number() OVER (ORDER BY (count(promo_id) / count(*)) / nullif(avg(net_revenue), 0) DESC NULLS LAST, age_group, region) AS INTEGER) AS rank
  FROM master WHERE age_group IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5 AND score IS NOT NULL"""

_DELIVERED = """
s AS (SELECT order_id, CAST(delivery_date - ship_date AS INTEGER) AS days FROM shipments
      WHERE delivery_date IS NOT NULL AND delivery_date - ship_date BETWEEN 0 AND {max_days}),
rt AS (SELECT order_id, avg(rating) AS order_rating FROM reviews GROUP BY order_id)"""

SLA_IMPACT_SQL = "WITH " + _DELIVERED.format(max_days=60) + """
SELECT CASE WHEN days <= 4 THEN 'on_time' WHEN days <= 9 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS orders, avg(order_rating) AS avg_rating,
       count(*) FILTER (WHERE s.order_id IN (SELECT order_id FROM product_returns)) * 100.0 / count(*) AS return_rate_pct,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM s LEFT JOIN rt ON s.order_id = rt.order_id GROUP BY 1"""

SLA_BY_REGION_SQL = "WITH " + _DELIVERED.format(max_days=60) + """
SELECT *, row_number() OVER (ORDER BY late_pct DESC, region) = 1 AS is_worst FROM (
  SELECT z.region, count(*) AS orders, avg(days) AS avg_days, avg(order_rating) AS avg_rating,
         count(*) FILTER (WHERE days >= 5) * 100.0 / count(*) AS late_pct
  FROM s JOIN shop_orders o ON s.order_id = o.order_id JOIN zip_areas z ON o.zip = z.zip
  LEFT JOIN rt ON s.order_id = rt.order_id
  WHERE z.region IS NOT NULL GROUP BY z.region)"""

TRANSIT_DISTRIBUTION_SQL = "WITH " + _DELIVERED.format(max_days=30) + """,
sc AS (SELECT z.region AS scope, days FROM s LEFT JOIN shop_orders o ON s.order_id = o.order_id
       LEFT JOIN zip_areas z ON o.zip = z.zip WHERE z.region IS NOT NULL
       UNION ALL SELECT 'ALL', days FROM s),
q AS (SELECT scope, count(*) AS n, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median,
             quantile_cont(days, 0.75) AS q3 FROM sc GROUP BY scope)
SELECT q.scope, n, q1, median, q3, q3 - q1 AS iqr,
       CAST(min(days) FILTER (WHERE days >= q1 - 1.5 * (q3 - q1)) AS INTEGER) AS whisker_low,
       CAST(max(days) FILTER (WHERE days <= q3 + 1.5 * (q3 - q1)) AS INTEGER) AS whisker_high
FROM q JOIN sc ON q.scope = sc.scope GROUP BY q.scope, n, q1, median, q3"""

PRODUCT_PORTFOLIO_CTE = """,
pg AS (SELECT product_id, sum(net_revenue) AS net_revenue, sum(cogs_line) AS cogs, sum(quantity) AS units,
              count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE is_returned) / count(*) AS return_rate
       FROM master WHERE product_id IS NOT NULL GROUP BY product_id),
pm AS (SELECT *, round_even((net_revenue - cogs) * 100.0 / nullif(net_revenue, 0) * 100, 0) / 100 AS m FROM pg),
pp AS (SELECT product_id, net_revenue, cogs, units, orders,
              coalesce(CASE WHEN m < -200 THEN -200.0 WHEN m > 200 THEN 200.0 ELSE m END, 0.0) AS margin_pct,
              net_revenue * 100.0 / nullif(sum(net_revenue) OVER (), 0) AS revenue_share_pct, return_rate FROM pm),
portfolio AS (
  SELECT *, CASE WHEN revenue_share_pct > (SELECT median(revenue_share_pct) FROM pp) AND margin_pct > (SELECT median(margin_pct) FROM pp) THEN 'Stars'
                 WHEN revenue_share_pct > (SELECT median(revenue_share_pct) FROM pp) THEN 'Cash Cows'
                 WHEN margin_pct > (SELECT median(margin_pct) FROM pp) THEN 'Question Marks' ELSE 'Dogs' END AS quadrant
  FROM pp)"""

PRODUCT_PORTFOLIO_SQL = _M + PRODUCT_PORTFOLIO_CTE + "\nSELECT * FROM portfolio"

PORTFOLIO_SUMMARY_SQL = _M + PRODUCT_PORTFOLIO_CTE + """
SELECT quadrant, count(*) AS products, sum(net_revenue) AS revenue,
       sum(net_revenue) * 100.0 / nullif(sum(sum(net_revenue)) OVER (), 0) AS revenue_share_pct,
       avg(margin_pct) AS avg_margin_pct, avg(return_rate) AS avg_return_rate
FROM portfolio GROUP BY quadrant"""

_INV = """
inv AS (SELECT DISTINCT ON (product_id, snapshot_date) * FROM inventory),
ip AS (SELECT i.product_id, avg(units_sold) AS avg_units, avg(stock_on_hand) AS avg_stock,
              avg(fill_rate) AS avg_fill_rate, avg(sell_through_rate) AS avg_sell_through,
              avg(stockout_days) AS avg_stockout_days, count(*) AS months, sum(units_sold) AS units,
              arg_max(stock_on_hand, snapshot_date) AS latest_stock, any_value(p.category) AS category,
              any_value(p.price) AS price, any_value(p.cogs) AS cogs
       FROM inv i JOIN products p ON i.product_id = p.product_id GROUP BY i.product_id)"""

ZOMBIE_PRODUCTS_SQL = "WITH " + _INV + """,
z AS (SELECT product_id, avg_sell_through, (price - cogs) / nullif(price, 0) AS margin_rate, latest_stock FROM ip)
SELECT * FROM z WHERE avg_sell_through <= (SELECT quantile_cont(avg_sell_through, 0.25) FROM z)
  AND margin_rate <= (SELECT quantile_cont(margin_rate, 0.25) FROM z) AND latest_stock > 0"""

GMROI_PLAN_SQL = "WITH " + _INV + """
SELECT category, count(*) AS products,
       avg(CASE WHEN avg_stock * cogs IS NULL OR avg_stock * cogs = 0 THEN 0.0
                ELSE (price - cogs) * units / (avg_stock * cogs) END) AS avg_gmroi,
       CAST(sum(ceil(units / greatest(months * 30, 1) * 45)) AS BIGINT) AS total_reorder_point
FROM ip WHERE category IS NOT NULL GROUP BY category"""

STOCKOUT_BY_CATEGORY_SQL = """
SELECT coalesce(p.category, 'Unknown') AS category, month(i.snapshot_date)::INT AS month, count(*) AS snapshots,
       avg(i.stockout_days) AS avg_stockout_days, avg(i.stockout_flag) AS stockout_rate
FROM (SELECT DISTINCT ON (product_id, snapshot_date) * FROM inventory) i
LEFT JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2"""

_PAY95 = """
pay AS (SELECT payment_value FROM (SELECT DISTINCT ON (order_id) * FROM payments)),
p95 AS (SELECT quantile_cont(payment_value, 0.95) AS p95 FROM pay),
kept AS (SELECT payment_value FROM pay, p95 WHERE payment_value < p95)"""

FREE_SHIPPING_THRESHOLD_SQL = "WITH " + _PAY95 + """,
m AS (SELECT round_even(payment_value / 10, 0) * 10 AS v, count(*) AS c FROM kept GROUP BY 1)
SELECT (SELECT p95 FROM p95) AS p95, v AS mode_value, v * 1.15 AS threshold
FROM m ORDER BY c DESC, v LIMIT 1"""

PAYMENT_HISTOGRAM_SQL = "WITH " + _PAY95 + """,
r AS (SELECT min(payment_value) AS lo, max(payment_value) AS hi, (max(payment_value) - min(payment_value)) / 50.0 AS w FROM kept),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((payment_value - lo) / w) AS INTEGER) + 1, 50) END AS bin,
             count(*) AS n FROM kept, r GROUP BY 1)
SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS lower, lo + b * w AS upper, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM range(1, 51) t(b) CROSS JOIN r LEFT JOIN c ON c.bin = t.b"""

REGION_PERFORMANCE_CTE = """,
region_perf AS (
  SELECT region, sum(net_revenue) AS net_revenue, count(DISTINCT customer_id) AS customers,
         count(DISTINCT order_id) AS orders, avg(net_revenue) AS avg_line_value,
         sum(net_revenue) * 100.0 / nullif(sum(sum(net_revenue)) OVER (), 0) AS revenue_share_pct,
         sum(net_revenue) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
  FROM master WHERE region IS NOT NULL GROUP BY region)"""

REGION_PERFORMANCE_SQL = _M + REGION_PERFORMANCE_CTE + "\nSELECT * FROM region_perf"

TOP_DISTRICTS_SQL = _M + """
SELECT * FROM (
  SELECT region, district, sum(net_revenue) AS net_revenue, count(DISTINCT customer_id) AS customers,
         sum(net_revenue) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer,
         CAST(row_number() OVER (ORDER BY sum(net_revenue) DESC, region, district) AS INTEGER) AS rank
  FROM master WHERE region IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2) WHERE rank <= 15"""

MARKET_OPPORTUNITY_SQL = _M + REGION_PERFORMANCE_CTE + """,
ot AS (SELECT z.region, count(*) FILTER (WHERE s.delivery_date - s.ship_date < 5) * 100.0 / count(*) AS on_time_pct
       FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id JOIN zip_areas z ON o.zip = z.zip
       WHERE s.delivery_date IS NOT NULL GROUP BY z.region)
SELECT r.region, r.revenue_per_customer, ot.on_time_pct,
       row_number() OVER (ORDER BY r.revenue_per_customer DESC, r.region) = 1 AS is_best,
       row_number() OVER (ORDER BY r.revenue_per_customer ASC, r.region) = 1 AS is_worst
FROM region_perf r LEFT JOIN ot ON r.region = ot.region"""

CATEGORY_MONTH_REVENUE_SQL = _M + """
SELECT month(order_date)::INT AS month, category, coalesce(sum(net_revenue), 0.0) AS net_revenue
FROM master WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_TREND_SQL = _M + """
SELECT order_date, daily_net, avg(daily_net) OVER (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS trend_30
FROM (SELECT order_date, coalesce(sum(net_revenue), 0.0) AS daily_net FROM master
      WHERE order_date IS NOT NULL GROUP BY order_date)"""

SEASONAL_INDEX_SQL = "WITH " + DAILY_SALES_CTE + """,
s AS (SELECT month(order_date)::INT AS month,
             round_even(avg(revenue) / (SELECT avg(revenue) FROM daily) * 1000, 0) / 1000 AS seasonal_index
      FROM daily GROUP BY 1)
SELECT month, seasonal_index,
       row_number() OVER (ORDER BY seasonal_index DESC, month) = 1 AS is_peak,
       row_number() OVER (ORDER BY seasonal_index ASC, month) = 1 AS is_low
FROM s"""

YOY_GROWTH_SQL = _M + """,
g AS (SELECT 'ALL' AS scope, year(order_date)::INT AS year, sum(net_revenue) AS net_revenue FROM master
      WHERE order_date IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT region, year(order_date)::INT, sum(net_revenue) FROM master
      WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2)
SELECT scope, year, net_revenue,
       (net_revenue - lag(net_revenue) OVER w) * 100.0 / nullif(lag(net_revenue) OVER w, 0) AS growth_pct
FROM g WINDOW w AS (PARTITION BY scope ORDER BY year)"""
