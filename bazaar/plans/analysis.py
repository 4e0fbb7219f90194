"""Business analyses over the master table and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import adhoc as AH
from bazaar.operators import approx as AP
from bazaar.operators import baskets as BA
from bazaar.operators import business as B
from bazaar.operators import cleaning as C
from bazaar.operators import cohorts as CO
from bazaar.operators import master as M
from bazaar.operators import rfm as R
from bazaar.plans.series import shop_daily_sales
from bazaar.sources import ShopTables


def _t(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintile scores and segment of every buying customer."""
    m = M.master_table(_t(spark, data_dir), parts=("returns",))
    return R.rfm_scores(m)


def rfm_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, mean R/F/M and shares per RFM segment."""
    return R.rfm_segment_report(rfm_scores(spark, data_dir))



def _m(spark, data_dir, parts, keep_extra=False):
    return M.master_table(_t(spark, data_dir), parts=parts, keep_extra=keep_extra)


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full line-level master table."""
    return M.master_table(_t(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit margin rate of every product."""
    return M.product_margin(_t(spark, data_dir)["products"])


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label of every review from its rating."""
    return M.review_sentiment(_t(spark, data_dir)["reviews"])


def line_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order lines refunded per category, top ten."""
    return B.line_return_rate(_m(spark, data_dir, ("product", "returns")))


def top_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten categories and ten delivery cities with the highest net revenue."""
    return B.top_by_revenue(_m(spark, data_dir, ("product", "geo", "returns"), keep_extra=True))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order lines per product segment."""
    t = _t(spark, data_dir)
    return B.segment_mix(t["order_items"], t["products"])


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line net revenue with and without promotion, and the lift."""
    return B.promo_lift(_m(spark, data_dir, ("returns",)))


def promo_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, discount and margin per primary promotion type."""
    return B.promo_type_performance(_m(spark, data_dir, ("product", "promo", "returns")))


def promo_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted against unpromoted lines per category: revenue lift and margin erosion."""
    return B.promo_cannibalization(_m(spark, data_dir, ("product", "returns")))


def order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain return flag, refund, main category, customer profile and net revenue."""
    return B.order_returns(_m(spark, data_dir, ("product", "customer", "returns")))


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order return rate, refunds and refund share per category."""
    return B.returns_by_category(order_returns(spark, data_dir))


def returns_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order return rate per age group and gender, worst cell marked."""
    return B.returns_by_demographic(order_returns(spark, data_dir))


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units, refunds and refund share per reason."""
    return B.return_reasons(_t(spark, data_dir)["product_returns"])


def channel_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lifetime value per acquisition channel."""
    return B.channel_ltv(_m(spark, data_dir, ("customer", "returns")))


def traffic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, mean bounce and estimated conversion per traffic source."""
    return B.traffic_quality(_t(spark, data_dir)["web_traffic"])


def bounce_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic source with the lowest mean bounce rate."""
    return B.bounce_by_source(_t(spark, data_dir)["web_traffic"])


def discount_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five age group and region cells using promotions most relative to line value."""
    return B.discount_targets(_m(spark, data_dir, ("customer", "geo", "returns")))


def sla_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, returns and order share per delivery-time bucket."""
    t = _t(spark, data_dir)
    return B.sla_impact(t["shipments"], t["reviews"], t["product_returns"])


def sla_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery performance per region with the worst region marked."""
    t = _t(spark, data_dir)
    return B.sla_by_region(t["shipments"], t["shop_orders"], t["zip_areas"], t["reviews"])


def transit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of transit days per region and nationally."""
    t = _t(spark, data_dir)
    return B.transit_distribution(t["shipments"], t["shop_orders"], t["zip_areas"])


def product_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars, Cash Cows, Question Marks and Dogs by revenue share and margin."""
    return B.product_portfolio(_m(spark, data_dir, ("product", "returns")))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, revenue, share, margin and return rate per portfolio quadrant."""
    return B.portfolio_summary(product_portfolio(spark, data_dir))


def zombie_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow-selling, low-margin products still holding stock."""
    t = _t(spark, data_dir)
    return B.zombie_products(t["inventory"], t["products"])


def gmroi_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean GMROI and summed reorder points per category."""
    t = _t(spark, data_dir)
    return B.gmroi_plan(t["inventory"], t["products"])


def stockout_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stockout days and stockout rate per category and month."""
    t = _t(spark, data_dir)
    return B.stockout_by_category(t["inventory"], t["products"])


def free_shipping_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-shipping threshold from the most common payment below the 95th percentile."""
    return B.free_shipping_threshold(_t(spark, data_dir)["payments"])


def payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of payments below the 95th percentile."""
    return B.payment_histogram(_t(spark, data_dir)["payments"])


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, customers, orders, line value, share and revenue per customer per region."""
    return B.region_performance(_m(spark, data_dir, ("geo", "returns")))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen region and district pairs with the highest net revenue."""
    return B.top_districts(_m(spark, data_dir, ("geo", "returns")))


def market_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share beside revenue per customer per region, best and worst marked."""
    t = _t(spark, data_dir)
    on_time = B.on_time_by_region(t["shipments"], t["shop_orders"], t["zip_areas"])
    return B.market_opportunity(region_performance(spark, data_dir), on_time)


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue by calendar month and category."""
    return B.category_month_revenue(_m(spark, data_dir, ("product", "returns")))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue and its trailing 30-day mean."""
    return B.revenue_trend(_m(spark, data_dir, ("returns",)))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly seasonal index of daily revenue, peak and low month marked."""
    return B.seasonal_index(shop_daily_sales(_t(spark, data_dir)))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net revenue and growth, overall and per region."""
    return B.yoy_growth(_m(spark, data_dir, ("geo", "returns")))


def inter_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days between consecutive orders of repeat customers."""
    return AH.inter_order_gap(_t(spark, data_dir)["shop_orders"])


def margin_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit margin rate per product segment, ranked."""
    return AH.margin_by_segment(_t(spark, data_dir)["products"])


def top_return_reason(spark: SparkSession, data_dir: str, category: str = "Streetwear") -> DataFrame:
    """Return reasons ranked by records within one category."""
    t = _t(spark, data_dir)
    return AH.top_return_reason(t["product_returns"], t["products"], category)


def promo_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of order lines carrying a promotion."""
    return AH.promo_line_share(_t(spark, data_dir)["order_items"])


def orders_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer in each age group, customers without orders counted."""
    t = _t(spark, data_dir)
    return AH.orders_per_age_group(t["customers"], t["shop_orders"])


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per delivery region, ranked."""
    t = _t(spark, data_dir)
    return AH.revenue_by_region(t["order_items"], t["shop_orders"], t["zip_areas"])


def cancelled_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods of cancelled orders ranked by orders."""
    return AH.cancelled_payment_methods(_t(spark, data_dir)["shop_orders"])


def return_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records per order line per product size."""
    t = _t(spark, data_dir)
    return AH.return_rate_by_size(t["product_returns"], t["order_items"], t["products"])


def payment_by_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payment per instalment plan, ranked."""
    return AH.payment_by_installments(_t(spark, data_dir)["payments"])


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and approximate distinct ordering customers per day."""
    return AP.approx_daily_active_customers(_t(spark, data_dir)["shop_orders"])


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    return AP.approx_top_products(_t(spark, data_dir)["order_items"])


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate payment percentiles with a bounded rank error."""
    return AP.approx_payment_quantiles(_t(spark, data_dir)["payments"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of every pair of products that share an order."""
    return BA.products_bought_together(_t(spark, data_dir)["order_items"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and spending of each month's new customers in later months."""
    t = _t(spark, data_dir)
    return CO.cohort_retention(t["order_items"], t["shop_orders"])


def impute_master_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table with both promotions' terms and the shop's defaults in its gaps."""
    return C.impute_master_defaults(_m(spark, data_dir, M.ALL_PARTS, keep_extra=True), _t(spark, data_dir)["promotions"])
