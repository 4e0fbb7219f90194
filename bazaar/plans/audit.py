"""Loading, profiling, audits and line validation over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.columns import norm_text
from bazaar.operators import cleaning as C
from bazaar.operators import quality as Q
from bazaar.operators import master as M
from bazaar.operators import promotions as PR
from bazaar.operators import stock_match as SM
from bazaar.operators.timeseries import daily_sales as _daily_sales
from bazaar.session import work_dir
from bazaar.sources import ShopTables, load_report, write_table


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """The folder a job writes to: the caller's, or a new one under the shared checkpoint folder."""
    return (out_dir or work_dir(spark, purpose)).rstrip("/")


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found flag, stored rows and declared columns per expected table; registers views."""
    return load_report(spark, data_dir)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, date range, null columns and duplicate rows of every raw table."""
    return Q.profile_tables(ShopTables(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding nulls, with their count and share, for every raw table."""
    return Q.null_report(ShopTables(spark, data_dir))


def audit_business_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations and PASS/FAIL per value rule of the shop, written as the audit log."""
    out = _out(spark, out_dir, "rule-audit")
    write_table(Q.audit_business_rules(ShopTables(spark, data_dir)).coalesce(1), f"{out}/audit_log")
    return spark.read.parquet(f"{out}/audit_log")


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, orphans and duplicates for the fifteen declared keys."""
    return Q.audit_foreign_keys(ShopTables(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last order date without any order."""
    return Q.date_gaps(ShopTables(spark, data_dir)["shop_orders"])


def drop_constant_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct values per inventory column; writes the inventory without its single-valued columns."""
    out = _out(spark, out_dir, "inventory-clean")
    inv = ShopTables(spark, data_dir)["inventory"]
    report = Q.constant_column_report(inv).checkpoint()
    write_table(Q.without_constant_columns(inv, report), f"{out}/inventory_clean")
    return report


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles and extremes of the money and quantity columns."""
    return Q.describe_numeric(ShopTables(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, mode and mode share of the shop's categorical columns."""
    return Q.describe_categorical(ShopTables(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the six line financial columns of the master table."""
    m = M.master_table(ShopTables(spark, data_dir), parts=("product", "returns"))
    return Q.correlation_matrix(m)


def reconcile_revenue_with_payments(spark: SparkSession, data_dir: str,
                                    tolerance: float = 1_000_000.0) -> DataFrame:
    """Daily line revenue against money paid for the same orders, with a tolerance flag."""
    t = ShopTables(spark, data_dir)
    internal = _daily_sales(t["order_items"], t["shop_orders"], t["products"])
    paid = Q.paid_per_day(t["payments"], t["shop_orders"])
    return Q.reconcile(internal, paid, tolerance)


def validate_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order line with the first rule it fails.

    Writes the clean lines, the quarantined lines with their reason and the count
    per reason, and returns the checked lines.
    """
    out = _out(spark, out_dir, "order-lines")
    t = ShopTables(spark, data_dir)
    checked = Q.validate_order_lines(t["order_items"], t["shop_orders"], t["products"], t["promotions"])
    write_table(checked, f"{out}/order_lines_checked")
    checked = spark.read.parquet(f"{out}/order_lines_checked")
    write_table(checked.where("reason IS NULL").drop("reason"), f"{out}/order_lines_clean")
    write_table(checked.where("reason IS NOT NULL"), f"{out}/order_lines_quarantine")
    write_table(quarantine_counts(checked).coalesce(1), f"{out}/reason_counts")
    return checked


def quarantine_counts(checked: DataFrame) -> DataFrame:
    """Lines per reason, clean lines under a null reason."""
    return checked.groupBy("reason").count()


def reconcile_summary(spark: SparkSession, data_dir: str, tolerance: float = 1_000_000.0) -> DataFrame:
    """Overlap days, total delta, days over tolerance and the ten worst days of the reconciliation."""
    return C.reconcile_summary(reconcile_revenue_with_payments(spark, data_dir, tolerance))


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments with delivery days and missing fees as 0."""
    return C.clean_shipments(ShopTables(spark, data_dir)["shipments"])


def clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions with duration, default category and default minimum order value."""
    return C.clean_promotions(ShopTables(spark, data_dir)["promotions"])


def inventory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product stock means and stockout and overstock months."""
    return C.inventory_rollup(ShopTables(spark, data_dir)["inventory"])


def derive_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its revenue and promotion flags."""
    return C.derive_line_items(ShopTables(spark, data_dir)["order_items"])


def ordered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each level of the shop's ordered categories: size, age group and order status."""
    t = ShopTables(spark, data_dir)
    orders = t["shop_orders"].select(norm_text("order_status").alias("order_status"))
    return (C.level_counts(t["products"], "size", C.SIZES)
            .unionByName(C.level_counts(t["customers"], "age_group", C.AGE_GROUPS))
            .unionByName(C.level_counts(orders, "order_status", C.ORDER_STATUSES)))


def override_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the money paid in its place where a day has payments, and the source of each value."""
    t = ShopTables(spark, data_dir)
    daily = _daily_sales(t["order_items"], t["shop_orders"], t["products"]).select("order_date", "revenue")
    paid = Q.paid_per_day(t["payments"], t["shop_orders"]).withColumnRenamed("paid_total", "revenue")
    return C.override_with_truth(daily, paid)


def reconcile_inventory_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold by the warehouse's count and by order lines, per product and month."""
    t = ShopTables(spark, data_dir)
    return SM.reconcile_inventory_with_sales(t["inventory"], t["order_items"], t["shop_orders"])


def audit_promotion_use(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uses of each promotion that break its terms; also writes the breached order lines with their reasons."""
    out = _out(spark, out_dir, "promotion-audit")
    t = ShopTables(spark, data_dir)
    write_table(PR.promotion_uses(t["order_items"], t["shop_orders"], t["products"], t["promotions"]), f"{out}/promotion_uses")
    uses = spark.read.parquet(f"{out}/promotion_uses")
    write_table(uses.where("NOT declared OR size(reasons) > 0"), f"{out}/breached_lines")
    return PR.audit_promotion_use(uses, t["promotions"])
