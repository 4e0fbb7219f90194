"""Multi-step jobs that write their tables: the master build, the feature tables and the business review."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import business as B
from bazaar.operators import features as FE
from bazaar.operators import master as M
from bazaar.operators import quality as Q
from bazaar.operators import rfm as R
from bazaar.operators import timeseries as TS
from bazaar.plans.series import shop_daily_sales
from bazaar.session import job_dir, work_dir
from bazaar.sources import ShopTables, write_table
from bazaar.sources.versions import VersionedTables

SNAPSHOT = "2021-12-31"


def build_master_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master table, and the rule and foreign-key audits of its inputs beside it.

    A rerun replaces all three together once they are complete; until then, and if the run
    stops, readers find the previous ones. Returns the written table.
    """
    store = VersionedTables(spark, out_dir or job_dir(spark, "master", data_dir))
    t = ShopTables(spark, data_dir)
    store.write({"master": M.master_table(t), "rule_audit": Q.audit_business_rules(t).coalesce(1),
                 "foreign_key_audit": Q.audit_foreign_keys(t).coalesce(1)})
    return store.read("master")


def _null_cells(df: DataFrame):
    return F.coalesce(F.sum(sum(F.col(c).isNull().cast("int") for c in df.columns)), F.lit(0))


def write_ml_tables(spark: SparkSession, data_dir: str, out: str, snapshot: str = SNAPSHOT,
                    train_end: str = "2021-12-31", val_end: str = "2022-06-30") -> dict[str, dict]:
    """Write the day, customer and product feature tables and their splits.

    Returns what was observed of each table while it was written, so that checking a table
    costs no second read: rows, null cells, first and last day, days without a year-ago lag,
    smallest recency and positive labels, as far as the table has them.
    """
    t = ShopTables(spark, data_dir)
    daily = shop_daily_sales(t)
    day = TS.daily_feature_table(daily, t["promotions"], t["web_traffic"], t["product_returns"], t["shop_orders"])
    split = TS.split_daily_features(daily, train_end, val_end).select("order_date", "split",
                                                                     F.col("revenue_lag_365").alias("_lag"))
    # Days before traffic was recorded have no session length.
    day = day.join(split, "order_date").withColumn("revenue_lag_365", F.col("_lag")).drop("_lag") \
        .fillna(0.0, ["avg_session_duration_sec"]).checkpoint()
    snap = FE.customer_snapshot(t["order_items"], t["shop_orders"], snapshot).checkpoint()
    FE.check_recency(snap)
    exp = FE.customer_experience(snap, t["shop_orders"], t["reviews"], t["product_returns"], t["customers"],
                                 t["zip_areas"], snapshot)
    cust = snap.join(exp.drop("gender", "age_group", "acquisition_channel", "region"), "customer_id") \
        .join(FE.target_mean_encoding(snap.join(exp, "customer_id")), "customer_id") \
        .join(FE.one_hot(exp, {"age_group": "age_", "gender": "gender_"}), "customer_id")
    cust = cust.join(FE.customer_split(snap).select("customer_id", "split"), "customer_id").checkpoint()
    tables = {"daily": day, **{f"daily_{s}": day.where(F.col("split") == s) for s in ("train", "val", "test")},
              "customers": cust, **{f"customers_{s}": cust.where(F.col("split") == s) for s in ("train", "test")},
              "products": FE.product_stockout_features(t["inventory"], t["products"])}
    seen = {}
    for name, df in tables.items():
        watch = Observation(f"{name}-{uuid.uuid4().hex}")
        measures = [F.count(F.lit(1)).alias("rows"), _null_cells(df).alias("nulls")]
        if "order_date" in df.columns:
            measures += [F.min("order_date").alias("first"), F.max("order_date").alias("last"),
                         F.count_if(F.col("revenue_lag_365").isNull()).alias("missing_lags")]
        if "recency_days" in df.columns:
            measures.append(F.min("recency_days").alias("least_recency"))
        if "label" in df.columns:
            measures.append(F.count_if(F.col("label") == 1).alias("positives"))
        write_table(df.observe(watch, *measures), f"{out}/{name}")
        seen[name] = watch.get
    return seen


def build_ml_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            snapshot: str = SNAPSHOT, train_end: str = "2021-12-31",
                            val_end: str = "2022-06-30") -> DataFrame:
    """Write the day, customer and product feature tables and their splits; return rows per table and split."""
    seen = write_ml_tables(spark, data_dir, (out_dir or work_dir(spark, "features")).rstrip("/"), snapshot, train_end, val_end)
    parts = [("products", None), *(tuple(name.split("_")) for name in seen if "_" in name)]
    return spark.createDataFrame([(table, split, seen["_".join(filter(None, (table, split)))]["rows"]) for table, split in parts],
                                 "table_name string, split string, rows bigint")


def split_checks(seen: dict[str, dict], train_end: str, val_end: str) -> list[tuple[str, object, bool]]:
    """Name, value and verdict of each check of the written model tables; a missing value fails."""
    train, val, test = (seen[f"daily_{s}"] for s in ("train", "val", "test"))
    first_end, second_end = dt.date.fromisoformat(train_end), dt.date.fromisoformat(val_end)
    checks = [
        ("train_rows", train["rows"], lambda v: v > 3000), ("val_rows", val["rows"], lambda v: v == 181),
        ("test_rows", test["rows"], lambda v: v == 184),
        ("train_nulls", train["nulls"], lambda v: v == 0), ("val_nulls", val["nulls"], lambda v: v == 0),
        ("val_lag_nulls", val["missing_lags"], lambda v: v == 0),
        ("train_end", train["last"], lambda v: v == first_end), ("val_end", val["last"], lambda v: v == second_end),
        ("val_start", val["first"], lambda v: v > first_end),
        ("recency_min", seen["customers"]["least_recency"], lambda v: v >= 0),
        ("customer_positives", seen["customers"]["positives"], lambda v: v >= 1),
        ("product_positives", seen["products"]["positives"], lambda v: v >= 1),
    ]
    return [(name, value, value is not None and passes(value)) for name, value, passes in checks]


def stop_on_leaks(seen: dict[str, dict]) -> None:
    """Raise if validation days overlap training days or a customer's recency is negative."""
    last, first = seen["daily_train"]["last"], seen["daily_val"]["first"]
    if last is not None and first is not None and first <= last:
        raise ValueError(f"validation days start on {first}, but training days end on {last}")
    if (seen["customers"]["least_recency"] or 0) < 0:
        raise ValueError("a customer's last order lies after the snapshot")


def verify_ml_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, train_end: str = "2021-12-31",
                     val_end: str = "2022-06-30") -> DataFrame:
    """Write the model tables and report each check of their rows, nulls, dates, recency and labels.

    Stops where later days or orders leaked into what models learn from.
    """
    out = (out_dir or work_dir(spark, "features")).rstrip("/")
    seen = write_ml_tables(spark, data_dir, out, train_end=train_end, val_end=val_end)
    stop_on_leaks(seen)
    rows = [(name, None if value is None else str(value), passed) for name, value, passed in split_checks(seen, train_end, val_end)]
    return spark.createDataFrame(rows, "check_name string, value string, passed boolean")


def _one(value, name: str, basis: str) -> DataFrame:
    return value.select(F.lit(name).alias("estimate"), F.col("v").cast("double").alias("value"),
                        F.lit(basis).alias("basis"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once by columns, so that each analysis reads only the columns it needs."""
    path = work_dir(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def impact_basis(master: DataFrame, t: ShopTables) -> dict[str, DataFrame]:
    """The analyses that the impact estimates are drawn from, each stored once: a few rows per analysis."""
    return {
        "return_reasons": B.return_reasons(t["product_returns"]).checkpoint(),
        "rfm_segments": R.rfm_segment_report(R.rfm_scores(master)).checkpoint(),
        "seasonal_index": B.seasonal_index(shop_daily_sales(t).checkpoint()).checkpoint(),
        "sla_impact": B.sla_impact(t["shipments"], t["reviews"], t["product_returns"]).checkpoint(),
        "portfolio_summary": B.portfolio_summary(B.product_portfolio(master)).checkpoint(),
        "region_performance": B.region_performance(master).checkpoint(),
    }


def impact_estimates(master: DataFrame, t: ShopTables, basis: dict[str, DataFrame] | None = None) -> DataFrame:
    """Money figures behind the recommendations, one row per estimate with its basis.

    ``basis`` holds the analyses of ``impact_basis`` where they were made before.
    """
    basis = basis or impact_basis(master, t)
    daily_net = B.revenue_trend(master).agg(F.avg("daily_net").alias("_d")).checkpoint()
    refunds = basis["return_reasons"].agg((F.sum("refund") * 0.30).alias("v"))
    at_risk = basis["rfm_segments"].agg((F.coalesce(F.sum(F.when(F.col("segment") == "At-Risk", F.col("revenue"))), F.lit(0.0))
                       * 0.20).alias("v"))
    worst_stockout = B.stockout_by_category(t["inventory"], t["products"]).agg(F.max("avg_stockout_days").alias("_s"))
    stockout = worst_stockout.crossJoin(daily_net).select((F.col("_s") * F.col("_d") * 12).alias("v"))
    peak = basis["seasonal_index"].where("is_peak").select(
        F.floor((F.col("seasonal_index") - 1) * 100 + 50).alias("v"))
    gap = basis["sla_impact"].agg((F.max(F.when(F.col("bucket") == "very_late", F.col("return_rate_pct")))
                   - F.max(F.when(F.col("bucket") == "on_time", F.col("return_rate_pct")))).alias("_g"))
    monthly_net = daily_net.select((F.col("_d") * 30).alias("v"))
    delivery = gap.select((F.col("_g") / 2.0).alias("v"))
    port = basis["portfolio_summary"].agg(
        (F.coalesce(F.sum(F.when(F.col("quadrant") == "Dogs", F.col("revenue"))), F.lit(0.0)) * 0.15).alias("v"))
    region = basis["region_performance"].agg(
        (F.max("revenue_per_customer") - F.min("revenue_per_customer")).alias("_g"),
        F.min_by("customers", "revenue_per_customer").alias("_c")).select((F.col("_g") * F.col("_c")).alias("v"))
    parts = [
        _one(refunds, "refunds_saved", "30% of all refunds"),
        _one(at_risk, "at_risk_revenue_recovered", "20% of At-Risk segment revenue"),
        _one(stockout, "stockout_loss_avoided", "worst category stockout days x mean daily net x 12 months"),
        _one(peak, "restock_uplift_pct", "int((peak seasonal index - 1) x 100 + 50)"),
        _one(monthly_net, "monthly_net_revenue", "mean daily net x 30 days"),
        _one(delivery, "delivery_return_rate_cut_pct", "half the very-late vs on-time return rate gap, in points"),
        _one(port, "portfolio_gain", "15% of Dogs revenue"),
        _one(region, "regional_gain", "best-to-worst revenue per customer gap x worst region customers"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_review_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full review over one materialised master table: a (section, metric, value, detail) table.

    The master table is built and stored once; every analysis reads it and is
    stored once itself, and with ``out_dir`` each analysis table is also written.
    """
    t = ShopTables(spark, data_dir)
    m = _stored(M.master_table(t, keep_extra=True), "review-master")
    orders = _stored(B.order_returns(m), "review-orders")
    basis = impact_basis(m, t)
    analyses = basis | {
        "returns_by_category": B.returns_by_category(orders),
        "returns_by_demographic": B.returns_by_demographic(orders),
        "sla_by_region": B.sla_by_region(t["shipments"], t["shop_orders"], t["zip_areas"], t["reviews"]),
        "promo_lift": B.promo_lift(m),
        "promo_type_performance": B.promo_type_performance(m),
        "impact_estimates": impact_estimates(m, t, basis),
    }
    analyses = {name: df if name in basis else df.checkpoint() for name, df in analyses.items()}
    if out_dir:
        for name, df in analyses.items():
            write_table(df.coalesce(1), f"{out_dir.rstrip('/')}/{name}")
    a = analyses

    def row(section, metric, value_col, detail_col, df):
        return df.select(F.lit(section).alias("section"), F.lit(metric).alias("metric"),
                         F.col(value_col).cast("double").alias("value"),
                         (F.col(detail_col).cast("string") if detail_col else F.lit(None).cast("string")).alias("detail"))

    findings = [
        row("returns", "order_return_rate_pct", "v", None,
            orders.agg((F.avg("is_returned") * 100).alias("v"))),
        row("returns", "top_reason_refund_share_pct", "refund_share_pct", "return_reason",
            a["return_reasons"].orderBy(F.desc("refund"), "return_reason").limit(1)),
        row("returns", "worst_demographic_return_rate_pct", "return_rate_pct", "age_group",
            a["returns_by_demographic"].where("is_worst")),
        row("rfm", "customers", "customers", "segment", a["rfm_segments"]),
        row("seasonality", "peak_month_index", "seasonal_index", "month", a["seasonal_index"].where("is_peak")),
        row("seasonality", "low_month_index", "seasonal_index", "month", a["seasonal_index"].where("is_low")),
        row("delivery", "bucket_share_pct", "share_pct", "bucket", a["sla_impact"]),
        row("delivery", "worst_region_late_pct", "late_pct", "region", a["sla_by_region"].where("is_worst")),
        row("portfolio", "quadrant_revenue_share_pct", "revenue_share_pct", "quadrant", a["portfolio_summary"]),
        row("regional", "region_revenue_share_pct", "revenue_share_pct", "region", a["region_performance"]),
        row("promotion", "promo_lift_pct", "lift_pct", None, a["promo_lift"]),
        row("promotion", "best_type_margin_pct", "gross_margin_pct", "promo_type",
            a["promo_type_performance"].where("is_best")),
        row("impact", "estimate", "value", "estimate", a["impact_estimates"]),
    ]
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out


def impact_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impact estimates over the full master table."""
    t = ShopTables(spark, data_dir)
    return impact_estimates(_stored(M.master_table(t), "impact-master"), t)
