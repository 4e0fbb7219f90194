"""Laws the jobs must keep whatever the data: counts, shares, no look-ahead, keyed runs."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from bazaar.operators import features as FE
from bazaar.operators import forecast as FC
from bazaar.operators import master as M
from bazaar.operators import timeseries as TS
from bazaar.plans import analysis as PA
from bazaar.plans import features as PF
from bazaar.plans.series import shop_daily_sales
from bazaar.sources import ShopTables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_master_keeps_every_line(spark, small):
    t = ShopTables(spark, small)
    assert PA.build_master(spark, small).count() == t["order_items"].count()


@pytest.mark.parametrize("job,col", [(PA.rfm_segment_report, "customer_share_pct"),
                                     (PA.rfm_segment_report, "revenue_share_pct"),
                                     (PA.return_reasons, "refund_share_pct"),
                                     (PA.segment_mix, "share_pct"),
                                     (PA.region_performance, "revenue_share_pct")])
def test_shares_sum_to_100(spark, small, job, col):
    total = job(spark, small).agg(F.sum(col)).collect()[0][0]
    assert total == pytest.approx(100.0)


def test_past_features_ignore_future_values(spark, small):
    daily = shop_daily_sales(ShopTables(spark, small)).orderBy("order_date")
    cut = datetime.date(2019, 6, 30)
    changed = daily.withColumn("revenue", F.when(F.col("order_date") > cut, F.col("revenue") * 7 + 1)
                               .otherwise(F.col("revenue")))

    def past(df):
        feats = TS.lag_features(df).join(TS.rolling_features(df), "order_date") \
            .join(TS.ema_features(df), "order_date")
        return sorted(tuple(r) for r in feats.where(F.col("order_date") <= cut).collect())

    assert past(daily) == past(changed)


def test_keyed_forecast_equals_single_series(spark, small):
    t = ShopTables(spark, small)
    keyed = PF.category_revenue_forecast(spark, small)
    cat = keyed.select("category").first().category
    single_daily = TS.daily_sales(t["order_items"], t["shop_orders"],
                                  t["products"].where(F.col("category") == cat))
    single_daily = single_daily.join(
        TS.daily_sales(t["order_items"], t["shop_orders"], t["products"], ("category",))
        .where(F.col("category") == cat).select("order_date"), "order_date", "left_semi")
    lines = t["order_items"].join(t["products"].where(F.col("category") == cat).select("product_id"), "product_id")
    single = FC.seasonal_baseline(TS.daily_sales(lines, t["shop_orders"], t["products"]), measures=("revenue",))
    a = sorted((r.order_date, r.revenue) for r in keyed.where(F.col("category") == cat).collect())
    b = sorted((r.order_date, r.revenue) for r in single.collect())
    assert a == b


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in PA.rfm_scores(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in PA.rfm_scores(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_order_lines_are_dealt_by_their_number(spark, monkeypatch, capsys):
    n = F.col("id")
    day = F.date_add(F.lit("2020-01-01").cast("date"), (n % 9).cast("int"))
    t = {
        "order_items": spark.range(400).select(
            (n % 150).alias("order_id"), (n % 7).alias("product_id"), (n % 4).alias("quantity"),
            (n * 1.5).alias("unit_price"), F.lit(None).cast("double").alias("discount_amount"),
            F.lit(None).cast("string").alias("promo_id"), F.lit(None).cast("string").alias("promo_id_2")),
        # Some orders are missing and some stand twice.
        "shop_orders": spark.range(160).select(
            (n % 140).alias("order_id"), day.alias("order_date"), n.alias("customer_id"), n.alias("zip"),
            F.lit("delivered").alias("order_status"), F.lit("card").alias("payment_method")),
        "products": spark.range(6).select(
            n.alias("product_id"), *[F.lit("M").alias(c) for c in ("category", "segment", "size")],
            F.lit(9.0).alias("price"), F.lit(4.0).alias("cogs")),
        "product_returns": spark.range(60).select(
            (n * 2).alias("order_id"), (n % 7).alias("product_id"), F.lit(3.0).alias("refund_amount"),
            F.lit(1).cast("bigint").alias("return_quantity")),
    }
    jobs = (lambda: TS.daily_sales(t["order_items"], t["shop_orders"], t["products"]),
            lambda: M.master_table(t, ("product", "returns")),
            lambda: FE.customer_snapshot(t["order_items"], t["shop_orders"]))
    whole = [sorted(map(str, job().collect())) for job in jobs]
    monkeypatch.setattr("bazaar.functions.parts.ROWS_PER_PART", 30)
    for job, rows in zip(jobs, whole, strict=True):
        dealt = job()
        dealt.explain()
        assert "REPARTITION_BY_NUM" in capsys.readouterr().out
        assert sorted(map(str, dealt.collect())) == rows
