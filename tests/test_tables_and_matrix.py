"""Versioned tables, basket pairs, the forecast matrix and the checks of written model tables."""

import datetime as dt
import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators.baskets import basket_pairs, products_bought_together
from bazaar.operators.matrix import FEATURES, GapFillerModel, forecast_feature_matrix, matrix_days
from bazaar.plans.jobs import build_master_table, impact_estimates, split_checks, stop_on_leaks
from bazaar.plans.series import shop_daily_sales
from bazaar.sources import ShopTables
from bazaar.sources.versions import VersionedTables


def test_pairs_of_a_split_basket(spark):
    baskets = [(1, p) for p in range(45)] + [(2, 7), (2, 3), (3, 9)]
    got = basket_pairs(spark.createDataFrame(baskets, "order_id bigint, product_id bigint"), part_size=10).collect()
    assert sorted(map(tuple, got)) == sorted([*itertools.combinations(range(45), 2), (3, 7)])


def test_measures_of_a_pair(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 3)]
    rows = products_bought_together(spark.createDataFrame(lines, "order_id bigint, product_id bigint")).collect()
    r = next(r for r in rows if (r.product_a, r.product_b) == (1, 2))
    assert tuple(r)[2:8] == pytest.approx((2, 3, 2, 0.5, 2 / 3, 1.0)) and r.lift == pytest.approx(4 / 3)


def test_stopped_write_leaves_the_old_version(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="bazaar-versions-"))
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.write({"a": spark.range(3), "b": spark.range(5)})
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.write({"a": spark.range(9), "b": broken})
    assert (store.read("a").count(), store.read("b").count()) == (3, 5)
    store.write({"a": spark.range(9), "b": spark.range(8)})
    assert (store.read("a").count(), store.read("b").count()) == (9, 8)


def test_rerun_replaces_the_master_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="bazaar-master-")
    first, second = (build_master_table(spark, folder, out) for _ in range(2))
    assert first.inputFiles() != second.inputFiles()
    assert second.count() == ShopTables(spark, folder)["order_items"].count()
    assert VersionedTables(spark, out).read("foreign_key_audit").count() > 0


def test_matrix_has_no_gaps_and_no_look_ahead(spark, data_root):
    t = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    daily = shop_daily_sales(t).checkpoint()

    def matrix(series):
        return forecast_feature_matrix(matrix_days(series, t["promotions"], t["web_traffic"]), "2021-12-31", "2022-06-30")

    filled, filler = matrix(daily)
    rows = {r.order_date: r for r in filled.collect()}
    assert len(FEATURES) == 46 and len(rows) == daily.count()
    assert all(v is not None for r in rows.values() for v in r)
    past = [r.revenue for r in daily.where("order_date <= '2021-12-31'").collect()]
    middle = sorted(past)[(len(past) - 1) // 2:len(past) // 2 + 1]
    assert filler.getOrDefault("median") == pytest.approx(sum(middle) / len(middle))
    assert rows[min(rows)].lag_1 == pytest.approx(sum(middle) / len(middle)) and rows[min(rows)].roll_std_7 == 0
    day = dt.date(2022, 3, 1)
    changed, _ = matrix(daily.withColumn("revenue", F.when(F.col("order_date") >= F.lit(day), 1e9).otherwise(F.col("revenue"))))
    assert all(rows[r.order_date] == r for r in changed.where(F.col("order_date") <= F.lit(day)).collect())
    path = tempfile.mkdtemp(prefix="bazaar-filler-")
    filler.write().overwrite().save(path)
    assert GapFillerModel.load(path).getOrDefault("median") == filler.getOrDefault("median")


def written(**changes):
    day = dt.date
    seen = {"daily_train": {"rows": 3100, "nulls": 0, "missing_lags": 0, "first": day(2014, 1, 1), "last": day(2021, 12, 31)},
            "daily_val": {"rows": 181, "nulls": 0, "missing_lags": 0, "first": day(2022, 1, 1), "last": day(2022, 6, 30)},
            "daily_test": {"rows": 184}, "customers": {"least_recency": 0, "positives": 5}, "products": {"positives": 1}}
    for name, value in changes.items():
        table, measure = name.split("__")
        seen[table] = seen[table] | {measure: value}
    return seen


def test_checks_of_written_tables():
    def failed(**changes):
        return {name for name, _, passed in split_checks(written(**changes), "2021-12-31", "2022-06-30") if not passed}

    assert failed() == set()
    assert failed(daily_train__rows=3000, daily_val__nulls=2, products__positives=0) == {"train_rows", "val_nulls", "product_positives"}
    assert failed(daily_val__first=None, customers__least_recency=None) == {"val_start", "recency_min"}
    stop_on_leaks(written())
    with pytest.raises(ValueError, match="validation days"):
        stop_on_leaks(written(daily_val__first=dt.date(2021, 12, 31)))
    with pytest.raises(ValueError, match="snapshot"):
        stop_on_leaks(written(customers__least_recency=-1))


def test_impact_estimates_are_drawn_from_stored_analyses(spark):
    def one(**values):
        return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])

    basis = {
        "return_reasons": one(refund=1000.0), "rfm_segments": one(segment="At-Risk", revenue=500.0),
        "seasonal_index": one(month=5, seasonal_index=1.25, is_peak=True),
        "sla_impact": one(bucket="on_time", return_rate_pct=4.0).union(one(bucket="very_late", return_rate_pct=10.0)),
        "portfolio_summary": one(quadrant="Dogs", revenue=200.0),
        "region_performance": one(revenue_per_customer=7.0, customers=10).union(one(revenue_per_customer=9.0, customers=3)),
    }
    # The lines have no columns for the analyses above, which must not be made again.
    lines = one(order_date="2022-01-01", net_revenue=60.0)
    t = {"inventory": one(product_id=1, snapshot_date="2022-01-31", stockout_days=2, stockout_flag=1),
         "products": one(product_id=1, category="Casual")}
    got = {r.estimate: r.value for r in impact_estimates(lines, t, basis).collect()}
    assert got == pytest.approx({
        "refunds_saved": 300.0, "at_risk_revenue_recovered": 100.0, "stockout_loss_avoided": 1440.0,
        "restock_uplift_pct": 75.0, "monthly_net_revenue": 1800.0, "delivery_return_rate_cut_pct": 3.0,
        "portfolio_gain": 30.0, "regional_gain": 20.0})
