"""Queries without a DuckDB statement, checked against exact brute-force answers within their bounds."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.plans import analysis as PA
from bazaar.plans import audit as PU
from bazaar.plans import features as PF
from bazaar.plans.analysis import build_master
from bazaar.sources import ShopTables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_active_customers(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    o = ShopTables(spark, folder)["shop_orders"]
    exact = {r.order_date: (r.n, r.c) for r in o.where("order_date IS NOT NULL").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()}
    got = PA.approx_daily_active_customers(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[r.order_date]
        assert r.orders == n
        assert abs(r.active_customers - c) <= (1 if c < 20 else 0.05 * c)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_products(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    items = ShopTables(spark, folder)["order_items"]
    n = items.count()
    exact = {r.product_id: r.c for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_id: r for r in PA.approx_top_products(spark, folder).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r.lines - exact[pid]) <= 0.001 * n
        assert r.share_pct == pytest.approx(r.lines / n * 100)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_payment_quantiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pay = ShopTables(spark, folder)["payments"].dropDuplicates(["order_id"])
    vals = np.sort(np.array([r[0] for r in pay.select("payment_value").collect()]))
    n = len(vals)
    for r in PA.approx_payment_quantiles(spark, folder).collect():
        lo = np.searchsorted(vals, r.value, side="left")
        hi = np.searchsorted(vals, r.value, side="right")
        assert hi > lo, "value must be a stored payment"
        target = r.p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_sample_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    products = ShopTables(spark, folder)["products"]
    a = PF.sample_rows(spark, folder)
    b = PF.sample_rows(spark, folder)
    n = products.count()
    assert a.count() == min(800, n)
    assert a.select("product_id").distinct().count() == a.count()
    assert a.exceptAll(products).count() == 0
    assert sorted(r.product_id for r in a.collect()) == sorted(r.product_id for r in b.collect())


def test_stratified_folds_balance(spark, data_root):
    folds = PF.stratified_folds(spark, os.path.join(data_root, "sf0.01"))
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in {r.label for r in sizes}:
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_correlation_matrix_against_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cols = ["list_revenue", "discount", "revenue", "cogs_line", "gross_profit", "net_revenue"]
    m = build_master(spark, folder).select(*cols).toPandas()
    got = {(r.column_a, r.column_b): r.corr for r in PU.correlation_matrix(spark, folder).collect()}
    for a in cols:
        for b in cols:
            x, y = m[a].to_numpy(dtype=float), m[b].to_numpy(dtype=float)
            keep = ~np.isnan(x) & ~np.isnan(y)
            want = float(np.corrcoef(x[keep], y[keep])[0, 1])
            assert got[(a, b)] == pytest.approx(want, rel=1e-9, abs=1e-12)
