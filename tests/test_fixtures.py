"""Hand-built inputs for edge cases the generated tables do not pin down."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.functions.stats import exact_quantiles, global_rank
from bazaar.operators import business as B
from bazaar.operators import forecast as FC
from bazaar.operators import indicators as IN
from bazaar.operators import master as M
from bazaar.operators import timeseries as TS

D0 = dt.date(2020, 1, 1)


def day(n):
    return D0 + dt.timedelta(days=n - 1)


def series(spark, values):
    return spark.createDataFrame([(day(i + 1), float(v), float(v) / 2) for i, v in enumerate(values)],
                                 "order_date date, revenue double, cogs double")


def test_review_sentiment_bins(spark):
    df = spark.createDataFrame([(1, 1, 1, day(1), r) for r in (0, 2, 3, 4, 6)],
                               "order_id long, product_id long, customer_id long, review_date date, rating int")
    got = [r.sentiment for r in M.review_sentiment(df).orderBy("rating").collect()]
    assert got == [None, "Negative", "Neutral", "Positive", None]


def test_line_financials(spark):
    df = spark.createDataFrame([(2, 100.0, 20.0, 50.0, 200.0)],
                               "quantity long, unit_price double, discount_amount double, cogs double, refund double")
    r = M.line_financials(df).collect()[0]
    assert (r.revenue, r.gross_profit, r.net_revenue, r.net_profit, r.is_returned) == (180.0, 80.0, 0.0, -120.0, True)


def test_black_friday_is_the_friday_in_22_to_28(spark):
    days = spark.createDataFrame([(dt.date(2019, 11, 22),), (dt.date(2019, 11, 29),)], "order_date date")
    got = [r.is_mega_sale for r in TS.event_flags(days).orderBy("order_date").collect()]
    assert got == [1, 0]


def test_active_promotions_interval_join(spark):
    promos = spark.createDataFrame([(day(1), day(3)), (day(3), day(4))], "start_date date, end_date date")
    days = spark.createDataFrame([(day(1),), (day(3),), (day(5),)], "order_date date")
    got = [r.active_promos for r in TS.active_promotions(days, promos).orderBy("order_date").collect()]
    assert got == [1, 2, 0]


def test_lag_backfill(spark):
    got = TS.lag_features(series(spark, [10, 20, 30, 40]), cols=("revenue",), lags=(2,), unfilled=())
    assert [r.revenue_lag_2 for r in got.orderBy("order_date").collect()] == [10, 10, 10, 20]


def test_rolling_previous_rows(spark):
    got = TS.rolling_features(series(spark, [10, 20, 30, 40]), windows=(2,)).orderBy("order_date").collect()
    assert [r.roll_mean_2 for r in got] == [None, 10, 15, 25]
    stds = [r.roll_std_2 for r in got]
    assert stds[:2] == [None, None] and all(abs(s - 7.0711) < 1e-4 for s in stds[2:])


def test_ema_uses_only_earlier_rows(spark):
    got = TS.ema_features(series(spark, [10, 20, 30, 40]), spans=(3,)).orderBy("order_date").collect()
    vals = [r.ema_3 for r in got]
    assert vals[0] is None or math.isnan(vals[0])
    assert vals[1:] == [10, 15, 22.5]


def test_sla_buckets(spark):
    ship = spark.createDataFrame([(i, day(10), day(10 + d)) for i, d in enumerate([-1, 4, 5, 9, 10, 61])],
                                 "order_id long, ship_date date, delivery_date date")
    none = spark.createDataFrame([], "order_id long, rating int")
    rets = spark.createDataFrame([], "order_id long")
    got = {r.bucket: r.orders for r in B.sla_impact(ship, none, rets).collect()}
    assert got == {"on_time": 1, "late": 2, "very_late": 1}


def test_expanding_folds(spark):
    d = series(spark, list(range(12)))
    got = FC.expanding_folds(d, k=3, train_end="2030-01-01").where("role = 'test'").collect()
    by_fold = {}
    for r in got:
        by_fold.setdefault(r.fold, []).append((r.order_date - D0).days)
    assert {k: sorted(v) for k, v in by_fold.items()} == {0: [3, 4, 5], 1: [6, 7, 8], 2: [9, 10, 11]}


def test_forecast_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 37.0)],
                               "revenue double, predicted double")
    r = FC.forecast_metrics(df).collect()[0]
    assert r.n == 4 and r.mae == pytest.approx(2.5) and r.rmse == pytest.approx(2.5495, abs=1e-4)
    assert r.r2 == pytest.approx(0.948) and r.wape == pytest.approx(0.1) and r.mape == pytest.approx(11.875)


def test_zone_runs(spark):
    df = spark.createDataFrame([(day(i + 1), z) for i, z in enumerate(["risk", "risk", "neutral", "risk"])],
                               "order_date date, zone string")
    got = sorted((r.zone, (r.run_start - D0).days, (r.run_end - D0).days, r.days)
                 for r in IN.zone_runs(df).collect())
    assert got == [("neutral", 2, 2, 1), ("risk", 0, 1, 2), ("risk", 3, 3, 1)]


def test_global_rank_and_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([np.full(3000, 5.0), rng.normal(size=6000)])
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    ranked = global_rank(df, ["v", "id"], partitions=7).select("rank").collect()
    assert sorted(r.rank for r in ranked) == list(range(1, len(vals) + 1))
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.p: r.value for r in exact_quantiles(df, "v", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
