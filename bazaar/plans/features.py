"""Forecast baselines, diagnostics and machine-learning feature tables over a shop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import features as FE
from bazaar.operators import forecast as FC
from bazaar.operators import indicators as IN
from bazaar.operators import matrix as MX
from bazaar.plans.series import shop_daily_sales
from bazaar.session import work_dir
from bazaar.sources import ShopTables, write_table

SNAPSHOT = "2021-12-31"


def _history(spark: SparkSession, data_dir: str, keys=()) -> DataFrame:
    return shop_daily_sales(ShopTables(spark, data_dir), keys)


def _baseline(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    history = _history(spark, data_dir)
    return FC.as_forecast_file(FC.seasonal_baseline(history)), history


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """548 days of revenue and COGS from base-year level, yearly growth and a day-of-year profile.

    Writes the forecast file (CSV with a header) and returns the forecast.
    """
    out = (out_dir or work_dir(spark, "baseline-forecast")).rstrip("/")
    fc, _ = _baseline(spark, data_dir)
    fc = fc.checkpoint()
    write_table(fc.coalesce(1), f"{out}/seasonal_baseline_forecast", fmt="csv")
    return fc


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal baseline for every product category at once."""
    daily = _history(spark, data_dir, keys=("category",))
    return FC.seasonal_baseline(daily, measures=("revenue",), keys=("category",))


def weekday_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline forecast tilted by the historical weekday pattern."""
    fc, history = _baseline(spark, data_dir)
    return FC.weekday_adjust(fc.select("Date", "Revenue"), history)


def cogs_from_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast COGS from the weekday-adjusted revenue and monthly median cost ratios."""
    fc, history = _baseline(spark, data_dir)
    return FC.cogs_from_revenue(FC.weekday_adjust(fc.select("Date", "Revenue"), history), history)


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 548-day future spine with calendar, events and expected traffic."""
    return FC.future_frame(ShopTables(spark, data_dir)["web_traffic"])


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous sales day's revenue as the prediction."""
    return FC.naive_forecast(_history(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str, start: str = "2022-01-01",
                     end: str = "2022-06-30") -> DataFrame:
    """Accuracy of the naive forecast on the first half of 2022."""
    nf = FC.naive_forecast(_history(spark, data_dir))
    nf = nf.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return FC.forecast_metrics(nf)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and units scaled by train median and IQR."""
    return FC.robust_scale(_history(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five time-ordered folds of the training days."""
    return FC.expanding_folds(_history(spark, data_dir))


def trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 30-row mean of daily revenue with a one-std band."""
    return IN.trend_band(_history(spark, data_dir))


def monthly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue per year and month, peak and trough months marked."""
    return IN.monthly_outlook(_history(spark, data_dir))


def momentum_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing momentum, volatility and zone of daily revenue."""
    return IN.momentum_volatility(_history(spark, data_dir))


def risk_zone_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive runs of days sharing a momentum zone."""
    return IN.zone_runs(momentum_volatility(spark, data_dir))


def indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, share, dates and momentum figures per zone."""
    return IN.indicator_summary(momentum_volatility(spark, data_dir))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in mean forecast revenue from the first to the second half of 2023."""
    fc, _ = _baseline(spark, data_dir)
    return IN.period_growth(fc)


def daily_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each forecast day and its 14-row smoothing."""
    fc, history = _baseline(spark, data_dir)
    return IN.daily_yoy(fc, history)


def weekday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast against recent history per weekday, best forecast weekday marked."""
    fc, history = _baseline(spark, data_dir)
    return IN.weekday_comparison(fc, history)


def customer_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      snapshot: str = SNAPSHOT) -> DataFrame:
    """Customer features to the snapshot and the repeat-purchase label.

    Writes the customer feature table after checking that no recency is negative.
    """
    out = (out_dir or work_dir(spark, "customer-snapshot")).rstrip("/")
    t = ShopTables(spark, data_dir)
    snap = FE.customer_snapshot(t["order_items"], t["shop_orders"], snapshot).checkpoint()
    FE.check_recency(snap)
    write_table(snap, f"{out}/customer_snapshot")
    return snap


def customer_experience(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Rating, return and profile features of each snapshot customer."""
    t = ShopTables(spark, data_dir)
    snap = FE.customer_snapshot(t["order_items"], t["shop_orders"], snapshot)
    return FE.customer_experience(snap, t["shop_orders"], t["reviews"], t["product_returns"],
                                  t["customers"], t["zip_areas"], snapshot)


def target_mean_encoding(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Region and channel encoded as the mean spend of customers sharing them."""
    t = ShopTables(spark, data_dir)
    snap = FE.customer_snapshot(t["order_items"], t["shop_orders"], snapshot)
    exp = FE.customer_experience(snap, t["shop_orders"], t["reviews"], t["product_returns"],
                                 t["customers"], t["zip_areas"], snapshot)
    return FE.target_mean_encoding(snap.join(exp, "customer_id"))


def one_hot_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group and gender dummies of each snapshot customer, first levels dropped."""
    exp = customer_experience(spark, data_dir).checkpoint()
    return FE.one_hot(exp, {"age_group": "age_", "gender": "gender_"})


def customer_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train/test split of snapshot customers by recency; writes the train and test files."""
    out = (out_dir or work_dir(spark, "customer-split")).rstrip("/")
    t = ShopTables(spark, data_dir)
    split = FE.customer_split(FE.customer_snapshot(t["order_items"], t["shop_orders"], SNAPSHOT)).checkpoint()
    for name in ("train", "test"):
        write_table(split.where(F.col("split") == name), f"{out}/customers_{name}")
    return split


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-stratified, shuffled folds of the snapshot customers."""
    t = ShopTables(spark, data_dir)
    return FE.stratified_folds(FE.customer_snapshot(t["order_items"], t["shop_orders"], SNAPSHOT))


def product_stockout_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product feature table with the thirty-day stockout label; writes the table."""
    out = (out_dir or work_dir(spark, "product-features")).rstrip("/")
    t = ShopTables(spark, data_dir)
    write_table(FE.product_stockout_features(t["inventory"], t["products"]), f"{out}/product_features")
    return spark.read.parquet(f"{out}/product_features")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance and positive-class weight of the customer and product tables."""
    t = ShopTables(spark, data_dir)
    return FE.class_balance({"customer": FE.customer_snapshot(t["order_items"], t["shop_orders"], SNAPSHOT),
                             "product": FE.product_stockout_features(t["inventory"], t["products"])})


def sample_rows(spark: SparkSession, data_dir: str, n: int = 800, seed: int = 42) -> DataFrame:
    """A repeatable sample of 800 products."""
    return FE.sample_rows(ShopTables(spark, data_dir)["products"], n, "product_id", seed)


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric-mean yearly growth of revenue and COGS over the complete years."""
    return FC.annual_growth(_history(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-year profile of revenue and COGS relative to each year's daily mean."""
    return FC.seasonal_profile(_history(spark, data_dir))


def baseline_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal baseline back-cast on 2021 and 2022 beside actual daily revenue and COGS."""
    return FC.baseline_backcast(_history(spark, data_dir))


def baseline_backcast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R-squared, WAPE and MAPE of the back-cast revenue per year."""
    bc = baseline_backcast(spark, data_dir)
    return FC.forecast_metrics(bc, "actual_revenue", "revenue", keys=("backcast_year",))


def forecast_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            train_end: str = "2021-12-31", val_end: str = "2022-06-30") -> DataFrame:
    """46 numeric features per sales day without gaps, and the day's split; saves the fitted gap filler."""
    out = (out_dir or work_dir(spark, "feature-matrix")).rstrip("/")
    t = ShopTables(spark, data_dir)
    days = MX.matrix_days(shop_daily_sales(t).checkpoint(), t["promotions"], t["web_traffic"])
    matrix, filler = MX.forecast_feature_matrix(days, train_end, val_end)
    filler.write().overwrite().save(f"{out}/gap_filler")
    return matrix
