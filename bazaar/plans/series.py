"""Daily series and their features, built from the order lines of a shop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import timeseries as TS
from bazaar.operators.cleaning import interaction_features as _interactions
from bazaar.session import work_dir
from bazaar.sources import ShopTables, write_table


def shop_daily_sales(t: ShopTables, keys=()) -> DataFrame:
    return TS.daily_sales(t["order_items"], t["shop_orders"], t["products"], keys)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, units, orders and promoted lines per order day (cancelled orders out)."""
    return shop_daily_sales(ShopTables(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and cyclical features of every order day."""
    return TS.calendar_features(TS.order_days(ShopTables(spark, data_dir)["shop_orders"]))


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday, mega-sale and Tet-season flags of every order day."""
    return TS.event_flags(TS.order_days(ShopTables(spark, data_dir)["shop_orders"]))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday crossed with mega-sale days and month crossed with weekends, per order day."""
    flags = TS.event_flags(TS.order_days(ShopTables(spark, data_dir)["shop_orders"]))
    return _interactions(flags).select("order_date", "weekday_x_mega_sale", "month_x_weekend")


def lunar_new_year_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each order day falls in the lunar-new-year shopping window."""
    return TS.lunar_new_year_flag(TS.order_days(ShopTables(spark, data_dir)["shop_orders"]))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated calendar of thirteen named holidays and sale events with their day windows."""
    return TS.holiday_calendar(ShopTables(spark, data_dir)["shop_orders"])


def active_promotions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions running on each order day."""
    t = ShopTables(spark, data_dir)
    return TS.active_promotions(TS.order_days(t["shop_orders"]), t["promotions"])


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounce rate and session length of each sales day, with the fill rules."""
    t = ShopTables(spark, data_dir)
    return TS.daily_traffic(shop_daily_sales(t), t["web_traffic"])


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and return rate of each sales day, by order date."""
    t = ShopTables(spark, data_dir)
    return TS.daily_returns(shop_daily_sales(t), t["product_returns"], t["shop_orders"])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and cost lags of 1, 7, 30 and 365 rows."""
    return TS.lag_features(shop_daily_sales(ShopTables(spark, data_dir)))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, std, max and min of revenue over the previous 7, 14 and 30 rows."""
    return TS.rolling_features(shop_daily_sales(ShopTables(spark, data_dir)))


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted means of earlier daily revenue for spans 7, 14 and 30."""
    return TS.ema_features(shop_daily_sales(ShopTables(spark, data_dir)))


def daily_profit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross profit, margin, loss-day flag and calendar parts per sales day."""
    return TS.daily_profit_calendar(shop_daily_sales(ShopTables(spark, data_dir)))


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35-column day-grain feature table."""
    t = ShopTables(spark, data_dir)
    return TS.daily_feature_table(shop_daily_sales(t), t["promotions"], t["web_traffic"],
                                  t["product_returns"], t["shop_orders"])


def split_daily_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         train_end: str = "2021-12-31", val_end: str = "2022-06-30") -> DataFrame:
    """Train/val/test labels with the year-ago lag; writes the three sets and verifies them."""
    out = (out_dir or work_dir(spark, "daily-splits")).rstrip("/")
    split = TS.split_daily_features(shop_daily_sales(ShopTables(spark, data_dir)), train_end, val_end)
    write_table(split, f"{out}/daily_split")
    split = spark.read.parquet(f"{out}/daily_split")
    for name in ("train", "val", "test"):
        write_table(split.where(split.split == name), f"{out}/daily_{name}")
    verify_splits(split, train_end, val_end)
    return split


def verify_splits(split: DataFrame, train_end: str, val_end: str) -> DataFrame:
    """Rows, date range and missing lags per split.

    Raises if days repeat, if a split reaches over its boundary date or if a train day lacks its lag.
    """
    summary = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_date").alias("days"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.count_if(F.col("revenue_lag_365").isNull()).alias("missing_lags"))
    after = {"train": "", "val": train_end, "test": val_end}
    until = {"train": train_end, "val": val_end, "test": "9999-12-31"}
    for r in summary.collect():
        if r.rows != r.days:
            raise ValueError(f"the {r.split} split has {r.rows} rows for {r.days} days")
        if not after[r.split] < str(r.first) <= str(r.last) <= until[r.split]:
            raise ValueError(f"the {r.split} split runs from {r.first} to {r.last}, over its boundary")
        if r.split == "train" and r.missing_lags:
            raise ValueError(f"{r.missing_lags} train days lack the year-ago lag")
    return summary
