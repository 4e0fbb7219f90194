"""Streaming jobs run to completion over a shop folder, returning the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import work_dir
from bazaar.sources import ShopTables
from bazaar.streaming.daily_sales import start_daily_sales_stream
from bazaar.streaming.late_deliveries import read_late_deliveries, start_late_delivery_watch
from bazaar.streaming.latest_stock import start_latest_stock_stream


def _files(data_dir: str, name: str) -> str:
    """Pattern for a table that is a single file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def daily_sales_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream every order line of the folder into the daily sales table and return it.

    ``state_dir`` holds the stream checkpoint and the stored table; rerunning
    with the same folder resumes where the last run stopped. By default a new
    folder under the session's checkpoint folder is used.
    """
    root = state_dir or work_dir(spark, "daily-sales")
    t = ShopTables(spark, data_dir)
    q, store = start_daily_sales_stream(spark, _files(data_dir, "order_items"), t["shop_orders"], t["products"],
                                        f"{root}/store", f"{root}/checkpoint")
    q.awaitTermination()
    return store.read(spark)


def latest_stock_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the inventory rows into the latest-snapshot-per-product table and return it."""
    root = state_dir or work_dir(spark, "latest-stock")
    q, store = start_latest_stock_stream(spark, _files(data_dir, "inventory"), f"{root}/store", f"{root}/checkpoint")
    q.awaitTermination()
    return store.read(spark)


def late_delivery_watch(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream all orders and shipments into the list of orders that break the delivery promise."""
    root = state_dir or work_dir(spark, "late-deliveries")
    start_late_delivery_watch(spark, _files(data_dir, "shop_orders"), _files(data_dir, "shipments"),
                              f"{root}/late", f"{root}/checkpoint").awaitTermination()
    return read_late_deliveries(spark, f"{root}/late")
