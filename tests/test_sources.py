"""Loading with declared schemas: CSV input, absent tables reported, missing columns failing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.operators import forecast as FC
from bazaar.plans.series import shop_daily_sales
from bazaar.sources import ShopTables, load_report
from bazaar.sources.tables import MissingColumnError, read_table


def test_report_absent_tables_and_read_csv(spark, data_root):
    src = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    folder = tempfile.mkdtemp(prefix="bazaar-load-test-")
    src["products"].write.option("header", "true").csv(f"{folder}/products.csv")
    report = {r.table_name: r for r in load_report(spark, folder, fmt="csv").collect()}
    assert report["products"].present and report["products"].row_count == src["products"].count()
    assert not report["shop_orders"].present and report["shop_orders"].row_count is None
    back = read_table(spark, folder, "products", fmt="csv")
    assert back.schema == src["products"].schema
    assert back.exceptAll(src["products"]).count() == 0


def test_missing_declared_column_fails(spark, data_root):
    src = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    folder = tempfile.mkdtemp(prefix="bazaar-load-test-")
    src["promotions"].drop("promo_channel").write.parquet(f"{folder}/promotions.parquet")
    with pytest.raises(MissingColumnError):
        read_table(spark, folder, "promotions")


def test_robust_scale_round_trip(spark, data_root):
    daily = shop_daily_sales(ShopTables(spark, os.path.join(data_root, "sf0.001")))
    back = FC.robust_unscale(FC.robust_scale(daily), daily)
    j = back.join(daily.select("order_date", F.col("revenue").alias("r0"), F.col("units").alias("u0")), "order_date")
    worst = j.agg(F.max(F.abs(F.col("revenue") - F.col("r0"))), F.max(F.abs(F.col("units") - F.col("u0")))).first()
    assert worst[0] < 1e-6 and worst[1] < 1e-6
