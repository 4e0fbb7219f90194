"""Ranks, audits, CSV input and streams on awkward tables built for these tests."""

import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaar.functions.stats import global_rank
from bazaar.plans.streams import daily_sales_stream
from bazaar.sources.tables import read_table


def test_ranks_are_exact_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).withColumn("v", F.col("id") % 3).checkpoint()
        r = global_rank(rows, ["v"])
        got = r.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(got) == (200_000, 1, 200_000)
        assert r.groupBy("v").agg(F.max("rank").alias("m")).orderBy("v").first().m == 66_667
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_csv_columns_are_read_by_name(spark, data_root, tmp_path):
    zips = spark.read.parquet(os.path.join(data_root, "sf0.001", "zip_areas.parquet"))
    zips.select("region", "zip", "district", "city").write.option("header", True).csv(f"{tmp_path}/zip_areas.csv")
    assert read_table(spark, str(tmp_path), "zip_areas", "csv").exceptAll(zips).count() == 0


def test_stream_reads_tables_of_part_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("products", "shop_orders", "order_items"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    parts, single = (daily_sales_stream(spark, d).agg(F.sum("units"), F.sum("orders")).first() for d in (str(tmp_path), source))
    assert parts == single
