"""Writing result tables and the forecast file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import round_half_even, safe_div


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``; the default mode replaces a previous result whole."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _floor0(c: Column) -> Column:
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def format_forecast(df: DataFrame, date_col: str = "order_date", revenue_col: str = "revenue",
                    cogs_col: str | None = "cogs") -> DataFrame:
    """Forecast file layout: ``Date`` as yyyy-MM-dd text, values floored at 0 and rounded to 2."""
    cols = [F.date_format(date_col, "yyyy-MM-dd").alias("Date"),
            round_half_even(_floor0(F.col(revenue_col)), 2).alias("Revenue")]
    if cogs_col:
        cols.append(round_half_even(_floor0(F.col(cogs_col)), 2).alias("COGS"))
    return df.select(*cols)


def summarize_forecast_file(spark: SparkSession, path: str, forecast: str) -> DataFrame:
    """One row on a written forecast file: rows, first and last date, means, and COGS / revenue."""
    rows = spark.read.option("header", "true").schema("Date string, Revenue double, COGS double").csv(path)
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.avg("Revenue").alias("mean_revenue"), F.avg("COGS").alias("mean_cogs"),
        safe_div(F.sum("COGS"), F.sum("Revenue")).alias("cogs_ratio")).select(F.lit(forecast).alias("forecast"), "*")
