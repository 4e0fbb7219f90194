"""Keep the daily sales table current while order lines arrive as a stream.

Each micro-batch is reduced to per-day partial sums and the distinct (day, order) pairs it saw,
which go to stores that merge their folders as batches add up. A batch replayed after a failure
replaces its own output instead of adding to it, and the stream's checkpoint gives every batch a
stable id and input. Only the months a batch touched are recomputed (partition-pruned reads) and
overwritten in the stored daily table, so a late line for an old day rewrites that month alone.
Months, not days, are the partition unit so a batch writes at most one folder per calendar month.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaar.operators.timeseries import sales_lines
from bazaar.sources.schemas import SCHEMAS
from bazaar.streaming.runs import RunStore

DAILY_SCHEMA = T.StructType([
    T.StructField("revenue", T.DoubleType()), T.StructField("cogs", T.DoubleType()),
    T.StructField("units", T.LongType()), T.StructField("orders", T.LongType()),
    T.StructField("promo_lines", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("month", T.IntegerType())])
DAY_SUMS = T.StructType([f for f in DAILY_SCHEMA.fields if f.name != "orders"])
DAY_ORDERS = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("order_id", T.LongType()),
                           T.StructField("month", T.IntegerType())])


def _month(c: str = "order_date"):
    return (F.year(c) * 100 + F.month(c)).cast("int")


def _sum_days(sums: DataFrame) -> DataFrame:
    return sums.groupBy("month", "order_date").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "cogs", "units", "promo_lines")]).select(*DAY_SUMS.names)


class DailySalesStore:
    """Folders holding the partial results and the current daily table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.sums = RunStore(f"{self.root}/day_sums", DAY_SUMS, _sum_days, ["month"])
        self.orders = RunStore(f"{self.root}/day_orders", DAY_ORDERS, DataFrame.distinct, ["month"])
        self.daily = f"{self.root}/daily"

    def apply_batch(self, batch: DataFrame, batch_id: int, orders: DataFrame, products: DataFrame) -> None:
        spark = batch.sparkSession
        lines = sales_lines(batch, orders, products).withColumn("month", _month()).persist()
        try:
            months = [r[0] for r in lines.select("month").distinct().collect()]
            self.sums.add(lines.groupBy("month", "order_date").agg(
                F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"), F.sum("quantity").alias("units"),
                F.count("promo_id").alias("promo_lines")), batch_id)
            self.orders.add(lines.select("month", "order_date", "order_id").distinct(), batch_id)
        finally:
            lines.unpersist()
        touched = F.col("month").isin(months)
        d = self.sums.read(spark, batch_id).where(touched)
        o = self.orders.read(spark, batch_id).where(touched).groupBy("month", "order_date").agg(
            F.count(F.lit(1)).alias("orders"))
        (d.join(o, ["month", "order_date"]).select(*DAILY_SCHEMA.names).repartition("month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.daily))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current daily table (``order_date, revenue, cogs, units, orders, promo_lines``), empty before any line."""
        try:
            stored = spark.read.schema(DAILY_SCHEMA).parquet(self.daily)
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            stored = spark.createDataFrame([], DAILY_SCHEMA)
        return stored.select("order_date", "revenue", "cogs", "units", "orders", "promo_lines")


def start_daily_sales_stream(spark: SparkSession, items_dir: str, orders: DataFrame, products: DataFrame,
                             store_dir: str, checkpoint_dir: str, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> tuple[StreamingQuery, DailySalesStore]:
    """Start the stream of order-line files in ``items_dir`` into the store at ``store_dir``.

    ``orders`` and ``products`` are reference tables joined to every batch.
    Restarting with the same ``checkpoint_dir`` resumes after the last
    committed batch.
    """
    store = DailySalesStore(store_dir)
    reader = spark.readStream.schema(SCHEMAS["order_items"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(items_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: store.apply_batch(df, bid, orders, products))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), store
