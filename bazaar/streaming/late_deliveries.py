"""Orders that break the delivery promise, kept current while orders and shipments both stream in.

The two streams are joined on the order, and the join keeps either side until the other comes,
however late. Each order meets its shipment once, so a breach is written once, and the file
sink's log makes a batch count once even if it runs again after a stop. What waits grows with
orders that never ship; the RocksDB state store keeps it on disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions.columns import norm_text
from bazaar.sources.schemas import SCHEMAS

LATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("ship_date", T.DateType()), T.StructField("delivery_date", T.DateType()),
    T.StructField("days", T.IntegerType()), T.StructField("status", T.StringType())])


def late_deliveries(orders: DataFrame, shipments: DataFrame, as_of: str = "2022-12-31", promise_days: int = 5) -> DataFrame:
    """Orders delivered ``promise_days`` or more after shipping, or still under way that long on ``as_of``.

    Works on tables and on streams alike. Cancelled orders and those without a shipment have no row.
    """
    kept = orders.where(norm_text("order_status") != "cancelled").select("order_id", "customer_id")
    days = F.datediff(F.coalesce("delivery_date", F.lit(as_of).cast("date")), "ship_date")
    late = shipments.where(days >= promise_days).select(
        "order_id", "ship_date", "delivery_date", days.alias("days"),
        F.when(F.col("delivery_date").isNull(), "overdue").otherwise("late").alias("status"))
    return kept.join(late, "order_id").select(*LATE_SCHEMA.names)


def start_late_delivery_watch(spark: SparkSession, orders_dir: str, shipments_dir: str, out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              as_of: str = "2022-12-31", promise_days: int = 5) -> StreamingQuery:
    """Stream order and shipment files into the list of broken promises at ``out_dir``.

    Restarting with the same ``checkpoint_dir`` goes on after the last finished batch.
    """
    def stream(name: str, folder: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    late = late_deliveries(stream("shop_orders", orders_dir), stream("shipments", shipments_dir), as_of, promise_days)
    writer = late.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)


def read_late_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current list."""
    return spark.read.schema(LATE_SCHEMA).parquet(out_dir)


LATE_DELIVERY_WATCH_SQL = """
SELECT order_id, customer_id, ship_date, delivery_date,
       (coalesce(delivery_date, DATE '2022-12-31') - ship_date)::int AS days,
       CASE WHEN delivery_date IS NULL THEN 'overdue' ELSE 'late' END AS status
FROM shop_orders JOIN shipments USING (order_id)
WHERE lower(trim(order_status)) <> 'cancelled' AND coalesce(delivery_date, DATE '2022-12-31') - ship_date >= 5
"""
