"""Keep each product's latest inventory snapshot current as monthly rows arrive.

Every micro-batch is reduced to one row per product and goes to a store that merges its folders
as batches add up. The current table is the row with the latest ``snapshot_date`` per product
over all batches, so late, repeated and out-of-order rows cannot change a newer result, and a
batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar.sources.schemas import SCHEMAS
from bazaar.streaming.runs import RunStore

COLUMNS = [f.name for f in SCHEMAS["inventory"].fields]


def latest_per_product(rows: DataFrame) -> DataFrame:
    """The row with the latest snapshot date per product (rows sharing both keys are copies)."""
    best = rows.groupBy("product_id").agg(
        F.max_by(F.struct(*COLUMNS), F.col("snapshot_date")).alias("_r"))
    return best.select("_r.*")


class LatestStockStore:
    """The latest rows per product of each batch."""

    def __init__(self, root: str):
        self.latest = RunStore(f"{root.rstrip('/')}/latest", SCHEMAS["inventory"], latest_per_product)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.add(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per product."""
        return self.latest.read(spark)


def start_latest_stock_stream(spark: SparkSession, inventory_dir: str, store_dir: str, checkpoint_dir: str,
                              file_glob: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> tuple[StreamingQuery, LatestStockStore]:
    """Stream inventory files from ``inventory_dir`` into the keyed latest-snapshot table."""
    store = LatestStockStore(store_dir)
    reader = spark.readStream.schema(SCHEMAS["inventory"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(inventory_dir).writeStream
              .foreachBatch(lambda df, bid: store.apply_batch(df, bid))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), store
