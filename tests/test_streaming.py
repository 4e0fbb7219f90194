"""The streamed daily table equals the batch one, across a stop and restart."""

import os
import tempfile

from sqlcheck import frames_equal

from bazaar.operators.timeseries import DAILY_SALES_SQL, daily_sales
from bazaar.sources import ShopTables
from bazaar.streaming.daily_sales import start_daily_sales_stream
from bazaar.streaming.late_deliveries import LATE_DELIVERY_WATCH_SQL, read_late_deliveries, start_late_delivery_watch
from bazaar.streaming.latest_stock import start_latest_stock_stream
from bazaar.streaming.runs import RunStore, batches_in_run, live_runs


def _rows(df):
    return sorted((r.order_date, round(r.revenue, 6), round(r.cogs, 6), r.units, r.orders, r.promo_lines)
                  for r in df.collect())


def test_stream_restart_and_late_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = ShopTables(spark, folder)
    items = t["order_items"]
    root = tempfile.mkdtemp(prefix="bazaar-stream-test-")
    src = f"{root}/in"
    # Newest lines first, so later files carry late lines for days already stored.
    parts = items.orderBy(items.order_id.desc()).randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(f"{src}/part{i}")
    glob_dir = f"{src}/*"
    q, store = start_daily_sales_stream(spark, glob_dir, t["shop_orders"], t["products"],
                                        f"{root}/store", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    parts[2].coalesce(1).write.parquet(f"{src}/part2")
    q, store = start_daily_sales_stream(spark, glob_dir, t["shop_orders"], t["products"],
                                        f"{root}/store", f"{root}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = store.read(spark)
    ok, msg = frames_equal(got, DAILY_SALES_SQL, folder)
    assert ok, msg
    batch = spark.read.parquet(f"{src}/part2")
    store.apply_batch(batch, 2, t["shop_orders"], t["products"])
    assert _rows(store.read(spark)) == _rows(daily_sales(items, t["shop_orders"], t["products"]))


def test_latest_stock_ignores_order_and_repeats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    inv = ShopTables(spark, folder)["inventory"]
    root = tempfile.mkdtemp(prefix="bazaar-stock-test-")
    newest_first = inv.orderBy(inv.snapshot_date.desc())
    a, b = newest_first.randomSplit([1.0, 1.0], seed=5)
    a.coalesce(1).write.parquet(f"{root}/in/a")
    b.union(a.limit(20)).coalesce(1).write.parquet(f"{root}/in/b")
    q, store = start_latest_stock_stream(spark, f"{root}/in/*", f"{root}/store", f"{root}/ck",
                                         max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.product_id: r.snapshot_date for r in store.read(spark).collect()}
    want = {r.product_id: r.m for r in inv.groupBy("product_id").agg({"snapshot_date": "max"})
            .withColumnRenamed("max(snapshot_date)", "m").collect()}
    assert got == want
    # A batch that runs again after a stop changes nothing.
    before = sorted(map(str, store.read(spark).collect()))
    store.apply_batch(spark.read.parquet(f"{root}/in/a"), 0)
    store.apply_batch(spark.read.parquet(f"{root}/in/b"), 1)
    assert sorted(map(str, store.read(spark).collect())) == before and len(before) == len(want)


def test_live_runs_hold_each_batch_once():
    for n in range(1, 3000):
        held = [b for run in live_runs(n) for b in range(run, run - batches_in_run(run), -1)]
        assert held == list(range(n, 0, -1))
    assert max(len(live_runs(n)) for n in range(1, 1001)) <= 33


def test_runs_merge_and_replay(spark):
    rows = spark.range(0).withColumnRenamed("id", "v")
    store = RunStore(tempfile.mkdtemp(prefix="bazaar-runs-"), rows.schema, lambda df: df.groupBy().sum("v").toDF("v"))
    assert store.read(spark).collect()[0].v is None
    for batch in [*range(17), 16, 17]:
        store.add(spark.createDataFrame([(10 ** (batch % 9),)], "v bigint"), batch)
    assert store.read(spark).collect()[0].v == sum(10 ** (b % 9) for b in range(18))
    assert spark.read.parquet(f"{store.root}/runs/16").collect()[0].v == sum(10 ** (b % 9) for b in range(16))


def test_daily_sales_of_no_lines(spark, data_root):
    t = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="bazaar-stream-test-")
    t["order_items"].limit(0).write.parquet(f"{root}/in")
    q, store = start_daily_sales_stream(spark, f"{root}/in", t["shop_orders"], t["products"], f"{root}/store", f"{root}/ck")
    q.awaitTermination()
    assert store.read(spark).collect() == []


def test_late_deliveries_in_any_order_and_after_a_restart(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = ShopTables(spark, folder)
    root = tempfile.mkdtemp(prefix="bazaar-late-test-")
    # Old orders ship before new ones are known, and the other way round.
    orders, shipments = t["shop_orders"], t["shipments"]
    middle = orders.approxQuantile("order_id", [0.5], 0.01)[0]

    def deliver(part, first):
        known = orders.order_id < middle if first else orders.order_id >= middle
        sent = shipments.order_id >= middle if first else shipments.order_id < middle
        orders.where(known).coalesce(1).write.parquet(f"{root}/orders/{part}")
        shipments.where(sent).coalesce(1).write.parquet(f"{root}/shipments/{part}")

    def run():
        start_late_delivery_watch(spark, f"{root}/orders/*", f"{root}/shipments/*", f"{root}/late", f"{root}/ck",
                                  max_files_per_trigger=1).awaitTermination()

    deliver("a", True)
    run()
    assert read_late_deliveries(spark, f"{root}/late").count() == 0
    deliver("b", False)
    run()
    run()
    ok, msg = frames_equal(read_late_deliveries(spark, f"{root}/late"), LATE_DELIVERY_WATCH_SQL, folder)
    assert ok, msg
