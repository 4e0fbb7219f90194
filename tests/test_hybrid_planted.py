"""The hybrid forecast on planted shop tables with a real trend, seasons and sale spikes."""

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from bazaar.plans import models as PM
from bazaar.sources.schemas import SCHEMAS


def planted_shop(spark, folder):
    # Made-up shop for the test: one order a day whose line value follows a planted signal.
    rng = np.random.default_rng(11)
    days = pd.date_range("2019-01-01", "2022-12-31", freq="D")
    t = np.arange(len(days))
    dow, doy = days.dayofweek.to_numpy(), days.dayofyear.to_numpy()
    signal = (5000 + 3 * t) * (1 + 0.2 * np.sin(2 * np.pi * dow / 7) + 0.3 * np.sin(2 * np.pi * doy / 365.25))
    spike = ((days.month == 11) & (days.day == 11)) | ((days.month == 12) & (days.day == 12))
    value = signal * np.where(spike, 2.0, 1.0) * (1 + rng.normal(0, 0.05, len(days)))
    n = len(days)
    frames = {
        "products": [(1, "p", "Casual", "s", "M", "red", 100.0, 60.0)],
        "shop_orders": [(i, d.date(), 1, 1, "delivered", "card", "mobile", "app") for i, d in enumerate(days)],
        "order_items": [(i, 1, 1, float(v), None, None, None) for i, v in enumerate(value)],
        "promotions": [("PR-2000-01", "old", "percentage", 10.0, dt.date(2000, 1, 1), dt.date(2000, 1, 5),
                        None, "online", 0, 0.0)],
        "web_traffic": [(d.date(), "direct", 100, 0.4, 60.0) for d in days],
    }
    for name, rows in frames.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return n


def test_hybrid_backtest_beats_naive_on_planted_signal(spark):
    folder = tempfile.mkdtemp(prefix="bazaar-planted-")
    planted_shop(spark, folder)
    rows = {r.model: r for r in PM.hybrid_backtest(spark, folder).collect()}
    hybrid, naive = rows["hybrid"], rows["same_day_364_earlier"]
    assert hybrid.wape < 0.20
    assert hybrid.wape < naive.wape
