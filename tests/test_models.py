"""Models on planted or hand-built data: scoring, attribution, decomposition, recursion, SMOTE, curves."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from bazaar.functions.stats import running_totals


def _cond_expectation(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    l, r = tree.left[j], tree.right[j]
    if f in subset:
        return _cond_expectation(tree, x, subset, l if x[f] <= tree.threshold[j] else r)
    return (tree.cover[l] * _cond_expectation(tree, x, subset, l)
            + tree.cover[r] * _cond_expectation(tree, x, subset, r)) / tree.cover[j]


def planted_series(years=3, seed=3):
    rng = np.random.default_rng(seed)
    days = pd.date_range("2019-01-01", periods=365 * years, freq="D")
    t = np.arange(len(days))
    dow = days.dayofweek.to_numpy()
    doy = days.dayofyear.to_numpy()
    y = (1000 + 2.0 * t) * (1 + 0.15 * np.sin(2 * np.pi * dow / 7) + 0.25 * np.sin(2 * np.pi * doy / 365.25))
    spike = (days.month == 11) & (days.day == 11)
    y = y * np.where(spike, 2.5, 1.0) + rng.normal(size=len(days)) * 20
    return days, y, spike


def _on_segment(p, x, y):
    d = y - x
    u = np.dot(p - x, d) / np.dot(d, d)
    return -1e-9 <= u < 1 + 1e-9 and np.allclose(x + u * d, p, atol=1e-9)


def test_running_totals(spark):
    vals = [(i, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(vals, "id long, v double")
    got = sorted((r.id, r.cum_v) for r in running_totals(df, ["id"], ["v"], partitions=5).collect())
    assert [c for _, c in got] == pytest.approx(list(np.cumsum([v for _, v in vals])))
