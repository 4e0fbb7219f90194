"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SHOP = ("products", "customers", "zip_areas", "shop_orders", "order_items", "promotions",
        "payments", "shipments", "product_returns", "reviews", "inventory", "web_traffic")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SHOP:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else x)
                 if not isinstance(x, (int, float)) else (1, float(x)) for x in row)


def frames_equal(spark_df, sql: str, folder: str, rel: float = 1e-6, abs_: float = 1e-6,
                 ignore_order: bool = True) -> tuple[bool, str]:
    """Row count, column names and values (floats within tolerance) must match."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row count {len(got)} vs {len(want)}"
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False)]
    if ignore_order:
        g.sort(key=_key)
        w.sort(key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for j, (x, y) in enumerate(zip(a, b)):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"row {i} col {got.columns[j]}: {x!r} vs {y!r}\n{a}\n{b}"
                continue
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i} col {got.columns[j]}: {x!r} vs {y!r}\n{a}\n{b}"
            elif x != y:
                return False, f"row {i} col {got.columns[j]}: {x!r} vs {y!r}\n{a}\n{b}"
    return True, f"{len(g)} rows match"
