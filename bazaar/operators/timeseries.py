"""Daily series built from order lines, and their calendar, event and history features.

Every series operator takes ``keys``: the columns that identify a series
(none for the whole shop, ``("category",)`` for one series per category).
Windows are ``partitionBy(*keys).orderBy(order_date)``, so many series run in
parallel, and a series is a daily aggregate whose length is bounded by the
calendar, never by the number of order lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.calendar import (LUNAR_NEW_YEAR, calendar_columns, cyclical_columns,
                                       event_columns, near_any_anchor)
from bazaar.session import ship_package
from bazaar.functions.columns import exact_sum, line_revenue, norm_text, round_half_even, safe_div
from bazaar.functions.parts import dealer

DATE = "order_date"


def _w(keys: Sequence[str] = (), date: str = DATE):
    return Window.partitionBy(*keys).orderBy(date)


def order_days(orders: DataFrame) -> DataFrame:
    """Distinct non-null order dates of all orders, whatever their status."""
    return orders.select(DATE).where(F.col(DATE).isNotNull()).distinct()


def sales_lines(items: DataFrame, orders: DataFrame, products: DataFrame,
                keys: Sequence[str] = ()) -> DataFrame:
    """Lines of non-cancelled orders with their order date, revenue and cost (null cost = 0)."""
    o = orders.where(norm_text("order_status") != "cancelled").select("order_id", DATE)
    p_cols = ["product_id", "cogs", *[k for k in keys if k != DATE]]
    lines = items.join(o, "order_id").join(products.select(*p_cols), "product_id", "left")
    return lines.select(
        DATE, *keys, "order_id", "quantity", "promo_id",
        line_revenue().alias("revenue"),
        (F.col("quantity") * F.coalesce(F.col("cogs"), F.lit(0.0))).alias("cogs"))


def daily_sales(items: DataFrame, orders: DataFrame, products: DataFrame,
                keys: Sequence[str] = ()) -> DataFrame:
    """One row per (series, order day) with sales: revenue, cogs, units, orders, promoted lines."""
    deal = dealer(items, "order_id")
    lines = sales_lines(deal(items), deal(orders), products, keys)
    if keys:
        lines = lines.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else lines.dropna(subset=list(keys))
    return lines.groupBy(*keys, DATE).agg(
        exact_sum("revenue").alias("revenue"),
        exact_sum("cogs").alias("cogs"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count("promo_id").alias("promo_lines"))


def calendar_features(days: DataFrame) -> DataFrame:
    """Calendar parts, period-end flags and cyclical encodings of each day."""
    return days.select(DATE).withColumns(calendar_columns(DATE)).withColumns(cyclical_columns(DATE))


def event_flags(days: DataFrame) -> DataFrame:
    """Public holiday, mega-sale and fixed Tet-season flags of each day."""
    return days.select(DATE).withColumns(event_columns(DATE))


def lunar_new_year_flag(days: DataFrame, anchors=LUNAR_NEW_YEAR, before: int = 14,
                        after: int = 3) -> DataFrame:
    """``is_tet`` = 1 inside the shopping window around any lunar new year."""
    return days.select(DATE, near_any_anchor(DATE, anchors, before, after).alias("is_tet"))


# Named holidays and sale events: (name, month, day, first offset, last offset) in days.
HOLIDAY_RULES = (
    ("new_year", 1, 1, -1, 1),
    ("reunification_day", 4, 30, -1, 0),
    ("labour_day", 5, 1, 0, 1),
    ("national_day", 9, 2, -1, 1),
    ("double_6", 6, 6, -1, 1),
    ("double_7", 7, 7, -1, 1),
    ("double_8", 8, 8, -1, 1),
    ("double_9", 9, 9, -1, 1),
    ("double_10", 10, 10, -1, 1),
    ("double_11", 11, 11, -2, 1),
    ("double_12", 12, 12, -2, 1),
    ("year_end", 12, 31, -3, 0),
)
# Offsets around each lunar new year anchor.
TET_WINDOW = (-7, 3)


def holiday_calendar(orders: DataFrame, last_year: int = 2024, anchors=LUNAR_NEW_YEAR,
                     rules=HOLIDAY_RULES, tet_window=TET_WINDOW,
                     black_friday: tuple[int, int] | None = None) -> DataFrame:
    """One row per (holiday, year, offset) from the first order year to ``last_year``.

    Fixed-date rules are crossed with the years; the lunar new year uses the
    anchor of each year that has one. ``black_friday`` = (first, last offset)
    adds the Friday in 22-28 November as one more event.
    """
    spark = orders.sparkSession
    years = orders.agg(F.year(F.min(DATE)).alias("y0")).select(
        F.explode(F.sequence("y0", F.lit(last_year))).alias("year"))
    fixed = spark.createDataFrame(list(rules), "holiday string, m int, d int, lo int, hi int")
    fixed_days = years.crossJoin(F.broadcast(fixed)).select(
        "holiday", F.make_date("year", "m", "d").alias("anchor"), "lo", "hi")
    tet = spark.createDataFrame(
        [("tet", dt.date.fromisoformat(a), tet_window[0], tet_window[1]) for a in anchors],
        "holiday string, anchor date, lo int, hi int")
    tet = tet.join(F.broadcast(years), F.year("anchor") == F.col("year"), "left_semi")
    rows = fixed_days.unionByName(tet)
    if black_friday:
        nov22 = F.make_date("year", F.lit(11), F.lit(22))
        friday = F.date_add(nov22, F.pmod(F.lit(4) - F.weekday(nov22), F.lit(7)))
        rows = rows.unionByName(years.select(F.lit("black_friday").alias("holiday"), friday.alias("anchor"),
                                             F.lit(black_friday[0]).alias("lo"), F.lit(black_friday[1]).alias("hi")))
    return rows.select("holiday", "anchor", F.explode(F.sequence("lo", "hi")).alias("offset_days")) \
        .withColumn("event_date", F.date_add("anchor", F.col("offset_days")))


def active_promotions(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Promotions with ``start_date <= day <= end_date`` per day; 0 when none.

    Promotions are a fixed, small table, so the interval join is a broadcast
    nested-loop join against the (bounded) set of days.
    """
    p = promotions.select("start_date", "end_date").where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    j = days.select(DATE).join(
        F.broadcast(p), (F.col(DATE) >= F.col("start_date")) & (F.col(DATE) <= F.col("end_date")), "left")
    return j.groupBy(DATE).agg(F.count("start_date").alias("active_promos"))


def traffic_per_day(traffic: DataFrame) -> DataFrame:
    """Sessions summed, bounce and duration averaged per date; repeated (date, source) rows once."""
    t = traffic.dropDuplicates(["date", "traffic_source"])
    return t.groupBy(F.col("date").alias(DATE)).agg(
        F.sum("sessions").alias("sessions"),
        F.avg("bounce_rate").alias("bounce_rate"),
        F.avg("avg_session_duration_sec").alias("avg_session_duration_sec"))


def daily_traffic(daily: DataFrame, traffic: DataFrame) -> DataFrame:
    """Traffic of each sales day: missing sessions 0, missing bounce the median of the sales days."""
    j = daily.select(DATE).join(traffic_per_day(traffic), DATE, "left")
    # The median is over sales days, a bounded set, so an exact percentile is cheap.
    med = j.agg(F.median("bounce_rate").alias("_med"))
    return j.crossJoin(F.broadcast(med)).select(
        DATE, F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("bounce_rate", "_med").alias("bounce_rate"), "avg_session_duration_sec")


def daily_returns(daily: DataFrame, returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returned units by the order date of the returned orders, and returns / max(units, 1)."""
    r = returns.select("order_id", "return_quantity").join(orders.select("order_id", DATE), "order_id") \
        .groupBy(DATE).agg(F.sum("return_quantity").alias("_ret"))
    j = daily.select(DATE, "units").join(r, DATE, "left")
    ret = F.coalesce("_ret", F.lit(0)).cast("bigint")
    return j.select(DATE, ret.alias("returns"),
                    round_half_even(ret / F.greatest(F.col("units"), F.lit(1)), 4).alias("return_rate"))


def lag_features(daily: DataFrame, cols: Sequence[str] = ("revenue", "cogs"),
                 lags: Sequence[int] = (1, 7, 30), unfilled: Sequence[int] = (365,),
                 keys: Sequence[str] = ()) -> DataFrame:
    """Row lags; the first k rows of a back-filled lag take the series' first value."""
    unfilled = (unfilled,) if isinstance(unfilled, int) else tuple(unfilled)
    w = _w(keys)
    first = Window.partitionBy(*keys).orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    out = {}
    for c in cols:
        for k in lags:
            out[f"{c}_lag_{k}"] = F.coalesce(F.lag(c, k).over(w), F.first(c).over(first)).cast("double")
        for k in unfilled:
            out[f"{c}_lag_{k}"] = F.lag(c, k).over(w).cast("double")
    order = [f"{c}_lag_{k}" for c in cols for k in sorted(set(lags) | set(unfilled))]
    return daily.select(*keys, DATE, *[out[n].alias(n) for n in order])


def rolling_features(daily: DataFrame, col: str = "revenue", windows: Sequence[int] = (7, 14, 30),
                     keys: Sequence[str] = ()) -> DataFrame:
    """Mean, sample std, max and min of up to ``w`` previous rows, the current row excluded."""
    cols = []
    for w in windows:
        frame = Window.partitionBy(*keys).orderBy(DATE).rowsBetween(-w, -1)
        cols += [F.avg(col).over(frame).alias(f"roll_mean_{w}"),
                 F.stddev_samp(col).over(frame).alias(f"roll_std_{w}"),
                 F.max(col).over(frame).cast("double").alias(f"roll_max_{w}"),
                 F.min(col).over(frame).cast("double").alias(f"roll_min_{w}")]
    return daily.select(*keys, DATE, *cols)


def _ema_scan(values: np.ndarray, alpha: float) -> np.ndarray:
    out = np.full(len(values), np.nan)
    if len(values) > 1:
        e = values[0]
        out[1] = e
        for t in range(2, len(values)):
            e = alpha * values[t - 1] + (1 - alpha) * e
            out[t] = e
    return out


def ema_features(daily: DataFrame, col: str = "revenue", spans: Sequence[int] = (7, 14, 30),
                 keys: Sequence[str] = ()) -> DataFrame:
    """Exponentially weighted means of earlier rows: e1 = y0, et = a*y(t-1) + (1-a)*e(t-1).

    The recursion is a sequential scan, so each series is one ``applyInPandas``
    group; a series holds one row per day, so a group stays small.
    """
    ship_package(daily.sparkSession)
    names = [f"ema_{s}" for s in spans]
    key_fields = [daily.schema[k] for k in keys]
    schema = T.StructType([*key_fields, T.StructField(DATE, T.DateType()),
                           *[T.StructField(n, T.DoubleType()) for n in names]])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        y = pdf[col].astype("float64").to_numpy()
        out = pdf[[*keys, DATE]].copy()
        for s, n in zip(spans, names):
            out[n] = _ema_scan(y, 2.0 / (s + 1.0))
        return out

    src = daily.select(*keys, DATE, col)
    if keys:
        return src.groupBy(*keys).applyInPandas(scan, schema)
    # A single series is one group: one row per day, so it stays small.
    return src.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(
        lambda pdf: scan(pdf.drop(columns="_series")), schema)


def daily_profit_calendar(daily: DataFrame) -> DataFrame:
    """Gross profit, margin rate (4 decimals), loss-day flag and calendar parts per sales day."""
    gp = F.col("revenue") - F.col("cogs")
    return daily.select(
        DATE, "revenue", "cogs", gp.alias("gross_profit"),
        round_half_even(safe_div(gp, F.col("revenue")), 4).alias("margin_rate"),
        (F.col("cogs") > F.col("revenue")).cast("int").alias("cogs_exceeds_revenue"),
        F.year(DATE).alias("year"), F.month(DATE).alias("month"), F.quarter(DATE).alias("quarter"),
        F.weekday(DATE).alias("weekday"), (F.weekday(DATE) >= 5).cast("int").alias("is_weekend"))


def daily_feature_table(daily: DataFrame, promotions: DataFrame, traffic: DataFrame,
                        returns: DataFrame, orders: DataFrame) -> DataFrame:
    """The 35-column day-grain table used by the forecasting models.

    Daily sales, active promotions, calendar parts, holiday, mega-sale and Tet
    flags, traffic, revenue and cost lags (1, 7, 30 back-filled; 365 unfilled),
    rolling means of revenue and sessions over the previous 7 and 30 rows, and
    returns by order date. All window columns share one sort of the series.
    """
    cal = calendar_columns(DATE)
    ev = event_columns(DATE)
    base = (daily.join(active_promotions(daily, promotions), DATE, "left")
            .join(daily_traffic(daily, traffic), DATE, "left")
            .join(daily_returns(daily, returns, orders), DATE, "left"))
    w = _w()
    first = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)

    def lag(c: str, k: int) -> Column:
        return F.coalesce(F.lag(c, k).over(w), F.first(c).over(first)).cast("double")

    def prev(n: int):
        return Window.orderBy(DATE).rowsBetween(-n, -1)

    return base.select(
        DATE, "revenue", "cogs", "units", "orders", "promo_lines",
        F.coalesce("active_promos", F.lit(0)).alias("active_promos"),
        cal["year"].alias("year"), cal["quarter"].alias("quarter"), cal["month"].alias("month"),
        cal["iso_week"].alias("iso_week"), cal["day"].alias("day"), cal["weekday"].alias("weekday"),
        cal["day_of_year"].alias("day_of_year"), cal["is_weekend"].alias("is_weekend"),
        ev["is_holiday"].alias("is_holiday"), ev["is_mega_sale"].alias("is_mega_sale"),
        near_any_anchor(DATE).alias("is_tet"),
        "sessions", "bounce_rate", "avg_session_duration_sec",
        lag("revenue", 1).alias("revenue_lag_1"), lag("revenue", 7).alias("revenue_lag_7"),
        lag("revenue", 30).alias("revenue_lag_30"),
        F.lag("revenue", 365).over(w).cast("double").alias("revenue_lag_365"),
        lag("cogs", 1).alias("cogs_lag_1"), lag("cogs", 7).alias("cogs_lag_7"),
        lag("cogs", 30).alias("cogs_lag_30"),
        F.lag("cogs", 365).over(w).cast("double").alias("cogs_lag_365"),
        F.avg("revenue").over(prev(7)).alias("revenue_roll_mean_7"),
        F.avg("revenue").over(prev(30)).alias("revenue_roll_mean_30"),
        F.avg("sessions").over(prev(7)).alias("sessions_roll_mean_7"),
        F.avg("sessions").over(prev(30)).alias("sessions_roll_mean_30"),
        "returns", "return_rate")


def split_daily_features(daily: DataFrame, train_end: str = "2021-12-31",
                         val_end: str = "2022-06-30", keys: Sequence[str] = ()) -> DataFrame:
    """Label days train/val/test and handle the year-ago lag as the splits require.

    Train rows without a 365-row lag are dropped; val and test take the mean
    lag of the kept train rows where theirs is missing.
    """
    lagged = daily.select(*keys, DATE, "revenue",
                          F.lag("revenue", 365).over(_w(keys)).cast("double").alias("revenue_lag_365"))
    split = (F.when(F.col(DATE) <= F.lit(train_end).cast("date"), "train")
             .when(F.col(DATE) <= F.lit(val_end).cast("date"), "val").otherwise("test"))
    lagged = lagged.withColumn("split", split)
    kept = lagged.where((F.col("split") != "train") | F.col("revenue_lag_365").isNotNull())
    fill = kept.where(F.col("split") == "train").groupBy(*keys).agg(
        F.avg("revenue_lag_365").alias("_fill"))
    j = kept.join(F.broadcast(fill), list(keys), "left") if keys else kept.crossJoin(F.broadcast(fill))
    return j.select(*keys, DATE, "split", "revenue",
                    F.coalesce("revenue_lag_365", "_fill").alias("revenue_lag_365"))


DAILY_SALES_CTE = """
daily AS (
  SELECT o.order_date, sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0)) AS revenue,
         sum(i.quantity * coalesce(p.cogs, 0.0)) AS cogs, sum(i.quantity) AS units,
         count(DISTINCT i.order_id) AS orders, count(i.promo_id) AS promo_lines
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
  WHERE lower(trim(o.order_status)) <> 'cancelled'
  GROUP BY o.order_date)"""

DAILY_SALES_SQL = "WITH " + DAILY_SALES_CTE + "\nSELECT * FROM daily"

CALENDAR_FEATURES_SQL = """
SELECT order_date, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       month(order_date)::INT AS month, weekofyear(order_date)::INT AS iso_week,
       day(order_date)::INT AS day, (isodow(order_date) - 1)::INT AS weekday,
       dayofyear(order_date)::INT AS day_of_year, (isodow(order_date) >= 6)::INT AS is_weekend,
       (day(order_date) = 1)::INT AS is_month_start,
       (order_date = last_day(order_date))::INT AS is_month_end,
       (order_date = last_day(order_date) AND month(order_date) IN (3, 6, 9, 12))::INT AS is_quarter_end,
       (month(order_date) = 12 AND day(order_date) = 31)::INT AS is_year_end,
       sin((isodow(order_date) - 1) * 2 * pi() / 7) AS weekday_sin,
       cos((isodow(order_date) - 1) * 2 * pi() / 7) AS weekday_cos,
       sin(dayofyear(order_date) * 2 * pi() / 365.25) AS doy_sin,
       cos(dayofyear(order_date) * 2 * pi() / 365.25) AS doy_cos,
       sin(month(order_date) * 2 * pi() / 12) AS month_sin,
       cos(month(order_date) * 2 * pi() / 12) AS month_cos
FROM (SELECT DISTINCT order_date FROM shop_orders WHERE order_date IS NOT NULL)"""

EVENT_FLAGS_SQL = """
SELECT order_date,
  ((month(order_date), day(order_date)) IN ((1, 1), (4, 30), (5, 1), (9, 2)))::INT AS is_holiday,
  (month(order_date) = 11 AND day(order_date) = 11)::INT AS is_double_11,
  (month(order_date) = 12 AND day(order_date) = 12)::INT AS is_double_12,
  (month(order_date) = 11 AND day(order_date) BETWEEN 22 AND 28 AND isodow(order_date) = 5)::INT AS is_black_friday,
  ((month(order_date) = 11 AND day(order_date) = 11) OR (month(order_date) = 12 AND day(order_date) = 12)
    OR (month(order_date) = 11 AND day(order_date) BETWEEN 22 AND 28 AND isodow(order_date) = 5))::INT AS is_mega_sale,
  ((month(order_date) = 1 AND day(order_date) >= 15) OR (month(order_date) = 2 AND day(order_date) <= 28))::INT AS is_tet_season
FROM (SELECT DISTINCT order_date FROM shop_orders WHERE order_date IS NOT NULL)"""

LUNAR_NEW_YEAR_FLAG_SQL = """
SELECT order_date, (EXISTS (SELECT 1 FROM (SELECT unnest([""" + ", ".join(
    f"DATE '{a}'" for a in LUNAR_NEW_YEAR) + """]) AS a) x
        WHERE order_date BETWEEN a - 14 AND a + 3))::INT AS is_tet
FROM (SELECT DISTINCT order_date FROM shop_orders WHERE order_date IS NOT NULL)"""

HOLIDAY_CALENDAR_SQL = """
WITH years AS (SELECT unnest(generate_series(year(min(order_date)), 2024)) AS y FROM shop_orders),
rules(holiday, m, d, lo, hi) AS (VALUES """ + ", ".join(
    f"('{n}', {m}, {d}, {lo}, {hi})" for n, m, d, lo, hi in HOLIDAY_RULES) + """),
anchors AS (
  SELECT holiday, make_date(y::BIGINT, m, d) AS anchor, lo, hi FROM years, rules
  UNION ALL
  SELECT 'tet', a, -7, 3 FROM (SELECT unnest([""" + ", ".join(
    f"DATE '{a}'" for a in LUNAR_NEW_YEAR) + """]) AS a) WHERE year(a) IN (SELECT y FROM years))
SELECT holiday, anchor, CAST(o AS INTEGER) AS offset_days, CAST(anchor + CAST(o AS INTEGER) AS DATE) AS event_date
FROM (SELECT holiday, anchor, unnest(generate_series(lo, hi)) AS o FROM anchors)"""

ACTIVE_PROMOTIONS_PER_DAY_SQL = """
SELECT d.order_date, count(p.promo_id) AS active_promos
FROM (SELECT DISTINCT order_date FROM shop_orders WHERE order_date IS NOT NULL) d
LEFT JOIN promotions p ON d.order_date BETWEEN p.start_date AND p.end_date
GROUP BY d.order_date"""

DAILY_TRAFFIC_SQL = "WITH " + DAILY_SALES_CTE + """,
t AS (SELECT date, sum(sessions) AS sessions, avg(bounce_rate) AS bounce_rate,
             avg(avg_session_duration_sec) AS dur
      FROM (SELECT DISTINCT ON (date, traffic_source) * FROM web_traffic) GROUP BY date),
j AS (SELECT d.order_date, t.sessions, t.bounce_rate, t.dur FROM daily d LEFT JOIN t ON d.order_date = t.date)
SELECT order_date, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
       coalesce(bounce_rate, (SELECT median(bounce_rate) FROM j)) AS bounce_rate,
       dur AS avg_session_duration_sec
FROM j"""

DAILY_RETURNS_SQL = "WITH " + DAILY_SALES_CTE + """,
r AS (SELECT o.order_date, sum(r.return_quantity) AS ret FROM product_returns r
      JOIN shop_orders o ON r.order_id = o.order_id GROUP BY o.order_date)
SELECT d.order_date, CAST(coalesce(r.ret, 0) AS BIGINT) AS returns,
       round_even(coalesce(r.ret, 0) / greatest(d.units, 1) * 10000, 0) / 10000 AS return_rate
FROM daily d LEFT JOIN r ON d.order_date = r.order_date"""

LAG_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT order_date,
  coalesce(lag(revenue, 1) OVER w, first_value(revenue) OVER w)::DOUBLE AS revenue_lag_1,
  coalesce(lag(revenue, 7) OVER w, first_value(revenue) OVER w)::DOUBLE AS revenue_lag_7,
  coalesce(lag(revenue, 30) OVER w, first_value(revenue) OVER w)::DOUBLE AS revenue_lag_30,
  lag(revenue, 365) OVER w::DOUBLE AS revenue_lag_365,
  coalesce(lag(cogs, 1) OVER w, first_value(cogs) OVER w)::DOUBLE AS cogs_lag_1,
  coalesce(lag(cogs, 7) OVER w, first_value(cogs) OVER w)::DOUBLE AS cogs_lag_7,
  coalesce(lag(cogs, 30) OVER w, first_value(cogs) OVER w)::DOUBLE AS cogs_lag_30,
  lag(cogs, 365) OVER w::DOUBLE AS cogs_lag_365
FROM daily WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ROLLING_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + "\nSELECT order_date, " + ", ".join(
    f"avg(revenue) OVER w{w} AS roll_mean_{w}, stddev_samp(revenue) OVER w{w} AS roll_std_{w}, "
    f"max(revenue) OVER w{w} AS roll_max_{w}, min(revenue) OVER w{w} AS roll_min_{w}"
    for w in (7, 14, 30)) + "\nFROM daily WINDOW " + ", ".join(
    f"w{w} AS (ORDER BY order_date ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)" for w in (7, 14, 30))

DAILY_PROFIT_CALENDAR_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT order_date, revenue, cogs, revenue - cogs AS gross_profit,
       round_even((revenue - cogs) / nullif(revenue, 0) * 10000, 0) / 10000 AS margin_rate,
       (cogs > revenue)::INT AS cogs_exceeds_revenue, year(order_date)::INT AS year,
       month(order_date)::INT AS month, quarter(order_date)::INT AS quarter,
       (isodow(order_date) - 1)::INT AS weekday, (isodow(order_date) >= 6)::INT AS is_weekend
FROM daily"""

SPLIT_DAILY_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + """,
l AS (SELECT order_date, revenue, lag(revenue, 365) OVER (ORDER BY order_date)::DOUBLE AS lag365,
             CASE WHEN order_date <= DATE '2021-12-31' THEN 'train'
                  WHEN order_date <= DATE '2022-06-30' THEN 'val' ELSE 'test' END AS split
      FROM daily),
k AS (SELECT * FROM l WHERE split <> 'train' OR lag365 IS NOT NULL)
SELECT order_date, split, revenue,
       coalesce(lag365, (SELECT avg(lag365) FROM k WHERE split = 'train')) AS revenue_lag_365
FROM k"""
