"""Diagnostics of a daily series or forecast: bands, outlooks, momentum zones and YoY change.

Inputs are daily aggregates (one row per day and series), so the windows here
sort a bounded number of rows per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import safe_div
from bazaar.functions.ranking import flag_first
from bazaar.operators.forecast import _BASE_CTE
from bazaar.operators.timeseries import DAILY_SALES_CTE

DATE = "order_date"


def trend_band(daily: DataFrame, col: str = "revenue", before: int = 15, after: int = 14,
               keys: Sequence[str] = ()) -> DataFrame:
    """Centred rolling mean +/- one sample standard deviation (0 for a one-row window)."""
    w = Window.partitionBy(*keys).orderBy(DATE).rowsBetween(-before, after)
    mean = F.avg(col).over(w)
    std = F.coalesce(F.stddev_samp(col).over(w), F.lit(0.0))
    return daily.select(*keys, DATE, col, mean.alias("roll_mean"), std.alias("roll_std")) \
        .withColumns({"upper": F.col("roll_mean") + F.col("roll_std"),
                      "lower": F.col("roll_mean") - F.col("roll_std")})


def monthly_outlook(daily: DataFrame, col: str = "revenue") -> DataFrame:
    """Mean daily value per (year, month); peak and trough calendar month by the mean over years."""
    ym = daily.groupBy(F.year(DATE).alias("year"), F.month(DATE).alias("month")).agg(
        F.avg(col).alias("mean_daily"))
    by_month = ym.groupBy("month").agg(F.avg("mean_daily").alias("_mm"))
    by_month = flag_first(by_month, [F.desc("_mm"), F.asc("month")], "is_peak_month")
    by_month = flag_first(by_month, [F.asc("_mm"), F.asc("month")], "is_trough_month")
    return ym.join(F.broadcast(by_month.drop("_mm")), "month").select(
        "year", "month", "mean_daily", "is_peak_month", "is_trough_month")


def period_growth(fc: DataFrame, a: tuple[str, str] = ("2023-01-01", "2023-06-30"),
                  b: tuple[str, str] = ("2023-07-01", "2023-12-31"), col: str = "Revenue",
                  date: str = "Date") -> DataFrame:
    """% change of the mean between two periods; 0 unless the first mean is positive."""
    d = F.to_date(date)
    in_a = d.between(F.lit(a[0]).cast("date"), F.lit(a[1]).cast("date"))
    in_b = d.between(F.lit(b[0]).cast("date"), F.lit(b[1]).cast("date"))
    g = fc.agg(F.avg(F.when(in_a, F.col(col))).alias("mean_a"), F.avg(F.when(in_b, F.col(col))).alias("mean_b"))
    return g.withColumn("growth_pct", F.when(
        F.col("mean_a") > 0, (F.col("mean_b") - F.col("mean_a")) / F.col("mean_a") * 100.0).otherwise(0.0))


def momentum_volatility(daily: DataFrame, col: str = "revenue", window: int = 30,
                        min_rows: int = 5, keys: Sequence[str] = ()) -> DataFrame:
    """Trailing mean and std (at least ``min_rows`` rows), momentum over ``window`` rows, volatility, zone."""
    order = Window.partitionBy(*keys).orderBy(DATE)
    w = order.rowsBetween(-(window - 1), 0)
    enough = F.count(col).over(w) >= min_rows
    mean = F.when(enough, F.avg(col).over(w))
    std = F.when(enough, F.coalesce(F.stddev_samp(col).over(w), F.lit(0.0)))
    s = daily.select(*keys, DATE, mean.alias("roll_mean"), std.alias("roll_std"))
    earlier = F.lag("roll_mean", window).over(order)
    s = s.select("*", safe_div((F.col("roll_mean") - earlier) * 100.0, earlier).alias("momentum"),
                 safe_div(F.col("roll_std") * 100.0, F.col("roll_mean")).alias("volatility"))
    return s.withColumn("zone", risk_zone())


def risk_zone(momentum: str = "momentum", volatility: str = "volatility"):
    """risk: momentum < -5 and volatility > 30; opportunity: > 5 and < 25; else neutral."""
    m, v = F.col(momentum), F.col(volatility)
    return (F.when((m < -5) & (v > 30), "risk").when((m > 5) & (v < 25), "opportunity")
            .otherwise("neutral"))


def zone_runs(zones: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive rows with the same zone (gaps and islands)."""
    w = Window.partitionBy(*keys).orderBy(DATE)
    changed = F.coalesce(F.col("zone") != F.lag("zone").over(w), F.lit(True)).cast("int")
    runs = zones.select(*keys, DATE, "zone", changed.alias("_c")) \
        .withColumn("_run", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run", "zone").agg(
        F.min(DATE).alias("run_start"), F.max(DATE).alias("run_end"),
        F.count(F.lit(1)).alias("days")).drop("_run")


def indicator_summary(mv: DataFrame) -> DataFrame:
    """Per zone: days, share, first and last date, momentum extremes and mean volatility."""
    g = mv.groupBy("zone").agg(
        F.count(F.lit(1)).alias("days"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
        F.max("momentum").alias("max_momentum"), F.min("momentum").alias("min_momentum"),
        F.avg("volatility").alias("avg_volatility"))
    return g.select("zone", "days", (F.col("days") * 100.0 / F.sum("days").over(Window.partitionBy()))
                    .alias("share_pct"), "first_date", "last_date", "max_momentum", "min_momentum",
                    "avg_volatility")


def daily_yoy(fc: DataFrame, history: DataFrame, smooth: int = 14, min_values: int = 3) -> DataFrame:
    """Change on the same month and day a year earlier (actual history, else forecast).

    29 February has no prior. The smoothed value is the mean of the non-null
    changes over this and the previous ``smooth - 1`` forecast rows.
    """
    f = fc.select(F.to_date("Date").alias(DATE), F.col("Revenue").alias("revenue"))
    known = history.select(DATE, F.col("revenue").alias("_v")).unionByName(
        f.select(DATE, F.col("revenue").alias("_v"))).join(
        history.select(DATE).withColumn("_actual", F.lit(1)), DATE, "left")
    prior = known.groupBy((F.year(DATE) + 1).alias("_y"), F.month(DATE).alias("_m"),
                          F.dayofmonth(DATE).alias("_d")).agg(
        F.max_by("_v", F.coalesce("_actual", F.lit(0))).alias("prior"))
    j = f.withColumns({"_y": F.year(DATE), "_m": F.month(DATE), "_d": F.dayofmonth(DATE)}) \
        .join(prior, ["_y", "_m", "_d"], "left")
    yoy = safe_div((F.col("revenue") - F.col("prior")) * 100.0, F.col("prior"))
    j = j.select(DATE, "revenue", "prior", yoy.alias("yoy_pct"))
    w = Window.orderBy(DATE).rowsBetween(-(smooth - 1), 0)
    return j.withColumn("yoy_smooth", F.when(F.count("yoy_pct").over(w) >= min_values,
                                             F.avg("yoy_pct").over(w)))


def weekday_comparison(fc: DataFrame, history: DataFrame, since: str = "2022-01-01") -> DataFrame:
    """Mean forecast and recent-history revenue per weekday, % change and the best forecast weekday."""
    f = fc.groupBy(F.weekday(F.to_date("Date")).alias("weekday")).agg(F.avg("Revenue").alias("forecast_mean"))
    h = history.where(F.col(DATE) >= F.lit(since).cast("date")).groupBy(
        F.weekday(DATE).alias("weekday")).agg(F.avg("revenue").alias("history_mean"))
    j = f.join(h, "weekday", "full")
    j = j.withColumn("change_pct", safe_div((F.col("forecast_mean") - F.col("history_mean")) * 100.0,
                                            F.col("history_mean")))
    return flag_first(j, [F.desc_nulls_last("forecast_mean"), F.asc("weekday")], "is_best")


TREND_BAND_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT order_date, revenue, avg(revenue) OVER w AS roll_mean, coalesce(stddev_samp(revenue) OVER w, 0.0) AS roll_std,
       avg(revenue) OVER w + coalesce(stddev_samp(revenue) OVER w, 0.0) AS upper,
       avg(revenue) OVER w - coalesce(stddev_samp(revenue) OVER w, 0.0) AS lower
FROM daily WINDOW w AS (ORDER BY order_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)"""

MONTHLY_OUTLOOK_SQL = "WITH " + DAILY_SALES_CTE + """,
ym AS (SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, avg(revenue) AS mean_daily FROM daily GROUP BY 1, 2),
mm AS (SELECT month, avg(mean_daily) AS v FROM ym GROUP BY 1),
fl AS (SELECT month, row_number() OVER (ORDER BY v DESC, month) = 1 AS p, row_number() OVER (ORDER BY v, month) = 1 AS t FROM mm)
SELECT year, ym.month, mean_daily, p AS is_peak_month, t AS is_trough_month FROM ym JOIN fl ON ym.month = fl.month"""

MOMENTUM_CTE = """,
mv0 AS (SELECT order_date,
          CASE WHEN count(revenue) OVER w >= 5 THEN avg(revenue) OVER w END AS roll_mean,
          CASE WHEN count(revenue) OVER w >= 5 THEN coalesce(stddev_samp(revenue) OVER w, 0.0) END AS roll_std
        FROM daily WINDOW w AS (ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
mv1 AS (SELECT order_date, roll_mean, roll_std,
          (roll_mean - lag(roll_mean, 30) OVER (ORDER BY order_date)) * 100.0 / nullif(lag(roll_mean, 30) OVER (ORDER BY order_date), 0) AS momentum,
          roll_std * 100.0 / nullif(roll_mean, 0) AS volatility FROM mv0),
mv AS (SELECT *, CASE WHEN momentum < -5 AND volatility > 30 THEN 'risk'
                      WHEN momentum > 5 AND volatility < 25 THEN 'opportunity' ELSE 'neutral' END AS zone FROM mv1)"""

MOMENTUM_VOLATILITY_SQL = "WITH " + DAILY_SALES_CTE + MOMENTUM_CTE + "\nSELECT * FROM mv"

RISK_ZONE_RUNS_SQL = "WITH " + DAILY_SALES_CTE + MOMENTUM_CTE + """,
c AS (SELECT order_date, zone, CASE WHEN zone = lag(zone) OVER (ORDER BY order_date) THEN 0 ELSE 1 END AS ch FROM mv),
r AS (SELECT *, sum(ch) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c)
SELECT zone, min(order_date) AS run_start, max(order_date) AS run_end, count(*) AS days FROM r GROUP BY run, zone"""

INDICATOR_SUMMARY_SQL = "WITH " + DAILY_SALES_CTE + MOMENTUM_CTE + """
SELECT zone, count(*) AS days, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct, min(order_date) AS first_date,
       max(order_date) AS last_date, max(momentum) AS max_momentum, min(momentum) AS min_momentum,
       avg(volatility) AS avg_volatility
FROM mv GROUP BY zone"""

PERIOD_GROWTH_SQL = "WITH " + _BASE_CTE + """,
a AS (SELECT avg(revenue) FILTER (WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30') AS mean_a,
             avg(revenue) FILTER (WHERE order_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31') AS mean_b FROM fc)
SELECT mean_a, mean_b, CASE WHEN mean_a > 0 THEN (mean_b - mean_a) / mean_a * 100 ELSE 0.0 END AS growth_pct FROM a"""

DAILY_YOY_SQL = "WITH " + _BASE_CTE + """,
known AS (SELECT order_date, revenue AS v FROM daily UNION ALL SELECT order_date, revenue FROM fc),
j AS (SELECT f.order_date, f.revenue, k.v AS prior FROM fc f LEFT JOIN known k
        ON year(k.order_date) + 1 = year(f.order_date) AND month(k.order_date) = month(f.order_date)
       AND day(k.order_date) = day(f.order_date)),
y AS (SELECT *, (revenue - prior) * 100.0 / nullif(prior, 0) AS yoy_pct FROM j)
SELECT order_date, revenue, prior, yoy_pct,
       CASE WHEN count(yoy_pct) OVER w >= 3 THEN avg(yoy_pct) OVER w END AS yoy_smooth
FROM y WINDOW w AS (ORDER BY order_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

WEEKDAY_COMPARISON_SQL = "WITH " + _BASE_CTE + """,
f AS (SELECT (isodow(order_date) - 1)::INT AS weekday, avg(revenue) AS forecast_mean FROM fc GROUP BY 1),
h AS (SELECT (isodow(order_date) - 1)::INT AS weekday, avg(revenue) AS history_mean FROM daily
      WHERE order_date >= DATE '2022-01-01' GROUP BY 1),
j AS (SELECT coalesce(f.weekday, h.weekday) AS weekday, forecast_mean, history_mean,
             (forecast_mean - history_mean) * 100.0 / nullif(history_mean, 0) AS change_pct
      FROM f FULL JOIN h ON f.weekday = h.weekday)
SELECT *, row_number() OVER (ORDER BY forecast_mean DESC NULLS LAST, weekday) = 1 AS is_best FROM j"""
