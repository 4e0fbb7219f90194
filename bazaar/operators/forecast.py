"""Baseline forecasts, forecast post-processing, accuracy metrics and time-ordered folds.

All series operators accept ``keys`` so one plan forecasts many series (for
example one per category) in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.calendar import calendar_columns, event_columns, near_any_anchor
from bazaar.functions.columns import floor_at, round_half_even, safe_div
from bazaar.operators.timeseries import DAILY_SALES_CTE, traffic_per_day

DATE = "order_date"
HORIZON_START, HORIZON_END = "2023-01-01", "2024-07-01"


def date_spine(spark, start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(DATE))


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    return left.join(right, list(keys), how) if keys else left.crossJoin(right)


def seasonal_baseline(daily: DataFrame, measures: Sequence[str] = ("revenue", "cogs"),
                      keys: Sequence[str] = (), first_year: int = 2013, base_year: int = 2022,
                      start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Base-year daily level x geometric-mean yearly growth ^ years ahead x day-of-year profile.

    growth = exp(mean(log(total(y) / total(y-1)))) over complete years after
    ``first_year`` (ratios on a zero base skipped; 1 when none); the profile of
    (month, day) is the mean over years of value / that year's mean daily value,
    1 where a day never sold. Values are floored at 0 and rounded to 2 decimals.
    Returns ``(*keys, order_date, *measures)``.
    """
    d = daily.select(*keys, DATE, *measures).withColumns({
        "_y": F.year(DATE), "_m": F.month(DATE), "_d": F.dayofmonth(DATE)})
    yearly = d.where(F.col("_y").between(first_year, base_year)).groupBy(*keys, "_y").agg(
        *[F.sum(m).alias(f"_t_{m}") for m in measures])
    prev = yearly.select(*keys, (F.col("_y") + 1).alias("_y"),
                         *[F.col(f"_t_{m}").alias(f"_p_{m}") for m in measures])
    ratios = yearly.where(F.col("_y") > first_year).join(prev, [*keys, "_y"])
    growth = ratios.groupBy(*keys).agg(*[
        F.exp(F.avg(F.ln(F.when(F.col(f"_p_{m}") != 0, F.col(f"_t_{m}") / F.col(f"_p_{m}"))))).alias(f"_g_{m}")
        for m in measures])
    base = yearly.where(F.col("_y") == base_year).select(
        *keys, *[(F.col(f"_t_{m}") / 365.0).alias(f"_b_{m}") for m in measures])
    year_mean = d.groupBy(*keys, "_y").agg(*[F.avg(m).alias(f"_ym_{m}") for m in measures])
    profile = d.join(year_mean, [*keys, "_y"]).groupBy(*keys, "_m", "_d").agg(*[
        F.avg(safe_div(F.col(m), F.col(f"_ym_{m}"))).alias(f"_pr_{m}") for m in measures])
    spine = date_spine(daily.sparkSession, start, end).withColumns({
        "_y": F.year(DATE), "_m": F.month(DATE), "_d": F.dayofmonth(DATE)})
    if keys:
        spine = daily.select(*keys).distinct().crossJoin(spine)
    j = spine.join(profile, [*keys, "_m", "_d"], "left")
    j = _join_keys(j, base, keys)
    j = _join_keys(j, growth, keys)
    out = []
    for m in measures:
        g = F.coalesce(F.col(f"_g_{m}"), F.lit(1.0))
        v = F.col(f"_b_{m}") * F.pow(g, (F.col("_y") - base_year).cast("double")) \
            * F.coalesce(F.col(f"_pr_{m}"), F.lit(1.0))
        out.append(round_half_even(floor_at(v, 0.0), 2).alias(m))
    return j.select(*keys, DATE, *out)


def as_forecast_file(fc: DataFrame, revenue: str = "revenue", cogs: str | None = "cogs") -> DataFrame:
    """``Date`` as yyyy-MM-dd text with ``Revenue`` (and ``COGS``)."""
    cols = [F.date_format(DATE, "yyyy-MM-dd").alias("Date"), F.col(revenue).alias("Revenue")]
    if cogs:
        cols.append(F.col(cogs).alias("COGS"))
    return fc.select(*cols)


def weekday_adjust(fc: DataFrame, history: DataFrame, w: float = 0.1) -> DataFrame:
    """Tilt ``Revenue`` by the history's weekday pattern: x (1 - w + w * s(weekday)), 2 decimals."""
    wd = history.groupBy(F.weekday(DATE).alias("_wd")).agg(F.avg("revenue").alias("_wm"))
    s = wd.select("_wd", safe_div(F.col("_wm"), F.avg("_wm").over(Window.partitionBy())).alias("_s"))
    f = fc.withColumn("_wd", F.weekday(F.to_date("Date")))
    j = f.join(F.broadcast(s), "_wd", "left")
    factor = F.lit(1.0 - w) + F.lit(w) * F.coalesce(F.col("_s"), F.lit(1.0))
    return j.select("Date", round_half_even(F.col("Revenue") * factor, 2).alias("Revenue"))


def cogs_from_revenue(fc: DataFrame, history: DataFrame, default_ratio: float = 0.875) -> DataFrame:
    """COGS = Revenue x the calendar month's median historical cogs / revenue (2 decimals).

    A month holds a bounded number of days, so the exact median per month is cheap.
    """
    ratio = history.where(F.col("revenue") > 0).groupBy(F.month(DATE).alias("_m")).agg(
        F.median(F.col("cogs") / F.col("revenue")).alias("_r"))
    f = fc.withColumn("_m", F.month(F.to_date("Date")))
    j = f.join(F.broadcast(ratio), "_m", "left")
    r = F.coalesce(F.col("_r"), F.lit(default_ratio))
    return j.select("Date", "Revenue", round_half_even(F.col("Revenue") * r, 2).alias("COGS"))


def future_frame(traffic: DataFrame, start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Future date spine with calendar and event features, no promotions and expected traffic.

    Sessions: historical mean by (month, weekday), else the overall mean; bounce:
    mean of daily means by month, else the overall mean.
    """
    hist = traffic_per_day(traffic).withColumns({"_m": F.month(DATE), "_wd": F.weekday(DATE)})
    by_mw = hist.groupBy("_m", "_wd").agg(F.avg("sessions").alias("_s_mw"))
    by_m = hist.groupBy("_m").agg(F.avg("bounce_rate").alias("_b_m"))
    overall = hist.agg(F.avg("sessions").alias("_s_all"), F.avg("bounce_rate").alias("_b_all"))
    cal, ev = calendar_columns(DATE), event_columns(DATE)
    spine = date_spine(traffic.sparkSession, start, end).withColumns({
        "_m": F.month(DATE), "_wd": F.weekday(DATE)})
    j = spine.join(F.broadcast(by_mw), ["_m", "_wd"], "left").join(F.broadcast(by_m), "_m", "left") \
        .crossJoin(F.broadcast(overall))
    return j.select(
        DATE, cal["month"].alias("month"), cal["weekday"].alias("weekday"),
        cal["day_of_year"].alias("day_of_year"), cal["is_weekend"].alias("is_weekend"),
        ev["is_holiday"].alias("is_holiday"), ev["is_mega_sale"].alias("is_mega_sale"),
        near_any_anchor(DATE).alias("is_tet"), F.lit(0).alias("active_promos"),
        F.coalesce("_s_mw", "_s_all").cast("double").alias("sessions"),
        F.coalesce("_b_m", "_b_all").alias("bounce_rate"))


def naive_forecast(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Predict each day's revenue as the previous sales day's revenue."""
    w = Window.partitionBy(*keys).orderBy(DATE)
    return daily.select(*keys, DATE, "revenue", F.lag("revenue").over(w).alias("predicted"))


def forecast_metrics(pairs: DataFrame, actual: str = "revenue", predicted: str = "predicted",
                     keys: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE, R-squared, WAPE and MAPE over rows where both sides are present."""
    p = pairs.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(predicted) - F.col(actual)
    mean_a = F.avg(actual).over(Window.partitionBy(*keys))
    p = p.select(*keys, F.col(actual).alias("_a"), e.alias("_e"), (F.col(actual) - mean_a).alias("_d"))
    return p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(F.col("_e") * F.col("_e")),
                                   F.sum(F.col("_d") * F.col("_d")))).alias("r2"),
        F.try_divide(F.sum(F.abs("_e")), F.sum(F.abs("_a"))).alias("wape"),
        (F.avg(F.when(F.col("_a") != 0, F.abs("_e") / F.abs("_a"))) * 100.0).alias("mape"))


def robust_scale(daily: DataFrame, cols: Sequence[str] = ("revenue", "cogs", "units"),
                 train_end: str = "2021-12-31", keys: Sequence[str] = ()) -> DataFrame:
    """(x - train median) / train IQR (1 when the IQR is 0) for every row.

    Train rows are days of a series, a bounded set, so exact percentiles are cheap.
    """
    train = daily.where(F.col(DATE) <= F.lit(train_end).cast("date"))
    stats = train.groupBy(*keys).agg(*[
        e for c in cols for e in (
            F.percentile(c, 0.5).alias(f"_med_{c}"),
            (F.percentile(c, 0.75) - F.percentile(c, 0.25)).alias(f"_iqr_{c}"))])
    j = _join_keys(daily, F.broadcast(stats), keys)
    return j.select(*keys, DATE, *[
        ((F.col(c) - F.col(f"_med_{c}"))
         / F.when(F.col(f"_iqr_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_iqr_{c}"))).alias(f"{c}_scaled")
        for c in cols])


def robust_unscale(scaled: DataFrame, daily: DataFrame, cols: Sequence[str] = ("revenue", "cogs", "units"),
                   train_end: str = "2021-12-31", keys: Sequence[str] = ()) -> DataFrame:
    """Inverse of ``robust_scale``: x = x_scaled * IQR + median with the same train statistics."""
    train = daily.where(F.col(DATE) <= F.lit(train_end).cast("date"))
    stats = train.groupBy(*keys).agg(*[
        e for c in cols for e in (
            F.percentile(c, 0.5).alias(f"_med_{c}"),
            (F.percentile(c, 0.75) - F.percentile(c, 0.25)).alias(f"_iqr_{c}"))])
    j = _join_keys(scaled, F.broadcast(stats), keys)
    return j.select(*keys, DATE, *[
        (F.col(f"{c}_scaled") * F.when(F.col(f"_iqr_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_iqr_{c}"))
         + F.col(f"_med_{c}")).alias(c) for c in cols])


def expanding_folds(daily: DataFrame, k: int = 5, train_end: str = "2021-12-31",
                    keys: Sequence[str] = ()) -> DataFrame:
    """Fold i tests rows n-(k-i)b .. n-(k-i-1)b-1 (b = n div (k+1)) and trains on all earlier rows."""
    d = daily.where(F.col(DATE) <= F.lit(train_end).cast("date")).select(*keys, DATE)
    w = Window.partitionBy(*keys).orderBy(DATE)
    d = d.select(*keys, DATE, (F.row_number().over(w) - 1).alias("_r"),
                 F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))
    folds = daily.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    j = d.crossJoin(F.broadcast(folds))
    b = F.floor(F.col("_n") / (k + 1))
    lo = F.col("_n") - (F.lit(k) - F.col("fold")) * b
    hi = F.col("_n") - (F.lit(k) - F.col("fold") - 1) * b - 1
    role = F.when(F.col("_r") < lo, "train").when(F.col("_r") <= hi, "test")
    return j.select(*keys, "fold", DATE, role.alias("role")).where(F.col("role").isNotNull())


def weekday_mean(df: DataFrame, value: str, name: str) -> DataFrame:
    return df.groupBy(F.weekday(DATE).alias("weekday")).agg(F.avg(value).alias(name))


_BASE_CTE = DAILY_SALES_CTE + """,
yr AS (SELECT year(order_date) AS y, sum(revenue) AS tr, sum(cogs) AS tc FROM daily
       WHERE year(order_date) BETWEEN 2013 AND 2022 GROUP BY 1),
g AS (SELECT coalesce(exp(avg(ln(CASE WHEN p.tr <> 0 THEN c.tr / p.tr END))), 1.0) AS gr,
             coalesce(exp(avg(ln(CASE WHEN p.tc <> 0 THEN c.tc / p.tc END))), 1.0) AS gc
      FROM yr c JOIN yr p ON c.y = p.y + 1 WHERE c.y > 2013),
b AS (SELECT tr / 365.0 AS br, tc / 365.0 AS bc FROM yr WHERE y = 2022),
ym AS (SELECT year(order_date) AS y, avg(revenue) AS mr, avg(cogs) AS mc FROM daily GROUP BY 1),
pr AS (SELECT month(order_date) AS m, day(order_date) AS d, avg(revenue / nullif(mr, 0)) AS pr,
              avg(cogs / nullif(mc, 0)) AS pc FROM daily JOIN ym ON year(order_date) = ym.y GROUP BY 1, 2),
sp AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS order_date),
fc AS (SELECT sp.order_date,
         round_even(greatest(br * pow(gr, year(sp.order_date) - 2022) * coalesce(pr.pr, 1.0), 0) * 100, 0) / 100 AS revenue,
         round_even(greatest(bc * pow(gc, year(sp.order_date) - 2022) * coalesce(pr.pc, 1.0), 0) * 100, 0) / 100 AS cogs
       FROM sp LEFT JOIN pr ON month(sp.order_date) = pr.m AND day(sp.order_date) = pr.d, g, b)"""

SEASONAL_BASELINE_FORECAST_SQL = "WITH " + _BASE_CTE + """
SELECT strftime(order_date, '%Y-%m-%d') AS Date, revenue AS Revenue, cogs AS COGS FROM fc"""

WEEKDAY_ADJUST_CTE = """,
wd AS (SELECT isodow(order_date) - 1 AS wd, avg(revenue) AS wm FROM daily GROUP BY 1),
s AS (SELECT wd, wm / avg(wm) OVER () AS s FROM wd),
adj AS (SELECT fc.order_date, round_even(fc.revenue * (0.9 + 0.1 * coalesce(s.s, 1.0)) * 100, 0) / 100 AS revenue
        FROM fc LEFT JOIN s ON isodow(fc.order_date) - 1 = s.wd)"""

WEEKDAY_ADJUST_SQL = "WITH " + _BASE_CTE + WEEKDAY_ADJUST_CTE + """
SELECT strftime(order_date, '%Y-%m-%d') AS Date, revenue AS Revenue FROM adj"""

COGS_FROM_REVENUE_SQL = "WITH " + _BASE_CTE + WEEKDAY_ADJUST_CTE + """,
r AS (SELECT month(order_date) AS m, median(cogs / revenue) AS r FROM daily WHERE revenue > 0 GROUP BY 1)
SELECT strftime(order_date, '%Y-%m-%d') AS Date, revenue AS Revenue,
       round_even(revenue * coalesce(r.r, 0.875) * 100, 0) / 100 AS COGS
FROM adj LEFT JOIN r ON month(adj.order_date) = r.m"""

NAIVE_FORECAST_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT order_date, revenue, lag(revenue) OVER (ORDER BY order_date) AS predicted FROM daily"""

FORECAST_METRICS_SQL = "WITH " + DAILY_SALES_CTE + """,
p AS (SELECT * FROM (SELECT order_date, revenue AS a, lag(revenue) OVER (ORDER BY order_date) AS f FROM daily)
      WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' AND a IS NOT NULL AND f IS NOT NULL)
SELECT count(*) AS n, avg(abs(f - a)) AS mae, sqrt(avg((f - a) * (f - a))) AS rmse,
       1 - sum((f - a) * (f - a)) / nullif(sum((a - (SELECT avg(a) FROM p)) * (a - (SELECT avg(a) FROM p))), 0) AS r2,
       sum(abs(f - a)) / nullif(sum(abs(a)), 0) AS wape,
       avg(CASE WHEN a <> 0 THEN abs(f - a) / abs(a) END) * 100 AS mape
FROM p"""

ROBUST_SCALE_SQL = "WITH " + DAILY_SALES_CTE + """,
s AS (SELECT quantile_cont(revenue, 0.5) AS mr, quantile_cont(revenue, 0.75) - quantile_cont(revenue, 0.25) AS ir,
             quantile_cont(cogs, 0.5) AS mc, quantile_cont(cogs, 0.75) - quantile_cont(cogs, 0.25) AS ic,
             quantile_cont(units, 0.5) AS mu, quantile_cont(units, 0.75) - quantile_cont(units, 0.25) AS iu
      FROM daily WHERE order_date <= DATE '2021-12-31')
SELECT order_date, (revenue - mr) / CASE WHEN ir = 0 THEN 1 ELSE ir END AS revenue_scaled,
       (cogs - mc) / CASE WHEN ic = 0 THEN 1 ELSE ic END AS cogs_scaled,
       (units - mu) / CASE WHEN iu = 0 THEN 1 ELSE iu END AS units_scaled
FROM daily, s"""

EXPANDING_FOLDS_SQL = "WITH " + DAILY_SALES_CTE + """,
r AS (SELECT order_date, row_number() OVER (ORDER BY order_date) - 1 AS r, count(*) OVER () AS n
      FROM daily WHERE order_date <= DATE '2021-12-31'),
x AS (SELECT CAST(f.i AS INTEGER) AS fold, order_date, r, n, n // 6 AS b FROM r, range(5) f(i))
SELECT fold, order_date, CASE WHEN r < n - (5 - fold) * b THEN 'train' ELSE 'test' END AS role
FROM x WHERE r <= n - (5 - fold - 1) * b - 1"""

FUTURE_FRAME_SQL = """
WITH t AS (SELECT date, sum(sessions) AS sessions, avg(bounce_rate) AS bounce
           FROM (SELECT DISTINCT ON (date, traffic_source) * FROM web_traffic) GROUP BY date),
mw AS (SELECT month(date) AS m, isodow(date) - 1 AS wd, avg(sessions) AS s FROM t GROUP BY 1, 2),
mb AS (SELECT month(date) AS m, avg(bounce) AS b FROM t GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT d AS order_date, month(d)::INT AS month, (isodow(d) - 1)::INT AS weekday, dayofyear(d)::INT AS day_of_year,
       (isodow(d) >= 6)::INT AS is_weekend,
       ((month(d), day(d)) IN ((1, 1), (4, 30), (5, 1), (9, 2)))::INT AS is_holiday,
       ((month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 12)
        OR (month(d) = 11 AND day(d) BETWEEN 22 AND 28 AND isodow(d) = 5))::INT AS is_mega_sale,
       (d BETWEEN DATE '2023-01-22' - 14 AND DATE '2023-01-22' + 3 OR d BETWEEN DATE '2024-02-10' - 14 AND DATE '2024-02-10' + 3)::INT AS is_tet,
       0 AS active_promos, CAST(coalesce(mw.s, (SELECT avg(sessions) FROM t)) AS DOUBLE) AS sessions,
       coalesce(mb.b, (SELECT avg(bounce) FROM t)) AS bounce_rate
FROM sp LEFT JOIN mw ON month(d) = mw.m AND isodow(d) - 1 = mw.wd LEFT JOIN mb ON month(d) = mb.m"""

CATEGORY_REVENUE_FORECAST_SQL = """
WITH daily AS (
  SELECT p.category, o.order_date, sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0.0)) AS revenue
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id
  WHERE lower(trim(o.order_status)) <> 'cancelled' AND p.category IS NOT NULL GROUP BY 1, 2),
yr AS (SELECT category, year(order_date) AS y, sum(revenue) AS tr FROM daily WHERE year(order_date) BETWEEN 2013 AND 2022 GROUP BY 1, 2),
g AS (SELECT c.category, exp(avg(ln(CASE WHEN p.tr <> 0 THEN c.tr / p.tr END))) AS gr
      FROM yr c JOIN yr p ON c.category = p.category AND c.y = p.y + 1 WHERE c.y > 2013 GROUP BY 1),
b AS (SELECT category, tr / 365.0 AS br FROM yr WHERE y = 2022),
ym AS (SELECT category, year(order_date) AS y, avg(revenue) AS mr FROM daily GROUP BY 1, 2),
pr AS (SELECT d.category, month(order_date) AS m, day(order_date) AS d, avg(revenue / nullif(mr, 0)) AS pr
       FROM daily d JOIN ym ON d.category = ym.category AND year(order_date) = ym.y GROUP BY 1, 2, 3),
sp AS (SELECT DISTINCT category, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS order_date FROM daily)
SELECT sp.category, sp.order_date,
       round_even(greatest(br * pow(coalesce(gr, 1.0), year(sp.order_date) - 2022) * coalesce(pr.pr, 1.0), 0) * 100, 0) / 100 AS revenue
FROM sp LEFT JOIN pr ON sp.category = pr.category AND month(sp.order_date) = pr.m AND day(sp.order_date) = pr.d
LEFT JOIN b ON sp.category = b.category LEFT JOIN g ON sp.category = g.category"""


def annual_growth(daily: DataFrame, measures: Sequence[str] = ("revenue", "cogs"), keys: Sequence[str] = (),
                  first_year: int = 2013, last_year: int = 2022) -> DataFrame:
    """Geometric mean of year-on-year total ratios over complete years (zero bases skipped, 1 if none)."""
    y = daily.where(F.year(DATE).between(first_year, last_year)).groupBy(*keys, F.year(DATE).alias("_y")).agg(
        *[F.sum(m).alias(m) for m in measures])
    prev = y.select(*keys, (F.col("_y") + 1).alias("_y"), *[F.col(m).alias(f"_p_{m}") for m in measures])
    r = y.join(prev, [*keys, "_y"])
    g = r.groupBy(*keys).agg(*[F.exp(F.avg(F.ln(F.when(F.col(f"_p_{m}") != 0, F.col(m) / F.col(f"_p_{m}")))))
                               .alias(f"growth_{m}") for m in measures])
    return g.select(*keys, *[F.coalesce(f"growth_{m}", F.lit(1.0)).alias(f"growth_{m}") for m in measures])


def seasonal_profile(daily: DataFrame, measures: Sequence[str] = ("revenue", "cogs"),
                     keys: Sequence[str] = ()) -> DataFrame:
    """Mean over years of each day's value over its year's mean daily value, per (month, day)."""
    d = daily.withColumn("_y", F.year(DATE))
    ym = d.groupBy(*keys, "_y").agg(*[F.avg(m).alias(f"_ym_{m}") for m in measures])
    return d.join(ym, [*keys, "_y"]).groupBy(*keys, F.month(DATE).alias("month"),
                                             F.dayofmonth(DATE).alias("day")).agg(
        *[F.avg(safe_div(F.col(m), F.col(f"_ym_{m}"))).alias(f"profile_{m}") for m in measures])


def baseline_backcast(daily: DataFrame, years: Sequence[int] = (2021, 2022),
                      measures: Sequence[str] = ("revenue", "cogs")) -> DataFrame:
    """The seasonal baseline rebuilt for each back-cast year from the years before it, beside the actuals.

    For year Y the base year is Y - 1 and growth uses complete years up to Y - 1,
    so the back-cast never sees the year it predicts.
    """
    out = None
    for y in years:
        hist = daily.where(F.year(DATE) < y)
        fc = seasonal_baseline(hist, measures, base_year=y - 1, start=f"{y}-01-01", end=f"{y}-12-31")
        part = fc.join(daily.select(DATE, *[F.col(m).alias(f"actual_{m}") for m in measures]), DATE) \
            .withColumn("backcast_year", F.lit(y))
        out = part if out is None else out.unionByName(part)
    return out
