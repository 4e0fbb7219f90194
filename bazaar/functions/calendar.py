"""Calendar, event and lunar-new-year expressions on a date column.

All flags are pure functions of the date, so they run inside whole-stage code
generation without any join.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import col

# Lunar new year (Tet) first days, 2013-2024.
LUNAR_NEW_YEAR = (
    "2013-02-10", "2014-01-31", "2015-02-19", "2016-02-08", "2017-01-28", "2018-02-16",
    "2019-02-05", "2020-01-25", "2021-02-12", "2022-02-01", "2023-01-22", "2024-02-10",
)

# Fixed public holidays as (month, day): New Year, Reunification Day, Labour Day, National Day.
PUBLIC_HOLIDAYS = ((1, 1), (4, 30), (5, 1), (9, 2))


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """Year, quarter, month, ISO week, day, weekday (Monday 0), day of year and period-end flags."""
    d = col(d)
    month = F.month(d)
    month_end = d == F.last_day(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": month,
        "iso_week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "weekday": F.weekday(d),
        "day_of_year": F.dayofyear(d),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": month_end.cast("int"),
        "is_quarter_end": (month_end & month.isin(3, 6, 9, 12)).cast("int"),
        "is_year_end": ((month == 12) & (F.dayofmonth(d) == 31)).cast("int"),
    }


def cyclical_columns(d: str | Column) -> dict[str, Column]:
    """sin/cos encodings of weekday (period 7), day of year (365.25) and month (12)."""
    d = col(d)
    two_pi = 2.0 * math.pi
    wd = F.weekday(d).cast("double")
    doy = F.dayofyear(d).cast("double")
    mo = F.month(d).cast("double")
    return {
        "weekday_sin": F.sin(wd * two_pi / 7.0), "weekday_cos": F.cos(wd * two_pi / 7.0),
        "doy_sin": F.sin(doy * two_pi / 365.25), "doy_cos": F.cos(doy * two_pi / 365.25),
        "month_sin": F.sin(mo * two_pi / 12.0), "month_cos": F.cos(mo * two_pi / 12.0),
    }


def event_columns(d: str | Column, black_friday_days: tuple[int, int] = (22, 28)) -> dict[str, Column]:
    """Public holidays, the three mega-sale days and the fixed Tet season (15 Jan - 28 Feb)."""
    d = col(d)
    m, day = F.month(d), F.dayofmonth(d)
    holiday = F.lit(False)
    for hm, hd in PUBLIC_HOLIDAYS:
        holiday = holiday | ((m == hm) & (day == hd))
    d11 = (m == 11) & (day == 11)
    d12 = (m == 12) & (day == 12)
    lo, hi = black_friday_days
    black_friday = (m == 11) & day.between(lo, hi) & (F.weekday(d) == 4)
    tet_season = ((m == 1) & (day >= 15)) | ((m == 2) & (day <= 28))
    return {
        "is_holiday": holiday.cast("int"),
        "is_double_11": d11.cast("int"),
        "is_double_12": d12.cast("int"),
        "is_black_friday": black_friday.cast("int"),
        "is_mega_sale": (d11 | d12 | black_friday).cast("int"),
        "is_tet_season": tet_season.cast("int"),
    }


def near_any_anchor(d: str | Column, anchors=LUNAR_NEW_YEAR, before: int = 14,
                    after: int = 3) -> Column:
    """1 when the date lies in ``[anchor - before, anchor + after]`` for any anchor, else 0."""
    d = col(d)
    hit = F.lit(False)
    for a in anchors:
        day = dt.date.fromisoformat(a) if isinstance(a, str) else a
        lo, hi = day - dt.timedelta(days=before), day + dt.timedelta(days=after)
        hit = hit | d.between(F.lit(lo), F.lit(hi))
    return hit.cast("int")


def with_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.withColumns(cols)
