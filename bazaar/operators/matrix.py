"""The model-ready matrix of the revenue forecast: numeric features per sales day, without gaps."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.calendar import calendar_columns, cyclical_columns, event_columns
from bazaar.operators.timeseries import active_promotions, daily_traffic, ema_features, rolling_features

DATE = "order_date"
LAGS = (1, 2, 3, 7, 14, 30, 90, 364)
WINDOWS = (7, 14, 30)
LEVELS = ([f"lag_{k}" for k in LAGS] + [f"roll_{s}_{w}" for s in ("mean", "max", "min") for w in WINDOWS]
          + [f"ema_{s}" for s in WINDOWS])
FEATURES = (["weekday", "month", "quarter", "year", "day_of_year", "iso_week", "day", "is_weekend", "is_month_start",
             "is_month_end", "is_quarter_end", "is_year_end", "weekday_sin", "weekday_cos", "doy_sin", "doy_cos",
             "month_sin", "month_cos"]
            + [f"lag_{k}" for k in LAGS] + [f"roll_{s}_{w}" for s in ("mean", "std", "max", "min") for w in WINDOWS]
            + [f"ema_{s}" for s in WINDOWS] + ["is_holiday", "is_mega_sale", "active_promos", "sessions", "bounce_rate"])


class _GapParams(Params):
    features = Param(Params._dummy(), "features", "columns to fill and return", TypeConverters.toListString)
    levels = Param(Params._dummy(), "levels", "features measured in money, filled with the median",
                   TypeConverters.toListString)
    median = Param(Params._dummy(), "median", "median revenue of the training days", TypeConverters.toFloat)


class GapFillerModel(Model, _GapParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills money features with the training median and all others with 0, as doubles.

    Save it with the forecast model, so that later days are filled as the training days were.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        money = set(self.getOrDefault(self.levels))
        median = F.lit(self.getOrDefault(self.median))
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), median if c in money else F.lit(0.0))
                               for c in self.getOrDefault(self.features)})


class GapFiller(Estimator, _GapParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the median revenue of the days it is fitted on, and of no others."""

    @keyword_only
    def __init__(self, *, features=FEATURES, levels=LEVELS):
        super().__init__()
        self._set(features=list(features), levels=list(levels))

    def _fit(self, df: DataFrame) -> GapFillerModel:
        # One row per day, so the exact median is cheap.
        median = df.agg(F.median("revenue")).first()[0]
        model = GapFillerModel()
        model._set(features=self.getOrDefault(self.features), levels=self.getOrDefault(self.levels), median=float(median or 0.0))
        return model


def matrix_days(daily: DataFrame, promotions: DataFrame, traffic: DataFrame) -> DataFrame:
    """Raw features of each sales day with its revenue; gaps are null."""
    rows = Window.orderBy(DATE)
    flags = {**calendar_columns(DATE), **cyclical_columns(DATE), **event_columns(DATE)}
    days = daily.select(DATE, "revenue", *[F.lag("revenue", k).over(rows).alias(f"lag_{k}") for k in LAGS])
    return days.withColumns({c: flags[c] for c in FEATURES if c in flags}) \
        .join(rolling_features(daily), DATE).join(ema_features(daily), DATE) \
        .join(active_promotions(daily, promotions), DATE, "left") \
        .join(daily_traffic(daily, traffic).select(DATE, "sessions", "bounce_rate"), DATE, "left")


def forecast_feature_matrix(days: DataFrame, train_end: str, val_end: str) -> tuple[DataFrame, GapFillerModel]:
    """The filled matrix with each day's split, and the filler fitted on the training days alone."""
    until = [F.col(DATE) <= F.lit(end).cast("date") for end in (train_end, val_end)]
    filler = GapFiller().fit(days.where(until[0]))
    split = F.when(until[0], "train").when(until[1], "val").otherwise("test")
    return filler.transform(days).select(DATE, split.alias("split"), *FEATURES), filler
