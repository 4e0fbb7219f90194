"""Forecasting and classification models over a shop folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import floor_at, round_half_even
from bazaar.operators import classify as CL
from bazaar.operators import features as FE
from bazaar.operators import forecast as FC
from bazaar.operators import residual as RS
from bazaar.operators import timeseries as TS
from bazaar.operators.decomposition import decompose
from bazaar.operators.smote import oversample_minority as _oversample
from bazaar.plans.features import seasonal_baseline_forecast
from bazaar.plans.series import shop_daily_sales
from bazaar.session import ensure_checkpoint_dir, work_dir
from bazaar.sources import ShopTables, write_table
from bazaar.sources.sinks import summarize_forecast_file

DATE = "order_date"
TRAIN_END, VAL_END = "2021-12-31", "2022-06-30"


def _inputs(spark: SparkSession, data_dir: str, black_friday: tuple[int, int] | None = (-1, 1)):
    """Shop tables, stored daily sales and the holiday calendar, with Black Friday unless told otherwise."""
    t = ShopTables(spark, data_dir)
    # Stored once; every later step reads the few thousand days instead of the order lines.
    ensure_checkpoint_dir(spark)
    daily = shop_daily_sales(t).checkpoint()
    holidays = TS.holiday_calendar(t["shop_orders"], black_friday=black_friday)
    return t, daily, holidays


def fit_decomposition(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    """Trend, seasonal factor, fitted value and residual of daily revenue, fitted to ``train_end``."""
    _, daily, holidays = _inputs(spark, data_dir, black_friday=None)
    return decompose(daily.select(DATE, "revenue"), holidays, train_end)


def residual_model(spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, val_end: str = VAL_END,
                   seeds=(42,), features=RS.FEATURES):
    """The fitted residual model and its assembled day rows (history to ``val_end`` and beyond)."""
    t, daily, holidays = _inputs(spark, data_dir)
    frame = RS.residual_frame(daily.select(DATE, "revenue"), t["promotions"], t["web_traffic"], holidays,
                              train_end)
    return RS.fit_residual(frame, train_end, val_end, seeds=seeds, features=features)


def fit_residual_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation days with the decomposition, the predicted residual and the hybrid prediction.

    Also writes the validation report (MAE, RMSE, R-squared, WAPE, MAPE of the
    hybrid and of the decomposition alone).
    """
    out = (out_dir or work_dir(spark, "residual-model-report")).rstrip("/")
    model, data = residual_model(spark, data_dir)
    scored = RS.score_rows(model, data.where("is_val")).checkpoint()
    write_table(validation_report(scored).coalesce(1), f"{out}/validation_report")
    return scored


def validation_report(scored: DataFrame) -> DataFrame:
    """MAE, RMSE, R-squared, WAPE and MAPE of the hybrid and of the decomposition alone."""
    h = FC.forecast_metrics(scored.select("revenue", F.col("hybrid").alias("predicted"))) \
        .withColumn("model", F.lit("hybrid"))
    d = FC.forecast_metrics(scored.select("revenue", F.col("yhat").alias("predicted"))) \
        .withColumn("model", F.lit("decomposition"))
    return h.unionByName(d)


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation day and feature, the residual model's attribution in money."""
    model, data = residual_model(spark, data_dir)
    return RS.contributions(model, data.where("is_val"))


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features kept above the 20th percentile of mean absolute contribution."""
    return RS.prune(feature_contributions(spark, data_dir))


def pruned_residual_refit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation days predicted by the residual model refitted on only the features that pruning keeps.

    Writes the features used, and the accuracy of the refitted model beside that of the full one.
    """
    out = (out_dir or work_dir(spark, "pruned-model-report")).rstrip("/")
    model, data = residual_model(spark, data_dir)
    rows = data.where("is_val")
    pruned = RS.prune(RS.contributions(model, rows)).checkpoint()
    # One row per feature.
    kept = {r.feature for r in pruned.where("kept").collect()}
    full = RS.score_rows(model, rows).checkpoint()
    model, data = residual_model(spark, data_dir, features=[f for f in RS.FEATURES if f in kept])
    scored = RS.score_rows(model, data.where("is_val")).checkpoint()
    write_table(pruned.where("kept").coalesce(1), f"{out}/features_used")
    report = validation_report(scored).withColumn("features", F.lit("pruned")) \
        .unionByName(validation_report(full).withColumn("features", F.lit("all")))
    write_table(report.coalesce(1), f"{out}/validation_report")
    return scored


def explain_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base value and twelve largest contributions of the highest predicted day."""
    model, data = residual_model(spark, data_dir)
    rows = data.where("is_val")
    return RS.explain_peak(RS.score_rows(model, rows), RS.contributions(model, rows))


def hybrid_forecast(spark: SparkSession, data_dir: str, history_end: str | None = None,
                    start: str = FC.HORIZON_START, end: str = FC.HORIZON_END,
                    seeds=(1, 2, 3, 4, 5), holdout_days: int = 182, inputs: tuple | None = None) -> DataFrame:
    """Recursive hybrid forecast ``(order_date, yhat, residual_pred, revenue)`` after the history."""
    t, daily, holidays = inputs or _inputs(spark, data_dir)
    hist = daily.select(DATE, "revenue")
    if history_end:
        hist = hist.where(F.col(DATE) <= F.lit(history_end).cast("date"))
    last = history_end or hist.agg(F.max(DATE)).collect()[0][0].isoformat()
    spine = FC.date_spine(spark, start, end)
    full = hist.unionByName(spine.withColumn("revenue", F.lit(None).cast("double")))
    dec = decompose(full, holidays, last)
    frame = dec.where(F.col("revenue").isNotNull()).join(RS.with_history_features(hist), DATE) \
        .join(RS.static_features(hist.select(DATE), t["promotions"], t["web_traffic"]), DATE)
    # The last half year chooses the number of trees; the final trees learn from all days.
    fit_end = (dt.date.fromisoformat(last) - dt.timedelta(days=holdout_days)).isoformat()
    model, _ = RS.fit_residual(frame, fit_end, last, seeds=seeds, refit=True)
    expected = FC.future_frame(t["web_traffic"], start, end)
    future = RS.static_features(spine, None, None, expected) \
        .join(dec.select(DATE, "yhat"), DATE)
    return RS.recursive_forecast(model, hist, future)


def hybrid_revenue_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """548 days of revenue from trend, seasons, events and a learned residual, and COGS from monthly ratios.

    Fits on the full history, writes the forecast file and the back-test report, returns the forecast."""
    folder = (out_dir or work_dir(spark, "hybrid-forecast")).rstrip("/")
    inputs = _inputs(spark, data_dir)
    daily = inputs[1]
    fc = hybrid_forecast(spark, data_dir, inputs=inputs)
    rev = fc.select(F.date_format(DATE, "yyyy-MM-dd").alias("Date"),
                    round_half_even(floor_at("revenue", 0.0), 2).alias("Revenue"))
    out = FC.cogs_from_revenue(rev, daily).checkpoint()
    days = (dt.date.fromisoformat(FC.HORIZON_END) - dt.date.fromisoformat(FC.HORIZON_START)).days + 1
    if out.count() != days:
        raise ValueError(f"forecast must hold {days} days")
    write_table(out.coalesce(1), f"{folder}/hybrid_forecast", fmt="csv")
    write_table(hybrid_backtest(spark, data_dir, inputs=inputs).coalesce(1), f"{folder}/backtest_report")
    return out


def hybrid_backtest(spark: SparkSession, data_dir: str, history_end: str = "2022-06-30",
                    start: str = "2022-07-01", end: str = "2022-12-31", inputs: tuple | None = None) -> DataFrame:
    """Refit on history to ``history_end``, forecast to ``end`` and score against actual revenue.

    Rows: the hybrid, and repeating the value 364 days earlier, with MAE, RMSE,
    R-squared, WAPE and MAPE over the days that have sales.
    """
    inputs = inputs or _inputs(spark, data_dir)
    daily = inputs[1]
    fc = hybrid_forecast(spark, data_dir, history_end, start, end, inputs=inputs)
    actual = daily.select(DATE, F.col("revenue").alias("actual"))
    j = fc.select(DATE, F.col("revenue").alias("predicted")).join(actual, DATE)
    h = FC.forecast_metrics(j, "actual", "predicted").withColumn("model", F.lit("hybrid"))
    prior = daily.select(F.date_add(DATE, 364).alias(DATE), F.col("revenue").alias("predicted"))
    naive = actual.where(F.col(DATE).between(F.lit(start).cast("date"), F.lit(end).cast("date"))) \
        .join(prior, DATE)
    n = FC.forecast_metrics(naive, "actual", "predicted").withColumn("model", F.lit("same_day_364_earlier"))
    return h.unionByName(n)


SNAPSHOT = "2021-12-31"
PRODUCT_FEATURES = ("avg_units", "avg_stock", "avg_fill_rate", "avg_sell_through", "avg_stockout_days",
                    "months", "latest_stock", "margin_rate", "velocity", "gmroi")


def customer_model_table(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Snapshot features, experience features, encodings and dummies of every snapshot customer."""
    t = ShopTables(spark, data_dir)
    snap = FE.customer_snapshot(t["order_items"], t["shop_orders"], snapshot).checkpoint()
    exp = FE.customer_experience(snap, t["shop_orders"], t["reviews"], t["product_returns"],
                                 t["customers"], t["zip_areas"], snapshot).checkpoint()
    # Stored once: the encodings and every reader of the table need it again.
    joined = snap.join(exp, "customer_id").checkpoint()
    enc = FE.target_mean_encoding(joined)
    dummies = FE.one_hot(exp, {"age_group": "age_", "gender": "gender_"})
    return joined.join(enc, "customer_id").join(dummies, "customer_id")


def propensity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold repeat-purchase probability of every snapshot customer; writes the fold F1 report."""
    out = (out_dir or work_dir(spark, "propensity-report")).rstrip("/")
    scored, folds = CL.propensity_model(customer_model_table(spark, data_dir))
    scored = scored.checkpoint()
    write_table(CL.f1_summary(CL.fold_f1(scored)).coalesce(1), f"{out}/fold_f1")
    return scored


def propensity_fold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of fold F1 of the propensity model."""
    _, folds = CL.propensity_model(customer_model_table(spark, data_dir))
    return CL.f1_summary(folds)


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The propensity model's fifteen features with the largest split gain."""
    return CL.gain_importance(customer_model_table(spark, data_dir))


def _product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return FE.product_stockout_features(t["inventory"], t["products"]).checkpoint()


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product feature rows plus synthetic minority rows balancing the stockout label."""
    pf = _product_features(spark, data_dir)
    return _oversample(pf.select("product_id", *PRODUCT_FEATURES, "label"), PRODUCT_FEATURES)


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout probability of every product from a class-weighted forest, hold-out marked."""
    return CL.stockout_risk_model(_product_features(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of the stockout model on its hold-out products."""
    scored = CL.stockout_risk_model(_product_features(spark, data_dir))
    return CL.precision_recall_curve(scored.where("in_holdout"))


def restock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose stockout risk reaches the best-F1 threshold, riskiest first."""
    pf = _product_features(spark, data_dir)
    scored = CL.stockout_risk_model(pf).checkpoint()
    curve = CL.precision_recall_curve(scored.where("in_holdout"))
    return CL.restock_list(scored, curve, pf)


def residual_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of the hybrid and of the decomposition alone."""
    model, data = residual_model(spark, data_dir)
    return validation_report(RS.score_rows(model, data.where("is_val")))


def forecast_file_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, dates, mean revenue and cost, and cost ratio of both forecast files, read back as written."""
    out = (out_dir or work_dir(spark, "forecast-files")).rstrip("/")
    hybrid_revenue_forecast(spark, data_dir, out)
    seasonal_baseline_forecast(spark, data_dir, out)
    return summarize_forecast_file(spark, f"{out}/hybrid_forecast", "hybrid").unionByName(
        summarize_forecast_file(spark, f"{out}/seasonal_baseline_forecast", "baseline"))
