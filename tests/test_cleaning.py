"""Cleaning helpers on small hand-built rows, including values outside their domains."""

import datetime as dt

import pytest

from bazaar.operators import cleaning as C
from bazaar.plans.series import verify_splits


def test_ordered_category_ranks_and_nulls_unknown(spark):
    df = spark.createDataFrame([("M",), ("XL",), ("XXL",), (None,)], "size string")
    got = [(r.size, r.size_rank) for r in C.ordered_category(df, "size", C.SIZES).collect()]
    assert got == [("M", 2), ("XL", 4), (None, None), (None, None)]


def test_normalize_columns_parses_dates_and_renames(spark):
    # Made-up export rows for the test, one with an unparsable date.
    df = spark.createDataFrame([("2022-01-05 10:30:00", 5.0), ("not a date", 6.0)], "date string, revenue double")
    got = C.normalize_columns(df)
    assert got.columns == ["Date", "Revenue"]
    assert [r.Date for r in got.collect()] == [dt.date(2022, 1, 5), None]
    export = C.daily_export(df.withColumnsRenamed({"date": "Sale_DAY", "revenue": "Net_Revenue"})
                            .withColumnRenamed("Sale_DAY", "Date"))
    assert [tuple(r) for r in export.collect()] == [(dt.date(2022, 1, 5), 5.0, 2022, 1), (None, 6.0, None, None)]


def test_promotion_and_shipment_defaults(spark):
    p = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2020, 1, 31), None, None)],
                              "start_date date, end_date date, applicable_category string, min_order_value double")
    r = C.clean_promotions(p).collect()[0]
    assert (r.duration_days, r.applicable_category, r.min_order_value) == (30, "All", 0.0)
    s = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2020, 1, 4), None)],
                              "ship_date date, delivery_date date, shipping_fee double")
    r = C.clean_shipments(s).collect()[0]
    assert (r.days_to_deliver, r.shipping_fee) == (3, 0.0)


def test_override_with_truth(spark):
    s = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 2), 2.0)], "order_date date, revenue double")
    t = spark.createDataFrame([(dt.date(2020, 1, 2), 5.0)], "order_date date, revenue double")
    got = sorted((r.revenue, r.source) for r in C.override_with_truth(s, t).collect())
    assert got == [(1.0, "internal"), (5.0, "GT")]


def test_derive_line_items_flags(spark):
    df = spark.createDataFrame([(2, 10.0, None, "P1", None), (1, 5.0, 1.0, "P1", "P2")],
                               "quantity long, unit_price double, discount_amount double, promo_id string, promo_id_2 string")
    got = [(r.line_revenue, r.promo_stack_count) for r in C.derive_line_items(df).collect()]
    assert got == [(20.0, 1), (4.0, 2)]


def test_split_check_finds_repeated_and_misplaced_days(spark):
    ok = [("train", dt.date(2021, 12, 31), 1.0), ("val", dt.date(2022, 1, 1), 1.0), ("test", dt.date(2022, 7, 1), 1.0)]
    bad = [("val", dt.date(2022, 1, 1), 1.0), ("val", dt.date(2021, 12, 31), 1.0), ("train", dt.date(2021, 1, 1), None)]
    check = lambda rows: verify_splits(spark.createDataFrame(
        rows, "split string, order_date date, revenue_lag_365 double"), "2021-12-31", "2022-06-30")
    assert check(ok).count() == 3
    for row in bad:
        with pytest.raises(ValueError):
            check([*ok, row])
