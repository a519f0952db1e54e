"""Generic cleaning and transform operators on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import NumberFormatException

from tillroll.operators.cleaning import (
    blank_to_null, cast_lenient, cast_strict, dedupe_rows, fill_constants, fill_zero, impute_median, impute_mode,
    parse_dates,
)
from tillroll.operators.profiling import exact_quantiles, profile_numeric
from tillroll.operators.transforms import (
    add_date_parts, drop_nulls, filter_date_range, head_rows, profit_status, rename_columns, tail_rows,
)


def test_impute_median_even_count_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 4.0), (4, float("nan")), (5, 2.0), (6, 10.0)],
                               "id int, x double")
    got = {r["id"]: r["x"] for r in impute_median(df, ["x"]).collect()}
    assert got[2] == 3.0 and got[4] == 3.0 and got[1] == 1.0


def test_impute_mode_ties_and_all_null(spark):
    df = spark.createDataFrame([("b", None), ("a", None), (None, None), ("b", None), ("a", None)],
                               "s string, empty string")
    got = impute_mode(df, ["s", "empty"], fallback=None).collect()
    assert sorted(r["s"] for r in got) == ["a", "a", "a", "b", "b"]
    assert all(r["empty"] is None for r in got)
    assert {r["empty"] for r in impute_mode(df, ["empty"]).collect()} == {"Unknown"}


def test_fills_blanks_and_dedupe(spark):
    df = spark.createDataFrame([(None, None, ""), (1, "x", "  "), (1, "x", "  ")], "n int, s string, t string")
    z = fill_zero(df).collect()
    assert (z[0]["n"], z[0]["s"], z[0]["t"]) == (0, "0", "")
    assert [r["t"] for r in blank_to_null(df, ["t"]).collect()] == [None, "  ", "  "]
    assert [r["t"] for r in blank_to_null(df, ["t"], strip=True).collect()] == [None, None, None]
    assert dedupe_rows(df).count() == 2
    filled = fill_constants(df, {"s": "Unknown", "flag": False}).collect()
    assert filled[0]["s"] == "Unknown" and filled[0]["flag"] is False


def test_casts(spark):
    df = spark.createDataFrame([("1.5", "3"), ("abc", "x")], "sales string, qty string")
    lenient = cast_lenient(df, {"sales": "double", "qty": "int"}).collect()
    assert (lenient[0]["sales"], lenient[1]["sales"], lenient[1]["qty"]) == (1.5, None, None)
    with pytest.raises(NumberFormatException):
        cast_strict(df, {"qty": "int"}).collect()
    d = parse_dates(spark.createDataFrame([("3/7/2024",), ("x",)], "d string"), "d").collect()
    assert d[0]["d"] == dt.date(2024, 3, 7) and d[1]["d"] is None


def test_transforms(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 7), 5.0, "a"), (2, dt.date(2023, 1, 1), 0.0, None),
                                (3, dt.date(2024, 12, 31), None, "c")], "`Row ID` int, `Order-Date` date, p double, s string")
    r = rename_columns(df)
    assert r.columns == ["Row_ID", "Order_Date", "p", "s"]
    parts = add_date_parts(r, "Order_Date").collect()
    assert (parts[0]["Order_Year"], parts[0]["Order_Month"]) == (2024, 3)
    assert [x["profit_status"] for x in profit_status(r, "p").collect()] == ["Profit", "Loss", "Loss"]
    assert drop_nulls(r, ["p", "s"]).count() == 1
    assert filter_date_range(r, "Order_Date", dt.date(2024, 1, 1), dt.date(2024, 12, 31)).count() == 1
    assert [x["Row_ID"] for x in head_rows(r, ["Row_ID"], 2).collect()] == [1, 2]
    assert [x["Row_ID"] for x in tail_rows(r, ["Row_ID"], 2).collect()] == [2, 3]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]] + [(None,)], "x double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got == {0.0: 1.0, 0.25: 1.75, 0.5: 2.5, 1.0: 4.0}
    empty = spark.createDataFrame([(None,)], "x double")
    row = profile_numeric(empty, ["x"]).first()
    assert row["count"] == 0 and row["q50"] is None and row["mean"] is None


def test_store_small_aggregates(spark):
    from decimal import Decimal

    from tillroll.plans.store import (
        avg_price_by_category, delivered_revenue, delivered_split, order_count, orders_with_status,
        price_range_by_category,
    )
    orders = spark.createDataFrame([(1, "Delivered", Decimal("10.00")), (2, "delivered", Decimal("5.00")),
                                    (3, None, Decimal("1.00"))], "order_id long, status string, total_amount decimal(12,2)")
    assert order_count(orders).first()[0] == 3
    assert orders_with_status(orders).count() == 1
    assert delivered_revenue(orders).first()[0] == Decimal("10.00")
    assert tuple(delivered_split(orders).first()) == (1, 2)
    products = spark.createDataFrame([("A", Decimal("1.00")), ("A", Decimal("2.00")), ("B", Decimal("-1.00"))],
                                     "category string, unit_price decimal(10,2)")
    assert {r[0]: r[1] for r in avg_price_by_category(products).collect()} == {"A": 1.5, "B": -1.0}
    assert {r[0]: (r[1], r[2]) for r in price_range_by_category(products).collect()}["A"] == (Decimal("2.00"),
                                                                                           Decimal("1.00"))


def test_top_rated_skips_missing_ratings(spark):
    from tillroll.plans.catalogue import top_rated

    df = spark.createDataFrame([(1, "a", 4.0, 1, "x"), (2, "b", float("nan"), 1, "x"), (3, "c", None, 1, "x"),
                                (4, "d", 3.9, 1, "x")],
                               "product_id long, title string, rating double, ratings_count long, final_price string")
    assert [r["product_id"] for r in top_rated(df).collect()] == [1]


def test_small_transforms(spark):
    from tillroll.operators.transforms import (
        discounted_price, distinct_values, filter_equals, filter_threshold, project, stamp_processing_date,
        upper_columns,
    )
    from tillroll.plans.sales_pipelines import with_line_total

    df = spark.createDataFrame([(1, "ann lee", 1999.0, 70.0, '"₹719.00"', 2), (2, "bo", 449.0, 30.0, None, 3),
                                (2, "bo", 449.0, 30.0, None, 3)],
                               "id int, name string, initial_price double, discount double, final_price string, "
                               "quantity int")
    assert project(df, ["id"]).columns == ["id"] and project(df).columns == df.columns
    assert distinct_values(df, ["id", "name"]).count() == 2
    assert filter_equals(df, "name", "bo").count() == 2
    assert filter_threshold(df, "initial_price", 449.0).count() == 1
    assert filter_threshold(df, "initial_price", 449.0, inclusive=True).count() == 3
    stamped = stamp_processing_date(df, dt.date(2024, 6, 30)).first()["Processing_Date"]
    assert stamped == dt.date(2024, 6, 30)
    assert upper_columns(df, ["name"]).first()["name"] == "ANN LEE"
    priced = {r["id"]: (r["total_amount"], r["total_amount_calculated"]) for r in discounted_price(df).collect()}
    assert priced[1][0] == '"₹719.00"' and abs(priced[1][1] - 599.7) < 1e-9
    assert abs(priced[2][1] - 314.3) < 1e-9
    assert "total_amount" not in with_line_total(df).columns
    with_price = with_line_total(df.withColumnRenamed("initial_price", "price"))
    assert with_price.first()["total_amount"] == 1999.0 * 2
