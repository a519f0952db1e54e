"""Column functions on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_product_name, email_is_valid, line_revenue, ratio_half_up, round_money, us_date, with_parsed_order_date,
)


def test_order_date_shapes(spark):
    cases = [
        ("2024-03-07 09:05:11", dt.datetime(2024, 3, 7, 9, 5, 11), "year_first"),
        ("2024-3-7 9:5:1", dt.datetime(2024, 3, 7, 9, 5, 1), "year_first"),
        ("  2024-03-07 10:00:00  ", dt.datetime(2024, 3, 7, 10), "year_first"),
        ("2024-03-07", dt.datetime(2024, 3, 7), "year_first"),
        ("07-03-2024 23:59:59", dt.datetime(2024, 3, 7, 23, 59, 59), "day_first"),
        ("7-3-2024", dt.datetime(2024, 3, 7), "day_first"),
        ("2023-02-30 10:00:00", None, None),
        ("2024-03-07 25:00:00", None, None),
        ("2024-03-07 10:61:00", None, None),
        ("31/12/2023", None, None),
        ("N/A", None, None),
        ("", None, None),
        ("   ", None, None),
        ("2024-03-07T10:00:00", None, None),
        ("2024-03-07 10:00", None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, order_date string")
    got = {r["i"]: (r["order_ts"], r["date_format"])
           for r in with_parsed_order_date(df, "order_date").collect()}
    for i, (_, ts, fmt) in enumerate(cases):
        assert got[i] == (ts, fmt), cases[i]


def test_clean_product_name(spark):
    cases = {
        "v-neck tee": "V-Neck Tee",
        "women's top": "Women'S Top",
        "2-pack socks": "2-Pack Socks",
        "  PADDED NAME  ": "Padded Name",
        "\tTabbed\t": "Tabbed",
        "double  inner": "Double  Inner",
        "Already Clean": "Already Clean",
        "élan ÉTÉ": "Élan Été",
        "a1b": "A1B",
    }
    df = spark.createDataFrame([(k,) for k in cases], "name string")
    once = df.select("name", clean_product_name("name").alias("clean"))
    twice = once.select("name", "clean", clean_product_name("clean").alias("again"))
    for r in twice.collect():
        assert r["clean"] == cases[r["name"]]
        assert r["again"] == r["clean"]


def test_email_pattern(spark):
    # Made-up addresses for the test.
    cases = {
        "jane.doe@example.org": True,
        "JANE@EXAMPLE.ORG": True,
        " jane@example.org": False,
        "jane@example.org\r": False,
        "jane@mail": False,
        "jane.example.org": False,
        "jane@": False,
        "jané@example.org": False,
        "j+tag@sub.example.co": True,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "email string")
    got = {r["email"]: r["ok"] for r in df.select("email", email_is_valid("email").alias("ok")).collect()}
    for k, v in cases.items():
        assert got[k] is v, k
    assert got[None] is False


@pytest.mark.parametrize("num,den", [(1, 8), (5, 8), (-5, 8), (2, 3), (1, 200000), (12345, 67), (0, 5),
                                     (Decimal("10.05"), Decimal("200.00")), (Decimal("-0.01"), Decimal("3.00"))])
def test_ratio_half_up_matches_decimal(spark, num, den):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(20,2), d decimal(20,2)")
    got = df.select(ratio_half_up("n", "d", 2, 100).alias("r")).first()["r"]
    want = (Decimal(num) * 100 / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == want


def test_ratio_half_up_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0)], "n long, d long")
    assert df.select(ratio_half_up("n", "d").alias("r")).first()["r"] is None


def test_line_revenue_exact(spark):
    df = spark.createDataFrame(
        [(3, Decimal("19.99"), Decimal("12.50")), (-2, Decimal("5.00"), Decimal("0")), (1, Decimal("1"), None)],
        "quantity int, unit_price decimal(12,2), discount_percent decimal(5,2)")
    revs = [r["rev"] for r in df.select(line_revenue().alias("rev")).collect()]
    assert revs[0] == Decimal("52.47375")
    assert revs[1] == Decimal("-10")
    assert revs[2] is None
    total = df.select(round_money(F.sum(line_revenue())).alias("t")).first()["t"]
    assert total == Decimal("42.47")


def test_us_date(spark):
    df = spark.createDataFrame([("3/7/2024",), ("12/31/2023",), ("2/30/2024",), ("13/31/2023",), ("TBD",), ("",),
                                ("2024-03-07",), (None,)], "d string")
    got = [r["x"] for r in df.select(us_date("d").alias("x")).collect()]
    assert got == [dt.date(2024, 3, 7), dt.date(2023, 12, 31), None, None, None, None, None, None]
