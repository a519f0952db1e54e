"""Quality checks: rate boundaries, NULL handling and the ERROR path."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.plans.shop_quality import CHECK_ORDER, quality_report, quality_summary

ORDERS = "order_id long, customer_id long, order_date string, status string, region_code string, ingested_at timestamp_ntz"
ITEMS = ("item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), "
         "discount_percent decimal(5,2), ingested_at timestamp_ntz")
CUSTOMERS = "customer_id long, customer_name string, email string, registration_date date, customer_type string"
PRODUCTS = "product_id long, product_name string, category string, subcategory string, cost_price decimal(12,2)"
T0 = dt.datetime(2024, 1, 1, 8)


def _tables(spark):
    # Made-up shop rows for the test, with a few deliberate defects.
    orders = spark.createDataFrame([
        (1, 10, "2024-01-01 10:00:00", "PLACED", "NA", T0),
        (2, None, "2024-01-02", "delivered", "EU", T0),
        (3, 11, "02-01-2024 09:00:00", None, "LATAM", T0),
        (4, 11, "N/A", "SHIPPED", "EU", T0),
        (5, 12, "2030-01-01 00:00:00", "SHIPPED", "EU", T0),
    ], ORDERS)
    items = spark.createDataFrame([
        (100, 1, 1, 2, Decimal("10.00"), Decimal("0"), T0),
        (101, 1, 2, -1, Decimal("10.00"), Decimal("101"), T0),
        (102, 9, 3, 0, Decimal("0.00"), None, T0),
        (102, 9, 3, 0, Decimal("0.00"), None, T0),
        (103, 2, None, 1, Decimal("-5.00"), Decimal("0"), T0),
    ], ITEMS)
    customers = spark.createDataFrame([
        (10, "Ann Example", "ann@example.org", dt.date(2023, 1, 1), "VIP"),
        (11, "Bo Example", "bo@mail", dt.date(2023, 1, 1), "Gold"),
        (12, "Cy Example", None, dt.date(2023, 1, 1), None),
    ], CUSTOMERS)
    products = spark.createDataFrame([(1, "Tee", "Tops", "Tees", Decimal("1.00"))], PRODUCTS)
    return orders, items, customers, products


def test_report_counts(spark):
    report = quality_report(*_tables(spark), as_of=dt.datetime(2025, 1, 1))
    rows = {r["check_name"]: (r["status"], r["issues_found"]) for r in report.collect()}
    assert [r["check_name"] for r in report.collect()] == list(CHECK_ORDER)
    assert rows["orphan_items"] == ("FAIL", 2)        # order 9 is unknown (two rows)
    assert rows["discount_range"] == ("FAIL", 1)
    assert rows["zero_quantity"] == ("FAIL", 2)
    assert rows["future_orders"] == ("FAIL", 1)
    assert rows["null_customers"] == ("FAIL", 1)      # 1 of 4 kept orders is above 7.5%
    assert rows["email_format"] == ("FAIL", 2)        # NULL email counts as malformed
    assert rows["return_share"] == ("FAIL", 1)
    assert rows["revenue_sign"] == ("FAIL", 3)        # the negative-price line and two NULL-revenue lines
    assert rows["product_references"] == ("FAIL", 3)  # products 2, 3 and 3 are unknown; NULL passes
    assert rows["date_format"] == ("FAIL", 2)
    assert rows["positive_price"] == ("FAIL", 3)
    assert rows["duplicate_items"] == ("FAIL", 1)
    assert rows["status_domain"] == ("FAIL", 2)       # 'delivered' and NULL
    assert rows["customer_type_domain"] == ("FAIL", 2)
    assert rows["region_domain"] == ("FAIL", 1)
    summary = quality_summary(report).first()
    assert (summary["passed"], summary["failed"], summary["errors"], summary["total"]) == (0, 15, 0, 15)
    assert summary["total_issues"] == sum(v[1] for v in rows.values())


def test_missing_column_gives_error_only_where_it_is_used(spark):
    orders, items, customers, products = _tables(spark)
    whole = {r["check_name"]: tuple(r) for r in quality_report(orders, items, customers, products).collect()}

    def errors(*tables):
        rows = {r["check_name"]: tuple(r) for r in quality_report(*tables).collect()}
        assert list(rows) == list(CHECK_ORDER)
        broken = {n for n, r in rows.items() if r[1:3] == ("ERROR", 0)}
        assert all(rows[n] == whole[n] for n in rows if n not in broken)
        return broken

    assert errors(orders, items, customers.drop("email"), products) == {"email_format"}
    assert errors(orders, items.drop("unit_price"), customers, products) == {"revenue_sign", "positive_price"}
    assert errors(orders.drop("order_date"), items, customers, products) == {
        "orphan_items", "future_orders", "null_customers", "status_domain", "region_domain", "date_format"}


def test_value_that_cannot_be_converted_gives_error_only_where_it_is_used(spark):
    orders, items, customers, products = _tables(spark)
    whole = {r["check_name"]: tuple(r) for r in quality_report(orders, items, customers, products).collect()}
    # Made-up bad price text for the test; the other prices are numbers in text form.
    texts = items.withColumn("unit_price", F.when(F.col("item_id") == 103, "five").otherwise(F.col("unit_price").cast("string")))
    rows = {r["check_name"]: tuple(r) for r in quality_report(orders, texts, customers, products).collect()}
    assert list(rows) == list(CHECK_ORDER)
    assert {n for n, r in rows.items() if r[1:3] == ("ERROR", 0)} == {"revenue_sign", "positive_price"}
    assert all(rows[n] == whole[n] for n in rows if rows[n][1] != "ERROR")
