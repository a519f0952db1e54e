"""Store rule checks and the order-issue log on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tillroll.plans.shop_cleaning import order_issues
from tillroll.plans.store_build import EXTRACTS, build_database
from tillroll.plans.store_rules import (
    append_order_batch, batch_validation_report, check_violations, foreign_key_violations, key_violations, open_store,
)
from tillroll.sources import PublishedTables
from tillroll.sources.published import Change

CUSTOMERS = ("customer_id long, first_name string, last_name string, email string, city string, state string, "
             "join_date date, is_premium boolean")
PRODUCTS = "product_id long, product_name string, category string, brand string, unit_price decimal(10,2), stock_qty int"
ORDERS = "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2), batch_no int"
LINES = ("item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), "
         "discount_pct decimal(5,2), batch_no int")
D = dt.date(2024, 1, 1)


def _store(spark):
    # Made-up store rows for the test, with deliberate rule breaks.
    customers = spark.createDataFrame([
        (1, "Ann", "Lee", "ann@example.org", "Town", "State", D, None),
        (2, "Bo", "Ray", "ann@example.org", "Town", "State", D, True),
        (3, "Cy", None, "cy@example.org", "Town", "State", D, False),
    ], CUSTOMERS)
    products = spark.createDataFrame([
        (10, "Lamp", "Home", None, Decimal("20.00"), 5),
        (11, "Desk", "Home", "Oak", Decimal("0.00"), -1),
    ], PRODUCTS)
    orders = spark.createDataFrame([
        (100, 1, D, "Pending", Decimal("10.00"), 0),
        (101, 9, D, None, Decimal("5.00"), 0),
        (101, 2, D, "delivered", Decimal("-1.00"), 1),
        (102, 3, D, "Shipped", Decimal("3.00"), 2),
    ], ORDERS)
    lines = spark.createDataFrame([
        (1000, 100, 10, 2, Decimal("5.00"), None, 0),
        (1001, 101, 12, 0, Decimal("5.00"), Decimal("101"), 1),
        (1002, 555, 10, 1, Decimal("5.00"), Decimal("10"), 1),
        (1003, 102, 10, 6, Decimal("5.00"), Decimal("0"), 2),
        (1004, 102, None, 1, Decimal("5.00"), Decimal("0"), 2),
    ], LINES)
    return {"store_customers": customers, "store_products": products, "store_orders": orders,
            "store_order_lines": lines}


def test_key_violations(spark):
    rows = {(r["table_name"], r["row_key"], r["rule"]): r["rows"] for r in key_violations(_store(spark)).collect()}
    assert rows[("store_orders", 101, "primary_key")] == 2
    assert rows[("store_customers", 1, "unique_email")] == 1 and rows[("store_customers", 2, "unique_email")] == 1
    assert rows[("store_customers", 3, "not_null:last_name")] == 1
    assert rows[("store_order_lines", 1004, "not_null:product_id")] == 1
    assert not any(rule == "not_null:is_premium" or rule == "not_null:brand" for _, _, rule in rows)


def test_check_and_reference_violations(spark):
    t = _store(spark)
    checks = {(r["table_name"], r["row_key"], r["rule"]) for r in check_violations(t).collect()}
    assert ("store_products", 11, "unit_price>0") in checks and ("store_products", 11, "stock_qty>=0") in checks
    assert ("store_orders", 101, "total_amount>=0") in checks and ("store_orders", 101, "status_in_list") in checks
    assert ("store_order_lines", 1001, "quantity>0") in checks and ("store_order_lines", 1001, "discount_pct_0_100") in checks
    assert not any(k == 1000 for _, k, _ in checks)  # a NULL discount passes
    refs = sorted((r["table_name"], r["row_key"], r["reference"], r["missing_key"])
                  for r in foreign_key_violations(t).collect())
    assert refs == [("store_order_lines", 1001, "product", 12), ("store_order_lines", 1002, "order", 555),
                    ("store_orders", 101, "customer", 9)]


def test_batch_report_and_append(spark):
    t = _store(spark)
    report = {r["batch_no"]: r for r in batch_validation_report(t).collect()}
    assert report[0]["clean"] is False and report[0]["key_breaks"] == 1  # order 101 repeats across batches
    assert report[2]["order_rows"] == 1 and report[2]["line_rows"] == 2
    store = _opened(spark, *[t[n] for n in ("store_orders", "store_order_lines", "store_customers", "store_products")], before=2)
    # Batch 2 asks for 7 lamps with 5 in stock: the whole batch is rejected and nothing is written.
    res = append_order_batch(t["store_orders"], t["store_order_lines"], 2, store).first()
    assert (res["accepted"], res["orders_added"], res["lines_added"]) == (False, 0, 0)
    assert res["violations"] == 2
    assert store.version == 1 and sorted(os.listdir(os.path.join(store.folder, "orders"))) == [os.path.basename(p) for p in store.paths("orders")]


def test_order_issue_log(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up raw order rows for the test.
    raw = spark.createDataFrame([
        (1, 5, "2024-03-07 10:00:00", t0), (1, 5, "2024-03-07 10:00:00", t0),
        (2, None, "07-03-2024", t0), (3, 6, "   ", t0), (4, None, "2024-02-30", t0), (5, None, "2024-3-7", t0),
    ], "order_id long, customer_id long, order_date string, ingested_at timestamp_ntz")
    got = sorted((r["order_id"], r["issue"], r["old_value"], r["new_value"]) for r in order_issues(raw).collect())
    assert got == [(2, "date_fixed", "07-03-2024", "2024-03-07 00:00:00"), (2, "null_customer", None, None),
                   (3, "date_unparseable", "   ", None), (4, "date_unparseable", "2024-02-30", None),
                   (5, "null_customer", None, None)]


def test_cohort_offsets_on_period_boundaries(spark):
    from tillroll.plans.shop_customers import registration_cohorts

    reg = dt.date(2024, 1, 1)
    customers = spark.createDataFrame([(1, "A", None, reg, "VIP")],
                                      "customer_id long, customer_name string, email string, "
                                      "registration_date date, customer_type string")
    # Orders at chosen distances from registration midnight (made-up rows for the test).
    cases = {
        -1: None, 0: 0, 14: 0, 15: 1, 44: 1, 45: 2, 74: 2, 75: 3, 104: 3, 105: 4, 119: 4, 120: None,
    }
    rows = []
    for i, (d, _) in enumerate(cases.items()):
        for hour in (0, 23):
            ts = dt.datetime.combine(reg + dt.timedelta(days=d), dt.time(hour, 59 if hour else 0))
            rows.append((i * 10 + hour, 1, ts))
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_ts timestamp_ntz")
    # Each single-order frame shows where that order lands.
    for d, want in cases.items():
        ts0 = dt.datetime.combine(reg + dt.timedelta(days=d), dt.time(0, 0))
        ts1 = dt.datetime.combine(reg + dt.timedelta(days=d), dt.time(23, 59))
        for ts in (ts0, ts1):
            one = orders.filter(orders.order_ts == ts)
            got = registration_cohorts(customers, one).collect()
            if want is None:
                assert got == [], (d, ts)
            else:
                row = got[0]
                cols = [row[f"month_{k}"] for k in range(4)]
                assert cols == [1 if k == want else 0 for k in range(4)], (d, ts, cols)


def _opened(spark, orders, lines, customers, products, before: int) -> PublishedTables:
    store = PublishedTables(spark, os.path.join(tempfile.mkdtemp(prefix="tillroll-batch-"), "store"))
    open_store(orders.filter(orders.batch_no < before), lines.filter(lines.batch_no < before), customers, products, store)
    return store


def _clean_batches(spark):
    # Made-up clean store rows for the test.
    customers = spark.createDataFrame([(1, "Ann", "Lee", "ann@example.org", "Town", "State", D, None)], CUSTOMERS)
    products = spark.createDataFrame([(10, "Lamp", "Home", None, Decimal("20.00"), 5)], PRODUCTS)
    orders = spark.createDataFrame([(100 + b, 1, D, None, Decimal("10.00"), b) for b in range(3)], ORDERS)
    lines = spark.createDataFrame([(1000 + b, 100 + b, 10, q, Decimal("5.00"), None, b) for b, q in enumerate((2, 1, 3))], LINES)
    return orders, lines, customers, products


def _state(store: PublishedTables):
    return (store.read("orders").count(), store.read("order_lines").count(), store.read("products").first()["stock_qty"])


def test_accepted_batches_add_their_own_rows(spark):
    orders, lines, customers, products = _clean_batches(spark)
    store = _opened(spark, orders, lines, customers, products, before=0)
    for batch, stock in ((0, 3), (1, 2)):
        res = append_order_batch(orders, lines, batch, store).first()
        assert (res["accepted"], res["orders_added"], res["lines_added"], res["violations"]) == (True, 1, 1, 0)
        assert _state(store) == (batch + 1, batch + 1, stock)
        assert [r.batch_no for r in spark.read.parquet(store.paths("orders")[-1]).collect()] == [batch]
    # Batch 2 asks for 3 lamps, of which 2 are left.
    assert append_order_batch(orders, lines, 2, store).first()["accepted"] is False
    assert _state(store) == (2, 2, 2)
    # The same batch again repeats its ids.
    assert append_order_batch(orders, lines, 1, store).first()["violations"] == 2


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_a_stop_between_two_writes_leaves_the_old_state(spark, monkeypatch, stop_after):
    orders, lines, customers, products = _clean_batches(spark)
    store = _opened(spark, orders, lines, customers, products, before=1)
    writes = []

    def write_or_stop(change, name, rows, sink, options, write=Change._write):
        if len(writes) == stop_after:
            raise KeyboardInterrupt
        writes.append(name)
        return write(change, name, rows, sink, options)

    with monkeypatch.context() as patch:
        patch.setattr(Change, "_write", write_or_stop)
        if stop_after == 3:
            patch.setattr(Change, "commit", lambda change: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            append_order_batch(orders, lines, 1, store)
    assert len(writes) == stop_after and _state(store) == (1, 1, 5)
    assert append_order_batch(orders, lines, 1, store).first()["accepted"] is True
    assert _state(store) == (2, 2, 4)


def test_rejected_rows_reject_the_rows_that_name_them(spark):
    # Made-up store rows for the test: each customer but the last leads to one order and one line.
    customers = spark.createDataFrame([
        (1, "Ann", "Lee", "ann@example.org", "Town", "State", D, None), (2, "Bo", None, "bo@example.org", "Town", "State", D, True),
        (4, "Di", "Fox", "same@example.org", "Town", "State", D, True), (3, "Cy", "Orr", "same@example.org", "Town", "State", D, True)], CUSTOMERS)
    products = spark.createDataFrame([(10, "Lamp", "Home", "Lux", Decimal("20.00"), None), (11, "Desk", "Home", None, Decimal("9.00"), 1)], PRODUCTS)
    orders = spark.createDataFrame([
        (100, 1, D, None, Decimal("1.00"), 0), (101, 2, D, "Shipped", Decimal("1.00"), 0), (103, 3, D, "Shipped", Decimal("1.00"), 0),
        (104, 4, D, "Shipped", Decimal("1.00"), 0), (100, 1, D, "Shipped", Decimal("2.00"), 1), (105, 1, D, "shipped", Decimal("1.00"), 0)], ORDERS)
    lines = spark.createDataFrame([(1000 + o, o, p, 1, Decimal("5.00"), None, 0) for o, p in ((100, 10), (101, 10), (103, 11), (104, 10), (105, 10), (999, 10))], LINES)
    store = PublishedTables(spark, tempfile.mkdtemp(prefix="tillroll-build-"))
    extracts = dict(zip(EXTRACTS, (customers, products, orders, lines)))
    for _ in range(2):
        counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in build_database(extracts, store).collect()}
        assert counts == {"customers": (4, 2, 2), "products": (2, 1, 1), "orders": (6, 2, 4), "order_items": (6, 1, 5)}

    def rules(name, key):
        return sorted((r[key], r.broken_rule) for r in store.read(f"{name}_rejected").collect())

    assert rules("customers", "customer_id") == [(2, "not_null:last_name"), (4, "repeated:email")]
    assert rules("products", "product_id") == [(11, "not_null:brand")]
    assert rules("orders", "order_id") == [(100, "repeated:order_id"), (101, "unknown:customer_id"), (104, "unknown:customer_id"), (105, "status_in_list")]
    assert rules("order_items", "item_id") == [
        (1101, "unknown:order_id"), (1103, "unknown:product_id"), (1104, "unknown:order_id"), (1105, "unknown:order_id"), (1999, "unknown:order_id")]
    line, = store.read("order_items").collect()
    assert (line.item_id, line.discount_pct) == (1100, Decimal("0.00")) and store.read("products").first().stock_qty == 0
