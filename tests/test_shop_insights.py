"""Breakdown, fact table, customer scores and discounts on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll.plans.shop_common import kept_orders, loaded_items
from tillroll.plans.shop_customers import customer_order_gaps, customer_scorecard
from tillroll.plans.shop_delivery import discount_effectiveness
from tillroll.plans.shop_fact import build_sales_fact, category_margins, period_rows, sales_fact
from tillroll.plans.shop_revenue import region_revenue_breakdown, revenue_by_category, top_customers_by_revenue
from tillroll.plans.shop_scoring import churn_scores, customer_rfm
from tillroll.sources import PublishedTables, Tables

T0 = dt.datetime(2024, 1, 1)
D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    # Made up for the tests. Order 4 has no customer and order 5 an unknown one; item 7 belongs to no order, items 8 and 9 to no known product.
    orders = spark.createDataFrame([
        (1, 10, "2024-05-31 23:59:59", "PLACED", "EU", T0), (2, 10, "2024-06-01", "SHIPPED", "EU", T0), (3, 11, "2024-06-30 12:00:00", None, "NA", T0),
        (4, None, "2024-07-01", "PLACED", "NA", T0), (5, 99, "2024-07-02", "PLACED", "NA", T0)],
        "order_id long, customer_id long, order_date string, status string, region_code string, ingested_at timestamp_ntz")
    items = spark.createDataFrame([
        (1, 1, 1, 2, D("10.00"), D("0"), T0), (2, 1, 2, 1, D("5.00"), D("50"), T0), (3, 2, 1, -1, D("10.00"), D("0"), T0), (4, 3, 3, 1, D("0.05"), D("50"), T0),
        (5, 4, 1, 3, D("10.00"), D("10"), T0), (6, 5, 2, 1, D("4.00"), None, T0), (7, 77, 1, 1, D("10.00"), D("0"), T0),
        (8, 1, 55, 1, D("1.00"), D("0"), T0), (9, 2, None, 1, D("1.00"), D("0"), T0)],
        "item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), discount_percent decimal(5,2), ingested_at timestamp_ntz")
    products = spark.createDataFrame([(1, " red TEE ", "Tops", "Tees", D("4.00")), (2, "cap", "Hats", "Caps", D("1.00")), (3, "gift", None, "Misc", None)],
                                     "product_id long, product_name string, category string, subcategory string, cost_price decimal(12,2)")
    customers = spark.createDataFrame([(10, "Ann Lee", "a@example.org", T0.date(), "VIP"), (11, "Bo Ray", "b@example.org", T0.date(), "REGULAR"), (12, "Cy Orr", None, T0.date(), "VIP")],
                                      "customer_id long, customer_name string, email string, registration_date date, customer_type string")
    return kept_orders(orders), loaded_items(items), products, customers


def test_breakdown_tells_missing_categories_from_subtotals(shop):
    orders, items, products, _ = shop
    found = {tuple(r)[:4]: tuple(r)[4:] for r in region_revenue_breakdown(orders, items, products).collect()}
    assert found == {
        (3, "EU", "Tops", "Tees"): (D("10.00"), 2), (3, "EU", "Hats", "Caps"): (D("2.50"), 1), (3, "NA", None, "Misc"): (D("0.03"), 1),
        (3, "NA", "Tops", "Tees"): (D("27.00"), 1), (3, "NA", "Hats", "Caps"): (D("0.00"), 1),
        (2, "EU", "Tops", None): (D("10.00"), 2), (2, "EU", "Hats", None): (D("2.50"), 1), (2, "NA", None, None): (D("0.03"), 1),
        (2, "NA", "Tops", None): (D("27.00"), 1), (2, "NA", "Hats", None): (D("0.00"), 1),
        (1, "EU", None, None): (D("12.50"), 2), (1, "NA", None, None): (D("27.03"), 3), (0, None, None, None): (D("39.53"), 5)}
    assert [tuple(r) for r in region_revenue_breakdown(orders.limit(0), items, products).collect()] == [(0, None, None, None, D("0.00"), 0)]


def test_breakdown_counts_an_order_once_on_each_level(spark):
    # Made up for the test: order 1 has all products, one of them twice; product 3 is listed twice, and one line has no order.
    orders = spark.createDataFrame([(1, "EU"), (2, None), (3, "EU")], "order_id long, region_code string")
    items = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, 3), (1, 4), (2, 2), (2, 4), (None, 1)], "order_id long, product_id long").withColumn("rev", F.lit(D("1.00")))
    products = spark.createDataFrame([(1, "Tops", "Tees"), (2, "Tops", None), (3, None, "Tees"), (3, None, "Tees"), (4, None, None)], "product_id long, category string, subcategory string")
    found = sorted((tuple(r) for r in region_revenue_breakdown(orders, items, products).collect()), key=str)
    assert found == sorted([
        (3, "EU", "Tops", "Tees", D("2.00"), 1), (3, "EU", "Tops", None, D("1.00"), 1), (3, "EU", None, "Tees", D("2.00"), 1), (3, "EU", None, None, D("1.00"), 1),
        (3, None, "Tops", None, D("1.00"), 1), (3, None, None, None, D("1.00"), 1),
        (2, "EU", "Tops", None, D("3.00"), 1), (2, "EU", None, None, D("3.00"), 1), (2, None, "Tops", None, D("1.00"), 1), (2, None, None, None, D("1.00"), 1),
        (1, "EU", None, None, D("6.00"), 1), (1, None, None, None, D("2.00"), 1), (0, None, None, None, D("8.00"), 2)], key=str)


def test_revenue_queries(shop):
    orders, items, products, customers = shop
    # The item without an order counts for its product.
    assert {r.category: r.total_revenue for r in revenue_by_category(items, products).collect()} == {"Tops": D("47.00"), "Hats": D("2.50"), None: D("0.03")}
    top = top_customers_by_revenue(orders, items, customers).collect()
    assert [r.customer_id for r in top][:2] == [10, 11]


def test_order_gaps_before_and_after_1970(spark):
    times = [dt.datetime(1960, 2, 29, 5), dt.datetime(1969, 12, 31, 23, 30), dt.datetime(1970, 1, 1, 0, 10), dt.datetime(1970, 1, 1, 0, 10), dt.datetime(9999, 12, 31)]
    orders = spark.createDataFrame([(i, c, t) for i, t in enumerate(times) for c in (1, None)], "order_id long, customer_id long, order_ts timestamp_ntz")
    found = sorted((r.order_id, r.previous_order_date) for r in customer_order_gaps(orders).collect())
    assert found == [*enumerate([None, *times[:-1]])]


def test_scorecard_of_customers_with_and_without_orders(spark, shop):
    orders, items, _, customers = shop
    found = {r.customer_id: tuple(r)[1:] for r in customer_scorecard(customers, orders, items).collect()}
    first, last, only = dt.datetime(2024, 5, 31, 23, 59, 59), dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 30, 12)
    assert found == {10: ("VIP", 2, first, last, D("14.50"), D("0.0"), "Healthy"), 11: ("REGULAR", 1, only, only, D("0.03"), None, "Healthy"),
                     12: ("VIP", 0, None, None, D("0.00"), None, "Healthy")}
    # Orders count without items too.
    bare = customer_scorecard(customers, orders, items.limit(0)).filter("customer_id = 10").collect()
    assert [tuple(r) for r in bare] == [(10, "VIP", 2, first, last, D("0.00"), D("0.0"), "Healthy")]


def test_discount_effectiveness(shop):
    _, items, products, _ = shop
    found = {(r.category, r.discounted): tuple(r)[2:] for r in discount_effectiveness(items, products).collect()}
    assert found == {
        ("Tops", False): (2, 3, D("30.00"), D("30.00"), D("1.50")), ("Tops", True): (1, 3, D("30.00"), D("27.00"), D("3.00")),
        ("Hats", True): (1, 1, D("5.00"), D("2.50"), D("1.00")), (None, True): (1, 1, D("0.05"), D("0.03"), D("1.00"))}


def test_fact_table_keeps_every_item_and_reads_only_the_months_asked_for(spark, shop):
    orders, items, products, customers = shop
    tables = PublishedTables(spark, tempfile.mkdtemp(prefix="tillroll-fact-"))
    for _ in range(2):
        stored = build_sales_fact(sales_fact(orders, items, products, customers), tables)
    rows = {r.item_id: r for r in tables.read("sales_fact").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 8, 9]
    assert (rows[1].customer_type, rows[1].product_name, rows[1].revenue, rows[1].cost, rows[1].margin) == ("VIP", "Red Tee", D("20.000000"), D("8.00"), D("12.000000"))
    assert (rows[5].customer_id, rows[5].customer_type, rows[6].customer_id, rows[6].customer_type, rows[6].revenue, rows[6].cost, rows[6].margin) == (
        None, None, 99, None, None, D("1.00"), None)
    assert (rows[8].product_id, rows[8].product_name, rows[9].product_id, rows[9].cost, rows[4].margin) == (55, None, None, None, None)
    june = period_rows(stored, dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    assert sorted(r.item_id for r in june.collect()) == [3, 4, 9]
    assert [tuple(r) for r in category_margins(june).collect()] == [("Tops", 1, D("-10.00"), D("-4.00"), D("-6.00"))]
    scan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in scan and "PushedFilters: [IsNotNull(order_ts)" in scan
    read = june.select(F.input_file_name().alias("file")).distinct().collect()
    assert {r.file.split("order_month=")[1][:7] for r in read} == {"2024-06"} and len(stored.inputFiles()) > len(read)


def test_equal_figures_have_equal_scores(spark):
    # Customers 1 to 10 in the order of their last order, made up for the test: 4 to 9 on the same day.
    days = {1: 1, 2: 2, 3: 3, **dict.fromkeys(range(4, 10), 5), 10: 9}
    orders = spark.createDataFrame([(c * 10 + k, c, dt.datetime(2024, 1, d)) for c, d in days.items() for k in range(2 if c == 1 else 1)] + [(999, None, dt.datetime(2024, 1, 11))],
                                   "order_id long, customer_id long, order_ts timestamp_ntz")
    items = spark.createDataFrame([(10, 1, D("5.00")), (20, 1, D("-1.00"))], "order_id long, quantity int, rev decimal(12,2)")
    customers = spark.range(1, 11).withColumnRenamed("id", "customer_id")
    found = {r.customer_id: tuple(r)[1:] for r in customer_rfm(orders, items, customers).collect()}
    assert found[1] == (10, 2, D("5.00"), 1, 5, 5) and found[2] == (9, 1, D("-1.00"), 1, 1, 1) and found[10] == (2, 1, D("0.00"), 5, 1, 1)
    assert {found[c] for c in range(4, 10)} == {(6, 1, D("0.00"), 2, 1, 1)} and found[3] == (8, 1, D("0.00"), 2, 1, 1)


def _auc(rows, score) -> float:
    ranked = sorted((score(r), r.churned) for r in rows)
    below = wins = ties = 0.0
    values: dict = {}
    for value, churned in ranked:
        values.setdefault(value, [0, 0])[churned] += 1
    for stayed, left in values.values():
        wins, ties, below = wins + left * below, ties + left * stayed / 2, below + stayed
    return (wins + ties) / (below * sum(left for _, left in values.values()))


def test_churn_scores_use_only_the_past(spark, small_dir):
    t = Tables(spark, small_dir)
    orders = kept_orders(t.shop_orders)
    # A session that has observed a query before can't send every object to its tasks.
    spark.range(1).observe(Observation(), F.count(F.lit(1))).collect()
    rows = churn_scores(orders, t.shop_customers).collect()
    past = {r.customer_id: r for r in churn_scores(orders.filter("order_ts < timestamp_ntz'2024-10-01'"), t.shop_customers).collect()}
    assert len(past) == len(rows) and all(r.churned for r in past.values())
    assert all(r.churn_probability == pytest.approx(past[r.customer_id].churn_probability, abs=1e-6) and r.orders_before == past[r.customer_id].orders_before for r in rows)
    assert _auc(rows, lambda r: r.churn_probability) >= _auc(rows, lambda r: -r.orders_before) - 0.05


def test_churn_without_a_past_or_with_one_outcome(spark):
    customers = spark.range(1, 4).withColumnRenamed("id", "customer_id")

    def scores(*days):
        made = spark.createDataFrame([(i, c, dt.datetime(2024, 9, 30) - dt.timedelta(days=d)) for i, (c, d) in enumerate(days)], "order_id long, customer_id long, order_ts timestamp_ntz")
        return {r.customer_id: r.churn_probability for r in churn_scores(made, customers).collect()}

    assert scores((1, 3), (2, 5), (7, 5)) == {1: 0.5, 2: 0.5}
    assert all(0.9 < p <= 1 for p in scores((1, 200), (2, 300)).values())
    assert all(0 <= p < 0.1 for p in scores((1, 200), (1, 20), (2, 300), (2, 3)).values())
