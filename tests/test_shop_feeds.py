"""Feed monitor, typed catalogue and demand forecast on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.plans.catalogue import LISTING_COLUMNS
from tillroll.plans.catalogue_load import load_listings, typed_listings
from tillroll.plans.shop_common import kept_orders, loaded_items
from tillroll.plans.shop_feeds import feed_monitor
from tillroll.plans.shop_forecast import demand_forecast
from tillroll.sources import PublishedTables, Tables


def test_feed_days_are_counted_by_kind(spark):
    def feed(key, *rows):
        return spark.createDataFrame([(k, dt.datetime(2024, 1, day, hour)) for k, day, hour in rows], f"{key} long, ingested_at timestamp_ntz")

    orders = feed("order_id", (1, 1, 5), (1, 1, 5), (1, 1, 9), (2, 1, 9), (1, 4, 0), (2, 4, 0), (2, 4, 0), (3, 4, 0))
    # Seven days of four rows each, then one with two (half, not low) and one with one (below half of 26 / 7).
    items = feed("item_id", *[(day * 10 + i, day, 0) for day in range(1, 8) for i in range(4)], (100, 8, 0), (101, 8, 0), (102, 9, 0))
    found = {(r.feed, r.arrival_day.day): tuple(r)[2:] for r in feed_monitor(orders, items, feed("order_id")).collect()}
    assert {k: v for k, v in found.items() if k[0] == "orders"} == {
        ("orders", 1): (4, 2, 1, 1, False), ("orders", 2): (0, 0, 0, 0, False), ("orders", 3): (0, 0, 0, 0, False), ("orders", 4): (4, 1, 2, 1, False)}
    assert [found["items", d] for d in (7, 8, 9)] == [(4, 4, 0, 0, False), (2, 2, 0, 0, False), (1, 1, 0, 0, True)]
    assert len(found) == 13


def test_typed_catalogue_of_odd_text(spark):
    def listing(product_id, **texts):
        return tuple({"product_id": product_id, "initial_price": 10.125, **texts}.get(name) for name, _ in LISTING_COLUMNS)

    whole = listing(1, final_price='"₹12,34,719.50"', breadcrumbs=r'["Home","Café \"A\""," x "]', sizes="[]", product_details='{"size_fit":"R","description":"a\\nb"}',
                    product_specifications='[{"name":"Sleeve","value":"Long"},{"name":"Fabric","value":"Silk"},{"name":"Fabric","value":"Wool"}]',
                    amount_of_stars='{"1":2,"5":40}', best_offer='{"code":"SAVE"}', more_offers='[{"seller":"b","price":20},{"price":9.5},{"seller":"c"}]')
    # Deliberately broken text, made up for the test.
    broken = listing(2, final_price="on request", breadcrumbs='["Home"', sizes='["S"] and more', product_details="{'description':'a'}", product_specifications='[]',
                     amount_of_stars="{}", best_offer='{"code":"A"}, {"code":"B"}', more_offers="[]")
    schema = ", ".join(f"{n} {t}" for n, t in LISTING_COLUMNS)
    rows = spark.createDataFrame([whole, whole, broken, listing(3, sizes='["S"]] x', best_offer='{"code":"A"}} x'), listing(3, rating=4.0)], schema)
    tables = PublishedTables(spark, tempfile.mkdtemp(prefix="tillroll-listings-"))
    for _ in range(2):
        found = load_listings(rows, tables)
    got = sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0], r[3] or 0))
    none = (None,) * 9
    assert got == [
        (1, None, None, None, None, D("10.13"), D("1234719.50"), ["Home", 'Café "A"', " x "], [], "a\nb", "Silk", 42, "SAVE", D("9.50")),
        (2, None, None, None, None, D("10.13"), *none[1:]), (3, None, None, None, None, D("10.13"), *none[1:]), (3, None, None, 4.0, None, D("10.13"), *none[1:])]
    assert tables.read("listings").count() == 4 and typed_listings(rows.limit(0)).count() == 0


def test_forecast_beats_the_last_period_and_ignores_the_future(spark, small_dir):
    t = Tables(spark, small_dir)
    orders, items = kept_orders(t.shop_orders), loaded_items(t.shop_order_items)
    rows = demand_forecast(orders, items, t.shop_products).collect()
    past = {r.product_id: r for r in demand_forecast(orders.where("order_ts < timestamp_ntz'2024-10-01'"), items, t.shop_products).collect()}
    assert len(rows) == len(past) == t.shop_products.count() and not any(r.actual_units for r in past.values())
    assert all(r.forecast_units == pytest.approx(past[r.product_id].forecast_units) and r.forecast_units >= 0 for r in rows)
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) < sum(abs(r.units_before - r.actual_units) for r in rows)


def test_forecast_periods_include_their_start_only(spark):
    cutoff, second = dt.datetime(2024, 10, 1), dt.timedelta(seconds=1)
    times = [cutoff, cutoff - second, cutoff - dt.timedelta(days=28), cutoff - dt.timedelta(days=28) - second, cutoff + dt.timedelta(days=28) - second, cutoff + dt.timedelta(days=28)]
    orders = spark.createDataFrame(list(enumerate(times)), "order_id long, order_ts timestamp_ntz")
    items = orders.select("order_id", F.lit(7).cast("long").alias("product_id"), F.pow(10, "order_id").cast("int").alias("quantity"))
    returned = items.withColumn("quantity", -F.col("quantity"))
    products = spark.createDataFrame([(7,), (8,)], "product_id long")
    found = {r.product_id: r for r in demand_forecast(orders, items.unionAll(returned), products).collect()}
    assert (found[7].units_before, found[7].actual_units, found[8].units_before, found[8].actual_units) == (110, 10001, 0, 0)
    assert found[8].forecast_units >= 0 and demand_forecast(orders, items, products.limit(0)).count() == 0
