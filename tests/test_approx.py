"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.plans.shop_common import kept_orders, loaded_items
from tillroll.plans.shop_customers import (
    customer_values, item_quantiles_approx, lifetime_value_quartiles_approx, monthly_unique_customers_approx,
)
from tillroll.sources import Tables


def test_item_quantiles_rank_bound(spark, small_dir):
    items = Tables(spark, small_dir).shop_order_items
    got = item_quantiles_approx(items).collect()
    assert len(got) == 15
    for r in got:
        vals = sorted(float(x[0]) for x in items.select(r["column_name"]).dropna().collect())
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks, r
        assert min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1, r


def test_monthly_unique_customers_within_five_percent(spark, small_dir):
    orders = kept_orders(Tables(spark, small_dir).shop_orders)
    got = {r["month"]: r["approx_customers"] for r in monthly_unique_customers_approx(orders).collect()}
    exact = {r["month"]: r["n"] for r in orders.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_approx_quartiles_respect_cut_points(spark, small_dir):
    t = Tables(spark, small_dir)
    orders, items = kept_orders(t.shop_orders), loaded_items(t.shop_order_items)
    got = lifetime_value_quartiles_approx(orders, items, t.shop_customers).collect()
    values = {r["customer_id"]: r["value"] for r in customer_values(orders, items, t.shop_customers).collect()}
    assert len(got) == len(values)
    by_q = {}
    for r in got:
        by_q.setdefault(r["quartile"], []).append(values[r["customer_id"]] or 0)
    # Quartiles are ordered bands: every value of a lower quartile is at most every value of a higher one.
    qs = sorted(by_q)
    for a, b in zip(qs, qs[1:]):
        assert max(by_q[a]) <= min(by_q[b])
    n = len(values)
    for k in qs:
        assert abs(len(by_q[k]) - n / 4) <= 0.02 * n + 2
