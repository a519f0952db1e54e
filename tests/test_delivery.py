"""Delivery times per region on small made-up orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans.shop_delivery import delivery_lead_time


def test_lead_time_quantiles_do_not_gather_a_region(spark):
    start = F.timestamp_seconds(F.lit(1_700_000_000))
    orders = spark.range(1000).select(F.col("id").alias("order_id"), start.alias("order_ts"), F.when(F.col("id") >= 10, "north").alias("region_code"))
    after = F.timestamp_seconds(F.lit(1_700_000_000) + (F.col("id") % 500) * 86400)
    result = delivery_lead_time(orders, spark.range(1000).select(F.col("id").alias("order_id"), after.alias("delivered_at"), start.alias("ingested_at")))
    got = {r.region_code: (r.deliveries, r.median_days, r.p90_days) for r in result.collect()}
    times = sorted(i % 500 for i in range(10, 1000))
    assert got[None] == pytest.approx((10, 4.5, 8.1))
    assert got["north"] == pytest.approx((990, (times[494] + times[495]) / 2, times[890] + 0.1 * (times[891] - times[890])))
    assert "percentile" not in result._jdf.queryExecution().toString()
