"""Streaming daily revenue per region, with late rows updating past days.

Two streaming aggregations keep the loaded view of the feed in the state
store: the earliest row of every order and of every item. Because the state
is keyed by id rather than by event time, an item arriving months after its
order still lands on the order's day. The daily figures are then computed
from the current states, items summed per order before the join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, round_money, with_parsed_order_date
from tillroll.plans.shop_common import KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, order_item_totals, with_ctes
from tillroll.sources import new_work_dir
from tillroll.streaming.keyed_state import current_by_key, merge_by_key, stream_table

ORDER_FIELDS = ("order_date", "region_code", "ingested_at")
ITEM_FIELDS = ("order_id", "product_id", "quantity", "unit_price", "discount_percent", "ingested_at")


def start_daily_revenue(orders_stream: DataFrame, items_stream: DataFrame, work_dir: str,
                        available_now: bool = True):
    """Start the two keyed-state queries (orders, items); returns their handles."""
    first_order = F.min_by(F.struct(*ORDER_FIELDS), "ingested_at").alias("first")
    first_item = F.min_by(F.struct(*ITEM_FIELDS), "ingested_at").alias("first")
    q1 = merge_by_key(orders_stream, "order_id", [first_order], os.path.join(work_dir, "orders"),
                      os.path.join(work_dir, "_checkpoints", "orders"), available_now)
    q2 = merge_by_key(items_stream, "item_id", [first_item], os.path.join(work_dir, "items"),
                      os.path.join(work_dir, "_checkpoints", "items"), available_now)
    return q1, q2


def daily_revenue(spark: SparkSession, work_dir: str) -> DataFrame:
    """Daily revenue, distinct orders and item lines per region from the current states."""
    orders = current_by_key(spark, os.path.join(work_dir, "orders"), "order_id").select("order_id", "first.*")
    kept = with_parsed_order_date(orders, "order_date").filter(F.col("order_ts").isNotNull())
    items = (current_by_key(spark, os.path.join(work_dir, "items"), "item_id").select("item_id", "first.*")
             .withColumn("rev", line_revenue()))
    per_order = order_item_totals(items)
    joined = kept.select("order_id", "region_code", F.to_date("order_ts").alias("order_day")).join(
        per_order, "order_id")
    return (joined.groupBy("region_code", "order_day")
            .agg(round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("bigint").alias("lines")))


def daily_revenue_stream(spark: SparkSession, orders_stream: DataFrame, items_stream: DataFrame,
                         work_dir: str) -> DataFrame:
    """Run both state queries over everything available and return the daily figures."""
    for q in start_daily_revenue(orders_stream, items_stream, work_dir, available_now=True):
        q.awaitTermination()
    return daily_revenue(spark, work_dir)


def daily_revenue_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_revenue_stream(spark, stream_table(spark, base_dir, "shop_orders"),
                                stream_table(spark, base_dir, "shop_order_items"),
                                new_work_dir(spark, "shop_daily_revenue_stream"))


DAILY_REVENUE_STREAM_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT o.region_code, CAST(o.order_ts AS DATE) AS order_day,
       CAST(round(coalesce(sum(i.rev), 0), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""
