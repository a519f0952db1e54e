"""Watches what the shop's feeds deliver day by day: new keys, rows sent again, exact copies and days with too little."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources import Tables

#: Key column of each feed's table.
FEED_KEYS = {"orders": "order_id", "items": "item_id", "deliveries": "order_id"}
#: Days before a day whose mean volume it is compared with.
TRAILING_DAYS = 7


def feed_monitor(orders: DataFrame, items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per feed and day from the feed's first to its last arrival, also for days without any.

    The rows of a day are ``new_keys`` (the key's first arrival), ``resent`` (a later arrival of a known key) or
    ``copies`` (another row of the same arrival). A day is low when it brings less than half the mean of the
    ``TRAILING_DAYS`` before it; a feed's first days have no such mean and are never low. Rows without an arrival
    time belong to no day; rows without a key share one.
    """
    frames = {"orders": orders, "items": items, "deliveries": deliveries}
    rows = reduce(DataFrame.unionAll, [frames[feed].select(F.lit(feed).alias("feed"), F.col(key).cast("bigint").alias("key"), "ingested_at")
                                       for feed, key in FEED_KEYS.items()]).where("ingested_at is not null")
    # Rows shrink to arrivals, and arrivals to keys, with partial sums before each shuffle: no task holds all rows of a key.
    arrivals = rows.groupBy("feed", "key", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    firsts = arrivals.groupBy("feed", "key").agg(F.min("ingested_at").alias("ingested_at"))
    day = F.to_date("ingested_at").alias("arrival_day")
    counted = (arrivals.select("feed", day, "n", F.lit(1).alias("arrival"), F.lit(0).alias("first"))
               .unionAll(firsts.select("feed", day, F.lit(0), F.lit(0), F.lit(1)))
               .groupBy("feed", "arrival_day").agg(F.sum("n").alias("arrived"), F.sum("arrival").alias("arrivals"), F.sum("first").alias("new_keys")))
    # From here on there is one row per feed and day.
    days = (counted.groupBy("feed").agg(F.min("arrival_day").alias("first_day"), F.max("arrival_day").alias("last_day"))
            .select("feed", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("arrival_day")))
    filled = days.join(counted, ["feed", "arrival_day"], "left").fillna(0, ["arrived", "arrivals", "new_keys"])
    before = F.sum("arrived").over(Window.partitionBy("feed").orderBy("arrival_day").rowsBetween(-TRAILING_DAYS, -1))
    low = (F.datediff("arrival_day", "first_day") >= TRAILING_DAYS) & (F.col("arrived") * 2 * TRAILING_DAYS < before)
    return filled.select("feed", "arrival_day", "arrived", "new_keys", (F.col("arrivals") - F.col("new_keys")).alias("resent"),
                         (F.col("arrived") - F.col("arrivals")).alias("copies"), F.coalesce(low, F.lit(False)).alias("low_volume"))


FEED_MONITOR_SQL = """
WITH feeds AS (
  SELECT 'orders' AS feed, order_id AS key, ingested_at FROM shop_orders
  UNION ALL SELECT 'items', item_id, ingested_at FROM shop_order_items
  UNION ALL SELECT 'deliveries', order_id, ingested_at FROM shop_deliveries),
marked AS (
  SELECT feed, CAST(ingested_at AS DATE) AS day, nth > 1 AS is_copy,
         nth = 1 AND ingested_at = min(ingested_at) OVER (PARTITION BY feed, key) AS is_new
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, key, ingested_at) AS nth FROM feeds WHERE ingested_at IS NOT NULL)),
spans AS (SELECT feed, min(day) AS first_day, max(day) AS last_day FROM marked GROUP BY feed),
days AS (SELECT feed, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
counted AS (
  SELECT feed, day, first_day, count(is_new) AS arrived, count(*) FILTER (is_new) AS new_keys, count(*) FILTER (is_copy) AS copies
  FROM days LEFT JOIN marked USING (feed, day) GROUP BY ALL)
SELECT feed, day AS arrival_day, arrived, new_keys, arrived - new_keys - copies AS resent, copies,
       day - first_day >= 7 AND arrived < 0.5 * avg(arrived) OVER (PARTITION BY feed ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS low_volume
FROM counted
"""


def feed_monitor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return feed_monitor(t.shop_orders, t.shop_order_items, t.shop_deliveries)
