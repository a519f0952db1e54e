"""Streaming merge of order header rows into a current-state order table.

The latest arrival of each order wins. Rows whose raw ``order_date`` cannot
be parsed are copied, with their raw text, to a quarantine table; an order
whose latest row does not parse is left out of the current table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import with_parsed_order_date
from tillroll.sources import new_work_dir
from tillroll.streaming.keyed_state import current_by_key, merge_by_key, stream_table

ROW_FIELDS = ("customer_id", "order_date", "status", "region_code", "ingested_at")


def start_order_status_upsert(orders_stream: DataFrame, work_dir: str, available_now: bool = True):
    """Start the merge and the quarantine queries; returns both query handles."""
    latest = F.max_by(F.struct(*ROW_FIELDS), "ingested_at").alias("latest")
    seen = F.collect_set("ingested_at").alias("seen")
    merge = merge_by_key(orders_stream, "order_id", [latest, seen], os.path.join(work_dir, "state"),
                         os.path.join(work_dir, "_checkpoints", "state"), available_now)
    bad = with_parsed_order_date(orders_stream, "order_date").filter(F.col("order_ts").isNull()).drop(
        "order_ts", "date_format")
    writer = (bad.writeStream.format("parquet").option("path", os.path.join(work_dir, "quarantine"))
              .option("checkpointLocation", os.path.join(work_dir, "_checkpoints", "quarantine")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return merge, writer.start()


def current_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current-state order table: one row per order whose latest row parses."""
    state = current_by_key(spark, os.path.join(work_dir, "state"), "order_id")
    flat = state.select("order_id", "latest.*", (F.size("seen") - 1).cast("bigint").alias("updates"))
    parsed = with_parsed_order_date(flat, "order_date").filter(F.col("order_ts").isNotNull())
    return parsed.select("order_id", "customer_id", "order_ts", "status", "region_code", "ingested_at", "updates")


def quarantined_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_dir, "quarantine"))


def order_status_upsert(spark: SparkSession, orders_stream: DataFrame, work_dir: str) -> DataFrame:
    """Run the merge over everything available and return the current-state table."""
    for q in start_order_status_upsert(orders_stream, work_dir, available_now=True):
        q.awaitTermination()
    return current_orders(spark, work_dir)


def order_status_upsert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    stream = stream_table(spark, base_dir, "shop_orders")
    return order_status_upsert(spark, stream, new_work_dir(spark, "shop_order_status_upsert"))


ORDER_STATUS_UPSERT_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn,
                        count(DISTINCT ingested_at) OVER (PARTITION BY order_id) - 1 AS updates
                 FROM shop_orders) WHERE rn = 1),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(tok1, '^\d{4}-\d{1,2}-\d{1,2}$') AND NOT starts_with(tok1, '0000') AND time_ok THEN try_strptime(tok1, '%Y-%m-%d')::DATE END AS ymd,
    CASE WHEN regexp_matches(tok1, '^\d{1,2}-\d{1,2}-\d{4}$') AND NOT ends_with(tok1, '-0000') AND time_ok THEN try_strptime(tok1, '%d-%m-%Y')::DATE END AS dmy
  FROM (SELECT *, tok2 IS NULL OR regexp_matches(tok2, '^([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$') AS time_ok
        FROM (SELECT *, toks[1] AS tok1, CASE WHEN len(toks) > 1 THEN toks[2] END AS tok2
              FROM (SELECT *, string_split_regex(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '\s+') AS toks
                    FROM latest))))
SELECT order_id, customer_id,
       make_timestamp(year(coalesce(ymd, dmy)), month(coalesce(ymd, dmy)), day(coalesce(ymd, dmy)),
                      coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 1) AS INT), 0),
                      coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 2) AS INT), 0),
                      coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 3) AS INT), 0)::DOUBLE) AS order_ts,
       status, region_code, ingested_at, CAST(updates AS BIGINT) AS updates
FROM p WHERE coalesce(ymd, dmy) IS NOT NULL
"""
