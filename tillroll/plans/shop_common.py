"""Shared preparation of the shop extract.

The shop extract delivers orders and order items more than once: exact copies,
and re-sends with a later ``ingested_at``. Every shop query works on the
*loaded* view of it:

* orders: per ``order_id`` the earliest-ingested row, kept only when its raw
  ``order_date`` parses (see :func:`tillroll.functions.parse_order_date`);
* items: per ``item_id`` the earliest-ingested row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, with_parsed_order_date
from tillroll.operators.dedupe import first_per_key


def first_orders(orders_raw: DataFrame) -> DataFrame:
    """One row per order_id: the earliest-ingested one, with ``order_ts`` and ``date_format``.

    The date is parsed before the per-key selection: the window then keeps the
    parsed columns as plain values, so a later filter on them does not repeat
    the parse.
    """
    parsed = with_parsed_order_date(orders_raw, "order_date")
    return first_per_key(parsed, ["order_id"], [F.col("ingested_at").asc()])


def kept_orders(orders_raw: DataFrame) -> DataFrame:
    """Loaded orders: ``order_id, customer_id, order_ts, status, region_code, ingested_at``.

    A column that the extract lacks is left out.
    """
    columns = ("order_id", "customer_id", "order_ts", "status", "region_code", "ingested_at")
    return (first_orders(orders_raw)
            .filter(F.col("order_ts").isNotNull())
            .select(*[c for c in columns if c == "order_ts" or c in orders_raw.columns]))


def loaded_items(items_raw: DataFrame) -> DataFrame:
    """Loaded items: one row per item_id, the earliest-ingested, with ``rev`` added."""
    first = first_per_key(items_raw, ["item_id"], [F.col("ingested_at").asc()])
    return first.withColumn("rev", line_revenue())


def order_item_totals(items: DataFrame) -> DataFrame:
    """Items pre-aggregated per order before any join to orders.

    ``rev`` (NULL only when every line's revenue is NULL), ``lines``,
    ``return_lines`` and ``has_rev`` (number of lines with a revenue).
    Aggregating first shrinks the join input to one row per order and lets
    Spark combine map-side, which also absorbs hot orders.
    """
    return (items.groupBy("order_id")
            .agg(F.sum("rev").alias("rev"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("quantity") < 0).alias("return_lines")))


# DuckDB versions of the same preparation, used as oracles in tests.
KEPT_ORDERS_SQL = r"""
kept_orders AS (
  SELECT order_id, customer_id, status, region_code, ingested_at,
         make_timestamp(year(d), month(d), day(d), hh, mi, ss::DOUBLE) AS order_ts
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(tok1, '^\d{4}-\d{1,2}-\d{1,2}$') AND NOT starts_with(tok1, '0000') AND time_ok
           THEN try_strptime(tok1, '%Y-%m-%d')::DATE END AS ymd,
      CASE WHEN regexp_matches(tok1, '^\d{1,2}-\d{1,2}-\d{4}$') AND NOT ends_with(tok1, '-0000') AND time_ok
           THEN try_strptime(tok1, '%d-%m-%Y')::DATE END AS dmy,
      coalesce(ymd, dmy) AS d,
      coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 1) AS INT), 0) AS hh,
      coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 2) AS INT), 0) AS mi,
      coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 3) AS INT), 0) AS ss
    FROM (
      SELECT *, tok2 IS NULL OR regexp_matches(tok2, '^([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$') AS time_ok
      FROM (
        SELECT *, toks[1] AS tok1, CASE WHEN len(toks) > 1 THEN toks[2] END AS tok2
        FROM (
          SELECT *, string_split_regex(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '\s+') AS toks
          FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn
                FROM shop_orders) WHERE rn = 1))))
  WHERE d IS NOT NULL
)"""

LOADED_ITEMS_SQL = r"""
loaded_items AS (
  SELECT *, quantity * unit_price * (100 - discount_percent) * 0.01 AS rev
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ingested_at) AS rn
        FROM shop_order_items) WHERE rn = 1
)"""

# Product names cleaned the way the shop's cleaner does (strip, capitalise letter runs).
CLEAN_PRODUCTS_SQL = r"""
clean_products AS (
  SELECT product_id,
         array_to_string(list_transform(
             regexp_extract_all(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'),
             lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS product_name,
         category, subcategory, cost_price
  FROM shop_products
)"""


def with_ctes(*ctes: str) -> str:
    """Join DuckDB CTE bodies into one ``WITH`` clause."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
