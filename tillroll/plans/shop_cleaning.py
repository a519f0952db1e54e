"""Cleaning of the raw shop extract and the issue logs it produces.

Cleaning never removes evidence silently: every fixed date, dropped row and
renamed product is logged with its old and new value, and validation steps
(emails, orphan items) report without removing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import clean_product_name, email_is_valid, with_parsed_order_date
from tillroll.plans.shop_common import CLEAN_PRODUCTS_SQL, LOADED_ITEMS_SQL, loaded_items, with_ctes
from tillroll.sources import Tables


def order_issues(orders_raw: DataFrame) -> DataFrame:
    """One row per distinct raw order row and issue found while cleaning it.

    ``date_fixed``: a day-first date rewritten year-first (``new_value`` is the
    normalised text); ``date_unparseable``: the row is dropped and nothing else
    is logged for it; ``null_customer``: a kept row without a customer.
    """
    # Rows equal in (order_id, ingested_at) are copies, so this is the distinct-row set.
    rows = orders_raw.dropDuplicates(["order_id", "ingested_at"])
    parsed = with_parsed_order_date(rows, "order_date")
    date_issue = (F.when(F.col("date_format").isNull(), F.lit("date_unparseable"))
                  .when(F.col("date_format") == "day_first", F.lit("date_fixed")))
    date_row = F.struct(date_issue.alias("issue"), F.col("order_date").alias("old_value"),
                        F.when(F.col("date_format") == "day_first",
                               F.col("order_ts").cast("string")).alias("new_value"))
    customer_row = F.struct(F.lit("null_customer").alias("issue"), F.lit(None).cast("string").alias("old_value"),
                            F.lit(None).cast("string").alias("new_value"))
    issues = F.filter(F.array(date_row,
                              F.when(F.col("date_format").isNotNull() & F.col("customer_id").isNull(),
                                     customer_row)),
                      lambda s: s.isNotNull() & s["issue"].isNotNull())
    return (parsed.select("order_id", "ingested_at", F.explode(issues).alias("i"))
            .select("order_id", "ingested_at", "i.issue", "i.old_value", "i.new_value"))


ORDER_ISSUE_CTES = r"""
issue_rows AS (
  SELECT DISTINCT * FROM shop_orders),
issue_parse AS (
  SELECT *,
    CASE WHEN time_ok AND regexp_matches(tok1, '^\d{4}-\d{1,2}-\d{1,2}$') AND NOT starts_with(tok1, '0000') AND try_strptime(tok1, '%Y-%m-%d') IS NOT NULL
           THEN 'year_first'
         WHEN time_ok AND regexp_matches(tok1, '^\d{1,2}-\d{1,2}-\d{4}$') AND NOT ends_with(tok1, '-0000') AND try_strptime(tok1, '%d-%m-%Y') IS NOT NULL
           THEN 'day_first' END AS fmt
  FROM (SELECT *, tok2 IS NULL OR regexp_matches(tok2, '^([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$') AS time_ok
        FROM (SELECT *, toks[1] AS tok1, CASE WHEN len(toks) > 1 THEN toks[2] END AS tok2
              FROM (SELECT *, string_split_regex(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '\s+') AS toks
                    FROM issue_rows)))),
order_issues AS (
SELECT order_id, ingested_at, 'date_unparseable' AS issue, order_date AS old_value, NULL::VARCHAR AS new_value
FROM issue_parse WHERE fmt IS NULL
UNION ALL
SELECT order_id, ingested_at, 'date_fixed', order_date,
       strftime(try_strptime(tok1, '%d-%m-%Y')::DATE, '%Y-%m-%d') || ' ' ||
       printf('%02d:%02d:%02d', coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 1) AS INT), 0),
              coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 2) AS INT), 0),
              coalesce(TRY_CAST(regexp_extract(tok2, '^(\d+):(\d+):(\d+)$', 3) AS INT), 0))
FROM issue_parse WHERE fmt = 'day_first'
UNION ALL
SELECT order_id, ingested_at, 'null_customer', NULL, NULL FROM issue_parse WHERE fmt IS NOT NULL AND customer_id IS NULL)"""

ORDER_ISSUES_SQL = with_ctes(ORDER_ISSUE_CTES) + "SELECT * FROM order_issues"


def order_issues_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_issues(Tables(spark, base_dir).shop_orders)


def clean_products(products: DataFrame) -> DataFrame:
    """Products with names stripped and every run of letters capitalised."""
    return products.withColumn("product_name", clean_product_name("product_name"))


CLEAN_PRODUCTS_TABLE_SQL = with_ctes(CLEAN_PRODUCTS_SQL) + "SELECT * FROM clean_products"


def clean_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_products(Tables(spark, base_dir).shop_products)


def product_issues(products: DataFrame) -> DataFrame:
    """Products whose name the cleaner changed, with old and new names."""
    return (products.select("product_id", F.col("product_name").alias("old_value"),
                            clean_product_name("product_name").alias("new_value"))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


PRODUCT_ISSUES_SQL = with_ctes(CLEAN_PRODUCTS_SQL) + """
SELECT r.product_id, r.product_name AS old_value, c.product_name AS new_value
FROM shop_products r JOIN clean_products c ON r.product_id = c.product_id
WHERE r.product_name IS DISTINCT FROM c.product_name
"""


def product_issues_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_issues(Tables(spark, base_dir).shop_products)


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Customers whose email fails the address pattern (NULL fails too); email unchanged."""
    return customers.filter(~email_is_valid("email")).select("customer_id", "email")


INVALID_EMAILS_SQL = r"""
SELECT customer_id, email FROM shop_customers
WHERE email IS NULL OR NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
"""


def invalid_emails_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_emails(Tables(spark, base_dir).shop_customers)


def orphan_items(items: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Loaded items whose order_id occurs in no row of the raw order extract."""
    return (items.select("item_id", "order_id")
            .join(orders_raw.select("order_id"), "order_id", "left_anti")
            .select("item_id", "order_id"))


ORPHAN_ITEMS_SQL = with_ctes(LOADED_ITEMS_SQL) + """
SELECT item_id, order_id FROM loaded_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""


def orphan_items_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orphan_items(loaded_items(t.shop_order_items), t.shop_orders)


CLEANING_METRICS = ("order_issues", "date_fixed", "date_unparseable", "null_customer",
                    "product_issues", "invalid_emails", "orphan_items")


def cleaning_counts(order_log: DataFrame, product_log: DataFrame, email_log: DataFrame,
                    orphan_log: DataFrame) -> DataFrame:
    """The seven cleaning metrics counted from the four issue logs (always seven rows)."""
    def rows(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        # One aggregation per log, turned into one row per metric.
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), c.cast("bigint").alias("count"))
                          for m, c in counts.items()])
        return df.agg(pairs.alias("r")).select(F.explode("r").alias("r")).select("r.metric", "r.count")

    issue = F.col("issue")
    parts = [
        rows(order_log, {"order_issues": F.count(F.lit(1)),
                         "date_fixed": F.count_if(issue == "date_fixed"),
                         "date_unparseable": F.count_if(issue == "date_unparseable"),
                         "null_customer": F.count_if(issue == "null_customer")}),
        rows(product_log, {"product_issues": F.count(F.lit(1))}),
        rows(email_log, {"invalid_emails": F.count(F.lit(1))}),
        rows(orphan_log, {"orphan_items": F.count(F.lit(1))}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_report(orders_raw: DataFrame, products: DataFrame, customers: DataFrame,
                    items: DataFrame) -> DataFrame:
    """Counts of the problems found by the cleaning step, one row per kind (always seven rows)."""
    return cleaning_counts(order_issues(orders_raw), product_issues(products), invalid_emails(customers),
                           orphan_items(items, orders_raw))


def cleaning_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cleaning_report(t.shop_orders, t.shop_products, t.shop_customers, loaded_items(t.shop_order_items))


def duplicate_item_report(items_raw: DataFrame) -> DataFrame:
    """Item ids delivered on more than one row: copies, distinct versions, first and last arrival."""
    versions = items_raw.groupBy(*items_raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per = (versions.groupBy("item_id")
           .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                F.min("ingested_at").alias("first_ingested_at"),
                F.max("ingested_at").alias("last_ingested_at"))
           .filter(F.col("copies") > 1))
    return per.select("item_id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
                      "first_ingested_at", "last_ingested_at", (F.col("versions") > 1).alias("conflicting"))


DUPLICATE_ITEM_REPORT_SQL = """
SELECT item_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, count(*) > 1 AS conflicting
FROM (SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent, ingested_at, count(*) AS n
      FROM shop_order_items GROUP BY ALL)
GROUP BY item_id HAVING sum(n) > 1
"""


def duplicate_item_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_item_report(Tables(spark, base_dir).shop_order_items)


CLEANING_REPORT_SQL = with_ctes(LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL, ORDER_ISSUE_CTES) + """
SELECT 'order_issues' AS metric, CAST(count(*) AS BIGINT) AS count FROM order_issues
UNION ALL SELECT 'date_fixed', CAST(count(*) FILTER (WHERE issue = 'date_fixed') AS BIGINT) FROM order_issues
UNION ALL SELECT 'date_unparseable', CAST(count(*) FILTER (WHERE issue = 'date_unparseable') AS BIGINT) FROM order_issues
UNION ALL SELECT 'null_customer', CAST(count(*) FILTER (WHERE issue = 'null_customer') AS BIGINT) FROM order_issues
UNION ALL SELECT 'product_issues', CAST(count(*) AS BIGINT)
  FROM shop_products r JOIN clean_products c ON r.product_id = c.product_id
  WHERE r.product_name IS DISTINCT FROM c.product_name
UNION ALL SELECT 'invalid_emails', CAST(count(*) AS BIGINT) FROM shop_customers
  WHERE email IS NULL OR NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')
UNION ALL SELECT 'orphan_items', CAST(count(*) AS BIGINT) FROM loaded_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""
