"""The fifteen data-quality checks of the loaded shop data.

Checks that read the same table are fused into one aggregation over it, so
the whole report scans each table once (plus the anti joins for references
and one grouping for repeated ids). Each check yields ``check_name, status,
issues_found, details``; a check that cannot run (a missing column, or a
value that cannot be converted) reports ``ERROR`` with 0 issues while the
others still run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException, ArithmeticException, DateTimeException, NumberFormatException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import email_is_valid, line_revenue, ntz
from tillroll.functions.dates import WHITESPACE, YEAR_FIRST
from tillroll.plans.shop_common import KEPT_ORDERS_SQL, kept_orders
from tillroll.sources import Tables

DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 0, 0, 0)

# Allowed values of the coded columns.
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
CUSTOMER_TYPES = ("REGULAR", "PREMIUM", "VIP")
REGION_CODES = ("NA", "EU", "APAC", "SA", "AF")

# Tolerated shares for the rate-based checks (inclusive).
MAX_NULL_CUSTOMER_RATE = 0.075
MAX_INVALID_EMAIL_RATE = 0.03
MAX_RETURN_LINE_RATE = 0.05

CHECK_ORDER = (
    "orphan_items", "discount_range", "zero_quantity", "future_orders", "null_customers",
    "email_format", "return_share", "revenue_sign", "product_references", "date_format",
    "positive_price", "duplicate_items", "status_domain", "customer_type_domain", "region_domain",
)

DETAILS = {
    "orphan_items": "order items whose order_id is not a loaded order",
    "discount_range": "order items with discount_percent outside 0-100",
    "zero_quantity": "order items with quantity 0",
    "future_orders": "orders dated after the reference time",
    "null_customers": "orders without customer_id (passes up to 7.5% of orders)",
    "email_format": "customers with a malformed email (passes up to 3% of customers)",
    "return_share": "return lines (passes up to 5% of non-zero lines)",
    "revenue_sign": "sale lines whose revenue is not positive or zero",
    "product_references": "order items whose product_id is not a product",
    "date_format": "raw order rows whose date is not year-month-day",
    "positive_price": "order items with unit_price <= 0",
    "duplicate_items": "item ids present on more than one row",
    "status_domain": "distinct order statuses outside the allowed list",
    "customer_type_domain": "distinct customer types outside the allowed list",
    "region_domain": "distinct region codes outside the allowed list",
}


#: What the data themselves can cause. Other failures, such as of the cluster, end the report.
DATA_ERRORS = (AnalysisException, ArithmeticException, DateTimeException, NumberFormatException, SparkRuntimeException)


def _outside(c: Column, allowed: tuple[str, ...]) -> Column:
    # NULL is a value outside the list too.
    return c.isNull() | ~c.isin(*allowed)


def _check(name: str, issues: Column, passed: Column | None = None) -> Column:
    ok = (issues == 0) if passed is None else passed
    return F.struct(F.lit(name).alias("check_name"),
                    F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                    issues.cast("bigint").alias("issues_found"),
                    F.lit(DETAILS[name]).alias("details"))


def quality_report(orders_raw: DataFrame, items_raw: DataFrame, customers: DataFrame,
                   products: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the fifteen checks and return one status row per check, in a fixed order.

    Checks over the same table share one aggregation, and all run as one job. If that fails, each check runs by
    itself, so that only those that meet the missing column or bad value give ERROR.
    """
    spark = orders_raw.sparkSession
    tables: list[tuple[Callable[[], DataFrame], dict[str, tuple[list[Column], Column | None]]]] = []

    def run(table: Callable[[], DataFrame], checks: dict[str, tuple[list[Column], Column | None]]) -> None:
        """Checks given as aggregates, the first being the issues found, and an optional condition to pass."""
        tables.append((table, checks))

    def results(table: Callable[[], DataFrame], checks: dict[str, tuple[list[Column], Column | None]]) -> DataFrame:
        one_row = table().agg(*[agg.alias(n) if i == 0 else agg for n, (aggs, _) in checks.items() for i, agg in enumerate(aggs)])
        return one_row.select(F.explode(F.array(*[_check(n, F.col(n), passed) for n, (_, passed) in checks.items()])).alias("r")).select("r.*")

    def alone(table: Callable[[], DataFrame], name: str, check: tuple[list[Column], Column | None]) -> Row:
        try:
            return results(table, {name: check}).first()
        except DATA_ERRORS:
            return Row(name, "ERROR", 0, DETAILS[name])

    def outside(column: str, allowed: tuple[str, ...]) -> Column:
        return F.count_distinct(F.when(_outside(F.col(column), allowed), F.coalesce(F.col(column), F.lit("\u0000null"))))

    def orders() -> DataFrame:
        return kept_orders(orders_raw)

    def without_parent(key: str, parents: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: (items_raw.filter(F.col(key).isNotNull()).select(key)
                        .join(parents().select(key), key, "left_anti"))

    rows = F.count(F.lit(1))
    run(lambda: items_raw, {
        "discount_range": ([F.count_if(~F.col("discount_percent").between(0, 100))], None),
        "zero_quantity": ([F.count_if(F.col("quantity") == 0)], None),
        "return_share": ([F.count_if(F.col("quantity") < 0), F.count_if(F.col("quantity") != 0).alias("__nonzero")],
                         F.col("return_share") <= F.col("__nonzero") * MAX_RETURN_LINE_RATE),
        "revenue_sign": ([F.count_if(~F.coalesce((line_revenue() >= 0) | (F.col("quantity") < 0), F.lit(False)))], None),
        "positive_price": ([F.count_if(F.col("unit_price") <= 0)], None),
    })
    run(without_parent("order_id", orders), {"orphan_items": ([rows], None)})
    run(without_parent("product_id", lambda: products), {"product_references": ([rows], None)})
    run(lambda: items_raw.groupBy("item_id").count().filter(F.col("count") > 1), {"duplicate_items": ([rows], None)})
    run(orders, {
        "future_orders": ([F.count_if(F.col("order_ts") > ntz(as_of))], None),
        "null_customers": ([F.count_if(F.col("customer_id").isNull()), rows.alias("__orders")],
                           F.col("null_customers") <= F.col("__orders") * MAX_NULL_CUSTOMER_RATE),
        "status_domain": ([outside("status", ORDER_STATUSES)], None),
        "region_domain": ([outside("region_code", REGION_CODES)], None),
    })
    run(lambda: customers, {
        "email_format": ([F.count_if(~email_is_valid("email")), rows.alias("__customers")],
                         F.col("email_format") <= F.col("__customers") * MAX_INVALID_EMAIL_RATE),
        "customer_type_domain": ([outside("customer_type", CUSTOMER_TYPES)], None),
    })
    first = F.get(F.split(F.btrim(F.col("order_date"), F.lit(WHITESPACE)), r"\s+", 2), 0)
    valid = first.rlike(YEAR_FIRST) & F.try_to_date(first, "yyyy-M-d").isNotNull()
    run(lambda: orders_raw, {"date_format": ([F.count_if(~F.coalesce(valid, F.lit(False)))], None)})

    try:
        rows = reduce(DataFrame.union, [results(*t) for t in tables]).collect()
    except DATA_ERRORS:
        rows = [alone(table, *check) for table, checks in tables for check in checks.items()]
    return spark.createDataFrame(sorted(rows, key=lambda r: CHECK_ORDER.index(r[0])), "check_name string, status string, issues_found long, details string")


def quality_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report over the tables of a folder; checks on a table that cannot be read give ERROR."""
    def table(name: str) -> DataFrame:
        try:
            return getattr(Tables(spark, base_dir), name)
        except AnalysisException:
            return spark.range(0).select()

    return quality_report(*map(table, ("shop_orders", "shop_order_items", "shop_customers", "shop_products")))


def quality_summary(report: DataFrame) -> DataFrame:
    """Pass, fail and error counts of a quality report, with the total of issues found."""
    return report.agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("issues_found"), F.lit(0)).cast("bigint").alias("total_issues"))


def quality_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_summary(quality_report_query(spark, base_dir))


def _sql_check(name: str, issues: str, passed: str | None = None) -> str:
    ok = f"({issues}) = 0" if passed is None else passed
    return (f"SELECT '{name}' AS check_name, CASE WHEN {ok} THEN 'PASS' ELSE 'FAIL' END AS status, "
            f"CAST({issues} AS BIGINT) AS issues_found, '{DETAILS[name]}' AS details")


_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
_TYPE_LIST = ", ".join(f"'{s}'" for s in CUSTOMER_TYPES)
_REGION_LIST = ", ".join(f"'{s}'" for s in REGION_CODES)

QUALITY_REPORT_SQL = "WITH " + KEPT_ORDERS_SQL.strip() + """,
items AS (SELECT *, quantity * unit_price * (100 - discount_percent) * 0.01 AS rev FROM shop_order_items),
istats AS (
  SELECT count(*) FILTER (WHERE NOT (discount_percent BETWEEN 0 AND 100)) AS discount_range,
         count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
         count(*) FILTER (WHERE quantity < 0) AS returns_,
         count(*) FILTER (WHERE quantity <> 0) AS nonzero,
         count(*) FILTER (WHERE NOT coalesce(rev >= 0 OR quantity < 0, false)) AS revenue_sign,
         count(*) FILTER (WHERE unit_price <= 0) AS positive_price
  FROM items),
ostats AS (
  SELECT count(*) AS orders, count(*) FILTER (WHERE order_ts > TIMESTAMP '2024-06-30 00:00:00') AS future_orders,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customers
  FROM kept_orders),
cstats AS (
  SELECT count(*) AS customers,
         count(*) FILTER (WHERE email IS NULL OR NOT regexp_full_match(
             email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')) AS email_format
  FROM shop_customers),
firsts AS (
  SELECT regexp_extract(regexp_replace(order_date, '^\\s+|\\s+$', '', 'g'), '^(\\S*)', 1) AS tok FROM shop_orders)
""" + "\nUNION ALL\n".join([
    _sql_check("orphan_items", "(SELECT count(*) FROM shop_order_items i WHERE i.order_id IS NOT NULL AND "
               "NOT EXISTS (SELECT 1 FROM kept_orders o WHERE o.order_id = i.order_id))"),
    _sql_check("discount_range", "(SELECT discount_range FROM istats)"),
    _sql_check("zero_quantity", "(SELECT zero_quantity FROM istats)"),
    _sql_check("future_orders", "(SELECT future_orders FROM ostats)"),
    _sql_check("null_customers", "(SELECT null_customers FROM ostats)",
               "(SELECT null_customers <= orders * 0.075 FROM ostats)"),
    _sql_check("email_format", "(SELECT email_format FROM cstats)",
               "(SELECT email_format <= customers * 0.03 FROM cstats)"),
    _sql_check("return_share", "(SELECT returns_ FROM istats)",
               "(SELECT returns_ <= nonzero * 0.05 FROM istats)"),
    _sql_check("revenue_sign", "(SELECT revenue_sign FROM istats)"),
    _sql_check("product_references", "(SELECT count(*) FROM shop_order_items i WHERE i.product_id IS NOT NULL "
               "AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))"),
    _sql_check("date_format", "(SELECT count(*) FILTER (WHERE NOT (regexp_matches(tok, '^\\d{4}-\\d{1,2}-\\d{1,2}$') AND NOT starts_with(tok, '0000') "
               "AND try_strptime(tok, '%Y-%m-%d') IS NOT NULL)) FROM firsts)"),
    _sql_check("positive_price", "(SELECT positive_price FROM istats)"),
    _sql_check("duplicate_items", "(SELECT count(*) FROM (SELECT item_id FROM shop_order_items GROUP BY 1 "
               "HAVING count(*) > 1))"),
    _sql_check("status_domain", f"(SELECT count(DISTINCT coalesce(status, chr(0))) FROM kept_orders "
               f"WHERE status IS NULL OR status NOT IN ({_STATUS_LIST}))"),
    _sql_check("customer_type_domain", f"(SELECT count(DISTINCT coalesce(customer_type, chr(0))) FROM shop_customers "
               f"WHERE customer_type IS NULL OR customer_type NOT IN ({_TYPE_LIST}))"),
    _sql_check("region_domain", f"(SELECT count(DISTINCT coalesce(region_code, chr(0))) FROM kept_orders "
               f"WHERE region_code IS NULL OR region_code NOT IN ({_REGION_LIST}))"),
])

QUALITY_SUMMARY_SQL = ("SELECT CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed, "
                       "CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed, "
                       "CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS errors, "
                       "CAST(count(*) AS BIGINT) AS total, CAST(sum(issues_found) AS BIGINT) AS total_issues "
                       "FROM (" + QUALITY_REPORT_SQL + ")")
