"""Revenue analytics of the online shop.

All revenue is net line revenue ``quantity * unit_price * (100 - discount) / 100``
over loaded items (see :mod:`tillroll.plans.shop_common`); returns subtract.
No status is filtered: cancelled and returned orders count.

Each query aggregates items as early as possible (per product or per order)
so that the big item table is combined map-side before any shuffle or join.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import clean_product_name, ntz, ratio_half_up, round_money
from tillroll.plans.shop_common import (
    CLEAN_PRODUCTS_SQL, KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, kept_orders, loaded_items,
    order_item_totals, with_ctes,
)
from tillroll.sources import Tables

# Default report window and reference time used when a caller gives none.
DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 0, 0, 0)
DEFAULT_PERIOD = (dt.date(2024, 6, 1), dt.date(2024, 6, 30))


def _product_totals(items: DataFrame) -> DataFrame:
    """Per product: revenue, sold units, returned units, lines (NULL product ids dropped)."""
    return (items.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("rev").alias("rev"),
                 F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("sold"),
                 F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))).alias("returned"),
                 F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------------------
# Revenue by category (the flagship query)

def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue per product category over all loaded items.

    Items with a NULL or unknown product are left out; orphan items count.
    Items are summed per product first (map-side combine absorbs best sellers),
    then the small per-product table joins the product dimension.
    """
    per_product = _product_totals(items)
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(round_money(F.sum("rev")).alias("total_revenue")))


REVENUE_BY_CATEGORY_SQL = with_ctes(LOADED_ITEMS_SQL) + """
SELECT p.category, CAST(round(sum(i.rev), 2) AS DECIMAL(38,2)) AS total_revenue
FROM loaded_items i JOIN shop_products p ON i.product_id = p.product_id
GROUP BY p.category
"""


def revenue_by_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_category(loaded_items(t.shop_order_items), t.shop_products)


# ---------------------------------------------------------------------------
# Top customers by revenue

def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per known customer: unrounded net revenue of the items of their kept orders."""
    per_order = order_item_totals(items)
    return (per_order.join(orders.filter(F.col("customer_id").isNotNull())
                           .select("order_id", "customer_id"), "order_id")
            .groupBy("customer_id").agg(F.sum("rev").alias("value")))


def top_customers_by_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame,
                             n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest net revenue; ties by smaller customer_id."""
    totals = (customer_revenue(orders, items)
              .join(customers.select("customer_id", "customer_name"), "customer_id")
              .select("customer_id", "customer_name", round_money("value").alias("total_value")))
    top = totals.orderBy(F.col("total_value").desc_nulls_last(), "customer_id").limit(n)
    # The window below runs over at most n rows.
    w = Window.orderBy(F.col("total_value").desc_nulls_last(), "customer_id")
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "customer_name", "total_value")


TOP_CUSTOMERS_BY_REVENUE_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC NULLS LAST, customer_id) AS INT) AS rank,
       customer_id, customer_name, total_value
FROM (
  SELECT c.customer_id, c.customer_name, CAST(round(sum(i.rev), 2) AS DECIMAL(38,2)) AS total_value
  FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name)
ORDER BY total_value DESC NULLS LAST, customer_id LIMIT 10
"""


def top_customers_by_revenue_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_customers_by_revenue(kept_orders(t.shop_orders), loaded_items(t.shop_order_items),
                                    t.shop_customers)


# ---------------------------------------------------------------------------
# Monthly order count

def monthly_order_count(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        months: int = 12) -> DataFrame:
    """Distinct orders per month from ``as_of`` minus ``months`` onwards (no upper bound)."""
    since = _months_before(as_of, months)
    return (orders.filter(F.col("order_ts") >= ntz(since))
            .groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"))
            .agg(F.count_distinct("order_id").alias("order_count")))


def _months_before(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar subtraction of whole months, clamping the day to the month's end."""
    y, m = divmod(ts.year * 12 + ts.month - 1 - months, 12)
    m += 1
    day = min(ts.day, calendar.monthrange(y, m)[1])
    return ts.replace(year=y, month=m, day=day)


MONTHLY_ORDER_COUNT_SQL = with_ctes(KEPT_ORDERS_SQL) + """
SELECT strftime(order_ts, '%Y-%m') AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM kept_orders WHERE order_ts >= TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 12 MONTH
GROUP BY 1
"""


def monthly_order_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_order_count(kept_orders(Tables(spark, base_dir).shop_orders))


# ---------------------------------------------------------------------------
# Returns per category and per product

def return_rate_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Returned units as a percentage of all units moved, per category."""
    per_cat = (_product_totals(items).join(products.select("product_id", "category"), "product_id")
               .groupBy("category")
               .agg(F.coalesce(F.sum("returned"), F.lit(0)).alias("returned"),
                    F.coalesce(F.sum("sold"), F.lit(0)).alias("sold")))
    return per_cat.select(
        "category",
        ratio_half_up(F.col("returned"), F.col("sold") + F.col("returned"), 2, 100, 10)
        .alias("return_rate_percent"))


RETURN_RATE_BY_CATEGORY_SQL = with_ctes(LOADED_ITEMS_SQL) + """
SELECT category,
       CASE WHEN sold + returned <> 0 THEN
         CAST(CAST((2 * returned * 10000 + (sold + returned)) // (2 * (sold + returned)) AS DECIMAL(38,0)) * 0.01
              AS DECIMAL(10,2)) END AS return_rate_percent
FROM (
  SELECT p.category,
         coalesce(sum(CASE WHEN i.quantity < 0 THEN -i.quantity END), 0)::HUGEINT AS returned,
         coalesce(sum(CASE WHEN i.quantity > 0 THEN i.quantity END), 0)::HUGEINT AS sold
  FROM loaded_items i JOIN shop_products p ON i.product_id = p.product_id
  GROUP BY p.category)
"""


def return_rate_by_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return return_rate_by_category(loaded_items(t.shop_order_items), t.shop_products)


def products_returned_more_than_sold(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose returned units strictly exceed their sold units."""
    per = _product_totals(items).select(
        "product_id",
        F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("total_returns"))
    return (per.filter(F.col("total_returns") > F.col("total_sales"))
            .join(products.select("product_id", clean_product_name("product_name").alias("product_name")),
                  "product_id")
            .select("product_id", "product_name", "total_sales", "total_returns"))


PRODUCTS_RETURNED_MORE_THAN_SOLD_SQL = with_ctes(LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL) + """
SELECT p.product_id, p.product_name,
       CAST(coalesce(sum(CASE WHEN i.quantity > 0 THEN i.quantity END), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(CASE WHEN i.quantity < 0 THEN -i.quantity END), 0) AS BIGINT) AS total_returns
FROM loaded_items i JOIN clean_products p ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name
HAVING total_returns > total_sales
"""


def products_returned_more_than_sold_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products_returned_more_than_sold(loaded_items(t.shop_order_items), t.shop_products)


# ---------------------------------------------------------------------------
# Period report

def _in_period(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    # A range on the bare timestamp (not a function of it) so that the bound
    # can be pushed into scans of a stored loaded-orders table.
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return orders.filter((F.col("order_ts") >= ntz(lo)) & (F.col("order_ts") < ntz(hi)))


def period_summary(orders: DataFrame, items: DataFrame, start: dt.date = DEFAULT_PERIOD[0],
                   end: dt.date = DEFAULT_PERIOD[1]) -> DataFrame:
    """Orders, distinct known customers and net revenue of orders dated in [start, end]."""
    o = _in_period(orders, start, end).select("order_id", "customer_id")
    per_order = order_item_totals(items).select("order_id", "rev")
    joined = o.join(per_order, "order_id", "left")
    per_customer = joined.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"))
    return per_customer.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("total_revenue"))


PERIOD_SUMMARY_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS unique_customers,
       CAST(round(coalesce(sum(i.rev), 0), 2) AS DECIMAL(38,2)) AS total_revenue
FROM kept_orders o LEFT JOIN loaded_items i ON i.order_id = o.order_id
WHERE CAST(o.order_ts AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


def period_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return period_summary(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


def period_top_products(orders: DataFrame, items: DataFrame, products: DataFrame,
                        start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1],
                        n: int = 3) -> DataFrame:
    """Top ``n`` products by net revenue among orders dated in [start, end]."""
    o = _in_period(orders, start, end).select("order_id")
    per_product = (items.join(o, "order_id").groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("total_qty"),
                        round_money(F.sum("rev")).alias("revenue")))
    named = per_product.join(
        products.select("product_id", clean_product_name("product_name").alias("product_name")),
        "product_id")
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id")]
    top = named.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "product_id", "product_name", "total_qty", "revenue")


PERIOD_TOP_PRODUCTS_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL) + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INT) AS rank,
       product_id, product_name, total_qty, revenue
FROM (
  SELECT p.product_id, p.product_name, CAST(sum(i.quantity) AS BIGINT) AS total_qty,
         CAST(round(sum(i.rev), 2) AS DECIMAL(38,2)) AS revenue
  FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
  JOIN clean_products p ON i.product_id = p.product_id
  WHERE CAST(o.order_ts AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  GROUP BY p.product_id, p.product_name)
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 3
"""


def period_top_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return period_top_products(kept_orders(t.shop_orders), loaded_items(t.shop_order_items),
                               t.shop_products)


# ---------------------------------------------------------------------------
# Monthly and daily series

def _orders_with_totals(orders: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Kept orders joined to their per-order item totals (both sides keyed by order_id)."""
    return orders.join(order_item_totals(items), "order_id", how)


def year_over_year_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly net revenue beside the same month one year earlier, with growth in percent."""
    monthly = (_orders_with_totals(orders, items)
               .groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
               .agg(round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue")))
    prev = monthly.select((F.col("year") + 1).alias("year"), "month",
                          F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, ["year", "month"], "left")
    return joined.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "revenue",
        F.coalesce(F.col("prev_revenue"), F.lit(0)).cast("decimal(38,2)").alias("prev_year_revenue"),
        F.when(F.col("prev_revenue") != 0,
               ratio_half_up(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), 2, 100, 20))
        .alias("yoy_growth_percent"))


YEAR_OVER_YEAR_REVENUE_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
, monthly AS (
  SELECT year(o.order_ts) AS year, month(o.order_ts) AS month,
         CAST(round(coalesce(sum(i.rev), 0), 2) AS DECIMAL(38,2)) AS revenue
  FROM kept_orders o LEFT JOIN loaded_items i ON i.order_id = o.order_id
  GROUP BY 1, 2)
SELECT CAST(m.year AS INT) AS year, CAST(m.month AS INT) AS month, m.revenue,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(38,2)) AS prev_year_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(
         CAST(sign(m.revenue - p.revenue) * sign(p.revenue) *
              ((2 * abs(CAST((m.revenue - p.revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST(p.revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(p.revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END
         AS yoy_growth_percent
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
"""


def year_over_year_revenue_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return year_over_year_revenue(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


def running_revenue_by_region(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily net revenue per region with its running total over the region's days.

    The window runs over the per-region daily table (one row per region and
    day), never over item rows.
    """
    daily = (_orders_with_totals(orders, items, "inner")
             .groupBy("region_code", F.to_date("order_ts").alias("order_day"))
             .agg(F.sum("rev").alias("daily")))
    w = (Window.partitionBy("region_code").orderBy("order_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("region_code", "order_day",
                        round_money("daily").alias("daily_revenue"),
                        round_money(F.sum("daily").over(w)).alias("running_total"))


RUNNING_REVENUE_BY_REGION_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT region_code, order_day, CAST(round(daily, 2) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(round(sum(daily) OVER (PARTITION BY region_code ORDER BY order_day
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38,2))
         AS running_total
FROM (SELECT o.region_code, CAST(o.order_ts AS DATE) AS order_day, sum(i.rev) AS daily
      FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id GROUP BY 1, 2)
"""


def running_revenue_by_region_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return running_revenue_by_region(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


def monthly_revenue_bands(orders: DataFrame, items: DataFrame, low: int = 5000,
                          high: int = 10000) -> DataFrame:
    """Customers banded by monthly net revenue: counts and revenue per month and band."""
    per_cust = (_orders_with_totals(orders.filter(F.col("customer_id").isNotNull()), items)
                .groupBy("customer_id", F.date_format("order_ts", "yyyy-MM").alias("month"))
                .agg(round_money(F.sum("rev")).alias("revenue")))
    band = (F.when(F.col("revenue") > high, F.lit("High"))
            .when(F.col("revenue").between(low, high), F.lit("Medium"))
            .otherwise(F.lit("Low")))
    return (per_cust.groupBy("month", band.alias("revenue_category"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_monthly_revenue")))


MONTHLY_REVENUE_BANDS_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT month, revenue_category, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_monthly_revenue
FROM (
  SELECT month, revenue,
         CASE WHEN revenue > 10000 THEN 'High' WHEN revenue BETWEEN 5000 AND 10000 THEN 'Medium'
              ELSE 'Low' END AS revenue_category
  FROM (SELECT o.customer_id, strftime(o.order_ts, '%Y-%m') AS month,
               CAST(round(sum(i.rev), 2) AS DECIMAL(38,2)) AS revenue
        FROM kept_orders o LEFT JOIN loaded_items i ON i.order_id = o.order_id
        WHERE o.customer_id IS NOT NULL GROUP BY 1, 2))
GROUP BY 1, 2
"""


def monthly_revenue_bands_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_revenue_bands(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


def monthly_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month: orders, customers, net revenue, item lines and returned lines."""
    joined = _orders_with_totals(orders, items)
    # Summing per (month, customer) first makes the distinct customer count a
    # plain count, so Spark needs no row-multiplying expansion for it.
    per_customer = (joined.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"),
                         F.sum("lines").alias("lines"), F.sum("return_lines").alias("return_lines")))
    per_month = (per_customer.groupBy("month")
                 .agg(F.sum("orders").cast("bigint").alias("orders"),
                      F.count("customer_id").alias("customers"),
                      round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
                      F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
                      F.coalesce(F.sum("return_lines"), F.lit(0)).cast("bigint").alias("return_lines")))
    return per_month.withColumn(
        "return_line_percent", ratio_half_up(F.col("return_lines"), F.col("lines"), 2, 100, 10))


MONTHLY_KPIS_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT month, orders, customers, revenue, lines, return_lines,
       CASE WHEN lines <> 0 THEN CAST(CAST((2 * return_lines * 10000 + lines) // (2 * lines) AS DECIMAL(38,0)) * 0.01
                                      AS DECIMAL(10,2)) END AS return_line_percent
FROM (
  SELECT strftime(o.order_ts, '%Y-%m') AS month,
         CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
         CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
         CAST(round(coalesce(sum(i.rev), 0), 2) AS DECIMAL(38,2)) AS revenue,
         CAST(count(i.item_id) AS BIGINT) AS lines,
         CAST(count(CASE WHEN i.quantity < 0 THEN 1 END) AS BIGINT) AS return_lines
  FROM kept_orders o LEFT JOIN loaded_items i ON i.order_id = o.order_id
  GROUP BY 1)
"""


def monthly_kpis_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_kpis(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


def region_status_matrix(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and net revenue for every stored (region_code, status) pair."""
    return (_orders_with_totals(orders, items).groupBy("region_code", "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue")))


REGION_STATUS_MATRIX_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT o.region_code, o.status, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(round(coalesce(sum(i.rev), 0), 2) AS DECIMAL(38,2)) AS revenue
FROM kept_orders o LEFT JOIN loaded_items i ON i.order_id = o.order_id
GROUP BY 1, 2
"""


def region_status_matrix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return region_status_matrix(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


def product_daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Net units, lines and revenue per product and order day (unknown products kept)."""
    days = orders.select("order_id", F.to_date("order_ts").alias("order_day"))
    return (items.filter(F.col("product_id").isNotNull())
            .select("order_id", "product_id", "quantity", "rev")
            .join(days, "order_id")
            .groupBy("product_id", "order_day")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines"),
                 round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue")))


PRODUCT_DAILY_REVENUE_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT i.product_id, CAST(o.order_ts AS DATE) AS order_day, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines, CAST(round(coalesce(sum(i.rev), 0), 2) AS DECIMAL(38,2)) AS revenue
FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
WHERE i.product_id IS NOT NULL
GROUP BY 1, 2
"""


def product_daily_revenue_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return product_daily_revenue(kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


# ---------------------------------------------------------------------------
# Product ranking

def product_rank_in_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned product names ranked by net revenue within their category (dense rank).

    Ids sharing a cleaned name merge. The window runs over the product-level
    table, whose size is bounded by the product dimension.
    """
    per_product = _product_totals(items).select("product_id", "rev")
    named = products.select("product_id", "category", clean_product_name("product_name").alias("product_name"))
    per_name = (per_product.join(named, "product_id")
                .groupBy("category", "product_name").agg(F.sum("rev").alias("rev")))
    w = Window.partitionBy("category").orderBy(F.col("rev").desc_nulls_last())
    return per_name.select("category", "product_name", round_money("rev").alias("total_revenue"),
                           F.dense_rank().over(w).alias("rank_in_category"))


PRODUCT_RANK_IN_CATEGORY_SQL = with_ctes(LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL) + """
SELECT category, product_name, CAST(round(rev, 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS INT) AS rank_in_category
FROM (SELECT p.category, p.product_name, sum(i.rev) AS rev
      FROM loaded_items i JOIN clean_products p ON i.product_id = p.product_id GROUP BY 1, 2)
"""


def product_rank_in_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return product_rank_in_category(loaded_items(t.shop_order_items), t.shop_products)


# ---------------------------------------------------------------------------
# Breakdown with subtotals

def region_revenue_breakdown(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue and orders by region, category and subcategory, with subtotals and a grand total.

    ``level`` tells how many of the three columns a row is for, so a subtotal differs from a row whose category is
    NULL. Each order is reduced to a row per subcategory, and counts on each level at the first of its rows in a group.
    So distinct counts become plain sums, and subtotals are added up from the groups, not from the lines. An order is in
    ``orders`` once and has one region, so the grand total adds up the regions.
    """
    lines = items.select("order_id", "product_id", "rev").join(products.select("product_id", "category", "subcategory"), "product_id")
    # Lines move to their order once: the sums, the window and the join with the orders all use that. Thanks to the sums
    # the window holds a row per subcategory, however long an order is.
    per_order = lines.repartition("order_id").groupBy("order_id", "category", "subcategory").agg(F.sum("rev").alias("rev"))
    in_order = Window.partitionBy("order_id").orderBy("category", "subcategory")
    first_in_order = F.row_number().over(in_order) == 1
    first_in_category = first_in_order | ~F.col("category").eqNullSafe(F.lag("category").over(in_order))
    names = ["region_code", "category", "subcategory"]
    by_group = (per_order.select("order_id", "category", "subcategory", "rev", first_in_order.alias("first_in_order"),
                                 first_in_category.alias("first_in_category"))
                .join(orders.select("order_id", "region_code"), "order_id")
                .groupBy(*names).agg(F.sum("rev").alias("rev"), F.count_if("first_in_order").alias("orders_1"),
                                     F.count_if("first_in_category").alias("orders_2"), F.count(F.lit(1)).alias("orders_3")))
    level = F.col("level")
    parts = by_group.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(3)))).select(
        "level", *[F.when(level >= n, F.col(name)).alias(name) for n, name in enumerate(names, 1)], "rev",
        F.when(level == 3, F.col("orders_3")).when(level == 2, F.col("orders_2")).otherwise(F.col("orders_1")).alias("orders"))
    # The grand total is there even without any rows.
    nothing = orders.sparkSession.range(1).select(
        F.lit(0).alias("level"), *[F.lit(None).cast("string").alias(name) for name in names], F.lit(0).alias("rev"), F.lit(0).alias("orders"))
    return parts.unionByName(nothing).groupBy("level", *names).agg(
        round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"), F.sum("orders").alias("orders"))


REGION_REVENUE_BREAKDOWN_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT CAST(3 - grouping(region_code) - grouping(category) - grouping(subcategory) AS INT) AS level, region_code, category, subcategory,
       CAST(round(coalesce(sum(rev), 0), 2) AS DECIMAL(38,2)) AS revenue, count(DISTINCT o.order_id) AS orders
FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id JOIN shop_products p ON p.product_id = i.product_id
GROUP BY ROLLUP (region_code, category, subcategory)
"""


def region_revenue_breakdown_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return region_revenue_breakdown(kept_orders(t.shop_orders), loaded_items(t.shop_order_items), t.shop_products)
