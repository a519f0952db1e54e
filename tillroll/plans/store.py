"""The constrained store database: lookups, joins, summaries and rule checks.

The store tables declare keys and value rules that Parquet cannot enforce on
write, so the rules are checked as queries instead: which rows break a
primary key, unique, not-null, value or reference rule, and whether a new
load batch may be appended.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_avg, round_money
from tillroll.sources import Tables

# Allowed order statuses (case-sensitive); NULL stands for the default, Pending.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
DEFAULT_PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
DEFAULT_JOIN_YEAR = 2023

# First column (the primary key) of each store table.
KEYS = {"store_customers": "customer_id", "store_products": "product_id",
        "store_orders": "order_id", "store_order_lines": "item_id"}
# Columns that may hold NULL; every other column is NOT NULL.
NULLABLE = {"is_premium", "brand", "discount_pct", "status"}


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# ---------------------------------------------------------------------------
# Filters

def orders_in_period(orders: DataFrame, start: dt.date = DEFAULT_PERIOD[0], end: dt.date = DEFAULT_PERIOD[1],
                     exclude: str = "Cancelled") -> DataFrame:
    """Orders dated within [start, end] whose status is not ``exclude`` (NULL status left out)."""
    return orders.filter(F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("status") != exclude))


ORDERS_IN_PERIOD_SQL = """
SELECT * FROM store_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND status <> 'Cancelled'
"""


def orders_in_period_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_in_period(_tables(spark, base_dir).store_orders)


def customers_joined_in(customers: DataFrame, year: int, state: str) -> DataFrame:
    """Customers who joined in calendar ``year`` and whose state equals ``state`` exactly.

    The year becomes a range on the bare date column, which reaches the scan.
    """
    return customers.filter((F.col("join_date") >= F.lit(dt.date(year, 1, 1)))
                            & (F.col("join_date") < F.lit(dt.date(year + 1, 1, 1)))
                            & (F.col("state") == state))


CUSTOMERS_JOINED_IN_SQL = """
SELECT * FROM store_customers
WHERE join_date >= DATE '2023-01-01' AND join_date < DATE '2024-01-01'
  AND state = (SELECT state FROM store_customers ORDER BY customer_id LIMIT 1)
"""


def customers_joined_in_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uses the state of the customer with the smallest id as the example state."""
    customers = _tables(spark, base_dir).store_customers
    first = customers.orderBy("customer_id").select("state").limit(1).first()
    return customers_joined_in(customers, DEFAULT_JOIN_YEAR, first["state"] if first else "")


def products_above_price(products: DataFrame, category: str = "Electronics", price: float = 2000) -> DataFrame:
    """Products of ``category`` priced strictly above ``price``."""
    return products.filter((F.col("category") == category) & (F.col("unit_price") > price))


PRODUCTS_ABOVE_PRICE_SQL = "SELECT * FROM store_products WHERE category = 'Electronics' AND unit_price > 2000"


def products_above_price_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_above_price(_tables(spark, base_dir).store_products)


def price_tiers(products: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    """Each product labelled Budget (below low), Mid-Range (low to high) or Premium."""
    tier = (F.when(F.col("unit_price") < low, F.lit("Budget"))
            .when(F.col("unit_price") <= high, F.lit("Mid-Range"))
            .otherwise(F.lit("Premium")))
    return products.select("product_id", "product_name", "unit_price", tier.alias("price_tier"))


PRICE_TIERS_SQL = """
SELECT product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget' WHEN unit_price <= 3000 THEN 'Mid-Range' ELSE 'Premium' END
         AS price_tier
FROM store_products
"""


def price_tiers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_tiers(_tables(spark, base_dir).store_products)


# ---------------------------------------------------------------------------
# Joins

def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the name of the customer who placed them (unknown customers drop)."""
    return (orders.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
            .select("order_id", "order_date", "total_amount", "first_name", "last_name"))


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, o.total_amount, c.first_name, c.last_name
FROM store_orders o JOIN store_customers c ON o.customer_id = c.customer_id
"""


def orders_with_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return orders_with_customers(t.store_orders, t.store_customers)


def _with_unmatched(left: DataFrame, right: DataFrame, key: str, keep_right: bool = False) -> DataFrame:
    """All matches, plus the rows of ``left`` (and of ``right``) that have none.

    The same rows as an outer join. Spark can split a hot key of the inner join over several tasks, which it
    cannot do for the many-row side of an outer join.
    """
    out = left.join(right, key).unionByName(left.join(right.select(key), key, "left_anti"), allowMissingColumns=True)
    if keep_right:
        out = out.unionByName(right.join(left.select(key), key, "left_anti"), allowMissingColumns=True)
    return out


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each of their orders, or NULL order fields when they have none."""
    return _with_unmatched(customers.select("customer_id", "first_name", "last_name"),
                           orders.select("customer_id", "order_id", "order_date", "status", "total_amount"), "customer_id")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status, o.total_amount
FROM store_customers c LEFT JOIN store_orders o ON o.customer_id = c.customer_id
"""


def customers_with_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers_with_orders(t.store_customers, t.store_orders)


def order_lines_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's name; the price is the line's own."""
    return (lines.join(products.select("product_id", "product_name"), "product_id")
            .select("item_id", "order_id", "product_name", "quantity", "unit_price", "discount_pct"))


ORDER_LINES_WITH_PRODUCTS_SQL = """
SELECT l.item_id, l.order_id, p.product_name, l.quantity, l.unit_price, l.discount_pct
FROM store_order_lines l JOIN store_products p ON l.product_id = p.product_id
"""


def order_lines_with_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return order_lines_with_products(t.store_order_lines, t.store_products)


def orders_right_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer with each of their orders, keeping customers without orders (a right join)."""
    return _with_unmatched(customers.select("customer_id", "first_name", "last_name"),
                           orders.select("customer_id", "order_id", "order_date", "total_amount"), "customer_id")


ORDERS_RIGHT_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.total_amount
FROM store_orders o RIGHT JOIN store_customers c ON o.customer_id = c.customer_id
"""


def orders_right_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return orders_right_customers(t.store_orders, t.store_customers)


def reconcile_orders_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Full outer match of orders and customers, keeping unmatched rows of both sides."""
    return _with_unmatched(customers.select("customer_id", "first_name", "last_name"),
                           orders.select("customer_id", "order_id", "order_date", "total_amount"), "customer_id", keep_right=True)


RECONCILE_ORDERS_CUSTOMERS_SQL = """
SELECT coalesce(o.customer_id, c.customer_id) AS customer_id, c.first_name, c.last_name,
       o.order_id, o.order_date, o.total_amount
FROM store_orders o FULL OUTER JOIN store_customers c ON o.customer_id = c.customer_id
"""


def reconcile_orders_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reconcile_orders_customers(t.store_orders, t.store_customers)


def sample_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One example key (the smallest first-column value) per non-empty table."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(df.agg(F.lit(name).alias("table_name"), F.min(key).cast("bigint").alias("primary_key"),
                            F.count(F.lit(1)).alias("__rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("__rows") > 0).drop("__rows")


SAMPLE_KEYS_SQL = """
SELECT table_name, primary_key FROM (
  SELECT 'store_customers' AS table_name, min(customer_id) AS primary_key, count(*) AS n FROM store_customers
  UNION ALL SELECT 'store_products', min(product_id), count(*) FROM store_products
  UNION ALL SELECT 'store_orders', min(order_id), count(*) FROM store_orders
  UNION ALL SELECT 'store_order_lines', min(item_id), count(*) FROM store_order_lines)
WHERE n > 0
"""


def sample_keys_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sample_keys({name: t[name] for name in KEYS})


# ---------------------------------------------------------------------------
# Summaries

def orders_with_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return orders.filter(F.col("status") == status)


def order_count(orders: DataFrame) -> DataFrame:
    """One row: ``total_orders``."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def delivered_revenue(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """One row: stored revenue of the orders with ``status`` (0.00 when there are none)."""
    return orders_with_status(orders, status).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue_delivered"))


def delivered_split(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """One row: orders with ``status`` and all others (NULL status counts as other)."""
    hit = F.coalesce(F.col("status") == status, F.lit(False))
    return orders.agg(F.count_if(hit).alias("delivered_count"), F.count_if(~hit).alias("not_delivered_count"))


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Average unit price per category (exact sum over count, as double)."""
    return products.groupBy("category").agg(exact_avg("unit_price").alias("avg_price"))


def price_range_by_category(products: DataFrame) -> DataFrame:
    """Highest and lowest unit price per category."""
    return products.groupBy("category").agg(F.max("unit_price").alias("most_expensive"),
                                            F.min("unit_price").alias("cheapest"))


def status_summary(orders: DataFrame) -> DataFrame:
    """Order rows and stored revenue per status as stored (NULL its own group)."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders_count"),
                                        F.sum("total_amount").cast("decimal(38,2)").alias("total_revenue"))


STATUS_SUMMARY_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM store_orders GROUP BY status
"""


def status_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_summary(_tables(spark, base_dir).store_orders)


def order_totals(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Headline figures: order rows, delivered revenue, delivered and other counts."""
    delivered = F.col("status") == status
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("total_amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("total_revenue_delivered"),
        F.count_if(delivered).alias("delivered_count"),
        F.count_if(~F.coalesce(delivered, F.lit(False))).alias("not_delivered_count"))


ORDER_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'Delivered'), 0) AS DECIMAL(38,2))
         AS total_revenue_delivered,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered_count,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 'Delivered') AS BIGINT) AS not_delivered_count
FROM store_orders
"""


def order_totals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_totals(_tables(spark, base_dir).store_orders)


def category_price_stats(products: DataFrame) -> DataFrame:
    """Average (exact sum over count, as double), highest and lowest unit price per category."""
    return products.groupBy("category").agg(exact_avg("unit_price").alias("avg_price"),
                                            F.max("unit_price").alias("most_expensive"),
                                            F.min("unit_price").alias("cheapest"))


CATEGORY_PRICE_STATS_SQL = """
SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
       max(unit_price) AS most_expensive, min(unit_price) AS cheapest
FROM store_products GROUP BY category
"""


def category_price_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_price_stats(_tables(spark, base_dir).store_products)


def expensive_categories(products: DataFrame, min_avg: float = 2000) -> DataFrame:
    """Categories whose average unit price is strictly above ``min_avg`` (compared exactly)."""
    per = products.groupBy("category").agg(F.sum("unit_price").alias("__sum"), F.count("unit_price").alias("__n"),
                                           exact_avg("unit_price").alias("avg_price"))
    return per.filter(F.col("__sum") > F.col("__n") * F.lit(min_avg)).select("category", "avg_price")


EXPENSIVE_CATEGORIES_SQL = """
SELECT category, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price
FROM store_products GROUP BY category HAVING sum(unit_price) > count(unit_price) * 2000
"""


def expensive_categories_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return expensive_categories(_tables(spark, base_dir).store_products)


def _line_revenue(lines: DataFrame) -> Column:
    # A NULL discount means no discount.
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
            * (F.lit(100) - F.coalesce(F.col("discount_pct"), F.lit(0))) * F.lit(Decimal("0.01")))


def customer_spend(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: distinct orders, stored order totals, discounted line revenue and the gap.

    Lines are summed per order before joining, and each (customer, order)
    pair counts the order's lines once even when the order row repeats.
    """
    per_order_lines = lines.groupBy("order_id").agg(F.sum(_line_revenue(lines)).alias("__lines"))
    pairs = orders.select("customer_id", "order_id").distinct()
    line_totals = (pairs.join(per_order_lines, "order_id").groupBy("customer_id")
                   .agg(F.sum("__lines").alias("__line_total")))
    stored = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"),
                                               F.sum("total_amount").alias("__stored"))
    out = (customers.select("customer_id").join(stored, "customer_id", "left")
           .join(line_totals, "customer_id", "left"))
    stored_total = F.coalesce(F.col("__stored"), F.lit(0)).cast("decimal(38,2)")
    line_total = round_money(F.coalesce(F.col("__line_total"), F.lit(0)))
    return out.select("customer_id", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                      stored_total.alias("stored_total"), line_total.alias("line_total"),
                      (stored_total - line_total).cast("decimal(38,2)").alias("difference"))


CUSTOMER_SPEND_SQL = """
WITH per_order AS (
  SELECT order_id, sum(quantity * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01) AS lines
  FROM store_order_lines GROUP BY 1),
line_totals AS (
  SELECT p.customer_id, sum(l.lines) AS line_total
  FROM (SELECT DISTINCT customer_id, order_id FROM store_orders) p JOIN per_order l ON p.order_id = l.order_id
  GROUP BY 1),
stored AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS stored FROM store_orders GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(s.stored, 0) AS DECIMAL(38,2)) AS stored_total,
       CAST(round(coalesce(l.line_total, 0), 2) AS DECIMAL(38,2)) AS line_total,
       CAST(coalesce(s.stored, 0) - round(coalesce(l.line_total, 0), 2) AS DECIMAL(38,2)) AS difference
FROM store_customers c LEFT JOIN stored s ON c.customer_id = s.customer_id
LEFT JOIN line_totals l ON c.customer_id = l.customer_id
"""


def customer_spend_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customer_spend(t.store_customers, t.store_orders, t.store_order_lines)


DELIVERED_ORDERS_SQL = "SELECT * FROM store_orders WHERE status = 'Delivered'"


def delivered_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_with_status(_tables(spark, base_dir).store_orders)


def product_categories(products: DataFrame) -> DataFrame:
    """The distinct product categories, text unchanged."""
    return products.select("category").distinct()


PRODUCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM store_products"


def product_categories_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_categories(_tables(spark, base_dir).store_products)


def stock_reorder(products: DataFrame, lines: DataFrame, reorder_level: int = 100) -> DataFrame:
    """Products whose stock falls below ``reorder_level`` once the latest batch of order lines is taken from it.

    No stock rule is applied, so the stock may be negative; lines of unknown products are ignored.
    """
    latest = lines.select(F.max("batch_no")).scalar()
    sold = lines.filter(F.col("batch_no") == latest).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    after = F.col("stock_qty").cast("bigint") - F.coalesce("sold", F.lit(0))
    return (products.join(sold, "product_id", "left")
            .select("product_id", "product_name", "category", after.alias("stock_after"))
            .filter(F.col("stock_after") < reorder_level))


STOCK_REORDER_SQL = """
SELECT * FROM (
  SELECT p.product_id, p.product_name, p.category, CAST(p.stock_qty - coalesce(s.sold, 0) AS BIGINT) AS stock_after
  FROM store_products p LEFT JOIN (
    SELECT product_id, sum(quantity) AS sold FROM store_order_lines
    WHERE batch_no = (SELECT max(batch_no) FROM store_order_lines) GROUP BY 1) s ON s.product_id = p.product_id)
WHERE stock_after < 100
"""


def stock_reorder_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return stock_reorder(t.store_products, t.store_order_lines)
