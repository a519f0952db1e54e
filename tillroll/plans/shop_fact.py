"""The shop's sales fact table: every order item with its order, customer and product, and reports read from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ntz, round_money
from tillroll.plans.shop_cleaning import clean_products
from tillroll.plans.shop_common import CLEAN_PRODUCTS_SQL, KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, kept_orders, loaded_items, with_ctes
from tillroll.plans.shop_revenue import DEFAULT_PERIOD
from tillroll.sources import PublishedTables, Tables, job_dir

COLUMNS = ("item_id", "order_id", "order_ts", "status", "region_code", "customer_id", "customer_type", "product_id", "product_name",
           "category", "subcategory", "quantity", "revenue", "cost", "margin")


def sales_fact(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per loaded item of a kept order.

    Customer and product columns are NULL where the row names none or an unknown one. ``margin`` is revenue less
    cost; each amount is NULL if a part of it is.
    """
    # The orders bring their customer's type along, so the items join them once.
    typed = orders.select("order_id", "customer_id", "order_ts", "status", "region_code").join(
        customers.select("customer_id", "customer_type"), "customer_id", "left")
    rows = items.join(typed, "order_id").join(clean_products(products), "product_id", "left")
    revenue = F.col("rev").cast("decimal(38,6)")
    cost = (F.col("quantity").cast("decimal(10,0)") * F.col("cost_price")).cast("decimal(38,2)")
    amounts = rows.withColumns({"revenue": revenue, "cost": cost})
    return amounts.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,6)")).select(*COLUMNS)


def build_sales_fact(fact: DataFrame, tables: PublishedTables) -> DataFrame:
    """Replace the table ``sales_fact``, a folder per order month and sorted by time within its files.

    Rows are dealt by month before the write; a large month is split over several files and small ones share a task.
    """
    by_month = fact.withColumn("order_month", F.date_format("order_ts", "yyyy-MM")).hint("rebalance", "order_month")
    change = tables.change()
    stored = change.replace("sales_fact", by_month, partition_by=["order_month"], sort_by=["order_month", "order_ts"])
    change.commit()
    return stored


def period_rows(stored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the stored fact table dated in [start, end]; only the folders of those months are read."""
    months = F.col("order_month").between(f"{start:%Y-%m}", f"{end:%Y-%m}")
    return stored.filter(months & (F.col("order_ts") >= ntz(start)) & (F.col("order_ts") < ntz(end + dt.timedelta(days=1))))


def category_margins(rows: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category, over the items of which all three are known."""
    known = rows.filter(F.col("margin").isNotNull())
    return known.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), round_money(F.sum("revenue")).alias("revenue"), round_money(F.sum("cost")).alias("cost"),
        round_money(F.sum("margin")).alias("margin"))


def _built(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    t = Tables(spark, base_dir)
    fact = sales_fact(kept_orders(t.shop_orders), loaded_items(t.shop_order_items), t.shop_products, t.shop_customers)
    return build_sales_fact(fact, PublishedTables(spark, job_dir(spark, job)))


def sales_fact_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _built(spark, base_dir, "shop_sales_fact").select(*COLUMNS)


def period_margins_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the fact table, then report one period from it."""
    return category_margins(period_rows(_built(spark, base_dir, "shop_period_margins"), *DEFAULT_PERIOD))


_FACT_CTE = """
fact AS (
  SELECT i.item_id, i.order_id, o.order_ts, o.status, o.region_code, o.customer_id, c.customer_type, i.product_id, p.product_name, p.category,
         p.subcategory, i.quantity, CAST(i.rev AS DECIMAL(38,6)) AS revenue, CAST(i.quantity * p.cost_price AS DECIMAL(38,2)) AS cost,
         CAST(i.rev AS DECIMAL(38,6)) - CAST(i.quantity * p.cost_price AS DECIMAL(38,6)) AS margin
  FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN clean_products p ON p.product_id = i.product_id)"""

SALES_FACT_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL, _FACT_CTE) + "SELECT * FROM fact"

PERIOD_MARGINS_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL, _FACT_CTE) + """
SELECT category, count(*) AS items, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS cost,
       CAST(round(sum(margin), 2) AS DECIMAL(38,2)) AS margin
FROM fact WHERE margin IS NOT NULL AND CAST(order_ts AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY category
"""
