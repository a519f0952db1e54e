"""The daily shop load: clean, log, load idempotently, validate and report.

Loading inserts only keys the target tables do not hold yet ("existing keys
win"), so loading the same extract twice changes nothing. Every output lands
under one target folder:

* ``tables/{orders,order_items,products,customers}`` - the loaded tables;
* ``issues/{orders,products}`` - what cleaning changed or dropped;
* ``validation/{invalid_emails,orphan_items}`` - reported, nothing removed;
* ``reports/...`` - the cleaning report and the daily business reports.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_revenue
from tillroll.operators.dedupe import first_per_key
from tillroll.plans import shop_cleaning, shop_revenue
from tillroll.plans.shop_common import KEPT_ORDERS_SQL, kept_orders, with_ctes
from tillroll.sources import Tables, new_work_dir, parquet_sink
from tillroll.sources.keyed import KeyedTable

TABLE_KEYS = {"orders": "order_id", "order_items": "item_id", "products": "product_id", "customers": "customer_id"}


def insert_ignore(batch: DataFrame, target_path: str, key: str, order_by: str | None = None) -> None:
    """Append the batch rows whose ``key`` the target does not hold yet.

    Within the batch the first row per key wins (by ``order_by`` when given).
    The target may not exist yet. It is stored in buckets by key, so a load
    shuffles its batch but never the rows loaded before. The target's file list
    is fixed when the anti join is planned, so appending to the table being read
    is safe, and a failed append leaves no committed files behind.
    """
    target = KeyedTable(batch.sparkSession, target_path, key)
    if order_by is not None:
        batch = first_per_key(batch, [key], [F.col(order_by).asc()])
    target.append(new_rows(batch, target) if target.exists() else batch)


def new_rows(batch: DataFrame, target: KeyedTable) -> DataFrame:
    """The batch rows whose key the target does not hold."""
    return batch.join(target.read().select(target.key), target.key, "left_anti")


def loaded_orders_table(orders_raw: DataFrame) -> DataFrame:
    """Cleaned orders in table form: ``order_date`` holds the parsed timestamp."""
    return kept_orders(orders_raw).select("order_id", "customer_id", F.col("order_ts").alias("order_date"),
                                          "status", "region_code")


def daily_load(orders_raw: DataFrame, items_raw: DataFrame, products_raw: DataFrame, customers: DataFrame,
               target_dir: str, period: tuple[dt.date, dt.date] = shop_revenue.DEFAULT_PERIOD,
               as_of: dt.datetime = shop_revenue.DEFAULT_AS_OF) -> DataFrame:
    """Run the whole daily load into ``target_dir`` and return the loaded orders table."""
    spark = orders_raw.sparkSession
    tables = os.path.join(target_dir, "tables")

    def out(*parts: str) -> str:
        return os.path.join(target_dir, *parts)

    # Issue logs and validation come from the raw extract; nothing is removed by them.
    first_items = first_per_key(items_raw, ["item_id"], [F.col("ingested_at").asc()])
    logs = {
        ("issues", "orders"): shop_cleaning.order_issues(orders_raw),
        ("issues", "products"): shop_cleaning.product_issues(products_raw),
        ("validation", "invalid_emails"): shop_cleaning.invalid_emails(customers),
        ("validation", "orphan_items"): shop_cleaning.orphan_items(first_items, orders_raw),
    }
    for parts, log in logs.items():
        parquet_sink(log, out(*parts))
    stored = {parts: spark.read.parquet(out(*parts)) for parts in logs}
    parquet_sink(shop_cleaning.cleaning_counts(*stored.values()), out("reports", "cleaning_report"))

    batches = {
        "orders": loaded_orders_table(orders_raw),
        "order_items": first_items,
        "products": shop_cleaning.clean_products(products_raw),
        "customers": customers,
    }
    for name, batch in batches.items():
        insert_ignore(batch, os.path.join(tables, name), TABLE_KEYS[name])

    loaded = {name: spark.read.parquet(os.path.join(tables, name)) for name in TABLE_KEYS}
    orders = loaded["orders"].withColumnRenamed("order_date", "order_ts")
    items = loaded["order_items"].withColumn("rev", line_revenue())
    reports = {
        "revenue_by_category": shop_revenue.revenue_by_category(items, loaded["products"]),
        "top_customers": shop_revenue.top_customers_by_revenue(orders, items, loaded["customers"]),
        "monthly_orders": shop_revenue.monthly_order_count(orders, as_of),
        "return_rates": shop_revenue.return_rate_by_category(items, loaded["products"]),
        "period_summary": shop_revenue.period_summary(orders, items, *period),
        "period_top_products": shop_revenue.period_top_products(orders, items, loaded["products"], *period),
    }
    for name, report in reports.items():
        parquet_sink(report, out("reports", name))
    return loaded["orders"]


def daily_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_load(t.shop_orders, t.shop_order_items, t.shop_products, t.shop_customers,
                      new_work_dir(spark, "shop_daily_load"))


DAILY_LOAD_SQL = with_ctes(KEPT_ORDERS_SQL) + """
SELECT order_id, customer_id, order_ts AS order_date, status, region_code FROM kept_orders
"""
