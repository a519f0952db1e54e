"""Builds the store database from its extracts: only rows that keep every constraint are loaded.

Tables load parents first, so a rejected row also rejects the rows that name it. Rejected rows are kept beside their
table, each with the first rule that it broke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import cast_strict, fill_constants
from tillroll.plans.store import KEYS, ORDER_STATUSES
from tillroll.plans.store_rules import check_rules
from tillroll.sources import PublishedTables, Tables, job_dir
from tillroll.sources.workspace import ensure_checkpoint_dir

#: Tables in load order, with the extract that each comes from.
EXTRACTS = {"customers": "store_customers", "products": "store_products", "orders": "store_orders", "order_items": "store_order_lines"}
COLUMNS = {
    "customers": {"customer_id": "bigint", "first_name": "string", "last_name": "string", "email": "string", "city": "string",
                  "state": "string", "join_date": "date", "is_premium": "boolean"},
    "products": {"product_id": "bigint", "product_name": "string", "category": "string", "brand": "string",
                 "unit_price": "decimal(10,2)", "stock_qty": "int"},
    "orders": {"order_id": "bigint", "customer_id": "bigint", "order_date": "date", "status": "string",
               "total_amount": "decimal(12,2)", "batch_no": "int"},
    "order_items": {"item_id": "bigint", "order_id": "bigint", "product_id": "bigint", "quantity": "int",
                    "unit_price": "decimal(10,2)", "discount_pct": "decimal(5,2)", "batch_no": "int"},
}
DEFAULTS = {"customers": {"is_premium": False}, "products": {"stock_qty": 0}, "orders": {"status": "Pending"}, "order_items": {"discount_pct": 0}}
#: Columns that name a row of another table, by its key.
REFERENCES = {"orders": {"customer_id": "customers"}, "order_items": {"order_id": "orders", "product_id": "products"}}
#: Columns besides the key that no two loaded rows share; the row with the lowest key is loaded.
UNIQUE = {"customers": ["email"]}


def checked_rows(name: str, extract: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The extract in table form, with ``broken_rule``: the first rule that keeps a row out, else NULL.

    ``parents`` are the loaded tables that the rows refer to. Rules run in this order: ``not_null:<column>`` after
    defaults, value rules, ``unknown:<column>`` and ``repeated:<column>``. Of rows that repeat a value and keep
    all other rules, one is loaded.
    """
    key, columns = KEYS[EXTRACTS[name]], list(COLUMNS[name])
    rows = cast_strict(fill_constants(extract, DEFAULTS[name]).select(*columns), COLUMNS[name])
    rules = {f"not_null:{c}": F.col(c).isNotNull() for c in columns} | check_rules(EXTRACTS[name])
    rows = rows.withColumn("broken_rule", F.coalesce(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(rule)) for rule, ok in rules.items()]))

    def broken_if(condition, rule: str):
        return F.coalesce("broken_rule", F.when(condition, F.lit(rule)))

    for column, parent in REFERENCES.get(name, {}).items():
        known = parents[parent].select(F.col(column), F.lit(True).alias("_known"))
        rows = rows.join(known, column, "left").withColumn("broken_rule", broken_if(F.col("_known").isNull(), f"unknown:{column}")).drop("_known")
    # Stored, so that each row keeps its number.
    ensure_checkpoint_dir(extract.sparkSession)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    for column in [key, *UNIQUE.get(name, [])]:
        # Only repeated values are joined back, and no task gathers the rows of one value.
        first = (rows.where("broken_rule IS NULL").groupBy(column).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(F.col(key).alias("key"), "_row"))["_row"].alias("_first"))
                 .where("_n > 1").select(column, "_first"))
        rows = rows.join(first, column, "left").withColumn("broken_rule", broken_if(F.col("_first") != F.col("_row"), f"repeated:{column}")).drop("_first")
    return rows.select(*columns, "broken_rule")


def build_database(extracts: dict[str, DataFrame], tables: PublishedTables) -> DataFrame:
    """Replace the four tables and their ``<table>_rejected`` in one change; returns the counts of each table.

    ``extracts`` has the rows to load by table name.
    """
    change = tables.change()
    loaded: dict[str, DataFrame] = {}
    counts = None
    for name in EXTRACTS:
        rows = checked_rows(name, extracts[name], loaded).persist()
        loaded[name] = change.replace(name, rows.where("broken_rule IS NULL").drop("broken_rule"))
        rejected = change.replace(f"{name}_rejected", rows.where("broken_rule IS NOT NULL"))
        rows.unpersist()
        n_rejected = rejected.agg(F.count(F.lit(1))).scalar()
        count = loaded[name].agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), (F.col("rows_loaded") + n_rejected).alias("rows_read"), "rows_loaded", n_rejected.alias("rows_rejected"))
        counts = count if counts is None else counts.union(count)
    change.commit()
    return counts


def database_build_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the store database from the extracts of a folder."""
    extracts = {name: Tables(spark, base_dir)[extract] for name, extract in EXTRACTS.items()}
    return build_database(extracts, PublishedTables(spark, job_dir(spark, "store_database")))


DATABASE_BUILD_SQL = f"""
WITH c AS (
  SELECT customer_id, email FROM store_customers
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND join_date IS NOT NULL),
customers AS (SELECT DISTINCT min(customer_id) AS customer_id FROM c GROUP BY email),
products AS (
  SELECT DISTINCT product_id FROM store_products
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
    AND unit_price > 0 AND coalesce(stock_qty, 0) >= 0),
orders AS (
  SELECT DISTINCT order_id FROM store_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND batch_no IS NOT NULL AND total_amount >= 0
    AND coalesce(status, 'Pending') IN {ORDER_STATUSES!r} AND customer_id IN (FROM customers)),
order_items AS (
  SELECT DISTINCT item_id FROM store_order_lines
  WHERE item_id IS NOT NULL AND batch_no IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND coalesce(discount_pct, 0) BETWEEN 0 AND 100 AND order_id IN (FROM orders) AND product_id IN (FROM products)),
counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM store_customers) AS rows_read, (SELECT count(*) FROM customers) AS rows_loaded
  UNION ALL SELECT 'products', (SELECT count(*) FROM store_products), (SELECT count(*) FROM products)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM store_orders), (SELECT count(*) FROM orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM store_order_lines), (SELECT count(*) FROM order_items))
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
"""
