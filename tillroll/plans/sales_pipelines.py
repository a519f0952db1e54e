"""Jobs over the flat sales file that write tables: normalisation and exports.

Every job reads the input once, writes its outputs as one change of its published tables (so a
rerun replaces them all at once) and returns its main table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import us_date
from tillroll.operators.cleaning import fill_zero
from tillroll.plans.sales import (
    category_profit_over_500, category_stats, large_lines, profitable_lines, region_profit_of, region_sales_over_500,
    us_date_sql,
)
from tillroll.sources import PublishedTables, Tables, csv_sink, job_dir

DEFAULT_PROCESSING_DATE = dt.date(2024, 6, 30)


# ---------------------------------------------------------------------------
# Normalisation

def staging_table(lines: DataFrame) -> DataFrame:
    """All input rows and columns, with ``order_date`` and ``ship_date`` typed as dates."""
    return lines.withColumns({"order_date": us_date("order_date"), "ship_date": us_date("ship_date")})


def dimensions(staged: DataFrame) -> dict[str, DataFrame]:
    """Customer, order and product dimensions: distinct tuples over the staged rows."""
    return {
        "customers": staged.select("customer_id", "customer_name", "segment").distinct(),
        "orders": staged.select("order_id", "order_date", "ship_date", "ship_mode", "customer_id").distinct(),
        "products": staged.select("product_id", "product_name", "category", "sub_category").distinct(),
    }


def normalize_load(lines: DataFrame, tables: PublishedTables) -> DataFrame:
    """Replace the typed ``staging`` table and its three dimensions.

    The staging table is written once and the dimensions are derived from the
    stored copy, so the input is parsed a single time. Returns the staging table.
    """
    change = tables.change()
    staged = change.replace("staging", staging_table(lines))
    for name, dim in dimensions(staged).items():
        change.replace(name, dim)
    change.commit()
    return staged


NORMALIZE_LOAD_SQL = f"""
SELECT row_id, order_id, {us_date_sql('order_date')} AS order_date, {us_date_sql('ship_date')} AS ship_date,
       ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id,
       category, sub_category, product_name, sales, quantity, discount, profit
FROM retail_lines
"""


def normalize_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_load(Tables(spark, base_dir).retail_lines, PublishedTables(spark, job_dir(spark, "sales_normalize_load")))


# ---------------------------------------------------------------------------
# Large-line export

def large_line_rows(lines: DataFrame, processing_date: dt.date = DEFAULT_PROCESSING_DATE) -> DataFrame:
    """Typed, labelled lines with sales above 500."""
    rows = large_lines(lines).withColumn("order_date", us_date("order_date"))
    status = F.when(F.col("profit") > 0, F.lit("Profit")).otherwise(F.lit("Loss"))
    return rows.select(
        "order_id", "order_date", F.upper("customer_name").alias("customer_name"), "segment", "region",
        "category", "sub_category", "sales", "quantity", "profit",
        F.year("order_date").cast("int").alias("order_year"), F.month("order_date").cast("int").alias("order_month"),
        status.alias("profit_status"), F.lit(processing_date).cast("date").alias("processing_date"))


def large_line_export(lines: DataFrame, tables: PublishedTables,
                      processing_date: dt.date = DEFAULT_PROCESSING_DATE) -> DataFrame:
    """Replace the labelled large lines, as Parquet and as CSV, and the region and category totals."""
    change = tables.change()
    stored = change.replace("large_lines", large_line_rows(lines, processing_date))
    change.replace("large_lines_csv", stored, csv_sink)
    change.replace("region_sales", region_sales_over_500(lines))
    change.replace("category_profit", category_profit_over_500(lines))
    change.commit()
    return stored


LARGE_LINE_EXPORT_SQL = f"""
SELECT order_id, d AS order_date, upper(customer_name) AS customer_name, coalesce(segment, 'Unknown') AS segment,
       coalesce(region, 'Unknown') AS region, category, sub_category, sales, quantity, profit,
       CAST(year(d) AS INT) AS order_year, CAST(month(d) AS INT) AS order_month,
       CASE WHEN profit > 0 THEN 'Profit' ELSE 'Loss' END AS profit_status,
       DATE '2024-06-30' AS processing_date
FROM (SELECT *, {us_date_sql('order_date')} AS d FROM retail_lines) WHERE sales > 500
"""


def large_line_export_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return large_line_export(Tables(spark, base_dir).retail_lines, PublishedTables(spark, job_dir(spark, "sales_large_line_export")))


# ---------------------------------------------------------------------------
# Zero-fill export

def with_line_total(df: DataFrame, price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Add ``total_amount = price * quantity`` only when both columns exist."""
    if price in df.columns and quantity in df.columns:
        return df.withColumn("total_amount", F.col(price) * F.col(quantity))
    return df


def zero_fill_export(lines: DataFrame, tables: PublishedTables) -> DataFrame:
    """Fill gaps with zero, then drop exact duplicates, add a line total if possible, replace the one CSV file."""
    cleaned = with_line_total(fill_zero(lines).dropDuplicates())
    change = tables.change()
    change.replace("sales_zero_filled", cleaned, csv_sink, single_file=True)
    change.commit()
    return cleaned


def _zero_fill_sql() -> str:
    numeric = {"row_id": "BIGINT", "sales": "DECIMAL(10,2)", "quantity": "INTEGER", "discount": "DECIMAL(4,2)",
               "profit": "DECIMAL(10,2)"}
    cols = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
            "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
            "product_name", "sales", "quantity", "discount", "profit"]
    sel = ", ".join(f"CAST(coalesce({c}, 0) AS {numeric[c]}) AS {c}" if c in numeric else f"coalesce({c}, '0') AS {c}"
                    for c in cols)
    return f"SELECT DISTINCT {sel} FROM retail_lines"


ZERO_FILL_EXPORT_SQL = _zero_fill_sql()


def zero_fill_export_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return zero_fill_export(Tables(spark, base_dir).retail_lines, PublishedTables(spark, job_dir(spark, "sales_zero_fill_export")))


# ---------------------------------------------------------------------------
# Profitable-line reports

def profitable_reports(lines: DataFrame, tables: PublishedTables, bound: float = 100000) -> DataFrame:
    """Clean once, then replace category statistics, region profit and high-sales categories.

    The cleaned profitable lines are written once and all three reports read
    that copy, so de-duplication and cleaning run a single time. Returns the
    category statistics.
    """
    change = tables.change()
    kept = change.replace("profitable_lines", profitable_lines(lines))
    stats = change.replace("category_stats", category_stats(kept))
    change.replace("region_profit", region_profit_of(kept))
    change.replace("high_sales_categories", stats.filter(F.col("total_sales") > bound))
    change.commit()
    return stats


def profitable_reports_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profitable_reports(Tables(spark, base_dir).retail_lines, PublishedTables(spark, job_dir(spark, "sales_profitable_reports")))
