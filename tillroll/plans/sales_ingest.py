"""Loads the flat sales file from CSV into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import cast_lenient, parse_dates
from tillroll.operators.transforms import rename_columns
from tillroll.sources import PublishedTables, csv_scan_strings

#: Columns of the file, in its order.
FILE_COLUMNS = (
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment", "Country", "City", "State",
    "Postal Code", "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity", "Discount", "Profit",
)
DATES = ("order_date", "ship_date")
#: All other columns are text.
NUMBERS = {"row_id": "bigint", "sales": "decimal(10,2)", "quantity": "int", "discount": "decimal(4,2)", "profit": "decimal(10,2)"}


def table_names() -> dict[str, str]:
    """Names of the file's columns in the table."""
    return {c: c.lower().replace(" ", "_").replace("-", "_") for c in FILE_COLUMNS}


def typed_sales(spark: SparkSession, path: str) -> DataFrame:
    """The file or folder of files at ``path``, a row per record.

    Text stays exactly as it is, with empty text and NULL told apart. Numbers and dates (``M/d/yyyy``) that
    can't be read become NULL. A file is read by one task, because quoted fields may hold line breaks, so a large
    table should come in several files.
    """
    named = rename_columns(csv_scan_strings(spark, path).select(*[f"`{c}`" for c in FILE_COLUMNS]), table_names())
    typed = cast_lenient(named, NUMBERS)
    for column in DATES:
        typed = parse_dates(typed, column)
    return typed


def ingest_sales(spark: SparkSession, path: str, tables: PublishedTables) -> DataFrame:
    """Replace the table ``sales_lines`` with what the file holds, and return it."""
    change = tables.change()
    stored = change.replace("sales_lines", typed_sales(spark, path))
    change.commit()
    return stored
