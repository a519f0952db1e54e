"""The sales file from CSV text, and jobs that replace their tables when run again."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from tillroll.plans.sales_ingest import FILE_COLUMNS, ingest_sales, table_names, typed_sales
from tillroll.plans.sales_pipelines import large_line_export, normalize_load, zero_fill_export
from tillroll.sources import PublishedTables, Tables, csv_sink


def _folder() -> str:
    return tempfile.mkdtemp(prefix="tillroll-ingest-")


# Made-up awkward texts for the test.
TEXTS = ["", None, " ", " x ", "a,b", '"', '""', 'Chair, "Deluxe" 4"', "\\", 'a\\"', "\\N", "null", "NA", "\n", "a\nb", "\r\n", "a\rb", "\t", "#1", "0012", "é–漢🎉", " "]


def test_every_text_comes_back_exactly(spark):
    rows = [(i, *[t] * (len(FILE_COLUMNS) - 1)) for i, t in enumerate(TEXTS)]
    path = os.path.join(_folder(), "sales")
    csv_sink(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in FILE_COLUMNS)), path)
    read = {r.row_id: r for r in typed_sales(spark, path).collect()}
    assert len(read) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert {read[i][c] for c in ("customer_name", "postal_code", "product_name", "sub_category")} == {text}


def test_types_of_a_file_written_elsewhere(spark):
    path = os.path.join(_folder(), "sales.csv")
    values = {"Row ID": "7", "Order Date": "3/7/2024", "Ship Date": "13/31/2023", "Customer Name": '"Lee, ""Ann"""', "Segment": '""', "Region": "",
              "Sales": "12.50", "Quantity": "two", "Discount": "0.2", "Profit": "-1"}
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(FILE_COLUMNS) + "\n" + ",".join(values.get(c, "x") for c in FILE_COLUMNS) + "\n")
    tables = PublishedTables(spark, _folder())
    for _ in range(2):
        stored = ingest_sales(spark, path, tables)
    row, = tables.read("sales_lines").collect()
    assert stored.columns == list(table_names().values())
    assert (row.row_id, row.order_date, row.ship_date, row.customer_name, row.segment, row.region) == (7, dt.date(2024, 3, 7), None, 'Lee, "Ann"', "", None)
    assert (row.sales, row.quantity, row.discount, row.profit) == (Decimal("12.50"), None, Decimal("0.20"), Decimal("-1.00"))


def test_running_again_replaces_the_tables(spark, small_dir):
    lines = Tables(spark, small_dir).retail_lines
    for job, names in ((normalize_load, ["customers", "orders", "products", "staging"]),
                       (large_line_export, ["category_profit", "large_lines", "large_lines_csv", "region_sales"]),
                       (zero_fill_export, ["sales_zero_filled"])):
        tables = PublishedTables(spark, _folder())
        job(lines, tables)
        job(lines.limit(0), tables)
        assert tables.names() == names and tables.version == 2
        assert all(len(tables.paths(name)) == 1 for name in names)
        assert all(tables.read(name).count() == 0 for name in names if name not in ("large_lines_csv", "sales_zero_filled"))
