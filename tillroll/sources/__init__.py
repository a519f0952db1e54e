"""Readers, writers and the shared work folder."""

from tillroll.sources.tables import read_table, Tables
from tillroll.sources.workspace import job_dir, new_work_dir, path_exists, work_root
from tillroll.sources.files import (
    csv_scan_inferred, csv_scan_strings, csv_scan_encoded, csv_load_typed,
    csv_sink, parquet_sink, create_table,
)
from tillroll.sources.published import PublishedTables

__all__ = [
    "read_table", "Tables", "PublishedTables", "work_root", "job_dir", "new_work_dir", "path_exists",
    "csv_scan_inferred", "csv_scan_strings", "csv_scan_encoded", "csv_load_typed",
    "csv_sink", "parquet_sink", "create_table",
]
