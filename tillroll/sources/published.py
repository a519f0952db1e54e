"""Tables that jobs replace or extend together: all of a change becomes visible, or none of it.

Every write goes to a folder of its own, which no reader sees. A change ends with one record, written as a single file,
that lists for each table the folders it now consists of. Readers go by the latest record. A job that stops
before its record leaves the old state in place, and one that replaces a table never touches files that an earlier
reader may still be using.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import parquet_sink
from tillroll.sources.workspace import path_exists

_RECORD = "table_name string, parts array<string>"


class PublishedTables:
    """The tables under one folder, as of the latest finished change when read. One job at a time changes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        changes = os.path.join(self.folder, "_changes")
        if not path_exists(self.spark, changes):
            return 0, {}
        records = self.spark.read.schema(f"{_RECORD}, version long").parquet(changes)
        version = records.agg(F.max("version")).first()[0]
        # One row for each table.
        return version or 0, {r.table_name: r.parts for r in records.where(F.col("version") == version).collect()}

    @property
    def version(self) -> int:
        """Number of finished changes; 0 before the first."""
        return self._latest()[0]

    def names(self) -> list[str]:
        return sorted(self._latest()[1])

    def paths(self, name: str) -> list[str]:
        """The folders that make up a table; none if it does not exist."""
        return [os.path.join(self.folder, part) for part in self._latest()[1].get(name, [])]

    def read(self, name: str) -> DataFrame:
        """A table that is stored as Parquet."""
        paths = self.paths(name)
        if not paths:
            raise KeyError(f"no table {name!r} under {self.folder}")
        return self.spark.read.parquet(*paths)

    def change(self) -> Change:
        return Change(self)


class Change:
    """Writes tables right away, and shows all of them to readers at once in ``commit``."""

    def __init__(self, tables: PublishedTables):
        self._tables = tables
        self._version, self._before = tables._latest()
        self._replaced: dict[str, list[str]] = {}
        self._extends = False

    def _write(self, name: str, rows: DataFrame, sink: Callable[..., None], options: dict) -> str:
        part = f"{name}/{uuid.uuid4().hex}"
        sink(rows, os.path.join(self._tables.folder, part), **options)
        return part

    def replace(self, name: str, rows: DataFrame, sink: Callable[..., None] = parquet_sink, **options) -> DataFrame:
        """Write a table anew, with the sink's ``options``.

        Returns the table as stored, for further steps; with a ``sink`` other than Parquet, ``rows``.
        """
        part = self._write(name, rows, sink, options)
        self._replaced[name] = [part]
        return self._tables.spark.read.parquet(os.path.join(self._tables.folder, part)) if sink is parquet_sink else rows

    def append(self, name: str, rows: DataFrame, sink: Callable[..., None] = parquet_sink, **options) -> None:
        """Add rows to a table, which begins with them if it does not exist."""
        held = self._replaced.get(name, self._before.get(name, []))
        self._extends = True
        self._replaced[name] = [*held, self._write(name, rows, sink, options)]

    def commit(self) -> int:
        """Make the change visible and return its number.

        If another change was finished meanwhile, one that only replaces tables comes after it; one that
        extends a table fails, because what it was based on is no longer current.
        """
        version, before = self._tables._latest()
        if version != self._version and self._extends:
            raise RuntimeError(f"the tables under {self._tables.folder} have changed since this change began")
        version += 1
        record = self._tables.spark.createDataFrame(list((before | self._replaced).items()), _RECORD)
        record.coalesce(1).write.mode("error").parquet(os.path.join(self._tables.folder, "_changes", f"version={version}"))
        return version
