"""Tables stored in buckets by key, so that a load finds the keys they hold without moving their rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.workspace import path_exists

BUCKETS = 16


class KeyedTable:
    """A Parquet table at ``path`` in buckets by ``key``.

    The number of buckets is fixed by the first write and kept beside the table, in ``<path>.layout``; choose it so
    that one bucket of the full table fits a task. Other readers can read the folder like any Parquet table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key = spark, path, key
        self._layout = f"{path}.layout"
        self.buckets = spark.read.parquet(self._layout).first().buckets if path_exists(spark, self._layout) else buckets
        # The session's name for the table; its bucketing is declared again in every session.
        self._name = f"keyed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self._name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.path).schema)
            location = self.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {self._name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(self._name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, each bucket's in one file."""
        if self.exists():
            self.read()
        else:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).coalesce(1).write.mode("ignore").parquet(self._layout)
        (rows.repartition(self.buckets, self.key).write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self._name))
