"""Keyed current-state tables maintained by Structured Streaming.

A streaming aggregation keeps, per key, whatever the job needs (the earliest
row, the latest row, the set of arrival times) in Spark's checkpointed state
store. Each micro-batch emits only the keys it changed (update mode), and the
sink writes them as one delta folder per batch id. Replaying a batch after a
failure overwrites the same folder, so nothing is counted twice. The current
table is the newest delta of every key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.dedupe import first_per_key
from tillroll.sources import path_exists


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system when it is reachable."""
    try:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
    except (AttributeError, TypeError):
        # Sessions without JVM access (such as Spark Connect) see local paths only.
        return os.path.isdir(path)


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` as a stream of its Parquet files.

    A table stored as a folder is watched as that folder; a table stored as
    one file is picked out of its folder by name.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def merge_by_key(stream: DataFrame, key: str, aggs: Sequence[Column], out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start a query that keeps ``aggs`` per ``key`` and writes changed keys per batch.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running. Returns the query handle.
    """
    agg = stream.groupBy(key).agg(*aggs)

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_delta)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshot_root(out_dir: str) -> str:
    return out_dir.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    if not path_exists(spark, _snapshot_root(out_dir)):
        return None
    return spark.read.parquet(_snapshot_root(out_dir)).agg(F.max("upto")).first()[0]


def current_by_key(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The newest row of every key: the latest snapshot plus the deltas written after it.

    Deltas up to the snapshot are skipped by partition pruning, so the read
    cost stays bounded once :func:`compact` runs now and then.
    """
    upto = _latest_snapshot(spark, out_dir)
    deltas = spark.read.parquet(out_dir)
    if upto is not None:
        snap = (spark.read.parquet(_snapshot_root(out_dir)).filter(F.col("upto") == upto)
                .withColumnRenamed("upto", "batch"))
        deltas = deltas.filter(F.col("batch") > upto).unionByName(snap.select(*deltas.columns))
    return first_per_key(deltas, [key], [F.col("batch").desc()]).drop("batch")


def compact(spark: SparkSession, out_dir: str, key: str) -> int | None:
    """Write the current row of every key as one snapshot; return the last batch it covers.

    Safe next to a running query: the snapshot covers the batches present
    when it starts, and later deltas are merged on read.
    """
    top = spark.read.parquet(out_dir).agg(F.max("batch")).first()[0]
    if top is None:
        return None
    upto = _latest_snapshot(spark, out_dir)
    if upto == top:
        return top
    deltas = spark.read.parquet(out_dir).filter(F.col("batch") <= top)
    if upto is not None:
        snap = (spark.read.parquet(_snapshot_root(out_dir)).filter(F.col("upto") == upto)
                .withColumnRenamed("upto", "batch"))
        deltas = deltas.filter(F.col("batch") > upto).unionByName(snap.select(*deltas.columns))
    current = first_per_key(deltas, [key], [F.col("batch").desc()]).drop("batch")
    current.write.mode("overwrite").parquet(os.path.join(_snapshot_root(out_dir), f"upto={top}"))
    return top
