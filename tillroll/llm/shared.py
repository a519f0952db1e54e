"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import ensure_checkpoint_dir, new_work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's shared checkpoint folder, so later reads do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a compressed table in the shared work folder and read back.

    For intermediate results with very many rows, which take several times less room this way than in a
    checkpoint. The folder keeps the table until it is cleared.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def drawn(df: DataFrame, draw: str, size: int) -> DataFrame:
    """One row for each of the ``size`` smallest different values of ``draw``.

    The limit is found on that column alone, so no rows but the sample meet in one place.
    """
    last = df.select(draw).distinct().orderBy(draw).limit(size).agg(F.max(draw)).first()[0]
    return df.where(F.col(draw) <= F.lit(last)).dropDuplicates([draw]).orderBy(draw)


def row_tag(df: DataFrame) -> Column:
    """A 64-bit content hash of a whole row; equal rows have equal tags."""
    parts = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        parts += [col.isNull(), col]
    return F.xxhash64(*parts)


def with_stream_start(df: DataFrame, group: str, bucket: str, order_by: Sequence[Column], size: Column,
                      start: str) -> DataFrame:
    """Lay the rows of each group end to end and add where each row starts.

    Rows are ordered by the integer column ``bucket``, then ``order_by``. The running
    sum restarts in every bucket and is completed with the total of the buckets before
    it, so a group that holds most of the table is still spread over many tasks.
    """
    within = Window.partitionBy(group, bucket).orderBy(*order_by)
    local = df.withColumn("_size", size).withColumn(
        start, F.coalesce(F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(F.col(group).alias("_g"), F.col(bucket).alias("_b")).agg(F.sum(size).alias("_total"))
               .select("_g", "_b", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")))
    return (local.join(offsets, F.col(group).eqNullSafe(F.col("_g")) & (F.col(bucket) == F.col("_b")))
            .withColumn(start, F.col(start) + F.col("_offset")).drop("_size", "_g", "_b", "_offset"))
