"""Incremental, restartable loading of order items by arrival time.

Each run takes the source rows that arrived at or after the durable high-water
mark (up to an optional upper bound), keeps the earliest row per item id,
drops ids the target already holds, appends the rest and then records the
run in a progress table. Only recorded runs belong to the target, so a run that
stops before recording is simply run again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ntz
from tillroll.sources import Tables, new_work_dir, path_exists


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def high_water_mark(spark: SparkSession, target_dir: str) -> dt.datetime | None:
    """Largest arrival time fully loaded so far, from the progress table."""
    progress = _read_or_none(spark, os.path.join(target_dir, "_progress"))
    if progress is None:
        return None
    return progress.agg(F.max("high_water")).first()[0]


def loaded_rows(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The target table: the rows of all recorded runs, or None before the first."""
    progress = _read_or_none(spark, os.path.join(target_dir, "_progress"))
    if progress is None:
        return None
    # One name per run.
    parts = [r.part for r in progress.select("part").collect()]
    return spark.read.parquet(*[os.path.join(target_dir, "items", part) for part in parts])


def load_run(source: DataFrame, target_dir: str, key: str = "item_id", order_col: str = "ingested_at",
             upper: dt.datetime | None = None) -> dict | None:
    """Load one run: rows from the durable high-water mark up to ``upper``; return its counts, or None if empty.

    Rows that arrived exactly at the mark are read again, because more of them may have come since; the
    record of the earlier run tells how many to leave out of the counts. Each run writes a folder of its own,
    which belongs to the table only once the run is recorded: a run that stops midway leaves nothing behind
    that a reader or the next attempt would see. Rows tied on ``order_col`` for a key are copies, so any of
    them may stand for the key.
    """
    spark = source.sparkSession
    hwm = high_water_mark(spark, target_dir)
    run, known = source, 0
    if hwm is not None:
        run = run.filter(F.col(order_col) >= ntz(hwm))
        known = progress_table(spark, target_dir).filter(F.col("high_water") == ntz(hwm)).agg(F.max("rows_at_mark")).first()[0]
    if upper is not None:
        run = run.filter(F.col(order_col) <= ntz(upper))
    # One row per key (earliest arrival) with the number of rows it stood for. Both
    # observations sit in the final stage of the append, whose task updates Spark
    # applies exactly once even when lost executors force stages to run again.
    cols = list(source.columns)
    per_key = run.groupBy(key).agg(F.min_by(F.struct(*cols), order_col).alias("__row"),
                                   F.count(F.lit(1)).alias("__copies"), F.max(order_col).alias("__top"))
    read = Observation("run_rows")
    first = (per_key.observe(read, F.coalesce(F.sum("__copies"), F.lit(0)).alias("rows"),
                             F.max("__top").alias("top"))
             .select("__row.*"))
    existing = loaded_rows(spark, target_dir)
    fresh = first if existing is None else first.join(existing.select(key), key, "left_anti")
    written = Observation("run_added")
    part = f"run-{uuid.uuid4().hex}"
    fresh.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(os.path.join(target_dir, "items", part))
    rows, added = read.get["rows"] - known, written.get["rows"]
    if rows <= 0:
        return None
    top = read.get["top"]
    at_mark = run.filter(F.col(order_col) == ntz(top)).count()
    record = {"high_water": top, "rows_read": rows, "rows_added": added, "repeats_ignored": rows - added,
              "rows_at_mark": at_mark, "part": part}
    progress = spark.createDataFrame(
        [tuple(record.values())],
        "high_water timestamp_ntz, rows_read long, rows_added long, repeats_ignored long, rows_at_mark long, part string")
    progress.write.mode("append").parquet(os.path.join(target_dir, "_progress"))
    return record


def load_incrementally(source: DataFrame, target_dir: str, run_span: dt.timedelta | None = None,
                       key: str = "item_id", order_col: str = "ingested_at") -> DataFrame:
    """Load everything not yet loaded, in runs of ``run_span`` arrival time; return the target table.

    The arrival range present at the start is read once; runs then step
    through it from the durable high-water mark, so a restarted job resumes
    after the last recorded run.
    """
    spark = source.sparkSession
    hwm = high_water_mark(spark, target_dir)
    rest = source if hwm is None else source.filter(F.col(order_col) >= ntz(hwm))
    upper, last = rest.agg(F.min(order_col), F.max(order_col)).first()
    while last is not None:
        upper = last if run_span is None else min(last, upper + run_span)
        load_run(source, target_dir, key, order_col, upper=upper)
        if upper >= last:
            break
    loaded = loaded_rows(spark, target_dir)
    return loaded if loaded is not None else source.limit(0)


def progress_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per completed run: high water mark, rows read, added and ignored as repeats."""
    return spark.read.parquet(os.path.join(target_dir, "_progress"))


def items_incremental_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the order items of a folder in yearly arrival runs into a fresh target; return the table."""
    items = Tables(spark, base_dir).shop_order_items
    return load_incrementally(items, new_work_dir(spark, "shop_items_incremental_load"), dt.timedelta(days=365))


ITEMS_INCREMENTAL_LOAD_SQL = """
SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ingested_at) AS rn FROM shop_order_items)
WHERE rn = 1
"""
