"""Column profiling and imputing: shapes, null counts, summary statistics, medians, modes.

Exact quantiles are taken from a distributed global ordering of the values
(one range-partitioned sort for all columns at once) instead of an aggregate
that buffers every distinct value of a column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tillroll.operators.ordering import with_global_order


def _is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_shape(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, row_count`` for every column."""
    spark = df.sparkSession
    fields = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string")
    return fields.withColumn("row_count", df.agg(F.count(F.lit(1))).scalar())


def profile_nulls(df: DataFrame) -> DataFrame:
    """``column_name, null_count`` for every column (NaN counts as missing in float columns)."""
    counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
                     for c in df.columns])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _values_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value double)`` for the present (not NULL, not NaN) values of ``columns``."""
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                     for c in columns])
    longf = df.select(F.explode(rows).alias("r")).select("r.column_name", "r.value")
    return longf.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``(count - 1) * p``.

    Returns ``column_name, p, value`` (NULL when a column has no values).
    Equal values are counted first, so a very common value is one row. The distinct values of all
    columns are then ordered together with running counts, and the few that cover the needed
    positions are picked out.
    """
    spark = df.sparkSession
    values = _values_long(df, columns)
    distinct = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__same"))
    ordered = with_global_order(distinct, [F.col("column_name"), F.col("value")], row_number=None, running={"__upto": "__same"})
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("__n"))
    # One row per column; a window over it finds where each column starts.
    starts = counts.select("column_name", "__n",
                           F.coalesce(F.sum("__n").over(Window.orderBy("column_name").rowsBetween(
                               Window.unboundedPreceding, -1)), F.lit(0)).alias("__start"))
    wanted = spark.createDataFrame([(c, float(p)) for c in columns for p in probs], "column_name string, p double")
    targets = (wanted.join(starts, "column_name", "left")
               .withColumn("__h", (F.col("__n") - 1) * F.col("p"))
               .withColumn("__lo", F.floor("__h").cast("long"))
               .withColumn("__frac", F.col("__h") - F.col("__lo")))
    picks = targets.select("column_name", "p", (F.col("__start") + F.col("__lo") + 1).alias("__pos")).unionByName(
        targets.select("column_name", "p", (F.least(F.col("__start") + F.col("__lo") + 2,
                                                    F.col("__start") + F.col("__n"))).alias("__pos")))
    # The picks table has at most two rows per (column, p); it is broadcast to the sorted values.
    covers = (F.col("__pos") <= F.col("__upto")) & (F.col("__pos") > F.col("__upto") - F.col("__same"))
    hit = ordered.join(F.broadcast(picks.select("__pos").distinct()), covers).select("__pos", "value")
    lo = hit.select(F.col("__pos").alias("__lo_pos"), F.col("value").alias("__lo_v"))
    hi = hit.select(F.col("__pos").alias("__hi_pos"), F.col("value").alias("__hi_v"))
    res = (targets.withColumn("__lo_pos", F.col("__start") + F.col("__lo") + 1)
           .withColumn("__hi_pos", F.least(F.col("__start") + F.col("__lo") + 2, F.col("__start") + F.col("__n")))
           .join(lo, "__lo_pos", "left").join(hi, "__hi_pos", "left"))
    value = F.col("__lo_v") + (F.col("__hi_v") - F.col("__lo_v")) * F.col("__frac")
    return res.select("column_name", "p", F.when(F.col("__n") > 0, value).alias("value"))


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, exact quartiles and max (all doubles)."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    values = _values_long(df, cols)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(*[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True)
                                        .alias(name) for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left").join(qw, "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, mode``: most frequent non-NULL value; ties take the smallest by code point.

    Counted with a grouped aggregation (partial counts map-side), never with
    an in-memory map of every distinct value.
    """
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                     for c in columns])
    longf = df.select(F.explode(rows).alias("r")).select("r.column_name", "r.value").filter(
        F.col("value").isNotNull())
    counts = longf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("__n")).alias("neg"), F.col("value").alias("v"))).alias("mode"))


def impute_median_and_mode(df: DataFrame, numeric: Sequence[str] | None = None,
                           text: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps: numeric columns get their median, text columns their mode.

    Without explicit lists, the columns that hold gaps are chosen from a
    one-row null count. Imputed numeric columns become double, so passing a
    fixed ``numeric`` list gives a schema that does not depend on the data.
    Text columns whose every value is NULL stay NULL. The statistics come from
    two small tables (one row per column), read back as a handful of values.
    """
    if numeric is None or text is None:
        missing = profile_nulls(df).filter(F.col("null_count") > 0).collect()
        gaps = {r["column_name"] for r in missing}
        if numeric is None:
            numeric = [c for c in numeric_columns(df) if c in gaps]
        if text is None:
            text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name in gaps]
    fills: dict[str, Column] = {}
    if numeric:
        med = {r["column_name"]: r["value"] for r in exact_quantiles(df, numeric, [0.5]).collect()}
        for c in numeric:
            base = F.col(c).cast("double")
            fills[c] = F.when(_is_missing(df, c), F.lit(med.get(c)).cast("double")).otherwise(base)
    if text:
        modes = {r["column_name"]: r["mode"] for r in column_modes(df, text).collect()}
        for c in text:
            if modes.get(c) is not None:
                fills[c] = F.coalesce(F.col(c), F.lit(modes[c]))
    return df.withColumns(fills) if fills else df
