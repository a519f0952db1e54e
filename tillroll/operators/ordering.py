"""Global ordering without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition key makes Spark move the
whole table into one task. The helpers here keep the work distributed:

1. range-partition the rows on the full sort key (Spark samples the key to
   balance the ranges, so no partition receives more than its share even when
   many rows tie on the leading column);
2. number rows and accumulate sums inside each range (a sort inside the range
   suffices for row numbers; running sums and ranks use a window per range);
3. materialise that result once (``checkpoint``) so the range ids are fixed;
4. derive per-range counts and totals (one row per range), turn them into
   exclusive prefix offsets, and broadcast them back. Their size is bounded by
   the number of ranges, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import ensure_checkpoint_dir

_PART = "__range"


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_order(df: DataFrame, order_by: Sequence[Column], *,
                      row_number: str | None = "row_number",
                      running: dict[str, str] | None = None,
                      rank: tuple[str, str] | None = None,
                      totals: dict[str, str] | None = None,
                      num_ranges: int | None = None) -> DataFrame:
    """Add global order statistics to every row of ``df``.

    ``order_by`` must be a total order (end it with a unique key).

    * ``row_number``: 1-based position in that order.
    * ``running``: ``{output: column}`` running sums up to and including the row.
    * ``rank``: ``(output, value_column)``: 1 + number of rows whose value comes
      strictly before (rows equal in value share a rank), as ``rank()`` would
      give for an ordering whose leading key is that value.
    * ``totals``: ``{output: column}`` sums over all rows (``"*"`` for a row count).
    """
    running = running or {}
    totals = totals or {}
    n = _ranges(df, num_ranges)
    if not running and not rank:
        # Row numbers only: sorting inside each range is enough, and the generated id
        # already holds the range (upper bits) and the position in it (lower 33 bits).
        ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
        gid = F.monotonically_increasing_id()
        local = ordered.select("*", gid.alias("__gid")).select(
            "*", F.shiftright("__gid", 33).cast("int").alias(_PART),
            (F.col("__gid").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("__lrn")).drop("__gid")
    else:
        ranged = df.repartitionByRange(n, *order_by).withColumn(_PART, F.spark_partition_id())
        w = Window.partitionBy(_PART).orderBy(*order_by)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local_cols = [F.row_number().over(w).alias("__lrn")]
        local_cols += [F.sum(c).over(upto).alias(f"__run_{out}") for out, c in running.items()]
        local = ranged.select("*", *local_cols)
        if rank:
            # First position of each group of equal values inside the range.
            local = local.withColumn("__grp", F.min("__lrn").over(Window.partitionBy(_PART, rank[1])))
    # Fix the range ids and the local numbering before reading them twice.
    ensure_checkpoint_dir(df.sparkSession)
    local = local.checkpoint(eager=True)

    summary_aggs = [F.count(F.lit(1)).alias("__cnt")]
    summary_aggs += [F.sum(c).alias(f"__tot_{out}") for out, c in running.items()]
    summary_aggs += [F.sum(c).alias(f"__all_{out}") for out, c in totals.items() if c != "*"]
    if rank:
        out, value = rank
        summary_aggs += [F.min_by(value, "__lrn").alias("__first_val"),
                         F.max_by(value, "__lrn").alias("__last_val"),
                         F.max_by("__grp", "__lrn").alias("__last_grp")]
    summary = local.groupBy(_PART).agg(*summary_aggs)
    # The summary has one row per range, so these windows run on a tiny table.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offs = [F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off")]
    offs += [F.sum(f"__tot_{out}").over(before).alias(f"__off_{out}") for out in running]
    for out, c in totals.items():
        src = "__cnt" if c == "*" else f"__all_{out}"
        offs.append(F.sum(src).over(everything).alias(out))
    keep = [_PART] + (["__first_val", "__last_val", "__last_grp"] if rank else [])
    offsets = summary.select(*keep, *offs)
    if rank:
        # A group of equal values can straddle ranges: its rank is fixed by the
        # earliest range where it occurs.
        p, q = offsets.alias("p"), offsets.alias("q")
        carried = (p.join(q, (F.col(f"q.{_PART}") < F.col(f"p.{_PART}"))
                          & F.col("q.__last_val").eqNullSafe(F.col("p.__first_val")))
                   .groupBy(F.col(f"p.{_PART}").alias(_PART))
                   .agg(F.min(F.col("q.__off") + F.col("q.__last_grp")).alias("__carried")))
        offsets = offsets.join(carried, _PART, "left")

    out_df = local.join(F.broadcast(offsets), _PART)
    cols = [c for c in df.columns]
    extra = []
    if row_number:
        extra.append((F.col("__lrn") + F.col("__off")).alias(row_number))
    for out in running:
        extra.append(F.when(F.col(f"__off_{out}").isNull(), F.col(f"__run_{out}"))
                     .when(F.col(f"__run_{out}").isNull(), F.col(f"__off_{out}"))
                     .otherwise(F.col(f"__off_{out}") + F.col(f"__run_{out}")).alias(out))
    for out in totals:
        extra.append(F.col(out))
    if rank:
        out, value = rank
        own = F.col("__grp") + F.col("__off")
        carried_applies = F.col("__carried").isNotNull() & F.col(value).eqNullSafe(F.col("__first_val"))
        extra.append(F.when(carried_applies, F.col("__carried")).otherwise(own).alias(out))
    return out_df.select(*cols, *extra)
