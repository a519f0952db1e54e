"""Per-key sequences that stay balanced when one key is very hot.

A plain ``lag() OVER (PARTITION BY key ORDER BY ts)`` sends every row of a key
to one task; a single account holding a third of all rows would then run in
one task. Here the rows of a key are split into buckets (for example the hour
of ``ts``, or the date plus a block of row ids), ordered within each
``(key, bucket)`` group, and stitched together: the first row of a bucket is
linked to the last row of the key's previous non-empty bucket, and positions
are offset by the row counts of the key's earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_cols(bucket: Column | Sequence[Column]) -> list[Column]:
    return [bucket] if isinstance(bucket, Column) else list(bucket)


def _with_buckets(df: DataFrame, bucket: Column | Sequence[Column]) -> tuple[DataFrame, list[str]]:
    cols = _bucket_cols(bucket)
    names = [f"__bucket{i}" for i in range(len(cols))]
    return df.withColumns(dict(zip(names, cols))), names


def _same(left: str, right: str, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}"))
    return cond


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, bucket: Column | Sequence[Column],
                  prev_ts: str = "previous_ts", prev_tiebreak: str | None = None) -> DataFrame:
    """Add the ``ts`` (and optionally ``tiebreak``) of the previous row of the same key.

    Rows are ordered by ``(ts, tiebreak)`` within ``key``; the bucket columns,
    compared in order with NULL last, must be non-decreasing in that order
    (such as the hour of ``ts``). The first row of each key gets NULL.

    Two windows do it, so each row moves twice. Most keys have few rows, each in
    a bucket of its own; a summary per bucket would then be as large as ``df``.
    """
    keyed, names = _with_buckets(df, bucket)
    in_bucket = Window.partitionBy(key, *names).orderBy(ts, tiebreak)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The rows with one number are at most one a bucket, so a hot key is split here too.
    across = Window.partitionBy(key, "__number").orderBy(*[F.col(n).asc_nulls_last() for n in names])
    first = F.col("__number") == 1
    wanted = {prev_ts: ts} | ({prev_tiebreak: tiebreak} if prev_tiebreak else {})
    numbered = keyed.withColumn("__number", F.row_number().over(in_bucket))
    # A bucket's first row brings the bucket's last value, for the next bucket; the other rows have their answer.
    linked = numbered.select("*", *[F.when(first, F.last(c).over(whole_bucket)).otherwise(F.lag(c).over(in_bucket)).alias(f"__link_{out}")
                                    for out, c in wanted.items()])
    return linked.select(*df.columns, *[F.when(first, F.lag(f"__link_{out}").over(across)).otherwise(F.col(f"__link_{out}")).alias(out)
                                        for out in wanted])


def with_position(df: DataFrame, key: str, order: list[Column], bucket: Column | Sequence[Column],
                  out: str = "position") -> DataFrame:
    """1-based position of each row within its key, ordered by the buckets (NULL last), then ``order``.

    Positions are local numbers within ``(key, bucket)`` plus the row count of
    the key's earlier buckets, taken from a per-bucket summary.
    """
    keyed, names = _with_buckets(df, bucket)
    local = keyed.withColumn("__local", F.row_number().over(Window.partitionBy(key, *names).orderBy(*order)))
    counts = keyed.groupBy(key, *names).agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(key).orderBy(*[F.col(n).asc_nulls_last() for n in names])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(key, *names, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    joined = local.alias("l").join(offsets.alias("o"),
                                   F.col(f"l.{key}").eqNullSafe(F.col(f"o.{key}")) & _same("l", "o", names))
    return joined.select(*[F.col(f"l.{c}") for c in df.columns],
                         (F.col("l.__local") + F.col("o.__off")).cast("int").alias(out))
