"""Per-key de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` order.

    Planned as ``row_number() = 1``, which Spark runs with a partial per-key
    limit before the shuffle, so repeated rows never cross the network twice.
    Rows tied on ``order_by`` must be identical for the result to be unique.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__first", F.row_number().over(w))
            .filter(F.col("__first") == 1).drop("__first"))


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep one row per key: the one with the largest ``order_col``."""
    return first_per_key(df, keys, [F.col(order_col).desc()])
