"""Small row-level transforms: projections, renames, filters, derived columns and top rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str] | str = "*") -> DataFrame:
    """All columns, or a named subset (Catalyst prunes the rest at the scan)."""
    return df.select("*") if cols == "*" else df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns; without a mapping, spaces and hyphens in names become underscores."""
    if mapping is None:
        mapping = {c: c.replace(" ", "_").replace("-", "_") for c in df.columns if (" " in c or "-" in c)}
    return df.withColumnsRenamed(dict(mapping))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unique value combinations of ``cols``."""
    return df.select(*cols).distinct()


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (NULL never matches)."""
    return df.filter(F.col(col) == value)


def filter_date_range(df: DataFrame, col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Half-open range ``start <= col < end`` on the bare column, so it reaches the scan."""
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def filter_threshold(df: DataFrame, col: str, bound: float, inclusive: bool = False) -> DataFrame:
    """Rows above ``bound`` (or at least ``bound`` when inclusive); NULL fails."""
    return df.filter(F.col(col) >= bound if inclusive else F.col(col) > bound)


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def add_date_parts(df: DataFrame, col: str, year: str = "Order_Year", month: str = "Order_Month") -> DataFrame:
    """Add the year and month of a date column."""
    return df.withColumns({year: F.year(col), month: F.month(col)})


def profit_status(df: DataFrame, profit: str = "profit", out: str = "profit_status") -> DataFrame:
    """'Profit' when profit > 0, else 'Loss' (zero and NULL are losses)."""
    return df.withColumn(out, F.when(F.col(profit) > 0, F.lit("Profit")).otherwise(F.lit("Loss")))


def stamp_processing_date(df: DataFrame, as_of: dt.date | None = None, out: str = "Processing_Date") -> DataFrame:
    """Add the processing date: ``as_of`` when given, else the current date."""
    return df.withColumn(out, F.lit(as_of).cast("date") if as_of else F.current_date())


def upper_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Upper-case text columns."""
    return df.withColumns({c: F.upper(c) for c in cols})


def discounted_price(df: DataFrame, listed: str = "final_price", initial: str = "initial_price",
                     discount: str = "discount") -> DataFrame:
    """Add ``total_amount`` (the listed price text) and ``total_amount_calculated`` (unrounded)."""
    return df.withColumns({"total_amount": F.col(listed),
                           "total_amount_calculated": F.col(initial) * (1 - F.col(discount) / 100.0)})


def head_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def tail_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order_by`` order, returned in that order."""
    last = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)
    return last.orderBy(*order_by)
