"""Generic cleaning operators: filling gaps, blanks, duplicates and casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillroll.functions import us_date
from tillroll.operators.profiling import column_modes, exact_quantiles, numeric_columns


def impute_median(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL (and NaN) in numeric columns with the column's exact median; filled columns become double."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    if not cols:
        return df
    med = {r["column_name"]: r["value"] for r in exact_quantiles(df, cols, [0.5]).collect()}
    return df.withColumns({c: F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                                         F.lit(med.get(c)).cast("double")) for c in cols})


def impute_mode(df: DataFrame, cols: Sequence[str] | None = None, fallback: str | None = "Unknown") -> DataFrame:
    """Fill NULL in text columns with the most frequent value (ties: smallest by code point).

    A column without any value gets ``fallback`` (or stays NULL when it is None).
    """
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields
                                                 if isinstance(f.dataType, StringType)]
    if not cols:
        return df
    modes = {r["column_name"]: r["mode"] for r in column_modes(df, cols).collect()}
    fills = {}
    for c in cols:
        value = modes.get(c, fallback)
        if value is not None:
            fills[c] = F.coalesce(F.col(c), F.lit(value))
    return df.withColumns(fills) if fills else df


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULL per column with a constant; a column that does not exist is added with it (a default)."""
    out = df
    for c, v in values.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)) if c in df.columns else F.lit(v))
    return out


def fill_zero(df: DataFrame) -> DataFrame:
    """Fill NULL with 0 in numeric columns and the text '0' in text columns."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, StringType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit("0"))
    return df.withColumns(fills) if fills else df


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None, strip: bool = False) -> DataFrame:
    """Empty text becomes NULL; with ``strip``, white-space-only text does too."""
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields
                                                 if isinstance(f.dataType, StringType)]
    keep = (lambda c: F.col(c).rlike(r"\S")) if strip else (lambda c: F.col(c) != "")
    return df.withColumns({c: F.when(keep(c), F.col(c)) for c in cols}) if cols else df


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows identical in every column (NULLs compare equal)."""
    return df.dropDuplicates()


def cast_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; a value that does not convert raises (ANSI casting)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def parse_dates(df: DataFrame, col: str, fmt: str = "M/d/yyyy") -> DataFrame:
    """Text column to DATE in the given format; unparseable text becomes NULL."""
    return df.withColumn(col, us_date(col, fmt))
