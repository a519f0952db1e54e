"""Date and time parsing of raw text fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shapes accepted for the date and the time token of a raw order date (year 0000 does not exist).
YEAR_FIRST = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$"
DAY_FIRST = r"^\d{1,2}-\d{1,2}-(?!0000)\d{4}$"
CLOCK = r"^([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$"
# White space stripped from both ends of raw text before it is split into tokens.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_parsed_order_date(df: DataFrame, raw: str, ts_col: str = "order_ts",
                           fmt_col: str = "date_format") -> DataFrame:
    """Add the parse of a raw order date: ``ts_col`` (timestamp_ntz) and ``fmt_col``.

    The text is trimmed and split on white space. The first token must be a real
    calendar date written year-first (``yyyy-M-d``); failing that, day-first
    (``d-M-yyyy``). A second token, if present, must be a clock time ``H:m:s``;
    without one the time is midnight. ``fmt_col`` is ``'year_first'``,
    ``'day_first'`` or NULL when the text cannot be parsed (``ts_col`` NULL too).

    The shapes are checked by pattern; a day-first date is rewritten year-first
    and one cast to TIMESTAMP_NTZ then validates the calendar date (30 February
    gives NULL). Staged projections keep the generated code small.
    """
    tokens = F.split(F.btrim(F.col(raw), F.lit(WHITESPACE)), r"\s+", 3)
    staged = df.withColumns({"__d": F.get(tokens, 0), "__t": F.get(tokens, 1)})
    shape = (F.when(F.col("__d").rlike(YEAR_FIRST), F.lit("year_first"))
             .when(F.col("__d").rlike(DAY_FIRST), F.lit("day_first")))
    staged = staged.withColumn("__shape", F.when(F.col("__t").isNull() | F.col("__t").rlike(CLOCK), shape))
    iso_day = F.when(F.col("__shape") == "year_first", F.col("__d")).otherwise(
        F.regexp_replace(F.col("__d"), r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "$3-$2-$1"))
    stamp = F.concat(iso_day, F.lit(" "), F.coalesce(F.col("__t"), F.lit("00:00:00")))
    staged = staged.withColumn(ts_col, F.when(F.col("__shape").isNotNull(), stamp.try_cast("timestamp_ntz")))
    staged = staged.withColumn(fmt_col, F.when(F.col(ts_col).isNotNull(), F.col("__shape")))
    return staged.drop("__d", "__t", "__shape")


def us_date(raw: str | Column, fmt: str = "M/d/yyyy") -> Column:
    """Parse month-first text such as ``3/7/2024``; NULL when blank or invalid."""
    return F.try_to_date(_col(raw), fmt)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two TIMESTAMP_NTZ values, whatever the session's time zone."""
    a, b = _col(start), _col(end)
    of_day = [F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t) for t in (a, b)]
    return F.datediff(b, a).cast("bigint") * 86400 + of_day[1] - of_day[0]


def ntz(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal (zoneless, unaffected by the session time zone)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
