"""Text normalisation and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address pattern of the shop's email validation; the whole text must match.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Characters stripped from both ends of a name (Python's str.strip() set, ASCII part).
_WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_product_name(c: str | Column) -> Column:
    """Strip surrounding white space, then capitalise every run of letters.

    Each maximal run of letters (any script) gets an upper-case first letter and
    a lower-case rest; other characters are left alone, so ``v-neck tee``
    becomes ``V-Neck Tee`` and ``2-pack`` becomes ``2-Pack``.
    """
    stripped = strip_whitespace(c)
    runs = F.regexp_extract_all(stripped, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(stripped.isNotNull(), F.array_join(cased, ""))


def email_is_valid(c: str | Column) -> Column:
    """True when the text matches the address pattern exactly; NULL text is invalid.

    A trailing carriage return or line feed fails the check.
    """
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))
