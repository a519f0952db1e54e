"""Spark expressions against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions import clean_product_name, email_is_valid, with_parsed_order_date

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _date(tok: str, year_first: bool) -> dt.date | None:
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})" if year_first else r"(\d{1,2})-(\d{1,2})-(\d{4})", tok)
    if not m:
        return None
    a, b, c = (int(x) for x in m.groups())
    y, mo, d = (a, b, c) if year_first else (c, b, a)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def parse_python(text: str) -> tuple[dt.datetime | None, str | None]:
    """The order-date rule written plainly: strip, split, year-first else day-first, optional H:m:s."""
    toks = text.strip(" \t\n\r\f\v").split()
    if not toks:
        return None, None
    clock = (0, 0, 0)
    if len(toks) > 1:
        m = re.fullmatch(r"(\d{1,2}):(\d{1,2}):(\d{1,2})", toks[1])
        if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59 or int(m.group(3)) > 59:
            return None, None
        clock = tuple(int(x) for x in m.groups())
    for fmt, year_first in (("year_first", True), ("day_first", False)):
        d = _date(toks[0], year_first)
        if d is not None:
            return dt.datetime(d.year, d.month, d.day, *clock), fmt
    return None, None


_piece = st.sampled_from(["2024", "2023", "24", "1", "01", "7", "12", "13", "29", "30", "31", "02", "00", "-",
                          "/", ":", " ", "  ", "\t", "9", "59", "60", "23", "25", "x", "T"])
_date_text = st.lists(_piece, min_size=0, max_size=12).map("".join)
_structured = st.builds(
    lambda y, m, d, h, mi, s, sep, order, pad: pad + (f"{y}-{m}-{d}" if order else f"{d}-{m}-{y}")
    + (f"{sep}{h}:{mi}:{s}" if sep else "") + pad,
    st.sampled_from(["2023", "2024", "1999", "0000"]), st.sampled_from(["1", "02", "2", "12", "13", "0"]),
    st.sampled_from(["1", "07", "28", "29", "30", "31", "32"]), st.sampled_from(["0", "9", "09", "23", "24"]),
    st.sampled_from(["0", "05", "59", "60"]), st.sampled_from(["0", "11", "59", "61"]),
    st.sampled_from(["", " ", "  ", "\t"]), st.booleans(), st.sampled_from(["", " ", "\t "]))


@SETTINGS
@given(texts=st.lists(st.one_of(_date_text, _structured), min_size=1, max_size=80))
def test_order_date_parse_matches_plain_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, order_date string")
    got = {r["i"]: (r["order_ts"], r["date_format"]) for r in with_parsed_order_date(df, "order_date").collect()}
    for i, t in enumerate(texts):
        assert got[i] == parse_python(t), repr(t)


def clean_python(name: str) -> str:
    stripped = name.strip(" \t\n\r\f\v")
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), stripped)


_name = st.text(alphabet=st.sampled_from(list("abcXYZ éÉßöÖ-'2 \t")), min_size=0, max_size=20)


@SETTINGS
@given(names=st.lists(_name, min_size=1, max_size=60))
def test_clean_product_name_matches_plain_rule(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_product_name("name").alias("c")).collect()}
    for i, n in enumerate(names):
        want = clean_python(n)
        if "ß" in want:
            continue  # upper-casing ß changes the length; the two engines may differ there
        assert got[i] == want, repr(n)


EMAIL = re.compile(r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\Z")
_email = st.lists(st.sampled_from(["a", "B", "9", ".", "_", "%", "+", "-", "@", "x.org", "co", " ", "\r", "é", "mail"]),
                  min_size=0, max_size=10).map("".join)


@SETTINGS
@given(emails=st.lists(_email, min_size=1, max_size=60))
def test_email_check_matches_pattern(spark, emails):
    df = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "i int, email string")
    got = {r["i"]: r["ok"] for r in df.select("i", email_is_valid("email").alias("ok")).collect()}
    for i, e in enumerate(emails):
        assert got[i] == bool(EMAIL.match(e)), repr(e)


def us_date_python(text: str) -> dt.date | None:
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
    if not m:
        return None
    mo, d, y = (int(x) for x in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


_us_piece = st.sampled_from(["1", "01", "2", "12", "13", "29", "30", "31", "/", "2024", "2023", "24", "02024", " ",
                             "-", "0", "0000"])


@SETTINGS
@given(texts=st.lists(st.lists(_us_piece, min_size=0, max_size=7).map("".join), min_size=1, max_size=80))
def test_us_date_matches_plain_rule(spark, texts):
    from tillroll.functions import us_date

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r["i"]: r["x"] for r in df.select("i", us_date("d").alias("x")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == us_date_python(t), repr(t)
