"""Tables changed together: readers see all of a change or none of it."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.sources import PublishedTables, csv_scan_strings, csv_sink


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def _values(df):
    return sorted(r.v for r in df.collect())


@pytest.fixture
def tables(spark):
    return PublishedTables(spark, os.path.join(tempfile.mkdtemp(prefix="tillroll-published-"), "shop"))


def test_a_change_shows_only_when_finished(spark, tables):
    assert tables.version == 0 and tables.names() == [] and tables.paths("a") == []
    with pytest.raises(KeyError):
        tables.read("a")
    first = tables.change()
    assert _values(first.replace("a", _rows(spark, 1, 2))) == [1, 2]
    first.replace("b", _rows(spark))
    assert tables.names() == []
    assert first.commit() == 1
    before = tables.read("a")

    second = tables.change()
    second.append("a", _rows(spark, 3))
    second.replace("b", _rows(spark, 9))
    assert (_values(tables.read("a")), _values(tables.read("b"))) == ([1, 2], [])
    second.commit()
    assert (_values(tables.read("a")), _values(tables.read("b"))) == ([1, 2, 3], [9])
    assert _values(before) == [1, 2]


def test_a_replaced_table_stays_readable_for_those_who_read_it(spark, tables):
    for value in (1, 2):
        change = tables.change()
        change.replace("a", _rows(spark, value))
        change.commit()
        if value == 1:
            early = tables.read("a")
    assert (_values(early), _values(tables.read("a"))) == ([1], [2])


def test_of_two_changes_at_once(spark, tables):
    one, other, third = tables.change(), tables.change(), tables.change()
    one.replace("a", _rows(spark, 1))
    one.replace("b", _rows(spark, 1))
    other.append("a", _rows(spark, 2))
    third.replace("a", _rows(spark, 3))
    one.commit()
    with pytest.raises(RuntimeError, match="have changed"):
        other.commit()
    assert (_values(tables.read("a")), tables.version) == ([1], 1)
    third.commit()
    assert (_values(tables.read("a")), _values(tables.read("b"))) == ([3], [1])


def test_other_formats(spark, tables):
    change = tables.change()
    change.replace("export", _rows(spark, 5), csv_sink)
    change.commit()
    assert [r.v for r in csv_scan_strings(spark, tables.paths("export")[0]).collect()] == ["5"]
