"""CSV written by the sinks reads back exactly."""

from __future__ import annotations

import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from tillroll.sources import (
    create_table, csv_load_typed, csv_scan_encoded, csv_scan_inferred, csv_scan_strings, csv_sink, parquet_sink,
)
from tillroll.sources.files import _join_csv_files


def test_csv_round_trip_keeps_text(spark):
    # Made-up awkward values for the test.
    rows = [
        ("1", 'Chair, "Deluxe"', "  padded  ", "NA", "01234"),
        ("2", "line\nbreak", "é – ₹719.00", "", None),
        ("3", "plain", "\ttab", "EU", "00501"),
    ]
    df = spark.createDataFrame(rows, "id string, name string, note string, region string, postal string")
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "out")
    csv_sink(df, out, single_file=True)
    back = csv_scan_strings(spark, out, multiline=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.endswith(".csv"))
    assert '""' in text and '"Chair, ""Deluxe"""' in text


def _csv_files(folder: str) -> list[str]:
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))


def test_one_csv_file_is_written_by_many_tasks(spark):
    task = F.udf(lambda: TaskContext.get().partitionId(), "int").asNondeterministic()
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "out")
    for _ in range(2):
        csv_sink(spark.range(0, 1000, 1, 5).select("id", task().alias("task")), out, single_file=True)
    file, = _csv_files(out)
    lines = open(file, encoding="utf-8").read().splitlines()
    assert lines == ["id,task", *(f"{i},{i // 200}" for i in range(1000))]
    assert csv_scan_strings(spark, out).count() == 1000
    csv_sink(spark.range(0, 1000, 1, 5).where("id < 0"), out, single_file=True)
    file, = _csv_files(out)
    assert open(file, encoding="utf-8").read() == "id\n"


def test_joined_csv_files_keep_every_byte(spark):
    # Made-up awkward names and texts for the test.
    df = spark.range(0, 40, 1, 4).where("id < 10 or id >= 20").select(
        F.col("id").alias('a "b"\nc'), F.concat(F.lit('é\n"'), F.repeat(F.lit("x"), F.col("id").cast("int"))).alias(" d"))
    for block in (7, 100, 10000):
        out = os.path.join(tempfile.mkdtemp(prefix="tillroll-csv-"), "out")
        csv_sink(df, out)
        header = b'"a ""b""\nc", d\n'
        parts = [open(file, "rb").read() for file in _csv_files(out)]
        assert len(parts) == 3 and all(part.startswith(header) for part in parts)
        _join_csv_files(spark, out, block)
        file, = _csv_files(out)
        assert open(file, "rb").read() == header + b"".join(part[len(header):] for part in parts)


def test_typed_and_encoded_scans(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    path = os.path.join(folder, "latin.csv")
    with open(path, "wb") as f:
        f.write("Row ID,Order Date,Name\n1,3/7/2024,Caf\xe9\n".encode("latin-1"))
    text = csv_scan_encoded(spark, path).collect()
    assert text[0]["Name"] == "Café"
    typed = csv_load_typed(spark, path, "row_id long, order_date date, name string", "M/d/yyyy").collect()
    assert str(typed[0]["order_date"]) == "2024-03-07" and typed[0]["row_id"] == 1


def test_parquet_sink_layout(spark):
    df = spark.createDataFrame([(1, "a", 2023), (2, "b", 2024)], "k long, v string, y int")
    out = os.path.join(tempfile.mkdtemp(prefix="tillroll-pq-"), "t")
    parquet_sink(df, out, partition_by=["y"], sort_by=["k"])
    assert sorted(os.listdir(out))[:2] == ["_SUCCESS", "y=2023"] or "y=2023" in os.listdir(out)
    assert sorted(map(tuple, spark.read.parquet(out).select("k", "v", "y").collect())) == [(1, "a", 2023),
                                                                                             (2, "b", 2024)]


def test_inferred_scan_and_catalog_table(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    path = os.path.join(folder, "c.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,name,price\n1,"Tee, ""V"" neck",19.5\n2,Cap,7\n')
    df = csv_scan_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["int", "string", "double"]
    assert df.orderBy("id").first()["name"] == 'Tee, "V" neck'
    stored = create_table(spark, "items", df, database="tillroll_test", location=os.path.join(folder, "db"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    again = create_table(spark, "items", df.filter("id = 1"), database="tillroll_test")
    assert again.count() == 1


def test_work_folders(spark):
    from tillroll.sources import new_work_dir, path_exists, work_root

    root = work_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)
    folder = tempfile.mkdtemp(prefix="tillroll-exists-")
    assert path_exists(spark, folder)
