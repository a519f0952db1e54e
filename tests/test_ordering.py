"""Distributed ordering and per-key sequences against plain single-partition windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_global_order
from tillroll.operators.sequence import with_position, with_previous


def _frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    # Few distinct values, so ties straddle the range boundaries; one NULL group.
    rows = [(i, rnd.choice([None, 1, 2, 3, 5, 8, 13]), rnd.randint(-5, 20)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long, amount long")


def test_row_number_running_sum_and_rank(spark):
    df = _frame(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = with_global_order(df, order, row_number="rn", running={"run": "amount"}, rank=("rk", "v"),
                            totals={"n": "*", "total": "amount"}, num_ranges=6)
    w = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("rn"),
                     F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
                     F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("rk"))
    g = {r["id"]: (r["rn"], r["run"], r["rk"], r["n"], r["total"]) for r in got.collect()}
    total = df.agg(F.sum("amount")).first()[0]
    for r in want.collect():
        assert g[r["id"]] == (r["rn"], r["run"], r["rk"], 400, total)


def test_with_previous_matches_lag_with_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        cust = 1 if i % 3 else rnd.randint(2, 30)  # customer 1 is hot: two thirds of the rows
        rows.append((i, cust, f"2024-01-{rnd.randint(1, 28):02d} {rnd.randint(0, 23):02d}:00:00"))
    df = spark.createDataFrame(rows, "order_id long, customer_id long, ts string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    got = with_previous(df, "customer_id", "ts", "order_id", F.to_date("ts"), prev_ts="prev", prev_tiebreak="prev_id")
    w = Window.partitionBy("customer_id").orderBy("ts", "order_id")
    want = df.select("order_id", F.lag("ts").over(w).alias("prev"), F.lag("order_id").over(w).alias("prev_id"))
    assert sorted(map(tuple, got.select("order_id", "prev", "prev_id").collect())) == \
        sorted(map(tuple, want.collect()))


def test_with_previous_with_missing_keys_and_times(spark):
    rows = [(1, None, 5), (2, None, 5), (3, None, 90), (4, 7, 10), (5, 7, None), (6, 7, None), (7, 7, 70), (8, 7, 11), (9, 8, None)]
    df = spark.createDataFrame(rows, "id long, k long, ts long")
    got = with_previous(df, "k", "ts", "id", F.floor(F.col("ts") / 60), prev_ts="p", prev_tiebreak="pid")
    assert got.columns == ["id", "k", "ts", "p", "pid"]
    # Rows without a time come last.
    assert {r.id: (r.p, r.pid) for r in got.collect()} == {
        1: (None, None), 2: (5, 1), 3: (5, 2), 4: (None, None), 8: (10, 4), 7: (11, 8), 5: (70, 7), 6: (None, 5), 9: (None, None)}
    assert with_previous(df.limit(0), "k", "ts", "id", F.floor(F.col("ts") / 60)).collect() == []


def test_with_position_matches_row_number(spark):
    rnd = random.Random(11)
    rows = [(i, "HOT" if i % 2 else f"C{rnd.randint(1, 9)}", rnd.choice([None, "2024-01-01", "2024-02-01",
                                                                         "2023-12-31"])) for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, customer_id string, d string").withColumn("d", F.col("d").cast("date"))
    got = with_position(df, "customer_id", [F.col("row_id")], F.col("d"), out="pos")
    w = Window.partitionBy("customer_id").orderBy(F.col("d").asc_nulls_last(), "row_id")
    want = df.select("row_id", F.row_number().over(w).alias("pos"))
    assert sorted(map(tuple, got.select("row_id", "pos").collect())) == sorted(map(tuple, want.collect()))


def test_sequences_with_several_bucket_columns(spark):
    rnd = random.Random(5)
    rows = [(i, "HOT" if i % 4 else "C1", rnd.choice([None, "2024-01-01", "2024-01-02"])) for i in range(400)]
    df = spark.createDataFrame(rows, "row_id long, customer_id string, d string").withColumn("d", F.col("d").cast("date"))
    buckets = [F.col("d"), F.shiftright(F.col("row_id"), 4)]
    got = with_position(df, "customer_id", [F.col("row_id")], buckets, out="pos")
    w = Window.partitionBy("customer_id").orderBy(F.col("d").asc_nulls_last(), "row_id")
    want = df.select("row_id", F.row_number().over(w).alias("pos"))
    assert sorted(map(tuple, got.select("row_id", "pos").collect())) == sorted(map(tuple, want.collect()))
    ts = df.withColumn("ts", F.expr("timestamp_ntz '2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, row_id, 0)"))
    prev = with_previous(ts, "customer_id", "ts", "row_id", [F.to_date("ts"), F.date_trunc("minute", "ts")],
                         prev_ts="p", prev_tiebreak="pid")
    wl = Window.partitionBy("customer_id").orderBy("ts", "row_id")
    want2 = ts.select("row_id", F.lag("ts").over(wl).alias("p"), F.lag("row_id").over(wl).alias("pid"))
    assert sorted(map(tuple, prev.select("row_id", "p", "pid").collect())) == sorted(map(tuple, want2.collect()))
