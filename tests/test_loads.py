"""Idempotent loads, restartable incremental loads and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from oracle import spark_rows
from tillroll.plans.shop_load import daily_load, insert_ignore, new_rows
from tillroll.plans.shop_common import kept_orders, loaded_items
from tillroll.sources import Tables
from tillroll.sources.keyed import KeyedTable
from tillroll.streaming.daily_revenue import daily_revenue, start_daily_revenue
from tillroll.streaming.incremental import load_incrementally, load_run, progress_table
from tillroll.streaming.keyed_state import stream_table
from tillroll.streaming.order_status import current_orders, order_status_upsert, quarantined_orders, \
    start_order_status_upsert


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")


def test_insert_ignore_keeps_existing_keys(spark):
    target = os.path.join(_scratch(), "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    second = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c2")], "k long, v string")
    insert_ignore(first, target, "k")
    insert_ignore(second, target, "k", order_by="v")
    insert_ignore(first, target, "k")
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_second_load_moves_only_the_batch(spark):
    # Made-up rows for the test, in a folder whose name needs quoting.
    target = KeyedTable(spark, os.path.join(_scratch(), "it's"), "k", buckets=4)
    target.append(spark.range(1000).selectExpr("id AS k", "id * 2 AS v"))
    # As in a new session, which does not know the table.
    spark.sql(f"DROP TABLE {target._name}")
    again = KeyedTable(spark, target.path, "k")
    assert again.buckets == 4
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = new_rows(spark.range(990, 1010).selectExpr("id AS k", "id AS v"), again)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.k for r in fresh.collect()) == list(range(1000, 1010))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange") == 1 and "Range" in plan[plan.index("Exchange"):plan.index("FileScan")]
    again.append(fresh)
    assert spark.read.parquet(target.path).count() == again.read().count() == 1010


def test_daily_load_twice_changes_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    target = _scratch()
    args = (t.shop_orders, t.shop_order_items, t.shop_products, t.shop_customers, target)
    first = spark_rows(daily_load(*args))
    tables = {n: spark_rows(spark.read.parquet(os.path.join(target, "tables", n)))
              for n in ("orders", "order_items", "products", "customers")}
    second = spark_rows(daily_load(*args))
    assert first == second
    for n, rows in tables.items():
        assert spark_rows(spark.read.parquet(os.path.join(target, "tables", n))) == rows
    report = {r["metric"]: r["count"] for r in spark.read.parquet(os.path.join(target, "reports", "cleaning_report"))
              .collect()}
    assert report["order_issues"] == report["date_fixed"] + report["date_unparseable"] + report["null_customer"]


def test_incremental_load_any_run_size_and_restart(spark, small_dir):
    items = Tables(spark, small_dir).shop_order_items
    want = spark_rows(loaded_items(items).drop("rev"))
    whole = _scratch()
    assert spark_rows(load_incrementally(items, whole)) == want
    runs = _scratch()
    assert spark_rows(load_incrementally(items, runs, dt.timedelta(days=45))) == want
    # A stop after the data was appended but before the run was recorded: the repeat adds nothing.
    crashed = _scratch()
    load_run(items, crashed, upper=dt.datetime(2024, 1, 1))
    items.limit(50).write.parquet(os.path.join(crashed, "items", "run-stopped"))
    assert spark_rows(load_incrementally(items, crashed, dt.timedelta(days=200))) == want
    progress = progress_table(spark, crashed).agg(F.sum("rows_read"), F.sum("rows_added")).first()
    assert progress[0] == items.count()
    assert progress[1] == len(want)


def test_incremental_load_takes_rows_that_arrive_at_the_mark(spark):
    at, rows = dt.datetime(2024, 5, 1, 12, 0, 0, 250), "item_id long, qty int, ingested_at timestamp_ntz"
    target = _scratch()
    load_incrementally(spark.createDataFrame([(1, 1, at)], rows), target)
    # Item 2 arrives later with the same time, next to a repeat of item 1.
    both = spark.createDataFrame([(1, 1, at), (1, 1, at), (2, 5, at)], rows)
    assert {r.item_id: r.qty for r in load_incrementally(both, target).collect()} == {1: 1, 2: 5}
    load_incrementally(both, target)
    counts = progress_table(spark, target).agg(F.sum("rows_read"), F.sum("rows_added"), F.sum("repeats_ignored")).first()
    assert tuple(counts) == (3, 2, 1)


def test_incremental_load_of_nothing_is_empty(spark, small_dir):
    items = Tables(spark, small_dir).shop_order_items
    empty = items.filter(F.lit(False))
    out = load_incrementally(empty, _scratch(), dt.timedelta(days=30))
    assert out.count() == 0 and out.columns == items.columns


def _split_by_arrival(spark, src, folder, cuts):
    """Write ``src`` as several Parquet files in arrival order (a made-up feed for the stream)."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = src
        if bounds[i] is not None:
            part = part.filter(F.col("ingested_at") > F.lit(bounds[i]).cast("timestamp_ntz"))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("ingested_at") <= F.lit(bounds[i + 1]).cast("timestamp_ntz"))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_order_status_upsert_restart_gives_same_table(spark, small_dir):
    orders = Tables(spark, small_dir).shop_orders
    feed = _scratch()
    _split_by_arrival(spark, orders, feed, ["2023-09-01", "2024-06-01"])
    schema = orders.schema
    work = _scratch()
    # First run sees the first file only, then stops.
    for q in start_order_status_upsert(spark.readStream.schema(schema).parquet(os.path.join(feed, "part0")), work):
        q.awaitTermination()
    partial = current_orders(spark, work).count()
    # The restart watches every file; its checkpoint makes it skip the file already read.
    everything = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(feed)
    restarted = order_status_upsert(spark, everything, work)
    single = order_status_upsert(spark, stream_table(spark, small_dir, "shop_orders"), _scratch())
    assert spark_rows(restarted) == spark_rows(single)
    assert 0 < partial < restarted.count()
    # Every quarantined row has an order date that does not parse, and none is written twice.
    q = quarantined_orders(spark, work)
    assert q.count() == q.dropDuplicates().count() > 0


def test_daily_revenue_stream_late_rows_update_past_days(spark, small_dir):
    t = Tables(spark, small_dir)
    feed = _scratch()
    _split_by_arrival(spark, t.shop_order_items, feed, ["2024-03-01"])
    items_schema = t.shop_order_items.schema
    work = _scratch()
    first = spark.readStream.schema(items_schema).parquet(os.path.join(feed, "part0"))
    for q in start_daily_revenue(stream_table(spark, small_dir, "shop_orders"), first, work):
        q.awaitTermination()
    before = spark_rows(daily_revenue(spark, work))
    # The late items arrive through the same checkpoints.
    allitems = spark.readStream.schema(items_schema).option("recursiveFileLookup", "true").parquet(feed)
    for q in start_daily_revenue(stream_table(spark, small_dir, "shop_orders"), allitems, work):
        q.awaitTermination()
    after = spark_rows(daily_revenue(spark, work))
    orders = kept_orders(t.shop_orders)
    items = loaded_items(t.shop_order_items)
    per = (items.join(orders, "order_id").groupBy("region_code", F.to_date("order_ts").alias("order_day"))
           .agg(F.round(F.coalesce(F.sum("rev"), F.lit(0)), 2).cast("decimal(38,2)").alias("revenue"),
                F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")))
    assert after == spark_rows(per)
    assert before != after


def test_compaction_keeps_the_current_state(spark, small_dir):
    from tillroll.streaming.keyed_state import compact, current_by_key

    orders = Tables(spark, small_dir).shop_orders
    feed = _scratch()
    _split_by_arrival(spark, orders, feed, ["2023-06-01", "2024-01-01"])
    watched = _scratch()
    work = _scratch()
    state = os.path.join(work, "state")
    for i in range(3):
        # The watched folder grows by one file of later arrivals before each run.
        spark.read.parquet(os.path.join(feed, f"part{i}")).write.parquet(os.path.join(watched, f"part{i}"))
        src = spark.readStream.schema(orders.schema).option("recursiveFileLookup", "true").parquet(watched)
        for q in start_order_status_upsert(src, work):
            q.awaitTermination()
        if i == 0:
            assert compact(spark, state, "order_id") is not None
    before = spark_rows(current_by_key(spark, state, "order_id"))
    compact(spark, state, "order_id")
    after = spark_rows(current_by_key(spark, state, "order_id"))
    assert before == after
    single = order_status_upsert(spark, stream_table(spark, small_dir, "shop_orders"), _scratch())
    assert spark_rows(current_orders(spark, work)) == spark_rows(single)


def test_daily_revenue_after_compaction(spark, small_dir):
    from tillroll.streaming.keyed_state import compact

    t = Tables(spark, small_dir)
    feed = _scratch()
    _split_by_arrival(spark, t.shop_order_items, feed, ["2023-09-01"])
    watched = _scratch()
    work = _scratch()
    for i in range(2):
        # The watched folder grows by one file of later item arrivals before each run.
        spark.read.parquet(os.path.join(feed, f"part{i}")).write.parquet(os.path.join(watched, f"part{i}"))
        items = spark.readStream.schema(t.shop_order_items.schema).option("recursiveFileLookup", "true").parquet(
            watched)
        for q in start_daily_revenue(stream_table(spark, small_dir, "shop_orders"), items, work):
            q.awaitTermination()
        if i == 0:
            compact(spark, os.path.join(work, "orders"), "order_id")
            compact(spark, os.path.join(work, "items"), "item_id")
    whole = _scratch()
    for q in start_daily_revenue(stream_table(spark, small_dir, "shop_orders"),
                                 stream_table(spark, small_dir, "shop_order_items"), whole):
        q.awaitTermination()
    assert spark_rows(daily_revenue(spark, work)) == spark_rows(daily_revenue(spark, whole))
