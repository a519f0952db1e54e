"""Properties: results do not depend on partitioning; the ordering helper equals a plain window."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import spark_rows
from registry import oracle_cases
from tillroll.operators.ordering import with_global_order

CASES = oracle_cases()


def test_results_ignore_shuffle_partitions(spark, small_dir):
    names = ["revenue_by_category", "lifetime_value_quartiles", "cumulative_revenue_share", "sales_customer_ranking",
             "customer_order_gaps", "sales_customer_line_numbers", "catalogue_profile_numeric"]
    before = {n: spark_rows(CASES[n][0](spark, small_dir)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: spark_rows(CASES[n][0](spark, small_dir)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=60),
       ranges=st.integers(1, 7))
def test_global_order_equals_window(spark, values, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    order = [F.col("v").asc_nulls_first(), F.col("id").desc()]
    got = with_global_order(df, order, row_number="rn", running={"run": "v"}, rank=("rk", "v"),
                            num_ranges=ranges)
    w = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("rn"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
                     F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())).alias("rk"))
    assert sorted(map(tuple, got.select("id", "rn", "run", "rk").collect())) == sorted(map(tuple, want.collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=60),
       ranges=st.integers(1, 7))
def test_global_row_numbers_only(spark, values, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = with_global_order(df, order, row_number="rn", totals={"n": "*"}, num_ranges=ranges)
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn"), F.lit(len(values)).alias("n"))
    assert sorted(map(tuple, got.select("id", "rn", "n").collect())) == sorted(map(tuple, want.collect()))
