"""Physical plans: no Python in the hot path, pruned scans, no single-task global windows."""

from __future__ import annotations

import pytest

from registry import oracle_cases

CASES = oracle_cases()
PLAN_ONLY = [n for n in sorted(CASES) if not n.endswith(("load", "export", "cleanup", "stream", "upsert",
                                                           "append_order_batch"))]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_udfs(spark, small_dir, name):
    plan = _plan(CASES[name][0](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_flagship_scans_only_needed_columns(spark, small_dir):
    plan = _plan(CASES["revenue_by_category"][0](spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    items = next(line for line in scans if "shop_order_items" in line)
    products = next(line for line in scans if "shop_products" in line)
    assert "order_id" not in items.split("]")[0]
    assert "product_name" not in products.split("]")[0] and "cost_price" not in products.split("]")[0]


def test_customer_ranking_gathers_only_range_summaries(spark, small_dir):
    lines = _plan(CASES["sales_customer_ranking"][0](spark, small_dir)).splitlines()
    # Windows over one partition exist only for the per-range summary (one row per range).
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "__range" in lines[i - 1] or "__cnt" in lines[i - 1], lines[i - 1]


def test_copies_collapse_before_the_shuffle(spark, small_dir):
    plan = _plan(CASES["revenue_by_category"][0](spark, small_dir))
    assert "WindowGroupLimit [item_id" in plan and "Partial" in plan


def test_order_gaps_window_is_split_within_customers(spark, small_dir):
    plan = _plan(CASES["customer_order_gaps"][0](spark, small_dir))
    lag_windows = [line for line in plan.splitlines() if "lag(order_ts" in line]
    assert lag_windows
    for line in lag_windows:
        # partitioned by the customer and its hour bucket, never by the customer alone
        assert "__bucket0" in line.split("windowspecdefinition(")[1].split(",")[1]


def test_order_gaps_shuffle_whole_hours_instead_of_times(spark, small_dir):
    assert "date_trunc" not in _plan(CASES["customer_order_gaps"][0](spark, small_dir))


def test_order_gaps_go_through_the_orders_once(spark, small_dir):
    lines = _plan(CASES["at_risk_customers"][0](spark, small_dir)).splitlines()
    assert sum("FileScan parquet" in line and "shop_orders" in line for line in lines) == 1
    assert sum("Join" in line for line in lines) == 1


def test_scorecard_counts_orders_along_with_their_gaps(spark, small_dir):
    lines = _plan(CASES["customer_scorecard"][0](spark, small_dir)).splitlines()
    extremes = [line for line in lines if "partial_min(" in line]
    assert len(extremes) == 1 and "days_gap" in extremes[0]


def test_region_breakdown_adds_subtotals_up_from_groups(spark, small_dir):
    lines = _plan(CASES["region_revenue_breakdown"][0](spark, small_dir)).splitlines()
    assert sum("FileScan parquet" in line and "shop_order_items" in line for line in lines) == 1
    # Lines move to find copies and to meet their order; after that only groups do.
    moved = [line.split("hashpartitioning(")[1] for line in lines if "Exchange hashpartitioning(" in line]
    assert sum(keys.startswith("order_id") for keys in moved) == 2 and sum(keys.startswith("item_id") for keys in moved) == 1
    assert not any("Expand" in line for line in lines)
    # An order's lines are summed before a window holds them.
    window = next(i for i, line in enumerate(lines) if "lag(category" in line)
    assert "Sort [" in lines[window + 1] and "HashAggregate(keys=[order_id" in lines[window + 2]


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_cartesian_products(spark, small_dir, name):
    assert "CartesianProduct" not in _plan(CASES[name][0](spark, small_dir))


def test_line_numbers_window_is_split_within_customers(spark, small_dir):
    plan = _plan(CASES["sales_customer_line_numbers"][0](spark, small_dir))
    numbered = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert numbered
    for line in numbered:
        assert "__bucket0" in line and "__bucket1" in line
