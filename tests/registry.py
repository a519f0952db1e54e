"""Every query of the library with its DuckDB statement, for the oracle tests."""

from __future__ import annotations

from tillroll.plans import (
    catalogue, catalogue_load, sales, sales_pipelines, shop_cleaning, shop_customers, shop_delivery, shop_fact, shop_feeds, shop_load,
    shop_quality, shop_revenue, shop_scoring, store, store_build, store_rules,
)
from tillroll.streaming import daily_revenue, incremental, order_status


def _pairs(module, names, prefix=""):
    return {f"{prefix}{n}": (getattr(module, f"{n}_query"), getattr(module, f"{n.upper()}_SQL")) for n in names}


def oracle_cases() -> dict:
    cases = {}
    cases.update(_pairs(shop_revenue, [
        "revenue_by_category", "top_customers_by_revenue", "monthly_order_count", "return_rate_by_category",
        "products_returned_more_than_sold", "period_summary", "period_top_products", "year_over_year_revenue",
        "running_revenue_by_region", "monthly_revenue_bands", "monthly_kpis", "region_status_matrix",
        "product_daily_revenue", "product_rank_in_category", "region_revenue_breakdown"]))
    cases.update(_pairs(shop_fact, ["sales_fact", "period_margins"]))
    cases.update(_pairs(shop_scoring, ["customer_rfm"]))
    cases.update(_pairs(shop_feeds, ["feed_monitor"]))
    cases.update(_pairs(shop_delivery, ["discount_effectiveness"]))
    cases.update(_pairs(shop_customers, [
        "customer_order_gaps", "at_risk_customers", "lifetime_value_quartiles", "cumulative_revenue_share",
        "category_shift", "registration_cohorts", "customers_without_delivery", "customer_scorecard",
        "products_bought_together"]))
    cases.update(_pairs(shop_cleaning, [
        "order_issues", "product_issues", "invalid_emails", "orphan_items", "cleaning_report",
        "duplicate_item_report"]))
    cases["clean_products"] = (shop_cleaning.clean_products_query, shop_cleaning.CLEAN_PRODUCTS_TABLE_SQL)
    cases.update(_pairs(shop_quality, ["quality_report", "quality_summary"]))
    cases.update(_pairs(shop_load, ["daily_load"]))
    cases.update(_pairs(incremental, ["items_incremental_load"]))
    cases.update(_pairs(order_status, ["order_status_upsert"]))
    cases.update(_pairs(daily_revenue, ["daily_revenue_stream"]))
    cases.update(_pairs(store, [
        "orders_in_period", "customers_joined_in", "products_above_price", "price_tiers", "orders_with_customers",
        "customers_with_orders", "order_lines_with_products", "reconcile_orders_customers", "orders_right_customers", "sample_keys",
        "delivered_orders", "product_categories", "stock_reorder", "status_summary", "order_totals", "category_price_stats", "expensive_categories", "customer_spend"],
        "store_"))
    cases.update(_pairs(store_rules, [
        "check_violations", "key_violations", "foreign_key_violations", "batch_validation_report",
        "decrement_stock", "append_order_batch"], "store_"))
    cases.update(_pairs(store_build, ["database_build"], "store_"))
    cases.update(_pairs(sales, [
        "extract_customers", "extract_orders", "extract_products", "customer_ranking", "top_customers",
        "bottom_customers", "segment_average", "single_order_customers", "region_vs_average",
        "max_line_per_customer", "highest_line_per_customer", "lines_above_average", "customers_with_large_line",
        "customers_above_average_total", "customer_line_numbers", "profitable_category_stats",
        "high_sales_categories", "region_profit", "region_sales_over_500", "category_profit_over_500",
        "monthly_profit_loss", "first_last_lines"], "sales_"))
    cases.update(_pairs(sales_pipelines, ["normalize_load", "large_line_export", "zero_fill_export"], "sales_"))
    cases["sales_profitable_reports"] = (sales_pipelines.profitable_reports_query, sales.PROFITABLE_CATEGORY_STATS_SQL)
    cases["catalogue_profile_shape"] = (catalogue.profile_shape_query, catalogue.PROFILE_SHAPE_SQL)
    cases["catalogue_profile_nulls"] = (catalogue.profile_nulls_query, catalogue.PROFILE_NULLS_SQL)
    cases["catalogue_profile_numeric"] = (catalogue.profile_numeric_query, catalogue.PROFILE_NUMERIC_SQL)
    cases["catalogue_top_rated"] = (catalogue.top_rated_query, catalogue.TOP_RATED_SQL)
    cases["catalogue_cleanup"] = (catalogue.cleanup_query, catalogue.CLEANUP_SQL)
    cases["catalogue_typed_load"] = (catalogue_load.typed_load_query, catalogue_load.TYPED_LOAD_SQL)
    return cases
