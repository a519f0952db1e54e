"""Customer analytics of the online shop: gaps, risk, value tiers, cohorts, baskets.

Per-customer work is grouped with partial (map-side) aggregation, so a hot
account costs no more than its share. Sequences per customer are split by day
(:mod:`tillroll.operators.sequence`) and global orderings are range-partitioned
(:mod:`tillroll.operators.ordering`); nothing runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import elapsed_seconds, clean_product_name, ratio_half_up, round_money
from tillroll.operators.ordering import with_global_order
from tillroll.operators.sequence import with_previous
from tillroll.plans.shop_common import (
    CLEAN_PRODUCTS_SQL, KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, kept_orders, loaded_items,
    order_item_totals, with_ctes,
)
from tillroll.sources import Tables

SECONDS_PER_DAY = 86400
QUARTILE_LABELS = {1: "Bronze", 2: "Silver", 3: "Gold", 4: "Platinum"}


def _quartile_label(c: Column) -> Column:
    expr = None
    for k, label in QUARTILE_LABELS.items():
        expr = (F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label)))
    return expr


# ---------------------------------------------------------------------------
# Order gaps and risk

def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Each known customer's orders with the previous order's time and the gap in whole days."""
    known = orders.filter(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_ts")
    # Hour buckets: even an account with a large share of one day's orders is split over many tasks. Whole numbers
    # take less room in the shuffles than times.
    hour = F.unix_date(F.to_date("order_ts")) * 24 + F.hour("order_ts")
    linked = with_previous(known, "customer_id", "order_ts", "order_id", hour, prev_ts="previous_order_date")
    seconds = elapsed_seconds("previous_order_date", "order_ts")
    return linked.select(
        "customer_id", "order_id", F.col("order_ts").alias("order_date"), "previous_order_date",
        ratio_half_up(seconds, F.lit(SECONDS_PER_DAY), 0, 1, 20).cast("bigint").alias("days_gap"))


CUSTOMER_ORDER_GAPS_SQL = with_ctes(KEPT_ORDERS_SQL) + """
SELECT customer_id, order_id, order_date, previous_order_date,
       CAST(CASE WHEN previous_order_date IS NOT NULL THEN
         (2 * date_diff('second', previous_order_date, order_date) + 86400) // (2 * 86400) END AS BIGINT) AS days_gap
FROM (SELECT customer_id, order_id, order_ts AS order_date,
             lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS previous_order_date
      FROM kept_orders WHERE customer_id IS NOT NULL)
"""


def customer_order_gaps_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_gaps(kept_orders(Tables(spark, base_dir).shop_orders))


def gap_stats(orders: DataFrame, max_gap: int = 30) -> DataFrame:
    """Per known customer with kept orders: their number, first and last time, mean gap (1 place) and risk label."""
    gaps = customer_order_gaps(orders)
    per = gaps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_order"),
                                          F.max("order_date").alias("last_order"), F.sum("days_gap").alias("gap_sum"),
                                          F.count("days_gap").alias("gap_n"))
    return per.select(
        "customer_id", "orders", "first_order", "last_order",
        F.when(F.col("gap_n") > 0, ratio_half_up(F.col("gap_sum"), F.col("gap_n"), 1, 1, 20))
        .alias("avg_gap_days"),
        F.when((F.col("gap_n") > 0) & (F.col("gap_sum") > F.col("gap_n") * max_gap), F.lit("At Risk"))
        .otherwise(F.lit("Healthy")).alias("risk_status"))


def at_risk_customers(orders: DataFrame, customers: DataFrame, max_gap: int = 30) -> DataFrame:
    """Customers flagged ``At Risk`` when their mean gap between orders exceeds ``max_gap`` days."""
    return (gap_stats(orders, max_gap).join(customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "avg_gap_days", "risk_status"))


_GAP_STATS_SQL = """
gaps AS (
  SELECT customer_id,
         CASE WHEN prev IS NOT NULL THEN (2 * date_diff('second', prev, order_ts) + 86400) // (2 * 86400) END AS gap
  FROM (SELECT customer_id, order_ts,
               lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS prev
        FROM kept_orders WHERE customer_id IS NOT NULL)),
gap_stats AS (
  SELECT customer_id, sum(gap) AS gap_sum, count(gap) AS gap_n FROM gaps GROUP BY customer_id)"""

AT_RISK_CUSTOMERS_SQL = with_ctes(KEPT_ORDERS_SQL, _GAP_STATS_SQL) + """
SELECT g.customer_id, c.customer_name,
       CASE WHEN gap_n > 0 THEN CAST(CAST((2 * gap_sum * 10 + gap_n) // (2 * gap_n) AS DECIMAL(38,0)) * 0.1
                                     AS DECIMAL(20,1)) END AS avg_gap_days,
       CASE WHEN gap_n > 0 AND gap_sum > gap_n * 30 THEN 'At Risk' ELSE 'Healthy' END AS risk_status
FROM gap_stats g JOIN shop_customers c ON g.customer_id = c.customer_id
"""


def at_risk_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return at_risk_customers(kept_orders(t.shop_orders), t.shop_customers)


# ---------------------------------------------------------------------------
# Lifetime value

def customer_values(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer of the customer table with items: unrounded lifetime revenue ``value``."""
    per_order = order_item_totals(items).select("order_id", "rev")
    return (per_order.join(orders.select("order_id", "customer_id"), "order_id")
            .groupBy("customer_id").agg(F.sum("rev").alias("value"))
            .join(customers.select("customer_id", "customer_name"), "customer_id"))


def lifetime_value_quartiles(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers split into four equal tiles by lifetime value, ascending.

    With n customers the first ``n mod 4`` tiles take one row more, as NTILE
    does. The position comes from the distributed global ordering.
    """
    values = customer_values(orders, items, customers).withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0)))
    ordered = with_global_order(values, [F.col("value").asc(), F.col("customer_id").asc()],
                                row_number="__pos", totals={"__n": "*"})
    r, n = F.col("__pos"), F.col("__n")
    base = F.floor(n / 4)
    rem = n % 4
    big = rem * (base + 1)
    tile = F.when(r <= big, F.floor((r - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((r - big - 1) / base) + 1).cast("int")
    return ordered.select("customer_id", "customer_name", round_money("value").alias("total_lifetime_value"),
                          tile.alias("quartile"), _quartile_label(tile).alias("quartile_label"))


LIFETIME_VALUE_QUARTILES_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
SELECT customer_id, customer_name, CAST(round(value, 2) AS DECIMAL(38,2)) AS total_lifetime_value,
       CAST(q AS INT) AS quartile,
       CASE q WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Gold' ELSE 'Platinum' END AS quartile_label
FROM (SELECT *, ntile(4) OVER (ORDER BY value, customer_id) AS q
      FROM (SELECT c.customer_id, c.customer_name, coalesce(sum(i.rev), 0) AS value
            FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
            JOIN shop_customers c ON o.customer_id = c.customer_id
            GROUP BY 1, 2))
"""


def lifetime_value_quartiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lifetime_value_quartiles(kept_orders(t.shop_orders), loaded_items(t.shop_order_items),
                                    t.shop_customers)


def lifetime_value_quartiles_approx(orders: DataFrame, items: DataFrame, customers: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Quartiles from approximate cut points (mergeable sketches, one pass).

    ``quartile = 1 + number of cut points below the value``, so equal values
    share a quartile. The cut points form a one-row table joined to every row.
    """
    values = customer_values(orders, items, customers).withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0)))
    cuts = values.agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)).scalar()
    tile = (F.lit(1) + F.when(F.col("value") > cuts[0], 1).otherwise(0)
            + F.when(F.col("value") > cuts[1], 1).otherwise(0)
            + F.when(F.col("value") > cuts[2], 1).otherwise(0)).cast("int")
    return (values.withColumn("quartile", tile)
            .select("customer_id", round_money("value").alias("total_lifetime_value"),
                    "quartile", _quartile_label(F.col("quartile")).alias("quartile_label")))


def lifetime_value_quartiles_approx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lifetime_value_quartiles_approx(kept_orders(t.shop_orders), loaded_items(t.shop_order_items),
                                           t.shop_customers)


def cumulative_revenue_share(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers by revenue, largest first, with running total and running share of all revenue."""
    values = customer_values(orders, items, customers).select(
        "customer_id", round_money("value").alias("customer_revenue"))
    ordered = with_global_order(
        values, [F.col("customer_revenue").desc_nulls_last(), F.col("customer_id").asc()],
        row_number=None, running={"cumulative_revenue": "customer_revenue"},
        totals={"__total": "customer_revenue"})
    return ordered.select(
        "customer_id", "customer_revenue",
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        F.when(F.col("__total") != 0,
               ratio_half_up(F.col("cumulative_revenue"), F.col("__total"), 2, 100, 20))
        .alias("cumulative_percent"))


CUMULATIVE_REVENUE_SHARE_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
, per AS (
  SELECT c.customer_id, CAST(round(sum(i.rev), 2) AS DECIMAL(38,2)) AS customer_revenue
  FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1),
run AS (
  SELECT customer_id, customer_revenue,
         sum(customer_revenue) OVER (ORDER BY customer_revenue DESC NULLS LAST, customer_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(customer_revenue) OVER () AS total
  FROM per)
SELECT customer_id, customer_revenue, CAST(cum AS DECIMAL(38,2)) AS cumulative_revenue,
       CASE WHEN total <> 0 THEN CAST(CAST(sign(cum) * sign(total) *
            ((2 * abs(CAST(cum * 100 AS HUGEINT)) * 10000 + abs(CAST(total * 100 AS HUGEINT)))
             // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END
         AS cumulative_percent
FROM run
"""


def cumulative_revenue_share_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cumulative_revenue_share(kept_orders(t.shop_orders), loaded_items(t.shop_order_items),
                                    t.shop_customers)


# ---------------------------------------------------------------------------
# Category shift

def category_shift(customers: DataFrame, orders: DataFrame, items: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Category of each customer's first and last purchase line, and whether it changed.

    First line: earliest order time, then smallest order id, then smallest item
    id; last line: latest time, then largest order id, then smallest item id.
    ``min_by``/``max_by`` aggregate map-side instead of numbering rows per customer.
    """
    lines = (items.select("order_id", "item_id", "product_id")
             .join(orders.filter(F.col("customer_id").isNotNull())
                   .select("order_id", "customer_id", "order_ts"), "order_id")
             .join(products.select("product_id", "category"), "product_id"))
    ends = lines.groupBy("customer_id").agg(
        F.min_by("category", F.struct("order_ts", "order_id", "item_id")).alias("first_category"),
        F.max_by("category", F.struct("order_ts", "order_id", (-F.col("item_id")).alias("neg_item")))
        .alias("last_category"))
    out = customers.select("customer_id", "customer_name").join(ends, "customer_id", "left")
    shifted = (F.col("first_category").isNotNull() & F.col("last_category").isNotNull()
               & (F.col("first_category") != F.col("last_category")))
    return out.select("customer_id", "customer_name", "first_category", "last_category",
                      F.when(shifted, F.lit("Yes")).otherwise(F.lit("No")).alias("category_shift"))


CATEGORY_SHIFT_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """
, lines AS (
  SELECT o.customer_id, o.order_ts, o.order_id, i.item_id, p.category
  FROM loaded_items i JOIN kept_orders o ON i.order_id = o.order_id
  JOIN shop_products p ON i.product_id = p.product_id WHERE o.customer_id IS NOT NULL),
ends AS (
  SELECT customer_id,
         arg_min(category, (order_ts, order_id, item_id)) AS first_category,
         arg_max(category, (order_ts, order_id, -item_id)) AS last_category
  FROM lines GROUP BY 1)
SELECT c.customer_id, c.customer_name, e.first_category, e.last_category,
       CASE WHEN e.first_category IS NOT NULL AND e.last_category IS NOT NULL
                 AND e.first_category <> e.last_category THEN 'Yes' ELSE 'No' END AS category_shift
FROM shop_customers c LEFT JOIN ends e ON c.customer_id = e.customer_id
"""


def category_shift_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_shift(t.shop_customers, kept_orders(t.shop_orders), loaded_items(t.shop_order_items),
                          t.shop_products)


# ---------------------------------------------------------------------------
# Cohorts and delivery

def registration_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ordering customers by registration month and 30-day period after registration.

    Registration is at midnight, so the elapsed time in days rounds across a
    period boundary exactly at a midnight: the period depends only on the
    whole days between registration date and order date. Orders are therefore
    reduced to distinct (customer, order day) pairs before the join, so a hot
    account brings at most one row per day to it.
    """
    days = (orders.filter(F.col("customer_id").isNotNull())
            .select("customer_id", F.to_date("order_ts").alias("order_day")).distinct())
    joined = days.join(customers.select("customer_id", "registration_date"), "customer_id")
    elapsed = F.datediff("order_day", "registration_date")
    counted = (joined.withColumn("__d", elapsed)
               .filter((F.col("__d") >= 0) & (F.col("__d") < 120))
               .select(F.date_format("registration_date", "yyyy-MM").alias("cohort_month"), "customer_id",
                       # days / 30 rounded half up, in integers
                       F.floor((F.col("__d") * 2 + 30) / 60).cast("int").alias("offset")))
    distinct = counted.distinct()
    return distinct.groupBy("cohort_month").agg(
        *[F.count_if(F.col("offset") == k).alias(f"month_{k}") for k in range(4)])


REGISTRATION_COHORTS_SQL = with_ctes(KEPT_ORDERS_SQL) + """
, counted AS (
  SELECT strftime(c.registration_date, '%Y-%m') AS cohort_month, c.customer_id,
         (2 * date_diff('second', CAST(c.registration_date AS TIMESTAMP), o.order_ts) + 2592000) // (2 * 2592000)
           AS "offset"
  FROM kept_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE date_diff('second', CAST(c.registration_date AS TIMESTAMP), o.order_ts) >= 0
    AND date_diff('second', CAST(c.registration_date AS TIMESTAMP), o.order_ts) < 120 * 86400)
SELECT cohort_month,
       CAST(count(DISTINCT CASE WHEN "offset" = 0 THEN customer_id END) AS BIGINT) AS month_0,
       CAST(count(DISTINCT CASE WHEN "offset" = 1 THEN customer_id END) AS BIGINT) AS month_1,
       CAST(count(DISTINCT CASE WHEN "offset" = 2 THEN customer_id END) AS BIGINT) AS month_2,
       CAST(count(DISTINCT CASE WHEN "offset" = 3 THEN customer_id END) AS BIGINT) AS month_3
FROM counted GROUP BY 1
"""


def registration_cohorts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return registration_cohorts(t.shop_customers, kept_orders(t.shop_orders))


def customers_without_delivery(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with at least one kept order and none whose status is exactly ``DELIVERED``."""
    per = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count_if(F.col("status") == "DELIVERED").alias("__delivered"))
           .filter(F.col("__delivered") == 0))
    return customers.select("customer_id", "customer_name").join(per.select("customer_id"), "customer_id", "left_semi")


CUSTOMERS_WITHOUT_DELIVERY_SQL = with_ctes(KEPT_ORDERS_SQL) + """
SELECT c.customer_id, c.customer_name FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM kept_orders o WHERE o.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM kept_orders o WHERE o.customer_id = c.customer_id AND o.status = 'DELIVERED')
"""


def customers_without_delivery_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers_without_delivery(t.shop_customers, kept_orders(t.shop_orders))


# ---------------------------------------------------------------------------
# Scorecard

def customer_scorecard(customers: DataFrame, orders: DataFrame, items: DataFrame,
                       max_gap: int = 30) -> DataFrame:
    """One profile row per customer: orders, first and last order, value, mean gap and risk.

    Orders are counted where the gaps have them by customer already; only their value is summed from the items.
    """
    per_order = order_item_totals(items).select("order_id", "rev")
    known = orders.filter(F.col("customer_id").isNotNull())
    values = known.join(per_order, "order_id", "left").groupBy("customer_id").agg(F.sum("rev").alias("__value"))
    out = (customers.select("customer_id", "customer_type")
           .join(values, "customer_id", "left")
           .join(gap_stats(orders, max_gap), "customer_id", "left"))
    return out.select(
        "customer_id", "customer_type",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "first_order", "last_order",
        round_money(F.coalesce(F.col("__value"), F.lit(0))).alias("total_value"),
        "avg_gap_days",
        F.coalesce(F.col("risk_status"), F.lit("Healthy")).alias("risk_status"))


CUSTOMER_SCORECARD_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, _GAP_STATS_SQL) + """
, per_order AS (SELECT order_id, sum(rev) AS rev FROM loaded_items GROUP BY 1),
stats AS (
  SELECT o.customer_id, count(*) AS orders, min(o.order_ts) AS first_order, max(o.order_ts) AS last_order,
         sum(p.rev) AS value
  FROM kept_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.customer_type, CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
       s.first_order, s.last_order, CAST(round(coalesce(s.value, 0), 2) AS DECIMAL(38,2)) AS total_value,
       CASE WHEN gap_n > 0 THEN CAST(CAST((2 * gap_sum * 10 + gap_n) // (2 * gap_n) AS DECIMAL(38,0)) * 0.1
                                     AS DECIMAL(20,1)) END AS avg_gap_days,
       CASE WHEN gap_n > 0 AND gap_sum > gap_n * 30 THEN 'At Risk' ELSE 'Healthy' END AS risk_status
FROM shop_customers c LEFT JOIN stats s ON c.customer_id = s.customer_id
LEFT JOIN gap_stats g ON c.customer_id = g.customer_id
"""


def customer_scorecard_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_scorecard(t.shop_customers, kept_orders(t.shop_orders), loaded_items(t.shop_order_items))


# ---------------------------------------------------------------------------
# Market baskets

def products_bought_together(items: DataFrame, products: DataFrame, orders: DataFrame,
                             min_count: int = 2) -> DataFrame:
    """Product pairs seen together in orders at least ``min_count`` times (line pairs).

    Lines are first collapsed to one row per (order, product) with a line
    count, so an order contributes one row per pair of *distinct* products
    and the pair count is the product of the two line counts. Pairs per order
    are therefore bounded by the size of the product dimension.
    """
    per = (items.filter(F.col("product_id").isNotNull()).groupBy("order_id", "product_id")
           .agg(F.count(F.lit(1)).alias("n")))
    a, b = per.alias("a"), per.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                    & (F.col("a.product_id") < F.col("b.product_id")))
             .groupBy(F.col("a.product_id").alias("product_a_id"), F.col("b.product_id").alias("product_b_id"))
             .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("times_bought_together"))
             .filter(F.col("times_bought_together") >= min_count))
    kept = orders.agg(F.count(F.lit(1))).scalar()
    names = products.select("product_id", clean_product_name("product_name").alias("product_name"))
    na, nb = names.alias("na"), names.alias("nb")
    return (pairs.withColumn("__orders", kept)
            .join(na, F.col("product_a_id") == F.col("na.product_id"), "left")
            .join(nb, F.col("product_b_id") == F.col("nb.product_id"), "left")
            .select("product_a_id", "product_b_id", F.col("na.product_name").alias("product_a"),
                    F.col("nb.product_name").alias("product_b"),
                    F.col("times_bought_together").cast("bigint").alias("times_bought_together"),
                    ratio_half_up(F.col("times_bought_together"), F.col("__orders"), 2, 100, 20)
                    .alias("percentage_of_orders")))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, CLEAN_PRODUCTS_SQL) + """
, pairs AS (
  SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS times
  FROM loaded_items a JOIN loaded_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2),
n AS (SELECT count(*) AS orders FROM kept_orders)
SELECT product_a_id, product_b_id, pa.product_name AS product_a, pb.product_name AS product_b,
       CAST(times AS BIGINT) AS times_bought_together,
       CAST(CAST((2 * times * 10000 + n.orders) // (2 * n.orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
         AS percentage_of_orders
FROM pairs CROSS JOIN n
LEFT JOIN clean_products pa ON pa.product_id = product_a_id
LEFT JOIN clean_products pb ON pb.product_id = product_b_id
"""


def products_bought_together_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products_bought_together(loaded_items(t.shop_order_items), t.shop_products,
                                    kept_orders(t.shop_orders))


# ---------------------------------------------------------------------------
# Approximate statistics

def monthly_unique_customers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++ sketches)."""
    return (orders.groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def monthly_unique_customers_approx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_unique_customers_approx(kept_orders(Tables(spark, base_dir).shop_orders))


ITEM_QUANTILE_COLUMNS = ("quantity", "unit_price", "discount_percent")
ITEM_QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def item_quantiles_approx(items_raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of quantity, unit price and discount over all item rows.

    One aggregation builds a mergeable quantile sketch per column; the rows
    are then unpivoted to ``(column_name, p, value)``.
    """
    probs = list(ITEM_QUANTILE_PROBS)
    sketches = items_raw.agg(*[
        F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in ITEM_QUANTILE_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values"))
                     for c in ITEM_QUANTILE_COLUMNS])
    exploded = sketches.select(F.explode(rows).alias("r")).select("r.column_name", "r.values")
    return exploded.select(
        "column_name",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value")))
        .alias("z")).select("column_name", F.col("z.p").cast("double").alias("p"),
                            F.col("z.value").cast("double").alias("value"))


def item_quantiles_approx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_quantiles_approx(Tables(spark, base_dir).shop_order_items)
