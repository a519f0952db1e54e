"""Scores of the shop's customers: recency, frequency and monetary value, and the chance that they stop ordering."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ntz, round_money
from tillroll.operators.ordering import with_global_order
from tillroll.plans.shop_common import KEPT_ORDERS_SQL, LOADED_ITEMS_SQL, kept_orders, loaded_items, order_item_totals, with_ctes
from tillroll.sources import Tables

DEFAULT_CUTOFF = dt.datetime(2024, 10, 1)
DEFAULT_HORIZON = dt.timedelta(days=90)
FEATURES = ("log_orders", "log_recent_orders", "days_since_last")


def customer_rfm(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every known customer with orders, each scored 1 to 5.

    A score is 1 plus five times the share of customers who are strictly worse, rounded down, so equal figures have
    equal scores. The three rankings are range-partitioned; no task sees all customers.
    """
    per_order = orders.select("order_id", "customer_id", "order_ts").join(order_item_totals(items).select("order_id", "rev"), "order_id", "left")
    latest = orders.agg(F.max(F.to_date("order_ts"))).scalar()
    figures = (per_order.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.max(F.to_date("order_ts")).alias("last_day"), F.count(F.lit(1)).alias("frequency"),
                    round_money(F.coalesce(F.sum("rev"), F.lit(0))).alias("monetary"))
               .join(customers.select("customer_id"), "customer_id", "left_semi")
               .select("customer_id", F.datediff(latest, "last_day").alias("recency_days"), "frequency", "monetary"))
    worst_first = {"recency": F.col("recency_days").desc(), "frequency": F.col("frequency").asc(), "monetary": F.col("monetary").asc()}
    scored = figures
    for name, order in worst_first.items():
        figure = "recency_days" if name == "recency" else name
        ranked = with_global_order(scored, [order, F.col("customer_id").asc()], row_number=None, rank=("_rank", figure), totals={"_n": "*"})
        scored = ranked.withColumn(f"{name}_score", F.expr("1 + (5 * (_rank - 1)) div _n").cast("int")).drop("_rank", "_n")
    return scored


CUSTOMER_RFM_SQL = with_ctes(KEPT_ORDERS_SQL, LOADED_ITEMS_SQL) + """,
figures AS (
  SELECT c.customer_id, date_diff('day', CAST(max(o.order_ts) AS DATE), (SELECT CAST(max(order_ts) AS DATE) FROM kept_orders)) AS recency_days,
         count(*) AS frequency, CAST(round(coalesce(sum(r.rev), 0), 2) AS DECIMAL(38,2)) AS monetary
  FROM shop_customers c JOIN kept_orders o ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT order_id, sum(rev) AS rev FROM loaded_items GROUP BY 1) r ON r.order_id = o.order_id GROUP BY 1)
SELECT customer_id, CAST(recency_days AS INT) AS recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM figures
"""


def customer_rfm_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_rfm(kept_orders(t.shop_orders), loaded_items(t.shop_order_items), t.shop_customers)


def _habits(orders: DataFrame, at: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """What each customer's orders before ``at`` tell about them, and whether none followed within ``horizon``."""
    ts, before = F.col("order_ts"), F.col("order_ts") < ntz(at)

    per_customer = (orders.filter(ts < ntz(at + horizon)).groupBy("customer_id").agg(
        F.count_if(before).alias("orders_before"), F.count_if(before & (ts >= ntz(at - horizon))).alias("recent"),
        F.max(F.when(before, ts)).alias("last"), (F.count_if(~before) == 0).alias("churned"))
        .filter("orders_before > 0"))
    return per_customer.select(
        "customer_id", "orders_before", "churned", F.log1p("orders_before").alias("log_orders"), F.log1p("recent").alias("log_recent_orders"),
        F.datediff(ntz(at), "last").cast("double").alias("days_since_last"))


def churn_scores(orders: DataFrame, customers: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                 horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """The chance that a customer places no order within ``horizon`` from ``cutoff``, and whether that came true.

    A logistic regression learns from the time before: what was known one horizon before the cutoff, against the
    orders between the two. Nothing after the cutoff enters the estimate. Without customers to learn
    from, everyone's chance is even.
    """
    known = orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = gather.transform(_habits(known, cutoff - horizon, horizon)).select("features", F.col("churned").cast("double").alias("label")).persist()
    now = _habits(known, cutoff, horizon)
    chance = F.lit(0.5)
    if not past.isEmpty():
        model = LogisticRegression(regParam=0.05, family="binomial").fit(past)
        # Of a single outcome in the past, the model is certain: its intercept is infinite.
        odds = reduce(add, [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)], F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-odds))
    past.unpersist()
    return now.select("customer_id", "orders_before", "churned", chance.alias("churn_probability"))


def churn_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return churn_scores(kept_orders(t.shop_orders), t.shop_customers)
