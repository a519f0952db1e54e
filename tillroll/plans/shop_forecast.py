"""Forecasts how many units of each product the shop will sell in the weeks after a cutoff."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import elapsed_seconds, ntz
from tillroll.plans.shop_common import kept_orders, loaded_items
from tillroll.sources import Tables

DEFAULT_CUTOFF = dt.datetime(2024, 10, 1)
DEFAULT_HORIZON = dt.timedelta(days=28)
#: Numbers of periods whose mean sales an estimate starts from.
SPANS = (1, 3, 12)
#: Earlier periods that the model learns from.
LESSONS = 6
FEATURES = tuple(f"mean_{n}" for n in SPANS)


def period_units(orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """Each product with ``units``: those sold in the period from the cutoff on, then in each period before it, latest first."""
    periods = LESSONS + max(SPANS)
    since = orders.where((F.col("order_ts") >= ntz(cutoff - periods * horizon)) & (F.col("order_ts") < ntz(cutoff + horizon)))
    seconds = F.lit(int(horizon.total_seconds()))
    # Counted back from the end, so that a period includes its start and not its end.
    ago = F.floor((elapsed_seconds("order_ts", ntz(cutoff + horizon)) - 1) / seconds).cast("int")
    sold = (items.where("quantity > 0").select("order_id", "product_id", "quantity").join(since.select("order_id", ago.alias("ago")), "order_id")
            .groupBy("product_id").agg(F.array(*[F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("quantity"))), F.lit(0)) for i in range(periods + 1)]).alias("units")))
    none = F.array_repeat(F.lit(0).cast("bigint"), periods + 1)
    return products.select("product_id").join(sold, "product_id", "left").select("product_id", F.coalesce("units", none).alias("units"))


def _means(at: int) -> list:
    """Mean sales over the periods that precede period ``at``."""
    return [(reduce(add, [F.col("units")[at + i] for i in range(1, n + 1)]) / n).alias(f"mean_{n}") for n in SPANS]


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                    horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """Units of every product sold in the ``horizon`` before and after the cutoff, and what was forecast for the latter.

    A linear regression learns from the last ``LESSONS`` periods before the cutoff how a period's sales follow from the means
    before it. Errors weigh less for products that sell more, so the best sellers don't decide alone. Nothing from
    the cutoff on enters the forecast. Products that never sold have a forecast too.
    """
    units = period_units(orders, items, products, cutoff, horizon).persist()
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lessons = reduce(DataFrame.unionAll, [units.select(F.col("units")[at].cast("double").alias("label"), *_means(at)) for at in range(1, LESSONS + 1)])
    estimate = F.col("mean_1")
    if not units.isEmpty():
        weighted = gather.transform(lessons).withColumn("weight", 1 / (1 + F.col(f"mean_{max(SPANS)}")))
        model = LinearRegression(weightCol="weight", regParam=0.01).fit(weighted)
        estimate = reduce(add, [F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)], F.lit(float(model.intercept)))
    units.unpersist()
    return (units.select("product_id", F.col("units")[1].alias("units_before"), F.col("units")[0].alias("actual_units"), *_means(0))
            .select("product_id", "units_before", "actual_units", F.greatest(estimate, F.lit(0.0)).alias("forecast_units")))


def demand_forecast_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return demand_forecast(kept_orders(t.shop_orders), loaded_items(t.shop_order_items), t.shop_products)
