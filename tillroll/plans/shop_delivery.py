"""Delivery times and discount effects of the online shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import elapsed_seconds, ratio_half_up, round_money
from tillroll.operators.dedupe import first_per_key
from tillroll.operators.ordering import with_global_order
from tillroll.plans.shop_common import LOADED_ITEMS_SQL, kept_orders, loaded_items, with_ctes
from tillroll.sources import Tables


def delivery_lead_time(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from order to delivery per region: mean, median and 90th percentile.

    The latest delivery row of an order counts. Deliveries dated before their order are only counted as such.
    Equal times are counted first and the quantiles read from running counts, so no task holds a region's times.
    """
    latest = first_per_key(deliveries, ["order_id"], [F.col("ingested_at").desc()]).filter("delivered_at is not null")
    seconds = elapsed_seconds("order_ts", "delivered_at") + (F.date_format("delivered_at", "SSSSSS").cast("double") / 1e6)
    days = (orders.select("order_id", "order_ts", "region_code").join(latest.select("order_id", "delivered_at"), "order_id")
            .select("region_code", (seconds / 86400).alias("days")))
    taken = F.when(F.col("days") >= 0, F.col("days"))
    summary = days.groupBy("region_code").agg(
        F.count(taken).alias("deliveries"), F.count_if(F.col("days") < 0).alias("before_order"), F.avg(taken).alias("avg_days"))
    same = days.where("days >= 0").groupBy("region_code", "days").agg(F.count(F.lit(1)).alias("same"))
    ordered = with_global_order(same, [F.col("region_code"), F.col("days")], row_number=None, running={"upto": "same"})
    regions = ordered.groupBy(F.col("region_code").alias("region")).agg(
        F.sum("same").alias("n"), F.min(F.col("upto") - F.col("same")).alias("before"))

    def quantile(p: float) -> Column:
        at = (F.col("n") - 1) * F.lit(p)
        low, high = (F.min(F.when(F.col("upto") - F.col("before") > place, F.col("days"))) for place in (F.floor(at), F.ceil(at)))
        return low + (high - low) * F.max(at - F.floor(at))

    quantiles = (ordered.join(regions, F.col("region_code").eqNullSafe(F.col("region"))).groupBy("region")
                 .agg(quantile(0.5).alias("median_days"), quantile(0.9).alias("p90_days")))
    return summary.join(quantiles, F.col("region_code").eqNullSafe(F.col("region")), "left").drop("region")


def delivery_lead_time_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delivery_lead_time(kept_orders(t.shop_orders), t.shop_deliveries)


def discount_effectiveness(items: DataFrame, products: DataFrame) -> DataFrame:
    """Discounted against full-price sales per category: lines, units, list value, revenue, units per line.

    Only sales of known products with a discount from 0 to 100 percent count. Items are summed per product first.
    """
    sales = items.filter((F.col("quantity") > 0) & F.col("discount_percent").between(0, 100))
    per_product = sales.groupBy("product_id", (F.col("discount_percent") > 0).alias("discounted")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("list_value"), F.sum("rev").alias("revenue"))
    sums = (per_product.join(products.select("product_id", "category"), "product_id").groupBy("category", "discounted")
            .agg(*[F.sum(c).alias(c) for c in ("lines", "units", "list_value", "revenue")]))
    return sums.select("category", "discounted", "lines", "units", F.col("list_value").cast("decimal(38,2)").alias("list_value"),
                       round_money("revenue").alias("revenue"), ratio_half_up("units", "lines", 2, 1).alias("units_per_line"))


DISCOUNT_EFFECTIVENESS_SQL = with_ctes(LOADED_ITEMS_SQL) + """
SELECT category, discount_percent > 0 AS discounted, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS list_value, CAST(round(sum(rev), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(((2 * 100 * sum(quantity) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(20,2)) AS units_per_line
FROM loaded_items JOIN shop_products USING (product_id)
WHERE quantity > 0 AND discount_percent BETWEEN 0 AND 100
GROUP BY 1, 2
"""


def discount_effectiveness_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return discount_effectiveness(loaded_items(t.shop_order_items), t.shop_products)
