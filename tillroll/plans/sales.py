"""The flat sales file: one row per order line with customer, product and place.

Grain note: "order" in several of these reports means an order *line*; line
counts are labelled as such. Customers are the groups
``(customer_id, customer_name, segment)`` with a NULL segment a group of its
own, since the file can give one id several names or segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import us_date
from tillroll.operators.ordering import with_global_order
from tillroll.operators.sequence import with_position
from tillroll.sources import Tables

CUSTOMER = ["customer_id", "customer_name", "segment"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).retail_lines


def _avg_double(c: str) -> Column:
    # Exact decimal sum divided by the count, as double.
    return F.sum(c).cast("double") / F.count(c)


# ---------------------------------------------------------------------------
# Dimensions

def extract_customers(lines: DataFrame) -> DataFrame:
    """Distinct customer records (an id with two names gives two rows)."""
    return lines.select(*CUSTOMER).distinct()


EXTRACT_CUSTOMERS_SQL = "SELECT DISTINCT customer_id, customer_name, segment FROM retail_lines"


def extract_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_customers(_lines(spark, base_dir))


def with_typed_dates(lines: DataFrame) -> DataFrame:
    """``order_date`` and ``ship_date`` parsed as ``M/d/yyyy``; bad or blank text becomes NULL."""
    return lines.withColumns({"order_date": us_date("order_date"), "ship_date": us_date("ship_date")})


def extract_orders(lines: DataFrame) -> DataFrame:
    """Distinct order records with typed dates."""
    return with_typed_dates(lines).select("order_id", "order_date", "ship_date", "ship_mode", "customer_id").distinct()


_US_DATE_SQL = ("CASE WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') "
                "THEN try_strptime({c}, '%m/%d/%Y')::DATE END")


def us_date_sql(c: str) -> str:
    """DuckDB text of :func:`tillroll.functions.us_date`."""
    return _US_DATE_SQL.format(c=c)


EXTRACT_ORDERS_SQL = f"""
SELECT DISTINCT order_id, {us_date_sql('order_date')} AS order_date, {us_date_sql('ship_date')} AS ship_date,
       ship_mode, customer_id
FROM retail_lines
"""


def extract_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_orders(_lines(spark, base_dir))


def extract_products(lines: DataFrame) -> DataFrame:
    """Distinct product records, text unchanged."""
    return lines.select("product_id", "product_name", "category", "sub_category").distinct()


EXTRACT_PRODUCTS_SQL = "SELECT DISTINCT product_id, product_name, category, sub_category FROM retail_lines"


def extract_products_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_products(_lines(spark, base_dir))


# ---------------------------------------------------------------------------
# Customer totals and rankings

def customer_sales_totals(lines: DataFrame) -> DataFrame:
    """Total sales per customer group (NULL when every line's sales is NULL)."""
    return lines.groupBy(*CUSTOMER).agg(F.sum("sales").cast("decimal(38,2)").alias("total_sales"))


def _customer_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in CUSTOMER]


def customer_ranking(lines: DataFrame) -> DataFrame:
    """Customer totals with a row number and a rank, largest total first.

    Ranked with the distributed global ordering, so no single task sees all
    customers.
    """
    totals = customer_sales_totals(lines)
    order = [F.col("total_sales").desc_nulls_last(), *_customer_order()]
    ranked = with_global_order(totals, order, row_number="row_num", rank=("rank", "total_sales"))
    return ranked.select(*CUSTOMER, "total_sales", F.col("row_num").cast("int"), F.col("rank").cast("int"))


CUSTOMER_RANKING_SQL = """
SELECT customer_id, customer_name, segment, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_id NULLS FIRST,
                                        customer_name NULLS FIRST, segment NULLS FIRST) AS INT) AS row_num,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INT) AS rank
FROM (SELECT customer_id, customer_name, segment, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
      FROM retail_lines GROUP BY ALL)
"""


def customer_ranking_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ranking(_lines(spark, base_dir))


def top_customers(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the largest total sales (top-k, no global sort)."""
    order = [F.col("total_sales").desc_nulls_last(), *_customer_order()]
    top = customer_sales_totals(lines).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *CUSTOMER, "total_sales")


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_id NULLS FIRST,
                                        customer_name NULLS FIRST, segment NULLS FIRST) AS INT) AS pos,
       customer_id, customer_name, segment, total_sales
FROM (SELECT customer_id, customer_name, segment, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
      FROM retail_lines GROUP BY ALL)
ORDER BY pos LIMIT 5
"""


def top_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(_lines(spark, base_dir))


def bottom_customers(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the smallest total sales; NULL totals are left out."""
    order = [F.col("total_sales").asc(), *_customer_order()]
    top = customer_sales_totals(lines).filter(F.col("total_sales").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *CUSTOMER, "total_sales")


BOTTOM_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales, customer_id NULLS FIRST, customer_name NULLS FIRST,
                                        segment NULLS FIRST) AS INT) AS pos,
       customer_id, customer_name, segment, total_sales
FROM (SELECT customer_id, customer_name, segment, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
      FROM retail_lines GROUP BY ALL HAVING sum(sales) IS NOT NULL)
ORDER BY pos LIMIT 5
"""


def bottom_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_customers(_lines(spark, base_dir))


def segment_average(lines: DataFrame) -> DataFrame:
    """Average line sales per segment as stored (NULL and empty are separate groups)."""
    return lines.groupBy("segment").agg(_avg_double("sales").alias("avg_sales"))


SEGMENT_AVERAGE_SQL = "SELECT segment, CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales FROM retail_lines GROUP BY 1"


def segment_average_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_average(_lines(spark, base_dir))


def single_order_customers(lines: DataFrame) -> DataFrame:
    """Customer groups whose lines carry exactly one distinct order id."""
    return (lines.groupBy(*CUSTOMER).agg(F.count_distinct("order_id").alias("order_count"))
            .filter(F.col("order_count") == 1))


SINGLE_ORDER_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, segment, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM retail_lines GROUP BY ALL HAVING count(DISTINCT order_id) = 1
"""


def single_order_customers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return single_order_customers(_lines(spark, base_dir))


def region_vs_average(lines: DataFrame) -> DataFrame:
    """Each region's average line sales against the overall average line sales."""
    overall = lines.agg(_avg_double("sales")).scalar()
    per = lines.groupBy("region").agg(_avg_double("sales").alias("actual_avg_sales"))
    out = per.withColumn("overall_avg", overall)
    label = F.when(F.col("actual_avg_sales") > F.col("overall_avg"), F.lit("Above Average")).otherwise(
        F.lit("Below Average"))
    return out.select("region", "actual_avg_sales", "overall_avg", label.alias("comparison"))


REGION_VS_AVERAGE_SQL = """
WITH o AS (SELECT CAST(sum(sales) AS DOUBLE) / count(sales) AS overall_avg FROM retail_lines),
r AS (SELECT region, CAST(sum(sales) AS DOUBLE) / count(sales) AS actual_avg_sales FROM retail_lines GROUP BY 1)
SELECT region, actual_avg_sales, overall_avg,
       CASE WHEN actual_avg_sales > overall_avg THEN 'Above Average' ELSE 'Below Average' END AS comparison
FROM r CROSS JOIN o
"""


def region_vs_average_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_vs_average(_lines(spark, base_dir))


def max_line_per_customer(lines: DataFrame) -> DataFrame:
    """Largest single line sales value per customer id."""
    return lines.groupBy("customer_id").agg(F.max("sales").alias("highest_order_value"))


MAX_LINE_PER_CUSTOMER_SQL = "SELECT customer_id, max(sales) AS highest_order_value FROM retail_lines GROUP BY 1"


def max_line_per_customer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_line_per_customer(_lines(spark, base_dir))


def highest_line_per_customer(lines: DataFrame) -> DataFrame:
    """Each customer's largest sales lines, ties and duplicate rows included.

    The per-customer maximum is aggregated map-side and joined back on
    (customer, sales), instead of ranking every line of a customer in one
    window task.
    """
    best = lines.groupBy("customer_id").agg(F.max("sales").alias("sales"))
    # Joining on (customer, sales) spreads a hot customer's lines over partitions by value.
    return lines.join(best, ["customer_id", "sales"]).select("row_id", "order_id", "customer_id", "sales")


HIGHEST_LINE_PER_CUSTOMER_SQL = """
SELECT l.row_id, l.order_id, l.customer_id, l.sales
FROM retail_lines l JOIN (SELECT customer_id, max(sales) AS best FROM retail_lines GROUP BY 1) b
  ON l.customer_id = b.customer_id AND l.sales = b.best
"""


def highest_line_per_customer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return highest_line_per_customer(_lines(spark, base_dir))


def _mean_stats(df: DataFrame, c: str = "sales") -> Column:
    """Exact sum and count of the non-NULL values of ``c``, as a one-row scalar subquery."""
    return df.agg(F.struct(F.sum(c).alias("sum"), F.count(c).alias("n"))).scalar()


def _above_mean(c: str, stats: Column) -> Column:
    # Compared exactly as value * n > sum, with no rounded mean in between.
    return F.col(c) * stats["n"] > stats["sum"]


def lines_above_average(lines: DataFrame) -> DataFrame:
    """Lines whose sales exceed the mean line sales (compared exactly)."""
    return lines.filter(_above_mean("sales", _mean_stats(lines))).select("row_id", "order_id", "customer_id", "sales")


LINES_ABOVE_AVERAGE_SQL = """
SELECT row_id, order_id, customer_id, sales FROM retail_lines
WHERE sales * (SELECT count(sales) FROM retail_lines) > (SELECT sum(sales) FROM retail_lines)
"""


def lines_above_average_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_above_average(_lines(spark, base_dir))


def customers_with_large_line(lines: DataFrame) -> DataFrame:
    """Customer records with at least one line above the mean line sales."""
    return lines.filter(_above_mean("sales", _mean_stats(lines))).select(*CUSTOMER).distinct()


CUSTOMERS_WITH_LARGE_LINE_SQL = """
SELECT DISTINCT customer_id, customer_name, segment FROM retail_lines
WHERE sales * (SELECT count(sales) FROM retail_lines) > (SELECT sum(sales) FROM retail_lines)
"""


def customers_with_large_line_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_with_large_line(_lines(spark, base_dir))


def customers_above_average_total(lines: DataFrame) -> DataFrame:
    """Customers whose total sales exceed the mean customer total (NULL totals ignored)."""
    totals = customer_sales_totals(lines).filter(F.col("total_sales").isNotNull())
    stats = _mean_stats(totals, "total_sales")
    return (totals.filter(_above_mean("total_sales", stats))
            .select(*CUSTOMER, "total_sales", (stats["sum"].cast("double") / stats["n"]).alias("avg_total")))


CUSTOMERS_ABOVE_AVERAGE_TOTAL_SQL = """
WITH t AS (SELECT customer_id, customer_name, segment, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
           FROM retail_lines GROUP BY ALL HAVING sum(sales) IS NOT NULL),
s AS (SELECT sum(total_sales) AS total, count(*) AS n FROM t)
SELECT customer_id, customer_name, segment, total_sales, CAST(total AS DOUBLE) / n AS avg_total
FROM t CROSS JOIN s WHERE total_sales * n > total
"""


def customers_above_average_total_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_above_average_total(_lines(spark, base_dir))


#: Ranges of row ids over which one customer's lines of a single day are spread.
LINE_BLOCKS = 16


def customer_line_numbers(lines: DataFrame) -> DataFrame:
    """Each customer's lines numbered by order date (NULL last), then row id.

    Positions are computed per (customer, order date, block of row ids) and
    offset by the counts of the customer's earlier blocks, so a customer with
    a huge share of the lines is spread over many tasks. The row ids are cut into
    ``LINE_BLOCKS`` equal ranges, so the counts stay few per customer and date.
    """
    low, high = lines.agg(F.min("row_id"), F.max("row_id")).first()
    width = ((high or 0) - (low or 0)) // LINE_BLOCKS + 1
    typed = lines.select("order_id", "customer_id", "sales", us_date("order_date").alias("order_date"), "row_id")
    buckets = [F.col("order_date"), F.floor((F.col("row_id") - (low or 0)) / width)]
    return with_position(typed, "customer_id", [F.col("row_id")], buckets, out="order_row_num")


CUSTOMER_LINE_NUMBERS_SQL = f"""
SELECT order_id, customer_id, sales, order_date, row_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, row_id) AS INT)
         AS order_row_num
FROM (SELECT order_id, customer_id, sales, {us_date_sql('order_date')} AS order_date, row_id FROM retail_lines)
"""


def customer_line_numbers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_line_numbers(_lines(spark, base_dir))


# ---------------------------------------------------------------------------
# Cleaned profitable lines

def clean_sales_lines(lines: DataFrame, fill: tuple[str, ...] = ("region", "category", "segment")) -> DataFrame:
    """Drop exact duplicate rows, turn empty strings into NULL, then fill ``fill`` with 'Unknown'.

    Duplicates are dropped on the raw text, before any filling.
    """
    deduped = lines.dropDuplicates()
    text = [f.name for f in deduped.schema.fields if f.dataType.simpleString() == "string"]
    blanked = deduped.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})
    return blanked.withColumns({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in fill})


def profitable_lines(lines: DataFrame, min_sales: float = 100) -> DataFrame:
    """Cleaned lines with sales above ``min_sales`` and a positive profit (NULL fails)."""
    return clean_sales_lines(lines).filter((F.col("sales") > min_sales) & (F.col("profit") > 0))


def category_stats(kept: DataFrame) -> DataFrame:
    """Per category of already cleaned, kept lines: line count, total, mean, min and max sales."""
    return (kept.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("sales").cast("decimal(38,2)").alias("total_sales"),
                 F.min("sales").alias("minimum_sales"), F.max("sales").alias("maximum_sales"))
            .select("category", "total_orders", "total_sales",
                    (F.col("total_sales").cast("double") / F.col("total_orders")).alias("average_sales"),
                    "minimum_sales", "maximum_sales"))


def profitable_category_stats(lines: DataFrame) -> DataFrame:
    """Per category over cleaned profitable lines: line count, total, mean, min and max sales."""
    return category_stats(profitable_lines(lines))


_PROFITABLE_SQL = """
profitable AS (
  SELECT coalesce(nullif(region, ''), 'Unknown') AS region, coalesce(nullif(category, ''), 'Unknown') AS category,
         sales, profit
  FROM (SELECT DISTINCT * FROM retail_lines)
  WHERE sales > 100 AND profit > 0)"""

PROFITABLE_CATEGORY_STATS_SQL = "WITH " + _PROFITABLE_SQL + """
SELECT category, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(sales) AS DOUBLE) / count(*) AS average_sales, min(sales) AS minimum_sales,
       max(sales) AS maximum_sales
FROM profitable GROUP BY 1
"""


def profitable_category_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profitable_category_stats(_lines(spark, base_dir))


def high_sales_categories(lines: DataFrame, bound: float = 100000) -> DataFrame:
    """Profitable-line category statistics whose total sales exceed ``bound``."""
    return profitable_category_stats(lines).filter(F.col("total_sales") > bound)


HIGH_SALES_CATEGORIES_SQL = PROFITABLE_CATEGORY_STATS_SQL + "HAVING sum(sales) > 100000\n"


def high_sales_categories_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return high_sales_categories(_lines(spark, base_dir))


def region_profit_of(kept: DataFrame) -> DataFrame:
    """Per region of already cleaned, kept lines: line count and total profit."""
    return kept.groupBy("region").agg(F.count(F.lit(1)).alias("orders"),
                                      F.sum("profit").cast("decimal(38,2)").alias("total_profit"))


def region_profit(lines: DataFrame) -> DataFrame:
    """Per region over cleaned profitable lines: line count and total profit."""
    return region_profit_of(profitable_lines(lines))


def regions_by_profit(lines: DataFrame) -> DataFrame:
    """Region profit statistics sorted by total profit, largest first (no limit)."""
    return region_profit(lines).orderBy(F.col("total_profit").desc_nulls_last(), "region")


REGION_PROFIT_SQL = "WITH " + _PROFITABLE_SQL + """
SELECT region, CAST(count(*) AS BIGINT) AS orders, CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit
FROM profitable GROUP BY 1
"""


def region_profit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return regions_by_profit(_lines(spark, base_dir))


# ---------------------------------------------------------------------------
# Large lines

def large_lines(lines: DataFrame, bound: float = 500) -> DataFrame:
    """Lines with sales above ``bound``, NULL region and segment filled with 'Unknown'."""
    return (lines.filter(F.col("sales") > bound)
            .withColumns({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in ("region", "segment")}))


def region_sales_over_500(lines: DataFrame) -> DataFrame:
    """Total sales per region over lines above 500."""
    return large_lines(lines).groupBy("region").agg(F.sum("sales").cast("decimal(38,2)").alias("total_sales"))


REGION_SALES_OVER_500_SQL = """
SELECT coalesce(region, 'Unknown') AS region, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
FROM retail_lines WHERE sales > 500 GROUP BY 1
"""


def region_sales_over_500_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_sales_over_500(_lines(spark, base_dir))


def category_profit_over_500(lines: DataFrame) -> DataFrame:
    """Total profit per category (not filled) over lines above 500."""
    return large_lines(lines).groupBy("category").agg(F.sum("profit").cast("decimal(38,2)").alias("total_profit"))


CATEGORY_PROFIT_OVER_500_SQL = """
SELECT category, CAST(sum(profit) AS DECIMAL(38,2)) AS total_profit FROM retail_lines WHERE sales > 500 GROUP BY 1
"""


def category_profit_over_500_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_profit_over_500(_lines(spark, base_dir))


def monthly_profit_loss(lines: DataFrame) -> DataFrame:
    """Per order month: lines, profitable and loss-making lines, sales and profit."""
    typed = lines.withColumn("__d", us_date("order_date")).filter(F.col("__d").isNotNull())
    profitable = F.coalesce(F.col("profit") > 0, F.lit(False))
    return (typed.groupBy(F.year("__d").alias("order_year"), F.month("__d").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(profitable).alias("profit_lines"),
                 F.count_if(~profitable).alias("loss_lines"),
                 F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,2)").alias("total_sales"),
                 F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(38,2)").alias("total_profit"))
            .withColumns({"order_year": F.col("order_year").cast("int"),
                          "order_month": F.col("order_month").cast("int")}))


MONTHLY_PROFIT_LOSS_SQL = f"""
SELECT CAST(year(d) AS INT) AS order_year, CAST(month(d) AS INT) AS order_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE profit > 0) AS BIGINT) AS profit_lines,
       CAST(count(*) FILTER (WHERE NOT coalesce(profit > 0, false)) AS BIGINT) AS loss_lines,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS total_profit
FROM (SELECT *, {us_date_sql('order_date')} AS d FROM retail_lines) WHERE d IS NOT NULL GROUP BY 1, 2
"""


def monthly_profit_loss_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_profit_loss(_lines(spark, base_dir))


def first_last_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` lines of the file by row id, numbered in file order within each part.

    Exact duplicate rows count as lines of their own. Both ends are picked without sorting the file.
    """
    in_part = Window.partitionBy("part").orderBy("row_id")
    ends = (lines.orderBy("row_id").limit(n).withColumn("part", F.lit("first"))
            .unionByName(lines.orderBy(F.col("row_id").desc()).limit(n).withColumn("part", F.lit("last"))))
    return ends.select("part", F.row_number().over(in_part).alias("position"), *lines.columns)


FIRST_LAST_LINES_SQL = """
SELECT 'first' AS part, CAST(row_number() OVER (ORDER BY row_id) AS INT) AS position, * FROM (
  SELECT * FROM retail_lines ORDER BY row_id LIMIT 5)
UNION ALL
SELECT 'last', CAST(row_number() OVER (ORDER BY row_id) AS INT), * FROM (
  SELECT * FROM retail_lines ORDER BY row_id DESC LIMIT 5)
"""


def first_last_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_last_lines(_lines(spark, base_dir))
