"""The scraped clothing catalogue: profiling, top-rated listings and the cleanup job."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.profiling import impute_median_and_mode, profile_nulls, profile_numeric, profile_shape
from tillroll.sources import PublishedTables, Tables, csv_sink, job_dir

NUMERIC = ("product_id", "rating", "ratings_count", "initial_price", "discount")
# Numeric columns that are measurements (not keys); the cleanup imputes them as double.
MEASURES = ("rating", "ratings_count", "initial_price", "discount")


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).catalogue_listings


def profile_shape_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_shape(_catalogue(spark, base_dir))


def profile_nulls_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_nulls(_catalogue(spark, base_dir))


def profile_numeric_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_numeric(_catalogue(spark, base_dir), NUMERIC)


def top_rated(listings: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Listings rated ``min_rating`` or higher (NULL and NaN ratings, which are missing, left out)."""
    return (listings.filter((F.col("rating") >= min_rating) & ~F.isnan("rating"))
            .select("product_id", "title", "rating", "ratings_count", "final_price"))


TOP_RATED_SQL = ("SELECT product_id, title, rating, ratings_count, final_price FROM catalogue_listings "
                 "WHERE rating >= 4.0 AND NOT isnan(rating)")


def top_rated_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_rated(_catalogue(spark, base_dir))


def cleanup(listings: DataFrame) -> DataFrame:
    """Impute gaps, then drop exact duplicate rows, then add listed and computed totals.

    Imputing runs before de-duplication, so duplicates weigh in the medians
    and modes. ``total_amount`` copies the listed ``final_price`` text and
    ``total_amount_calculated`` is ``initial_price * (1 - discount / 100)``.
    """
    # Every measured column is imputed (a no-op without gaps), so the output types are fixed.
    imputed = impute_median_and_mode(listings, numeric=MEASURES).dropDuplicates()
    return imputed.withColumns({
        "total_amount": F.col("final_price"),
        "total_amount_calculated": F.col("initial_price") * (F.lit(1.0) - F.col("discount") / F.lit(100.0)),
    })


def cleanup_job(listings: DataFrame, tables: PublishedTables) -> DataFrame:
    """Run :func:`cleanup` and replace the ``cleaned_catalogue``, one header CSV file."""
    cleaned = cleanup(listings)
    change = tables.change()
    change.replace("cleaned_catalogue", cleaned, csv_sink, single_file=True)
    change.commit()
    return cleaned


def cleanup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleanup_job(_catalogue(spark, base_dir), PublishedTables(spark, job_dir(spark, "catalogue_cleanup")))


# Column names and types of the listings table, in table order.
LISTING_COLUMNS = (
    ("product_id", "bigint"), ("title", "string"), ("product_description", "string"), ("rating", "double"),
    ("ratings_count", "bigint"), ("initial_price", "double"), ("discount", "double"), ("final_price", "string"),
    ("currency", "string"), ("images", "string"), ("delivery_options", "string"), ("product_details", "string"),
    ("breadcrumbs", "string"), ("product_specifications", "string"), ("amount_of_stars", "string"),
    ("what_customers_said", "string"), ("seller_name", "string"), ("sizes", "string"), ("videos", "string"),
    ("seller_information", "string"), ("variations", "string"), ("best_offer", "string"), ("more_offers", "string"),
    ("category", "string"),
)

PROFILE_SHAPE_SQL = ("SELECT CAST(position AS INT) AS position, column_name, data_type, "
                     "(SELECT CAST(count(*) AS BIGINT) FROM catalogue_listings) AS row_count FROM (VALUES "
                     + ", ".join(f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(LISTING_COLUMNS))
                     + ") AS shape(position, column_name, data_type)")

PROFILE_NULLS_SQL = """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE title IS NULL) AS title,
    count(*) FILTER (WHERE product_description IS NULL) AS product_description,
    count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
    count(*) FILTER (WHERE ratings_count IS NULL) AS ratings_count,
    count(*) FILTER (WHERE initial_price IS NULL OR isnan(initial_price)) AS initial_price,
    count(*) FILTER (WHERE discount IS NULL OR isnan(discount)) AS discount,
    count(*) FILTER (WHERE final_price IS NULL) AS final_price,
    count(*) FILTER (WHERE currency IS NULL) AS currency,
    count(*) FILTER (WHERE images IS NULL) AS images,
    count(*) FILTER (WHERE delivery_options IS NULL) AS delivery_options,
    count(*) FILTER (WHERE product_details IS NULL) AS product_details,
    count(*) FILTER (WHERE breadcrumbs IS NULL) AS breadcrumbs,
    count(*) FILTER (WHERE product_specifications IS NULL) AS product_specifications,
    count(*) FILTER (WHERE amount_of_stars IS NULL) AS amount_of_stars,
    count(*) FILTER (WHERE what_customers_said IS NULL) AS what_customers_said,
    count(*) FILTER (WHERE seller_name IS NULL) AS seller_name,
    count(*) FILTER (WHERE sizes IS NULL) AS sizes,
    count(*) FILTER (WHERE videos IS NULL) AS videos,
    count(*) FILTER (WHERE seller_information IS NULL) AS seller_information,
    count(*) FILTER (WHERE variations IS NULL) AS variations,
    count(*) FILTER (WHERE best_offer IS NULL) AS best_offer,
    count(*) FILTER (WHERE more_offers IS NULL) AS more_offers,
    count(*) FILTER (WHERE category IS NULL) AS category
  FROM catalogue_listings) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM catalogue_listings WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))
""" for c in NUMERIC)


_TEXT = ("title", "product_description", "final_price", "currency", "images", "delivery_options",
         "product_details", "breadcrumbs", "product_specifications", "amount_of_stars", "what_customers_said",
         "seller_name", "sizes", "videos", "seller_information", "variations", "best_offer", "more_offers",
         "category")
_COLUMN_ORDER = ("product_id", "title", "product_description", "rating", "ratings_count", "initial_price",
                 "discount", "final_price", "currency", "images", "delivery_options", "product_details",
                 "breadcrumbs", "product_specifications", "amount_of_stars", "what_customers_said", "seller_name",
                 "sizes", "videos", "seller_information", "variations", "best_offer", "more_offers", "category")


def _cleanup_select(c: str) -> str:
    if c == "product_id":
        return "product_id"
    if c in NUMERIC:
        return (f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) "
                f"FROM catalogue_listings)) AS {c}")
    return (f"coalesce({c}, (SELECT arg_min(v, (-n, v)) FROM (SELECT {c} AS v, count(*) AS n "
            f"FROM catalogue_listings WHERE {c} IS NOT NULL GROUP BY 1))) AS {c}")


CLEANUP_SQL = ("SELECT *, final_price AS total_amount, initial_price * (1 - discount / 100.0) AS total_amount_calculated "
               "FROM (SELECT DISTINCT " + ", ".join(_cleanup_select(c) for c in _COLUMN_ORDER)
               + " FROM catalogue_listings)")
