"""Loads the scraped catalogue as a typed table: amounts as numbers, and the parts of its JSON text as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import PublishedTables, Tables, job_dir

MONEY = "decimal(12,2)"
#: Columns that hold JSON text.
JSON_COLUMNS = ("breadcrumbs", "sizes", "product_details", "product_specifications", "amount_of_stars", "best_offer", "more_offers")
_UNCHANGED = ("product_id", "title", "category", "rating", "currency")


def amount_in(text: str) -> Column:
    """The first amount in text such as ``"Rs. 1,719.00"``; NULL if there is none or it is too large."""
    digits = F.regexp_extract(text, r"\d[\d,]*(?:\.\d+)?|\.\d+", 0)
    return F.regexp_replace(digits, ",", "").try_cast(MONEY)


def _parsed(text: str) -> Column:
    """A list of the one value that the JSON text holds; NULL if the text is anything else.

    The parser stops after the first value and ignores what follows. Text that is valid both as a list's only content
    and as a field's value has nothing following.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(as_field.isNotNull(), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def _entries(column: str) -> Column:
    return F.try_variant_get(column, "$[0]", "array<variant>")


def typed_listings(listings: DataFrame) -> DataFrame:
    """One typed row per different listing row; exact copies count once, and listings scraped again stay.

    What is missing, of another type, or held in text that is not valid JSON is NULL, and its row stays. An object
    that names a field twice counts as not valid.
    """
    parsed = listings.dropDuplicates().withColumns({c: _parsed(c) for c in JSON_COLUMNS})
    fabrics = F.filter(_entries("product_specifications"), lambda e: F.try_variant_get(e, "$.name", "string") == "Fabric")
    prices = F.transform(_entries("more_offers"), lambda e: F.try_variant_get(e, "$.price", MONEY))
    counts = F.filter(F.transform(F.map_values(F.try_variant_get("amount_of_stars", "$[0]", "map<string,variant>")),
                                  lambda n: F.try_variant_get(n, "$", "bigint")), F.isnotnull)
    return parsed.select(
        *_UNCHANGED,
        F.round("initial_price", 2).try_cast(MONEY).alias("list_price"),
        amount_in("final_price").alias("price"),
        F.try_variant_get("breadcrumbs", "$[0]", "array<string>").alias("breadcrumbs"),
        F.try_variant_get("sizes", "$[0]", "array<string>").alias("sizes"),
        F.try_variant_get("product_details", "$[0].description", "string").alias("description"),
        F.try_variant_get(F.get(fabrics, F.lit(0)), "$.value", "string").alias("fabric"),
        F.when(F.size(counts) > 0, F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("reviews"),
        F.try_variant_get("best_offer", "$[0].code", "string").alias("offer_code"),
        F.array_min(prices).alias("lowest_offer"))


TYPED_LOAD_SQL = r"""
SELECT product_id, title, category, rating, currency, CAST(round(initial_price, 2) AS DECIMAL(12,2)) AS list_price,
       TRY_CAST(replace(regexp_extract(final_price, '\d[\d,]*(\.\d+)?'), ',', '') AS DECIMAL(12,2)) AS price,
       CAST(json(breadcrumbs) AS VARCHAR[]) AS breadcrumbs, CAST(json(sizes) AS VARCHAR[]) AS sizes,
       json(product_details) ->> '$.description' AS description,
       list_filter(CAST(json(product_specifications) AS STRUCT(name VARCHAR, value VARCHAR)[]), lambda e: e.name = 'Fabric')[1].value AS fabric,
       CAST(list_sum(map_values(CAST(json(amount_of_stars) AS MAP(VARCHAR, BIGINT)))) AS BIGINT) AS reviews,
       json(best_offer) ->> '$.code' AS offer_code,
       list_min(CAST(json_extract(more_offers, '$[*].price') AS DECIMAL(12,2)[])) AS lowest_offer
FROM (SELECT DISTINCT * FROM catalogue_listings)
"""


def load_listings(listings: DataFrame, tables: PublishedTables) -> DataFrame:
    """Replace the table ``listings`` with the typed rows, and return it."""
    change = tables.change()
    stored = change.replace("listings", typed_listings(listings))
    change.commit()
    return stored


def typed_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_listings(Tables(spark, base_dir).catalogue_listings, PublishedTables(spark, job_dir(spark, "catalogue_typed_load")))
