"""License phrases and notices in documents, found by diagonal voting.

Every run of two words of a document is hashed and joined to the places where the license templates
hold the same run. A match at word ``p`` of the document and word ``q`` of a template votes for the
diagonal ``p - q``, the place where the template would start. A whole phrase gathers all its votes on one
diagonal. Inserted or missing words move the rest of a notice to a neighbouring diagonal, so neighbours are
merged before a notice is accepted by the share of its votes and by the length of its span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, with the label they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Passages of common license notices and texts, matched with gaps, with the label they give. The conditions and
#: disclaimers have passages of their own, so a part of a license is found without its opening.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "without restriction including without limitation the rights to use copy modify merge publish distribute sublicense": "mit-text",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions": "mit-text",
    "merchantability fitness for a particular purpose and noninfringement": "mit-text",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "redistributions of source code must retain the above copyright notice this list of conditions": "bsd-text",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions": "bsd-text",
    "used to endorse or promote products derived from this software without specific prior written permission": "bsd-text",
    "provided by the copyright holders and contributors as is and any express or implied warranties including but not "
    "limited to the implied warranties of merchantability": "bsd-text",
    "this program is free software you can redistribute it and or modify it under the terms of": "gpl-text",
    "distributed in the hope that it will be useful but without any warranty": "gpl-text",
    "verbatim copies of the program s source code as you receive it in any medium": "gpl-text",
    "there is no warranty for the program to the extent permitted by applicable law": "gpl-text",
}
#: Diagonals this close belong to one occurrence of a notice.
NEIGHBOURS = 2
MIN_VOTES = 0.8
MAX_STRETCH = 1.25
_DOCUMENT = 0


def license_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; NULL has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _run_hashes(words: Column) -> Column:
    """Hashes of all runs of two words; the last word makes a run of its own, which matches nothing."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.zip_with(words, following, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _templates(spark: SparkSession) -> DataFrame:
    """``run, template, at, runs, exact, label``: a table of fixed, small size."""
    rows = [(text, label, text in PHRASES) for text, label in [*PHRASES.items(), *NOTICES.items()]]
    texts = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], "template int, text string, label string, exact boolean")
    runs = texts.select("template", "label", "exact", (F.size(F.split("text", " ")) - 1).alias("runs"),
                        F.posexplode(_run_hashes(F.split("text", " "))).alias("at", "run")).where("run is not null")
    return runs.unionByName(spark.range(1).select(
        F.lit(_DOCUMENT).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"),
        F.lit(1).alias("runs"), F.lit(-1).alias("at"), F.lit(0).cast("bigint").alias("run")))


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Accepted occurrences of all templates, and one row with ``template`` 0 for every distinct document row.

    Columns: id, ``content`` (hash of the text), ``n_words``, ``copies`` (how often the row occurs), ``label``,
    ``exact``, ``start`` (word from 0) and ``score`` (share of the template's votes, 1 for exact phrases).
    """
    runs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), license_words(F.col(text_col)).alias("words")).select(
        "id", "content", F.size("words").alias("n_words"),
        # The zero in front stands for the document itself, so documents without a match stay in the result.
        F.posexplode(F.concat(F.array(F.lit(0).cast("bigint")), _run_hashes(F.col("words")))).alias("place", "run"))
    votes = (runs.join(F.broadcast(_templates(docs.sparkSession)), "run")
             .groupBy("id", "content", "n_words", "template", "label", "exact", "runs", (F.col("place") - 1 - F.col("at")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes"), F.min("place").alias("low"), F.max("place").alias("high")))
    document = Window.partitionBy("id", "content")
    counted = votes.withColumn("copies", F.max(F.when(F.col("template") == _DOCUMENT, F.col("votes"))).over(document))
    ordered = Window.partitionBy("id", "content", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(ordered) > NEIGHBOURS)
    merged = (counted.withColumn("_opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_group", F.sum("_opens").over(ordered))
              .groupBy("id", "content", "n_words", "copies", "template", "label", "exact", "runs", "_group")
              .agg(F.min("diagonal").alias("start"), F.sum("votes").alias("votes"), (F.max("high") - F.min("low") + 1).alias("span")))
    share = F.col("votes") / F.col("copies") / F.col("runs")
    whole = F.when(F.col("exact"), share == 1).otherwise((share >= MIN_VOTES) & (F.col("span") <= F.col("runs") * MAX_STRETCH + 1))
    return merged.where((F.col("template") == _DOCUMENT) | whole).select(
        "id", "content", "n_words", "copies", "template", "label", "exact", "start", F.least(share, F.lit(1.0)).alias("score"))


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row with its license labels.

    Columns: id, ``n_words``, ``n_base`` (places of the exact phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, else NULL), ``base_labels``, ``labels`` (with those of notices; both sorted and joined
    by commas, empty if none) and ``score`` (best share of a template found, else 0). NULL counts as an empty text.
    """
    found = F.col("template") != _DOCUMENT
    base = found & F.col("exact")

    def joined(kind: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(kind, F.col("label")))), ",")

    result = license_matches(docs, id_col, text_col).groupBy("id", "content", "n_words", "copies").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"), joined(base).alias("base_labels"),
        joined(found).alias("labels"), F.coalesce(F.max(F.when(found, F.col("score"))), F.lit(0.0)).alias("score"))
    return (result.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select(F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"), "n_base", "first_word", "last_word",
                    "base_labels", "labels", "score"))


def license_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document of the ``documents`` table."""
    return license_labels(spark.read.parquet(f"{base_dir}/documents.parquet"))
