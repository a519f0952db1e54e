"""Ranked lexical search: the best documents for each of a set of query texts.

Documents are indexed in shards: a shard is a row with the posting lists of the terms that the queries use. Spark
counts over all shards how common each term is. Then every shard is searched for every query in two ways at once
(hybrid TAAT-DAAT). The query's short posting lists are summed term at a time into accumulators. These then act as
one more posting list with a known highest score. It is read together with the long lists document at a time, in
stretches of documents: lists that cannot lift a document into the result by themselves are not read but looked up,
and only for documents that can still get there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored

BEST = 20
#: Bounds of a shard; its last document may exceed the second.
SHARD_DOCS, SHARD_WORDS = 1 << 14, 1 << 23
#: Characters of query text that are searched for in one pass over the documents.
PASS_CHARS = 1 << 24
#: The shortest lists of a query are summed first while they have so many postings together.
SHORT_POSTINGS = 2048
#: Documents scored between two looks at the lowest score of the result.
STRETCH = 2048
#: ASCII letters in lower case; all other ASCII characters but digits part terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _shard_row(docs: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    """A shard of documents given as id, length and numbers of their terms.

    The documents are ordered by id, NULL last. Each term has the number of its ``holders``; their ``places`` among
    the documents, and how often each holds it, follow term after term.
    """
    ids, lengths, found = zip(*sorted(docs, key=lambda d: (d[0] is None, d[0])))
    place = np.repeat(np.arange(len(ids)), [len(f) for f in found])
    postings, counts = np.unique(np.concatenate(found).astype(np.int64) * len(ids) + place, return_counts=True)
    terms, holders = np.unique(postings // len(ids), return_counts=True)
    numbers = {"lengths": lengths, "terms": terms, "holders": holders, "places": postings % len(ids), "counts": counts}
    return pa.RecordBatch.from_pydict({"ids": pa.array([ids], pa.list_(id_type))} | {
        name: pa.array([np.asarray(n, np.int32)], pa.list_(pa.int32())) for name, n in numbers.items()})


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """The shards of ``docs``, with posting lists of the terms that ``vocabulary`` numbers."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            id_type = batch.column(0).type
            for i, text in zip(batch.column(0), batch.column(1)):
                terms = terms_of(text.as_py())
                numbers = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int32, len(terms))
                held.append((i.as_py(), len(terms), numbers[numbers >= 0]))
                words += len(terms)
                if len(held) == SHARD_DOCS or words >= SHARD_WORDS:
                    yield _shard_row(held, id_type)
                    held, words = [], 0
        if held:
            yield _shard_row(held, id_type)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        shards, f"ids array<{kind}>, lengths array<int>, terms array<int>, holders array<int>, places array<int>, counts array<int>")


class Shard:
    """The posting lists of a shard with the score that each posting adds."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        """``weights`` are those of the numbered terms; the counts are of all documents with terms, and of their terms."""
        lengths, holders = row["lengths"].astype(np.int64), row["holders"]
        self.size = len(lengths)
        self.places, counts = row["places"], row["counts"].astype(np.int64)
        long = 75 + 25 * lengths * n_docs // max(n_words, 1)
        self.scores = np.repeat(weights[row["terms"]], holders) * (1_000_000_000 * counts // (1000 * counts + 12 * long[self.places]))
        ends = np.cumsum(holders)
        self.lists = {int(t): slice(end - n, end) for t, end, n in zip(row["terms"], ends, holders)}

    def search(self, query: dict[int, int], best: int, lowest: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``best`` documents that score ``lowest`` or more, highest first, ties by place.

        ``query`` has the number of each term and how often it counts; ``lowest`` is at least 1.
        """
        lists = sorted(((self.places[self.lists[t]], self.scores[self.lists[t]] * times) for t, times in query.items() if t in self.lists),
                       key=lambda x: len(x[0]))
        sizes = np.cumsum([len(places) for places, _ in lists])
        short = int(np.searchsorted(sizes, SHORT_POSTINGS, "right"))
        if short > 1:
            places, at = np.unique(np.concatenate([p for p, _ in lists[:short]]), return_inverse=True)
            sums = np.zeros(len(places), np.int64)
            np.add.at(sums, at, np.concatenate([s for _, s in lists[:short]]))
            lists[:short] = [(places, sums)]
            if len(sums) >= best:
                lowest = max(lowest, int(np.partition(sums, -best)[-best]))
        tops = [int(scores.max()) for _, scores in lists]
        order = np.argsort(tops, kind="stable")[::-1]
        lists = [lists[i] for i in order]
        # The most that a document can get from each list and all after it.
        within_reach = np.cumsum([tops[i] for i in order[::-1]])[::-1]
        found, found_scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, self.size, STRETCH):
            scores = np.zeros(STRETCH, np.int64)
            for (places, adds), reach in zip(lists, within_reach):
                if reach >= lowest:
                    part = slice(*np.searchsorted(places, (start, start + STRETCH)))
                    scores[places[part] - start] += adds[part]
                    continue
                hopeful = np.flatnonzero(scores + reach >= lowest)
                if not len(hopeful):
                    break
                at = np.minimum(np.searchsorted(places, hopeful + start), len(places) - 1)
                held = places[at] == hopeful + start
                scores[hopeful[held]] += adds[at[held]]
            fine = np.flatnonzero(scores >= lowest)
            if len(fine):
                found, found_scores = np.append(found, fine + start), np.append(found_scores, scores[fine])
                first = np.lexsort((found, -found_scores))[:best]
                found, found_scores = found[first], found_scores[first]
                if len(first) == best:
                    lowest = int(found_scores[-1])
        return found, found_scores


def _search_pass(docs: DataFrame, texts: list[str | None], id_col: str, text_col: str, best: int) -> DataFrame:
    """``query`` (place in ``texts``), document id ``_doc`` and ``score``: each task's best documents for each text."""
    terms = [Counter(terms_of(text)) for text in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
    queries = [{vocabulary[t]: times for t, times in found.items()} for found in terms]
    index = stored(index_documents(docs, vocabulary, id_col, text_col), "lexical_search")
    n_docs, n_words = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))),
                                F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n"))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in holders.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results: list[list[tuple]] = [[] for _ in queries]
        id_type = pa.null()
        for batch in batches:
            id_type = batch.column(0).type.value_type
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in batch.schema.names[1:]}
                shard, ids = Shard(row, weights, n_docs, n_words), batch.column(0)[i].values
                for number, query in enumerate(queries):
                    known = results[number]
                    places, scores = shard.search(query, best, known[-1][0] if len(known) == best else 1)
                    if len(places):
                        known = known + list(zip(scores.tolist(), ids.take(pa.array(places)).to_pylist()))
                        results[number] = sorted(known, key=lambda hit: (-hit[0], hit[1] is None, hit[1]))[:best]
        hits = [(number, doc, score) for number, found in enumerate(results) for score, doc in found]
        if hits:
            number, doc, score = zip(*hits)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(doc, id_type), pa.array(score, pa.int64())], ["query", "_doc", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return index.mapInArrow(search, f"query int, _doc {kind}, score bigint")


def search_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query text: query id, ``rank`` from 1, document id and ``score``.

    A document's score adds, for each term of the query, repeats included, the term's weight (higher for rarer
    terms) times a part that grows with the term's count in the document and falls with the document's length. Only
    documents with a score above 0 are ranked; ties go by document id, NULL last. Repeated documents are ranked each;
    equal rows of ``queries`` count once. Texts without terms, or NULL, find nothing and are not found.

    Queries are read in portions of about ``PASS_CHARS`` characters, each with a pass over the documents. How common a
    term is, is always counted over all documents, so portions don't change the result.
    """
    asked = queries.select(F.col(query_col).alias("_asked"), F.col(query_text_col).alias("_text")).distinct()
    chars, = asked.agg(F.sum(F.length("_text"))).first()
    portions = int((chars or 0) // PASS_CHARS) + 1
    by_best = Window.partitionBy("_portion", "query").orderBy(F.desc("score"), F.col("_doc").asc_nulls_last())
    hits = []
    for portion in range(portions):
        rows = asked.where(F.pmod(F.xxhash64("_asked", "_text"), F.lit(portions)) == portion).collect()
        names = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], f"query int, _asked {asked.schema[0].dataType.simpleString()}")
        found = _search_pass(docs, [row[1] for row in rows], id_col, text_col, best)
        hits.append(found.join(F.broadcast(names), "query").withColumn("_portion", F.lit(portion)))
    return reduce(DataFrame.union, hits).withColumn("rank", F.row_number().over(by_best)).where(F.col("rank") <= best).select(
        F.col("_asked").alias(query_col), "rank", F.col("_doc").alias(id_col), "score")


def lexical_search_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best documents of the ``documents`` table for each item of the ``benchmark`` table."""
    return search_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
