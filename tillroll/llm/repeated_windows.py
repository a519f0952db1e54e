"""Removal of repeated text by hashes of every window of ``WINDOW_WORDS`` words.

A Rabin-Karp hash is taken of every window of every document. A word goes if a window over it also starts in a
document with a smaller id; overlapping windows merge into maximal intervals.

The work runs in three grouped steps. Documents are dealt into shelves by ranges of their ids, so that the order of
two shelves is the order of all their documents. Each shelf reports its different windows once, dealt into
ranges of hashes. Each range of hashes finds the first shelf that holds a window and tells the later ones. Each
shelf then cuts its texts. Shelves and ranges have a bounded size on average, and a window that very many documents
share counts once per shelf, so no step gathers all its places.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 50
#: Characters of text in a shelf, on average.
SHELF_CHARS = 1 << 23
_BASE = 0x9E3779B97F4A7C15
_SPANS = "array<struct<first:int,last:int>>"


def window_hashes(text: str | None, length: int = WINDOW_WORDS) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of the words from each start of ``length`` consecutive words.

    The hash of a run is a polynomial of its words' hashes, so those of two adjoining runs give that of both:
    all starts are rolled at once, doubling the length.
    """
    words = (text or "").encode().split()
    if len(words) < length:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    rolled, size = single, 1
    for digit in f"{length:b}"[1:]:
        rolled = rolled[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + rolled[size:]
        size *= 2
        if digit == "1":
            rolled = rolled[:-1] * np.uint64(_BASE) + single[size:]
            size += 1
    return rolled


class _Shelf:
    """The documents of a shelf by ascending id, with all their windows laid end to end."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by("id")
        ids = table["id"].to_pylist()
        self.ids, self.texts = table["id"], table["text"].to_pylist()
        windows = [window_hashes(text, length) for text in self.texts]
        self.ends = np.cumsum([len(w) for w in windows])
        self.windows = np.concatenate(windows)
        # Rows with equal ids are one document.
        rank = np.cumsum([0, *(a != b for a, b in zip(ids, ids[1:]))])
        self.rank = np.repeat(rank, [len(w) for w in windows])
        self.distinct, self.first, self.which = np.unique(self.windows, return_index=True, return_inverse=True)

    def repeated(self, known: np.ndarray) -> list[np.ndarray]:
        """For each text, which of its windows start in a document with a smaller id; ``known`` come from earlier shelves."""
        again = (self.rank > self.rank[self.first][self.which]) | np.isin(self.distinct, known)[self.which]
        return np.split(again, self.ends[:-1])


def _lists(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The different keys, and for each the list of its values as signed numbers."""
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return found, pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), pa.array(values[order].view(np.int64)))


def _cut(text: str | None, repeated: np.ndarray, length: int) -> tuple[int, list[dict], str]:
    """Number of words, removed intervals and the words left, joined by single spaces."""
    words = (text or "").encode().split()
    starts = np.flatnonzero(repeated)
    steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
    gone = np.cumsum(steps)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    spans = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]
    kept = [w for span in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for w in words[slice(*span)]]
    return len(words), spans, b" ".join(kept).decode()


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = WINDOW_WORDS, shelf_chars: int = SHELF_CHARS) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``removed`` (intervals of words, from 0) and the ``kept`` text.

    Words are split at ASCII white space. Windows are judged on the input, not on what is left. Ids are whole
    numbers. Rows with the same id are one document, and so don't remove words from each other. Rows
    without an id come after all others and keep what only they share. NULL and empty texts have no words.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    chars, = texts.agg(F.sum(F.length("text"))).first()
    shelves = int((chars or 0) // shelf_chars) + 1
    cuts = [i / shelves for i in range(1, shelves)]
    bounds = np.unique(texts.approxQuantile("id", cuts, 0.2 / shelves) if cuts else []).astype(np.int64)

    @F.pandas_udf("bigint")
    def shelf_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right"))

    spread = F.pmod(F.xxhash64("text", F.spark_partition_id()), F.lit(shelves))
    shelved = texts.withColumn("shelf", F.when(F.col("id").isNull(), shelves + spread).otherwise(
        shelf_of(F.coalesce("id", F.lit(0)))))

    def report(table: pa.Table) -> pa.Table:
        shelf = _Shelf(table, length)
        ranges, hashes = _lists(shelf.distinct, shelf.distinct % np.uint64(shelves))
        return pa.table({"range": pa.array(ranges.astype(np.int64)), "shelf": pa.array(np.full(len(ranges), table["shelf"][0].as_py(), np.int64)), "hashes": hashes})

    def tell_later(table: pa.Table) -> pa.Table:
        sizes = table["hashes"].combine_chunks().value_lengths().to_numpy()
        shelf = np.repeat(table["shelf"].to_numpy(), sizes)
        hashes = table["hashes"].combine_chunks().flatten().to_numpy()
        # All shelves of documents without an id have the same rank.
        rank = np.minimum(shelf, shelves)
        order = np.lexsort((rank, hashes))
        hashes, shelf, rank = hashes[order], shelf[order], rank[order]
        opens = np.append(True, hashes[1:] != hashes[:-1])
        later = rank > rank[opens][np.cumsum(opens) - 1]
        told, known = _lists(hashes[later], shelf[later])
        return pa.table({"shelf": pa.array(told, pa.int64()), "known": known})

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        shelf = _Shelf(table, length)
        known = told["known"].combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64) if len(told) else np.empty(0, np.uint64)
        rows = [_cut(text, again, length) for text, again in zip(shelf.texts, shelf.repeated(known))]
        n_words, removed, kept = zip(*rows)
        spans = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.table({"id": shelf.ids, "n_words": pa.array(n_words, pa.int64()), "removed": pa.array(removed, spans), "kept": pa.array(kept, pa.string())})

    told = (shelved.groupBy("shelf").applyInArrow(report, "range bigint, shelf bigint, hashes array<bigint>")
            .groupBy("range").applyInArrow(tell_later, "shelf bigint, known array<bigint>"))
    return (shelved.groupBy("shelf").cogroup(told.groupBy("shelf"))
            .applyInArrow(cut, f"id bigint, n_words bigint, removed {_SPANS}, kept string")
            .withColumnRenamed("id", id_col))


def repeated_windows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each text of the ``documents`` table without the windows of documents with smaller ids."""
    cut = remove_repeated_windows(spark.read.parquet(f"{base_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"] + 1)
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"), "removed")
