"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array sorts the text from every word on. Here only suffixes at content-selected
positions are kept: the smallest hash of a few words in every run of positions. Equal passages
select equal positions, and every passage of ``MIN_WORDS`` words holds at least one selected suffix
that continues inside it for ``SUFFIX_WORDS`` words. Equal suffixes meet by a hash of those words
instead of as neighbours in one sorted list: a group is reduced to its first and last document on
the way, so a passage shared by very many documents never meets in one task. Each matched suffix is
then extended to the left and right: all stretches of ``MIN_WORDS`` words around it are looked up
the same way, and those that repeat are merged into maximal passages. Comparing a suffix with one
neighbour only would miss what it shares with others further to the left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.llm.shared import stored

MIN_WORDS = 50
#: Run of positions of which one is selected, and words that identify a suffix: together MIN_WORDS + 1.
RUN = 25
SUFFIX_WORDS = MIN_WORDS + 1 - RUN
_SELECTOR_WORDS = 6
_CHUNK_WORDS = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Words:
    """Word hashes of several texts laid end to end, with hashes of any run of words in constant time."""

    def __init__(self, texts: list[list[bytes]]):
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        n = int(self.ends[-1])
        hashes = np.fromiter((h for t in texts for h in map(xxhash.xxh64_intdigest, t, repeat(0))), np.uint64, n)
        powers = np.full(n + 1, _FACTOR)
        powers[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:n], dtype=np.uint64)])
        powers = np.full(n + 1, _INVERSE)
        powers[0] = 1
        self.back = np.cumprod(powers)

    def run_hash(self, start: np.ndarray, length: int) -> np.ndarray:
        mixed = (self.sums[start + length] - self.sums[start]) * self.back[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _FACTOR
        return mixed ^ (mixed >> np.uint64(29))

    def whole(self, length: int) -> np.ndarray:
        """Starts of all runs of ``length`` words that lie within one text."""
        starts = np.arange(max(0, int(self.ends[-1]) - length + 1))
        return starts[starts + length <= np.repeat(self.ends, self.sizes)[starts]]

    def selected(self) -> tuple[np.ndarray, np.ndarray]:
        """For each start of ``MIN_WORDS`` words within a text, the suffix position selected for it."""
        starts = self.whole(MIN_WORDS)
        if not len(starts):
            return starts, starts
        ranks = self.run_hash(np.arange(int(self.ends[-1]) - _SELECTOR_WORDS + 1), _SELECTOR_WORDS)
        lowest = np.lib.stride_tricks.sliding_window_view(ranks, RUN)[starts].argmin(axis=1)
        return starts, starts + lowest


def _in_chunks(texts: list[str | None]) -> Iterator[tuple[int, _Words]]:
    """The texts in groups of bounded size, as ``(number of the first, words)``."""
    held, first, size = [], 0, 0
    for i, text in enumerate(texts):
        held.append((text or "").encode().split())
        size += len(held[-1])
        if size > _CHUNK_WORDS or i == len(texts) - 1:
            if size:
                yield first, _Words(held)
            held, first, size = [], i + 1, 0


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in _in_chunks(batch.column(2).to_pylist()):
            at = np.unique(words.selected()[1])
            text = np.searchsorted(words.ends, at, "right")
            rows = pa.array(first + text)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), batch.column(1).take(rows), pa.array((at - (words.ends - words.sizes)[text]).astype(np.int32)),
                pa.array(words.run_hash(at, SUFFIX_WORDS).view(np.int64))], ["id", "content", "at", "suffix"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of MIN_WORDS words whose selected suffix is among the row's matched ones."""
    for batch in batches:
        matched = batch.column(3).to_pylist()
        for first, words in _in_chunks(batch.column(2).to_pylist()):
            starts, at = words.selected()
            begins = words.ends - words.sizes
            marks = [np.array(m, np.int64) + b for m, b in zip(matched[first:first + len(begins)], begins)]
            starts = starts[np.isin(at, np.concatenate(marks))]
            text = np.searchsorted(words.ends, starts, "right")
            rows = pa.array(first + text)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(rows), batch.column(1).take(rows), pa.array((starts - begins[text]).astype(np.int32)),
                pa.array(words.run_hash(starts, MIN_WORDS).view(np.int64))], ["id", "content", "at", "stretch"])


def _shared(places: DataFrame, key: str) -> DataFrame:
    """``places`` whose key occurs in more than one document, with the first such document as ``keeper``."""
    ends = (places.groupBy(F.col(key).alias("_key")).agg(F.min("id").alias("keeper"), F.max("id").alias("_last"))
            .where("keeper < _last").select(F.bitwise_not("_key").alias("_key"), "keeper"))
    # Keys are compared inverted: the join then has shuffles of its own, and Spark can split a very common key.
    return places.join(ends, F.bitwise_not(F.col(key)) == F.col("_key")).drop("_key")


def _row_id(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, str]:
    """The id by which a row is known, and its type."""
    id_type = "bigint" if isinstance(docs.schema[id_col].dataType, IntegralType) else "string"
    return F.coalesce(F.col(id_col).cast(id_type), F.xxhash64(text_col).cast(id_type)), id_type


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal passages of at least ``MIN_WORDS`` words that occur in more than one document.

    One row per passage and document: id, ``content`` (hash of the text, to tell rows with the same id
    apart), ``first_word`` and ``last_word`` (white-space separated, from 0) and ``copy``: false where no
    document with a smaller id holds the passage, so that dropping the rows with ``copy`` leaves every
    passage once. Copies of whole texts are passages too. Passages that overlap are one, also when they come
    from different documents; passages that only touch stay apart. What repeats within a single document alone is
    not a passage. Ids that are not whole numbers are compared as text. Rows without an id go by their text's hash;
    texts of fewer words have no passages; rows with the same id are one document.
    """
    own_id, id_type = _row_id(docs, id_col, text_col)
    texts = docs.select(own_id.alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text")).where("text is not null")
    suffixes = texts.mapInArrow(_suffixes, f"id {id_type}, content bigint, at int, suffix bigint")
    matched = _shared(suffixes, "suffix").groupBy("id", "content").agg(F.collect_set("at").alias("matched"))
    around = texts.join(matched, ["id", "content"]).select("id", "content", "text", "matched")
    stretches = stored(around.mapInArrow(_stretches, f"id {id_type}, content bigint, at int, stretch bigint"), "repeated_passages")
    found = _shared(stretches, "stretch").select("id", "content", "at", (F.col("id") != F.col("keeper")).alias("copy"))
    # Stretches that overlap form one passage.
    ordered = Window.partitionBy("id", "content", "copy").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(ordered) >= MIN_WORDS, F.lit(True)).cast("int")
    passages = (found.withColumn("_opens", opens).withColumn("_passage", F.sum("_opens").over(ordered))
                .groupBy("id", "content", "copy", "_passage")
                .agg(F.min("at").alias("first_word"), (F.max("at") + MIN_WORDS - 1).alias("last_word")))
    return passages.select(F.col("id").alias(id_col), "content", "first_word", "last_word", "copy")


def _cut(text: str, passages: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what remains keeps its white space."""
    data = text.encode()
    spans = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    kept, at = [], 0
    for first, last in sorted(passages):
        kept.append(data[at:max(at, spans[first][0])])
        at = max(at, spans[last][1])
    return b"".join([*kept, data[at:]]).decode()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every repeated passage left only in the document with the smallest id.

    Documents of which nothing but white space remains are dropped, and ``length_col`` follows the new text where that
    column exists. All other rows stay as they are.
    """
    cuts = (repeated_passages(docs, id_col, text_col).where("copy")
            .groupBy(F.col(id_col).alias("_id"), F.col("content").alias("_content"))
            .agg(F.collect_list(F.struct("first_word", "last_word")).alias("_cuts")))
    own_id, _ = _row_id(docs, id_col, text_col)
    marked = docs.join(cuts, (own_id == F.col("_id")) & (F.xxhash64(text_col) == F.col("_content")), "left")

    @F.pandas_udf("string")
    def shorten(texts, passages):
        return texts.combine(passages, lambda t, p: t if p is None else _cut(t, [(x["first_word"], x["last_word"]) for x in p]))

    text = F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(shorten(text_col, "_cuts"))
    cut = marked.withColumn("_text", text).where(F.col("_cuts").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    out = {text_col: F.col("_text")}
    if length_col in docs.columns:
        out[length_col] = F.when(F.col("_cuts").isNull(), F.col(length_col)).otherwise(F.length("_text")).cast(docs.schema[length_col].dataType)
    return cut.select(*[out.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def suffix_dedup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of the ``documents`` table that repeat across documents."""
    return repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("content")
