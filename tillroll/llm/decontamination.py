"""Benchmark items found inside training documents, by BM25 search with block-max WAND.

The benchmark is indexed and the corpus is the query: overlapping passages of every document
ask the index for all items that score above a threshold. Scores are BM25 scores divided by what
the item's own text would score, so 1 means that a passage holds all of an item's words. Upper
bounds per term and per block of postings skip items that cannot reach the threshold. Hits
are verified by word order: the passage must share runs of words with both the item's question
and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.shared import row_tag

MIN_SCORE = 0.6
MIN_OVERLAP = 0.6
#: Largest benchmark, in bytes of text, whose index every task may hold. Larger ones are searched in slices.
SLICE_BYTES = 64 << 20
#: Share of the threshold that frequent terms may reach before passages are looked at closely.
FREQUENT_SHARE = 0.75
_K1, _B, _BLOCK, _CHUNK_WORDS = 1.2, 0.75, 32, 50_000
_PUNCTUATION = re.compile(r"[^\w\s]+")


def words_of(text: str | None) -> list[str]:
    """White-space separated words, lower-cased and without punctuation; NULL has none."""
    return _PUNCTUATION.sub("", (text or "").lower()).split()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and answer: the answer is the last sentence, or else the last third."""
    parts = [p for p in re.split(r"[.!?\n]+", text) if words_of(p)]
    words = words_of(text)
    cut = len(words) - (len(words_of(parts[-1])) if len(parts) > 1 else max(1, len(words) // 3))
    return words[:cut], words[cut:]


def run_overlap(part: list, passage: list, length: int = 3) -> float:
    """Share of the part's runs of ``length`` words that the passage holds; an empty part is held."""
    if not part:
        return 1.0
    length = min(length, len(part))
    runs = set(zip(*(passage[i:] for i in range(length))))
    own = list(zip(*(part[i:] for i in range(length))))
    return sum(r in runs for r in own) / len(own)


class BenchmarkIndex:
    """Inverted index of benchmark items with the largest score per term and per block of postings."""

    def __init__(self, items: list[tuple[object, str | None]], min_score: float = MIN_SCORE):
        kept = [(i, t, words_of(t)) for i, t in items]
        kept = [x for x in kept if x[2]]
        self.ids = [x[0] for x in kept]
        self.parts = [question_and_answer(x[1]) for x in kept]
        self.min_score = min_score
        lengths = [len(x[2]) for x in kept]
        mean = sum(lengths) / max(1, len(lengths))
        #: Passages overlap by half, so each item lies whole in at least one.
        self.stride = max([32, *lengths])
        spread = Counter(w for x in kept for w in set(x[2]))
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for n, (_, _, words) in enumerate(kept):
            damp = _K1 * (1 - _B + _B * len(words) / mean)
            gain = {w: np.log(1 + (len(kept) - spread[w] + 0.5) / (spread[w] + 0.5)) * c * (_K1 + 1) / (c + damp)
                    for w, c in Counter(words).items()}
            total = sum(gain.values())
            for w, g in gain.items():
                postings[w].append((n, g / total))
        self.terms = {w: i for i, w in enumerate(postings)}
        self.items = [[n for n, _ in p] for p in postings.values()]
        self.gains = [[g for _, g in p] for p in postings.values()]
        self.best = np.array([max(g) for g in self.gains] or [0.0])
        self.block_best = [[max(g[i:i + _BLOCK]) for i in range(0, len(g), _BLOCK)] for g in self.gains]
        # Frequent terms are set aside as long as their joint share of every item stays below
        # FREQUENT_SHARE of the threshold: a passage must earn the rest from the other terms.
        self.frequent_share, listed = np.zeros(len(kept)), np.ones(len(self.items), bool)
        for t in sorted(range(len(self.items)), key=lambda t: -len(self.items[t])):
            grown = self.frequent_share[self.items[t]] + self.gains[t]
            if grown.max() <= min_score * FREQUENT_SHARE:
                self.frequent_share[self.items[t]] = grown
                listed[t] = False
        self.listed = np.append(listed, False)
        self.sizes = np.array([len(p) for p in self.items], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.all_items = np.array([n for p in self.items for n in p], np.int64)
        self.all_gains = np.array([g for p in self.gains for g in p])

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that a passage with these distinct terms scores at least ``min_score`` on."""
        cursors = [[self.items[t][0], t, 0] for t in terms]
        found, least = [], self.min_score - 1e-9
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound = 0.0
            for last, (_, t, _) in enumerate(cursors):
                bound += self.best[t]
                if bound >= least:
                    break
            else:
                break
            item = cursors[last][0]
            while last + 1 < len(cursors) and cursors[last + 1][0] == item:
                last += 1
            in_reach, bound, block_end = cursors[:last + 1], 0.0, len(self.ids)
            for c in in_reach:
                c[2] = bisect_left(self.items[c[1]], item, c[2])
                if c[2] < len(self.items[c[1]]):
                    block = c[2] // _BLOCK
                    bound += self.block_best[c[1]][block]
                    block_end = min(block_end, self.items[c[1]][min((block + 1) * _BLOCK, len(self.items[c[1]])) - 1] + 1)
            if last + 1 < len(cursors):
                block_end = min(block_end, cursors[last + 1][0])
            if bound >= least:
                score = sum(self.gains[t][at] for _, t, at in in_reach
                            if at < len(self.items[t]) and self.items[t][at] == item)
                if score >= least:
                    found.append((item, score))
                block_end = item + 1
            for c in in_reach:
                c[2] = bisect_left(self.items[c[1]], max(block_end, item + 1), c[2])
                c[0] = self.items[c[1]][c[2]] if c[2] < len(self.items[c[1]]) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def candidate_passages(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the passages that could score enough on some item, given their rarer terms."""
        at = np.flatnonzero(self.listed[terms])
        passage = at // self.stride
        # Each term counts once in each of the two passages that cover it.
        seen = np.unique(np.concatenate([passage, np.maximum(passage - 1, 0)]) * len(self.items) + np.tile(terms[at], 2))
        passage, term = np.divmod(seen, max(1, len(self.items)))
        sizes = self.sizes[term]
        posting = np.repeat(self.firsts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pair, which = np.unique(np.repeat(passage, sizes) * len(self.ids) + self.all_items[posting], return_inverse=True)
        bound = np.bincount(which, self.all_gains[posting], len(pair)) + self.frequent_share[pair % max(1, len(self.ids))]
        return np.unique(pair[bound >= self.min_score - 1e-9] // max(1, len(self.ids)))

    def leaks(self, texts: Sequence[str | None]) -> Iterator[tuple[int, object, float, float, float]]:
        """Number of the text, id of a verified item in it, best score, and overlaps with question and answer."""
        first, size, held = 0, 0, []
        for n, text in enumerate(texts):
            words = words_of(text)
            # Filled up with blanks, so that no passage reaches into the next text.
            held.append(np.full((len(words) // self.stride + 2) * self.stride, -1))
            held[-1][:len(words)] = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
            size += len(held[-1])
            if size > _CHUNK_WORDS or n == len(texts) - 1:
                for at, *leak in self._leaks_in(held):
                    yield first + at, *leak
                first, size, held = n + 1, 0, []

    def _leaks_in(self, texts: list[np.ndarray]) -> Iterator[tuple[int, object, float, float, float]]:
        terms, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for start in (self.candidate_passages(terms) * self.stride).tolist():
            passage, text = terms[start:start + 2 * self.stride], int(np.searchsorted(ends, start, "right"))
            if start + self.stride == ends[text]:
                continue
            window = np.unique(passage)
            for item, score in self.search(window[window >= 0]):
                if score > found.get((text, item), (0.0,))[0]:
                    question, answer = (run_overlap([self.terms[w] for w in p], passage.tolist()) for p in self.parts[item])
                    if min(question, answer) >= MIN_OVERLAP:
                        found[text, item] = (score, question, answer)
        for (text, item), scores in found.items():
            yield text, self.ids[item], *scores


def _slices(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in slices of bounded size, one at a time."""
    held, size = [], 0
    for row in benchmark.select(id_col, text_col).distinct().orderBy(id_col, text_col).toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1] or "")
        if size > SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document row and benchmark item found in it, over whole texts.

    Columns: ``key_col``, ``item_col``, ``score`` (0 to 1), ``question_overlap`` and
    ``answer_overlap``. NULL and empty texts hold nothing, items without words are never found,
    and repeated rows give repeated results.
    """
    schema = docs.select(key_col).schema.add(benchmark.schema[item_col]).add("score", "double") \
        .add("question_overlap", "double").add("answer_overlap", "double")
    found = None
    for items in _slices(benchmark, item_col, item_text_col):
        index = BenchmarkIndex(items)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, item, *scores = [*zip(*index.leaks(batch.column(1).to_pylist()))] or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, item_type),
                     *(pa.array(x, pa.float64()) for x in scores)], names)

        names = schema.names
        item_type = to_arrow_type(benchmark.schema[item_col].dataType)
        part = docs.select(key_col, text_col).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    tagged = docs.withColumn("_tag", row_tag(docs))
    leaks = benchmark_leaks(tagged, benchmark, "_tag", text_col).select("_tag").distinct()
    return tagged.join(leaks, "_tag", "left_anti").drop("_tag")


def decontamination_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"),
                           spark.read.parquet(f"{base_dir}/benchmark.parquet"))
