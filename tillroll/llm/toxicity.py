"""Toxic documents by multiple-instance learning over sentences.

Only whole documents are labelled, yet a few sentences make a document toxic. Each sentence
gets a probability from its words and their beginnings, so that inflected and compound forms count too;
the document is toxic if any sentence is (noisy-or): ``1 - product(1 - p)``. Training the word weights
through that formula shifts the blame to the sentences that explain the labels, which then point at the
offending places. Every sentence is scored, but only the ``COUNTED`` most suspicious ones enter the product,
or else the small doubts about thousands of harmless sentences would add up in a very long text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language_id import is_held_out
from tillroll.llm.shared import cut_lineage, drawn

#: Bounds of the training sample: documents per label, and characters of a document that may be in it.
SAMPLE_PER_LABEL = 2500
SAMPLE_CHARS = 20_000
#: Words that occur in fewer sampled documents carry no weight.
MIN_DOCS = 5
TOXIC_SCORE = 0.7
#: Lengths of the word beginnings that carry weights of their own.
STEMS = range(4, 7)
#: With 8, a text whose sentences are all below 0.1 stays below 0.57, however long it is.
COUNTED = 8
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence, cut at full stops, exclamation and question marks and line ends."""
    return [m.span() for m in _SENTENCE.finditer(text)]


def word_features(word: str) -> list[str]:
    """The lower-cased word and its beginnings, which end in a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


def features_of(text: str) -> set[str]:
    return {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings and the bias of a sentence, all in log-odds."""

    bias: float = -8.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and its offending sentences.

        A sentence offends if it is toxic by itself more likely than not. Texts without words
        score as one sentence without known words.
        """
        text = text or ""
        odds_of, offending = [], []
        for start, end in sentences(text) or [(0, 0)]:
            odds = self.bias + math.fsum(self.weights.get(f, 0.0) for f in features_of(text[start:end]))
            odds_of.append(odds)
            if odds > 0:
                offending.append({"start": start, "end": end, "score": float(1 / (1 + np.exp(-odds)))})
        return float(-np.expm1(-np.logaddexp(0, nlargest(COUNTED, odds_of)).sum())), offending


def fit_toxicity_model(texts: list[str], toxic: list[int], epochs: int = 10, rate: float = 1.0,
                       shrink: float = 2e-3) -> ToxicityModel:
    """Stochastic gradient descent on the noisy-or likelihood of the document labels."""
    if not any(toxic):
        return ToxicityModel()
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        counts[label].update(features_of(text))
    index = {w: i for i, w in enumerate(sorted(w for w, n in (counts[0] + counts[1]).items() if n >= MIN_DOCS))}
    docs = []
    for text, label in zip(texts, toxic):
        found = [sorted(index[f] for f in features_of(text[a:b]) if f in index) for a, b in sentences(text)]
        found = [np.array(s, np.int32) for s in found if s]
        if found:
            docs.append((np.concatenate(found), np.repeat(np.arange(len(found), dtype=np.int32), [len(s) for s in found]), len(found), label))
    # Start from how much more often toxic than other documents hold a word.
    calm_docs, toxic_docs = toxic.count(0) + 1, toxic.count(1) + 1
    weights = np.array([np.log((counts[1][w] + 0.5) / toxic_docs) - np.log((counts[0][w] + 0.5) / calm_docs) for w in index])
    bias, squares = -5.0, np.full(len(index), 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            words, of, n, label = docs[i]
            odds = np.clip(bias + np.bincount(of, weights[words], n), -30, 30)
            p = 1 / (1 + np.exp(-odds))
            doc = min(max(-np.expm1(np.log1p(-p * (1 - 1e-12)).sum()), 1e-9), 1 - 1e-9)
            # Each sentence's share of the slope of the document's log-likelihood.
            slope = p * ((1 - doc) / doc if label else -1.0)
            used, at = np.unique(words, return_inverse=True)
            step = np.bincount(at, slope[of])
            squares[used] += step ** 2
            pace = rate / np.sqrt(squares[used])
            moved = weights[used] + pace * step
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - pace * shrink, 0)
            bias = min(-3.0, bias + 0.002 * float(slope.sum()))
    return ToxicityModel(float(bias), {w: float(weights[i]) for w, i in index.items() if abs(weights[i]) > 0.05})


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``SAMPLE_PER_LABEL`` texts of each label, with up to ``SAMPLE_CHARS`` characters.

    ``labels`` has the id and 0 or 1. The sample is drawn by a hash of the text, so copies count once and
    reruns train the same model. Only ids and hashes meet the labels; texts are read for the drawn sample
    alone. Rows without an id, label or text are left out.
    """
    short = docs.where(F.length(text_col).between(1, SAMPLE_CHARS)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    labelled = cut_lineage(short.select("id", "draw").join(marks, "id").select("draw", "toxic"))
    sample = {label: {r.draw for r in drawn(labelled.where(F.col("toxic") == label), "draw", SAMPLE_PER_LABEL).collect()}
              for label in (0, 1)}
    chosen = docs.sparkSession.createDataFrame([(d,) for d in sorted(sample[0] | sample[1])], "draw bigint")
    texts = short.join(F.broadcast(chosen), "draw").groupBy("draw").agg(F.min("text").alias("text")).orderBy("draw").collect()
    rows = [(r.text, label) for label in (0, 1) for r in texts if r.draw in sample[label]]
    return fit_toxicity_model([text for text, _ in rows], [label for _, label in rows])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct ``score, offending`` for a text column, read whole; NULL counts as empty text."""
    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "offending"])
    return score(text)


def toxicity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity_model(docs.where(~is_held_out("doc_id")), labels)
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), toxicity_of(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"),
                         (F.col("t.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "t.offending")
