"""Language identification by averaged hashed subword embeddings and a linear softmax.

Every run of 2 to 4 bytes of the lower-cased words is hashed to an embedding; a document is
the mean of its embeddings, and a linear layer with softmax names the language. Embeddings
and layer are trained together by stochastic gradient descent on a bounded sample of every
language. A held-back part of the sample calibrates the confidence.

The softmax only compares the learned languages, so it is sure of texts in other languages too.
A document is therefore rejected if it fits none of them. Its fit is the mean log-probability of
its runs in a language. Each language's level lies between the fit of its own texts and that of the other
languages' texts, which stand for languages that were not learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
#: Bounds of the training sample: documents of each language (about), and characters of a document that may be in it.
SAMPLE_PER_LANGUAGE = 750
SAMPLE_CHARS = 20_000
#: Share of known-language documents that the calibrated rejection may lose.
REJECTED_SHARE = 0.001
#: Share of another language's texts that the level is to reject where the two can be told apart.
FOREIGN_SHARE = 0.99
#: Part of a language's run probabilities that is spread over all runs, seen or not.
_UNSEEN = 0.1
#: Digits, signs and spaces say nothing about the language; they only part words.
_PARTED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def subword_buckets(text: str) -> np.ndarray:
    """Hash buckets of all byte runs of length 2 to 4 of the lower-cased words, with repeats."""
    words = b" ".join(text.lower().encode().translate(_PARTED).split())
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    runs, found = data, []
    for n in (2, 3, 4):
        runs = runs[:-1] * np.uint32(0x01000193) ^ data[n - 1:]
        if len(runs):
            mixed = runs * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))
        else:
            break
    return np.concatenate(found)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _run_fit(runs: np.ndarray) -> np.ndarray:
    """Log-probability of every bucket from the weight of each bucket (last axis) in a language's texts."""
    share = runs / np.maximum(runs.sum(axis=-1, keepdims=True), 1e-12)
    return np.log((1 - _UNSEEN) * share + _UNSEEN / BUCKETS)


@dataclass
class LanguageModel:
    """Trained languages, what each bucket adds to their logits and fits, and the calibration.

    As the embeddings are averaged and the layer is linear, both fold into the logits, which are the first half of
    the columns of ``bucket_scores``; the fits are the second half. ``rejected_below`` has the least fit of each language.
    """

    languages: list[str]
    bucket_scores: np.ndarray
    rejected_below: np.ndarray
    sharpness: float = 1.0

    def scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Logits and fits of all languages."""
        total, runs = np.zeros(2 * len(self.languages)), 0
        for i in range(0, len(text), 1 << 17):
            buckets = subword_buckets(text[i:i + (1 << 17)])
            total += np.ones(len(buckets), np.float32) @ self.bucket_scores[buckets]
            runs += len(buckets)
        logits, fits = np.split(total / max(1, runs), 2)
        return logits, fits

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its calibrated probability, and whether the document is rejected."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        logits, fits = self.scores(text)
        odds = _softmax(self.sharpness * logits)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool((fits < self.rejected_below).all())


def _least_fits(own: np.ndarray, fits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Level of each language between its own texts and those of each other language, as if that one were not learned.

    ``own`` has the fits by texts other than the scored one's half of the sample, ``fits`` those by all texts. Where the
    two kinds overlap, the language's own texts are kept. Texts that fit another language better than
    their own label are left out.
    """
    levels = np.empty(fits.shape[1])
    named, near = own.argmax(axis=1), fits.argmax(axis=1)
    for k in range(len(levels)):
        foreign = [np.quantile(fits[rows, k], FOREIGN_SHARE) for m in range(len(levels))
                   if m != k and (rows := (labels == m) & (near == m)).any()]
        above = max([-np.log(BUCKETS), *foreign])
        known = own[(labels == k) & (named == k), k]
        least = np.quantile(known, REJECTED_SHARE) if len(known) else above
        levels[k] = min(least, (least + above) / 2)
    return levels


def fit_language_model(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 20.0) -> LanguageModel:
    """Train on the first nine tenths of each language's rows and calibrate the confidence on the rest.

    Rows of rarer languages are repeated in training, so that every language counts alike.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    labels = np.searchsorted(names, languages)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(names)))
    bags = []
    for text in texts:
        counts = np.bincount(subword_buckets(text), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        bags.append((used, counts[used] / counts.sum()))
    rows = [np.flatnonzero(labels == k) for k in range(len(names))]
    learned = [r[:len(r) - len(r) // 10] for r in rows]
    most = max(map(len, learned))
    balanced = np.concatenate([np.resize(r, most) for r in learned])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(balanced):
            used, share = bags[i]
            mean = share @ embeddings[used]
            error = _softmax(mean @ layer)
            error[labels[i]] -= 1
            back = layer @ error
            layer -= 0.05 * step * np.outer(mean, error)
            embeddings[used] -= step * share[:, None] * back[None, :]

    halves, half = np.zeros((2, len(names), BUCKETS)), np.zeros(len(bags), int)
    for r in rows:
        half[r] = np.arange(len(r)) % 2
    for (used, share), k, h in zip(bags, labels, half):
        halves[h, k, used] += share
    by_half, by_all = _run_fit(halves), _run_fit(halves.sum(axis=0))
    own = np.array([by_half[1 - h][:, used] @ share for (used, share), h in zip(bags, half)])
    fits = np.array([by_all[:, used] @ share for used, share in bags])
    model = LanguageModel(names, np.hstack([embeddings @ layer, by_all.T]).astype(np.float32), _least_fits(own, fits, labels))

    held = np.concatenate([r[len(r) - len(r) // 10:] for r in rows])
    held = held if len(held) else np.arange(len(bags))
    logits = np.array([model.scores(texts[i])[0] for i in held])
    grid = [2.0 ** k for k in range(-3, 6)]
    losses = [-np.log(_softmax(s * logits)[np.arange(len(held)), labels[held]] + 1e-12).mean() for s in grid]
    model.sharpness = grid[int(np.argmin(losses))]
    return model


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``SAMPLE_PER_LANGUAGE`` rows of each language, or all if it has fewer, with 1 to ``SAMPLE_CHARS`` characters.

    The sample is drawn by a hash of the text, so copies count once and reruns train the same model. The hashes are
    spread evenly, so a language's share of them holds the wanted number of rows without sorting any.
    """
    text = F.col(text_col)
    usable = (docs.where(F.col(lang_col).isNotNull() & F.length(text).between(1, SAMPLE_CHARS))
              .select(text.alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text, lang_col).alias("draw")))
    # One row per language, as many as the model has columns.
    sizes = usable.select("lang", "draw").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    within = (F.col("draw") / 2.0 ** 63 + 1) / 2 <= SAMPLE_PER_LANGUAGE / F.col("rows")
    sample = (usable.join(F.broadcast(sizes), "lang").where(within).dropDuplicates(["lang", "draw"])
              .select("text", "lang", "draw").orderBy("draw", "lang").collect())
    return fit_language_model([r.text for r in sample], [r.lang for r in sample])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score, rejected`` for a text column, read whole.

    NULL texts and texts without a letter are ``und`` with score 0 and rejected.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "rejected"])
    return predict(text)


def is_held_out(id_col: str) -> Column:
    """Whether a document belongs to the third of ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_known_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents that the model, trained on their own labels, rejects."""
    model = train_language_model(docs, text_col, lang_col)
    return docs.where(~language_of(F.col(text_col), model)["rejected"])


def language_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train_language_model(docs.where(~is_held_out("doc_id")))
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), language_of(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")
