"""Lexical search against scores worked out one by one, on small made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest

from tillroll.llm import lexical_search
from tillroll.llm.lexical_search import search_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_force(docs, items, best: int = 20) -> list[tuple]:
    split = [(i, lowered(t)) for i, t in docs]
    n_docs, n_words = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = []
    for item, text in set(items):
        scores = []
        for i, terms in split:
            score = 0
            for term in lowered(text):
                tf, df = terms.count(term), sum(term in t for _, t in split)
                if tf:
                    m = 100 - 25 + 25 * len(terms) * n_docs // n_words
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items, kind: str = "long") -> list[tuple]:
    found = search_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], f"doc_id {kind}, text string, score int").repartition(3),
                             spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted((tuple(r) for r in found.collect()), key=str)


def made_up(n: int) -> tuple[list, list]:
    rng = random.Random(5)
    pool = ["the", "Of", "ünd", "x1", *(f"w{i}" for i in range(60))]
    chances = [40, 30, 20, 10, *(20 / (i + 1) for i in range(60))]
    docs = [(i, " ".join(rng.choices(pool, chances, k=rng.randint(0, 60)))) for i in range(n)]
    items = [(f"q{i}", ", ".join(rng.choices(pool, k=rng.randint(1, 15)))) for i in range(12)]
    return docs, items


def test_terms():
    assert [t.decode() for t in terms_of("Ab-c9_É{é}\x7f\tx' ")] == ["ab", "c9", "É", "é", "x"]


@pytest.mark.parametrize("short, stretch, shard, portion", [(2048, 2048, 1 << 14, 1 << 24), (40, 16, 1 << 14, 1 << 24), (0, 8, 50, 300)])
def test_equals_scores_worked_out_one_by_one(spark, monkeypatch, short, stretch, shard, portion):
    for name, value in {"SHORT_POSTINGS": short, "STRETCH": stretch, "SHARD_DOCS": shard, "PASS_CHARS": portion}.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = made_up(300)
    docs += [(1000 + i, docs[i][1]) for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (None, docs[3][1]), docs[4], docs[4]]
    items += [items[0], ("q0", "w1 w1 the"), (None, "w2"), ("none", None), ("unknown", "zebra"), ("common", "the the of")]
    assert ranked(spark, docs, items) == ranked_by_force(docs, items)


def test_text_ids_and_empty_tables(spark):
    docs, items = made_up(30)
    named = [(f"d{i}", t) for i, t in docs]
    assert ranked(spark, named, items, "string") == ranked_by_force(named, items)
    assert ranked(spark, [], items) == [] and ranked(spark, docs, []) == []
