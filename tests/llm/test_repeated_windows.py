"""Removal of repeated windows against a search by hand on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm.repeated_windows import remove_repeated_windows, window_hashes

DOCS = "doc_id long, text string, id string, shelf string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdé", k=4)) for _ in range(n)]


def cut_by_force(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for i, found in split:
        for at in range(len(found) - length + 1):
            key = tuple(found[at:at + length])
            first[key] = min(first.get(key, np.inf), np.inf if i is None else i)
    out = []
    for i, found in split:
        gone = set()
        for at in range(len(found) - length + 1):
            if first[tuple(found[at:at + length])] < (np.inf if i is None else i):
                gone.update(range(at, at + length))
        kept = b" ".join(w for k, w in enumerate(found) if k not in gone).decode()
        out.append((i, len(found), len(gone), kept))
    return sorted(out, key=str)


def cut(spark, rows, **how) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS).repartition(3)
    found = remove_repeated_windows(docs, **how).collect()
    for r in found:
        assert all(a.last + 1 < b.first for a, b in zip(r.removed, r.removed[1:]))
    return sorted(((r.doc_id, r.n_words, sum(s.last - s.first + 1 for s in r.removed), r.kept) for r in found), key=str)


def test_rolled_hashes_depend_on_the_words_of_each_window_alone():
    text = words(1, 90)
    hashes = window_hashes(" ".join(text))
    assert len(hashes) == 41 and len(set(hashes)) == 41
    for at in (0, 7, 40):
        assert window_hashes("\t".join(text[at:at + 50])).tolist() == [hashes[at]]
    assert not len(window_hashes(" ".join(text[:49]))) and not len(window_hashes(None))


def test_equals_search_by_hand_however_documents_are_dealt(spark):
    rng = random.Random(3)
    pool = [words(seed, 60) for seed in range(6)]
    rows: list[tuple[int | None, str | None]] = []
    for i in rng.sample(range(1000), 40):
        parts = [rng.choice(pool)[rng.randrange(20):][:rng.randint(1, 60)] for _ in range(rng.randint(1, 5))]
        rows.append((i, " ".join(w for p in parts for w in [*p, *words(i, rng.randint(0, 3))])))
    # A repeated row, an id with two texts, rows without id or text, a far id and a long run of one word.
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (None, rows[3][1] + " end"), (None, " ".join(words(99, 30))), (None, " ".join(words(99, 30))),
             (5000, None), (5001, ""), (10 ** 15, rows[4][1]), (7000, "la " * 70), (7001, " la\n" * 40)]
    for shelf_chars in (1 << 23, 900):
        assert cut(spark, rows, length=12, shelf_chars=shelf_chars) == cut_by_force(rows, 12)


def test_shared_passages_stay_only_in_the_smallest_id(spark):
    shared, own = words(1, 50), [words(i, 20) for i in range(2, 5)]
    rows = [(i, " ".join([*own[i][:10], *shared, *own[i][10:]])) for i in range(3)] + [(9, " ".join(shared[1:]))]
    assert [r[2] for r in cut(spark, rows)] == [0, 50, 50, 0]


def test_no_documents(spark):
    assert cut(spark, []) == []
