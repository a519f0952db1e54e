"""Near-duplicate groups, repeated passages and benchmark leaks against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm.components import connected_components
from tillroll.llm.decontamination import BenchmarkIndex, benchmark_leaks, drop_contaminated, words_of
from tillroll.llm.simhash_dedup import fingerprint_links, keep_one_per_group, near_duplicate_groups, simhash, star_roots
from tillroll.llm.suffix_dedup import drop_repeated_passages, repeated_passages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root string, fp string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def frame(spark, rows):
    """Documents with two more columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in rows], DOCS)


def groups_by_force(prints: list[int], max_bits: int = 3) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def near_prints(n: int) -> list[int]:
    rng = random.Random(1)
    prints = [rng.getrandbits(64)]
    while len(prints) < n:
        base = rng.choice(prints) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(1, 4)):
            base ^= 1 << rng.randrange(64)
        prints.append(base)
    return [p - (1 << 64) if p >> 63 else p for p in dict.fromkeys(prints)]


def same_partition(a, b) -> bool:
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_star_roots_find_all_linked_groups():
    prints = near_prints(300)
    assert same_partition(star_roots(np.array(prints)).tolist(), groups_by_force(prints))


def test_links_survive_splitting_of_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.simhash_dedup.PART_ROWS", 7)
    prints = near_prints(200)
    edges = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    root = {r.node: r.root for r in connected_components(edges).collect()}
    assert same_partition([root.get(p, p) for p in prints], groups_by_force(prints))


def test_components_of_a_long_chain_and_no_edges(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "x long, y long")
    assert {r.node: r.root for r in connected_components(chain).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(chain.where("x < 0")).count() == 0


def test_near_duplicate_groups_of_odd_rows(spark):
    long = words(2, 400)
    near = long[:200] + ["edit"] + long[201:]
    rows = [(5, " ".join(long)), (3, " ".join(near)), (3, " ".join(near)), (9, None), (8, ""), (7, "two words"), (None, "TWO  words")]
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    linked = (simhash(rows[0][1]) ^ simhash(rows[1][1])) & ((1 << 64) - 1)
    assert got == {(5, 3 if linked.bit_count() <= 3 else 5), (3, 3), (9, 8), (8, 8), (7, 7), (None, 7)}
    kept = keep_one_per_group(frame(spark, rows))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got})
    assert near_duplicate_groups(frame(spark, rows).where("false")).count() == keep_one_per_group(frame(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("length, found", [(49, False), (50, True), (51, True), (130, True)])
def test_repeated_passages_have_exact_ends(spark, length, found):
    shared = words(3, length)
    rows = [(i, " ".join([*words(10 + i, 20 * i), *shared, *words(50 + i, 40)])) for i in (1, 2, 3)]
    rows += [(4, None), (5, ""), (6, "\n ".join(words(9, 300)))]
    got = {(r.doc_id, r.first_word, r.last_word, r.copy) for r in repeated_passages(frame(spark, rows)).collect()}
    assert got == ({(i, 20 * i, 20 * i + length - 1, i > 1) for i in (1, 2, 3)} if found else set())


def test_cutting_leaves_each_passage_once(spark):
    shared, own = words(4, 80), words(5, 30)
    rows = [(1, " ".join(shared)), (2, "\t".join(own) + "\n" + "\n".join(shared) + " end é"), (3, " ".join(shared)), (4, None), (5, "short")]
    docs = frame(spark, rows + [(5, "short")])
    got = sorted((r.doc_id, r.text, r.n_chars) for r in drop_repeated_passages(docs).collect() if r.text is not None)
    rest = "\t".join(own) + "\n end é"
    assert got == [(1, rows[0][1], len(rows[0][1])), (2, rest, len(rest)), (5, "short", 5), (5, "short", 5)]
    assert drop_repeated_passages(docs).count() == 5
    assert drop_repeated_passages(docs.where("false")).count() == 0


def passages_by_force(texts: dict, length: int = 50) -> set:
    """Every window of every document compared with all others; overlapping ones merge."""
    places: dict = {}
    for i, text in texts.items():
        for at in range(len(text) - length + 1):
            places.setdefault(tuple(text[at:at + length]), []).append((i, at))
    marks = {(i, i != min(p)[0], at) for p in places.values() if len({i for i, _ in p}) > 1 for i, at in p}
    found, last = [], None
    for i, copy, at in sorted(marks):
        if last and last[:2] == (i, copy) and at - last[2] < length:
            found[-1] = (i, found[-1][1], at + length - 1, copy)
        else:
            found.append((i, at, at + length - 1, copy))
        last = (i, copy, at)
    return set(found)


def test_repeated_passages_equal_a_search_of_all_windows(spark):
    rng = random.Random(12)
    pool = [words(100 + i, 150) for i in range(6)]
    texts = {}
    for i in range(40):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source, start = rng.choice(pool), rng.randrange(100)
            parts += source[start:start + rng.randint(20, 110)] + (words(rng.random(), rng.randint(0, 9)) if rng.random() < 0.6 else [])
        texts[i] = parts
    found = repeated_passages(frame(spark, [(i, " ".join(t)) for i, t in texts.items()])).collect()
    want = passages_by_force(texts)
    assert {(r.doc_id, r.first_word, r.last_word, r.copy) for r in found} == want and len(found) == len(want) > 40


def test_passages_that_touch_stay_apart(spark):
    one, two = words(30, 50), words(31, 50)
    rows = [(1, " ".join(one)), (2, " ".join(two)), (3, " ".join(one + two)), (4, " ".join(words(32, 60) * 2))]
    found = {(r.doc_id, r.first_word, r.last_word, r.copy) for r in repeated_passages(frame(spark, rows)).collect()}
    assert found == {(1, 0, 49, False), (2, 0, 49, False), (3, 0, 49, True), (3, 50, 99, True)}


def test_text_ids_and_copies_that_end_in_white_space(spark):
    shared = " ".join(words(33, 70))
    docs = spark.createDataFrame([("b", shared + " \n"), ("a", shared), ("c", " own " + shared), (None, "\n\t"), (None, None)], "doc_id string, text string")
    assert {(r.doc_id, r.copy) for r in repeated_passages(docs).collect()} == {("a", False), ("b", True), ("c", True)}
    assert {tuple(r) for r in drop_repeated_passages(docs).collect()} == {("a", shared), ("c", " own "), (None, "\n\t"), (None, None)}


def test_search_returns_all_items_above_the_threshold():
    rng = random.Random(6)
    vocabulary = words(7, 150)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(8, 40)))) for i in range(120)]
    index = BenchmarkIndex(items, min_score=0.35)
    for _ in range(40):
        terms = np.unique([index.terms[w] for w in rng.choices(vocabulary, k=45) if w in index.terms])
        scores = {}
        for t in terms:
            for item, gain in zip(index.items[t], index.gains[t]):
                scores[item] = scores.get(item, 0) + gain
        want = {i: round(s, 9) for i, s in scores.items() if s >= 0.35}
        assert {i: round(s, 9) for i, s in index.search(terms)} == want
        passage = np.array([*terms, *[-1] * index.stride])
        assert not want or 0 in index.candidate_passages(passage)


def test_leaks_in_odd_rows(spark):
    question, answer = " ".join(words(20, 25)), " ".join(words(21, 6))
    benchmark = spark.createDataFrame([(1, f"{question}. {answer}."), (2, None), (3, "!?"), (1, f"{question}. {answer}.")], "item_id long, text string")
    filler = " ".join(words(22, 900))
    rows = [(1, f"{filler} {question.upper()}\n{answer} {filler}"), (2, f"{filler} {question} {filler}"), (3, filler), (4, None), (5, ""),
            (1, f"{filler} {question.upper()}\n{answer} {filler}")]
    docs = frame(spark, rows)
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()] == [(1, 1), (1, 1)]
    kept = drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5] and kept.columns == docs.columns
    assert drop_contaminated(docs, benchmark.where("false")).count() == len(rows)
    short = benchmark.selectExpr("cast(item_id as smallint) as item_id", "text")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, short).collect()] == [(1, 1), (1, 1)]
    assert words_of(None) == []
