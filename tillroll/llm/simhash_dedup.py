"""Near-duplicate groups by SimHash, searched with tables of distances to reference fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most ``max_bits``
bits. Linked fingerprints agree on some blocks of bits, so fingerprints only meet inside
buckets of equal blocks. Inside a bucket each fingerprint has a row of precomputed distances
to reference fingerprints: if one coordinate of two rows differs by more than ``max_bits``,
the pair cannot be linked (triangle inequality) and is discarded. The survivors are verified
bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shared import cut_lineage, row_tag

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Reference fingerprints whose distances form a row of the table.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}".encode()) for i in range(24)], dtype=np.uint64)
#: Fingerprints compared in one task at a time; larger buckets are split into pairs of parts.
PART_ROWS = 4096


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the whole text; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space. A text shorter than one
    shingle counts as a single shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a bigint column."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return fingerprint(text)


def star_roots(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint, a fixed member of its linked group within this array (itself if alone)."""
    prints = np.asarray(fingerprints, np.int64).view(np.uint64)
    roots = prints.copy()
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    left = np.argsort(prints, kind="stable")
    while len(left) > 1:
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            at = queue.pop()
            near = np.flatnonzero(np.abs(table[left] - table[at]).max(axis=1) <= max_bits)
            near = near[np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits]
            if len(near):
                found = left[near]
                roots[found] = prints[start]
                queue.extend(found)
                left = np.delete(left, near)
    return roots.view(np.int64)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of three blocks each: prints within ``max_bits`` bits agree under at least one of them."""
    n = max_bits + 3
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Each bucket yields a star per linked group, not all its pairs. A crowded bucket is cut into
    parts, and every pair of parts is compared in a row of its own, so no task holds a whole
    crowded bucket and no link is lost.
    """
    masks = _block_masks(max_bits)
    keyed = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("k")).select("fp", "k.mask", "k.bits")
    shared = keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    tiles = (keyed.join(shared, ["mask", "bits"])
             .withColumn("parts", F.ceil(F.col("n") / PART_ROWS)).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .groupBy(F.concat_ws(":", "mask", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
             .agg(F.collect_list("fp").alias("fps")))

    @F.pandas_udf("array<bigint>")
    def roots(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: star_roots(g, max_bits))

    pairs = tiles.select(F.explode(F.arrays_zip("fps", roots("fps").alias("roots"))).alias("p"))
    return pairs.select(F.col("p.fps").alias("a"), F.col("p.roots").alias("b")).where("a != b").distinct()


def _grouped_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp, root``: the linked group of every distinct fingerprint."""
    distinct = prints.select("fp").distinct()
    roots = connected_components(fingerprint_links(distinct, max_bits))
    return (distinct.join(roots, distinct.fp == roots.node, "left")
            .select("fp", F.coalesce("root", "fp").alias("root")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    NULL and empty texts have fingerprint 0 and are linked like any other; repeated rows stay
    repeated; NULL ids never name a group unless no member has an id.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("_id"), with_fingerprint(F.col(text_col), shingle_words).alias("fp")))
    groups = _grouped_prints(prints, max_bits)
    smallest = prints.groupBy("fp").agg(F.min("_id").alias("low"))
    members = groups.join(smallest, "fp")
    named = members.groupBy("root").agg(F.min("low").alias("component_id"))
    names = members.join(named, "root").select("fp", "component_id")
    return prints.join(names, "fp").select(F.col("_id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Ids tie by row content, and rows equal in all columns count once.
    """
    tagged = docs.withColumn("_tag", row_tag(docs))
    prints = cut_lineage(tagged.select(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "_tag").alias("row"),
                                       with_fingerprint(F.col(text_col), shingle_words).alias("fp")))
    kept = (_grouped_prints(prints, max_bits).join(prints.groupBy("fp").agg(F.min("row").alias("row")), "fp")
            .groupBy("root").agg(F.min("row").alias("row"))
            .select(F.col("row._tag").alias("_tag")))
    return tagged.join(kept, "_tag").dropDuplicates(["_tag"]).drop("_tag")


def simhash_near_dedup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
