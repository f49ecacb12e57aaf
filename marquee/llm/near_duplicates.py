"""Groups of near-duplicate documents, by the similarity of their word shingles.

MinHash signatures are cut into bands; documents that agree on a band are
candidates.  A candidate pair's signatures are compared batch by batch: after
each batch the posterior probability that the pair is similar enough is
bounded, and hopeless pairs are dropped at a chosen miss probability.
Survivors are confirmed on their full shingle sets.

Documents with equal shingle sets count as one from the start.  Within a band,
documents are first compared with two centres only, which joins large groups
of near copies in one go.  What links remain are between documents that share
a band but no group yet.  Those are found by their rarest shingles: similar
sets share one of the first few in order of rarity, while copies with many
edits of their own have nothing but unique ones there.  So no link between
groups is lost and no group is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import store, text_pieces
from marquee.llm.components import components
from marquee.llm.words import mix, run_prints, runs_within, word_prints
from marquee.operators.joins import join_lookup

BANDS, BAND_ROWS = 26, 5
HASHES = BANDS * BAND_ROWS
# Probability of dropping a similar pair at one comparison of signatures.
MISS = 1e-6

_FACTORS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1) | np.uint32(1)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text, and where each text's begin (n + 1 offsets).

    A text with fewer words than ``length``, but not none, has one shingle.
    """
    words, first = word_prints(texts, fold_case=True)
    at, text = runs_within(first, length)
    prints = run_prints(words, length)[at]
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = [run_prints(words[first[k]:first[k + 1]], counts[k])[0] + np.uint64(counts[k]) for k in short]
        text, prints = np.r_[text, short], np.r_[prints, np.array(whole, np.uint64)]
        order = np.argsort(text, kind="stable")
        text, prints = text[order], prints[order]
    cuts = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(cuts, cuts[1:]):
        prints[a:b].sort()
    new = np.r_[True, (prints[1:] != prints[:-1]) | (text[1:] != text[:-1])][:len(prints)]
    return prints[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(prints: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash signatures of the sets that begin at ``starts``."""
    low, high = prints.astype(np.uint32), (prints >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), HASHES), np.uint32)
    for k in range(HASHES if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[0, k] + high * _FACTORS[1, k], starts)
    return out


def _sketching(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, 1):
            prints, cuts = shingle_sets(piece.column(1), length)
            sizes = np.diff(cuts)
            filled = sizes > 0
            starts = cuts[:-1][filled]
            sums = np.zeros((2, len(sizes)), np.uint64)
            packed = np.full(len(sizes), b"", object)
            if len(starts):
                sums[0, filled] = np.add.reduceat(prints, starts)
                sums[1, filled] = np.add.reduceat(mix(prints ^ np.uint64(0x2545F4914F6CDD1D)), starts)
                packed[filled] = [s.tobytes() for s in signatures(prints, starts)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(sizes.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return sketch


def _band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for k in range(BAND_ROWS):
                buckets = mix(buckets * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            ids = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel().view(np.int64)), pa.array(ids)], ["bucket", "doc_id"])


def _packing(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, 1):
            prints, cuts = shingle_sets(piece.column(1), length)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array([prints[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["doc_id", "shingles"])
    return pack


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal hashes out of ``compared`` that leave a similar pair likelier than ``miss``.

    With a uniform prior, the similarity exceeds the threshold after m matches
    with the probability that m or fewer of compared + 1 draws succeed.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _pruning(threshold: float, miss: float):
    steps = [(n, least_matches(n, threshold, miss)) for n in range(BANDS, HASHES + 1, BANDS)]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, HASHES) for k in (2, 3))
            alive, matches, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for n, least in steps:
                matches[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            yield batch.select([0, 1]).take(pa.array(alive))
    return prune


def _confirming(share: int, of: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for k, (left, right) in enumerate(zip(batch.column(2), batch.column(3))):
                a, b = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                both = np.intersect1d(a, b, assume_unique=True).size
                if of * both >= share * (len(a) + len(b) - both):
                    good.append(k)
            yield batch.select([0, 1]).take(pa.array(good, pa.int64()))
    return confirm


def _with_both(pairs: DataFrame, profiles: DataFrame, column: str) -> DataFrame:
    for end in ("a", "b"):
        side = profiles.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}"))
        pairs = pairs.join(side.hint("merge"), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            prints = np.frombuffer(packed.as_py(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(prints), doc_id)), pa.array(np.full(len(prints), len(prints))), pa.array(prints)], ["doc_id", "size", "shingle"])


def pairs_by_rare_shingles(sets: DataFrame, docs: DataFrame, share: int, of: int) -> DataFrame:
    """Pairs ``a < b`` from different groups that may be similar, found by their rarest shingles.

    ``docs`` has ``doc_id``, its group ``g`` and ``outside``; one document of
    every pair is outside.  No similar pair is missed: its sets share a shingle
    in their prefixes, and at the first such shingle enough can still follow.
    """
    rows = join_lookup(sets, docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", "shingles") \
        .mapInArrow(_unpack, "doc_id long, size long, shingle long")
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by"))
    rarity = Window.partitionBy("doc_id").orderBy("held_by", "shingle")
    prefixes = (rows.join(counts.hint("merge"), "shingle").withColumn("place", F.row_number().over(rarity))
                .where(f"place <= size - ceil({share} * size / {of}) + 1 AND held_by > 1"))
    prefixes = store(prefixes.join(docs.hint("merge"), "doc_id").select("shingle", "doc_id", "size", "place", "g", "outside"), "rare-shingles")
    left = prefixes.where("outside").drop("outside").toDF("shingle", "x", "size_x", "place_x", "gx")
    return (left.join(prefixes.hint("merge"), "shingle")
            .where(f"g <> gx AND {of} * least(size, size_x) >= {share} * greatest(size, size_x) AND "
                   f"{share + of} * (1 + least(size - place, size_x - place_x)) >= {share} * (size + size_x)")
            .select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, share: int = 80, of: int = 100, miss: float = MISS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, n_shingles, component_id``.

    Words stand between ASCII white space, A-Z in lower case.  Two documents
    are linked when ``of * shared shingles >= share * all their shingles``;
    ``component_id`` is the smallest id reachable over links.  Documents
    without words are alone.  Rows without an id are left out; rows that repeat
    an id get a row each; other columns are not read.
    """
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    sketches = store(pairs.mapInArrow(_sketching(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "sketches")
    classes = store(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "shingle-sets")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    single = join_lookup(sketches.where("n_shingles > 0"), firsts, "doc_id", "left_semi")

    buckets = single.select("doc_id", "signature").mapInArrow(_band, "bucket long, doc_id long")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    crowded = store(buckets.join(shared.hint("merge"), "bucket"), "crowded-bands")
    involved = store(crowded.select("doc_id").distinct(), "candidates")
    profiles = join_lookup(sketches.select("doc_id", "signature"), involved, "doc_id", "left_semi")
    sets = store(join_lookup(pairs, involved, "doc_id", "left_semi").select("doc_id", "text")
                 .mapInArrow(_packing(shingle_words), "doc_id long, shingles binary"), "candidate-sets")

    def confirmed(candidates: DataFrame) -> DataFrame:
        likely = _with_both(candidates, profiles, "signature").mapInArrow(_pruning(share / of, miss), "a long, b long")
        return store(_with_both(store(likely, "likely-pairs"), sets, "shingles").mapInArrow(_confirming(share, of), "a long, b long"), "links")

    # First round: two centres for each band, its smallest id and one drawn by hash.
    centres = crowded.groupBy("bucket").agg(F.min("doc_id").alias("c1"), F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("c2"))
    stars = store(crowded.join(centres.hint("merge"), "bucket").select("doc_id", F.explode(F.array("c1", "c2")).alias("c")).where("doc_id <> c")
             .select(F.least("doc_id", "c").alias("a"), F.greatest("doc_id", "c").alias("b")).distinct(), "centre-pairs")
    links = confirmed(stars)

    # Second round: documents that share a band but no group.  Of each pair, one is outside the band's largest group.
    groups = components(links).withColumnRenamed("node", "doc_id")
    placed = store(crowded.join(groups.hint("merge"), "doc_id", "left")
                   .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("g")), "placed")
    sizes = placed.groupBy("bucket", "g").agg(F.count(F.lit(1)).alias("n"))
    split = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "g")).alias("largest"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("bucket", F.col("largest.g").alias("largest")))
    mixed = (placed.join(split.hint("merge"), "bucket").groupBy("doc_id", "g")
             .agg(F.max(F.col("g") != F.col("largest")).alias("outside")))
    across = pairs_by_rare_shingles(sets, store(mixed, "mixed-bands"), share, of).join(stars.hint("merge"), ["a", "b"], "left_anti")
    more = confirmed(across)
    final = components(links.union(more)).select(F.col("node").alias("first_id"), "component")

    named = store(classes.join(final.hint("merge"), "first_id", "left")
                  .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component")), "named-sets")
    found = join_lookup(sketches.select("doc_id", "n_shingles", "set_a", "set_b"), named, ["set_a", "set_b"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))
