"""The sets that overlap most with each set, exactly.

Sets are compared in tiles: two blocks of sets and, for each member, which sets
of either block it is in.  A task reads a tile's members as a stream and keeps
only the counts of the tile, so a member of very many sets adds to counts and
never becomes a row for each pair.  Only the best ``k`` of each set leave a
tile.

Blocks hold sets of similar size.  Two sets share at most the smaller one, so
the sizes of two blocks bound how similar their sets can be.  Each block is
first compared with itself; after that, only tiles are read whose bound reaches
the k-th best similarity found so far in one of their blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_lookup
from marquee.operators.ranking import number_rows
from marquee.session import shared_dir

# Sets in a block: a tile's counts take 8 bytes for each pair of sets.
BLOCK_SETS = 1024
# Pairs counted at once.
COUNT_PAIRS = 4_000_000

_BEST = "item long, other long, n_common long, closeness long, n_either long"


def closeness(common: np.ndarray, either: np.ndarray) -> np.ndarray:
    """``common / either`` as a whole number of 2**-60; exact in order and ties up to 2**30 members."""
    whole, rest = np.divmod(common << 30, either)
    return (whole << 30) + (rest << 30) // either


def _pair_codes(left: pa.Array, right: pa.Array, width: int) -> Iterator[np.ndarray]:
    """``left * width + right`` for every pair of places in each row, about ``COUNT_PAIRS`` at a time."""
    a, b = (side.value_lengths().to_numpy().astype(np.int64) for side in (left, right))
    left, right = left.flatten().to_numpy().astype(np.int64), right.flatten().to_numpy().astype(np.int64)
    a_ends, b_ends, pairs = np.cumsum(a), np.cumsum(b), np.cumsum(a * b)
    begin = 0
    while begin < len(a):
        end = max(int(np.searchsorted(pairs, (pairs[begin - 1] if begin else 0) + COUNT_PAIRS, "right")), begin + 1)
        rows = slice(begin, end)
        own = left[(a_ends[begin] - a[begin]):a_ends[end - 1]]
        # Each place on the left meets all places on the right of its row.
        times = np.repeat(b[rows], a[rows])
        first = np.repeat(b_ends[rows] - b[rows], a[rows])
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        yield np.repeat(own, times) * width + right[np.repeat(first, times) + within]
        begin = end


def _best(counts: np.ndarray, ids: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, k: int) -> list[np.ndarray]:
    """The k best columns for each row of a tile's counts."""
    either = sizes[:, None] + other_sizes - counts
    close = np.where(ids[:, None] == others, 0, closeness(counts, either))
    least = np.partition(close, -k, axis=1)[:, -k, None] if close.shape[1] > k else 0
    row, column = np.nonzero((close > 0) & (close >= least))
    order = np.lexsort((others[column], -close[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[place < k], column[place < k]
    return [ids[row], others[column], counts[row, column], close[row, column], either[row, column]]


def _compare(k: int, width: int):
    """Count each tile of a stream sorted by tile, in which a tile's sets come before its members."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = counts = sets = None

        def found() -> Iterator[pa.RecordBatch]:
            if tile is None:
                return
            (ids, sizes), (others, other_sizes) = sets
            table = counts.reshape(width, width)[:len(ids), :len(others)]
            sides = [_best(table, ids, sizes, others, other_sizes, k)]
            if tile[0] != tile[1]:
                sides.append(_best(table.T, others, other_sizes, ids, sizes, k))
            for columns in sides:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "other", "n_common", "closeness", "n_either"])

        for batch in batches:
            a, b = (batch.column(n).to_numpy() for n in ("a", "b"))
            cuts = [0, *(np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if (a[begin], b[begin]) != tile:
                    yield from found()
                    tile, counts = (a[begin], b[begin]), np.zeros(width * width, np.int64)
                    sets = [[np.array([s[f] for s in part.column(n)[0].as_py()], np.int64) for f in ("item", "size")] for n in ("sets_a", "sets_b")]
                    part = part.slice(1)
                if part.num_rows:
                    for codes in _pair_codes(part.column("left"), part.column("right"), width):
                        counts += np.bincount(codes, minlength=len(counts))
        yield from found()
    return compare


def top_overlaps(sets: DataFrame, item: str, member: str, k: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """For each ``item``, the ``k`` others whose members overlap most with its own.

    ``sets`` has a row for each ``member`` of an ``item``; repeats count once
    and rows with a null are passed over.  Similarity is the number of common
    members divided by the number of members in either set, compared as exact
    fractions, ties to the smaller id; others without a common member are left
    out.  Columns: ``item, other, n_common, similarity, position``.

    The driver receives a row for each block of ``block_sets`` items.
    """
    shared_dir(sets.sparkSession)
    pairs = sets.select(F.col(item).cast("long").alias("item"), F.col(member).alias("member")).dropna().distinct().checkpoint()
    sizes = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    placed = number_rows(sizes, [F.col("size"), F.col("item")], "place").select(
        "item", "size", F.floor((F.col("place") - 1) / block_sets).cast("int").alias("block"), ((F.col("place") - 1) % block_sets).cast("int").alias("slot")).checkpoint()
    blocks = placed.groupBy("block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "item", "size"))), lambda s: F.struct(s["item"].alias("item"), s["size"].alias("size"))).alias("sets")).checkpoint()
    # A member has at most one row in each block, with at most ``block_sets`` places.
    seen = join_lookup(pairs, placed.select("item", "block", "slot"), "item").groupBy("member", "block").agg(F.collect_list("slot").alias("slots")).checkpoint()

    def compared(tiles: list[tuple[int, int]]) -> DataFrame:
        wanted = sets.sparkSession.createDataFrame(tiles, "a int, b int")
        sides = [seen.select("member", F.col("block").alias(n), F.col("slots").alias(s)) for n, s in (("a", "left"), ("b", "right"))]
        if all(a == b for a, b in tiles):
            met = sides[0].select("a", F.col("a").alias("b"), "left", F.col("left").alias("right"))
        else:
            met = join_lookup(sides[0].join(sides[1].hint("merge"), "member").where("a < b"), wanted, ["a", "b"], "left_semi").select("a", "b", "left", "right")
        heads = wanted.join(blocks.toDF("a", "sets_a").hint("merge"), "a").join(blocks.toDF("b", "sets_b").hint("merge"), "b")
        rows = heads.select("a", "b", F.lit(0).alias("kind"), "sets_a", "sets_b").unionByName(met.withColumn("kind", F.lit(1)), allowMissingColumns=True)
        return rows.repartition("a", "b").sortWithinPartitions("a", "b", "kind").mapInArrow(_compare(k, block_sets), _BEST).checkpoint()

    bounds = placed.groupBy("block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    numbers = [b for b, in blocks.select("block").collect()]
    if not numbers:
        best = sets.sparkSession.createDataFrame([], _BEST)
    else:
        best = compared([(b, b) for b in numbers])
        kth = placed.join(best.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("closeness").alias("kth")).hint("merge"), "item", "left")
        kth = kth.groupBy("block").agg(F.min(F.when(F.col("n") >= k, F.col("kth")).otherwise(0)).alias("kth"))
        known = sorted(tuple(r) for r in bounds.join(kth.hint("merge"), "block").select("block", "least", "most", "kth").collect())
        tiles = [(a, b) for a, _, most, own in known for b, least, _, other in known
                 if a < b and (most >= least or int(closeness(np.int64(most), np.int64(least))) >= min(own, other))]
        if tiles:
            best = best.union(compared(tiles))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("closeness"), "other"))
    return best.withColumn("position", place.cast("long")).where(F.col("position") <= k).select(
        "item", "other", "n_common", (F.col("n_common") / F.col("n_either")).alias("similarity"), "position")
