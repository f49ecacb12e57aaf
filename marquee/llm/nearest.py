"""Exact search for the vectors with the highest inner products.

The data is divided into balls around vectors of a bounded sample, the upper
level of a cover tree; a ball of very many vectors is held in several parts.
The sample also gives every query a first k-th best score, and the query is
sent only to balls in which some vector could reach it.  There, queries and
data are indexed by cover trees and searched together: a pair of nodes is
skipped when no query below the one can gain from any vector below the other.

Data vectors are shuffled once.  How many balls a query visits depends on the
data: few where vectors form clusters, all of them where directions are random,
since no bound can then exclude any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Components of data vectors that a task holds at once, about.
PART_VALUES = 1_280_000
# Vectors in the sample, which the driver and every task hold.
SAMPLE = 4096
# Queries searched together.
QUERY_BATCH = 2_000
LEAF = 256
QUERY_LEAF = 16
# Smaller balls are not worth a node each; their vectors are searched as one leaf.
LEAST_BALL = 16
SHRINK = 1.3

_NONE = np.iinfo(np.int64).max


@dataclass
class _Node:
    rows: np.ndarray
    centre: np.ndarray
    norm: float
    radius: float
    children: list[_Node] = field(default_factory=list)
    bounds: tuple = ()  # the children's centres, norms and radii

    def adopt(self, children: list[_Node]) -> None:
        self.children = children
        self.bounds = tuple(np.array([getattr(c, name) for c in children]) for name in ("centre", "norm", "radius"))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum((left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * (left @ right.T), 0)


def _ball(vectors: np.ndarray, rows: np.ndarray) -> _Node:
    centre = vectors[rows[0]]
    reach = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1).max())
    return _Node(rows, centre, float(np.sqrt((centre ** 2).sum())), float(reach) * (1 + 1e-9))


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF, least: int = LEAST_BALL) -> _Node:
    """Balls around data points, each covered by smaller balls whose centres lie apart.

    Balls of up to ``leaf`` rows are not divided, and rows of balls with fewer
    than ``least`` share one leaf.
    """
    node = _ball(vectors, rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    left, parts = rows, []
    while len(left):
        near = _squared_distances(vectors[left[:128]], vectors[left]) <= (node.radius / SHRINK) ** 2
        free = np.ones(len(left), bool)
        for k, own in enumerate(near):
            if free[k]:
                own &= free
                own[k] = True
                parts.append(left[own])
                free &= ~own
        left = left[free]
    children = [cover_tree(vectors, part, leaf, least) for part in parts if len(part) >= least]
    scattered = [part for part in parts if len(part) < least]
    if children:
        node.adopt(children + ([_ball(vectors, np.concatenate(scattered))] if scattered else []))
    return node


class _Best:
    """The k best vectors of each query so far, ties to smaller ids; only scores from ``least`` on count."""

    def __init__(self, least: np.ndarray, k: int):
        self.k = k
        self.least = least.copy()
        self.scores = np.full((len(least), k), -_NONE)
        self.ids = np.full((len(least), k), _NONE)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, own: np.ndarray) -> None:
        good = (scores >= self.least[rows][:, None]) & (own[:, None] != ids[None, :])
        for k in np.flatnonzero(good.any(axis=1)):
            row = rows[k]
            all_scores = np.r_[self.scores[row], scores[k, good[k]]]
            all_ids = np.r_[self.ids[row], ids[good[k]]]
            if len(all_scores) > 4 * self.k:  # only scores from the k-th on can matter
                keep = all_scores >= np.partition(all_scores, -self.k)[-self.k]
                all_scores, all_ids = all_scores[keep], all_ids[keep]
            order = np.lexsort((all_ids, -all_scores))[:self.k]
            self.scores[row], self.ids[row] = all_scores[order], all_ids[order]
            self.least[row] = max(self.least[row], self.scores[row, -1])


class Index:
    """A cover tree over integer vectors that is searched for the ``k`` best of many queries."""

    def __init__(self, data: np.ndarray, ids: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be among the best, each with k rows at most.
        order = np.argsort(ids, kind="stable")
        data, ids = data[order], ids[order]
        if data.shape[1]:
            same = np.unique(np.ascontiguousarray(data).view(f"V{8 * data.shape[1]}").ravel(), return_inverse=True)[1].ravel()
        else:
            same = np.zeros(len(data), np.int64)
        grouped = np.argsort(same, kind="stable")
        begins = np.searchsorted(same[grouped], same[grouped])
        fresh = np.r_[True, (np.diff(same[grouped]) != 0) | (np.diff(ids[grouped]) != 0)]
        number = np.cumsum(fresh) - 1
        repeat = np.arange(len(data)) - np.flatnonzero(fresh)[number]
        keep = np.sort(grouped[(number - number[begins] <= k) & (repeat < k)])
        data, ids = data[keep], ids[keep]
        self.k, self.data, self.ids = k, data, ids
        self.vectors = data.astype(np.float64)
        self.tree = cover_tree(self.vectors, np.arange(len(data)))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best vectors, its own id left out.

        Places that stay empty have the greatest id.  Vectors that score below
        a query's ``least`` may be passed over.
        """
        top = float(np.abs(queries).max(initial=0)) * float(np.abs(self.data).max(initial=0)) * max(1, queries.shape[1])
        floats = top < 2 ** 53  # floats multiply faster and are exact up to there
        left = queries.astype(np.float64)
        asked, data = (left, self.vectors) if floats else (queries, self.data)
        best = _Best(np.full(len(queries), -_NONE) if least is None else least, self.k)
        norms = np.sqrt((left ** 2).sum(axis=1))
        # A pair has one bound for its queries together or, below the query tree's leaves, one for each.
        stack = [(np.full(len(left), np.inf), cover_tree(left, np.arange(len(left)), QUERY_LEAF, 2), self.tree)]
        while stack:
            bound, q, d = stack.pop()
            if isinstance(q, _Node):
                if bound.max() < best.least[q.rows].min():
                    continue
                if q.children and (not d.children or q.radius > d.radius):
                    pairs = _bound(q.bounds[0] @ d.centre, *q.bounds[1:], d.norm, d.radius)
                    stack += [(pairs[k:k + 1], q.children[k], d) for k in np.argsort(pairs)]
                    continue
                if q.children:
                    pairs = _bound(d.bounds[0] @ q.centre, *d.bounds[1:], q.norm, q.radius)
                    stack += [(pairs[k:k + 1], q, d.children[k]) for k in np.argsort(pairs)]
                    continue
                rows = q.rows
            else:
                rows = q[bound >= best.least[q]]
            if not len(rows):
                continue
            if d.children:
                pairs = _bound(left[rows] @ d.bounds[0].T, *d.bounds[1:], norms[rows, None], 0.0)
                stack += [(pairs[:, k], rows, d.children[k]) for k in np.argsort(pairs.max(axis=0))]  # the most promising is taken first
            else:
                best.offer(rows, (asked[rows] @ data[d.rows].T).astype(np.int64), self.ids[d.rows], query_ids[rows])
        return best.scores, best.ids


def _bound(product, norm, radius, other_norm, other_radius):
    """The highest inner product between two balls, given that of their centres; a little more for rounding."""
    bound = product + norm * other_radius + other_norm * radius + radius * other_radius
    return bound + 1e-6 * np.abs(bound) + 1


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best data vectors, its own id left out.

    Integer vectors; places that stay empty have the greatest id.
    """
    return Index(data, data_ids, k).search(queries, query_ids)


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Packed vectors of one length as rows."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int64).reshape(len(vectors), length)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The length, ids and vectors of a batch's rows, one length after another."""
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        yield length, batch.column("id").to_numpy()[own], _matrix(batch.column("v").take(pa.array(own)), length)


def _pack(scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64)
            lengths = vectors.value_lengths().to_numpy().astype(np.int32)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array([whole[b - n:b].tobytes() for b, n in zip(ends, lengths)], pa.binary())],
                ["id", "length", "v"])
    return pack


def _spread(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors as centres, each the farthest from those before it."""
    chosen = [0]
    distance = ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(chosen) < count and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


@dataclass
class _Balls:
    """The upper balls of all data vectors of one length, and the sample they were drawn from."""
    centres: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray
    radii: np.ndarray | None = None
    parts: np.ndarray | None = None  # how many parts each ball has
    first: np.ndarray | None = None  # the number of its first part

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = _squared_distances(vectors.astype(np.float64), self.centres)
        ball = squares.argmin(axis=1)
        return ball, np.sqrt(squares[np.arange(len(ball)), ball])


def _upper_balls(data: DataFrame) -> dict[int, _Balls]:
    """Balls for each length of vectors, with as many as the data fills parts."""
    sizes = {r.length: r["count"] for r in data.groupBy("length").count().collect()}
    share = 1.2 * SAMPLE / max(1, sum(sizes.values()))
    drawn = (data if share >= 1 else data.sample(share, seed=1)).limit(SAMPLE).toArrow()
    sample = {length: (ids, vectors) for batch in drawn.combine_chunks().to_batches() for length, ids, vectors in _by_length(batch)}
    balls = {}
    for length, size in sizes.items():
        ids, vectors = sample.get(length, (np.zeros(0, np.int64), np.zeros((0, length), np.int64)))
        centres = _spread(vectors.astype(np.float64), size * length // PART_VALUES + 1) if len(vectors) else np.zeros((1, length))
        balls[length] = _Balls(centres, vectors, ids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, vectors in _by_length(batch):
                ball, distance = balls[length].nearest(vectors)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ball), length, np.int32)), pa.array(ball.astype(np.int32)), pa.array(distance)],
                                                 ["length", "ball", "distance"])

    measured = data.mapInArrow(measure, "length int, ball int, distance double").groupBy("length", "ball").agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()
    for b in balls.values():
        b.radii, b.parts = np.full(len(b.centres), -1.0), np.zeros(len(b.centres), np.int64)
    for r in measured:
        # Distances come from differences of large numbers; the radius allows for their rounding.
        balls[r.length].radii[r.ball] = r.radius * (1 + 1e-6) + 1e-3
        balls[r.length].parts[r.ball] = r.n * r.length // PART_VALUES + 1
    used = 0
    for b in balls.values():
        b.first = used + np.cumsum(b.parts) - b.parts
        used += int(b.parts.sum())
    return balls


_SENT = "part long, asks boolean, id long, length int, v binary, least long"


def _sent(part: np.ndarray, asks: bool, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int64)), pa.array(np.full(len(part), asks)), pa.array(ids), pa.array(np.full(len(part), vectors.shape[1], np.int32)),
         pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(least)], ["part", "asks", "id", "length", "v", "least"])


def _deal_data(balls: dict[int, _Balls]):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, ids, vectors in _by_length(batch):
                own = balls[length]
                ball, _ = own.nearest(vectors)
                part = own.first[ball] + (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % own.parts[ball]
                yield _sent(part, False, ids, vectors, np.zeros(len(ids), np.int64))
    return deal


def _deal_queries(balls: dict[int, _Balls], k: int):
    """Send each query to the parts of all balls that may hold one of its k best."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, ids, vectors in _by_length(batch):
                if length not in balls:
                    continue
                own = balls[length]
                least = np.full(len(ids), -_NONE)
                if len(own.sample) > k:
                    scores = np.where(ids[:, None] == own.sample_ids, -_NONE, vectors @ own.sample.T)
                    least = np.partition(scores, -k, axis=1)[:, -k]
                asked = vectors.astype(np.float64)
                bounds = _bound(asked @ own.centres.T, np.sqrt((asked ** 2).sum(axis=1))[:, None], 0.0, 0.0, own.radii)
                for ball in np.flatnonzero(own.parts):
                    near = bounds[:, ball] >= least
                    for part in range(own.first[ball], own.first[ball] + own.parts[ball]):
                        if near.any():
                            yield _sent(np.full(near.sum(), part), True, ids[near], vectors[near], least[near])
    return deal


def _meet(k: int):
    """Search part after part; rows arrive sorted, the data of a part before its queries."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, index = None, [], None
        for batch in batches:
            parts, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(parts)]):
                if begin == end:
                    continue
                if parts[begin] != part:
                    part, held, index = parts[begin], [], None
                rows = batch.slice(begin, end - begin)
                if not asks[begin]:
                    held.append((rows.column("id").to_numpy(), _matrix(rows.column("v"), rows.column("length")[0].as_py())))
                    continue
                if index is None:
                    ids, vectors = (np.concatenate(x) for x in zip(*held))
                    index, held = Index(vectors, ids, k), []
                for at in range(0, rows.num_rows, QUERY_BATCH):
                    some = rows.slice(at, QUERY_BATCH)
                    queries = _matrix(some.column("v"), some.column("length")[0].as_py())
                    scores, found = index.search(queries, some.column("id").to_numpy(), some.column("least").to_numpy())
                    filled = found != _NONE
                    times = filled.sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(some.column("id").to_numpy(), times)), some.column("v").take(pa.array(np.repeat(np.arange(len(times)), times))),
                         pa.array(found[filled]), pa.array(scores[filled])], ["query_id", "v", "vec_id", "score"])
    return meet


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query's k vectors with the highest inner products: ``query_id, rank, vec_id, score``.

    Components become ``floor(scale * x)``, so scores are exact integers (they
    must fit 64 bits).  A query never finds its own id; ties go to the smaller
    id.  Rows without an id, and vectors that are null or hold null, NaN or
    infinite components, take no part; vectors only meet others of their
    length.  Repeated ids are candidates once for each row.  A query id that
    repeats with the same vector asks once; with different vectors it gets a
    list of its own, ranked from 1, for each.
    """
    def whole(df: DataFrame) -> DataFrame:
        vectors = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        finite = vectors.where("id IS NOT NULL AND v IS NOT NULL").where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        return finite.mapInArrow(_pack(scale), "id long, length int, v binary")

    queries, data = whole(queries).dropDuplicates(["id", "v"]), whole(data)
    balls = _upper_balls(data)
    sent = data.mapInArrow(_deal_data(balls), _SENT).unionByName(queries.mapInArrow(_deal_queries(balls, k), _SENT))
    best = sent.repartition("part").sortWithinPartitions("part", "asks").mapInArrow(_meet(k), "query_id long, v binary, vec_id long, score long")
    order = Window.partitionBy("query_id", "v").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
