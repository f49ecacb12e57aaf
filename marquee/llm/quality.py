"""Judging the quality of texts with a small convolutional network over bytes.

A text is cut into overlapping chunks of 512 bytes that cover all of it.
Learned filters slide over each chunk; the strongest answer of every filter
(max-pooling) describes the chunk, and a hidden layer turns it into features.
Their mean over all chunks of the text gives one probability.

The filters are as wide as two segments of a text, so sliding them by a segment
is one matrix product for all texts of a batch: each segment answers to the
first and to the second half of each filter, and neighbouring answers add up.

The network is trained in numpy, by one task, on a sample of labelled documents
whose size is a parameter.  Scoring reads every text whole, in bounded pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_pieces
from marquee.llm.words import utf8_buffer

CHUNK, HOP = 512, 448
SEGMENT = 4
# Chunks scored at once.
BLOCK = 256


@dataclass
class QualityModel:
    """The network's weights; ``None`` in place of a model scores every text 0.5."""
    bytes: np.ndarray       # 256 x numbers for each byte
    filters: np.ndarray     # segment x (first and second halves of the filters)
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return list(vars(self).values())


def _new_model(seed: int, width: int = 6, filters: int = 32, hidden: int = 16) -> QualityModel:
    rng = np.random.default_rng(seed)

    def drawn(rows: int, columns: int) -> np.ndarray:
        return (rng.standard_normal((rows, columns)) * (2 / rows) ** 0.5).astype(np.float32)

    def zeros(size: int) -> np.ndarray:
        return np.zeros(size, np.float32)

    return QualityModel(rng.standard_normal((256, width)).astype(np.float32) * np.float32(0.5), drawn(SEGMENT * width, 2 * filters) / np.float32(2 ** 0.5),
                        zeros(filters), drawn(filters, hidden), zeros(hidden), drawn(hidden, 1)[:, 0], zeros(1))


def _answers(model: QualityModel, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as numbers, and every filter's answer at every place, before the bias: chunks x places x filters."""
    seen = model.bytes[chunks.reshape(-1)].reshape(len(chunks) * CHUNK // SEGMENT, -1)
    halves = (seen @ model.filters).reshape(len(chunks), CHUNK // SEGMENT, 2, -1)
    return seen, halves[:, :-1, 0] + halves[:, 1:, 1]


def _features(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    pooled = np.maximum(_answers(model, chunks)[1].max(axis=1) + model.filter_bias, 0)
    return np.maximum(pooled @ model.hidden + model.hidden_bias, 0)


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chunk_starts(size: int) -> np.ndarray:
    """Where the chunks of a text of ``size`` bytes begin.  An empty text has one chunk too."""
    return np.arange(0, max(size - (CHUNK - HOP), 1), HOP)


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The chunks that begin at ``starts``, with zeros from the end of their text."""
    places = starts[:, None] + np.arange(CHUNK)
    inside = places < ends[:, None]
    return np.where(inside, data[np.minimum(places, max(len(data) - 1, 0))], 0).astype(np.uint8) if len(data) else np.zeros(places.shape, np.uint8)


def _gradients(model: QualityModel, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss of some texts; ``owner`` names the text of each chunk."""
    seen, answers = _answers(model, chunks)
    top = answers.argmax(axis=1)
    pooled = np.take_along_axis(answers, top[:, None], axis=1)[:, 0] + model.filter_bias
    active = np.maximum(pooled, 0)
    before = active @ model.hidden + model.hidden_bias
    features = np.maximum(before, 0)
    share = (1 / np.bincount(owner, minlength=len(labels)))[owner].astype(np.float32)[:, None]
    means = np.zeros((len(labels), features.shape[1]), np.float32)
    np.add.at(means, owner, features * share)
    error = ((_probability(means @ model.out + model.out_bias) - labels) * weights / len(labels)).astype(np.float32)

    back = error[owner, None] * model.out * share * (before > 0)
    to_pool = (back @ model.hidden.T) * (pooled > 0)
    halves = np.zeros((len(chunks), CHUNK // SEGMENT, 2, active.shape[1]), np.float32)
    chunk, which = np.indices(top.shape)
    halves[chunk, top, 0, which] = to_pool
    halves[chunk, top + 1, 1, which] = to_pool
    halves = halves.reshape(len(seen), -1)
    by_place = (halves @ model.filters.T).reshape(-1, model.bytes.shape[1])
    used = np.flatnonzero(by_place.any(axis=1))
    codes = chunks.reshape(-1)[used]
    by_byte = np.stack([np.bincount(codes, by_place[used, k], 256) for k in range(by_place.shape[1])], axis=1).astype(np.float32)
    return [by_byte, seen.T @ halves, to_pool.sum(axis=0), active.T @ back, back.sum(axis=0), means.T @ error, error.sum(keepdims=True)]


def fit(texts: list[np.ndarray], labels: np.ndarray, passes: int = 10, batch: int = 32, seed: int = 1) -> QualityModel | None:
    """Train on texts given as arrays of chunks.  Both labels weigh the same in total, at most tenfold."""
    if not len(texts):
        return None
    rng, model = np.random.default_rng(seed), _new_model(seed)
    ones = labels.mean()
    weights = np.where(labels == 1, 0.5 / max(ones, 0.05), 0.5 / max(1 - ones, 0.05)).astype(np.float32)
    first, second = ([np.zeros_like(p) for p in model.parts()] for _ in range(2))
    steps, total = 0, passes * -(-len(texts) // batch)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            picked = order[begin:begin + batch]
            owner = np.repeat(np.arange(len(picked)), [len(texts[k]) for k in picked])
            gradients = _gradients(model, np.concatenate([texts[k] for k in picked]), owner, labels[picked], weights[picked])
            steps += 1
            rate = 0.004 * (1 - steps / (total + 1))
            for part, gradient, m, v in zip(model.parts(), gradients, first, second):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient ** 2 - v)
                part -= (rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-8)).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, chunks: int = 8, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Learn what ``label_col`` (0 or 1) says about texts.

    Trains on at most ``sample`` labelled documents, drawn by a hash of their
    id, and on up to ``chunks`` chunks of each, spread evenly over its text:
    12 MB at most by default, which one task can hold.  The driver receives the
    finished weights.  Rows without an id or a label are passed over.  Returns
    ``None`` if nothing is labelled.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    # The sample's size is bounded, so it may be broadcast.
    drawn = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, 1):
            data, offsets = utf8_buffer(piece.column(1))
            rows = []
            for begin, end in zip(offsets, offsets[1:]):
                starts = chunk_starts(end - begin)
                if len(starts) > chunks:
                    starts = starts[np.linspace(0, len(starts) - 1, chunks).astype(int)]
                rows.append(_cut(data, begin + starts, np.full(len(starts), end)).tobytes())
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(rows, pa.binary())], ["label", "chunks"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In an order of their own, so that the model does not depend on how Spark dealt the rows.
        pairs = sorted((text, label) for b in batches for text, label in zip(b.column(1).to_pylist(), b.column(0).to_pylist()))
        model = fit([np.frombuffer(text, np.uint8).reshape(-1, CHUNK) for text, _ in pairs], np.array([n for _, n in pairs], np.float32))
        for k, part in enumerate(model.parts() if model else []):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([list(part.shape)], pa.list_(pa.int32())), pa.array([part.tobytes()], pa.binary())], ["k", "shape", "weights"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(drawn, "id")
    rows = texts.select("label", "text").mapInArrow(cut, "label int, chunks binary").limit(sample)
    parts = sorted(rows.repartition(1).mapInArrow(train, "k int, shape array<int>, weights binary").collect())
    return QualityModel(*(np.frombuffer(p.weights, np.float32).reshape(p.shape) for p in parts)) if parts else None


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text's label is 1, for every row.

    Null texts are scored as empty ones.  Repeated rows are scored each on
    their own; other columns are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, 1):
            data, offsets = utf8_buffer(piece.column(1))
            scores = np.full(piece.num_rows, 0.5)
            if model:
                starts = [chunk_starts(size) for size in np.diff(offsets)]
                counts = np.array([len(s) for s in starts])
                owner = np.repeat(np.arange(len(counts)), counts)
                starts = np.concatenate(starts) + offsets[owner]
                ends = offsets[owner + 1]
                totals = np.zeros((len(counts), len(model.out)))
                for k in range(0, len(starts), BLOCK):
                    own = owner[k:k + BLOCK]
                    features = _features(model, _cut(data, starts[k:k + BLOCK], ends[k:k + BLOCK]))
                    heads = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                    totals[own[heads]] += np.add.reduceat(features, heads, axis=0)
                scores = _probability(totals / counts[:, None] @ model.out + model.out_bias)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(judge, "doc_id long, score double")
