"""Removing passages that an earlier document already has.

Every run of ``window`` consecutive words is an edge of the corpus's word
graph (from its leading words to its trailing ones).  Edges are dealt out by
fingerprint, so all documents holding an edge meet; the document with the
smallest id is its source, and every other occurrence is a repeated edge.
Joined back by document, neighbouring repeated edges compact into unbranched
paths: the word spans to remove.

Scale: a task first settles the edges that repeat within its own rows, so an
edge held by a third of all documents reaches the exchange once per chunk of
input, not once per document.  Only fingerprints and positions are shuffled;
texts stay where they are read unless the table of spans is too large to
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import from_planes, planes, store, text_pieces
from marquee.llm.words import mix, run_prints, runs_within, utf8_buffer, word_bounds, word_prints
from marquee.operators.joins import join_lookup

# Edges a task holds at once, before and after the exchange.
CHUNK_EDGES = 1_000_000

_DEALT = "bucket int, settled boolean, prints binary, docs binary, positions binary"


def _later(prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each edge also occurs in a document with a smaller id."""
    order = np.argsort(prints)
    ordered = prints[order]
    begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    least = np.minimum.reduceat(docs[order], begins)
    later = np.empty(len(prints), bool)
    later[order] = docs[order] > np.repeat(least, np.diff(np.r_[begins, len(prints)]))
    return later


def _dealing(window: int, buckets: int):
    """A task's edges: repeats among its own rows settled, the rest dealt to buckets."""
    def flush(parts, turn):
        prints, docs, positions = (np.concatenate(x) for x in zip(*parts))
        later = _later(prints, docs)
        rows = []
        if later.any():  # settled edges travel in any bucket, a different one each time
            rows.append((turn % buckets, True, b"", planes(docs[later]), planes(positions[later])))
        prints, docs, positions = prints[~later], docs[~later], positions[~later]
        # The bucket comes from bits that are independent of the fingerprint's order.
        bucket = (mix(prints ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[b]:cuts[b + 1]]
            rows.append((int(b), False, prints[own].tobytes(), planes(docs[own]), planes(positions[own])))
        for k in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows[k:k + 64]), (pa.int32(), pa.bool_(), *[pa.binary()] * 3))],
                ["bucket", "settled", "prints", "docs", "positions"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, turn = [], 0, 0
        for piece in text_pieces(batches, 1):
            ids = piece.column(0).to_numpy(zero_copy_only=False)
            words, first = word_prints(piece.column(1))
            at, text = runs_within(first, window)
            if not len(at):
                continue
            turn = turn or int(words[0] % np.uint64(buckets))
            parts.append((run_prints(words, window)[at], ids[text], (at - first[:-1][text]).astype(np.uint32)))
            held += len(at)
            if held >= CHUNK_EDGES:
                yield from flush(parts, turn)
                parts, held, turn = [], 0, turn + 1
        if parts:
            yield from flush(parts, turn)
    return deal


def _settling(buckets: int):
    """Compare the edges of one bucket after another; rows arrive sorted by bucket.

    Repeated edges leave in packed rows again, dealt by document this time.
    """
    def send(found):
        docs, positions = (np.concatenate(x) for x in zip(*found))
        bucket = (mix(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((positions, docs, bucket))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(cuts))
        own = [order[cuts[b]:cuts[b + 1]] for b in filled]
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([planes(docs[x]) for x in own], pa.binary()),
             pa.array([planes(positions[x]) for x in own], pa.binary())], ["bucket", "docs", "positions"])

    def close(parts):
        prints, docs, positions = (np.concatenate(x) for x in zip(*parts))
        later = _later(prints, docs)
        return docs[later], positions[later]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, bucket, parts = [], 0, None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            docs, positions = from_planes(row["docs"], np.int64), from_planes(row["positions"], np.uint32)
            if row["settled"]:
                found.append((docs, positions))
                held += len(docs)
            else:
                if row["bucket"] != bucket and parts:
                    found.append(close(parts))
                    held += len(found[-1][0])
                    parts = []
                bucket = row["bucket"]
                parts.append((np.frombuffer(row["prints"], np.uint64), docs, positions))
            if held >= CHUNK_EDGES:
                yield from send(found)
                found, held = [], 0
        if parts:
            found.append(close(parts))
        if found:
            yield from send(found)
    return settle


def _compacting(window: int):
    """Neighbouring repeated edges of each document as (begin, end) word spans."""
    def spans(parts):
        docs, positions = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((positions, docs))
        docs, begins = docs[order], positions[order].astype(np.int64)
        # A path ends where the document does, or where the next edge leaves a gap.
        cut = np.flatnonzero((np.diff(docs) != 0) | (np.diff(begins) > window))
        heads, tails = np.r_[0, cut + 1], np.r_[cut, len(docs) - 1]
        pairs = np.stack([begins[heads], begins[tails] + window], axis=1).astype(np.int32)
        docs = docs[heads]
        own = np.r_[np.flatnonzero(np.r_[True, np.diff(docs) != 0]), len(docs)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[own[:-1]]), pa.array([pairs[a:b].tobytes() for a, b in zip(own, own[1:])], pa.binary())],
            ["doc_id", "spans"])

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bucket"] != bucket and parts:
                yield from spans(parts)
                parts = []
            bucket = row["bucket"]
            if row["docs"]:
                parts.append((from_planes(row["docs"], np.int64), from_planes(row["positions"], np.uint32)))
        if parts:
            yield from spans(parts)
    return compact


def repeated_spans(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Spans of words that also stand in a document with a smaller id.

    One row per document with such spans: ``doc_id`` and ``spans``, the packed
    32-bit (begin, end) word positions, end exclusive, in order.  A word is in
    a span exactly when some ``window`` consecutive words around it also occur
    in a document with a smaller id.

    Null texts have no words, and rows without an id take no part.  Rows that
    repeat an id count as one document, so they never remove each other.
    """
    spark = docs.sparkSession
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = pairs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * partitions, size // 8_000_000)  # at most about a million edges in each
    dealt = pairs.mapInArrow(_dealing(window, buckets), _DEALT)
    later = (dealt.repartition(partitions, "bucket").sortWithinPartitions("bucket")
             .mapInArrow(_settling(buckets), "bucket int, docs binary, positions binary"))
    return (later.repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(_compacting(window), "doc_id long, spans binary"))


def _cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches, 1):
        data, offsets = utf8_buffer(piece.column(1))
        begins, ends, first = word_bounds(data, offsets)
        raw, removed, kept = data.tobytes(), [], []
        for k, packed in enumerate(piece.column(2).to_pylist()):
            a, b = begins[first[k]:first[k + 1]], ends[first[k]:first[k + 1]]
            drop = np.zeros(len(a), bool)
            for begin, end in np.frombuffer(packed or b"", np.int32).reshape(-1, 2):
                drop[begin:end] = True
            removed.append(int(drop.sum()))
            kept.append(b" ".join([raw[i:j] for i, j in zip(a[~drop].tolist(), b[~drop].tolist())]))
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), pa.array(np.diff(first).astype(np.int64)), pa.array(removed, pa.int64()),
             pa.array([k.decode() for k in kept], pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every document without the passages that a document with a smaller id has.

    Returns ``doc_id, n_words, n_removed, kept_text``: the words left, joined
    by single spaces.  Repeats are judged on the input, not on what is left.
    Null texts give no words and an empty ``kept_text``; other columns of
    ``docs`` are not read.
    """
    spans = store(repeated_spans(docs, window, id_col, text_col), "repeated-spans")
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (join_lookup(pairs, spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cutting, "doc_id long, n_words long, n_removed long, kept_text string"))
