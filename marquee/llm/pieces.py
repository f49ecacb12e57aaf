"""Sentence-piece encoding that keeps every token's place in the source text.

A text is first normalised through the model's compiled character map: at each
position the longest mapped prefix is replaced, anything else is copied, and
every byte written remembers the source byte it came from.  The lengths of the
encoded pieces then cut the normalised text, and the remembered origins give
each piece its byte span in the original.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_pieces

SPACE_MARK = "▁".encode()

OUTPUTS = {
    "n_tokens": "long",
    "ids": "array<int>",
    "begins": "array<int>",
    "ends": "array<int>",
    "decoded": "string",
    "ids_sha256": "string",
    "decoded_sha256": "string",
    "covered_bytes": "long",
}


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        value = number() if kind in (0, 2) else 4 if kind == 5 else 8
        if kind != 0:
            value, at = data[at:at + value], at + value
        yield key >> 3, value


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 prefixes."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], np.uint32).tolist()
        self.targets = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[at:]``."""
        found = None
        node = self._children(self.units[0])
        for k in range(at, len(data)):
            node ^= data[k]
            unit = self.units[node]
            if unit & 0x800000FF != data[k]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                found = (k + 1 - at, self.units[node] & 0x7FFFFFFF)
        if not found:
            return None
        return found[0], self.targets[found[1]:self.targets.index(0, found[1])]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """A sentence-piece model with byte-exact source spans."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec[2]) if spec.get(2) else None
        self.prefix, self.squeeze, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        if dict(_fields(dict(_fields(model)).get(2, b""))).get(24):
            raise ValueError("models that mark spaces as suffixes are not supported")
        pieces = range(self.model.get_piece_size())
        self.widths = np.array([1 if self.model.is_byte(i) else 0 if self.model.is_control(i)
                                else len(self.model.id_to_piece(i).encode()) for i in pieces])

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source byte each of its bytes comes from (one more at the end)."""
        data = text.encode()
        mark = SPACE_MARK if self.escape else b" "
        if not data:
            return b"", np.zeros(1, np.int64)
        if self.map is None and not self.squeeze:
            origins = np.repeat(np.arange(len(data)), np.where(np.frombuffer(data, np.uint8) == 32, len(mark), 1))
            head = mark if self.prefix else b""
            return head + data.replace(b" ", mark), np.r_[np.zeros(len(head), np.int64), origins, len(data)]
        out, origins, at, spaced = bytearray(), [], 0, self.squeeze
        while at < len(data):
            width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            width, new = (self.map and self.map.longest(data, at)) or (width, data[at:at + width])
            if spaced:
                new = new.lstrip(b" ")
            if new:
                if self.prefix and not out:
                    out += mark
                    origins += [at] * len(mark)
                spaced = self.squeeze and new.endswith(b" ")
                new = new.replace(b" ", mark)
                out += new
                origins += [at] * len(new)
            at += width
        end = len(data)
        while self.squeeze and out.endswith(mark):
            del out[-len(mark):]
            end = origins[-len(mark)]
            del origins[-len(mark):]
        return bytes(out), np.array([*origins, end], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end ids, and the source byte span of each.

        The begin and end ids have empty spans.  A source character that became
        several pieces belongs to the first of them; the others are empty.
        """
        ids = np.array(self.model.encode(text, add_bos=True, add_eos=True), np.uint32)
        widths = self.widths[ids]
        normalised, origins = self.normalise(text)
        if (ids == self.model.unk_id()).any():  # an unknown piece is as long as its own text
            shown = self.model.encode(text, out_type=str)
            widths = np.array([0, *(1 if self.model.is_byte(int(i)) else len(p.encode())
                                    for i, p in zip(ids[1:-1], shown)), 0])
        cuts = np.cumsum(widths)
        if cuts[-1] != len(normalised):
            raise ValueError(f"pieces cover {cuts[-1]} of {len(normalised)} normalised bytes")
        return ids, origins[cuts - widths], origins[cuts]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_path: str | None = None, outputs: tuple[str, ...] = ("ids", "begins", "ends"),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, with begin and end ids, and each token's source span.

    ``outputs`` chooses the columns besides ``doc_id``: ``n_tokens``, ``ids``,
    ``begins`` and ``ends`` (UTF-8 byte offsets, end exclusive), ``decoded``
    (the ids turned back into text), ``covered_bytes`` (source bytes inside
    spans), and SHA-256 digests of the ids as little-endian 32-bit integers and
    of the decoded text.  Null texts count as empty; rows that repeat are
    encoded each on their own; other columns are not read.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.  The file is read once, by the
    driver, and travels with the tasks.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for piece in text_pieces(batches, 1):
            found = [encoder.encode(text or "") for text in piece.column(1).to_pylist()]
            ids, begins, ends = zip(*found)
            columns = {
                "n_tokens": lambda: pa.array([len(x) for x in ids], pa.int64()),
                "ids": lambda: lists(ids),
                "begins": lambda: lists(begins),
                "ends": lambda: lists(ends),
                "covered_bytes": lambda: pa.array([int((e - b).sum()) for b, e in zip(begins, ends)], pa.int64()),
                "ids_sha256": lambda: pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
            }
            if {"decoded", "decoded_sha256"} & set(outputs):
                decoded = [encoder.model.decode(x.tolist()) for x in ids]
                columns["decoded"] = lambda: pa.array(decoded, pa.string())
                columns["decoded_sha256"] = lambda: pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])
            yield pa.RecordBatch.from_arrays([piece.column(0), *(columns[c]() for c in outputs)], ["doc_id", *outputs])

    schema = ", ".join(["doc_id long", *(f"{c} {OUTPUTS[c]}" for c in outputs)])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(encode, schema)
