"""Words of many texts at once, as 64-bit fingerprints in numpy arrays.

Words are the runs between ASCII white space (space, tab to carriage return).
A word's fingerprint is a polynomial over its UTF-8 bytes, taken from running
sums over blocks of the buffer, so no Python object is made for any word and a
very long text needs little more memory than its words' fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = 0xD6E8FEB86659FD93
# Bytes whose running sums are held at once; a single longer word is a block of its own.
BLOCK_BYTES = 500_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[kind]) >= size:
        return _powers[kind]
    factors = np.full(1 << size.bit_length(), base, np.uint64)
    factors[0] = 1
    table = np.cumprod(factors)
    if size <= 2 * BLOCK_BYTES:  # a table for an exceptional word is not kept
        _powers[kind] = table
    return table


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (n + 1 offsets)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of every word, and the first word of each text (n + 1 values)."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer where no word is, about every ``BLOCK_BYTES``."""
    begin = 0
    while begin < len(data):
        at = min(begin + BLOCK_BYTES, len(data))
        end = int(offsets[np.searchsorted(offsets, at)])
        while at < end:
            blank = _SPACE[data[at:min(at + 4096, end)]]
            if blank.any():
                end = at + int(blank.argmax())
            at += 4096
        yield begin, end
        begin = end


def word_prints(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts, and the first word of each text (n + 1 values).

    ``fold_case`` treats A-Z as a-z; no other letter is changed.
    """
    data, offsets = utf8_buffer(texts)
    prints, count, first = [np.zeros(0, np.uint64)], 0, np.zeros(len(offsets), np.int64)
    for begin, end in _blocks(data, offsets):
        block = data[begin:end]
        inner = slice(*np.searchsorted(offsets, [begin, end]))
        begins, ends, own = word_bounds(block, offsets[inner] - begin)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[block] * _power_table("up", _BASE, len(block) + 1)[:len(block)], out=sums[1:])
        prints.append(mix((sums[ends] - sums[begins]) * _power_table("down", _BASE_INVERSE, len(block) + 1)[begins]))
        first[inner] = count + own
        count += len(begins)
    first[np.searchsorted(offsets, len(data)):] = count
    return np.concatenate(prints), first


def run_prints(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` consecutive words, by its first word.

    Runs that cross into the next text are included; callers leave them out.
    """
    size = max(0, len(words) - length + 1)
    out = np.zeros(size, np.uint64)
    for k in range(length):
        out = out * np.uint64(_STEP) + words[k:k + size]
    return mix(out)


def runs_within(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length`` words that stay in one text: index of the first word, and of the text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - before[text] + first[:-1][text], text
