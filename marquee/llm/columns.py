"""Small helpers the corpus operators share: stored tables, Arrow batches, names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marquee.session import fresh_path

# Text handled at once inside a task; bounds the memory of the numpy arrays.
PIECE_BYTES = 500_000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage: what reads the result does not run ``df`` again, and a
    lost executor costs only its own tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_pieces(batches: Iterator[pa.RecordBatch], column: int | str,
                limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text.

    A single longer text is a piece of its own; no text is ever cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def planes(values: np.ndarray) -> bytes:
    """An integer array as bytes, all lowest bytes first: compresses well when sorted."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, dtype) -> np.ndarray:
    """The array that ``planes`` wrote."""
    width = np.dtype(dtype).itemsize
    flat = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(flat.T).view(dtype).ravel()
