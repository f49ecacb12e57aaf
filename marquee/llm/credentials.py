"""Finding secrets in texts by form and by how badly they tokenise.

Passwords and keys in known forms are found by pattern.  Other secrets are
random strings: a tokenizer's vocabulary holds the parts of words and names
but not of random characters, so a string that needs a token for every one or
two characters is random.  Known digests and identifiers, which are random
but not secret, are left out of that test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_pieces

KINDS = ("assign", "access", "hex", "random")
CORE_KINDS = KINDS[:3]

# A random string has fewer characters per token than this.
RANDOM_CHARS_PER_TOKEN = 2.1

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}+")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")
# Names, paths and assignments join readable text to a secret by these.
_PART = re.compile(r"[A-Za-z0-9+-]{20,}+")
# Capitals after the first character beside small letters: not how words are written.
_MIXED = re.compile(r"(?=.*[a-z]).+[A-Z]")
# Hex digests by length (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512), UUIDs, plain numbers and dates.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}|[0-9+/_=-]+)")

# How the vocabulary's texts are split before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def looks_random(value: str, encoding) -> bool:
    """Whether a string has digits or mixed case, is no known identifier, and tokenises badly."""
    if _KNOWN.fullmatch(value) or not (any(c.isdigit() for c in value) or _MIXED.match(value)):
        return False
    return len(value) < RANDOM_CHARS_PER_TOKEN * len(encoding.encode_ordinary(value))


def _random_spans(text: str, encoding) -> Iterator[tuple[int, int]]:
    """Unbroken strings that look random, or else those of their parts that do."""
    for m in _STRING.finditer(text):
        if looks_random(m[0], encoding):
            yield m.span()
        else:
            yield from (p.span() for p in _PART.finditer(text, *m.span()) if p.span() != m.span() and looks_random(p[0], encoding))


def find_secrets(text: str, encoding) -> list[tuple[int, int, str]]:
    """Spans as (start, kind number, end) in code points, in order of start and kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(begin, 3, end) for begin, end in _random_spans(text, encoding)]
    return sorted(found)


def secrets(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Secrets of every text: counts per kind and all spans.

    Kinds are ``assign`` (a value of 12 or more characters assigned to a
    password, secret, token or key), ``access`` (cloud access key ids), ``hex``
    (16 or more hex digits) and ``random`` (other strings of 20 or more
    characters that tokenise badly, also as a part between ``=``, ``/`` and
    ``_``).  ``spans`` lists ``kind:start:end`` by
    start, then kind, in code points; ``core_sha256`` is a digest of the first
    three kinds.  Null and empty texts have no spans; repeated rows are scanned
    each on their own; other columns are not read.

    ``ranks_path`` is a tiktoken rank file; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names, is read once
    by the driver and travels with the tasks.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for piece in text_pieces(batches, 1):
            found = [find_secrets(text or "", encoding) for text in piece.column(1).to_pylist()]
            shown = [[f"{KINDS[kind]}:{a}:{b}" for a, kind, b in x] for x in found]
            core = [",".join(s for s, (_, kind, _) in zip(names, x) if kind < 3) for names, x in zip(shown, found)]
            counts = [pa.array([sum(kind == k for _, kind, _ in x) for x in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), *counts, pa.array([hashlib.sha256(c.encode()).hexdigest() for c in core], pa.string()),
                 pa.array([",".join(names) for names in shown], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "core_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'n_{kind} long' for kind in KINDS)}, core_sha256 string, spans string"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(scan, schema)
