"""Finding the languages of texts, also where a text mixes several.

Letters are scored by the three-letter sequence around them, with counts
learned from labelled texts.  For every word the script of its first letter
narrows the languages that come into question.  The best path of languages
over a text's words pays a penalty for each switch, so single borrowed words
do not break a span but a quoted paragraph does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import PIECE_BYTES, text_pieces
from marquee.llm.words import mix

UNKNOWN = "und"
BUCKETS = 1 << 16
# Log-likelihood that a change of language costs; about the evidence of two clear words.
SWITCH_PENALTY = 12.0
# A language uses a script if at least this share of its letters belong to it.
SCRIPT_SHARE = 0.001

# Code point ranges of the common scripts; letters outside them count as one further script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FFFF)],
}


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form (0 if it is no letter), and its script."""
    points = np.arange(0x110000, dtype=np.uint32)
    lower = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint32)
    script = np.zeros(len(points), np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return lower, script


@dataclass
class _Words:
    """The letters of several texts: feature of each letter, and where words and texts begin."""
    features: np.ndarray
    scripts: np.ndarray      # of each letter
    starts: np.ndarray       # first letter of each word
    begins: np.ndarray       # code point offsets of each word within its text
    ends: np.ndarray
    first: np.ndarray        # first word of each text, n + 1 values


def _words(texts: list[str | None]) -> _Words:
    texts = [text or "" for text in texts]
    # One separator before every text and after the last, so that no word crosses texts.
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    lower, script = _letters()
    folded = lower[points]
    at = np.flatnonzero(folded)
    before, after = folded[at - 1].astype(np.uint64), folded[at + 1].astype(np.uint64)
    features = mix((before << np.uint64(42)) | (folded[at].astype(np.uint64) << np.uint64(21)) | after)
    starts = np.flatnonzero(before == 0)
    begins, ends = at[starts], at[after == 0] + 1
    first = np.searchsorted(begins, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return _Words((features % np.uint64(BUCKETS)).astype(np.int64), script[points[at]], starts,
                  begins - shift, ends - shift, first)


_BLANK = re.compile(r"\s")


def _parts(text: str, size: int = PIECE_BYTES) -> list[tuple[int, str]]:
    """A text cut at white space into parts of about ``size`` letters, with their offsets."""
    out, begin = [], 0
    while len(text) - begin > size and (blank := _BLANK.search(text, begin + size)):
        out.append((begin, text[begin:blank.start()]))
        begin = blank.start()
    return [*out, (begin, text[begin:])]


@dataclass
class LanguageModel:
    """Scores per letter feature and language, and the languages each script allows."""
    names: list[str]
    scores: np.ndarray       # (BUCKETS, languages), log-likelihoods
    allowed: np.ndarray      # (scripts, languages)


def _in_parts(texts: list[str | None]) -> Iterator[tuple[_Words, np.ndarray, np.ndarray]]:
    """The words of some texts, a very long one part by part, with the text and the offset of each part."""
    held: list[tuple[int, int, str]] = []
    for k, text in enumerate(texts):
        for offset, part in _parts(text or ""):
            if held and offset:
                yield _words([p for *_, p in held]), *(np.array([h[n] for h in held]) for n in range(2))
                held = []
            held.append((k, offset, part))
    if held:
        yield _words([p for *_, p in held]), *(np.array([h[n] for h in held]) for n in range(2))


def _word_scores(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Scores by language, begin and end of every word, and the first word of each text (n + 1 values)."""
    scores, begins, ends, counts = [], [], [], np.zeros(len(texts), np.int64)
    for words, owner, offsets in _in_parts(texts):
        own = np.diff(words.first)
        np.add.at(counts, owner, own)
        shift = np.repeat(offsets, own)
        begins.append(words.begins + shift)
        ends.append(words.ends + shift)
        if len(words.starts) and model.names:
            found = np.add.reduceat(model.scores[words.features], words.starts, axis=0)
            allowed = model.allowed[words.scripts[words.starts]]
            scores.append(np.where(allowed | ~allowed.any(axis=1, keepdims=True), found, found - 100))
    return np.concatenate(scores) if scores else np.zeros((0, 0)), np.concatenate(begins), np.concatenate(ends), np.r_[0, np.cumsum(counts)]


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count letter features per language over all labelled texts.

    Rows without text or language are passed over.  The driver receives only
    the finished table: at most ``BUCKETS`` numbers for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in text_pieces(batches, 1):
            names, codes = np.unique(piece.column(0).to_pylist(), return_inverse=True)
            for words, owner, _ in _in_parts(piece.column(1).to_pylist()):
                lengths = np.diff(np.r_[words.starts, len(words.features)])
                letters = np.repeat(np.repeat(codes[owner], np.diff(words.first)), lengths)
                size = BUCKETS + len(SCRIPTS) + 1
                for code, name in enumerate(names.tolist()):
                    own = letters == code
                    totals[name] = (totals.get(name, 0) + np.bincount(words.features[own], minlength=size)
                                    + np.bincount(words.scripts[own].astype(np.int64) + BUCKETS, minlength=size))
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                ["lang", "feature", "n"])

    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = (labelled.mapInArrow(count, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(names)))
    table[rows["feature"], rows["lang"].map({n: k for k, n in enumerate(names)}).astype(int)] = rows["n"]
    features, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return LanguageModel(names, np.log(features / features.sum(axis=0)).astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that maximises the summed scores less the switching penalties."""
    totals = scores.sum(axis=0)
    best = int(totals.argmax())
    if scores.shape[1] > 1:
        # If no stretch of words gains more than one penalty elsewhere, one language is the best path.
        rival = np.delete(scores, best, axis=1).max(axis=1) - scores[:, best]
        gain = np.r_[0, np.cumsum(rival, dtype=np.float64)]
        if (gain - np.minimum.accumulate(gain)).max() > penalty:
            value, back = scores[0].astype(np.float64), np.zeros(scores.shape, np.int16)
            stay = np.arange(scores.shape[1])
            for k in range(1, len(scores)):
                top = int(value.argmax())
                switch = value < value[top] - penalty
                back[k] = np.where(switch, top, stay)
                value = np.where(switch, value[top] - penalty, value) + scores[k]
            path = np.empty(len(scores), np.int64)
            path[-1] = value.argmax()
            for k in range(len(scores) - 1, 0, -1):
                path[k - 1] = back[k, path[k]]
            return path
    return np.full(len(scores), best)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The main language of every text, and the spans of each language in it.

    Returns ``doc_id``; ``lang_pred``, the language of most letters (``und``
    for null texts and texts without letters); ``score``, its share of the
    letters; and ``spans``, ``lang:start:end`` in code points, comma-joined.
    Repeated rows are judged each on their own; other columns are not read.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches, 1):
            scores, all_begins, all_ends, first = _word_scores(piece.column(1).to_pylist(), model)
            rows = []
            for begin, end in zip(first, first[1:]):
                if begin == end or not model.names:
                    rows.append((UNKNOWN, 0.0, ""))
                    continue
                path = best_path(scores[begin:end], penalty)
                begins, ends = all_begins[begin:end], all_ends[begin:end]
                letters = np.bincount(path, ends - begins, len(model.names))
                heads = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
                tails = np.r_[heads[1:] - 1, len(path) - 1]
                rows.append((model.names[letters.argmax()], float(letters.max() / letters.sum()),
                             ",".join(f"{model.names[path[a]]}:{begins[a]}:{ends[b]}" for a, b in zip(heads, tails))))
            names, shares, spans = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.string())],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, spans string")
