"""Comparing the vocabulary of a corpus' sources, language by language.

Each task folds whole documents into hash tables: how many documents of a
language hold a term, and how often each of its sources uses it.  When a table
is full, and at the end, it is written out as stripes, one per term: ``df`` and
the counts by source.  Spark deals the stripes by term and sorts them, so that
merging them holds one term at a time, however common it is.

The merged stripes give the divergences directly: terms are dealt into groups
of bounded size, and each group meets the totals of its language's sources.

A source's share of a term is smoothed and held in billionths::

    p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))

with N the source's count of all V terms that the language keeps.  Two shares
p and q differ by ``floor((p - q)**2 / (p + q))``.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import store

# Entries that a task's hash tables may hold before they are written out as stripes.
STRIPE_ENTRIES = 600_000
# Bytes of a text that are split at once.
SPLIT_BYTES = 1_000_000
# Counts (terms by sources) that meet the totals of their language in one group, and sources compared at a time.
GROUP_COUNTS = 500_000
SOURCE_BLOCK = 64

_STRIPE = "lang string, term string, df long, counts array<struct<source: string, n: long>>"
_STRIPE_ARROW = pa.schema([("lang", pa.string()), ("term", pa.string()), ("df", pa.int64()),
                           ("counts", pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())])))])
# Terms are runs of ASCII letters, taken in lower case, and of anything beyond ASCII.
_LETTERS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 0x20 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in parts of about ``SPLIT_BYTES``."""
    data = text.encode().translate(_LETTERS)
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + SPLIT_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def _stripes(lang: pa.Array, term: pa.Array, df: np.ndarray, row: np.ndarray, source: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """Stripes from columns and their counts, which name their stripe by ``row`` in ascending order."""
    ends = np.cumsum(np.bincount(row, minlength=len(df)))
    counts = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.StructArray.from_arrays([source, pa.array(n, pa.int64())], ["source", "n"]))
    return pa.RecordBatch.from_arrays([lang, term, pa.array(df, pa.int64()), counts], schema=_STRIPE_ARROW)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents ``lang, source, text`` of one task."""
    holding: dict[str, Counter] = defaultdict(Counter)
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def written() -> Iterator[pa.RecordBatch]:
        for lang, documents in holding.items():
            if not documents:
                continue
            own = [(source, terms) for (of, source), terms in uses.items() if of == lang]
            place = dict(zip(documents, range(len(documents))))
            row = np.concatenate([np.fromiter(map(place.__getitem__, terms), np.int64, len(terms)) for _, terms in own])
            n = np.concatenate([np.fromiter(terms.values(), np.int64, len(terms)) for _, terms in own])
            source = np.repeat(np.arange(len(own)), [len(terms) for _, terms in own])
            order = np.argsort(row, kind="stable")
            whole = _stripes(pa.array([lang], pa.string()).take(pa.array(np.zeros(len(place), np.int32))), pa.array(list(place), pa.binary()).cast(pa.string()),
                             np.fromiter(documents.values(), np.int64, len(place)), row[order],
                             pa.array([name for name, _ in own], pa.string()).take(pa.array(source[order])), n[order])
            for begin in range(0, len(place), 20_000):
                yield whole.slice(begin, 20_000)
        holding.clear()
        uses.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            parts = _terms(text)
            terms = next(parts, [])
            uses[lang, source].update(terms)
            found = set(terms)
            for terms in parts:
                uses[lang, source].update(terms)
                found.update(terms)
            holding[lang].update(found)
            if sum(map(len, holding.values())) + sum(map(len, uses.values())) > STRIPE_ENTRIES:
                yield from written()
    yield from written()


def _merged(stripes: pa.RecordBatch, least_documents: int) -> pa.RecordBatch:
    """Sorted stripes with those of a term made one; terms of too few documents go, but for the last, which may go on."""
    lang, term, df, counts = stripes.columns
    changes = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    heads = np.flatnonzero(np.r_[True, changes])
    df = np.add.reduceat(df.to_numpy(), heads)
    kept = df >= least_documents
    kept[-1] = True
    new = np.where(kept, np.cumsum(kept) - 1, -1)
    row = np.repeat(np.repeat(new, np.diff(np.r_[heads, len(term)])), counts.value_lengths().to_numpy())
    flat, used = counts.flatten(), np.flatnonzero(row >= 0)
    source, n = flat.field(0).take(pa.array(used)).dictionary_encode(), flat.field(1).to_numpy()[used]
    both = row[used] * max(len(source.dictionary), 1) + source.indices.to_numpy()
    order = np.argsort(both, kind="stable")
    firsts = np.flatnonzero(np.r_[True, np.diff(both[order]) != 0])
    at = pa.array(heads[kept])
    return _stripes(lang.take(at), term.take(at), df[kept], row[used][order][firsts], source.take(pa.array(order[firsts])).cast(pa.string()),
                    np.add.reduceat(n[order], firsts))


def _merge(least_documents: int):
    """Merge stripes that come sorted by language and term, holding one batch and the term at its end."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                batch = pa.RecordBatch.from_arrays(batch.columns, schema=_STRIPE_ARROW)
                merged = _merged(batch if last is None else pa.concat_batches([last, batch]), least_documents)
                last = merged.slice(merged.num_rows - 1)
                yield merged.slice(0, merged.num_rows - 1)
        if last is not None and last["df"][0].as_py() >= least_documents:
            yield last
    return merge


def term_stripes(docs: DataFrame, least_documents: int = 10) -> DataFrame:
    """``lang, term, df, counts`` for every term in at least ``least_documents`` documents of its language.

    ``docs`` holds ``lang, source, text`` without nulls.  ``counts`` lists how
    often each source that has the term uses it.
    """
    folded = docs.select("lang", "source", "text").mapInArrow(_fold, _STRIPE)
    return folded.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merge(least_documents), _STRIPE)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / total)`` without leaving 64 bits, for counts up to 9 * 10**15."""
    whole, rest = np.zeros(np.broadcast(counts, total).shape, np.int64), counts
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


_VALUES = "lang string, source string, part string, item string, value long"


def _compare(most_terms: int):
    """One group of terms against the totals of its language: ``_VALUES``, pairs summed over the group."""
    def compare(terms: pa.Table, totals: pa.Table) -> pa.Table:
        names, lang = totals["source"].to_pylist(), totals["lang"][0].as_py()
        vocabulary = totals["terms"][0].as_py()
        used = totals["n"].to_numpy()
        sizes = np.maximum(used + 2 * vocabulary, 1)
        table = np.zeros((len(names), terms.num_rows), np.int64)
        if terms.num_rows:
            counts = terms["counts"].combine_chunks()
            flat, row = counts.flatten(), np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
            table[pc.index_in(flat.field(0), pa.array(names, pa.string())).to_numpy(), row] = flat.field(1).to_numpy()
        p = shares(table + 2, sizes[:, None])
        q = shares(table.sum(axis=0) + 2, np.int64(max(int(totals["all"][0].as_py()) + 2 * vocabulary, 1)))
        sources, parts, items, values = [], [], [], []
        words = terms["term"].to_pylist() if terms.num_rows else []
        for k, name in enumerate(names):
            gains = np.where((table[k] > 0) & (p[k] > q), difference(p[k], q), -1)
            # Equal values at the cut all stay: the final ranking chooses among them.
            least = np.partition(gains, -most_terms)[-most_terms] if len(gains) > most_terms else 0
            best = np.flatnonzero((gains >= 0) & (gains >= least))
            sums = np.concatenate([difference(p[k], p[b:b + SOURCE_BLOCK]).sum(axis=1) for b in range(0, len(names), SOURCE_BLOCK)])
            others = [j for j in range(len(names)) if j != k]
            sources += [name] * (len(best) + len(others))
            parts += ["term"] * len(best) + ["pair"] * len(others)
            items += [words[j] for j in best] + [names[j] for j in others]
            values += gains[best].tolist() + sums[others].tolist()
        return pa.table([pa.array([lang] * len(values), pa.string()), pa.array(sources, pa.string()), pa.array(parts, pa.string()),
                         pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])
    return compare


def source_divergence(docs: DataFrame, least_documents: int = 10, most_terms: int = 10) -> DataFrame:
    """How far the sources of each language differ, and by which terms: ``lang, source, part, item, value, rank``.

    ``part`` is ``pair`` for the divergence of ``source`` from each other
    source of the language (``item``), summed over all kept terms, or ``term``
    for the ``most_terms`` terms (``item``) that the source uses most beyond
    their share in the language.  ``rank`` counts from 1 within each part, by
    ``value`` descending, then by the bytes of ``item``.

    Null texts, languages and sources count as empty text, and every row as a
    document of its own.  A source without kept terms is compared like any
    other, with counts of 0.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = store(term_stripes(docs, least_documents), "term-stripes")
    used = stripes.select("lang", F.explode("counts").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.n").alias("n"))
    totals = (docs.select("lang", "source", F.lit(0).cast("long").alias("n")).union(used.select("lang", "source", "n"))
              .groupBy("lang", "source").agg(F.sum("n").alias("n")))
    languages = (stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
                 .unionByName(docs.select("lang", F.lit(0).cast("long").alias("terms")).distinct()).groupBy("lang").agg(F.sum("terms").alias("terms")))
    counted = totals.groupBy("lang").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("sources")).join(languages.hint("merge"), "lang")
    groups = F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / GROUP_COUNTS).cast("int").alias("groups")
    counted = store(counted.select("lang", "all", "terms", groups), "language-terms")
    dealt = stripes.join(counted.select("lang", "groups").hint("merge"), "lang").withColumn("group", F.pmod(F.xxhash64("term"), F.col("groups")).cast("int"))
    met = totals.join(counted.hint("merge"), "lang").select("lang", "source", "n", "all", "terms", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    values = dealt.select("lang", "term", "counts", "group").groupBy("lang", "group").cogroup(met.groupBy("lang", "group")).applyInArrow(_compare(most_terms), _VALUES)
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
