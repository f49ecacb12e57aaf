import random
import re
from collections import Counter, defaultdict

import numpy as np

from marquee.llm import source_terms
from marquee.llm.source_terms import shares, source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, value int, n int"


def expected(rows, least, most):
    """The divergences by definition, from one table of counts in Python integers."""
    docs, uses, groups = Counter(), defaultdict(Counter), set()
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        groups.add((lang, source))
        docs.update((lang, t) for t in set(terms))
        uses[lang, source].update(terms)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (of, t), n in docs.items() if of == lang and n >= least]
        own = {s: {t: uses[lang, s][t] for t in kept} for of, s in groups if of == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}

        def p(counts, t):
            return 1 + 10 ** 9 * (counts[t] + 2) // (sum(counts.values()) + 2 * len(kept))

        for s, counts in own.items():
            pairs = [(-sum((p(counts, t) - p(other, t)) ** 2 // (p(counts, t) + p(other, t)) for t in kept), o.encode(), o)
                     for o, other in own.items() if o != s]
            terms = [(-((p(counts, t) - p(whole, t)) ** 2 // (p(counts, t) + p(whole, t))), t.encode(), t)
                     for t in kept if counts[t] and p(counts, t) > p(whole, t)]
            out |= {(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(sorted(terms)[:most], 1)}
    return out


def test_matches_the_definition(spark, monkeypatch):
    rng = random.Random(4)
    words = ["the", "The", "été", "ÉTÉ", "a1b", "x y", "naïve", "don't", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(i, rng.choice(["en", "fr", None, "de"]), rng.choice(["s1", "s2", "é3", None]),
             rng.choice([None, "", " ".join(rng.choices(words, k=rng.randrange(1, 60)))]), 1, 2) for i in range(400)]
    rows += [(900, "xx", "only", "alone", 1, 2), (901, "yy", "one", None, 1, 2), (902, "yy", "two", "..", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = source_divergence(docs, 3, 4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == expected(rows, 3, 4)


def test_spilled_stripes_and_long_texts_change_nothing(monkeypatch):
    import pyarrow as pa
    rows = [("en", "s", "aa bb aa " * 50), ("en", "t", "bb CC\tdd"), ("en", "s", ""), ("de", "s", "aa")]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "source", "text"])

    def totals():
        out = Counter()
        for stripe in source_terms._fold(iter([batch])):
            for row in stripe.to_pylist():
                out[row["lang"], row["term"], "df"] += row["df"]
                for pair in row["counts"]:
                    out[row["lang"], row["term"], pair["source"]] += pair["n"]
        return out

    whole = totals()
    assert whole["en", "aa", "s"] == 100 and whole["en", "bb", "df"] == 2
    monkeypatch.setattr(source_terms, "STRIPE_ENTRIES", 2)
    monkeypatch.setattr(source_terms, "SPLIT_BYTES", 7)
    assert totals() == whole


def test_shares_are_exact_for_large_counts():
    counts, total = [1, 7, 10 ** 15 + 7, 3 * 10 ** 14], 2 * 10 ** 15 + 1
    assert shares(np.array(counts), np.int64(total)).tolist() == [1 + 10 ** 9 * c // total for c in counts]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
