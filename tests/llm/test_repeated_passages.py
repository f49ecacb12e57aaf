import random
import re

from marquee.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string"


def expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        drop = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                drop.update(range(k, k + window))
        out[i] = (len(own), len(drop), " ".join(w for k, w in enumerate(own) if k not in drop))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") for _ in range(30))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, passage), (5, passage), (6, "x " * 500)]
    for i in range(7, 60):
        own = " ".join(rng.choice(["é", "ab", "Ab", "c", "d e"]) for _ in range(rng.randrange(0, 60)))
        rows.append((i, own + rng.choice([" ", "\n\r "]) + passage[rng.randrange(20):] + " " + own))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    for window in (4, 13):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeated_passages(docs, window).collect()}
        assert got == expected(rows, window)


def test_empty_table_null_and_repeated_ids(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text, ""), (1, text, ""), (1, text, "")], SCHEMA)
    got = remove_repeated_passages(docs).collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(20, 0)] * 3
