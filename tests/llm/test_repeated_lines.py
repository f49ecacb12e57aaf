import os
import random
import re

from marquee.llm import repeated_lines
from marquee.llm.repeated_lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, gone int, n_lines int"


def expected(rows, share, least):
    seen, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n") if text is not None else []:
            own = {w for w in re.split(r"[\x20\x09-\x0D]+", line) if w}
            if len(own) >= least:
                if not any(100 * len(own & s) >= share * len(own | s) for s in seen):
                    kept.append(line)
                seen.append(own)
            else:
                kept.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(9)
    base = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 25))] for _ in range(15)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "a b c d e"), (4, "e d\tc b a\na b")]
    for i in range(5, 60):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(4)):
                line[rng.randrange(len(line))] = f"v{rng.randrange(200)}"
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    rng.shuffle(rows)
    got = remove_repeated_lines(spark.createDataFrame([(*r, 7, 8) for r in rows], SCHEMA))
    assert got.columns == ["doc_id", "text", "gone", "n_lines", "n_lines_", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows, 80, 1)


def test_short_lines_are_compared_too(spark):
    rows = [(1, "All rights reserved.\n\na b c d\nMenu"), (2, "Menu\n\nreserved. All rights\na b c d e\nb c d"), (3, "Menu bar\na b c d f")]
    got = remove_repeated_lines(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    assert {r.doc_id: r.text for r in got.collect()} == {1: rows[0][1], 2: "\nb c d", 3: "Menu bar"}


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_lines(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f", 0, 0), (1, "a b c d e f", 0, 0)], SCHEMA)
    assert [r.text for r in remove_repeated_lines(docs).collect()] == ["a b c d e f"] * 2


def test_long_lines_and_few_candidates(spark, monkeypatch):
    """Long lines that share rare words and little else are told apart before they are paired."""
    rng, stored = random.Random(4), {}

    def store(df, name, write=repeated_lines.store):
        stored.setdefault(name, []).append(write(df, name))
        return stored[name][-1]

    monkeypatch.setattr(repeated_lines, "store", store)
    lines = [[f"w{k}" for k in rng.sample(range(2000), rng.randrange(80, 200))] for _ in range(60)]
    for line in lines[:20]:
        copy = list(line)
        for k in rng.sample(range(len(copy)), rng.randrange(len(copy) // 6)):
            copy[k] = f"v{rng.randrange(2000)}"
        lines.append(copy)
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    got = remove_repeated_lines(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows, 80, 1)
    assert sum(pairs.count() for pairs in stored["line-pairs"]) <= 40


def test_low_shares(spark):
    """Similar lines may have no two neighbouring words in common if they need to share only a half or less."""
    rng = random.Random(5)
    base = [rng.sample(range(60), rng.randrange(2, 16)) for _ in range(6)]
    rows = [(i, " ".join(f"w{k}" if rng.random() < 0.7 else f"v{rng.randrange(99)}" for k in rng.choice(base))) for i in range(60)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    for share in (30, 50, 60):
        assert {r.doc_id: r.text for r in remove_repeated_lines(docs, share).collect()} == expected(rows, share, 1)


def test_plans_hold_no_table_of_words(spark, monkeypatch):
    """What the driver keeps for a query is small, however many words there are to tell apart."""
    plans = []

    def store(df, name, write=repeated_lines.store):
        plans.append(len(df._jdf.queryExecution().analyzed().toString()))
        return write(df, name)

    monkeypatch.setattr(repeated_lines, "store", store)
    remove_repeated_lines(spark.createDataFrame([(1, "a b c d e f", 0, 0)], SCHEMA))
    assert max(plans) < 100_000


def test_edited_copies_too_far_apart_are_not_paired(spark, monkeypatch):
    """Lines that share many words with each other, but too few, are told apart before their words are compared."""
    rng, stored = random.Random(6), []

    def store(df, name, write=repeated_lines.store):
        df = write(df, name)
        stored.extend([df] if name in ("line-candidates", "line-pairs") else [])
        return df

    monkeypatch.setattr(repeated_lines, "store", store)
    base = [f"word{k}" for k in range(60)]
    rows = []
    for i in range(80):
        line = list(base)
        for k in rng.sample(range(60), 8):
            line[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(line)))
    got = remove_repeated_lines(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    assert {r.doc_id: r.text for r in got.collect()} == expected(rows, 80, 1)
    assert sum(pairs.count() for pairs in stored) <= 80


def test_stored_tables_are_smaller_than_the_texts(spark, monkeypatch):
    """What is written about lines that resemble no other stays well below the size of their text."""
    rng, sizes = random.Random(7), []

    def store(df, name, write=repeated_lines.store):
        df = write(df, name)
        sizes.extend(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
        return df

    monkeypatch.setattr(repeated_lines, "store", store)
    rows = [(i, "\n".join(" ".join(f"{rng.randrange(10**5)}" for _ in range(100)) for _ in range(50))) for i in range(80)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    assert repeated_lines.repeated_lines(docs.coalesce(1)).count() == 0
    assert sum(sizes) < 0.45 * sum(len(text) for _, text in rows)
