import random
import re

from marquee.llm.phrases import benchmark_overlap

SCHEMA = "doc_id long, text string, items int"
ITEMS = "item_id long, text string, doc_id int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, length):
    out = {}
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for s in range(max(1, len(w) - length + 1) if w else 0):
                run = w[s:s + length]
                for k in range(len(own) - len(run) + 1):
                    if own[k:k + len(run)] == run:
                        hit.update(range(k, k + len(run)))
                        found.add(str(item))
        out[i] = (len(own), len(hit), sorted(found))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    draw = lambda n: [rng.choice(["the", "of", "É", "é", "Fox", "x1", "日本", "jumps", "over", "a"]) for _ in range(n)]
    items = [(1, None), (2, ""), (3, "É the"), (4, "over")] + [(i, " ".join(draw(rng.randrange(3, 20)))) for i in range(5, 25)]
    docs = [(0, None), (1, ""), (2, ", the?"), (3, "the the the " * 50)]
    for i in range(4, 40):
        inner = rng.choice(items)[1] or ""
        docs.append((i, rng.choice([" ", "-", "\n"]).join(draw(rng.randrange(30)) + inner.upper().split(" ") + draw(5))))
    frames = spark.createDataFrame([(*d, 0) for d in docs], SCHEMA), spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(*frames, window=6).collect()}
    assert got == expected(docs, items, 6)


def test_slop_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a quick and brown fox", 0), (None, "quick brown fox", 0)], SCHEMA)
    items = spark.createDataFrame([(1, "quick brown fox", 0)], ITEMS)
    assert [r["items"] for r in benchmark_overlap(docs, items, 3).collect()] == [[], []]
    near = {r.doc_id: r["items"] for r in benchmark_overlap(docs, items, 3, slop=1).collect()}
    assert near == {1: ["1"], None: []}
    swapped = spark.createDataFrame([(1, "x b a y", 0), (2, "x a b y", 0), (3, "b x x a", 0)], SCHEMA)
    pair = spark.createDataFrame([(1, "a b", 0)], ITEMS)
    assert {r.doc_id: r.n_hit for r in benchmark_overlap(swapped, pair, 2, slop=1).collect()} == {1: 2, 2: 2, 3: 0}
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert benchmark_overlap(docs, items.limit(0)).count() == 2
