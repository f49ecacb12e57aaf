import math

import numpy as np

from marquee.llm import nearest
from marquee.llm.nearest import search, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score int"


def expected(rows, k):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 1, 8).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 420)] + [(420, None), (421, [None] * 8), (450, [float("nan")] * 8), (500, [1.0]), (501, [2.0]), (600, []), (601, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    for part_values, sample in ((1_280_000, 4096), (800, 4096), (800, 20)):
        monkeypatch.setattr(nearest, "PART_VALUES", part_values)
        monkeypatch.setattr(nearest, "SAMPLE", sample)
        got = top_inner_products(df.where("vec_id % 50 = 0"), df).collect()
        assert {tuple(r) for r in got} == expected(rows, 5) and len(got) == len(expected(rows, 5))


def test_tree_search_prunes_and_stays_exact(monkeypatch):
    scored, offer = [], nearest._Best.offer
    monkeypatch.setattr(nearest._Best, "offer", lambda self, rows, scores, *ids: (scored.append(scores.size), offer(self, rows, scores, *ids)))
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 2000, (20, 16))
    data = (centres[rng.integers(0, 20, 5000)] + rng.normal(0, 20, (5000, 16))).astype(np.int64)
    ids = rng.permutation(5000)
    scores, found = search(data[:100], ids[:100], data, ids, 3)
    for q in range(100):
        want = sorted((-int(s), int(i)) for s, i in zip(data @ data[q], ids) if i != ids[q])[:3]
        assert [(-int(s), int(i)) for s, i in zip(scores[q], found[q])] == want
    assert sum(scored) < 0.2 * 100 * 5000


def test_queries_skip_distant_balls(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_VALUES", 800)
    rng = np.random.default_rng(2)
    centres = 10 * np.eye(8)
    rows = [(i, (centres[i % 8] + rng.normal(0, 0.1, 8)).tolist()) for i in range(800)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    sent, deal = spark.sparkContext.accumulator(0), nearest._deal_queries

    def counted(*args):
        def run(batches):
            for batch in deal(*args)(batches):
                sent.add(batch.num_rows)
                yield batch
        return run
    monkeypatch.setattr(nearest, "_deal_queries", counted)
    got = top_inner_products(df.where("vec_id % 50 = 0"), df).collect()
    assert {tuple(r) for r in got} == expected(rows, 5)
    assert 16 <= sent.value <= 48  # 16 queries and at least 8 balls


def test_unstructured_vectors_make_a_tree_too():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(0, 0.125, (2000, 64)))
    tree = nearest.cover_tree(vectors, np.arange(2000))
    assert len(tree.children) > 1 and sorted(np.concatenate([c.rows for c in tree.children])) == list(range(2000))


def test_repeated_ids_hide_no_neighbours(spark):
    rows = [(0, [1.0, 0.0])] * 8 + [(i, [1.0, 0.0]) for i in range(1, 8)] + [(50, [0.0, 1.0]), (50, [0.0, 2.0]), (51, [0.0, 1.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = sorted(tuple(r) for r in top_inner_products(df.where("vec_id = 0"), df.where("vec_id <> 50"), k=5).collect())
    assert got == [(0, r, r, 256 ** 2) for r in range(1, 6)]
    got = sorted(tuple(r) for r in top_inner_products(df.where("vec_id = 50"), df, k=1).collect())
    assert got == [(50, 1, 51, 256 ** 2), (50, 1, 51, 2 * 256 ** 2)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_inner_products(empty, empty).count() == 0
