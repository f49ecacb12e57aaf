"""Texts and labels here are made up for the tests."""

import random

import numpy as np

from marquee.llm import quality
from marquee.llm.quality import CHUNK, HOP, _gradients, _new_model, chunk_starts, learn_quality, score_quality

SCHEMA = "doc_id long, text string, score int"


def _table(spark, n=240, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        if i % 3 == 0:
            at = rng.randrange(len(words) - 12)
            words[at:] = [w.upper() + "!!" for w in words[at:]]
        rows.append((i, " ".join(words), 0))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(n)], "doc_id long, quality int")


def test_learns_what_the_labels_mark(spark):
    docs, labels = _table(spark)
    held_out = "doc_id % 4 = 1"
    model = learn_quality(docs, labels.where(f"NOT ({held_out})"))
    got = score_quality(docs.where(held_out), model).collect()
    assert len(got) == 60
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got) >= 57


def test_odd_texts_and_missing_labels(spark):
    docs, labels = _table(spark, 60)
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (None, "ok", 0), (3, "x" * 3_000_000, 0)]
    odd = spark.createDataFrame(rows, SCHEMA)
    model = learn_quality(docs.union(odd), labels)
    got = score_quality(odd, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert learn_quality(docs, labels.where("false")) is None
    assert {r.score for r in score_quality(odd, None).collect()} == {0.5}
    assert score_quality(odd.where("false"), model).count() == 0


def test_chunks_cover_all_of_a_text():
    for size in (0, 1, HOP, CHUNK, CHUNK + 1, CHUNK + HOP, 5000):
        starts = chunk_starts(size)
        assert starts[0] == 0 and starts[-1] + CHUNK >= size and (np.diff(starts) == HOP).all()
        assert size <= CHUNK or starts[-1] + CHUNK - HOP < size


def test_a_text_scores_the_same_in_any_company(spark, monkeypatch):
    texts = ["word " * 700, "", "UPPER!! " * 90]
    model = _new_model(5)

    def scores(rows):
        return {r.text_id: round(r.score, 5) for r in score_quality(
            spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1), model).toDF("text_id", "score").collect()}
    together = scores(texts)
    assert [scores([t])[0] for t in texts] == list(together.values())


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(2)
    model = _new_model(2, width=3, filters=4, hidden=3)
    for name, part in vars(model).items():
        setattr(model, name, part.astype(np.float64))
    chunks = rng.integers(0, 256, (5, CHUNK)).astype(np.uint8)
    owner, labels, weights = np.array([0, 0, 1, 2, 2]), np.array([1.0, 0.0, 1.0]), np.array([1.0, 2.0, 0.5])

    def loss():
        means = np.stack([quality._features(model, chunks[owner == k]).mean(axis=0) for k in range(3)])
        p = quality._probability(means @ model.out + model.out_bias)
        return -(weights * np.log(np.where(labels == 1, p, 1 - p))).mean()

    for part, gradient in zip(model.parts(), _gradients(model, chunks, owner, labels, weights)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        step, kept = 1e-5, part[at]
        part[at] = kept + step
        above = loss()
        part[at] = kept - step
        below = loss()
        part[at] = kept
        assert abs((above - below) / (2 * step) - gradient[at]) < 1e-3 * max(1, abs(gradient[at]))
