import os
import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import languages
from marquee.llm.languages import best_path, identify_languages, learn_languages


def test_best_path_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores, penalty = rng.normal(0, 3, (6, 3)), 4.0
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        worth = lambda p: scores[np.arange(6), p].sum() - penalty * (np.diff(p) != 0).sum()
        assert np.isclose(worth(best_path(scores, penalty)), max(map(worth, paths)))


def test_accuracy_on_unseen_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = learn_languages(docs.where("doc_id % 3 != 1"))
    found = identify_languages(docs.where("doc_id % 3 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_mixed_scripts_nulls_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, spans int"
    learn = spark.createDataFrame([(1, "the cat sat on the mat with the hat", "en", 0), (2, "кошка сидела на коврике", "ru", 0),
                                   (3, None, "en", 0), (4, "no label", None, 0)], schema)
    model = learn_languages(learn)
    mixed = "the cat sat on the mat. кошка сидела на коврике"
    texts = [(1, mixed, None, 0), (2, None, None, 0), (3, "123 !", None, 0), (3, "", None, 0), (None, "кошка", None, 0)]
    rows = identify_languages(spark.createDataFrame(texts, schema), model).collect()
    assert rows[0].spans == "en:0:22,ru:24:47" and rows[0].lang_pred == "ru"
    assert [r.lang_pred for r in rows[1:]] == ["und", "und", "und", "ru"]
    nothing = learn_languages(learn.limit(0))
    assert [r.lang_pred for r in identify_languages(learn, nothing).collect()] == ["und"] * 4


def test_long_texts_are_read_in_parts():
    rng = random.Random(8)
    text = "".join(rng.choice(["wörter ", "les mots\n", "x", "  ", "1", "слово "]) for _ in range(900))
    model = languages.LanguageModel(["a", "b"], np.random.default_rng(1).random((languages.BUCKETS, 2)).astype(np.float32), np.ones((14, 2), bool))
    whole = languages._word_scores([text, None, text], model)
    cut, languages._parts.__defaults__ = languages._parts.__defaults__, (50,)
    try:
        assert len(languages._parts(text)) > 20
        assert "".join(part for _, part in languages._parts(text)) == text
        parts = languages._word_scores([text, None, text], model)
    finally:
        languages._parts.__defaults__ = cut
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts))
