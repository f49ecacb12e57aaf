import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the cat sat", None), (2, "кошка", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_stages_take_effect(spark, tmp_path):
    text = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    other = " ".join(f"term{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    leak = " ".join(f"leak{chr(97 + k)}" for k in range(12))
    rows = [(1, text, "en", "s", 0), (2, text.replace("wordaa", "x").replace(" ", "\n", 3), "en", "s", 0), (3, None, "en", "s", 0), (4, "123", None, "s", 0),
            (5, f"before {leak} after", "en", "s", 0), (6, f"{other}\n{text}", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {1, 2, 5, 6}
    assert kept[1][6] == other and kept[1][1] == text
    assert set(kept[3]) == set(kept[2]) - {5} and {1, 6} <= set(kept[3])
    final = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert final.columns == ["doc_id", "n_tokens", "ids"] and final.count() == len(kept[3])
