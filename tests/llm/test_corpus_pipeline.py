"""The stages of the corpus pipeline, each on what the one before it left."""

import os

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, data_root, documents):
    folder = os.path.join(data_root, "sf0.01")
    docs, left = documents["sf0.01"], [documents["sf0.01"].count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder).cache()
        if name != "pack":
            assert out.columns == docs.columns
            left.append(out.select("doc_id").distinct().count())
        docs = out
    assert left[1] == left[0] and left[2] > 0.85 * left[1] and left[3] > 0.8 * left[2]
    assert docs.count() > 0


def test_stages_take_odd_rows(spark, data_root, documents, odd_rows, no_rows):
    folder = os.path.join(data_root, "odd")
    for docs in (documents["odd"], odd_rows, no_rows):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).cache()
            docs.count()
        assert corpus_pipeline.pack_sequences(spark, docs, folder).count() >= docs.count()


def test_one_of_repeated_rows_stays(spark, odd_rows):
    left = corpus_pipeline.drop_near_duplicates(spark, odd_rows, "").collect()
    assert sorted(str(r.doc_id) for r in left) == ["1", "2", "5", "6", "7", "8", "None"]


def test_different_texts_with_one_id_stay(spark):
    texts = [(1, "a walk along the river in the early morning light"), (1, "how to bake bread with rye flour and much patience"),
             (1, "how to bake bread with rye flour and much patience"), (2, "a walk along the river in the early morning light")]
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts], "doc_id bigint, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == texts[:2]


def test_unreadable_documents_are_dropped(spark, documents):
    # Made up for the test: digits, random letters and languages that no document declares.
    texts = ["2024 17 3.5 991", "xq zvk wqj pfl", "Zażółć gęślą jaźń i pchnij w tę łódź jeża", "こんにちは 世界 今日 は"]
    docs = documents["sf0.01"]
    planted = spark.createDataFrame([(-1 - i, t, lang, "src1", len(t)) for i, t in enumerate(texts * 2) for lang in [("en", None)[i // 4]]], docs.schema)
    left = corpus_pipeline.drop_unreadable(spark, docs.unionByName(planted), "")
    assert left.filter("doc_id < 0").collect() == [] and left.count() == docs.count()
