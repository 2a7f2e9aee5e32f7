"""Stages of the corpus pipeline on rows with repeated and missing ids."""

import hashlib

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, scratch):
    copied, unique, unnamed = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "elm", "fir"))
    rows = [(1, copied), (2, copied), (2, unique), (3, unique), (3, unique), (None, copied), (None, unnamed), (None, unnamed)]
    spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.near_duplicate_stage(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(copied, 1), (unique, 2), (unnamed, None)]


def test_token_ids_decode_to_the_text(spark, scratch):
    texts = ["The cat  sat.\n", "é ß 中 🙂", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.token_stage(spark, docs, scratch).collect()}
    assert got == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in enumerate(texts)}
