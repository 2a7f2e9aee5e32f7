"""Counts and models cover every document and every label."""

import numpy as np

from tessera.llm import queries, quality_rules


def test_every_good_document_is_trusted(spark, scratch, monkeypatch):
    # made-up labels, more than a fitted sample would hold
    spark.range(150_000).selectExpr("id doc_id", "1 quality", "0 toxic").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "a text")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    seen = []
    monkeypatch.setattr(quality_rules, "fit", lambda docs, trusted: seen.append(trusted.count()) or np.zeros(quality_rules.BUCKETS))
    queries.quality_verdicts(spark, scratch)
    assert seen == [150_000]
