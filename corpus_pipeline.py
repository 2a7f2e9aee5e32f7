"""Prepares a text corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order. Each is a function of (spark, docs, sf_dir)
and returns a DataFrame, which ``run`` writes as Parquet and reads again as the
next step's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, pii, quality_rules, simhash
from tessera.llm.labels import known_labels
from tessera.llm.queries import table
from tessera.session import new_dir, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of documents, with a new text and its length."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject, null texts included."""
    trusted = known_labels(table(spark, sf_dir, "labels"), "quality").where("label = 1")
    ratios = quality_rules.fit(docs, trusted)
    measured = docs.select(*COLUMNS, quality_rules.measure(ratios, F.col("text")).alias("_measures"))
    return measured.where(quality_rules.kept(F.col("_measures"))).select(*COLUMNS)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each SimHash group: that with the smallest id, a null id
    only if the group has no other. Ids may repeat, so rows are told apart by a
    number of their own, which is stored to stay the same when read again."""
    path = new_dir(spark, "numbered")
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    rows = spark.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    grouped = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    copies = grouped.where("doc_id._row != component_id._row").select("doc_id._row")
    return rows.join(copies, "_row", "left_anti").select(*COLUMNS)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the documents, and drops those with no word left."""
    found = decontaminate.find_passages(docs.select(*COLUMNS), table(spark, sf_dir, "benchmark"), out="_found")
    left = found.where("_found.n_hit = 0 or _found.n_hit < _found.n_words")
    return _with_text(left.withColumn("_text", decontaminate.cut_passages(F.col("text"), F.col("_found.passages"))), "_text")


def privacy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    marked = pii.mark(docs.select(*COLUMNS), pii.fit(spark), base="_base", spans="_spans")
    return _with_text(marked.withColumn("_text", pii.redact(F.col("text"), F.col("_spans"))), "_text")


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded_sha256``: byte-level BPE ids, packed as
    little-endian unsigned 32-bit integers, and the SHA-256 of the text that they
    decode to."""
    ranks = bpe.read_ranks(bpe.default_ranks())
    encoded = docs.select("doc_id", bpe.round_trip(ranks, F.col("text")).alias("t"))
    return encoded.select("doc_id", "t.ids", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), "t.decoded_sha256")


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("personal data", privacy_stage),
    ("byte-level BPE", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result stays in
    a new folder of the work area."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
