"""Jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds
``<table>.parquet``, and returns one row per document, page or conversation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, chat, clustering, decontaminate, html_text, language, manifest, pii, quality_model,
                         quality_rules, records, simhash)
from tessera.llm.labels import fold, known_labels
from tessera.session import work_dir

# Bytes of text handed to a Python worker at once.
BATCH_BYTES = 8 << 20


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the folder; long texts reach Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it. The
    trusted target set is every document labelled good."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    ratios = quality_rules.fit(docs, known_labels(labels, "quality").where("label = 1"))
    m = F.col("m")
    return (docs.select("doc_id", quality_rules.measure(ratios, F.col("text")).alias("m"))
            .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                    quality_rules.base_failed(m).alias("base_failed"), quality_rules.kept(m).alias("kept"), "m.ratio"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is of good quality. Documents in one
    fold of three are held out: their labels are never read."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_model.fit(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_model.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in each document: counts of the fixed kinds, and all spans."""
    marked = pii.mark(table(spark, sf_dir, "documents").select("doc_id", "text"), pii.fit(spark))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(pii.PATTERNS)]
    return marked.select("doc_id", *counts, F.sha2(pii.describe(F.col("base")), 256).alias("base_sha256"),
                         pii.describe(F.col("spans")).alias("spans"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontaminate.find_passages(table(spark, sf_dir, "documents").select("doc_id", "text"),
                                        table(spark, sf_dir, "benchmark"))
    items = decontaminate.item_ids(F.col("found.passages"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the text decoded from them, as digests."""
    ranks = bpe.read_ranks(bpe.default_ranks())
    encoded = table(spark, sf_dir, "documents").select("doc_id", bpe.round_trip(ranks, F.col("text")).alias("t"))
    return encoded.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("t.ids", 256).alias("ids_sha256"), "t.decoded_sha256")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, sf_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract(html_text.fit(), F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, then reads turns and trained text back from the result, as digests."""
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("formatted"), F.col("mask")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents as binary records in a new folder
    of the work area, and describes each document as the files give it back."""
    folder = work_dir(spark, "records", uuid.uuid4().hex)
    files = records.write_records(table(spark, sf_dir, "documents"), folder,
                                  records.read_tokenizer(records.default_tokenizer()))
    return (records.read_records(spark, folder, files)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding of 64 components, out of 40 after five
    rounds, with its distance and a digest of the cluster's centroid."""
    found = clustering.cluster(table(spark, sf_dir, "embeddings"), k=40, dims=64, rounds=5, seed=2)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def document_proofs(docs: DataFrame) -> DataFrame:
    """Each document's leaf and proof in the Merkle tree over all ``docs``, and
    whether the text in the column ``received`` still leads to its root."""
    def leaf(text: str) -> Column:
        return manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select("doc_id", "source", leaf("text").alias("leaf"), leaf("received").alias("received"))
    proven = manifest.manifest(leaves, group="source", order="doc_id")
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         manifest.fold_proof(F.col("received"), F.col("proof")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document. Documents in one fold of four are held
    out: nothing is learnt from them."""
    docs = table(spark, sf_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.predict(language.fit(docs.where(~held_out)), F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
