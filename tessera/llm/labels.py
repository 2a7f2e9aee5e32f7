"""Labelled documents for fitting: all of them, or a sample of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast

# About how many labelled documents a classifier learns from at most.
LABEL_LIMIT = 100_000
_SHARES = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document, from the CRC-32 of its id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def known_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, label`` (0 or 1) of every labelled document. Null ids, null labels and ids
    with contradictory labels are left out; repeated rows count once."""
    return (labels.select("doc_id", F.col(column).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
            .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("_other"))
            .where(F.col("label") == F.col("_other")).drop("_other"))


def labelled_sample(labels: DataFrame, column: str, limit: int = LABEL_LIMIT) -> DataFrame:
    """The ``known_labels`` of about ``limit`` documents at most. Beyond the limit, ids
    are kept by hash, so the choice is fixed and evenly spread."""
    known = known_labels(labels, column)
    share = limit / max(limit, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(_SHARES)) < int(share * _SHARES))
    return known


def with_labels(docs: DataFrame, labelled: DataFrame, text: str = "text", how: str = "left") -> DataFrame:
    """``text, label`` of documents; ``labelled`` is broadcast if a count finds it small."""
    return (docs.select("doc_id", F.col(text).alias("text"))
            .join(bounded_broadcast(labelled), "doc_id", how).select("text", "label"))
