"""The case-file change log: merge captured changes into a snapshot.

Per file, only the latest change applies (latest ``changed_at``, then the
higher ``change_id``). The latest change is a maximum, so a record delivered
twice, or a late record older than one already seen, cannot alter it; the
merge is idempotent and order-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CASE_FILE_COLUMNS = ("code", "creation_date", "status", "identifier", "classification_id",
                     "active")


def latest_changes(file_changes: DataFrame) -> DataFrame:
    """One row per (tenant, file_id): the change that decides the file."""
    latest = F.max(F.struct("changed_at", "change_id", "op", *CASE_FILE_COLUMNS))
    return (file_changes.groupBy("tenant", "file_id").agg(latest.alias("c"))
            .select("tenant", "file_id", "c.*"))


def merge_changes(case_file: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest change per file: delete removes the file; insert and
    update replace it with the change's image (NULLs included), creating it
    when the snapshot lacks it; files without changes stay as they are."""
    changed = latest.select("tenant", F.col("file_id").alias("id"))
    kept = case_file.join(changed, ["tenant", "id"], "left_anti")
    upserts = (latest.where(F.col("op") != F.lit("delete"))
               .select("tenant", F.col("file_id").alias("id"), *CASE_FILE_COLUMNS))
    return kept.select("tenant", "id", *CASE_FILE_COLUMNS).unionByName(upserts)


def file_versions(case_file: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Every version of each file with the time it was valid.

    The snapshot's row is the first version, without a start; each insert or
    update opens the next, and the following change, a delete included, ends it.
    Of changes at one time only the one with the highest id counts, so records
    delivered twice or out of order alter nothing."""
    decisive = F.max(F.struct("change_id", "op", *CASE_FILE_COLUMNS)).alias("c")
    changes = (file_changes.groupBy("tenant", F.col("file_id").alias("id"), F.col("changed_at").alias("valid_from"))
               .agg(decisive).select("tenant", "id", "valid_from", "c.op", *(f"c.{c}" for c in CASE_FILE_COLUMNS)))
    snapshot = case_file.select("tenant", "id", F.lit(None).cast("timestamp").alias("valid_from"),
                                F.lit("insert").alias("op"), *CASE_FILE_COLUMNS)
    in_time = Window.partitionBy("tenant", "id").orderBy(F.col("valid_from").asc_nulls_first())
    return (snapshot.unionByName(changes)
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .where(F.col("op") != F.lit("delete"))
            .withColumn("version", F.row_number().over(in_time).cast("long"))
            .select("tenant", "id", "version", "valid_from", "valid_to", *CASE_FILE_COLUMNS))
