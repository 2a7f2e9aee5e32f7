"""Facts: active case files joined to classification, applicants and metadata.

The literal fact is one row per file x applicant row x active metadata row.
Two forms are built:

* row-level facts, for outputs that list metadata rows (``project_facts``);
* aggregated facts, one row per (tenant, file, group, variable), which carry
  the row count, the applicant count and the winning write. Metadata is
  aggregated *before* it meets the files, so a file holding a large share of
  all metadata collapses to a few rows on the map side and the file join has
  no hot key. Applicant rows only repeat facts, so they travel as a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import null_to_empty
from tessera.operators.joins import BROADCAST_MAX_ROWS, has_at_most, salted_join

# Fact fields that must not be NULL, in the order a reject names them.
REQUIRED_FIELDS = ("pais", "code", "creation_date", "status", "group_name", "variable")
FILE_FIELDS = REQUIRED_FIELDS[:4]


def filter_active(df: DataFrame) -> DataFrame:
    """Rows whose ``active`` flag equals 1; 0, other values and NULL drop."""
    return df.where(F.col("active") == 1)


def dimension_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                   spread_by: str | None = None,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a small one: broadcast when the small side is
    within ``max_rows``, else a salted shuffle join (the keys of a small
    dimension are few, so a plain shuffle would put whole keys in one task)."""
    if has_at_most(small, max_rows):
        return big.join(F.broadcast(small), keys, how)
    return salted_join(big, small, keys, how, spread_by=spread_by)


def classified_files(case_file: DataFrame, classification: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Active case files with their classification name as ``pais``, and the columns in ``keep``.

    A NULL or unmatched ``classification_id`` drops the file."""
    files = filter_active(case_file).select(
        "tenant", "id", "code", "creation_date", "status", "classification_id", *keep)
    names = classification.select(
        "tenant", F.col("id").alias("classification_id"), F.col("name").alias("pais"))
    return dimension_join(files, names, ["tenant", "classification_id"], spread_by="id")


def applicant_counts(applicant: DataFrame) -> DataFrame:
    """Applicant rows per file, exact repeats included."""
    return applicant.groupBy("tenant", "file_id").agg(F.count(F.lit(1)).alias("n_applicants"))


def report_files(case_file: DataFrame, classification: DataFrame,
                 applicant: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per active, classified file with at least one applicant; ``keep``
    names further columns of ``case_file`` to carry along."""
    files = classified_files(case_file, classification, keep).withColumnRenamed("id", "file_id")
    return (files.join(applicant_counts(applicant), ["tenant", "file_id"], "inner")
            .select("tenant", "file_id", "pais", "code", "creation_date", "status",
                    "n_applicants", *keep))


def attribute_writes(file_metadata: DataFrame) -> DataFrame:
    """Active metadata aggregated per (tenant, file, group, variable).

    ``win`` is the highest ``(seq, value)`` with NULL read as ``''``;
    ``n_rows`` counts the rows and ``first_written_at`` is the earliest write.
    """
    return (filter_active(file_metadata)
            .groupBy("tenant", "file_id", "group_name", F.col("name").alias("variable"))
            .agg(F.max(F.struct(F.col("seq"), null_to_empty("value").alias("value"),
                                F.col("written_at"))).alias("win"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("written_at").alias("first_written_at")))


def reject_reason(fields=REQUIRED_FIELDS):
    """The first required field that is NULL, or NULL if none is."""
    expr = None
    for name in fields:
        cond = F.col(name).isNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def aggregated_facts(files: DataFrame, writes: DataFrame) -> DataFrame:
    """Aggregated facts with their reject reason (NULL when accepted).

    ``n_facts`` is the number of literal facts the row stands for."""
    return (writes.join(files, ["tenant", "file_id"], "inner")
            .withColumn("n_facts", F.col("n_rows") * F.col("n_applicants"))
            .withColumn("reason", reject_reason()))


def active_metadata_rows(file_metadata: DataFrame) -> DataFrame:
    """Active metadata rows with ``name`` read as ``variable``."""
    return filter_active(file_metadata).select(
        "tenant", "file_id", "group_name", F.col("name").alias("variable"), "value", "seq",
        "written_at")


def metadata_file_join(rows: DataFrame, files: DataFrame, how: str = "inner",
                       hot: DataFrame | None = None) -> DataFrame:
    """Join metadata rows to a table with one row per file, salting hot files."""
    return salted_join(rows, files, ["tenant", "file_id"], how, spread_by="seq", hot=hot)


def project_facts(case_file: DataFrame, classification: DataFrame, applicant: DataFrame,
                  file_metadata: DataFrame) -> DataFrame:
    """The literal facts: one row per file x applicant row x active metadata row."""
    files = report_files(case_file, classification, applicant)
    rows = metadata_file_join(active_metadata_rows(file_metadata), files)
    return (rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("n_applicants").cast("int"))))
            .select("tenant", "pais", "file_id", "code", "creation_date", "status",
                    "group_name", "variable", "value", "seq"))


def join_applicant(case_file: DataFrame, classification: DataFrame,
                   applicant: DataFrame) -> DataFrame:
    """Active classified files with at least one applicant, and their count."""
    return (report_files(case_file, classification, applicant)
            .select("tenant", F.col("file_id").alias("id"),
                    F.col("n_applicants").alias("applicant_rows")))


def join_metadata(case_file: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Active files joined to their active metadata rows, one row per row."""
    files = filter_active(case_file).select("tenant", F.col("id").alias("file_id"), "code")
    rows = metadata_file_join(active_metadata_rows(file_metadata), files)
    return rows.select("tenant", "file_id", "code", "group_name", "variable", "value", "seq")
