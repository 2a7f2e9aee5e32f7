"""Since when and until when each report row was listed in the sent workbooks.

Runs see case files as the change log had reached them by then. A version of a
file puts its row into the report from the run that first sees both the version
and some metadata of the file, until the run that sees the next version. A report
row is listed while at least one file puts it there, so counting the files that
come and go at each run gives its periods without building a report per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import previous_slot
from tessera.operators.arrival import reported_slot
from tessera.operators.changes import CASE_FILE_COLUMNS
from tessera.operators.facts import FILE_FIELDS, reject_reason, report_files
from tessera.plans.history import arrived_writes
from tessera.schemas import LAYOUT_KEY
from tessera.sources.tables import Sources, read_sources

FILE = ["tenant", "id"]


def seen_versions(case_file: DataFrame, file_changes: DataFrame) -> DataFrame:
    """The versions of each case file that runs saw: its columns, ``from_slot``, the
    first run to see the version (NULL for the snapshot), and ``to_slot``, the first
    to see the next one (NULL if none does).

    Changes arrive in ``change_id`` order. Of those that a run has seen, the one made
    last decides, so a late change may never show. A deletion ends a version and opens none."""
    decisive = F.max(F.struct("changed_at", "change_id", "op", *CASE_FILE_COLUMNS)).alias("change")
    per_run = (file_changes.withColumn("from_slot", reported_slot(file_changes, "change_id", "changed_at"))
               .groupBy("tenant", F.col("file_id").alias("id"), "from_slot").agg(decisive))
    runs = Window.partitionBy(*FILE).orderBy("from_slot")
    versions = (per_run.withColumn("change", F.max("change").over(runs.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("to_slot", F.lead("from_slot").over(runs)))
    changed = versions.groupBy(*FILE).agg(F.min("from_slot").alias("to_slot"))
    snapshot = (case_file.select(*FILE, *CASE_FILE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("from_slot"))
                .join(changed, FILE, "left"))
    return snapshot.unionByName(versions.where("change.op != 'delete'").select(
        *FILE, *[f"change.{name}" for name in CASE_FILE_COLUMNS], "from_slot", "to_slot"))


def row_periods(sources: Sources) -> DataFrame:
    """One row per report row and unbroken stretch of runs that list it.

    ``last_slot`` is NULL while the row is still listed. Windows cover one file or one
    report row, after reduction to a row per run, so files that share a row don't widen them."""
    versions = report_files(seen_versions(sources.case_file, sources.table("file_changes")), sources.classification,
                            sources.applicant, keep=("from_slot", "to_slot")).where(reject_reason(FILE_FIELDS).isNull())
    described = arrived_writes(sources.file_metadata).groupBy("tenant", "file_id").agg(
        F.min("reported_slot").alias("described"))
    listed = (versions.join(described, ["tenant", "file_id"])
              .withColumn("from_slot", F.greatest("from_slot", "described"))
              .where("to_slot is null or from_slot < to_slot"))
    steps = F.array(F.struct(F.col("from_slot").alias("slot"), F.lit(1).alias("files")),
                    F.struct(F.col("to_slot").alias("slot"), F.lit(-1).alias("files")))
    runs = Window.partitionBy(*LAYOUT_KEY).orderBy("slot")
    return (listed.select(*LAYOUT_KEY, F.inline(steps)).where("slot is not null")
            .groupBy(*LAYOUT_KEY, "slot").agg(F.sum("files").alias("files"))
            .withColumn("present", F.sum("files").over(runs.rowsBetween(Window.unboundedPreceding, 0)) > 0)
            .withColumn("before", F.lag("present", 1, False).over(runs))
            .where("present != before")
            .withColumn("gone", F.lead("slot").over(runs))
            .where("present")
            .select(*LAYOUT_KEY, F.col("slot").alias("first_slot"), previous_slot("gone").alias("last_slot")))


def report_row_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each report row, the runs whose workbooks listed it, to answer since when
    and until when a case was reported under a status."""
    return row_periods(read_sources(spark, sf_dir))
