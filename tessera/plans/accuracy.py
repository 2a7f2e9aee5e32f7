"""How wrong each sent report was because metadata arrived late.

The report sent by a run shows the writes that had arrived; the true one shows all
writes due by then. Both change only when a write is due or arrives, so the
differences are counted as steps up and down at those runs, and added up per tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import slots_between
from tessera.operators.facts import FILE_FIELDS, metadata_file_join, reject_reason, report_files
from tessera.plans.history import CODE, arrived_writes
from tessera.schemas import LAYOUT_KEY
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import Sources, read_sources


def _in_both(facts: DataFrame, keys: list[str], value: str, best) -> DataFrame:
    """Per key and run, the best ``value`` among the facts that are new to the true
    report (``true``) and to the sent one (``sent``), either NULL without such facts."""
    both = F.array(F.struct(F.col("due_slot").alias("slot"), F.col(value).alias("true"), F.lit(None).alias("sent")),
                   F.struct(F.col("reported_slot").alias("slot"), F.lit(None).alias("true"), F.col(value).alias("sent")))
    return (facts.select(*keys, F.inline(both)).groupBy(*keys, "slot")
            .agg(best("true").alias("true"), best("sent").alias("sent")))


def missing_rows(rows: DataFrame) -> DataFrame:
    """Steps in the number of rows that only the true report has: ``tenant, slot, n_missing_rows``."""
    steps = F.array(F.struct(F.col("due_slot").alias("slot"), F.lit(1).alias("n_missing_rows")),
                    F.struct(F.col("reported_slot").alias("slot"), F.lit(-1).alias("n_missing_rows")))
    return rows.where("due_slot < reported_slot").select("tenant", F.inline(steps))


def first_row_changes(rows: DataFrame) -> DataFrame:
    """The runs from which on both reports have the same first row of a code, or have
    it no longer: ``tenant, code, slot, same``. They start out the same."""
    so_far = Window.partitionBy(*CODE).orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_in_both(rows.withColumn("first", F.struct("creation_date", "pais", "status")), CODE, "first", F.min)
            .withColumn("same", F.min("true").over(so_far).eqNullSafe(F.min("sent").over(so_far)))
            .withColumn("before", F.lag("same", 1, True).over(Window.partitionBy(*CODE).orderBy("slot")))
            .where("same != before").select(*CODE, "slot", "same"))


def wrong_cells(facts: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Steps in the number of texts that differ: ``tenant, slot, n_wrong_cells``.

    A code's texts stand in its first row. While both reports have the same first row,
    a variable has one wrong cell if its texts differ; otherwise each text that isn't
    empty is wrong, as the other report has none in that row."""
    writes = _in_both(facts, [*CODE, "variable"], "win", F.max)
    events = (writes.withColumn("same", F.lit(None).cast("boolean"))
              .unionByName(first_rows.join(facts.select(*CODE, "variable").distinct(), CODE),
                           allowMissingColumns=True)
              .groupBy(*CODE, "variable", "slot")
              .agg(F.max("true").alias("true"), F.max("sent").alias("sent"), F.max("same").alias("same")))
    runs = Window.partitionBy(*CODE, "variable").orderBy("slot")
    key = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def text(report: str) -> Column:
        return F.coalesce(F.max(report).over(key)["value"], F.lit(""))

    wrong = F.when(F.coalesce(F.last("same", ignorenulls=True).over(key), F.lit(True)),
                   (F.col("true_text") != F.col("sent_text")).cast("int")).otherwise(
        (F.col("true_text") != "").cast("int") + (F.col("sent_text") != "").cast("int"))
    return (events.withColumn("true_text", text("true")).withColumn("sent_text", text("sent"))
            .withColumn("wrong", wrong)
            .withColumn("n_wrong_cells", F.col("wrong") - F.lag("wrong", 1, 0).over(runs))
            .where("n_wrong_cells != 0").select("tenant", "slot", "n_wrong_cells"))


def differing_facts(writes: DataFrame, described: DataFrame, first_rows: DataFrame) -> DataFrame:
    """The facts of all texts that may differ between the reports: ``tenant, code,
    variable, due_slot, reported_slot, win``.

    Those are the variables of a code with a late write, and all of them where the
    reports had different first rows. The values of other writes are moved once, to
    find their files, and no further."""
    late = described.where("late_variable is not null").select(*CODE, "late_variable")
    codes = (late.unionByName(first_rows.select(*CODE), allowMissingColumns=True).groupBy(*CODE)
             .agg(F.collect_set("late_variable").alias("variables"), F.bool_or(F.isnull("late_variable")).alias("every")))
    files = described.select("file_id", *CODE).distinct().join(codes, CODE)
    return (metadata_file_join(writes, files).where(F.col("every") | F.array_contains("variables", F.col("variable")))
            .select(*CODE, "variable", "due_slot", "reported_slot", F.struct("seq", "value").alias("win")))


def accuracy(sources: Sources) -> DataFrame:
    """One row per tenant and run whose sent report lacked rows or showed wrong texts.

    Windows cover one code, one code and variable, or one tenant, each after reduction to a row per run."""
    ensure_checkpoint_dir(sources.case_file.sparkSession)
    files = report_files(sources.case_file, sources.classification, sources.applicant).where(
        reject_reason(FILE_FIELDS).isNull())
    writes = arrived_writes(sources.file_metadata, "variable", "seq", "value")
    first_seen = F.min("due_slot").alias("due_slot"), F.min("reported_slot").alias("reported_slot")
    described = (writes.withColumn("late_variable", F.when(F.col("due_slot") < F.col("reported_slot"), F.col("variable")))
                 .groupBy("tenant", "file_id", "late_variable").agg(*first_seen)
                 .join(files, ["tenant", "file_id"]).drop("n_applicants").checkpoint())
    rows = described.groupBy(*LAYOUT_KEY).agg(*first_seen)
    first_rows = first_row_changes(rows).checkpoint()
    facts = differing_facts(writes, described, first_rows).checkpoint()
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_missing_rows", "n_wrong_cells")]
    steps = (missing_rows(rows).unionByName(wrong_cells(facts, first_rows), allowMissingColumns=True)
             .groupBy("tenant", "slot").agg(*totals))
    runs = Window.partitionBy("tenant").orderBy("slot")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (steps.select("tenant", "slot", F.lead("slot").over(runs).alias("next"),
                         F.sum("n_missing_rows").over(so_far).alias("n_missing_rows"),
                         F.sum("n_wrong_cells").over(so_far).alias("n_wrong_cells"))
            .where("n_missing_rows > 0 or n_wrong_cells > 0")
            .select("tenant", F.explode(slots_between("slot", "next")).alias("run_slot"), "n_missing_rows", "n_wrong_cells"))


def report_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tenant and run, the rows and cells that the sent report had missing or
    wrong because metadata arrived late, to decide which reports need correcting."""
    return accuracy(read_sources(spark, sf_dir))
