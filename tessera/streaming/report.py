"""Keep the report (or its cells) current while file_metadata streams in.

Spark's streaming state holds, for each attribute of each file, the winning write,
the row count and the first write time. A micro-batch reads and changes the state
of its own attributes only, and notes under its id which tenants they belong to.
Once all input is read, those tenants are built anew from the state and the static
tables, and their partitions of the output replaced, so a backlog of many batches
costs one build. A new attribute moves later columns, hence whole tenants.

A run that dies is repeated from its checkpoint: the state goes back to the last
complete batch, and tenants not yet published stay noted. A new checkpoint starts
with no state, so it has to read all metadata again.

The state keeps the number of partitions of the first run; set
``spark.sql.shuffle.partitions`` for the metadata expected in the long run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.facts import attribute_writes
from tessera.plans.build import ReportBuild
from tessera.plans.report_queries import REPORT_SCHEMA
from tessera.schemas import FILE_METADATA, LAYOUT_KEY
from tessera.sources.tables import Sources
from tessera.streaming.common import (ensure_table, last_published, note_published, only_tenants, read_stream,
                                      replace_tenants, run_available)

CHANGED_SCHEMA = "tenant string, batch_id bigint"
CELLS_SCHEMA = "tenant string, code string, row_no bigint, value string"


def stored_writes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The streaming state as ``attribute_writes`` returns it, as of the last complete batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.tenant", "key.file_id", "key.group_name", F.col("key.name").alias("variable"),
                        F.col("value.max").alias("win"), F.col("value.count").alias("n_rows"),
                        F.col("value.min").alias("first_written_at"))


def _build(spark: SparkSession, static: Sources, writes: DataFrame, tenants: list[str]) -> ReportBuild:
    sources = static.with_tables(
        classification=only_tenants(static.classification, tenants),
        case_file=only_tenants(static.case_file, tenants),
        applicant=only_tenants(static.applicant, tenants))
    return ReportBuild(sources, writes=only_tenants(writes, tenants), persist=True)


def _maintain(spark: SparkSession, static: Sources, metadata_dir: str, target: str, checkpoint: str,
              output: Callable[[ReportBuild], DataFrame], glob: str | None, max_files_per_trigger: int | None) -> None:
    query, changed, published = (f"{checkpoint}/{part}" for part in ("query", "changed", "published"))
    ensure_table(spark, changed, CHANGED_SCHEMA, "batch_id")

    def note_tenants(batch: DataFrame, batch_id: int) -> None:
        batch.select("tenant").distinct().write.mode("overwrite").parquet(f"{changed}/batch_id={batch_id}")

    stream = read_stream(spark, metadata_dir, FILE_METADATA, glob, max_files_per_trigger)
    run_available(attribute_writes(stream), query, note_tenants, "update")

    waiting = spark.read.schema(CHANGED_SCHEMA).parquet(changed).where(F.col("batch_id") > last_published(spark, published))
    newest = {r.tenant: r.batch_id for r in waiting.groupBy("tenant").agg(F.max("batch_id").alias("batch_id")).collect()}
    if newest:
        build = _build(spark, static, stored_writes(spark, query), sorted(newest))
        replace_tenants(output(build), target, sorted(newest))
        build.remove_stored()
        note_published(spark, published, max(newest.values()))


def refresh_report(spark: SparkSession, static: Sources, metadata_dir: str, out_dir: str,
                   checkpoint: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream file_metadata from ``metadata_dir`` and keep ``<out_dir>/report``
    (partitioned by tenant) equal to the batch report over what has arrived."""
    target = f"{out_dir}/report"
    ensure_table(spark, target, REPORT_SCHEMA)
    _maintain(spark, static, metadata_dir, target, checkpoint, lambda build: build.report, glob, max_files_per_trigger)
    return spark.read.schema(REPORT_SCHEMA).parquet(target).select(*LAYOUT_KEY, "cells")


def stream_cells(spark: SparkSession, static: Sources, metadata_dir: str, out_dir: str,
                 checkpoint: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream file_metadata and keep ``<out_dir>/cells`` equal to the
    last-write-wins cells over what has arrived."""
    target = f"{out_dir}/cells"
    ensure_table(spark, target, CELLS_SCHEMA)
    _maintain(spark, static, metadata_dir, target, checkpoint,
              lambda build: build.cells.select("tenant", "code", "row_no", "value"), glob, max_files_per_trigger)
    return spark.read.schema(CELLS_SCHEMA).parquet(target).select("tenant", "code", "row_no", "value")
