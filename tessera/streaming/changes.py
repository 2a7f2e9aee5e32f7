"""Apply the case-file change log as it streams in: upserts and deletes.

Each micro-batch is reduced to its latest change per file and stored under
its batch id (a replay overwrites itself). Once all input is read, the touched
tenants' case files are rebuilt from the snapshot and the latest change per file
over all stored batches, so a backlog of many batches costs one rebuild. A run that
dies before leaves its batches unpublished, and the next run makes up for it. The latest change is a maximum, so a repeated record or a
late, older change never overrides a newer one or revives a deleted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changes import CASE_FILE_COLUMNS, latest_changes, merge_changes
from tessera.schemas import CASE_FILE, FILE_CHANGES
from tessera.streaming.common import (ensure_table, last_published, note_published, only_tenants, overwrite_tenants,
                                      read_stream, replace_tenants, run_available)

LATEST_SCHEMA = ("tenant string, file_id bigint, changed_at timestamp, change_id bigint, "
                 "op string, code string, creation_date timestamp_ntz, status string, "
                 "identifier string, classification_id bigint, active int, batch_id bigint")


def seed_missing_tenants(spark: SparkSession, case_file: DataFrame, target: str, seeded: str) -> None:
    """Copy the snapshot of tenants never copied before into the maintained table.

    ``seeded`` records the tenants copied so far. The table itself cannot tell:
    a tenant whose every file was deleted has no rows there either."""
    ensure_table(spark, seeded, "tenant string", partition_by=None)
    ensure_table(spark, target, CASE_FILE)
    known = [r.tenant for r in spark.read.schema("tenant string").parquet(seeded).distinct().collect()]
    tenants = case_file.select("tenant").distinct().where(~F.col("tenant").isin(known)).collect()
    if tenants:
        missing = only_tenants(case_file, [r.tenant for r in tenants])
        overwrite_tenants(missing.select("tenant", "id", *CASE_FILE_COLUMNS), target)
        spark.createDataFrame(tenants, "tenant string").write.mode("append").parquet(seeded)


def stream_file_changes(spark: SparkSession, case_file: DataFrame, changes_dir: str,
                        out_dir: str, checkpoint: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<out_dir>/case_file`` (partitioned by tenant) equal to the
    snapshot ``case_file`` with every change that has arrived applied."""
    store = f"{out_dir}/batches"
    target = f"{out_dir}/case_file"
    seed_missing_tenants(spark, case_file, target, f"{out_dir}/seeded")
    stream = read_stream(spark, changes_dir, FILE_CHANGES, glob, max_files_per_trigger)

    def keep(batch: DataFrame, batch_id: int) -> None:
        latest_changes(batch).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(
            f"{store}/batch_id={batch_id}")

    run_available(stream, checkpoint, keep)

    ensure_table(spark, store, LATEST_SCHEMA, "batch_id")
    published = f"{checkpoint}/published"
    stored = spark.read.schema(LATEST_SCHEMA).parquet(store)
    waiting = stored.where(F.col("batch_id") > last_published(spark, published))
    newest = {r.tenant: r.batch_id for r in waiting.groupBy("tenant").agg(F.max("batch_id").alias("batch_id")).collect()}
    if newest:
        tenants = sorted(newest)
        latest = latest_changes(only_tenants(stored, tenants))
        replace_tenants(merge_changes(only_tenants(case_file, tenants), latest), target, tenants)
        note_published(spark, published, max(newest.values()))
    return (spark.read.schema(CASE_FILE).parquet(target)
            .select("tenant", "id", *CASE_FILE_COLUMNS))
