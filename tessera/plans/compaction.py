"""Shrink the metadata log: old writes that no later report can show are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_instant
from tessera.operators.facts import filter_active
from tessera.schemas import FILE_METADATA
from tessera.session import new_dir
from tessera.sources.tables import read_sources

KEEP_FROM = "2026-01-01 00:00:00"

COMPACT_METADATA_SQL = f"""
WITH split AS (SELECT *, written_at >= TIMESTAMPTZ '{KEEP_FROM}+00' AS recent FROM file_metadata)
SELECT tenant, file_id, group_name, name, value, active, seq, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY recent, active, tenant, file_id, group_name, name
                               ORDER BY seq DESC) AS rn
  FROM split) x
WHERE recent OR (active = 1 AND rn = 1)
"""


def compact(file_metadata: DataFrame, keep_from=KEEP_FROM) -> DataFrame:
    """The rows written at or after ``keep_from`` (UTC), and of the older ones the
    last active write of each file's attribute.

    The report stays the same, also as of any time from ``keep_from`` on. The
    last write is a maximum, combined before the shuffle, so a file with very
    many writes sends one row per attribute and task."""
    recent = F.col("written_at") >= utc_instant(keep_from)
    key = ["tenant", "file_id", "group_name", "name"]
    last = (filter_active(file_metadata.where(~recent)).groupBy(*key)
            .agg(F.max(F.struct("seq", "value", "active", "written_at")).alias("w")).select(*key, "w.*"))
    return file_metadata.where(recent).unionByName(last).select(*FILE_METADATA.fieldNames())


def compact_metadata(spark: SparkSession, sf_dir: str, keep_from: str = KEEP_FROM,
                     out_dir: str | None = None) -> DataFrame:
    """Write the compacted metadata log as a table partitioned by tenant and
    return it; a rerun into the same folder replaces the table."""
    out = f"{out_dir or new_dir(spark, 'compact_metadata')}/file_metadata"
    (compact(read_sources(spark, sf_dir).file_metadata, keep_from).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(out))
    return spark.read.schema(FILE_METADATA).parquet(out).select(*FILE_METADATA.fieldNames())
