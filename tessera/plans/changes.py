"""Apply the case-file change log and rebuild the report over the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.changes import file_versions, latest_changes, merge_changes
from tessera.plans.build import ReportBuild
from tessera.plans.report_queries import write_report
from tessera.plans.sql import report_sql
from tessera.schemas import CASE_FILE
from tessera.session import new_dir
from tessera.sources.tables import Sources, read_sources

MERGED_CASE_FILE_CTE = """
WITH ch AS (SELECT DISTINCT * FROM file_changes),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant, file_id
                                 ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch) x
  WHERE rn = 1
), merged_case_file AS (
  SELECT f.tenant, f.id, f.code, f.creation_date, f.status, f.identifier, f.classification_id, f.active
  FROM case_file f
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.tenant = f.tenant AND l.file_id = f.id)
  UNION ALL
  SELECT tenant, file_id AS id, code, creation_date, status, identifier, classification_id, active
  FROM latest WHERE op <> 'delete'
)
"""

APPLY_FILE_CHANGES_SQL = MERGED_CASE_FILE_CTE + "SELECT * FROM merged_case_file"


def write_merged_case_file(sources: Sources, out: str) -> DataFrame:
    """Merge the change log into case_file, write the merged table
    (partitioned by tenant) and return it read back from storage."""
    merged = merge_changes(sources.case_file, latest_changes(sources.table("file_changes")))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(out)
    spark = merged.sparkSession
    return spark.read.schema(CASE_FILE).parquet(out).select(*CASE_FILE.fieldNames())


def apply_file_changes(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current case files: the snapshot with the change log applied.

    The merged table replaces the previous merged snapshot in the work area."""
    out = out_dir or new_dir(spark, "apply_file_changes")
    return write_merged_case_file(read_sources(spark, sf_dir), f"{out}/case_file")


REFRESH_AFTER_CHANGES_SQL = report_sql(
    "SELECT tenant, pais, code, creation_date, status, cells FROM report").replace(
    "FROM case_file f\n  JOIN classification c", "FROM merged_case_file f\n  JOIN classification c", 1
).replace("\nWITH files AS (", MERGED_CASE_FILE_CTE.rstrip() + ", files AS (", 1)


def refresh_after_changes(spark: SparkSession, sf_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The report after the change log is merged into case_file; metadata,
    applicants and classifications are used as they are. The merged case
    files and the refreshed report are both written."""
    out = out_dir or new_dir(spark, "refresh_after_changes")
    sources = read_sources(spark, sf_dir)
    merged = write_merged_case_file(sources, f"{out}/case_file")
    build = ReportBuild(sources.with_tables(case_file=merged), persist=True)
    report = write_report(build, out)
    build.remove_stored()
    return report


CASE_FILE_HISTORY_SQL = """
WITH ch AS (
  SELECT tenant, file_id AS id, changed_at AS valid_from, op, code, creation_date, status, identifier,
         classification_id, active
  FROM (SELECT *, row_number() OVER (PARTITION BY tenant, file_id, changed_at ORDER BY change_id DESC) AS rn
        FROM file_changes) x
  WHERE rn = 1
), events AS (
  SELECT tenant, id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, 'insert' AS op, code, creation_date, status,
         identifier, classification_id, active
  FROM case_file
  UNION ALL SELECT * FROM ch
), timed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY tenant, id ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM events
)
SELECT tenant, id,
       CAST(row_number() OVER (PARTITION BY tenant, id ORDER BY valid_from NULLS FIRST) AS BIGINT) AS version,
       valid_from, valid_to, code, creation_date, status, identifier, classification_id, active
FROM timed WHERE op <> 'delete'
"""


def case_file_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each case file with the time it was valid, to explain
    what earlier reports showed."""
    sources = read_sources(spark, sf_dir)
    return file_versions(sources.case_file, sources.table("file_changes"))
