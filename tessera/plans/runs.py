"""A scheduled report run: every tenant's workbooks and the run's manifest.

A run is named by its slot (a local time such as 06:00). All tenants'
reports are built together; each tenant's rows, in export order, are cut
into parts of at most ``row_limit`` data rows and written as workbooks into
a new subfolder of the slot's folder. The slot's list of artifacts names the
current subfolder, so a rerun replaces all files at once: parts and tenants that
are gone are no longer listed. The manifest tells whether every tenant produced
a file, so a run is sent whole or not at all.
"""

from __future__ import annotations

import functools
import uuid
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import edition, report_file_name as file_name_of
from tessera.operators.catalog import ordered_header
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.session import local_path, new_dir
from tessera.sinks import xlsx
from tessera.sinks.published import publish, published
from tessera.sinks.sheet import numbered_report, typed
from tessera.sources.tables import read_sources

DEFAULT_RUN_SLOT = "2027-01-08 06:00:00"

ARTIFACT_SCHEMA = "tenant string, part int, file_name string, n_rows bigint, n_cols int"


def _slot_literal(run_slot) -> F.Column:
    return F.to_timestamp_ntz(F.lit(str(run_slot)))


def slot_folder(out_dir: str, run_slot) -> str:
    """The folder of one run slot; runs of one day differ by their slot."""
    slot = datetime.fromisoformat(str(run_slot))
    return f"{out_dir.rstrip('/')}/slot={slot:%Y-%m-%dT%H%M}"


def blocked_tenants(b: ReportBuild, max_chars: int = xlsx.MAX_CELL_CHARS,
                    max_columns: int = xlsx.MAX_COLUMNS) -> DataFrame:
    """Tenants whose report cannot be a sheet: a cell over the character
    limit (an attribute value, or a fixed pais, code or status text), or
    more columns than a sheet holds."""
    long_cells = b.cells.where(F.char_length("value") > max_chars).select("tenant")
    long_fixed = b.layout.where(
        (F.char_length("pais") > max_chars) | (F.char_length("code") > max_chars)
        | (F.char_length("status") > max_chars)).select("tenant")
    wide = b.columns.where(F.col("n_columns") + 4 > max_columns).select("tenant")
    return long_cells.unionByName(long_fixed).unionByName(wide).distinct()


def workbook_rows(b: ReportBuild, run_slot, row_limit: int = xlsx.MAX_DATA_ROWS) -> DataFrame:
    """The rows of every workbook: ``tenant, part, file_name, sheet_row,
    texts, types``. Sheet row 1 is the header of each part."""
    if row_limit < 1:
        raise ValueError("row_limit must be at least 1")
    limit = F.lit(int(row_limit)).cast("long")
    # ``parts`` and ``blocked_tenants`` hold one row per tenant at most, so
    # broadcasting them is bounded by the tenant count.
    rows_per_tenant = b.first.groupBy("tenant").agg(F.sum("n_layout_rows").alias("_n"))
    parts = (b.tenants.join(rows_per_tenant, "tenant", "left")
             .withColumn("n_parts", F.greatest(
                 F.lit(1).cast("long"),
                 F.ceil(F.coalesce(F.col("_n"), F.lit(0)) / limit).cast("long")))
             .withColumn("base", file_name_of("tenant", _slot_literal(run_slot)))
             .select("tenant", "n_parts", "base"))
    data = (numbered_report(b)
            .withColumn("part", (F.floor((F.col("row_idx") - 1) / limit) + 1).cast("int"))
            .withColumn("sheet_row", (F.col("row_idx") - (F.col("part") - 1) * limit + 1).cast("long"))
            .select("tenant", "part", "sheet_row", "texts"))
    header = (ordered_header(b.tenants, b.columns).join(F.broadcast(parts), "tenant")
              .select("tenant", F.explode(F.sequence(F.lit(1), F.col("n_parts").cast("int")))
                      .alias("part"),
                      F.lit(1).cast("long").alias("sheet_row"), F.col("header").alias("texts")))
    named = F.when(F.col("n_parts") == 1, F.col("base")).otherwise(F.concat(
        F.regexp_replace("base", r"\.xlsx$", ""), F.lit(" parte "), F.col("part").cast("string"),
        F.lit(" de "), F.col("n_parts").cast("string"), F.lit(".xlsx")))
    return (data.unionByName(header)
            .join(F.broadcast(blocked_tenants(b)), "tenant", "left_anti")
            .join(F.broadcast(parts), "tenant")
            .withColumn("file_name", F.replace(F.replace(named, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")))
            .withColumn("types", typed())
            .select("tenant", "part", "file_name", "sheet_row", "texts", "types"))


def write_workbooks(b: ReportBuild, folder: str, run_slot,
                    row_limit: int = xlsx.MAX_DATA_ROWS) -> DataFrame:
    """Write every (tenant, part) workbook into a new subfolder of ``folder`` and
    return the artifacts, one row per file. Their stored list replaces that of an
    earlier run only when all files are written."""
    rows = workbook_rows(b, run_slot, row_limit)
    n_files = (rows.where(F.col("sheet_row") == 1).count()) or 1
    run = uuid.uuid4().hex
    target = local_path(f"{folder}/{run}")
    # The writer runs in Python on the executors; send its module by value so
    # executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(xlsx)
    write = functools.partial(xlsx.write_parts, folder=target)

    artifacts = (rows.repartition(n_files, "tenant", "part")
                 .sortWithinPartitions("tenant", "part", "sheet_row")
                 .mapInArrow(write, ARTIFACT_SCHEMA))
    artifacts.withColumn("run", F.lit(run)).write.parquet(f"{folder}/_artifacts/{run}")
    spark = b.sources.case_file.sparkSession
    publish(spark, folder, run)
    return stored_artifacts(spark, folder).drop("run")


def stored_artifacts(spark: SparkSession, folder: str) -> DataFrame | None:
    """The workbooks of the last complete run into a slot's folder, each at
    ``<folder>/<run>/<file_name>``; None before the first run."""
    return published(spark, folder, "_artifacts", f"{ARTIFACT_SCHEMA}, run string")


def export_workbooks(spark: SparkSession, sf_dir: str, row_limit: int = xlsx.MAX_DATA_ROWS,
                     run_slot: str = DEFAULT_RUN_SLOT, out_dir: str | None = None) -> DataFrame:
    """Write each tenant's report as XLSX workbooks split by ``row_limit``."""
    folder = slot_folder(out_dir or new_dir(spark, "workbooks"), run_slot)
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    artifacts = write_workbooks(b, folder, run_slot, row_limit)
    b.remove_stored()
    return artifacts


def manifest(artifacts: DataFrame, tenants: DataFrame, run_slot) -> DataFrame:
    """One row: the sorted file names, tenants with a file, and whether the
    run is complete (every tenant in case_file has at least one file)."""
    expected = tenants.agg(F.count(F.lit(1))).scalar()
    produced = artifacts.agg(
        F.sort_array(F.collect_set("file_name")).alias("file_names"),
        F.countDistinct("tenant").alias("n_tenants"))
    return produced.select(_slot_literal(run_slot).alias("run_slot"), "file_names",
                           F.col("n_tenants").cast("long").alias("n_tenants"),
                           (F.col("n_tenants") == expected).alias("complete"))


def run_manifest(spark: SparkSession, sf_dir: str, run_slot: str = DEFAULT_RUN_SLOT,
                 out_dir: str | None = None) -> DataFrame:
    """The manifest row of the slot's workbooks in ``out_dir``, which holds the
    exports of these tables. They are exported first if there are none yet."""
    out_dir = out_dir or new_dir(spark, "workbooks")
    artifacts = stored_artifacts(spark, slot_folder(out_dir, run_slot))
    if artifacts is None:
        artifacts = export_workbooks(spark, sf_dir, run_slot=run_slot, out_dir=out_dir)
    return manifest(artifacts, read_sources(spark, sf_dir).case_file.select("tenant").distinct(), run_slot)


def scheduled_run(b: ReportBuild, folder: str, run_slot,
                  row_limit: int = xlsx.MAX_DATA_ROWS) -> DataFrame:
    """Export all tenants for one slot, write the manifest, and return one
    row per written workbook with the run's edition and completeness."""
    artifacts = write_workbooks(b, folder, run_slot, row_limit)
    summary = manifest(artifacts, b.tenants, run_slot)
    summary.coalesce(1).write.mode("overwrite").json(f"{folder}/_manifest")
    complete = summary.select("complete").scalar()
    return (artifacts.withColumn("complete", complete)
            .select(_slot_literal(run_slot).alias("run_slot"), "tenant", "part", "n_rows",
                    "n_cols", edition(_slot_literal(run_slot)).alias("edition"), "complete"))


def scheduled_report_run(spark: SparkSession, sf_dir: str, run_slot: str = DEFAULT_RUN_SLOT,
                         out_dir: str | None = None) -> DataFrame:
    """One scheduled run: all workbooks of the slot plus its manifest."""
    folder = slot_folder(out_dir or new_dir(spark, "runs"), run_slot)
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    written = scheduled_run(b, folder, run_slot)
    b.remove_stored()
    return written


SCHEDULED_REPORT_RUN_SQL = report_sql(f"""
, per_tenant AS (
  SELECT t.tenant,
         coalesce((SELECT count(*) FROM layout l WHERE l.tenant = t.tenant), 0) AS n,
         4 + coalesce((SELECT count(*) FROM catalog k WHERE k.tenant = t.tenant), 0) AS n_cols,
         EXISTS (SELECT 1 FROM cells c WHERE c.tenant = t.tenant AND length(c.value) > 32767)
           OR EXISTS (SELECT 1 FROM layout l WHERE l.tenant = t.tenant AND (length(l.pais) > 32767
                      OR length(l.code) > 32767 OR length(l.status) > 32767))
           OR 4 + coalesce((SELECT count(*) FROM catalog k WHERE k.tenant = t.tenant), 0) > 16384
           AS blocked
  FROM (SELECT DISTINCT tenant FROM case_file) t
), parts AS (
  SELECT p.tenant, p.n, p.n_cols, CAST(i AS INTEGER) AS part
  FROM per_tenant p, range(1, greatest(1, CAST(ceil(p.n / 1048575.0) AS BIGINT)) + 1) r(i)
  WHERE NOT p.blocked
)
SELECT TIMESTAMP '{DEFAULT_RUN_SLOT}' AS run_slot, tenant, part,
       CAST(least(1048575, n - (part - 1) * 1048575) AS BIGINT) AS n_rows,
       CAST(n_cols AS INTEGER) AS n_cols,
       {"'morning'" if DEFAULT_RUN_SLOT[11:13] == "06" else "'afternoon'"} AS edition,
       (SELECT count(*) FROM per_tenant WHERE blocked) = 0 AS complete
FROM parts
""")

REPORT_FILE_NAME_SQL = f"""
SELECT DISTINCT tenant, 'Reporte ' || tenant || ' ' || strftime(TIMESTAMP '{DEFAULT_RUN_SLOT}', '%m-%d-%Y') || '.xlsx' AS file_name
FROM case_file
"""


def report_file_name(spark: SparkSession, sf_dir: str,
                     run_slot: str = DEFAULT_RUN_SLOT) -> DataFrame:
    """The workbook name of each tenant for a run slot."""
    return (read_sources(spark, sf_dir).case_file.select("tenant").distinct()
            .withColumn("file_name", file_name_of("tenant", _slot_literal(run_slot))))
