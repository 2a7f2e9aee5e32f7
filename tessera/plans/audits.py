"""Audits of a report run: its size per tenant, lost files, blocked cells and
the mix of cell types per column.

Every figure comes from aggregates over the sparse cells and the layout;
the rows x columns grid is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import NUMBER, NUMERIC_PATTERN, cell_type
from tessera.functions.time import with_run_slot
from tessera.operators import facts as fx
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.plans.timeline import report_slot_sql
from tessera.sources.tables import read_sources

# Longest text a sheet cell may hold, in characters.
MAX_CELL_CHARS = 32_767


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


TENANT_RUN_SUMMARY_SQL = report_sql("""
SELECT t.tenant,
  CAST((SELECT count(*) FROM case_file f WHERE f.tenant = t.tenant AND f.active = 1) AS BIGINT) AS n_active_files,
  CAST((SELECT count(*) FROM accepted a WHERE a.tenant = t.tenant) AS BIGINT) AS n_facts,
  CAST((SELECT count(*) FROM facts x WHERE x.tenant = t.tenant) -
       (SELECT count(*) FROM accepted a WHERE a.tenant = t.tenant) AS BIGINT) AS n_rejects,
  CAST((SELECT count(*) FROM catalog k WHERE k.tenant = t.tenant) AS BIGINT) AS n_columns,
  CAST((SELECT count(*) FROM layout l WHERE l.tenant = t.tenant) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM layout l WHERE l.tenant = t.tenant) -
       (SELECT count(*) FROM first_rows r WHERE r.tenant = t.tenant) AS BIGINT) AS n_blank_rows,
  CAST((SELECT count(*) FROM grid g WHERE g.tenant = t.tenant AND g.text <> '') AS BIGINT) AS n_filled_cells
FROM (SELECT DISTINCT tenant FROM case_file) t
""")


def run_summary(b: ReportBuild) -> DataFrame:
    """Per tenant: active files, facts, rejects, columns, rows, blank rows
    and filled cells. Each part is a per-tenant aggregate joined on tenant."""
    active = (fx.filter_active(b.sources.case_file).groupBy("tenant")
              .agg(_count("n_active_files")))
    facts = b.facts.groupBy("tenant").agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("n_facts"))).alias("n_facts"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n_facts"))).alias("n_rejects"))
    columns = b.catalog.groupBy("tenant").agg(_count("n_columns"))
    rows = b.first.groupBy("tenant").agg(
        F.sum("n_layout_rows").alias("n_rows"), _count("n_codes"))
    filled = b.cells.where(F.col("value") != "").groupBy("tenant").agg(_count("n_filled_cells"))
    out = b.tenants
    for part in (active, facts, columns, rows, filled):
        out = out.join(part, "tenant", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "tenant",
        F.coalesce("n_active_files", zero).cast("long").alias("n_active_files"),
        F.coalesce("n_facts", zero).cast("long").alias("n_facts"),
        F.coalesce("n_rejects", zero).cast("long").alias("n_rejects"),
        F.coalesce("n_columns", zero).cast("long").alias("n_columns"),
        F.coalesce("n_rows", zero).cast("long").alias("n_rows"),
        (F.coalesce("n_rows", zero) - F.coalesce("n_codes", zero)).cast("long").alias("n_blank_rows"),
        F.coalesce("n_filled_cells", zero).cast("long").alias("n_filled_cells"))


def tenant_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The size of each tenant's report in one run."""
    return run_summary(ReportBuild(read_sources(spark, sf_dir), persist=True))


DROPPED_FILES_SQL = report_sql("""
SELECT f.tenant, f.id, f.code,
  CASE WHEN NOT EXISTS (SELECT 1 FROM classification c WHERE c.tenant = f.tenant AND c.id = f.classification_id)
         THEN 'no_classification'
       WHEN NOT EXISTS (SELECT 1 FROM applicant a WHERE a.tenant = f.tenant AND a.file_id = f.id)
         THEN 'no_applicant'
       WHEN NOT EXISTS (SELECT 1 FROM file_metadata m WHERE m.tenant = f.tenant AND m.file_id = f.id AND m.active = 1)
         THEN 'no_active_metadata'
       ELSE 'rejected' END AS reason
FROM case_file f
WHERE f.active = 1
  AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.tenant = f.tenant AND a.file_id = f.id)
""")


def dropped_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active case files that never reach the report, with the first reason.

    Every input is reduced to one row per file before the joins."""
    s = read_sources(spark, sf_dir)
    files = fx.filter_active(s.case_file).select(
        "tenant", "id", "code", "creation_date", "status", "classification_id")
    names = s.classification.select("tenant", F.col("id").alias("classification_id"),
                                    F.col("name").alias("pais"),
                                    F.lit(True).alias("_classified"))
    files = fx.dimension_join(files, names, ["tenant", "classification_id"], "left",
                              spread_by="id")
    applicants = (fx.applicant_counts(s.applicant)
                  .select("tenant", F.col("file_id").alias("id"), "n_applicants"))
    usable = (fx.attribute_writes(s.file_metadata)
              .groupBy("tenant", F.col("file_id").alias("id"))
              .agg(F.max(F.col("group_name").isNotNull() & F.col("variable").isNotNull())
                   .alias("_usable")))
    fields_ok = (F.col("pais").isNotNull() & F.col("code").isNotNull()
                 & F.col("creation_date").isNotNull() & F.col("status").isNotNull())
    reason = (F.when(F.col("_classified").isNull(), F.lit("no_classification"))
              .when(F.col("n_applicants").isNull(), F.lit("no_applicant"))
              .when(F.col("_usable").isNull(), F.lit("no_active_metadata"))
              .when(~(fields_ok & F.col("_usable")), F.lit("rejected")))
    return (files.join(applicants, ["tenant", "id"], "left")
            .join(usable, ["tenant", "id"], "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("tenant", "id", "code", "reason"))


OVERSIZE_CELLS_SQL = report_sql("""
SELECT tenant, code, row_no, CAST(length(text) AS INTEGER) AS n_chars
FROM grid WHERE length(text) > 32767
""")


def oversize_cells(spark: SparkSession, sf_dir: str,
                   max_chars: int = MAX_CELL_CHARS) -> DataFrame:
    """Report cells longer than a sheet cell may hold.

    Only a code's first layout row shows its cells, so each cell has one
    position and the check runs on the sparse cells."""
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    return (b.cells.withColumn("n_chars", F.char_length("value").cast("int"))
            .where(F.col("n_chars") > max_chars)
            .select("tenant", "code", "row_no", "n_chars"))


COLUMN_TYPE_PROFILE_SQL = report_sql("""
SELECT g.tenant, g.row_no, g.column_key,
       CAST(count(*) FILTER (WHERE g.text = '') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE g.text <> '' AND regexp_matches(g.text, '{pattern}')) AS BIGINT) AS n_number,
       CAST(count(*) FILTER (WHERE g.text <> '' AND NOT regexp_matches(g.text, '{pattern}')) AS BIGINT) AS n_string
FROM grid g GROUP BY g.tenant, g.row_no, g.column_key
""").format(pattern=NUMERIC_PATTERN)


def column_type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per report column, how many data cells are blank, Number or String."""
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    typed = (b.cells.where(F.col("value") != "")
             .groupBy("tenant", "row_no")
             .agg(F.count(F.when(cell_type("value") == NUMBER, F.lit(1))).alias("n_number"),
                  F.count(F.when(cell_type("value") != NUMBER, F.lit(1))).alias("n_string")))
    # One row per tenant, so broadcasting it is bounded by the tenant count.
    rows = b.first.groupBy("tenant").agg(F.sum("n_layout_rows").alias("_rows"))
    zero = F.lit(0).cast("long")
    return (b.catalog.select("tenant", "row_no", "column_key")
            .join(typed, ["tenant", "row_no"], "left")
            .join(F.broadcast(rows), "tenant", "left")
            .select("tenant", "row_no", "column_key",
                    (F.coalesce("_rows", zero) - F.coalesce("n_number", zero)
                     - F.coalesce("n_string", zero)).cast("long").alias("n_blank"),
                    F.coalesce("n_number", zero).cast("long").alias("n_number"),
                    F.coalesce("n_string", zero).cast("long").alias("n_string")))


ATTRIBUTE_USAGE_SQL = report_sql("""
SELECT k.tenant, k.row_no, k.column_key,
       CAST((SELECT count(DISTINCT a.file_id) FROM accepted a WHERE a.tenant = k.tenant
             AND a.group_name = k.group_name AND a.variable = k.variable) AS BIGINT) AS n_files,
       CAST((SELECT count(DISTINCT a.seq) FROM accepted a WHERE a.tenant = k.tenant
             AND a.group_name = k.group_name AND a.variable = k.variable) AS BIGINT) AS n_writes,
       CAST((SELECT count(*) FROM cells c WHERE c.tenant = k.tenant AND c.row_no = k.row_no) AS BIGINT) AS n_cells,
       CAST((SELECT count(*) FROM cells c WHERE c.tenant = k.tenant AND c.row_no = k.row_no
             AND c.value = '') AS BIGINT) AS n_empty_cells
FROM keyed_catalog k
""")


def attribute_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per report column: files carrying its attribute, writes to it, cells
    it shows and how many of those are empty; to find attributes worth
    retiring or columns that stay blank."""
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    per_attr = b.accepted.groupBy("tenant", "group_name", "variable").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_writes"))
    per_cell = b.cells.groupBy("tenant", "row_no").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("value") == "", F.lit(1))).alias("n_empty_cells"))
    zero = F.lit(0).cast("long")
    return (b.catalog.join(per_attr, ["tenant", "group_name", "variable"], "left")
            .join(per_cell, ["tenant", "row_no"], "left")
            .select("tenant", "row_no", "column_key",
                    F.coalesce("n_files", zero).cast("long").alias("n_files"),
                    F.coalesce("n_writes", zero).cast("long").alias("n_writes"),
                    F.coalesce("n_cells", zero).cast("long").alias("n_cells"),
                    F.coalesce("n_empty_cells", zero).cast("long").alias("n_empty_cells")))


HOT_FILES_TOP = 10

HOT_FILES_SQL = f"""
SELECT tenant, file_id, n_writes, share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT tenant, file_id, n_writes,
         n_writes / sum(n_writes) OVER (PARTITION BY tenant) AS share,
         row_number() OVER (PARTITION BY tenant ORDER BY n_writes DESC, file_id) AS rank
  FROM (SELECT tenant, file_id, CAST(count(*) AS BIGINT) AS n_writes FROM file_metadata
        WHERE active = 1 GROUP BY tenant, file_id) c) r
WHERE rank <= {HOT_FILES_TOP}
"""


def hot_files(spark: SparkSession, sf_dir: str, top: int = HOT_FILES_TOP) -> DataFrame:
    """Per tenant, the ``top`` case files receiving the most active metadata
    writes, with their share of the tenant's writes: the files that skew a
    run. Counts are combined map-side; the ``row_number() <= top`` filter lets
    Spark keep at most ``top`` files per tenant in each task before the
    shuffle, so no task ranks a whole tenant."""
    fm = fx.filter_active(read_sources(spark, sf_dir).file_metadata)
    counts = fm.groupBy("tenant", "file_id").agg(F.count(F.lit(1)).alias("n_writes"))
    # One row per tenant: a broadcast bounded by the tenant count.
    totals = counts.groupBy("tenant").agg(F.sum("n_writes").alias("_total"))
    order = Window.partitionBy("tenant").orderBy(F.col("n_writes").desc(), "file_id")
    ranked = (counts.withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    return (ranked.join(F.broadcast(totals), "tenant")
            .select("tenant", "file_id", "n_writes",
                    (F.col("n_writes") / F.col("_total")).alias("share"),
                    F.col("rank").cast("int").alias("rank")))


HOT_FILES_BY_SLOT_SQL_TEMPLATE = f"""
SELECT tenant, run_slot, file_id, n_writes, CAST(rank AS INTEGER) AS rank FROM (
  SELECT tenant, run_slot, file_id, n_writes,
         row_number() OVER (PARTITION BY tenant, run_slot ORDER BY n_writes DESC, file_id) AS rank
  FROM (SELECT tenant, run_slot, file_id, CAST(count(*) AS BIGINT) AS n_writes
        FROM (SELECT tenant, file_id, {{slot}} AS run_slot FROM file_metadata WHERE active = 1) s
        GROUP BY tenant, run_slot, file_id) c) r
WHERE rank <= {HOT_FILES_TOP}
"""


def hot_files_by_slot(spark: SparkSession, sf_dir: str, top: int = HOT_FILES_TOP) -> DataFrame:
    """Per tenant and run slot, the ``top`` case files receiving the most
    active metadata writes that run reports first: when a runaway writer
    started and which runs it filled. As in ``hot_files``, at most ``top``
    files per (tenant, slot) leave each task before the shuffle."""
    fm = fx.filter_active(read_sources(spark, sf_dir).file_metadata)
    counts = (with_run_slot(fm, "written_at", "run_slot")
              .groupBy("tenant", "run_slot", "file_id").agg(F.count(F.lit(1)).alias("n_writes")))
    order = Window.partitionBy("tenant", "run_slot").orderBy(F.col("n_writes").desc(), "file_id")
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("tenant", "run_slot", "file_id", "n_writes", F.col("rank").cast("int")))


HOT_FILES_BY_SLOT_SQL = HOT_FILES_BY_SLOT_SQL_TEMPLATE.format(slot=report_slot_sql("written_at"))
