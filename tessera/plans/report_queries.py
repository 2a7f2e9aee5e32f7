"""The report and its building blocks as queries over a folder of tables.

Each function takes a session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame. The ``*_SQL``
constants state the same result in DuckDB SQL over views named after the
tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NUMERIC_PATTERN, cell_type
from tessera.functions.time import format_creation_date as _format_date
from tessera.operators import catalog as cat
from tessera.operators import cells as cl
from tessera.operators import facts as fx
from tessera.operators import layout as lay
from tessera.operators import pivot as pv
from tessera.operators.joins import has_at_most, hot_keys, salted_join
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.schemas import LAYOUT_KEY
from tessera.session import new_dir
from tessera.sources.tables import read_sources


def _build(spark: SparkSession, sf_dir: str, **kwargs) -> ReportBuild:
    return ReportBuild(read_sources(spark, sf_dir), **kwargs)


# -- filters and joins --------------------------------------------------------

FILTER_ACTIVE_FILES_SQL = "SELECT * FROM case_file WHERE active = 1"


def filter_active_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Case files whose active flag equals 1, columns unchanged."""
    return fx.filter_active(read_sources(spark, sf_dir).case_file)


FILTER_ACTIVE_METADATA_SQL = "SELECT * FROM file_metadata WHERE active = 1"


def filter_active_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata rows whose active flag equals 1, columns unchanged."""
    return fx.filter_active(read_sources(spark, sf_dir).file_metadata)


JOIN_CLASSIFICATION_SQL = """
SELECT f.tenant, f.id, f.code, f.creation_date, f.status, f.classification_id, c.name AS pais
FROM case_file f JOIN classification c ON c.tenant = f.tenant AND c.id = f.classification_id
WHERE f.active = 1
"""


def join_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active case files with their classification name as ``pais``."""
    s = read_sources(spark, sf_dir)
    return (fx.classified_files(s.case_file, s.classification)
            .select("tenant", "id", "code", "creation_date", "status", "classification_id",
                    "pais"))


JOIN_APPLICANT_SQL = report_sql("""
SELECT f.tenant, f.file_id AS id, CAST(count(*) AS BIGINT) AS applicant_rows
FROM files f JOIN applicant a ON a.tenant = f.tenant AND a.file_id = f.file_id
GROUP BY f.tenant, f.file_id
""")


def join_applicant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active classified files with at least one applicant, and how many rows."""
    s = read_sources(spark, sf_dir)
    return fx.join_applicant(s.case_file, s.classification, s.applicant)


JOIN_METADATA_SQL = """
SELECT f.tenant, m.file_id, f.code, m.group_name, m.name AS variable, m.value, m.seq
FROM case_file f JOIN file_metadata m ON m.tenant = f.tenant AND m.file_id = f.id AND m.active = 1
WHERE f.active = 1
"""


def join_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active files joined to their active metadata rows."""
    s = read_sources(spark, sf_dir)
    return fx.join_metadata(s.case_file, s.file_metadata)


PROJECT_FACTS_SQL = report_sql("""
SELECT tenant, pais, file_id, code, creation_date, status, group_name, variable, value, seq
FROM facts
""")


def project_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The literal fact rows, repeated once per applicant row."""
    s = read_sources(spark, sf_dir)
    return fx.project_facts(s.case_file, s.classification, s.applicant, s.file_metadata)


# -- catalog --------------------------------------------------------------------

DISTINCT_ATTRIBUTES_SQL = report_sql("""
SELECT DISTINCT tenant, group_name, variable, substring(variable, 1, 100) AS alias FROM accepted
""")


def distinct_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (group, variable) pairs in use, with their 100-character alias."""
    return cat.distinct_attributes(_build(spark, sf_dir).accepted)


NUMBER_CATALOG_SQL = report_sql("""
SELECT tenant, row_no, group_name, variable, alias, column_key FROM keyed_catalog
""")


def number_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The numbered attribute catalog of every tenant."""
    return _build(spark, sf_dir).catalog


LOOKUP_FIRST_VARIABLE_SQL = report_sql("SELECT * FROM targets")


def lookup_first_variable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per variable, the catalog column its values land in."""
    return _build(spark, sf_dir).targets


SHADOWED_COLUMNS_SQL = report_sql("""
SELECT k.tenant, k.row_no, k.column_key, k.group_name, k.variable, t.target_row_no
FROM keyed_catalog k JOIN targets t ON t.tenant = k.tenant AND t.variable = k.variable
WHERE k.row_no <> t.target_row_no
""")


def shadowed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog columns that can never hold a value."""
    b = _build(spark, sf_dir)
    return cat.shadowed_columns(b.catalog, b.targets)


ALIAS_COLLISIONS_SQL = report_sql("""
SELECT tenant, alias, list(row_no ORDER BY row_no) AS row_nos, CAST(count(*) AS BIGINT) AS n
FROM catalog GROUP BY tenant, alias HAVING count(*) >= 2
""")


def alias_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aliases shared by several catalog rows of a tenant."""
    return cat.alias_collisions(_build(spark, sf_dir).catalog)


ORDERED_HEADER_SQL = report_sql("""
SELECT t.tenant,
       list_concat(['Pais', 'Code', 'CreationDate', 'Status'],
                   coalesce((SELECT list(k.column_key ORDER BY k.row_no) FROM keyed_catalog k
                             WHERE k.tenant = t.tenant), [])) AS header
FROM (SELECT DISTINCT tenant FROM case_file) t
""")


def ordered_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tenant's header row."""
    b = _build(spark, sf_dir)
    return cat.ordered_header(b.tenants, b.columns)


CASE_INSENSITIVE_CATALOG_SQL = report_sql("""
SELECT tenant,
       CAST(row_number() OVER (PARTITION BY tenant ORDER BY fg, fv) AS BIGINT) AS row_no,
       group_name, variable, n_spellings
FROM (
  SELECT tenant, fg, fv, min(group_name) AS group_name, min(variable) AS variable,
         CAST(count(*) AS BIGINT) AS n_spellings
  FROM (SELECT DISTINCT tenant, group_name, variable,
               lower(rtrim(group_name, ' ')) AS fg, lower(rtrim(variable, ' ')) AS fv
        FROM accepted) d
  GROUP BY tenant, fg, fv) m
""")


def case_insensitive_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catalog under a case- and trailing-space-insensitive comparison."""
    return cat.case_insensitive_catalog(_build(spark, sf_dir).accepted)


# -- layout -----------------------------------------------------------------------

DISTINCT_LAYOUT_SQL = report_sql("SELECT * FROM layout")


def distinct_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report's rows."""
    return _build(spark, sf_dir).layout


LOOKUP_FIRST_RECORD_SQL = report_sql("SELECT * FROM first_rows")


def lookup_first_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per code, the layout row that receives its values."""
    return _build(spark, sf_dir).first.select(
        "tenant", "code", "pais", "creation_date", "status", "n_layout_rows")


BLANK_LAYOUT_ROWS_SQL = report_sql("""
SELECT l.tenant, l.pais, l.code, l.creation_date, l.status, f.creation_date AS first_creation_date
FROM layout l JOIN first_rows f ON f.tenant = l.tenant AND f.code = l.code
WHERE NOT (l.pais = f.pais AND l.creation_date = f.creation_date AND l.status = f.status)
""")


def blank_layout_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Layout rows left blank because another row of their code is first."""
    b = _build(spark, sf_dir)
    return lay.blank_layout_rows(b.layout, b.first)


CODE_VARIANTS_SQL = report_sql("""
SELECT tenant, folded_code, list(code ORDER BY code) AS codes
FROM (SELECT DISTINCT tenant, code, lower(trim(code, ' ')) AS folded_code FROM layout) d
GROUP BY tenant, folded_code HAVING count(*) >= 2
""")


def code_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes differing only in case or surrounding spaces."""
    return lay.code_variants(_build(spark, sf_dir).layout)


FORMAT_CREATION_DATE_SQL = report_sql("""
SELECT tenant, pais, code, creation_date, status,
       strftime(creation_date, '%m/%d/%Y %H:%M:%S') AS creation_text
FROM layout
""")


def format_creation_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each layout row's creation date as the sheet shows it."""
    return _build(spark, sf_dir).layout.withColumn(
        "creation_text", _format_date("creation_date"))


# -- cells ---------------------------------------------------------------------------

LAST_WRITE_WINS_SQL = report_sql("SELECT tenant, code, row_no, value FROM cells")


def last_write_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The winning value of each report cell."""
    return _build(spark, sf_dir).cells.select("tenant", "code", "row_no", "value")


CELL_PROVENANCE_SQL = report_sql("""
SELECT tenant, code, row_no, value, seq, file_id, written_at FROM cells
""")


def cell_provenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cell with the metadata write that produced it."""
    return _build(spark, sf_dir).cells


MATCH_GROUP_REPORT_SQL = report_sql("""
SELECT tenant, code, row_no, value FROM (
  SELECT a.tenant, a.code, k.row_no, coalesce(a.value, '') AS value,
         row_number() OVER (PARTITION BY a.tenant, a.code, k.row_no
                            ORDER BY a.seq DESC, coalesce(a.value, '') DESC) AS rn
  FROM accepted a JOIN catalog k
    ON k.tenant = a.tenant AND k.group_name = a.group_name AND k.variable = a.variable) x
WHERE rn = 1
""")


def match_group_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells when each value lands in the column of its own group and variable."""
    return (_build(spark, sf_dir, match_group=True).cells
            .select("tenant", "code", "row_no", "value"))


CELL_CONFLICTS_SQL = report_sql("""
SELECT x.tenant, x.code, x.row_no, x.n_writes, x.n_distinct, c.value AS winner, c.seq AS winner_seq
FROM (
  SELECT a.tenant, a.code, t.target_row_no AS row_no,
         CAST(count(DISTINCT a.seq) AS BIGINT) AS n_writes,
         CAST(count(DISTINCT coalesce(a.value, '')) AS BIGINT) AS n_distinct
  FROM accepted a JOIN targets t ON t.tenant = a.tenant AND t.variable = a.variable
  GROUP BY a.tenant, a.code, t.target_row_no) x
JOIN cells c ON c.tenant = x.tenant AND c.code = x.code AND c.row_no = x.row_no
WHERE x.n_distinct >= 2
""")


def cell_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells whose competing writes disagree, with the winner."""
    return conflicts_of(_build(spark, sf_dir))


def conflicts_of(b: ReportBuild, hot: DataFrame | None = None) -> DataFrame:
    """The conflicting cells of a build. ``hot`` names the files (tenant, file_id)
    whose values are spread over several tasks; by default those with very many writes."""
    files = b.files.where(fx.reject_reason(fx.FILE_FIELDS).isNull()).select("tenant", "file_id", "code")
    rows = fx.active_metadata_rows(b.sources.file_metadata).where("group_name is not null and variable is not null")
    if hot is None:
        hot = hot_keys(b.sources.file_metadata, ["tenant", "file_id"])
    accepted = fx.metadata_file_join(rows, files, hot=hot)
    return cl.cell_conflicts(accepted, cat.lookup_first_variable(cat.number_catalog(accepted)))


ATTRIBUTE_MAP_SQL = report_sql("""
SELECT c.tenant, c.code,
       map(list(k.column_key ORDER BY c.row_no), list(c.value ORDER BY c.row_no)) AS attributes
FROM cells c JOIN keyed_catalog k ON k.tenant = c.tenant AND k.row_no = c.row_no
GROUP BY c.tenant, c.code
""")


def attribute_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per code, a sparse map from column key to winning value."""
    b = _build(spark, sf_dir)
    return cl.attribute_map(b.cells, b.checked(b.catalog))


REPORT_VALUES_SQL = report_sql("""
SELECT a.tenant, a.value, a.group_name, a.variable, a.code, a.seq
FROM accepted a JOIN layout l ON l.tenant = a.tenant AND l.code = a.code
""")


def _report_values(b: ReportBuild) -> DataFrame:
    """Accepted fact rows, each repeated once per applicant row and once per
    layout row sharing its code."""
    file_ok = b.files.where(fx.reject_reason(fx.FILE_FIELDS).isNull())
    per_code = b.first.select("tenant", "code", "n_layout_rows")
    # Files sharing one code may be many; the per-code side has one row per
    # code, so the join salts codes that hold many files.
    files = salted_join(file_ok, per_code, ["tenant", "code"], spread_by="file_id")
    rows = (fx.active_metadata_rows(b.sources.file_metadata)
            .where(F.col("group_name").isNotNull() & F.col("variable").isNotNull()))
    joined = fx.metadata_file_join(rows, files.select("tenant", "file_id", "code", "n_applicants",
                                                      "n_layout_rows"))
    copies = (F.col("n_applicants") * F.col("n_layout_rows")).cast("int")
    return (joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .select("tenant", "value", "group_name", "variable", "code", "seq"))


def report_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The value rows the pivot reads, with their literal multiplicity."""
    return _report_values(_build(spark, sf_dir))


FILTER_KNOWN_VARIABLES_SQL = report_sql("""
SELECT a.tenant, a.value, a.group_name, a.variable, a.code, a.seq
FROM accepted a JOIN layout l ON l.tenant = a.tenant AND l.code = a.code
WHERE EXISTS (SELECT 1 FROM accepted p WHERE p.group_name <> 'Documentos'
              AND p.tenant = a.tenant AND p.variable = a.variable)
""")


def filter_known_variables(spark: SparkSession, sf_dir: str,
                           pinned_without_group: str = "Documentos") -> DataFrame:
    """Value rows whose variable is in a pinned catalog (here: the catalog
    built without one group, as if it had been taken before that group
    existed); the rest are dropped silently."""
    b = _build(spark, sf_dir)
    pinned = cat.number_catalog(
        b.accepted.where(F.col("group_name") != F.lit(pinned_without_group)))
    known = b.checked(pinned.select("tenant", "variable").distinct())
    return (_report_values(b).join(known, ["tenant", "variable"], "left_semi")
            .select("tenant", "value", "group_name", "variable", "code", "seq"))


# -- the report ----------------------------------------------------------------------

DENSE_GRID_SQL = report_sql("""
SELECT tenant, pais, code, creation_date, status, row_no, text FROM grid
""")


def dense_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every report position with its text."""
    return pv.dense_grid(_build(spark, sf_dir, persist=True).report)


PIVOT_DYNAMIC_SQL = report_sql("""
SELECT tenant, pais, code, creation_date, status,
       map(list(column_key ORDER BY row_no), list(text ORDER BY row_no)) AS cells
FROM grid GROUP BY tenant, pais, code, creation_date, status
""")


def pivot_dynamic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report in map form, every column key present."""
    b = _build(spark, sf_dir, persist=True)
    return pv.pivot_map(b.report, b.columns)


EAV_REPORT_SQL = report_sql("SELECT tenant, pais, code, creation_date, status, cells FROM report")


def _null_safe_keys(df: DataFrame) -> DataFrame:
    """Equi-join keys for group and variable in which NULL matches NULL."""
    return (df.withColumn("_g", F.coalesce("group_name", F.lit("")))
            .withColumn("_gn", F.col("group_name").isNull())
            .withColumn("_v", F.coalesce("variable", F.lit("")))
            .withColumn("_vn", F.col("variable").isNull()))


def quarantine_rows(b: ReportBuild) -> DataFrame:
    """Metadata rows that form a rejected fact, with the first NULL field.

    Rejected facts are found in the aggregated facts (one row per file and
    attribute); their metadata rows are then picked out of the scan with a
    join on (tenant, file, group, variable), NULL matching NULL. Rejects are
    rare, so that side is broadcast after a size check; beyond the limit the
    join is a salted shuffle join, as one file may hold many rejected rows."""
    keys = ["tenant", "file_id", "_g", "_gn", "_v", "_vn"]
    rejected = _null_safe_keys(b.rejected).select(*keys, "reason")
    rows = _null_safe_keys(fx.active_metadata_rows(b.sources.file_metadata))
    if has_at_most(rejected, b.max_broadcast_rows):
        joined = rows.join(F.broadcast(rejected), keys)
    else:
        joined = salted_join(rows, rejected, keys, spread_by="seq")
    return joined.select("tenant", "seq", "file_id", "reason")


VALIDATE_FACTS_SQL = report_sql("""
SELECT DISTINCT tenant, seq, file_id,
       CASE WHEN pais IS NULL THEN 'pais' WHEN code IS NULL THEN 'code'
            WHEN creation_date IS NULL THEN 'creation_date' WHEN status IS NULL THEN 'status'
            WHEN group_name IS NULL THEN 'group_name' ELSE 'variable' END AS reason
FROM facts
WHERE pais IS NULL OR code IS NULL OR creation_date IS NULL OR status IS NULL
   OR group_name IS NULL OR variable IS NULL
""")


def validate_facts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metadata writes that reach the facts but lack a required field.

    The rejects are written to a quarantine table; the report goes on with
    the accepted facts."""
    out = out_dir or new_dir(spark, "validate_facts")
    b = _build(spark, sf_dir)
    quarantine_rows(b).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


REPORT_SCHEMA = ("tenant string, pais string, code string, creation_date timestamp_ntz, "
                 "status string, cells array<string>")


def write_report(b: ReportBuild, out: str) -> DataFrame:
    """Write the report partitioned by tenant and the rejects beside it."""
    quarantine_rows(b).write.mode("overwrite").parquet(f"{out}/quarantine")
    b.report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(f"{out}/report")
    spark = b.facts.sparkSession
    return (spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/report")
            .select(*LAYOUT_KEY, "cells"))


def eav_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide case-file report of every tenant, in array form.

    Facts are validated (rejects go to a quarantine table) and persisted
    once; catalog, layout and cells derive from that one read. The report
    is written partitioned by tenant and returned from the written table."""
    b = _build(spark, sf_dir, persist=True)
    report = write_report(b, out_dir or new_dir(spark, "eav_report"))
    b.remove_stored()
    return report


def clean_stored_builds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the report, then remove the intermediate tables its build stored,
    which nothing reads any more. Returns what was removed: ``build, n_files, n_bytes``."""
    b = _build(spark, sf_dir, persist=True)
    write_report(b, new_dir(spark, "eav_report"))
    return spark.createDataFrame([(b.build_id, *b.remove_stored())], "build string, n_files bigint, n_bytes bigint")


def wide_report_one_tenant(spark: SparkSession, sf_dir: str,
                           tenant: str | None = None) -> DataFrame:
    """One tenant's report with a real column per attribute (``<row_no>_<alias>``).

    Without a tenant, the first tenant (binary order) with report rows is shown.
    Only that tenant's catalog, at most one row per column, reaches the driver."""
    sources = read_sources(spark, sf_dir)
    if tenant is None:
        first = ReportBuild(sources).layout.agg(F.min("tenant")).first()[0]
        tenant = first if first is not None else ""
    b = ReportBuild(sources.of_tenant(tenant), persist=True)
    keys = [r.column_key for r in
            b.catalog.where(F.col("tenant") == tenant).orderBy("row_no").select("column_key")
            .collect()]
    return pv.wide_columns(b.report.where(F.col("tenant") == tenant), keys)


# -- cell types -------------------------------------------------------------------------

INFER_CELL_TYPE_SQL = """
SELECT value,
       CASE WHEN regexp_matches(value, '{pattern}') THEN 'Number' ELSE 'String' END AS cell_type
FROM (SELECT DISTINCT value FROM file_metadata WHERE value IS NOT NULL) d
""".format(pattern=NUMERIC_PATTERN)


def infer_cell_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct metadata value tagged Number or String."""
    fm = read_sources(spark, sf_dir).file_metadata
    return (fm.where(F.col("value").isNotNull()).select("value").distinct()
            .withColumn("cell_type", cell_type("value")))
