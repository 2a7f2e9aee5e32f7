"""The sheet a tenant's report becomes: header row, then rows in export order.

A sheet row is an array of texts: ``Pais, Code, CreationDate, Status`` and
then the cells in row_no order; every text carries the Number/String tag
the sheet gives it, header and fixed cells included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NUMERIC_PATTERN, cell_type
from tessera.functions.time import format_creation_date
from tessera.operators.catalog import ordered_header
from tessera.operators.pivot import report_rows
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.sinks.rows import number_rows
from tessera.sources.tables import read_sources

# Export order of a tenant's report rows.
EXPORT_ORDER = ["pais", "code", "creation_date", "status"]


def numbered_report(b: ReportBuild) -> DataFrame:
    """Report rows with ``row_idx`` 1..n per tenant in export order and
    ``texts``, the row's sheet texts. Only the row keys are sorted; the cells join them afterwards."""
    numbered = number_rows(b.layout, "tenant", EXPORT_ORDER)
    return report_rows(numbered, b.first, b.cells, b.columns).withColumn("texts", F.concat(
        F.array("pais", "code", format_creation_date("creation_date"), "status"), F.col("cells")))


def typed(texts: str = "texts") -> F.Column:
    """The cell tag of every text in an array."""
    return F.transform(F.col(texts), lambda t: cell_type(t))


def sheet_rows(b: ReportBuild) -> DataFrame:
    """Per tenant in case_file: row_idx 1 = header, then data rows; each
    with ``texts`` and ``types`` arrays."""
    header = (ordered_header(b.tenants, b.columns)
              .select("tenant", F.lit(1).cast("long").alias("row_idx"), F.col("header").alias("texts")))
    data = numbered_report(b).select("tenant", (F.col("row_idx") + 1).alias("row_idx"), "texts")
    return header.unionByName(data).withColumn("types", typed())


def long_cells(rows: DataFrame) -> DataFrame:
    """One row per sheet cell: tenant, row_idx, col_idx, text, cell_type."""
    return (rows.select("tenant", "row_idx", F.posexplode(F.arrays_zip("texts", "types")))
            .select("tenant", "row_idx", (F.col("pos") + 1).cast("int").alias("col_idx"),
                    F.col("col.texts").alias("text"), F.col("col.types").alias("cell_type")))


SHEET_CELLS_SQL = report_sql("""
, header AS (
  SELECT t.tenant, CAST(1 AS BIGINT) AS row_idx,
         list_concat(['Pais', 'Code', 'CreationDate', 'Status'],
                     coalesce((SELECT list(k.column_key ORDER BY k.row_no) FROM keyed_catalog k
                               WHERE k.tenant = t.tenant), [])) AS texts
  FROM (SELECT DISTINCT tenant FROM case_file) t
), data AS (
  SELECT tenant,
         CAST(1 + row_number() OVER (PARTITION BY tenant ORDER BY pais, code, creation_date, status) AS BIGINT) AS row_idx,
         list_concat([pais, code, strftime(creation_date, '%m/%d/%Y %H:%M:%S'), status], cells) AS texts
  FROM report
), rows_ AS (SELECT * FROM header UNION ALL SELECT * FROM data)
SELECT tenant, row_idx, CAST(i AS INTEGER) AS col_idx, texts[i] AS text,
       CASE WHEN regexp_matches(texts[i], '{pattern}') THEN 'Number' ELSE 'String' END AS cell_type
FROM rows_, range(1, len(texts) + 1) r(i)
""").format(pattern=NUMERIC_PATTERN)


def sheet_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The typed cells of every tenant's sheet."""
    return long_cells(sheet_rows(ReportBuild(read_sources(spark, sf_dir), persist=True)))
