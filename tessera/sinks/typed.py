"""Reports as tables whose number columns hold numbers, one table per tenant."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NUMERIC_PATTERN, number_value
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.session import new_dir
from tessera.sinks.files import partition_folder
from tessera.sources.tables import read_sources

COLUMNS_SCHEMA = ("tenant string, row_no bigint, column_key string, column_type string, n_values bigint, "
                  "min_value double, max_value double")

TYPED_REPORT_SQL = report_sql(rf"""
, numbers AS (
  SELECT tenant, row_no, column_key, nullif(text, '') AS text,
         CASE WHEN regexp_matches(text, '{NUMERIC_PATTERN}')
               AND NOT regexp_matches(regexp_replace(text, '[,\s]', '', 'g'), '^[+-]?0[0-9]')
              THEN TRY_CAST(regexp_replace(text, '[,\s]', '', 'g') AS DOUBLE) END AS number
  FROM grid
), columns_seen AS (
  SELECT tenant, row_no, column_key, count(text) AS n_values,
         count(text) > 0 AND count(text) = count(number) FILTER (WHERE isfinite(number)) AS is_double,
         min(number) AS low, max(number) AS high
  FROM numbers GROUP BY tenant, row_no, column_key
)
SELECT tenant, row_no, column_key, CASE WHEN is_double THEN 'double' ELSE 'string' END AS column_type,
       CAST(n_values AS BIGINT) AS n_values, CASE WHEN is_double THEN low END AS min_value,
       CASE WHEN is_double THEN high END AS max_value
FROM columns_seen
""")


def typed_columns(b: ReportBuild) -> DataFrame:
    """The type of every report column and what it holds. A column is ``double``
    if it has values and each spells a number. Every cell shows in exactly one
    report row, so the sparse cells are enough to tell."""
    number = number_value("value")
    seen = (b.cells.where("value != ''").groupBy("tenant", "row_no")
            .agg(F.count("value").alias("n_values"), F.count(number).alias("n_numbers"),
                 F.min(number).alias("low"), F.max(number).alias("high")))
    is_double = F.col("n_values") == F.col("n_numbers")
    return (b.catalog.join(seen, ["tenant", "row_no"], "left")
            .select("tenant", "row_no", "column_key",
                    F.when(is_double, "double").otherwise("string").alias("column_type"),
                    F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
                    F.when(is_double, F.col("low")).alias("min_value"),
                    F.when(is_double, F.col("high")).alias("max_value")))


def _tenants_before(spark: SparkSession, path: str) -> set[str]:
    try:
        return {r.tenant for r in spark.read.schema("tenant string").parquet(path).distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def write_typed_report(b: ReportBuild, out: str, max_parallel: int = 4) -> DataFrame:
    """Write each tenant's report to ``<out>/tenant=<tenant>`` and the columns
    found to ``<out>/_columns``, which is returned. A rerun replaces all tables;
    a tenant that is gone is left an empty one. Only column names and types
    reach the driver."""
    spark = b.facts.sparkSession
    report = b.stored_report()
    before = _tenants_before(spark, f"{out}/_columns")
    typed_columns(b).write.mode("overwrite").parquet(f"{out}/_columns")
    found = spark.read.schema(COLUMNS_SCHEMA).parquet(f"{out}/_columns")
    columns = defaultdict(list)
    for row in found.orderBy("tenant", "row_no").select("tenant", "column_key", "column_type").collect():
        columns[row.tenant].append((row.column_key, row.column_type))

    def write(tenant: str) -> None:
        cell = F.col("cells")
        values = [(number_value(cell[i]) if kind == "double" else F.nullif(cell[i], F.lit(""))).alias(key)
                  for i, (key, kind) in enumerate(columns.get(tenant, []))]
        (report.where(F.col("tenant") == tenant).select("pais", "code", "creation_date", "status", *values)
         .write.mode("overwrite").parquet(f"{out}/{partition_folder('tenant', tenant)}"))

    tenants = before | {r.tenant for r in b.tenants.collect()}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(write, sorted(tenants)))
    return found


def typed_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every tenant's report with typed columns and return the columns found."""
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    found = write_typed_report(b, out_dir or new_dir(spark, "typed_report"))
    b.remove_stored()
    return found
