"""The report as a database that ignores case and trailing spaces would build it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import fold_name
from tessera.operators.facts import report_files
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.schemas import LAYOUT_KEY
from tessera.session import new_dir
from tessera.sources.tables import Sources, read_sources


def _folded_sql(column: str) -> str:
    return f"lower(rtrim({column}, ' '))"


COLLATED_REPORT_SQL = report_sql("""
, spellings AS (
  SELECT a.tenant, a.pais, a.code, a.creation_date, a.status,
         min({'pais': c.name, 'code': f.code, 'status': f.status}) AS s
  FROM accepted a JOIN case_file f ON f.tenant = a.tenant AND f.id = a.file_id
  JOIN classification c ON c.tenant = f.tenant AND c.id = f.classification_id
  GROUP BY ALL
)
SELECT tenant, s.pais AS pais, s.code AS code, creation_date, s.status AS status, cells
FROM report JOIN spellings USING (tenant, pais, code, creation_date, status)
""").replace("c.name AS pais, f.code, f.creation_date, f.status",
             f"{_folded_sql('c.name')} AS pais, {_folded_sql('f.code')} AS code, f.creation_date, "
             f"{_folded_sql('f.status')} AS status").replace(
    "m.group_name, m.name AS variable",
    f"{_folded_sql('m.group_name')} AS group_name, {_folded_sql('m.name')} AS variable")


def folded_sources(sources: Sources) -> Sources:
    """The sources with names, codes and statuses in lower case and without trailing spaces."""
    return sources.with_tables(
        classification=sources.classification.withColumn("name", fold_name("name")),
        case_file=sources.case_file.withColumn("code", fold_name("code")).withColumn("status", fold_name("status")),
        file_metadata=sources.file_metadata.withColumn("group_name", fold_name("group_name"))
                                           .withColumn("name", fold_name("name")))


def collated(sources: Sources, b: ReportBuild) -> DataFrame:
    """The report ``b`` of the folded sources with each row's original spellings:
    the lowest (pais, code, status) among the files whose facts the row merges."""
    files = report_files(sources.case_file, sources.classification, sources.applicant)
    spelled = files.join(b.accepted.select("tenant", "file_id").distinct(), ["tenant", "file_id"], "left_semi")
    spelled = (spelled.groupBy("tenant", "creation_date", *(fold_name(c).alias(c) for c in ("pais", "code", "status")))
               .agg(F.min(F.struct("pais", "code", "status")).alias("s")))
    return (b.report.join(spelled, list(LAYOUT_KEY))
            .select("tenant", "s.pais", "s.code", "creation_date", "s.status", "cells"))


def collated_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the report in which spellings that differ only in case or trailing spaces are one."""
    sources = read_sources(spark, sf_dir)
    b = ReportBuild(folded_sources(sources), persist=True)
    path = f"{out_dir or new_dir(spark, 'collated_report')}/report"
    report = collated(sources, b)
    report.write.mode("overwrite").parquet(path)
    b.remove_stored()
    return spark.read.schema(report.schema).parquet(path)
