"""Runs that publish all tenants' reports or nothing.

The usual report sets incomplete facts aside. A strict run refuses to publish as
long as one fact of any tenant lacks a required field, and says which fields to mend.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.facts import REQUIRED_FIELDS
from tessera.plans.build import ReportBuild
from tessera.plans.report_queries import REPORT_SCHEMA
from tessera.plans.sql import report_sql
from tessera.schemas import LAYOUT_KEY
from tessera.session import new_dir
from tessera.sinks.published import publish, published
from tessera.sources.tables import read_sources

STRICT_REPORT_RUN_SQL = report_sql(" UNION ALL ".join(
    f"SELECT tenant, '{field}' AS field, count(*) AS n_facts FROM facts WHERE {field} IS NULL GROUP BY tenant"
    for field in REQUIRED_FIELDS))


def missing_fields(facts: DataFrame) -> DataFrame:
    """``tenant, field, n_facts``: the required fields that facts lack, and how many lack each."""
    counts = [F.sum(F.when(F.col(field).isNull(), F.col("n_facts"))).alias(field) for field in REQUIRED_FIELDS]
    return (facts.groupBy("tenant").agg(*counts)
            .unpivot("tenant", list(REQUIRED_FIELDS), "field", "n_facts").where("n_facts > 0"))


def strict_run(b: ReportBuild, out: str) -> DataFrame:
    """Publish the report in ``out`` if no fact lacks a required field. Returns the
    missing fields, none if the report was published."""
    spark = b.facts.sparkSession
    found = spark.createDataFrame(missing_fields(b.facts).collect(), "tenant string, field string, n_facts long")
    if found.isEmpty():
        run = uuid.uuid4().hex
        b.report.write.partitionBy("tenant").parquet(f"{out}/report/{run}")
        publish(spark, out, run)
    return found


def published_report(spark: SparkSession, out: str) -> DataFrame | None:
    """The report last published in ``out``, or None before the first."""
    report = published(spark, out, "report", REPORT_SCHEMA)
    return report.select(*LAYOUT_KEY, "cells") if report is not None else None


def strict_report_run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every tenant's report, or nothing and name the missing fields."""
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    found = strict_run(b, out_dir or new_dir(spark, "strict_reports"))
    b.remove_stored()
    return found
