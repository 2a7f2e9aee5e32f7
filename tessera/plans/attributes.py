"""The attributes of all tenants' reports in one table.

Each tenant's report has columns of its own, numbered by its own catalog. Here every
filled cell is a row under its attribute's full name, so that one query can compare
an attribute across tenants.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NUMERIC_PATTERN, number_value
from tessera.operators.joins import bounded_broadcast
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.session import new_dir
from tessera.sinks.published import publish, published
from tessera.sources.tables import read_sources

ATTRIBUTES_SCHEMA = ("tenant string, pais string, code string, creation_date timestamp_ntz, status string, "
                     "group_name string, variable string, text string, number double")

TYPED_ATTRIBUTES_SQL = report_sql(rf"""
SELECT g.tenant, g.pais, g.code, g.creation_date, g.status, k.group_name, k.variable, g.text,
       CASE WHEN regexp_matches(g.text, '{NUMERIC_PATTERN}')
             AND NOT regexp_matches(regexp_replace(g.text, '[,\s]', '', 'g'), '^[+-]?0[0-9]')
             AND isfinite(TRY_CAST(regexp_replace(g.text, '[,\s]', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(g.text, '[,\s]', '', 'g') AS DOUBLE) END AS number
FROM grid g JOIN catalog k ON k.tenant = g.tenant AND k.row_no = g.row_no
WHERE g.text <> ''
""")


def attribute_rows(b: ReportBuild) -> DataFrame:
    """One row per filled report cell, with the number its text spells, if any. A
    code's cells show in its first report row only."""
    names = bounded_broadcast(b.catalog.select("tenant", "row_no", "group_name", "variable"), b.max_broadcast_rows)
    return (b.cells.where("value != ''").join(names, ["tenant", "row_no"]).join(b.first, ["tenant", "code"])
            .select("tenant", "pais", "code", "creation_date", "status", "group_name", "variable",
                    F.col("value").alias("text"), number_value("value").alias("number")))


def write_attributes(b: ReportBuild, out: str) -> DataFrame:
    """Store the attributes of all tenants in ``out`` in place of those of an earlier run."""
    spark, run = b.facts.sparkSession, uuid.uuid4().hex
    attribute_rows(b).write.parquet(f"{out}/attributes/{run}")
    publish(spark, out, run)
    return published(spark, out, "attributes", ATTRIBUTES_SCHEMA)


def typed_attributes(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the attributes of all tenants' reports in one table, numbers as numbers."""
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    stored = write_attributes(b, out_dir or new_dir(spark, "typed_attributes"))
    b.remove_stored()
    return stored
