"""Source tables with fixed schemas.

Every reader returns the same typed DataFrames, so the report does not depend
on where the rows come from. Columns are bound by name and cast to the fixed
type; nothing is trimmed, deduplicated or filtered here.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import REPORT_TABLES, SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """The source tables of every tenant, each with a ``tenant`` column."""

    classification: DataFrame
    case_file: DataFrame
    applicant: DataFrame
    file_metadata: DataFrame
    file_changes: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced, e.g. a filtered ``file_metadata``."""
        return replace(self, **tables)

    def of_tenant(self, tenant: str) -> "Sources":
        """The tables with one tenant's rows; the filter reaches the scans."""
        return replace(self, **{f.name: df.where(F.col("tenant") == tenant) for f in fields(self)
                                if (df := getattr(self, f.name)) is not None})

    def table(self, name: str) -> DataFrame:
        """The table called ``name``; an error if it was not loaded."""
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"source table {name!r} was not loaded")
        return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their fixed types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_sources(spark: SparkSession, folder: str,
                         tables: tuple[str, ...] = REPORT_TABLES + ("file_changes",)) -> Sources:
    """Read ``<folder>/<table>.parquet`` for each table with its fixed schema.

    A missing ``file_changes`` table is allowed; the report does not need it.
    """
    loaded = {}
    for name in tables:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        try:
            loaded[name] = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
        except AnalysisException:
            if name in REPORT_TABLES:
                raise
            loaded[name] = None
    return Sources(**loaded)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Shorthand for :func:`read_parquet_sources` over all five tables."""
    return read_parquet_sources(spark, folder)


# Column names a relational source may use for each table, mapped to ours.
DEFAULT_JDBC_TABLES = {
    "classification": "classification",
    "case_file": "case_file",
    "applicant": "applicant",
    "file_metadata": "file_metadata",
}


def read_jdbc_sources(spark: SparkSession, tenants: dict[str, str],
                      properties: dict[str, str] | None = None,
                      tables: dict[str, str] | None = None,
                      partitioning: dict[str, dict] | None = None) -> Sources:
    """Read each tenant's database over JDBC and union the tenants.

    ``tenants`` maps a tenant label to its JDBC URL; every database holds the
    same tables, and its ids are only unique together with the tenant.
    ``tables`` maps our table names to the database's; ``partitioning`` may
    give, per table, ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so a large table is read by many tasks in parallel.
    The source columns must already carry our names (use a view or a query
    as ``dbtable`` to rename them); they are cast to the fixed types here.
    """
    tables = dict(tables or DEFAULT_JDBC_TABLES)
    frames: dict[str, DataFrame] = {}
    for name, db_table in tables.items():
        schema = SOURCE_SCHEMAS[name]
        per_tenant = []
        for tenant, url in sorted(tenants.items()):
            reader = spark.read.format("jdbc").option("url", url).option("dbtable", db_table)
            for key, value in (properties or {}).items():
                reader = reader.option(key, value)
            for key, value in (partitioning or {}).get(name, {}).items():
                reader = reader.option(key, str(value))
            df = reader.load()
            cols = {c.lower(): c for c in df.columns}
            df = df.select([
                (F.lit(tenant) if f.name == "tenant" else F.col(cols[f.name.lower()]))
                .cast(f.dataType).alias(f.name)
                for f in schema.fields])
            per_tenant.append(df)
        union = per_tenant[0]
        for df in per_tenant[1:]:
            union = union.unionByName(df)
        frames[name] = union
    return Sources(**frames)
