"""Store the source tables unchanged as typed tables partitioned by tenant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import REPORT_TABLES, SOURCE_SCHEMAS
from tessera.session import new_dir
from tessera.sources.tables import Sources, read_sources


SNAPSHOT_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT tenant, '{name}' AS source_table, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {name} GROUP BY tenant" for name in REPORT_TABLES)


def write_snapshot(sources: Sources, out: str, tables=REPORT_TABLES) -> DataFrame:
    """Write each table under ``<out>/<table>``, partitioned by tenant, with
    its fixed schema; a rerun replaces the snapshot. Returns the number of
    rows stored per tenant and table, counted from the stored tables."""
    counts = []
    for name in tables:
        df = sources.table(name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(f"{out}/{name}")
        stored = df.sparkSession.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{out}/{name}")
        counts.append(stored.groupBy("tenant").agg(F.count(F.lit(1)).alias("rows"))
                      .select("tenant", F.lit(name).alias("source_table"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def read_snapshot(spark: SparkSession, folder: str) -> Sources:
    """Read a snapshot written by :func:`write_snapshot`."""
    tables = {name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder}/{name}")
              .select(*SOURCE_SCHEMAS[name].fieldNames()) for name in REPORT_TABLES}
    return Sources(**tables)


def snapshot_sources(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot the four report tables of every tenant into the work area."""
    out = out_dir or new_dir(spark, "snapshot_sources")
    return write_snapshot(read_sources(spark, sf_dir), out)
