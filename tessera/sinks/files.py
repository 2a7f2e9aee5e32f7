"""Reports as CSV or Parquet folders, one per tenant, one column per attribute.

Tenants have different columns, so each tenant is written on its own, into
``<out>/tenant=<name>``; the writes of several tenants run concurrently as
separate Spark jobs. The report is computed once and stored partitioned by
tenant, so each tenant's write reads only its own partition; every write is
spread over as many tasks as the tenant's data needs. Only each tenant's
catalog (its column names) reaches the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.pivot import wide_columns
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.session import new_dir
from tessera.sources.tables import read_sources

# CSV as text tools expect it: header line, RFC 4180 quoting, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

FORMATS = ("csv", "parquet")

# Characters escaped as %XX in partition folder names, as Spark writes them.
_FOLDER_UNSAFE = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}


def partition_folder(column: str, value: str) -> str:
    """``<column>=<value>`` with the value escaped the way Spark names the
    folders of a partitioned table, so readers recover the exact value."""
    escaped = "".join(f"%{ord(ch):02X}" if ch in _FOLDER_UNSAFE else ch for ch in value)
    return f"{column}={escaped}"


def write_tenant_folders(b: ReportBuild, out: str, fmt: str = "csv",
                         max_parallel: int = 4) -> DataFrame:
    """Write each tenant's wide report into ``<out>/tenant=<tenant>``; a rerun
    replaces the folders, and leaves tenants that are gone a header without rows.
    Returns rows and columns per tenant."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    spark = b.facts.sparkSession
    report = b.stored_report()
    keys_by_tenant: dict[str, list[str]] = {}
    for row in b.columns.select("tenant", "column_keys").collect():
        keys_by_tenant[row.tenant] = list(row.column_keys)
    b.tenants.coalesce(1).write.mode("append").parquet(f"{out}/_tenants")
    written = spark.read.schema("tenant string").parquet(f"{out}/_tenants").distinct()
    tenants = [r.tenant for r in written.collect()]

    def write(tenant: str) -> None:
        keys = keys_by_tenant.get(tenant, [])
        folder = partition_folder("tenant", tenant)
        wide = wide_columns(report.where(F.col("tenant") == tenant), keys,
                            date_text=fmt == "csv")
        if fmt == "csv":
            wide.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out}/{folder}")
        else:
            wide.write.mode("overwrite").parquet(f"{out}/{folder}")

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        list(pool.map(write, tenants))
    rows = b.first.groupBy("tenant").agg(F.sum("n_layout_rows").alias("_n"))
    return (b.tenants.join(rows, "tenant", "left").join(b.columns, "tenant", "left")
            .select("tenant", F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"),
                    (F.coalesce("n_columns", F.lit(0)) + 4).cast("int").alias("n_cols")))


def export_report_files(spark: SparkSession, sf_dir: str, fmt: str = "csv",
                        out_dir: str | None = None) -> DataFrame:
    """Write all tenants' reports as CSV (default) or Parquet folders."""
    out = out_dir or new_dir(spark, f"report_files_{fmt}")
    b = ReportBuild(read_sources(spark, sf_dir), persist=True)
    return write_tenant_folders(b, out, fmt)


EXPORT_REPORT_FILES_SQL = report_sql("""
SELECT t.tenant,
       CAST(coalesce((SELECT count(*) FROM layout l WHERE l.tenant = t.tenant), 0) AS BIGINT) AS n_rows,
       CAST(4 + coalesce((SELECT count(*) FROM catalog k WHERE k.tenant = t.tenant), 0) AS INTEGER) AS n_cols
FROM (SELECT DISTINCT tenant FROM case_file) t
""")
