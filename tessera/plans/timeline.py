"""Queries over time: the report's zone, run slots, late rows and history.

Writes carry a UTC ``written_at``; the report runs at fixed local times in
Mexico City. A write is first reported by the earliest run at or after its
local time. Historical views (cells at a time, changes between two times,
catalog growth) rebuild the report from the writes made up to a time.
"""

from __future__ import annotations

import sys
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import null_to_empty
from tessera.functions.time import edition, run_slot, to_report_timezone, utc_instant, with_run_slot
from tessera.operators.arrival import reported_slot
from tessera.operators.facts import FILE_FIELDS, filter_active, reject_reason, report_files
from tessera.operators.joins import bounded_broadcast
from tessera.plans.build import ReportBuild
from tessera.plans.sql import report_sql
from tessera.schemas import LAYOUT_KEY
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import Sources, read_sources

# The run slot of a local timestamp ``local`` in DuckDB SQL.
SLOT_SQL = """CASE
  WHEN {t} <= CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR THEN CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR
  WHEN {t} <= CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 11 HOUR THEN CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 11 HOUR
  WHEN {t} <= CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 14 HOUR THEN CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 14 HOUR
  WHEN {t} <= CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 17 HOUR THEN CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 17 HOUR
  ELSE CAST(CAST({t} AS DATE) AS TIMESTAMP) + INTERVAL 30 HOUR END"""


def _slot_sql(expr: str) -> str:
    return SLOT_SQL.format(t=expr)


def _local_sql(expr: str) -> str:
    return f"timezone('America/Mexico_City', {expr})"


def report_slot_sql(instant_sql: str) -> str:
    """DuckDB SQL for the run slot of a UTC instant given as SQL text."""
    return _slot_sql(_local_sql(instant_sql))


def _edition_sql(expr: str) -> str:
    return f"CASE WHEN hour({expr}) = 6 THEN 'morning' ELSE 'afternoon' END"


def with_slots(file_metadata: DataFrame) -> DataFrame:
    """Metadata rows with run slot and edition."""
    return with_run_slot(file_metadata, "written_at", "run_slot").withColumn("edition", edition("run_slot"))


# -- zone and slots --------------------------------------------------------------

TO_REPORT_TIMEZONE_SQL = f"""
SELECT seq, {_local_sql('written_at')} AS local_ts, CAST({_local_sql('written_at')} AS DATE) AS local_date
FROM file_metadata
"""


def to_report_timezone_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each write's time as Mexico City wall time, with its local date."""
    fm = read_sources(spark, sf_dir).file_metadata
    local = to_report_timezone("written_at")
    return fm.select("seq", local.alias("local_ts"), F.to_date(local).alias("local_date"))


ASSIGN_REPORT_SLOT_SQL = f"""
SELECT seq, slot AS run_slot, {_edition_sql('slot')} AS edition
FROM (SELECT seq, {_slot_sql(_local_sql('written_at'))} AS slot FROM file_metadata) x
"""


def assign_report_slot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each write, the run that first reports it and that run's edition."""
    fm = read_sources(spark, sf_dir).file_metadata
    return with_slots(fm).select("seq", "run_slot", "edition")


LABEL_EDITION_SQL = f"""
SELECT DISTINCT slot AS run_slot, {_edition_sql('slot')} AS edition
FROM (SELECT {_slot_sql(_local_sql('written_at'))} AS slot FROM file_metadata) x
"""


def label_edition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The edition of each run slot in use."""
    fm = read_sources(spark, sf_dir).file_metadata
    return with_slots(fm).select("run_slot", "edition").distinct()


SLOT_ARRIVAL_COUNTS_SQL = f"""
SELECT tenant, slot AS run_slot, {_edition_sql('slot')} AS edition,
       CAST(count(*) AS BIGINT) AS n_writes,
       CAST(count(*) FILTER (WHERE active = 1) AS BIGINT) AS n_active
FROM (SELECT tenant, active, {_slot_sql(_local_sql('written_at'))} AS slot FROM file_metadata) x
GROUP BY tenant, slot
"""


def slot_counts(file_metadata: DataFrame) -> DataFrame:
    """Writes and active writes per tenant and run slot."""
    return (with_slots(file_metadata)
            .groupBy("tenant", "run_slot", "edition")
            .agg(F.count(F.lit(1)).alias("n_writes"),
                 F.count(F.when(F.col("active") == 1, F.lit(1))).alias("n_active")))


def slot_arrival_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per tenant and run slot, the writes that run reports first."""
    return slot_counts(read_sources(spark, sf_dir).file_metadata)


# -- late rows ---------------------------------------------------------------------

LATE_METADATA_SQL = f"""
SELECT seq, tenant, file_id, written_at, due_slot, reported_slot FROM (
  SELECT seq, tenant, file_id, written_at,
         {_slot_sql(_local_sql('written_at'))} AS due_slot,
         {_slot_sql(_local_sql('bound'))} AS reported_slot
  FROM (SELECT *, max(written_at) OVER (PARTITION BY tenant ORDER BY seq
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bound
        FROM file_metadata) b) x
WHERE reported_slot > due_slot
"""


def late_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes that arrived only after the run meant to report them.

    Rows arrive in ``seq`` order, so a row cannot be reported before every
    lower-seq row of its tenant has arrived: its arrival bound is the latest
    ``written_at`` at or below its seq."""
    fm = read_sources(spark, sf_dir).file_metadata.select("seq", "tenant", "file_id", "written_at")
    return (with_run_slot(fm, "written_at", "due_slot")
            .withColumn("reported_slot", reported_slot(fm, "seq", "written_at"))
            .where(F.col("reported_slot") > F.col("due_slot"))
            .select("seq", "tenant", "file_id", "written_at", "due_slot", "reported_slot"))


FILE_FIRST_SLOT_SQL = report_sql(f"""
SELECT tenant, file_id, first_written_at, {_slot_sql(_local_sql('first_written_at'))} AS first_slot
FROM (SELECT tenant, file_id, min(written_at) AS first_written_at FROM accepted
      GROUP BY tenant, file_id) x
""")


def file_first_slot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each reported file, the run that first showed it."""
    b = ReportBuild(read_sources(spark, sf_dir))
    return (b.accepted.groupBy("tenant", "file_id")
            .agg(F.min("first_written_at").alias("first_written_at"))
            .withColumn("first_slot", run_slot(to_report_timezone("first_written_at"))))


# -- history -------------------------------------------------------------------------

CATALOG_DRIFT_SQL = report_sql(f"""
, attr AS (
  SELECT tenant, group_name, variable, {_slot_sql(_local_sql('min(written_at)'))} AS first_slot
  FROM accepted GROUP BY tenant, group_name, variable
), slots AS (
  SELECT DISTINCT {_slot_sql(_local_sql('written_at'))} AS s FROM file_metadata
), cat_at AS (
  SELECT sl.s, a.tenant, a.group_name, a.variable,
         row_number() OVER (PARTITION BY sl.s, a.tenant ORDER BY a.group_name, a.variable) AS row_no
  FROM slots sl JOIN attr a ON a.first_slot <= sl.s
), seq_slots AS (
  SELECT s, lag(s) OVER (ORDER BY s) AS prev_s FROM slots
), per_slot AS (
  SELECT t.tenant, q.s, q.prev_s,
         (SELECT count(*) FROM cat_at c WHERE c.s = q.s AND c.tenant = t.tenant) AS n_columns,
         (SELECT count(*) FROM cat_at c WHERE c.s = q.s AND c.tenant = t.tenant
            AND NOT EXISTS (SELECT 1 FROM cat_at p WHERE p.s = q.prev_s AND p.tenant = c.tenant
                            AND p.group_name = c.group_name AND p.variable = c.variable)) AS n_new,
         (SELECT count(*) FROM cat_at c JOIN cat_at p ON p.s = q.prev_s AND p.tenant = c.tenant
            AND p.group_name = c.group_name AND p.variable = c.variable
          WHERE c.s = q.s AND c.tenant = t.tenant AND p.row_no <> c.row_no) AS n_renumbered
  FROM seq_slots q CROSS JOIN (SELECT DISTINCT tenant FROM attr) t
)
SELECT tenant, s AS run_slot, CAST(n_columns AS BIGINT) AS n_columns, CAST(n_new AS BIGINT) AS n_new,
       CAST(n_renumbered AS BIGINT) AS n_renumbered
FROM per_slot WHERE n_new > 0 OR n_renumbered > 0
""")


DRIFT_SCHEMA = ("tenant string, run_slot timestamp_ntz, n_columns bigint, n_new bigint, "
                "n_renumbered bigint")


def drift_of_catalog(attrs):
    """Per tenant, from its attributes and the slot each first appears in:
    one row per slot where the catalog changes.

    An older attribute is renumbered at a slot when a new attribute sorts
    before it, i.e. when it sorts after the smallest new one. Counting, per
    slot, the older attributes above that key is a sweep over the slots with
    a Fenwick tree indexed by key rank: O(n log n) for n attributes."""
    import numpy as np
    import pandas as pd

    keys = sorted(zip(attrs["group_name"], attrs["variable"]))
    rank = {k: i + 1 for i, k in enumerate(keys)}
    n = len(keys)
    tree = np.zeros(n + 1, dtype=np.int64)

    def add(i):
        while i <= n:
            tree[i] += 1
            i += i & -i

    def prefix(i):
        total = 0
        while i > 0:
            total += tree[i]
            i -= i & -i
        return int(total)

    ranks = [rank[k] for k in zip(attrs["group_name"], attrs["variable"])]
    by_slot: dict = {}
    for slot, r in zip(attrs["first_slot"], ranks):
        by_slot.setdefault(slot, []).append(r)
    rows, present = [], 0
    for slot in sorted(by_slot):
        new = by_slot[slot]
        shifted = present - prefix(min(new))
        for r in new:
            add(r)
        present += len(new)
        rows.append((attrs["tenant"].iloc[0], slot, present, len(new), shifted))
    return pd.DataFrame(rows, columns=["tenant", "run_slot", "n_columns", "n_new", "n_renumbered"])


def catalog_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each tenant's catalog grows and renumbers across runs.

    Writes only add attributes, so the catalog at a run is every attribute
    whose first accepted write falls in that run or earlier, and it changes
    only at the runs where some attribute first appears. The attributes with
    their first slot form a catalog-sized table, one group per tenant."""
    b = ReportBuild(read_sources(spark, sf_dir))
    attrs = (b.accepted.groupBy("tenant", "group_name", "variable")
             .agg(F.min("first_written_at").alias("_fw"))
             .select("tenant", "group_name", "variable",
                     run_slot(to_report_timezone("_fw")).alias("first_slot")))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return attrs.groupBy("tenant").applyInPandas(drift_of_catalog, DRIFT_SCHEMA)


def sources_as_of(sources: Sources, as_of) -> Sources:
    """The sources with file_metadata limited to writes at or before ``as_of``."""
    fm = sources.file_metadata.where(F.col("written_at") <= utc_instant(as_of))
    return sources.with_tables(file_metadata=fm)


def cells_at(sources: Sources, as_of) -> DataFrame:
    """Cells of the report rebuilt from the writes made up to ``as_of``."""
    b = ReportBuild(sources_as_of(sources, as_of), persist=True)
    keys = bounded_broadcast(
        b.catalog.select("tenant", "row_no", "column_key", "group_name", "variable"),
        b.max_broadcast_rows)
    return (b.cells.join(keys, ["tenant", "row_no"])
            .select("tenant", "code", "row_no", "value", "column_key", "group_name", "variable"))


CELLS_AS_OF_DEFAULT = "2024-06-30 00:00:00"


def cells_as_of_sql(as_of: str = CELLS_AS_OF_DEFAULT) -> str:
    """``cells_as_of`` in DuckDB SQL for one time."""
    return report_sql("SELECT c.tenant, c.code, c.row_no, c.value, k.column_key FROM cells c "
                      "JOIN keyed_catalog k ON k.tenant = c.tenant AND k.row_no = c.row_no").replace(
        "m.active = 1\n", f"m.active = 1 AND m.written_at <= TIMESTAMPTZ '{as_of}+00'\n")


CELLS_AS_OF_SQL = cells_as_of_sql()


def cells_as_of(spark: SparkSession, sf_dir: str, as_of: str = CELLS_AS_OF_DEFAULT) -> DataFrame:
    """The report cells as they stood at ``as_of`` (UTC)."""
    return cells_at(read_sources(spark, sf_dir), as_of).select(
        "tenant", "code", "row_no", "value", "column_key")


CHANGES_T1 = "2025-06-30 00:00:00"
CHANGES_T2 = "2026-06-30 00:00:00"


def _identified_sql(as_of: str) -> str:
    return report_sql("SELECT c.tenant, c.code, k.group_name, k.variable, c.value FROM cells c "
                      "JOIN catalog k ON k.tenant = c.tenant AND k.row_no = c.row_no").replace(
        "m.active = 1\n", f"m.active = 1 AND m.written_at <= TIMESTAMPTZ '{as_of}+00'\n")


REPORT_CHANGES_BETWEEN_SQL = f"""
SELECT coalesce(n.tenant, o.tenant) AS tenant, coalesce(n.code, o.code) AS code,
       coalesce(n.group_name, o.group_name) AS group_name, coalesce(n.variable, o.variable) AS variable,
       o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM ({_identified_sql(CHANGES_T1)}) o
FULL OUTER JOIN ({_identified_sql(CHANGES_T2)}) n
  ON n.tenant = o.tenant AND n.code = o.code AND n.group_name = o.group_name AND n.variable = o.variable
WHERE o.value IS NULL OR n.value IS NULL OR o.value <> n.value
"""


def report_changes_between(spark: SparkSession, sf_dir: str, t1: str = CHANGES_T1,
                           t2: str = CHANGES_T2) -> DataFrame:
    """Cells added, removed or changed between two times (UTC).

    A cell is identified by code and the group and variable of its column,
    because numbering may shift between the two times. One pass over the metadata
    finds the winning writes of both; a variable's column is that of its first group."""
    sources = read_sources(spark, sf_dir)
    ensure_checkpoint_dir(spark)
    times = {"old": utc_instant(t1), "new": utc_instant(t2)}
    writes = (filter_active(sources.file_metadata)
              .where(F.col("written_at") <= F.greatest(*times.values()))
              .where("group_name is not null and name is not null")
              .groupBy("tenant", "file_id", "group_name", F.col("name").alias("variable"))
              .agg(*[F.max(F.when(F.col("written_at") <= time, F.struct("seq", null_to_empty("value").alias("value"))))
                     .alias(name) for name, time in times.items()]))
    files = report_files(sources.case_file, sources.classification, sources.applicant).where(
        reject_reason(FILE_FIELDS).isNull())
    groups = [F.min(F.when(F.col(name).isNotNull(), F.col("group_name"))).alias(f"{name}_group") for name in times]
    cells = (writes.join(files, ["tenant", "file_id"]).groupBy("tenant", "code", "variable")
             .agg(F.max("old").alias("old"), F.max("new").alias("new"), *groups).checkpoint())
    columns = cells.groupBy("tenant", "variable").agg(*[F.min(f"{name}_group").alias(f"{name}_group") for name in times])

    def cell(group: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(group).alias("group_name"), old.alias("old_value"), new.alias("new_value"))

    old, new, none = F.col("old.value"), F.col("new.value"), F.lit(None).cast("string")
    shown = F.when(F.col("old_group") == F.col("new_group"), F.array(cell("new_group", old, new))).otherwise(
        F.array(cell("old_group", old, none), cell("new_group", none, new)))
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (cells.select("tenant", "code", "variable", "old", "new").join(columns, ["tenant", "variable"])
            .select("tenant", "code", "variable", F.inline(shown))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("tenant", "code", "group_name", "variable", "old_value", "new_value", change.alias("change")))


LOOKBACK_MONTHS = 18
LOOKBACK_AS_OF = "2026-12-31 00:00:00"

LOOKBACK_REPORT_SQL = report_sql(
    "SELECT tenant, pais, code, creation_date, status, cells FROM report").replace(
    "WHERE f.active = 1\n",
    f"WHERE f.active = 1 AND f.creation_date >= TIMESTAMP '{LOOKBACK_AS_OF}' "
    f"- INTERVAL {LOOKBACK_MONTHS} MONTH\n", 1)


# Case files created within a lookback window: a parameterized statement with
# :as_of (a wall time) and :months; the table is bound as a DataFrame.
LOOKBACK_CASE_FILES = (
    "SELECT * FROM {case_file} "
    "WHERE creation_date >= to_timestamp_ntz(:as_of) - make_ym_interval(0, :months)")


def lookback_sources(sources: Sources, months: int, as_of) -> Sources:
    """The sources with case files limited to those created within ``months``
    calendar months before ``as_of`` (a wall time; the day is clipped to the
    month's end); NULL dates never count."""
    if isinstance(as_of, datetime):
        as_of = as_of.isoformat(sep=" ")
    spark = sources.case_file.sparkSession
    case_file = spark.sql(LOOKBACK_CASE_FILES, args={"as_of": str(as_of), "months": int(months)},
                          case_file=sources.case_file)
    return sources.with_tables(case_file=case_file)


def lookback_report(spark: SparkSession, sf_dir: str, months: int = LOOKBACK_MONTHS,
                    as_of: str = LOOKBACK_AS_OF) -> DataFrame:
    """The report over case files created in the last ``months`` months."""
    sources = lookback_sources(read_sources(spark, sf_dir), months, as_of)
    return ReportBuild(sources, persist=True).report.select(*LAYOUT_KEY, "cells")
