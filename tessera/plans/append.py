"""Bring a stored report up to date from new metadata alone.

New writes are later than all that the stored report shows, so their values win, and
every other text is already in the stored rows. What new attributes change is where
texts stand: columns are numbered by group and name, so a new one moves those after it,
and may take over the values of a variable that another group had so far. Both are
known from the old and the new catalog, as one list of old positions per tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import lookup_first_variable, number_catalog, tenant_columns
from tessera.operators.cells import last_write_wins, targeted_facts
from tessera.operators.layout import distinct_layout, first_records
from tessera.operators.pivot import blank_rows, code_cell_maps
from tessera.plans.build import ReportBuild
from tessera.schemas import LAYOUT_KEY
from tessera.sources.tables import Sources

CODE = ["tenant", "code"]


def column_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per tenant, ``moves``: for each column of the catalog ``new``, the column of ``old``
    that held its texts, or 0 if none did. One row per tenant, as long as its catalog."""
    def targets(catalog: DataFrame, name: str) -> DataFrame:
        return lookup_first_variable(catalog).select("tenant", "variable", F.col("target_row_no").alias(name))

    moved = (new.join(targets(new, "target"), ["tenant", "variable"])
             .join(targets(old, "held"), ["tenant", "variable"], "left")
             .withColumn("held", F.when(F.col("row_no") == F.col("target"), F.col("held"))))
    return (moved.groupBy("tenant").agg(F.sort_array(F.collect_list(
        F.struct("row_no", F.coalesce("held", F.lit(0)).cast("int").alias("held")))).alias("m"))
            .select("tenant", F.col("m.held").alias("moves")))


def append_writes(report: DataFrame, catalog: DataFrame, sources: Sources) -> tuple[DataFrame, DataFrame]:
    """The report and its catalog after new writes.

    ``report`` and ``catalog`` are those stored, ``sources.file_metadata`` holds only the
    writes since then, each with a higher ``seq`` than any before, and the other tables are
    as they were. Earlier metadata is not read. The result reads ``report`` and the facts of
    the new writes, stored once in the work area: write it elsewhere."""
    new = ReportBuild(sources, persist=True)
    attributes = ["tenant", "group_name", "variable"]
    new_catalog = number_catalog(catalog.select(*attributes).unionByName(new.accepted.select(*attributes)))
    layout = distinct_layout(report.select(*LAYOUT_KEY).unionByName(new.layout))
    first = first_records(layout)
    # A code's texts stand in its first row, which may be another one now.
    texts = (report.join(first_records(report).select(*LAYOUT_KEY), list(LAYOUT_KEY), "left_semi")
             .select(*CODE, F.col("cells").alias("texts")))
    written = code_cell_maps(last_write_wins(targeted_facts(new.accepted, None, lookup_first_variable(new_catalog))))

    def text(held, at):
        return F.coalesce(F.try_element_at("m", (at + 1).cast("long")), F.when(held > 0, F.get("texts", held - 1)), F.lit(""))

    shown = (first.select(*LAYOUT_KEY).join(texts, CODE, "left").join(written, CODE, "left")
             .join(F.broadcast(column_moves(catalog, new_catalog)), "tenant")
             .select(*LAYOUT_KEY, F.transform("moves", text).alias("cells")))
    return shown.unionByName(blank_rows(layout, first, tenant_columns(new_catalog))), new_catalog
