"""The pivot: one report row per layout row, one cell per catalog column.

The report stays sparse until the last projection. Each code's cells are
gathered into a map keyed by row_no (at most one entry per catalog column)
and spread into an array only on the code's first layout row; every other
layout row gets an array of blanks without touching the cells at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schemas import LAYOUT_KEY


def code_cell_maps(cells: DataFrame) -> DataFrame:
    """Per (tenant, code), a map from row_no to the cell's value."""
    return (cells.groupBy("tenant", "code")
            .agg(F.map_from_entries(F.collect_list(F.struct("row_no", "value"))).alias("m")))


def report_rows(layout: DataFrame, first: DataFrame, cells: DataFrame,
                columns: DataFrame) -> DataFrame:
    """The report in array form: the columns of ``layout`` plus ``cells`` in row_no order.

    ``columns`` has one row per tenant (``n_columns``); it is broadcast, as it
    holds one row per configured tenant."""
    firsts = first.select(*LAYOUT_KEY)
    if len(layout.columns) > len(LAYOUT_KEY):
        firsts = layout.join(firsts, list(LAYOUT_KEY), "left_semi")
    first_rows = (firsts.join(code_cell_maps(cells), ["tenant", "code"], "left")
                  .join(F.broadcast(columns.select("tenant", "n_columns")), "tenant")
                  .withColumn("cells", F.transform(
                      F.sequence(F.lit(1).cast("long"), F.col("n_columns")),
                      lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(""))))
                  .select(*layout.columns, "cells"))
    return first_rows.unionByName(blank_rows(layout, first, columns))


def blank_rows(layout: DataFrame, first: DataFrame, columns: DataFrame) -> DataFrame:
    """The rows of ``layout`` that are not their code's first, with blank ``cells``."""
    return (layout.join(first.select(*LAYOUT_KEY), list(LAYOUT_KEY), "left_anti")
            .join(F.broadcast(columns.select("tenant", "n_columns")), "tenant")
            .withColumn("cells", F.array_repeat(F.lit(""), F.col("n_columns").cast("int")))
            .select(*layout.columns, "cells"))


def dense_grid(report: DataFrame) -> DataFrame:
    """Every report position: one row per layout row and catalog column."""
    return (report.select(*LAYOUT_KEY, F.posexplode("cells").alias("pos", "text"))
            .select(*LAYOUT_KEY, (F.col("pos") + 1).cast("long").alias("row_no"), "text"))


def pivot_map(report: DataFrame, columns: DataFrame) -> DataFrame:
    """The report with a map from every column key of its tenant to the text."""
    keys = F.broadcast(columns.select("tenant", "column_keys"))
    return (report.join(keys, "tenant")
            .select(*LAYOUT_KEY, F.map_from_arrays("column_keys", "cells").alias("cells")))


def wide_columns(report: DataFrame, column_keys: list[str], date_text: bool = True) -> DataFrame:
    """One tenant's report with a real string column per attribute.

    ``column_keys`` is that tenant's catalog in row_no order; names keep dots,
    backticks and spaces because columns are built by position. The creation
    date is text as the sheet shows it, or with ``date_text=False`` a timestamp."""
    from tessera.functions.time import format_creation_date
    fixed = [F.col("pais").alias("Pais"), F.col("code").alias("Code"),
             (format_creation_date("creation_date") if date_text else F.col("creation_date")).alias("CreationDate"),
             F.col("status").alias("Status")]
    dynamic = [F.col("cells")[i].alias(key) for i, key in enumerate(column_keys)]
    return report.select(*fixed, *dynamic)
