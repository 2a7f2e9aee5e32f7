"""Report cells: the value each (code, catalog column) shows.

A fact's column is the lowest catalog row with its variable, whatever the
group (or, with ``match_group``, the row of its own group and variable). Of
the facts reaching a cell, the highest ``(seq, value)`` wins, a NULL value
counting as ``''`` so a later NULL erases an earlier value. Cells aggregate
from the per-file winners, so every step is a map-side-combined max.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import null_to_empty


def targeted_facts(accepted: DataFrame, catalog: DataFrame, targets: DataFrame,
                   match_group: bool = False) -> DataFrame:
    """Accepted aggregated facts with the catalog row their values land in.

    ``catalog``/``targets`` are catalog-sized and broadcast by the caller."""
    if match_group:
        lookup = catalog.select("tenant", "group_name", "variable", "row_no")
        return accepted.join(lookup, ["tenant", "group_name", "variable"])
    lookup = targets.select("tenant", "variable", F.col("target_row_no").alias("row_no"))
    return accepted.join(lookup, ["tenant", "variable"])


def last_write_wins(targeted: DataFrame) -> DataFrame:
    """One row per (tenant, code, row_no) with the winning value, and the
    seq, file and time of the write that produced it."""
    win = F.max(F.struct(F.col("win.seq").alias("seq"), F.col("win.value").alias("value"),
                         F.col("file_id"), F.col("win.written_at").alias("written_at")))
    return (targeted.groupBy("tenant", "code", "row_no").agg(win.alias("w"))
            .select("tenant", "code", "row_no", "w.value", "w.seq", "w.file_id", "w.written_at"))


def cell_conflicts(accepted_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Cells whose writes carry two or more distinct values, with the winner.

    ``accepted_rows`` holds accepted metadata rows with their file's code. All groups'
    values of a variable land in one column, so a cell is a code and a variable, and
    only the conflicting ones are looked up in ``targets`` for their column."""
    per_value = (accepted_rows.groupBy("tenant", "code", "variable", null_to_empty("value").alias("value"))
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.max("seq").alias("seq")))
    per_cell = (per_value.groupBy("tenant", "code", "variable")
                .agg(F.sum("n_rows").alias("n_writes"), F.count(F.lit(1)).alias("n_distinct"),
                     F.max(F.struct("seq", "value")).alias("win"))
                .where(F.col("n_distinct") >= 2))
    return (per_cell.join(targets, ["tenant", "variable"])
            .select("tenant", "code", F.col("target_row_no").alias("row_no"), "n_writes", "n_distinct",
                    F.col("win.value").alias("winner"), F.col("win.seq").alias("winner_seq")))


def attribute_map(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (tenant, code), a map from column key to value of its written cells."""
    keys = catalog.select("tenant", "row_no", "column_key")
    return (cells.join(keys, ["tenant", "row_no"])
            .groupBy("tenant", "code")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_key", "value")))
                 .alias("attributes")))
