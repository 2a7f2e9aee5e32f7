"""The report's rows: distinct (pais, code, creation_date, status).

Several rows may share a code; the first (lowest creation_date, then pais,
then status) shows all of that code's cells and the others stay blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fold_code
from tessera.operators.joins import HOT_KEY_MIN_ROWS, salted_join
from tessera.schemas import LAYOUT_KEY


def distinct_layout(accepted: DataFrame) -> DataFrame:
    """Distinct layout keys of accepted facts; files agreeing on all four merge."""
    return accepted.select(*LAYOUT_KEY).distinct()


def first_records(layout: DataFrame) -> DataFrame:
    """Per (tenant, code), the first layout row and how many rows share the code.

    An aggregation rather than a window, so a code shared by very many rows
    is combined on the map side instead of being sorted in one task."""
    return (layout.groupBy("tenant", "code")
            .agg(F.min(F.struct("creation_date", "pais", "status")).alias("_first"),
                 F.count(F.lit(1)).alias("n_layout_rows"))
            .select("tenant", "code", "_first.pais", "_first.creation_date", "_first.status",
                    "n_layout_rows"))


def blank_layout_rows(layout: DataFrame, first: DataFrame,
                      hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Layout rows that are not their code's first row, with the first row's date.

    A code may be shared by very many rows (an empty code, say); codes with
    at least ``hot_rows`` rows, known from the per-code counts, are salted."""
    firsts = first.select("tenant", "code", F.col("pais").alias("_fp"),
                          F.col("creation_date").alias("first_creation_date"),
                          F.col("status").alias("_fs"))
    hot = first.where(F.col("n_layout_rows") >= hot_rows).select("tenant", "code")
    return (salted_join(layout, firsts, ["tenant", "code"], spread_by="status", hot=hot)
            .where(~((F.col("pais") == F.col("_fp"))
                     & (F.col("creation_date") == F.col("first_creation_date"))
                     & (F.col("status") == F.col("_fs"))))
            .select(*LAYOUT_KEY, "first_creation_date"))


def code_variants(layout: DataFrame) -> DataFrame:
    """Codes of a tenant that differ only in case or surrounding spaces."""
    codes = layout.select("tenant", "code").distinct().withColumn("folded_code", fold_code("code"))
    return (codes.groupBy("tenant", "folded_code")
            .agg(F.sort_array(F.collect_list("code")).alias("codes"))
            .where(F.size("codes") >= 2))
