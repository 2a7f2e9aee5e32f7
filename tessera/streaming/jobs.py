"""The streaming jobs over a folder of tables.

Each reads its table as a stream, processes all there is and stops; checkpoint
and output go to a new folder of the work area. Use the functions of the other
modules to keep one output going over many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_dir
from tessera.sources.tables import read_sources
from tessera.streaming import changes, report, slots


def _input(sf_dir: str, table: str) -> str:
    """The table as a pattern: a stream takes a single file only by a pattern,
    and a folder of files either way."""
    return f"{sf_dir}/{table}.parquet*"


def refresh_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every tenant's report, kept current while metadata arrives."""
    run = new_dir(spark, "refresh_report")
    return report.refresh_report(spark, read_sources(spark, sf_dir), _input(sf_dir, "file_metadata"),
                                 f"{run}/out", f"{run}/checkpoint")


def stream_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last write of each report cell, kept current while metadata arrives."""
    run = new_dir(spark, "stream_cells")
    return report.stream_cells(spark, read_sources(spark, sf_dir), _input(sf_dir, "file_metadata"),
                               f"{run}/out", f"{run}/checkpoint")


def stream_slot_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata writes per tenant and run slot, counted as they arrive."""
    run = new_dir(spark, "stream_slot_counts")
    return slots.stream_slot_counts(spark, _input(sf_dir, "file_metadata"), f"{run}/out", f"{run}/checkpoint")


def stream_file_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The case files with the change log applied as it arrives."""
    run = new_dir(spark, "stream_file_changes")
    return changes.stream_file_changes(spark, read_sources(spark, sf_dir).case_file, _input(sf_dir, "file_changes"),
                                       f"{run}/out", f"{run}/checkpoint")
