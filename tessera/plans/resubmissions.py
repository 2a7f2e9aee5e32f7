"""Find case files that were handed in more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.links import linked_files
from tessera.sources.tables import read_sources


def linked_case_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of each case file: files of one tenant that share a code or an
    applicant's email or phone, directly or through other files."""
    sources = read_sources(spark, sf_dir)
    return linked_files(sources.case_file, sources.applicant)
