"""Results that a rerun replaces as a whole.

Every run writes to a folder of its own. Only when that is complete does a row in
the list of runs name it, and readers follow the last row. A run that fails, or
never gets that far, leaves the earlier result in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = "number long, run string"


def current_run(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The number and name of the run whose result is in force; (0, None) before the first."""
    try:
        last = (spark.read.schema(RUNS_SCHEMA).parquet(f"{folder}/_runs")
                .agg(F.max(F.struct("number", "run")).alias("last")).first().last)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, last.run) if last else (0, None)


def publish(spark: SparkSession, folder: str, run: str) -> None:
    """Put the result of a run in force, once all its tables ``<folder>/<name>/<run>`` are complete."""
    number, _ = current_run(spark, folder)
    spark.createDataFrame([(number + 1, run)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/_runs")


def published(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame | None:
    """The table ``name`` of the result in force, or None before the first run."""
    _, run = current_run(spark, folder)
    return spark.read.schema(schema).parquet(f"{folder}/{name}/{run}") if run else None
