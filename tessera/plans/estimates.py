"""Quick size estimates used to plan exports before the full build.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), so
only one fixed-size sketch per task and group crosses the shuffle instead of
every distinct key. The relative standard deviation is 1%, well inside the
5% the planning needs; an empty group gives 0 exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.build import ReportBuild
from tessera.sources.tables import read_sources

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def report_size(b: ReportBuild, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per tenant in case_file: estimated report rows and filled cells.

    Rows are distinct layout keys among accepted facts, counted by sketch
    without building the layout; filled cells are counted from the sparse
    cells, which need the winning write and so cannot be sketched."""
    rows = (b.accepted.groupBy("tenant")
            .agg(F.approx_count_distinct(F.struct("pais", "code", "creation_date", "status"),
                                         rsd).alias("_rows")))
    filled = (b.cells.where(F.col("value") != "").groupBy("tenant")
              .agg(F.count(F.lit(1)).alias("_filled")))
    zero = F.lit(0).cast("double")
    return (b.tenants.join(rows, "tenant", "left").join(filled, "tenant", "left")
            .select("tenant", F.coalesce(F.col("_rows").cast("double"), zero).alias("est_rows"),
                    F.coalesce(F.col("_filled").cast("double"), zero).alias("est_filled")))


def estimate_report_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated report rows and filled cells per tenant."""
    return report_size(ReportBuild(read_sources(spark, sf_dir), persist=True))


def distinct_values(b: ReportBuild, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per catalog column, the estimated number of distinct non-empty texts.

    Every cell appears once, on its code's first layout row, so the texts of
    a column are the non-empty cell values with that row_no."""
    est = (b.cells.where(F.col("value") != "").groupBy("tenant", "row_no")
           .agg(F.approx_count_distinct("value", rsd).alias("_n")))
    return (b.catalog.select("tenant", "row_no").join(est, ["tenant", "row_no"], "left")
            .select("tenant", "row_no",
                    F.coalesce(F.col("_n").cast("double"), F.lit(0.0)).alias("est_distinct")))


def approx_distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct non-empty texts per report column."""
    return distinct_values(ReportBuild(read_sources(spark, sf_dir), persist=True))
