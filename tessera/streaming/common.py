"""Stream sources and the micro-batch plumbing shared by the streaming jobs.

Sources are folders of Parquet files read with a fixed schema. A micro-batch
takes new files up to ``BATCH_BYTES``, however many they are: every batch has a
fixed cost, so a backlog of small files must not become as many batches. With
``max_files_per_trigger`` the number of files is the limit instead. Jobs run with
``trigger(availableNow=True)``: they process everything present, commit to
the checkpoint and stop, so a scheduler can start them again later and
continue where the checkpoint left off.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Size of the new files that one micro-batch takes at most.
BATCH_BYTES = 1 << 30
PUBLISHED_SCHEMA = "batch_id bigint"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append") -> None:
    """Process all available input in micro-batches, then stop."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    query = writer.foreachBatch(handler).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_tenants(stored_batch: DataFrame) -> list[str]:
    """Tenants present in one stored micro-batch, read from the names of its
    ``tenant=<name>`` partition folders, so no job runs. File paths come as
    URIs holding Spark's escaped folder names, hence two decodings."""
    tenants = set()
    for path in stored_batch.inputFiles():
        for part in path.split("/"):
            if part.startswith("tenant="):
                tenants.add(unquote(unquote(part[len("tenant="):])))
    return sorted(tenants)


def only_tenants(df: DataFrame, tenants: list[str]) -> DataFrame:
    """Rows of the given tenants; the filter reaches the scan."""
    return df.where(F.col("tenant").isin(tenants))


def last_published(spark: SparkSession, path: str) -> int:
    """The last micro-batch that a run has brought into its output, -1 if none."""
    ensure_table(spark, path, PUBLISHED_SCHEMA, None)
    last = spark.read.schema(PUBLISHED_SCHEMA).parquet(path).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def note_published(spark: SparkSession, path: str, batch_id: int) -> None:
    """Note that all micro-batches up to ``batch_id`` are in the output."""
    spark.createDataFrame([(batch_id,)], PUBLISHED_SCHEMA).write.mode("append").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: str | T.StructType,
                 partition_by: str | None = "tenant") -> None:
    """Create the maintained table empty, with its schema, if it is missing,
    so readers find it even before a micro-batch has written to it."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        writer = spark.createDataFrame([], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)


def overwrite_tenants(df: DataFrame, path: str) -> None:
    """Replace the tenant partitions present in ``df`` and keep the others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tenant").parquet(path))


def replace_tenants(df: DataFrame, path: str, tenants: list[str]) -> None:
    """Make the partitions of ``tenants`` hold exactly their rows of ``df``.

    Dynamic overwrite only replaces partitions that receive rows, so a
    tenant left with no rows has its folder overwritten with no rows."""
    from tessera.sinks.files import partition_folder
    df = df.persist()
    try:
        overwrite_tenants(df, path)
        present = {r.tenant for r in df.select("tenant").distinct().collect()}
        for tenant in sorted(set(tenants) - present):
            (df.limit(0).drop("tenant").write.mode("overwrite")
             .parquet(f"{path}/{partition_folder('tenant', tenant)}"))
    finally:
        df.unpersist()
