"""Count metadata writes per tenant and run slot while the table streams in.

A streaming aggregation with no watermark: late rows still add to their own,
earlier slot. The state store holds one counter pair per (tenant, slot), a
few per day, and the checkpoint makes restarts and replays exact. Every
micro-batch rewrites the (small) complete result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.timeline import slot_counts
from tessera.schemas import FILE_METADATA
from tessera.streaming.common import ensure_table, read_stream, run_available

COUNTS_SCHEMA = ("tenant string, run_slot timestamp_ntz, edition string, n_writes bigint, "
                 "n_active bigint")


def stream_slot_counts(spark: SparkSession, metadata_dir: str, out_dir: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain ``<out_dir>/counts`` from the metadata files of ``metadata_dir``."""
    stream = read_stream(spark, metadata_dir, FILE_METADATA, glob, max_files_per_trigger)
    counts = slot_counts(stream)
    target = f"{out_dir}/counts"
    ensure_table(spark, target, COUNTS_SCHEMA, partition_by=None)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_available(counts, checkpoint, store, output_mode="complete")
    return spark.read.schema(COUNTS_SCHEMA).parquet(target)
