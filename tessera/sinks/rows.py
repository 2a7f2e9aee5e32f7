"""Sorted blocks: ordered work split into balanced, contiguous pieces.

A window over a whole tenant would sort that tenant in one task. Instead the
rows are sorted globally (range partitioned, with bounds sampled from the
data, so every partition holds a similar number of rows whatever the key
values), and each partition becomes a block: a contiguous run of the sort
order. Per-block figures form a small table of at most (blocks + groups)
rows, from which offsets and carried values are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def sorted_blocks(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` sorted by ``group`` then ``order``, with ``_blk`` (the block, a
    contiguous run of the order) and ``_mid`` (increasing within a block).

    The result is checkpointed to the shared checkpoint folder, so block
    numbers stay fixed if a task is retried later."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.orderBy(*group, *order)
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_blk", F.shiftright("_mid", _PARTITION_SHIFT))
            .checkpoint(eager=True))


def number_rows(df: DataFrame, group: str, order: list[str], out: str = "row_idx") -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... within each ``group`` in ``order``:
    the position inside the block plus the rows of the group's earlier blocks."""
    blocks = sorted_blocks(df, [group], order)
    stats = (blocks.groupBy("_blk", group)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (blocks.join(F.broadcast(stats.select("_blk", group, "_before", "_first")), ["_blk", group])
            .withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_blk", "_mid", "_before", "_first"))


def running_max(df: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """``out`` = the max of ``value`` over the rows of the same group whose
    ``order`` is at or below this row's.

    Each block's maximum is carried forward over the small table of blocks;
    the running maximum inside a block needs only that block's rows."""
    blocks = sorted_blocks(df, group, [order])
    per_block = blocks.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.withColumn("_prev", F.max("_bmax").over(before)).drop("_bmax")
    inside = Window.partitionBy(*group, "_blk").orderBy(order).rangeBetween(
        Window.unboundedPreceding, 0)
    return (blocks.withColumn("_within", F.max(value).over(inside))
            .join(F.broadcast(carried), [*group, "_blk"])
            .withColumn(out, F.greatest("_within", "_prev"))
            .drop("_blk", "_mid", "_within", "_prev"))
