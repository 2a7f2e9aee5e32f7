"""A Merkle tree over a data set: one digest for all rows, and a proof for each.

Every row has a leaf digest. Within a group, in order, each run of three nodes is
hashed to a node of the next level until one is left, the group's root; the groups'
roots give the root of the data set in the same way. A row's proof holds the other
digests of each run on its way up, so its digest can be checked against the root
without any other row.

Each level is a set of window columns. The first row below a node stands for it, so
the nodes beside it lie a fixed number of rows before and after: lag and lead fetch
them, masked by the node's place in its run, and the first node of a run
hashes its parent. Windows span blocks of 3 ** 7 rows, which no run crosses. The
blocks' own nodes are few enough to form the next table, so a group of any
size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import ensure_checkpoint_dir
from tessera.sinks.rows import sorted_blocks

RUN = 3
# Levels worked out inside one block of rows.
LEVELS = 7
BLOCK = RUN ** LEVELS

NO_PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and
    its text, or as ``-`` if it is null; so different rows never read the same."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, side: F.sha2(F.concat(side["left"], digest, side["right"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place in its group from 0, and ``size``, the group's rows."""
    blocks = sorted_blocks(rows, ["group"], order)
    counts = blocks.groupBy("group", "_blk").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("group", "_blk", "_first", F.sum("_n").over(group).alias("size"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (blocks.join(bounded_broadcast(counts), ["group", "_blk"])
            .withColumn("at", F.col("_before") + F.col("_mid") - F.col("_first"))
            .drop("_blk", "_mid", "_first", "_before"))


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, at, size, node) with ``block``, ``proof`` up to the top of
    the block, and in the block's first row that top as ``node``."""
    nodes = nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
    place = Window.partitionBy("group", "block").orderBy("at")
    sides = []
    for level in range(LEVELS):
        step = RUN ** level
        slot = F.floor(F.col("at") / step) % RUN
        before = [F.when(slot >= n, F.lag("node", n * step).over(place)) for n in range(RUN - 1, 0, -1)]
        after = [F.when(slot < RUN - n, F.lead("node", n * step).over(place)) for n in range(1, RUN)]
        # One node alone is the top already; beyond the end of a shorter run lead finds nothing.
        several = F.col("size") > step
        sides.append(f"side{level}")
        nodes = (nodes.withColumn("_before", F.concat_ws("", *before)).withColumn("_after", F.concat_ws("", *after))
                 .withColumn(sides[-1], F.when(several & (F.col("at") % step == 0), F.struct(
                     F.col("_before").alias("left"), F.col("_after").alias("right"))))
                 .withColumn("node", F.when(~several, F.col("node")).when(
                     F.col("at") % (step * RUN) == 0, F.sha2(F.concat("node", "_after"), 256))))
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    proof = F.array_compact(F.array(*(F.last(side, ignorenulls=True).over(so_far) for side in sides)))
    return nodes.withColumn("proof", proof).drop("_before", "_after", *sides)


def _prove(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with each one's ``proof`` and group ``root``; and the roots by group."""
    climbed = _climb(nodes)
    tops = (climbed.where(F.col("at") % BLOCK == 0)
            .select("group", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), "node").checkpoint())
    if (tops.agg(F.max("size")).first()[0] or 0) > 1:
        tops, roots = _prove(tops)
    else:
        tops = tops.select("group", "at", F.array().cast(NO_PROOF).alias("proof"), F.col("node").alias("root"))
        roots = tops.select("group", "root")
    tops = tops.select("group", F.col("at").alias("block"), F.col("proof").alias("_above"), "root")
    proven = (climbed.drop("node").join(tops, ["group", "block"])
              .withColumn("proof", F.concat("proof", "_above")).drop("_above", "block", "size"))
    return proven, roots


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (the root of the row's group), ``root`` (that of
    all rows) and ``proof``: for each level the digests left and right of the row's own.

    Rows of a group ascend by ``order``, then by leaf digest; groups ascend as UTF-8
    bytes. Nulls come first in both. Repeated rows are leaves of their own, an empty
    table stays empty, and columns of ``rows`` named like results are replaced."""
    ensure_checkpoint_dir(rows.sparkSession)
    # A text for every group, null included, that sorts as the groups do.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.struct("*").alias("row"), name.alias("group"), F.col(order).alias("order"),
                         F.col(leaf).alias("node"))
    proven, subroots = _prove(_numbered(leaves, ["order", "node"]).drop("order"))
    own = subroots.select(F.lit("").alias("group"), F.col("group").alias("member"), F.col("root").alias("node"))
    tops, _ = _prove(_numbered(own.withColumn("subroot", F.col("node")), ["member"]))
    tops = tops.select(F.col("member").alias("group"), "subroot", "root", F.col("proof").alias("_above"))
    whole = proven.drop("root").join(bounded_broadcast(tops.checkpoint()), "group")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return whole.select(*kept, "subroot", "root", F.concat("proof", "_above").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["left"], side["right"])), ""), 256)
