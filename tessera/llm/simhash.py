"""SimHash near-duplicates: fingerprints, BK-trees and linked groups.

Fingerprints within the radius share at least some of their bits exactly: cut
into more parts than the radius, they agree on the parts that hold no differing
bit. Every choice of such parts deals the distinct fingerprints into shards.
Inside a shard a BK-tree, whose children are keyed by their Hamming distance to
the parent, is searched along the edges within the radius only.

Trees reach their tasks by shuffle, so no machine ever holds all fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Shards hold about this many fingerprints; more of them take longer keys.
SHARD_SIZE = 64
# Queries sent down the trees together.
QUERIES = 4096


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text as a signed long: a bit is set if it is in
    more than half of the XXH64 hashes of the text's word shingles, repeats
    included. Null and empty texts have fingerprint 0."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = [_fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return prints.asNondeterministic()(text)


def _masks(count: int, radius: int) -> list[int]:
    """Bit masks so that any two fingerprints within the radius agree under one
    of them, long enough to leave about SHARD_SIZE of ``count`` to a shard."""
    needed = math.log2(max(count / SHARD_SIZE, 1))
    parts = radius + 1
    while 64 * (parts - radius) / parts < needed and parts < 12:
        parts += 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, parts - radius)]


class Forest:
    """One BK-tree per shard, built and searched level by level."""

    def __init__(self, codes: np.ndarray, shards: np.ndarray):
        """``codes``: fingerprints, distinct within their shard; ``shards`` numbers them from 0, sorted."""
        self.codes = codes
        _, self.roots = np.unique(shards, return_index=True)
        parent = self.roots[shards]
        waiting = np.flatnonzero(parent != np.arange(len(codes)))
        parent = parent[waiting]
        edges, children = [], []
        while len(waiting):
            edge = parent * 65 + np.bitwise_count(codes[waiting] ^ codes[parent])
            taken, first = np.unique(edge, return_index=True)
            edges.append(taken)
            children.append(waiting[first])
            parent = waiting[first][np.searchsorted(taken, edge)]
            left = parent != waiting
            waiting, parent = waiting[left], parent[left]
        edges = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(edges)
        self.edges, self.children = edges[order], np.concatenate([np.zeros(0, np.int64), *children])[order]

    def near(self, queries: np.ndarray, shards: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, neighbour) within the radius, a level of the trees at a time."""
        at = self.roots[shards]
        while len(queries):
            distance = np.bitwise_count(self.codes[queries] ^ self.codes[at]).astype(np.int64)
            hit = distance <= radius
            yield queries[hit], at[hit]
            low = np.searchsorted(self.edges, at * 65 + np.maximum(distance - radius, 0))
            size = np.searchsorted(self.edges, at * 65 + np.minimum(distance + radius, 64), "right") - low
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            queries, at = np.repeat(queries, size), self.children[np.repeat(low, size) + within]


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the groups of a and b together, each named by its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group[:] = group[group]


def _link(codes: np.ndarray, keys: np.ndarray, radius: int) -> pa.RecordBatch:
    """A link from each fingerprint to the smallest of its group in the shard."""
    _, shards = np.unique(keys, return_inverse=True)
    order = np.lexsort((codes, shards))
    codes, shards = codes[order], shards[order]
    forest, group = Forest(codes, shards), np.arange(len(codes))
    for i in range(0, len(codes), QUERIES):
        queries = np.arange(i, min(i + QUERIES, len(codes)))
        for a, b in forest.near(queries, shards[queries], radius):
            _join(group, a, b)
    linked = np.flatnonzero(group != np.arange(len(codes)))
    return pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)),
                                       pa.array(codes[group[linked]].view(np.int64))], ["a", "b"])


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all pairs within
    the radius; ``prints`` has one row per distinct ``print``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:  # sorted by shard, so the last one may go on in the next batch
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            if held[-1][0, -1:].tolist() == held[0][0, :1].tolist():
                continue
            rows = np.concatenate(held, axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1])
            yield _link(rows[1, :whole].view(np.uint64), rows[0, :whole], radius)
            held = [rows[:, whole:]]
        if held:
            rows = np.concatenate(held, axis=1)
            yield _link(np.ascontiguousarray(rows[1]).view(np.uint64), rows[0], radius)

    masks = _masks(prints.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m)))
                                 for i, m in enumerate(signed))))
    return (prints.select(shards.alias("shard"), "print").repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long").distinct())


def groups(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b): the smallest node linked to it.

    Alternates two steps until nothing changes: each node hands its neighbours
    its smallest one, first those above it, then those below. Chains shrink
    by half each time, and no task needs a whole group."""
    ensure_checkpoint_dir(edges.sparkSession)

    def hand_over(pairs: DataFrame, above: bool) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        return (pairs.join(smallest, "a").where(F.col("b") > F.col("a") if above else F.lit(True))
                .select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(smallest.select("a", F.col("m").alias("b")) if not above else smallest.where("false"))
                .where("a != b").distinct())

    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a != b").select(high, low).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = hand_over(both, above=True)
        edges = hand_over(large.select(high, low).distinct(), above=False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(docs: DataFrame, text: str = "text", radius: int = RADIUS,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print, component_id`` for every document: its fingerprint and the
    smallest doc_id reachable over fingerprints that differ in ``radius`` bits or
    fewer. Null ids take part but name a component only if it has no other."""
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint(F.col(text), shingle_words).alias("print")).checkpoint()
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    rooted = (first.join(groups(links(first.select("print"), radius)).withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", "print", "component_id")
