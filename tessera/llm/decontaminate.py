"""Benchmark decontamination: find test passages in training texts, and cut them out.

The benchmark becomes a hash set of normalised n-grams, sent to every task in
blocks of bounded size. Each text's word windows are looked up in it, every hit
is verified word for word, and overlapping hits of one item join into a passage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import rest_joined, walk
from tessera.llm.words import LETTERS, Slice, Words, covered, find_words, hash_windows, slices
from tessera.session import ensure_checkpoint_dir

WINDOW = 10
# Characters of benchmark text sent to the tasks at once; a larger benchmark
# takes one pass over the texts for each such block.
BLOCK_CHARS = 16_000_000

PASSAGES = "array<struct<item:string,start:int,end:int>>"
FOUND = f"n_words long, hits array<struct<first:int,end:int>>, passages {PASSAGES}"


class Windows(NamedTuple):
    """All windows of a block of items, as arrays, so an index takes a few times its texts.

    ``text`` holds the words in lower case, each followed by a space. For each window
    length, sorted by hash: the hashes, the items' places in ``ids``, and where in
    ``text`` the windows start."""
    text: bytes
    ids: list[str | None]
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _words_of(part: Slice, words: Words, first: int, n: int) -> bytes:
    return b"".join(part.data[a:b].tobytes().lower() + b" "
                    for a, b in zip(words.start[first:first + n], words.end[first:first + n]))


def _spaced(part: Slice, words: Words) -> tuple[bytes, np.ndarray]:
    """All words of a slice as ``_words_of`` writes them, and where each starts."""
    sizes = words.end - words.start
    start = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[np.repeat(start, sizes) + within] = part.data[np.repeat(words.start, sizes) + within]
    return text.tobytes().lower(), start


def _by_hash(key: np.ndarray, item: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows sorted by hash and item, those repeated within an item once."""
    order = np.lexsort((item, key))
    key, item = key[order], item[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (item[1:] != item[:-1])
    return key[new], item[new].astype(np.int32), start[order][new]


def _windows(items: pa.Table) -> Windows:
    """Every window of WINDOW words, or the one window of a shorter item."""
    texts, size, found = [], 0, defaultdict(list)
    for chunk, offset in zip(items["text"].chunks, np.cumsum([0, *map(len, items["text"].chunks)])):
        for part in slices(chunk):
            words = find_words(part, LETTERS, fold=True)
            text, start = _spaced(part, words)
            sizes = np.minimum(words.counts(), WINDOW)
            for n in np.unique(sizes[sizes > 0]).tolist():
                first, key = hash_windows(words, n)
                own = sizes[words.text[first]] == n
                first = first[own]
                found[n].append((key[own], offset + part.first + words.text[first], size + start[first]))
            texts.append(text)
            size += len(text)
    return Windows(b"".join(texts), items["item"].to_pylist(),
                   {n: _by_hash(*map(np.concatenate, zip(*runs))) for n, runs in found.items()})


def _ranges(inside: np.ndarray, words: Words) -> list[list[dict]]:
    """Per text: the runs of words marked in ``inside``, counted from the text's first word."""
    ranges: list[list[dict]] = [[] for _ in words.counts()]
    marked = np.flatnonzero(inside)
    new = np.ones(len(marked) + 1, bool)
    new[1:-1] = (np.diff(marked) > 1) | (np.diff(words.text[marked]) > 0)
    edges = np.flatnonzero(new)
    for first, last in zip(marked[edges[:-1]], marked[edges[1:] - 1]):
        text = words.text[first]
        ranges[text].append({"first": first - words.firsts[text], "end": last + 1 - words.firsts[text]})
    return ranges


def _search(part: Slice, windows: Windows) -> tuple[np.ndarray, list[list[dict]], list[list[dict]]]:
    """Per text of the slice: its number of words, the ranges of words inside a hit, and the passages."""
    words = find_words(part, LETTERS, fold=True)
    inside = np.zeros(len(words.key), bool)
    runs: dict[tuple[int, str | None], list[list[int]]] = defaultdict(list)
    for n, (hashes, items, starts) in windows.by_length.items():
        first, key = hash_windows(words, n)
        left = np.searchsorted(hashes, key)
        hit = hashes[np.minimum(left, len(hashes) - 1)] == key
        sure = []
        for f, a, b in zip(first[hit], left[hit], np.searchsorted(hashes, key[hit], "right")):
            own = _words_of(part, words, f, n)
            for item, start in zip(items[a:b], starts[a:b]):
                if not windows.text.startswith(own, start):
                    continue
                sure.append(f)
                run = runs[int(words.text[f]), windows.ids[item]]
                if run and f <= run[-1][1]:
                    run[-1][1] = f + n
                else:
                    run.append([f, f + n])
        inside |= covered(np.array(sure, np.int64), n, len(inside))
    passages: list[list[dict]] = [[] for _ in range(part.last - part.first)]
    if runs:
        chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        for (text, item), spans in runs.items():
            zero = chars[part.bounds[text]]
            passages[text] += [{"item": item, "start": chars[words.start[a]] - zero,
                                "end": chars[words.end[b - 1]] - zero} for a, b in spans]
    return words.counts(), _ranges(inside, words), passages


def _find(windows: Windows, text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        sizes, hits, passages = [np.zeros(0, np.int64)], [], []
        for part in slices(texts):
            size, hit, spans = _search(part, windows)
            sizes.append(size)
            hits += hit
            passages += spans
        ranges = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(hits, ranges), pa.array(passages, kind)],
            ["n_words", "hits", "passages"])

    return found.asNondeterministic()(text)


def _union_size(ranges: Column) -> Column:
    """How many words lie in at least one of the ranges."""
    state = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(ranges), state, lambda s, r: F.struct(
        F.greatest(s["at"], r["end"]).alias("at"),
        (s["n"] + F.greatest(r["end"] - F.greatest(s["at"], r["first"]), F.lit(0))).alias("n")), lambda s: s["n"])


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "found") -> DataFrame:
    """``docs`` with a struct ``out``: the text's words, those inside a benchmark
    window, and the passages (item id as text, first and last code point, end
    exclusive).

    Words are runs of letters and digits, A-Z in lower case. An item of fewer
    than ten words is looked up whole; null texts and items have no words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        found = _find(_windows(block.toArrow()), F.col(text))
        if not i:
            docs = docs.withColumn(out, found)
            continue
        ensure_checkpoint_dir(docs.sparkSession)
        old, new = F.col(out)["old"], F.col(out)["new"]
        docs = docs.checkpoint().withColumn(out, F.struct(F.col(out).alias("old"), found.alias("new"))).withColumn(
            out, F.struct(old["n_words"].alias("n_words"), F.concat(old["hits"], new["hits"]).alias("hits"),
                          F.concat(old["passages"], new["passages"]).alias("passages")))
    found = F.col(out)
    return docs.withColumn(out, F.struct(found["n_words"].alias("n_words"), _union_size(found["hits"]).alias("n_hit"),
                                         found["passages"].alias("passages")))


def item_ids(passages: Column) -> Column:
    """The distinct ids of the items found, sorted as text; a null id is left out."""
    return F.array_sort(F.array_compact(F.array_distinct(F.transform(passages, lambda p: p["item"]))))


def cut_passages(text: Column, passages: Column) -> Column:
    """The text without its passages, which may overlap."""
    by_start = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))

    def keep(at: Column, passage: Column) -> tuple[Column, Column]:
        before = F.substring(text, at + 1, F.greatest(passage["start"] - at, F.lit(0)))
        return F.greatest(at, passage["end"]), F.array(before)

    return F.when(F.size(passages) > 0, rest_joined(text, walk(by_start, keep, "array<string>"))).otherwise(text)
