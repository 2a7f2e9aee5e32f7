"""Language identification: words first, then ever shorter runs of characters.

A word that the model knows counts by its log frequency in each language. For any
other word the runs of five characters in it are looked up; if none is known, those of
four, and so on down to single characters. Runs at the start or end of a word are
told apart from those inside it. The language with the highest sum wins.

Words and runs are looked up by a 64-bit hash. The model keeps the most frequent
ones of a bounded sample of documents of each language, so its size does not grow
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import SLICE_BYTES, Slice, find_words, hash_ranges, mix, per_text, slices

# About how many documents of a language the model learns from at most.
DOCUMENTS = 5_000
# The most frequent languages, words, and character runs of each length that it keeps.
LANGUAGES = 200
WORDS = 100_000
RUNS = 50_000
LONGEST_RUN = 5
# Fewer occurrences than this say nothing about a word or run.
MIN_COUNT = 3
SMOOTHING = 0.1
UNKNOWN = "und"

_SHARES = 1_000_000
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[list(range(0x41, 0x5B)) + list(range(0x61, 0x7B)) + list(range(0x80, 0x100))] = 1


class LanguageModel(NamedTuple):
    """Languages, and for words (0) and runs of n characters (n): sorted hashes
    with the log frequency of each in every language."""
    names: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]


def _runs(part: Slice, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of n characters in the given words: each one's word and hash."""
    chars = np.append(np.flatnonzero((part.data & 0xC0) != 0x80), len(part.data))
    first = np.searchsorted(chars, start)
    count = np.maximum(np.searchsorted(chars, end) - first - n + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    at = first[word] + place
    edges = (place == 0) + 2 * (place == count[word] - 1)
    return word, mix(hash_ranges(part.data, chars[at], chars[at + n], fold=True) + edges.astype(np.uint64))


def _summed(key: np.ndarray, language: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of key and language with their summed counts, and where each first stands."""
    _, first, pair = np.unique(mix(key + mix(language.astype(np.uint64) + np.uint64(1))),
                               return_index=True, return_inverse=True)
    return first, language[first], np.bincount(pair, count, len(first)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("language").to_numpy()
        for part in slices(batch.column("text")):
            words = find_words(part, _LETTERS, fold=True)
            first, language, count = _summed(words.key, languages[part.first:part.last][words.text],
                                             np.ones(len(words.key)))
            found = [(0, words.key[first], language, count)]
            for n in range(1, LONGEST_RUN + 1):
                word, key = _runs(part, words.start[first], words.end[first], n)
                at, own, total = _summed(key, language[word], count[word])
                found.append((n, key[at], own, total))
            for n, key, own, total in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), n, np.int32)), pa.array(key.view(np.int64)),
                     pa.array(own.astype(np.int32)), pa.array(total)], ["n", "key", "language", "count"])


def _sample(docs: DataFrame, limit: int) -> tuple[DataFrame, list[str]]:
    """``text, language`` (its number) of about ``limit`` documents of each
    language at most, chosen by a hash of their ids; and the languages."""
    sizes = (docs.where("lang is not null and text is not null").groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect())
    names = sorted(row["lang"] for row in sizes)
    shares = docs.sparkSession.createDataFrame(
        [(row["lang"], names.index(row["lang"]), int(_SHARES * min(1.0, limit / row["count"]))) for row in sizes],
        "lang string, language int, share int")
    chosen = F.pmod(F.xxhash64(F.lit("language"), "doc_id", F.length("text")), F.lit(_SHARES)) < F.col("share")
    return docs.join(F.broadcast(shares), "lang").where(chosen).select("text", "language"), names


def fit(docs: DataFrame, limit: int = DOCUMENTS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang add nothing."""
    sample, names = _sample(docs.select("doc_id", "text", "lang"), limit)
    counted = (sample.mapInArrow(_count, "n int, key long, language int, count long")
               .groupBy("n", "key", "language").agg(F.sum("count").alias("count"))
               .groupBy("n", "key").agg(F.sum("count").alias("total"),
                                        F.collect_list(F.struct("language", "count")).alias("counts"))
               .where(F.col("total") >= MIN_COUNT))
    place = F.row_number().over(Window.partitionBy("n").orderBy(F.desc("total"), "key"))
    known = (counted.withColumn("place", place).where(F.col("place") <= F.when(F.col("n") == 0, WORDS).otherwise(RUNS))
             .select("n", "key", F.explode("counts").alias("c")).select("n", "key", "c.*").toArrow())
    sizes, hashes = known["n"].to_numpy(), known["key"].to_numpy().view(np.uint64)
    languages, counts = known["language"].to_numpy(), known["count"].to_numpy()
    keys, logs = [], []
    for n in range(LONGEST_RUN + 1):
        own = sizes == n
        key, row = np.unique(hashes[own], return_inverse=True)
        table = np.full((len(key), len(names)), SMOOTHING)
        table[row, languages[own]] += counts[own]
        keys.append(key)
        logs.append(np.log(table / np.maximum(table.sum(axis=0), 1e-9)).astype(np.float32))
    return LanguageModel(names, keys, logs)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted hash among the sorted ones, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _likelihoods(model: LanguageModel, part: Slice) -> np.ndarray:
    """The log-likelihood of each text of a slice in every language."""
    words = find_words(part, _LETTERS, fold=True)
    at, known = _find(model.keys[0], words.key)
    values = np.zeros((len(words.key), len(model.names)), np.float32)
    values[known] = model.logs[0][at[known]]
    left = np.flatnonzero(~known)
    for n in range(LONGEST_RUN, 0, -1):
        word, key = _runs(part, words.start[left], words.end[left], n)
        at, known = _find(model.keys[n], key)
        word, at = word[known], at[known]
        count = np.bincount(word, minlength=len(left))
        for language in range(len(model.names)):
            values[left, language] = np.bincount(word, model.logs[n][at, language], len(left)) / np.maximum(count, 1)
        left = left[count == 0]
    return np.stack([per_text(values[:, i].astype(np.float64), words.firsts) for i in range(len(model.names))], axis=1)


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct of the most likely language of a text, ``lang``, and ``score``, its
    probability if all languages are equally frequent. Of equally likely languages the
    first in order wins. Texts that are null or have no letter give ``und`` with
    score 0, as do all texts if the model has learnt no language."""
    if not model.names:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    size = SLICE_BYTES * 8 // max(8, len(model.names))

    @F.arrow_udf("lang string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in slices(texts, size):
            logs = _likelihoods(model, part)
            best.append(logs.argmax(axis=1))
            score.append(1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1))
        names = pa.array(model.names).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), languages.asNondeterministic()(text)).otherwise(unknown)
