"""Quality rules: simple measures, and a likelihood ratio between two corpora.

Each text is read as hashed words and word pairs, with runs of signs as words
of their own. One multinomial counts them in a trusted target set, another in
the whole raw corpus. The mean log-ratio per n-gram says which of the two a text
resembles, and every text at or above a fixed threshold is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labels import with_labels
from tessera.llm.words import (LETTERS_AND_SIGNS, SPACED, Slice, covered, find_words, hash_windows, mix,
                               per_text, slices)

BUCKETS = 1 << 16
# Weight, in n-grams, of the raw corpus's shares in the target's: n-grams that
# the target rarely shows count as they do in the raw corpus.
SMOOTHING = 20_000
MIN_RATIO = -0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_LINES = np.ones(256, np.uint8)
_LINES[0x0A] = 0
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a slice, and the text of each."""
    words = find_words(part, LETTERS_AND_SIGNS)
    first, pairs = hash_windows(words, 2)
    keys = np.concatenate([words.key, pairs]) % np.uint64(BUCKETS)
    return keys.astype(np.int64), np.concatenate([words.text, words.text[first]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        trusted = batch.column("label").fill_null(0).to_numpy(zero_copy_only=False) == 1
        for part in slices(batch.column("text")):
            keys, text = _ngrams(part)
            raw += np.bincount(keys, minlength=BUCKETS)
            target += np.bincount(keys[trusted[part.first:part.last][text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                     ["bucket", "raw", "target"])


def fit(docs: DataFrame, trusted: DataFrame, text: str = "text") -> np.ndarray:
    """The log-ratio of every bucket between trusted documents and the corpus.

    ``docs`` gives doc_id and text, all of it counted; ``trusted`` the
    doc_id of good documents with label 1. Without trusted documents all ratios are 0."""
    counted = (with_labels(docs, trusted, text)
               .mapInArrow(_count, "bucket long, raw long, target long")
               .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counted["bucket"].to_numpy()] = counted["raw"].to_numpy()
    target[counted["bucket"].to_numpy()] = counted["target"].to_numpy()
    if not target.any():
        return np.zeros(BUCKETS)
    raw = (raw + 0.1) / (raw + 0.1).sum()
    return np.log((target + SMOOTHING * raw) / (target.sum() + SMOOTHING) / raw)


def _seen_before(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of texts: whether an equal one stands earlier in the same
    text, and whether one stands anywhere else in it."""
    _, first, group, count = np.unique(mix(key + mix(text.astype(np.uint64) + np.uint64(1))),
                                       return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(key), bool)
    earlier[first] = False
    return earlier, count[group] > 1


def _measure(part: Slice) -> list[np.ndarray]:
    words = find_words(part, SPACED)
    inside = SPACED[part.data].astype(np.int64)
    letters = np.concatenate([[0], np.cumsum(inside * ((part.data & 0xC0) != 0x80))])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[part.data])])
    lines = find_words(part, _LINES)
    filled = letters[lines.end] > letters[lines.start]
    earlier, _ = _seen_before(lines.text, lines.key)
    first, key = hash_windows(words, REPEAT_WINDOW)
    _, repeated = _seen_before(words.text[first], key)
    in_repeat = covered(first[repeated], REPEAT_WINDOW, len(words.key)).astype(np.int64)
    return [words.counts(), np.diff(letters[part.bounds]), np.diff(symbols[part.bounds]),
            per_text((earlier & filled).astype(np.int64), lines.firsts), per_text(in_repeat, words.firsts)]


def measure(ratios: np.ndarray, text: Column) -> Column:
    """A struct of a text's measures and its mean log-ratio per n-gram.

    Words are runs of anything but white space; ``word_chars`` counts their
    code points, ``n_dup_lines`` lines equal to an earlier one, and
    ``n_repeat_words`` words inside a run of five that occurs again in the
    text. Null and empty texts have zeros throughout."""
    @F.arrow_udf(f"{MEASURES}, ratio double")
    def measures(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for part in slices(texts):
            keys, of = _ngrams(part)
            n = part.last - part.first
            ratio = np.bincount(of, ratios[keys], n) / np.maximum(np.bincount(of, minlength=n), 1)
            for column, values in zip(columns, [*_measure(part), ratio]):
                column.append(values)
        names = [c.split()[0] for c in MEASURES.split(", ")] + ["ratio"]
        kinds = [np.int64] * 5 + [np.float64]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, k), *c]).astype(k)) for c, k in zip(columns, kinds)], names)

    return measures.asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    """Too few words, or too large a share of them in repeated runs."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEAT_PERCENT)


def kept(m: Column, min_ratio: float = MIN_RATIO) -> Column:
    """The verdict on a text from its measures."""
    return ~base_failed(m) & (m["ratio"] >= min_ratio)
