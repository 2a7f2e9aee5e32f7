"""A quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, one document
after another in a fixed order, on a bounded sample of labelled documents. A
text's score is the dot product of the weights with its n-gram shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labels import labelled_sample, with_labels
from tessera.llm.words import LETTERS_AND_SIGNS, Slice, find_words, hash_windows, slices

BUCKETS = 1 << 18
SAMPLE_LIMIT = 20_000
EPOCHS = 3
# Shares of a text's n-grams are small; this brings the features near 1.
SCALE = 20.0
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1


class QualityModel(NamedTuple):
    weights: np.ndarray
    offset: float


def _ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and word pairs, and the text of each. A pair of equal
    words gets the same bucket whatever the word, so that stutter is a feature."""
    words = find_words(part, LETTERS_AND_SIGNS)
    first, pairs = hash_windows(words, 2)
    pairs[words.key[first] == words.key[first + 1]] = 1
    keys = np.concatenate([words.key, pairs]) % np.uint64(BUCKETS)
    return keys.astype(np.int64), np.concatenate([words.text, words.text[first]])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct buckets and their shares, packed."""
    for batch in batches:
        buckets, shares, order = [], [], []
        for part in slices(batch.column("text")):
            keys, text = _ngrams(part)
            both, count = np.unique(text * BUCKETS + keys, return_counts=True)
            size = np.bincount(text, minlength=part.last - part.first)
            cuts = np.searchsorted(both, np.arange(part.last - part.first + 1) * BUCKETS)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                key = (both[a:b] % BUCKETS).astype(np.int32)
                buckets.append(key.tobytes())
                shares.append((SCALE * count[a:b] / max(size[i], 1)).astype(np.float32).tobytes())
                order.append(int(np.bitwise_xor.reduce((key.astype(np.int64) * 0x9E3779B1) % (1 << 40), initial=0)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(order, pa.int64()), pa.array(buckets, pa.binary()),
             pa.array(shares, pa.binary())], ["label", "place", "buckets", "shares"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass after another of follow-the-regularised-leader over all rows."""
    rows = [(float(r["label"]), np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32))
            for batch in batches for r in batch.to_pylist()]
    z, n, weights = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for label, buckets, shares in rows:
            at, x = np.append(buckets, BUCKETS), np.append(shares, 1.0)
            w = weight(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    weights = weight(z, n)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
        limit: int = SAMPLE_LIMIT) -> QualityModel:
    """Learn from about ``limit`` labelled documents at most, in one task that
    holds their packed features. Without labels every score is 0.5."""
    learned = (with_labels(docs, labelled_sample(labels, label, limit), text, "inner")
               .mapInArrow(_features, "label int, place long, buckets binary, shares binary")
               .repartition(1).sortWithinPartitions("place", "label")
               .mapInArrow(_train, "bucket long, weight double").toArrow())
    weights = np.zeros(BUCKETS + 1)
    weights[learned["bucket"].to_numpy()] = learned["weight"].to_numpy()
    return QualityModel(SCALE * weights[:-1], float(weights[-1]))


def score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality; null and empty texts
    have no n-grams and get the probability of the offset alone."""
    weights, offset = model

    @F.arrow_udf("double")
    def dot(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(texts):
            keys, of = _ngrams(part)
            n = part.last - part.first
            out.append(offset + np.bincount(of, weights[keys], n) / np.maximum(np.bincount(of, minlength=n), 1))
        return pa.array(np.concatenate(out))

    return 1 / (1 + F.exp(-dot.asNondeterministic()(text)))
