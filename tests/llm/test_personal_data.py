"""The fixed kinds of personal data against a brute-force version; all texts are made up."""

import re
import time

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import pii

RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: max(map(int, v.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _brute(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, holds) in RULES.items()
                    for m in re.finditer(pattern, text or "") if holds(m[0], re.sub("[^0-9]", "", m[0])))


def test_fixed_kinds_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    parts = ["a", "b.c", "@", "é🙂", " ", "-", ".", "+", "(", ")", "1", "23", "255", "4111 1111 1111 1111", "10.0.0.7", "x@y.org"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(400)]
    texts += [None, "", " ".join(f"{i}.1.2.3 a{i}@b.co" for i in range(700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text = F.coalesce("text", F.lit(""))
    got = {r.doc_id: r.base for r in docs.select("doc_id", pii.describe(pii.base_spans(text)).alias("base")).collect()}
    assert got == {i: _brute(text) for i, text in enumerate(texts)}


def test_many_numbers_in_one_text(spark):
    model = pii.fit(spark)
    docs = spark.createDataFrame([(1, " ".join(f"n{i:06d}x" for i in range(100_000)))], "doc_id long, text string")
    begun = time.monotonic()
    assert pii.mark(docs, model).select(F.size("spans")).first()[0] == 0
    assert time.monotonic() - begun < 60


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pii.mark(docs, pii.fit(spark)).count() == 0
