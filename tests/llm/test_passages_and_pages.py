"""Benchmark passages against a brute-force search, and pages built to be slow to parse.

All texts are made up for the tests.
"""

import random
import re
import time

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import decontaminate, html_text


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _hits(text, items):
    """The number of words, of words inside a window of an item, and the ids of the items found."""
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        n = min(len(own), 10)
        known = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in known:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_passages_equal_a_brute_force_search(spark):
    rnd = random.Random(5)

    def text(longest):
        return "".join(rnd.choice(["a", "B", "b", "Ñu"]) + rnd.choice([" ", " ", ", ", "\n"]) for _ in range(rnd.randint(0, longest)))

    items = [(i % 25, text(16)) for i in range(30)] + [(90, None), (91, "a a"), (92, "no such words")]
    docs = [(i, text(60)) for i in range(200)] + [(200, None), (201, "")]
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "found.n_words", "found.n_hit",
                       decontaminate.item_ids(F.col("found.passages")).alias("items")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: _hits(t, items) for i, t in docs}


def test_benchmark_index_stays_near_the_size_of_its_texts():
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randrange(50_000)}" for _ in range(1000)) for _ in range(100)]
    index = decontaminate._windows(pa.table({"item": [str(i) for i in range(100)], "text": texts}))
    arrays = sum(a.nbytes for run in index.by_length.values() for a in run)
    assert len(index.text) + arrays < 6 * sum(map(len, texts))


def test_pages_parse_in_linear_time():
    model = html_text.fit()
    pages = ["<div>" * 20_000 + "Words" + "</section>" * 20_000, "<a " * 200_000, "<b" * 200_000, "<!-- " * 100_000,
             "<p '" * 100_000, "<svg " * 100_000]
    started = time.monotonic()
    for page in pages:
        html_text.main_text(model, page)
    assert time.monotonic() - started < 10


def test_a_tag_cut_off_at_the_end_is_no_text():
    page = "<body><article><p>The first paragraph is whole.</p><p>The second one ends here.</p><a href='/next"
    assert html_text.main_text(html_text.fit(), page) == "The first paragraph is whole.\nThe second one ends here."
