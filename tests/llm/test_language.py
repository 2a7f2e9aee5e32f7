"""Language identification on held-out texts and odd rows; all texts are made up."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language
from tessera.llm.words import slices

STEMS = {"en": ["the", "with", "thing", "ing", "wh"], "fr": ["que", "été", "eaux", "leur", "où"], "ru": ["это", "что", "как", "ого", "ый"]}


def _text(rng, lang):
    stems = STEMS[lang]
    return " ".join("".join(rng.choice(stems, rng.integers(1, 4))) for _ in range(rng.integers(3, 60)))


def test_languages_of_unseen_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(rng.choice(list(STEMS), 900))]
    rows += [(None, "the thing", "en"), (None, None, "en"), (1, "no language", None)]
    docs = spark.createDataFrame([(*row, 1.0) for row in rows], "doc_id long, text string, lang string, score double")
    model = language.fit(docs.where("doc_id < 600 or doc_id is null"))
    assert model.names == ["en", "fr", "ru"]
    got = docs.where("doc_id >= 600").select("lang", language.predict(model, F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in got]) > 0.98 and all(0 <= r.p.score <= 1 for r in got)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, "the thing and the other thing", "en") for i in range(9)] +
                                 [(i, "que fait la machine que voici", "fr") for i in range(9, 18)],
                                 "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 34 !?"), (3, "中文"), (4, "THE " * 100_000), (5, "q" * 300_000)],
                                "doc_id long, text string")
    got = {r.doc_id: r.p.lang for r in odd.select("doc_id", language.predict(language.fit(docs), F.col("text")).alias("p")).collect()}
    assert [got[i] for i in (0, 1, 2)] == ["und"] * 3 and got[4] == "en" and got[5] == "fr" and got[3] in ("en", "fr")
    none = language.fit(docs.limit(0))
    assert {r.p.lang for r in odd.select(language.predict(none, F.col("text")).alias("p")).collect()} == {"und"}
    assert odd.limit(0).select(language.predict(language.fit(docs), F.col("text"))).count() == 0


def test_unknown_words_fall_back_to_the_longest_known_run():
    import pyarrow as pa

    def hashed(text, n):
        part = next(slices(pa.array([text])))
        return language._runs(part, np.array([0]), np.array([len(part.data)]), n)[1]

    def table(entries):
        keys = np.array([key for key, _ in entries], np.uint64)
        order = np.argsort(keys)
        return keys[order], np.array([logs for _, logs in entries], np.float32).reshape(-1, 2)[order]

    empty = table([])
    # "abé" is known as a whole run of three; its single characters would say the opposite.
    three = table([(hashed("abé", 3)[0], [-1.0, -9.0])])
    one = table([(key, [-9.0, -1.0]) for key in hashed("abé", 1)])
    tables = [empty, one, empty, three, empty, empty]
    model = language.LanguageModel(["x", "y"], [keys for keys, _ in tables], [logs for _, logs in tables])

    def likelihoods(text):
        return language._likelihoods(model, next(slices(pa.array([text])))).tolist()[0]

    assert likelihoods("abé") == [-1.0, -9.0]
    assert likelihoods("aé abé") == [-10.0, -10.0]
    assert likelihoods("zz") == [0.0, 0.0]
