"""Distributed helpers against brute-force versions on small made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast, has_at_most, hot_keys, salted_join
from tessera.sinks.rows import number_rows, running_max
from tests.helpers import rows_of


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(7)
    # one key holds most rows, as a hot case file does
    big = [("T", 1 if rng.random() < 0.6 else rng.randint(2, 40), i) for i in range(3000)]
    small = [("T", k, f"f{k}") for k in range(1, 30)]
    b = spark.createDataFrame(big, "tenant string, file_id long, seq long")
    s = spark.createDataFrame(small, "tenant string, file_id long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = b.join(s, ["tenant", "file_id"], how)
        salted = salted_join(b, s, ["tenant", "file_id"], how, spread_by="seq", min_rows=100)
        assert rows_of(salted.select(*plain.columns)) == rows_of(plain), how


def test_hot_keys_are_the_largest(spark):
    df = spark.createDataFrame([(k,) for k in [1] * 50 + [2] * 30 + list(range(3, 60))], "k long")
    assert [r.k for r in hot_keys(df, ["k"], min_rows=20, fraction=1.0).collect()] == [1, 2]


def test_sampled_hot_keys_find_a_third_of_rows(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    assert [r.k for r in hot_keys(df, ["k"], min_rows=50_000, fraction=0.01).collect()] == [0]


def test_bounded_broadcast(spark):
    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9)
    plan = df.join(bounded_broadcast(spark.range(5)), "id")._jdf.queryExecution().toString()
    assert "broadcast" in plan.lower()


def test_number_rows_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ABC"), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k long, u long").repartition(7)
    got = number_rows(df, "g", ["k", "u"])
    w = Window.partitionBy("g").orderBy("k", "u")
    expected = df.withColumn("row_idx", F.row_number().over(w).cast("long"))
    assert rows_of(got.select("g", "k", "u", "row_idx")) == rows_of(expected)


def test_running_max_matches_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice("XY"), seq, rng.randint(0, 10_000)) for seq in rng.sample(range(5000), 1500)]
    # sparse, huge sequence numbers, spread over several partitions
    rows = [(t, seq * 10**9 + 7, v) for t, seq, v in rows]
    df = spark.createDataFrame(rows, "tenant string, seq long, v long").repartition(5)
    got = running_max(df, ["tenant"], "seq", "v", "m")
    w = Window.partitionBy("tenant").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("m", F.max("v").over(w))
    assert rows_of(got.select("tenant", "seq", "v", "m")) == rows_of(expected)
