"""Case files that belong together, by shared codes and applicant contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fold_code
from tessera.session import ensure_checkpoint_dir


def file_keys(case_file: DataFrame, applicant: DataFrame) -> DataFrame:
    """``tenant, id, kind, key``: what a file can share with others. Surrounding
    spaces and case don't count; missing and empty texts are no keys."""
    codes = case_file.select("tenant", "id", F.lit("code").alias("kind"), fold_code("code").alias("key"))
    contact = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), fold_code(c).alias("key"))
                                  for c in ("email", "phone_number"))))
    contacts = (applicant.select("tenant", F.col("file_id").alias("id"), contact.alias("c"))
                .select("tenant", "id", "c.*").join(case_file.select("tenant", "id"), ["tenant", "id"], "left_semi"))
    return codes.unionByName(contacts).where("key != ''").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``tenant, id, group_id`` for every id of ``links`` (tenant, a, b): the
    lowest id connected to it over any number of links.

    Each pass links every id's higher neighbours to the lowest one it knows, then
    does the same with the lower neighbours, until nothing changes. That takes
    few passes even for long chains, and no task needs a whole group: minima
    combine before the shuffle, and adaptive execution splits a skewed join."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a != b").select("tenant", F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select("tenant", F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("tenant", "a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.join(lowest, ["tenant", "a"]).where("b > a")
                 .select("tenant", F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("tenant", "a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, ["tenant", "a"]).where("b != low")
                 .select("tenant", F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("tenant", "a", "low")).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("tenant", "a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("tenant", F.col("a").alias("id"), F.col("b").alias("group_id"))
        before = state


def linked_files(case_file: DataFrame, applicant: DataFrame) -> DataFrame:
    """``tenant, id, group_id, n_files`` for every case file. Files that share a
    key link to the lowest of them only, so a common key adds no pairs."""
    keys = file_keys(case_file, applicant)
    first = keys.groupBy("tenant", "kind", "key").agg(F.min("id").alias("b"))
    links = keys.join(first, ["tenant", "kind", "key"]).select("tenant", F.col("id").alias("a"), "b")
    grouped = (case_file.select("tenant", "id").join(connected_groups(links), ["tenant", "id"], "left")
               .withColumn("group_id", F.coalesce("group_id", "id")))
    sizes = grouped.groupBy("tenant", "group_id").agg(F.count("*").alias("n_files"))
    return grouped.join(sizes, ["tenant", "group_id"]).select("tenant", "id", "group_id", "n_files")
