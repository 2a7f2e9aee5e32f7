"""The attribute catalog: which attributes a tenant's report shows, and where.

The catalog is small (one row per attribute in use, and a sheet holds at most
16,384 columns), so numbering it with a window per tenant is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import alias_of, column_key, fold_name
from tessera.schemas import FIXED_HEADER


def distinct_attributes(accepted: DataFrame) -> DataFrame:
    """Distinct (tenant, group_name, variable) of accepted facts, with alias."""
    return (accepted.select("tenant", "group_name", "variable").distinct()
            .withColumn("alias", alias_of("variable")))


def number_catalog(accepted: DataFrame) -> DataFrame:
    """Attributes numbered 1..N per tenant in binary order of group, then
    variable, without restarting per group; with alias and column key."""
    order = Window.partitionBy("tenant").orderBy("group_name", "variable")
    return (accepted.select("tenant", "group_name", "variable").distinct()
            .withColumn("row_no", F.row_number().over(order).cast("long"))
            .withColumn("alias", alias_of("variable"))
            .withColumn("column_key", column_key("row_no", "alias"))
            .select("tenant", "row_no", "group_name", "variable", "alias", "column_key"))


def lookup_first_variable(catalog: DataFrame) -> DataFrame:
    """Per (tenant, variable), the lowest row_no with that variable in any
    group (where its values land) and how many groups carry it."""
    return catalog.groupBy("tenant", "variable").agg(
        F.min("row_no").alias("target_row_no"), F.count(F.lit(1)).alias("n_groups"))


def shadowed_columns(catalog: DataFrame, targets: DataFrame) -> DataFrame:
    """Catalog columns that never hold a value: their variable's values land
    in a lower-numbered column of another group."""
    return (catalog.join(targets, ["tenant", "variable"])
            .where(F.col("row_no") != F.col("target_row_no"))
            .select("tenant", "row_no", "column_key", "group_name", "variable", "target_row_no"))


def alias_collisions(catalog: DataFrame) -> DataFrame:
    """Aliases held by several catalog rows of a tenant."""
    return (catalog.groupBy("tenant", "alias")
            .agg(F.sort_array(F.collect_list("row_no")).alias("row_nos"))
            .withColumn("n", F.size("row_nos").cast("long"))
            .where(F.col("n") >= 2))


def tenant_columns(catalog: DataFrame) -> DataFrame:
    """Per tenant, the number of catalog columns and their keys in order."""
    return (catalog.groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("n_columns"),
                 F.sort_array(F.collect_list(F.struct("row_no", "column_key"))).alias("_keys"))
            .withColumn("column_keys", F.col("_keys.column_key"))
            .drop("_keys"))


def ordered_header(tenants: DataFrame, columns: DataFrame) -> DataFrame:
    """Per tenant: ``Pais, Code, CreationDate, Status`` then its column keys.

    ``columns`` holds one row per tenant, so it is broadcast."""
    fixed = F.array(*[F.lit(h) for h in FIXED_HEADER])
    keys = F.coalesce(F.col("column_keys"), F.array().cast("array<string>"))
    return (tenants.join(F.broadcast(columns), "tenant", "left")
            .select("tenant", F.concat(fixed, keys).alias("header")))


def case_insensitive_catalog(accepted: DataFrame) -> DataFrame:
    """The catalog when names compare ignoring case and trailing spaces.

    Attributes whose folded (group, variable) agree merge; they are numbered
    by the folded names and shown with the smallest original spellings."""
    folded = (accepted.select("tenant", "group_name", "variable").distinct()
              .withColumn("fg", fold_name("group_name"))
              .withColumn("fv", fold_name("variable")))
    merged = folded.groupBy("tenant", "fg", "fv").agg(
        F.min("group_name").alias("group_name"), F.min("variable").alias("variable"),
        F.count(F.lit(1)).alias("n_spellings"))
    order = Window.partitionBy("tenant").orderBy("fg", "fv")
    return (merged.withColumn("row_no", F.row_number().over(order).cast("long"))
            .select("tenant", "row_no", "group_name", "variable", "n_spellings"))
