"""Shared test helpers: small typed tables and order-free row comparison."""

from __future__ import annotations

import collections
import datetime
import random

import duckdb

from tessera.schemas import SOURCE_SCHEMAS
from tessera.sources.tables import Sources

TABLES = ("classification", "case_file", "applicant", "file_metadata", "file_changes")


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def make_sources(spark, classification=(), case_file=(), applicant=(), file_metadata=(),
                 file_changes=()):
    """Sources from lists of tuples in each table's column order."""
    def df(name, rows):
        return spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name])
    return Sources(classification=df("classification", classification),
                   case_file=df("case_file", case_file),
                   applicant=df("applicant", applicant),
                   file_metadata=df("file_metadata", file_metadata),
                   file_changes=df("file_changes", file_changes))


def write_sources(sources: Sources, folder: str) -> None:
    """Store sources as ``<folder>/<table>.parquet`` (one file each)."""
    for name in TABLES:
        sources.table(name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.tmp")
        import glob
        import shutil
        part = glob.glob(f"{folder}/{name}.tmp/part-*.parquet")[0]
        shutil.copyfile(part, f"{folder}/{name}.parquet")


def random_sources(spark, seed):
    """Small tables with shared codes, late writes and a change log, all made up."""
    rnd = random.Random(seed)
    start = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    names = [("T", 1, "N"), ("T", 2, "M"), ("U", 1, "S")]
    files = [(rnd.choice("TU"), i, rnd.choice(["A", "B", "", "A", None]), datetime.datetime(2024, 1, rnd.randint(1, 3)),
              rnd.choice(["Open", "Closed"]), None, rnd.choice([1, 1, 2]), rnd.choice([1, 1, 1, 0])) for i in range(1, 15)]
    people = [(f[0], f[1], *[None] * 5) for f in files if rnd.random() < 0.9]
    writes = []
    for seq in range(1, 250):
        f = rnd.choice(files)
        # Some writes arrive days after they were made.
        late = datetime.timedelta(hours=rnd.choice([0, 0, 0, 30]))
        writes.append((f[0], f[1], rnd.choice(["G", "H", None]), rnd.choice(["x", "y", "X"]), rnd.choice(["1", "2", "", None]),
                       rnd.choice([1, 1, 1, 0]), seq, start + datetime.timedelta(hours=seq) - late))
    changes = []
    for change in range(1, 40):
        tenant, file = rnd.choice([(f[0], f[1]) for f in files] + [("T", 99)])
        op = rnd.choice(["update", "update", "insert", "delete"])
        image = [None] * 6 if op == "delete" else [rnd.choice("AB"), datetime.datetime(2024, 1, rnd.randint(1, 2)),
                                                   rnd.choice(["Open", "Closed"]), None, 1, rnd.choice([1, 1, 0])]
        late = datetime.timedelta(hours=rnd.choice([0, 0, 0, 30]))
        changes += [(tenant, change, file, op, *image, start + datetime.timedelta(hours=5 * change) - late)] * rnd.choice([1, 1, 2])
    return make_sources(spark, names, files, people, writes, changes)
