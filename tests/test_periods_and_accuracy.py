"""Periods of report rows and errors of sent reports, against reports rebuilt for every run."""

from collections import Counter
from datetime import datetime, timedelta

import duckdb

from tessera.plans.accuracy import accuracy
from tessera.plans.changes import MERGED_CASE_FILE_CTE, REFRESH_AFTER_CHANGES_SQL
from tessera.plans.periods import report_row_periods, row_periods
from tessera.plans.sql import report_sql
from tessera.plans.timeline import report_slot_sql
from tests.helpers import duck_rows, make_sources, random_sources, rows_of, write_sources

ROWS_SQL = report_sql("SELECT * FROM layout")
TEXTS_SQL = report_sql("""
SELECT g.tenant, g.pais, g.code, g.creation_date, g.status, k.variable, g.text
FROM grid g JOIN targets k ON k.tenant = g.tenant AND k.target_row_no = g.row_no WHERE g.text <> ''
""")


def _arrivals(folder):
    """The tables, with the runs that were to report and that did report each write and change."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("classification", "case_file", "applicant"):
        con.execute(f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    for table, number, time in (("file_metadata", "seq", "written_at"), ("file_changes", "change_id", "changed_at")):
        con.execute(f"""CREATE TABLE all_{table} AS SELECT *, {report_slot_sql('bound')} AS reported, {report_slot_sql('made')} AS due
            FROM (SELECT *, CAST({time} AS TIMESTAMPTZ) AS made,
                         max(CAST({time} AS TIMESTAMPTZ)) OVER (PARTITION BY tenant ORDER BY {number}) AS bound
                  FROM read_parquet('{folder}/{table}.parquet'))""")
    return con


def _runs(con):
    """Every run from the first that was to report something until nothing new comes."""
    first, last = con.execute("""SELECT min(due), max(reported) FROM (
        SELECT due, reported FROM all_file_metadata UNION ALL SELECT due, reported FROM all_file_changes)""").fetchone()
    day = datetime(first.year, first.month, first.day)
    slots = [day + timedelta(days=d, hours=h) for d in range((last - day).days + 1) for h in (6, 11, 14, 17)]
    return [slot for slot in slots if first <= slot <= last]


def test_periods_equal_a_report_per_run(spark, scratch):
    for seed in range(2):
        sources = random_sources(spark, seed)
        write_sources(sources, f"{scratch}/{seed}")
        con = _arrivals(f"{scratch}/{seed}")
        con.execute("ALTER TABLE case_file RENAME TO snapshot")
        merged = MERGED_CASE_FILE_CTE.replace("FROM case_file f", "FROM snapshot f")
        expected, open_since, before = set(), {}, None
        for slot in _runs(con):
            con.execute(f"CREATE OR REPLACE VIEW file_metadata AS SELECT * FROM all_file_metadata WHERE reported <= TIMESTAMP '{slot}'")
            con.execute(f"CREATE OR REPLACE VIEW file_changes AS SELECT * FROM all_file_changes WHERE reported <= TIMESTAMP '{slot}'")
            con.execute(f"CREATE OR REPLACE TABLE case_file AS {merged} SELECT * FROM merged_case_file")
            now = set(con.execute(ROWS_SQL).fetchall())
            expected |= {(*row, open_since.pop(row), before) for row in set(open_since) - now}
            open_since |= {row: slot for row in now - set(open_since)}
            before = slot
        expected |= {(*row, since, None) for row, since in open_since.items()}
        got = [tuple(r) for r in row_periods(sources).collect()]
        assert len(got) > 10 and any(r[-1] for r in got)
        assert Counter(got) == Counter(expected)


def test_errors_equal_two_reports_per_run(spark, scratch):
    for seed in range(3):
        sources = random_sources(spark, seed)
        write_sources(sources, f"{scratch}/{seed}")
        con = _arrivals(f"{scratch}/{seed}")
        expected = {}
        for slot in _runs(con):
            rows, texts = {}, {}
            for report in ("reported", "due"):
                con.execute(f"CREATE OR REPLACE VIEW file_metadata AS SELECT * FROM all_file_metadata WHERE {report} <= TIMESTAMP '{slot}'")
                rows[report] = set(con.execute(ROWS_SQL).fetchall())
                texts[report] = {r[:-1]: r[-1] for r in con.execute(TEXTS_SQL).fetchall()}
            missing = Counter(row[0] for row in rows["due"] - rows["reported"])
            wrong = Counter(key[0] for key in {*texts["due"], *texts["reported"]}
                            if texts["due"].get(key, "") != texts["reported"].get(key, ""))
            expected |= {(tenant, slot): (missing[tenant], wrong[tenant]) for tenant in {*missing, *wrong}}
        got = {(r.tenant, r.run_slot): (r.n_missing_rows, r.n_wrong_cells) for r in accuracy(sources).collect()}
        assert len(got) > 5
        assert got == expected


def test_rows_still_listed_are_those_of_the_current_report(spark, data_root):
    for folder in ("sf0.001", "odd"):
        listed = report_row_periods(spark, f"{data_root}/{folder}").where("last_slot is null")
        _, rows = duck_rows(f"{data_root}/{folder}",
                            f"SELECT tenant, pais, code, creation_date, status FROM ({REFRESH_AFTER_CHANGES_SQL})")
        assert rows_of(listed.drop("first_slot", "last_slot")) == rows


def test_no_rows(spark):
    empty = make_sources(spark)
    assert row_periods(empty).count() == 0 and accuracy(empty).count() == 0
