"""Case-file history and links, metadata compaction, typed reports and cell conflicts on small made-up tables."""

import datetime
from collections import defaultdict

import pytest

from tessera.operators.changes import file_versions, latest_changes, merge_changes
from tessera.operators.links import linked_files
from tessera.plans.build import ReportBuild
from tessera.plans.changes import CASE_FILE_HISTORY_SQL, case_file_history
from tessera.plans.compaction import COMPACT_METADATA_SQL, compact, compact_metadata
from tessera.plans.report_queries import conflicts_of
from tessera.sinks.typed import TYPED_REPORT_SQL, typed_report, write_typed_report
from tessera.sources.tables import read_sources
from tests.helpers import duck_rows, make_sources, rows_of

DAY = datetime.datetime(2025, 3, 1, 9, 30)


def at(day, month=1, year=2026):
    return datetime.datetime(year, month, day, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("job, sql", [(case_file_history, CASE_FILE_HISTORY_SQL), (compact_metadata, COMPACT_METADATA_SQL),
                                      (typed_report, TYPED_REPORT_SQL)])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_match_their_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    found = job(spark, folder)
    columns, expected = duck_rows(folder, sql)
    assert found.columns == columns
    assert rows_of(found) == expected


def test_versions_of_a_deleted_and_reopened_file(spark):
    def change(number, op, day, code):
        return ("A", number, 1, op, code, DAY, "Abierto", None, 1, 1, at(day))
    sources = make_sources(spark, case_file=[("A", 1, "c-0", DAY, "Abierto", None, 1, 1)], file_changes=[
        change(4, "insert", 9, "c-4"), change(1, "update", 3, "old"), change(2, "update", 3, "c-2"),
        change(2, "update", 3, "c-2"), change(3, "delete", 5, None)])
    versions = file_versions(sources.case_file, sources.file_changes)
    assert [(r.version, r.code, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in versions.orderBy("version").collect()] == [(1, "c-0", None, 3), (2, "c-2", 3, 5), (3, "c-4", 9, None)]


def test_open_versions_are_the_current_files(spark, data_root):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    now = merge_changes(sources.case_file, latest_changes(sources.file_changes))
    versions = file_versions(sources.case_file, sources.file_changes)
    assert rows_of(versions.where("valid_to is null").select(*now.columns)) == rows_of(now)


def test_compacted_log_gives_the_same_report_and_stays(spark, data_root):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    less = compact(sources.file_metadata)
    assert less.count() < sources.file_metadata.count()
    assert rows_of(ReportBuild(sources.with_tables(file_metadata=less)).report) == rows_of(ReportBuild(sources).report)
    assert rows_of(compact(less)) == rows_of(less)


def _groups(files, applicants):
    """Brute force: join files key by key."""
    group = {(t, i): i for t, i, _ in files}
    keys = defaultdict(list)
    for tenant, file, *texts in [(t, i, "code", c) for t, i, c in files] + [
            (t, i, kind, text) for t, i, *both in applicants for kind, text in zip(("email", "phone"), both)]:
        kind, text = texts
        if text and text.strip(" ") and (tenant, file) in group:
            keys[tenant, kind, text.strip(" ").lower()].append((tenant, file))
    changed = True
    while changed:
        changed = False
        for members in keys.values():
            low = min(group[m] for m in members)
            for m in members:
                changed |= group[m] != low
                group[m] = low
    return group


def test_linked_files_match_brute_force(spark, data_root):
    sources = read_sources(spark, f"{data_root}/odd")
    files = [tuple(r) for r in sources.case_file.select("tenant", "id", "code").collect()]
    applicants = [tuple(r) for r in sources.applicant.select("tenant", "file_id", "email", "phone_number").collect()]
    found = linked_files(sources.case_file, sources.applicant).collect()
    assert {(r.tenant, r.id): r.group_id for r in found} == _groups(files, applicants)


def test_chain_of_files_is_one_group(spark):
    files = [("A", i, f"c-{i}", DAY, "Abierto", None, 1, 1) for i in range(40)] + [("B", 0, " C-0 ", DAY, "x", None, 1, 1)]
    # made-up contacts: each file shares its e-mail with the next one
    people = [("A", i, "Ana", None, None, f"{j}@x.test", "  ") for i in range(40) for j in (i, i + 1)]
    sources = make_sources(spark, case_file=files, applicant=people)
    found = linked_files(sources.case_file, sources.applicant)
    assert {tuple(r) for r in found.select("tenant", "group_id", "n_files").collect()} == {("A", 0, 40), ("B", 0, 1)}


def _written(spark, values, files=1):
    """One made-up file per code, whose attributes were written in the given order."""
    meta = [("A", f, "G", name, value, 1, 1000 * f + i, at(2)) for f in range(files) for i, (name, value) in enumerate(values)]
    return make_sources(spark, [("A", 1, "Vida")], [("A", f, f"c-{f}", DAY, "Abierto", None, 1, 1) for f in range(files)],
                        [("A", f, "Ana", None, None, None, None) for f in range(files)], meta)


def test_typed_columns_hold_numbers(spark, scratch):
    sources = _written(spark, [("amount", " 1,234.5 "), ("code", "007"), ("big", "1e999"), ("none", None), ("zero", "0.5")])
    found = {r.column_key: r.column_type for r in write_typed_report(ReportBuild(sources, persist=True), scratch).collect()}
    assert found == {"1_amount": "double", "2_big": "string", "3_code": "string", "4_none": "string", "5_zero": "double"}
    row = spark.read.parquet(f"{scratch}/tenant=A").first().asDict()
    assert (row["1_amount"], row["3_code"], row["4_none"], row["5_zero"]) == (1234.5, "007", None, 0.5)
    gone = sources.with_tables(case_file=sources.case_file.where("false"))
    write_typed_report(ReportBuild(gone, persist=True), scratch)
    assert spark.read.parquet(f"{scratch}/tenant=A").count() == 0


def test_conflicts_with_a_dominant_file_spread_over_tasks(spark):
    sources = _written(spark, [("v", str(i % 7)) for i in range(50)] + [("w", "same")] * 3, files=2)
    hot = spark.createDataFrame([("A", 1)], "tenant string, file_id bigint")
    found = conflicts_of(ReportBuild(sources), hot).drop("tenant")
    assert sorted(map(tuple, found.collect())) == [("c-0", 1, 50, 7, "0", 49), ("c-1", 1, 50, 7, "0", 1049)]


def test_removed_build_leaves_no_tables(spark):
    build = ReportBuild(_written(spark, [("v", "1")]), persist=True)
    assert build.remove_stored() == (0, 0)
    build.report.count()
    files, size = build.remove_stored()
    assert files > 0 and size > 0
    assert ReportBuild(_written(spark, [("v", "1")])).report.count() == 1
