"""A hand-derived case covering the report's conflict rules.

All rows are made up for the test: one tenant, seven case files.
"""

from datetime import datetime

import pytest

from tessera.operators import pivot
from tessera.plans import audits
from tessera.plans.build import ReportBuild
from tessera.plans.report_queries import _report_values, quarantine_rows
from tests.helpers import make_sources


def ts(text):
    return datetime.fromisoformat(text)


W = ts("2024-02-01 12:00:00")

CASE_FILES = [
    ("T1", 1, "A", ts("2024-01-05 14:03:09"), "Open", "p1", 1, 1),
    ("T1", 2, "B", ts("2024-01-06 09:00:00"), "Closed", "p2", 2, 1),
    ("T1", 3, "C", ts("2024-01-06 10:00:00"), "Open", "p3", 1, 0),
    ("T1", 4, "D", ts("2024-01-06 11:00:00"), "Open", "p4", 1, 1),
    ("T1", 5, "E", ts("2024-01-06 12:00:00"), "Open", "p5", 1, 1),
    ("T1", 6, "A", ts("2024-01-07 08:00:00"), "Closed", "p6", 1, 1),
    ("T1", 7, "G", ts("2024-01-07 09:00:00"), "Open", "p7", 9, 1),
]
CLASSIFICATION = [("T1", 1, "North"), ("T1", 2, "South")]
APPLICANTS = [("T1", f, "n", "f", "m", "e", "p") for f in (1, 1, 2, 3, 5, 6, 7)]
METADATA = [
    ("T1", 1, "Applicant", "Age", "30", 1, 1, W),
    ("T1", 1, "Applicant", "Age", "31", 1, 2, W),
    ("T1", 1, "Applicant", "City", "Lima", 1, 3, W),
    ("T1", 1, "Payment", "City", "Quito", 1, 4, W),
    ("T1", 2, "Applicant", "Age", "40", 1, 5, W),
    ("T1", 2, "Applicant", "Age", None, 1, 6, W),
    ("T1", 2, "Contract", "Number", "007", 1, 7, W),
    ("T1", 2, "Contract", "Old", "x", 0, 8, W),
    ("T1", 3, "Contract", "Hidden", "x", 1, 9, W),
    ("T1", 4, "Contract", "Hidden", "x", 1, 10, W),
    ("T1", 5, "Applicant", "Age", "50", 0, 11, W),
    ("T1", 6, "Contract", "Number", "P-9", 1, 12, W),
    ("T1", 7, "Contract", "Hidden", "x", 1, 13, W),
]


@pytest.fixture(scope="module")
def build(spark):
    sources = make_sources(spark, CLASSIFICATION, CASE_FILES, APPLICANTS, METADATA)
    return ReportBuild(sources)


def test_counts(build):
    assert build.accepted.agg({"n_facts": "sum"}).first()[0] == 12
    assert build.catalog.count() == 4
    assert build.layout.count() == 3
    assert build.cells.count() == 5
    assert _report_values(build).count() == 21


def test_catalog_order_and_keys(build):
    rows = build.catalog.orderBy("row_no").collect()
    assert [(r.row_no, r.group_name, r.variable, r.column_key) for r in rows] == [
        (1, "Applicant", "Age", "1_Age"), (2, "Applicant", "City", "2_City"),
        (3, "Contract", "Number", "3_Number"), (4, "Payment", "City", "4_City")]


def test_report(build):
    wide = pivot.wide_columns(build.report, ["1_Age", "2_City", "3_Number", "4_City"])
    got = sorted(tuple(r) for r in wide.collect())
    assert got == sorted([
        ("North", "A", "01/05/2024 14:03:09", "Open", "31", "Quito", "P-9", ""),
        ("North", "A", "01/07/2024 08:00:00", "Closed", "", "", "", ""),
        ("South", "B", "01/06/2024 09:00:00", "Closed", "", "", "007", ""),
    ])


def test_later_null_erases_value(build):
    cell = build.cells.where("code = 'B' AND row_no = 1").first()
    assert cell.value == "" and cell.seq == 6


def test_summary(build):
    row = audits.run_summary(build).first()
    assert (row.n_active_files, row.n_facts, row.n_rejects, row.n_columns, row.n_rows,
            row.n_blank_rows, row.n_filled_cells) == (6, 12, 0, 4, 3, 1, 4)


def test_no_rejects_without_nulls(build):
    assert quarantine_rows(build).count() == 0


def test_match_group_fills_second_city(spark):
    sources = make_sources(spark, CLASSIFICATION, CASE_FILES, APPLICANTS, METADATA)
    cells = ReportBuild(sources, match_group=True).cells
    got = {(r.code, r.row_no): r.value for r in cells.collect()}
    assert got[("A", 2)] == "Lima" and got[("A", 4)] == "Quito"


def test_null_fields_are_quarantined(spark):
    # made-up rows: file 2 loses its status, and one metadata row its group
    files = [r if r[1] != 2 else r[:4] + (None,) + r[5:] for r in CASE_FILES]
    metadata = METADATA + [("T1", 1, None, "Age", "99", 1, 14, W)]
    build = ReportBuild(make_sources(spark, CLASSIFICATION, files, APPLICANTS, metadata))
    rejects = {(r.seq, r.reason) for r in quarantine_rows(build).collect()}
    assert rejects == {(5, "status"), (6, "status"), (7, "status"), (14, "group_name")}
    codes = {r.code for r in build.layout.collect()}
    assert codes == {"A"}


def test_empty_tenant_has_header_only(spark):
    from tessera.operators.catalog import ordered_header
    files = CASE_FILES + [("T2", 1, "Z", ts("2024-01-01 00:00:00"), "Open", "q", 1, 0)]
    build = ReportBuild(make_sources(spark, CLASSIFICATION, files, APPLICANTS, METADATA))
    headers = {r.tenant: list(r.header) for r in ordered_header(build.tenants, build.columns).collect()}
    assert headers["T2"] == ["Pais", "Code", "CreationDate", "Status"]
    assert headers["T1"][4:] == ["1_Age", "2_City", "3_Number", "4_City"]


def test_tenants_do_not_mix(spark):
    twin = [("T2",) + r[1:] for r in CASE_FILES]
    meta2 = [("T2",) + r[1:4] + ("other",) + r[5:] for r in METADATA]
    sources = make_sources(spark, CLASSIFICATION + [("T2", 1, "North"), ("T2", 2, "South")],
                           CASE_FILES + twin, APPLICANTS + [("T2",) + a[1:] for a in APPLICANTS],
                           METADATA + meta2)
    cells = {(r.tenant, r.code, r.row_no): r.value for r in ReportBuild(sources).cells.collect()}
    assert cells[("T1", "A", 1)] == "31" and cells[("T2", "A", 1)] == "other"


def test_salted_paths_match(spark):
    # made-up rows: files 1 and 2 lose a required field, so the quarantine is not empty
    files = [r if r[1] != 2 else r[:4] + (None,) + r[5:] for r in CASE_FILES]
    metadata = METADATA + [("T1", 1, None, "Age", "99", 1, 14, W), ("T1", 6, "G", None, "z", 1, 15, W)]
    sources = make_sources(spark, CLASSIFICATION, files, APPLICANTS, metadata)
    broadcast = quarantine_rows(ReportBuild(sources))
    salted = quarantine_rows(ReportBuild(sources, max_broadcast_rows=0))
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, salted.collect()))
    assert len(broadcast.collect()) == 5

    from tessera.operators.layout import blank_layout_rows
    b = ReportBuild(make_sources(spark, CLASSIFICATION, CASE_FILES, APPLICANTS, METADATA))
    plain = blank_layout_rows(b.layout, b.first)
    hot = blank_layout_rows(b.layout, b.first, hot_rows=1)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, hot.collect()))
    assert [r.code for r in hot.collect()] == ["A"]
