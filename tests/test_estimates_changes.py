"""Size estimates stay within 5% of the exact figures; the change log merge
matches a brute-force replay of the log."""

from datetime import datetime, timezone

import pytest

from tessera.operators.changes import latest_changes, merge_changes
from tessera.plans.audits import run_summary
from tessera.plans.build import ReportBuild
from tessera.plans.estimates import distinct_values, report_size
from tessera.sources.tables import read_sources
from tests.helpers import make_sources, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_tolerance(spark, data_root, folder):
    b = ReportBuild(read_sources(spark, f"{data_root}/{folder}"))
    exact = {r.tenant: r for r in run_summary(b).collect()}
    for r in report_size(b).collect():
        for est, true in ((r.est_rows, exact[r.tenant].n_rows),
                          (r.est_filled, exact[r.tenant].n_filled_cells)):
            assert (true == 0 and est == 0) or abs(est - true) <= 0.05 * true
    values = {(r.tenant, r.row_no): r.est_distinct for r in distinct_values(b).collect()}
    cells = b.cells.where("value != ''").groupBy("tenant", "row_no").agg({"value": "count"})
    counts = b.cells.where("value != ''").select("tenant", "row_no", "value").distinct() \
        .groupBy("tenant", "row_no").count()
    true = {(r.tenant, r.row_no): r["count"] for r in counts.collect()}
    assert cells.count() == len(true)
    for key, est in values.items():
        t = true.get(key, 0)
        assert (t == 0 and est == 0) or abs(est - t) <= 0.05 * t


def at(day, hour=0):
    return datetime(2027, 1, day, hour, tzinfo=timezone.utc)


def test_change_log_merge(spark):
    # made-up snapshot and change log with a late, older change and a repeat
    snap = [("T", 1, "A", None, "Abierto", None, 1, 1), ("T", 2, "B", None, "Abierto", None, 1, 1),
            ("T", 3, "C", None, "Abierto", None, 1, 1)]
    log = [("T", 10, 1, "update", "A2", None, "Aprobado", None, 1, 1, at(2)),
           ("T", 11, 1, "update", "A1", None, "Rechazado", None, 1, 1, at(1)),
           ("T", 12, 2, "delete", None, None, None, None, None, None, at(3)),
           ("T", 13, 2, "update", "B1", None, "Abierto", None, 1, 1, at(2)),
           ("T", 14, 4, "insert", "D", None, "Abierto", None, 1, 1, at(1)),
           ("T", 14, 4, "insert", "D", None, "Abierto", None, 1, 1, at(1)),
           ("T", 15, 5, "insert", "E", None, "Abierto", None, 1, 1, at(1)),
           ("T", 16, 5, "update", "E2", None, "Abierto", None, 1, 0, at(1))]
    s = make_sources(spark, case_file=snap, file_changes=log)
    got = merge_changes(s.case_file, latest_changes(s.file_changes))
    expected = {}
    for r in snap:
        expected[r[1]] = r
    for rec in sorted(set(log), key=lambda r: (r[10], r[1])):
        if rec[3] == "delete":
            expected.pop(rec[2], None)
        else:
            expected[rec[2]] = ("T", rec[2]) + rec[4:10]
    assert rows_of(got) == rows_of(spark.createDataFrame(list(expected.values()), got.schema))
