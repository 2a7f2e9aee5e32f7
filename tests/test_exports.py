"""Workbooks and report folders read back and compared with the sheet cells."""

import csv
import glob
import os
from datetime import datetime

import pytest

from tessera.plans.build import ReportBuild
from tessera.plans.runs import run_manifest, scheduled_run, slot_folder, stored_artifacts, write_workbooks
from tessera.sinks import xlsx
from tessera.sinks.files import write_tenant_folders
from tessera.sinks.sheet import long_cells, sheet_rows
from tests.helpers import make_sources, write_sources

W = datetime(2024, 2, 1, 12)
SLOT = "2027-01-08 06:00:00"


def _sources(spark, long_value="ok"):
    # made-up files; values carry XML specials, control characters and numbers
    files = [("T1", i, f"C{i:03d}", datetime(2024, 1, 1 + i % 20, 8), "Open", None, 1, 1)
             for i in range(1, 26)]
    files.append(("T2", 1, "Z", datetime(2024, 1, 1), "Open", None, 1, 0))
    values = ["<b>&amp;</b>", "a\nb\r\nc", "bell\x07x", "007", "1,234.5", "NaN", "_x0041_", long_value]
    meta = []
    seq = 0
    for i in range(1, 26):
        for j, v in enumerate(values):
            seq += 1
            meta.append(("T1", i, "G", f"v{j}", v, 1, seq, W))
    return make_sources(spark, [("T1", 1, "País"), ("T2", 1, "X")], files,
                        [("T1", i, "n", "f", "m", "e", "p") for i in range(1, 26)], meta)


def test_workbooks_split_and_read_back(spark, scratch):
    build = ReportBuild(_sources(spark), persist=True)
    folder = slot_folder(scratch, SLOT)
    artifacts = {(r.tenant, r.part): r for r in write_workbooks(build, folder, SLOT, row_limit=10).collect()}
    assert sorted(artifacts) == [("T1", 1), ("T1", 2), ("T1", 3), ("T2", 1)]
    assert [artifacts[("T1", p)].n_rows for p in (1, 2, 3)] == [10, 10, 5]
    assert artifacts[("T2", 1)].n_rows == 0 and artifacts[("T2", 1)].n_cols == 4
    assert artifacts[("T1", 1)].n_cols == 12
    folder = os.path.join(folder, stored_artifacts(spark, folder).first().run)
    expected = {}
    for r in sheet_rows(build).collect():
        expected.setdefault(r.tenant, {})[r.row_idx] = [
            xlsx.numeric_value(t) if k == "Number" and xlsx.numeric_value(t) is not None else t
            for t, k in zip(r.texts, r.types)]
    t1 = expected["T1"]
    header = t1[1]
    got_rows = []
    for part in (1, 2, 3):
        sheet = xlsx.read_sheet(os.path.join(folder, artifacts[("T1", part)].file_name))
        assert sheet[0] == header
        got_rows.extend(sheet[1:])
    assert got_rows == [t1[i] for i in range(2, 27)]
    assert xlsx.read_sheet(os.path.join(folder, artifacts[("T2", 1)].file_name)) == [
        ["Pais", "Code", "CreationDate", "Status"]]
    assert not glob.glob(os.path.join(folder, ".*.tmp"))


def test_rerun_replaces_all_workbooks(spark, scratch):
    folder = slot_folder(scratch, SLOT)
    write_workbooks(ReportBuild(_sources(spark), persist=True), folder, SLOT, row_limit=10)
    write_workbooks(ReportBuild(_sources(spark, long_value="x" * 40_000), persist=True), folder, SLOT)
    (now,) = stored_artifacts(spark, folder).collect()
    assert now.tenant == "T2" and os.listdir(os.path.join(folder, now.run)) == [now.file_name]


def test_manifest_lists_the_export_that_exists(spark, scratch):
    sources = _sources(spark)
    write_sources(sources, scratch)
    artifacts = write_workbooks(ReportBuild(sources, persist=True), slot_folder(f"{scratch}/out", SLOT), SLOT, row_limit=10)
    row = run_manifest(spark, scratch, SLOT, f"{scratch}/out").first()
    assert row.file_names == sorted(r.file_name for r in artifacts.collect()) and len(row.file_names) == 4
    assert (row.n_tenants, row.complete) == (2, True)


def test_single_part_uses_plain_name(spark, scratch):
    build = ReportBuild(_sources(spark), persist=True)
    folder = slot_folder(scratch, SLOT)
    names = {r.tenant: r.file_name for r in write_workbooks(build, folder, SLOT).collect()}
    assert names == {"T1": "Reporte T1 01-08-2027.xlsx", "T2": "Reporte T2 01-08-2027.xlsx"}


def test_oversize_cell_blocks_tenant(spark, scratch):
    build = ReportBuild(_sources(spark, long_value="x" * 40_000), persist=True)
    out = scheduled_run(build, slot_folder(scratch, SLOT), SLOT).collect()
    assert {r.tenant for r in out} == {"T2"}
    assert all(r.complete is False for r in out)
    assert all(r.edition == "morning" for r in out)


def test_sheet_cells_types(spark):
    build = ReportBuild(_sources(spark))
    cells = {(r.row_idx, r.col_idx): (r.text, r.cell_type)
             for r in long_cells(sheet_rows(build)).where("tenant = 'T1'").collect()}
    assert cells[(1, 1)] == ("Pais", "String")
    assert cells[(2, 3)] == ("01/02/2024 08:00:00", "String")
    assert cells[(2, 8)] == ("007", "Number")


def test_csv_folders(spark, scratch):
    build = ReportBuild(_sources(spark), persist=True)
    counts = {r.tenant: (r.n_rows, r.n_cols) for r in write_tenant_folders(build, scratch, "csv").collect()}
    assert counts == {"T1": (25, 12), "T2": (0, 4)}
    headers, rows = set(), []
    for part in sorted(glob.glob(f"{scratch}/tenant=T1/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            content = list(csv.reader(fh))
        if content:
            headers.add(tuple(content[0]))
            rows.extend(content[1:])
    (header,) = headers
    assert header[:5] == ("Pais", "Code", "CreationDate", "Status", "1_v0")
    assert len(rows) == 25
    assert {r[5] for r in rows} == {"a\nb\r\nc"}
    t2 = glob.glob(f"{scratch}/tenant=T2/part-*.csv")
    with open(t2[0], newline="", encoding="utf-8") as fh:
        assert list(csv.reader(fh)) == [["Pais", "Code", "CreationDate", "Status"]]


def test_parquet_folders(spark, scratch):
    build = ReportBuild(_sources(spark), persist=True)
    write_tenant_folders(build, scratch, "parquet").collect()
    df = spark.read.parquet(f"{scratch}/tenant=T1")
    assert df.columns[:5] == ["Pais", "Code", "CreationDate", "Status", "1_v0"]
    assert df.count() == 25


def test_partition_folder_matches_spark(spark, scratch):
    from tessera.sinks.files import partition_folder
    names = ["Norte", "Sur / Este", "Isla=1", "Perú 50%", "a:b?c#d"]
    df = spark.createDataFrame([(n, 1) for n in names], "tenant string, x int")
    df.write.partitionBy("tenant").parquet(f"{scratch}/p")
    folders = {os.path.basename(p) for p in glob.glob(f"{scratch}/p/tenant=*")}
    assert folders == {partition_folder("tenant", n) for n in names}


def test_manifest_lists_files_and_completeness(spark, scratch):
    from tessera.plans.runs import manifest
    build = ReportBuild(_sources(spark), persist=True)
    artifacts = write_workbooks(build, slot_folder(scratch, SLOT), SLOT, row_limit=10)
    row = manifest(artifacts, build.tenants, SLOT).first()
    assert row.file_names == sorted(r.file_name for r in artifacts.collect())
    assert (row.n_tenants, row.complete) == (2, True)
    only_t1 = artifacts.where("tenant = 'T1'")
    assert manifest(only_t1, build.tenants, SLOT).first().complete is False


def test_wide_report_matches_array_report(spark, data_root):
    from tessera.plans.report_queries import wide_report_one_tenant
    from tessera.sources.tables import read_sources
    folder = f"{data_root}/sf0.001"
    wide = wide_report_one_tenant(spark, folder)
    build = ReportBuild(read_sources(spark, folder))
    tenant = min(r.tenant for r in build.layout.select("tenant").distinct().collect())
    keys = [r.column_key for r in build.catalog.where(f"tenant = '{tenant}'").orderBy("row_no").collect()]
    assert wide.columns == ["Pais", "Code", "CreationDate", "Status", *keys]
    expected = sorted((r.pais, r.code, r.creation_date.strftime("%m/%d/%Y %H:%M:%S"), r.status, *r.cells)
                      for r in build.report.where(f"tenant = '{tenant}'").collect())
    assert sorted(tuple(r) for r in wide.collect()) == expected


def test_failed_run_keeps_the_last_workbooks(spark, scratch, monkeypatch):
    def broken(batches, folder):
        raise OSError("disk full")
        yield

    sources = make_sources(spark, [("T", 1, "N")], [("T", 7, "A", None, "Open", None, 1, 1)])
    write_workbooks(ReportBuild(sources), scratch, SLOT)
    before = stored_artifacts(spark, scratch).collect()
    monkeypatch.setattr(xlsx, "write_parts", broken)
    with pytest.raises(Exception, match="disk full"):
        write_workbooks(ReportBuild(sources), scratch, SLOT)
    assert len(before) == 1 and stored_artifacts(spark, scratch).collect() == before
