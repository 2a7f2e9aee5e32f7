"""Jobs that store results replace them on a rerun instead of appending."""

import glob

from tessera.plans.changes import apply_file_changes
from tessera.plans.report_queries import eav_report
from tessera.sinks.files import export_report_files
from tessera.sources.snapshot import snapshot_sources
from tests.helpers import rows_of


def test_snapshot_rerun_replaces(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = rows_of(snapshot_sources(spark, folder, out_dir=scratch))
    second = rows_of(snapshot_sources(spark, folder, out_dir=scratch))
    assert first == second
    stored = spark.read.parquet(f"{scratch}/case_file").count()
    assert stored == spark.read.parquet(f"{folder}/case_file.parquet").count()


def test_merged_case_files_rerun_replaces(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = rows_of(apply_file_changes(spark, folder, out_dir=scratch))
    assert rows_of(apply_file_changes(spark, folder, out_dir=scratch)) == first


def test_report_and_folders_rerun_replace(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = rows_of(eav_report(spark, folder, out_dir=f"{scratch}/report"))
    assert rows_of(eav_report(spark, folder, out_dir=f"{scratch}/report")) == first
    export_report_files(spark, folder, "parquet", out_dir=f"{scratch}/files")
    counts = export_report_files(spark, folder, "parquet", out_dir=f"{scratch}/files")
    for row in counts.collect():
        (path,) = glob.glob(f"{scratch}/files/tenant={row.tenant}")
        assert spark.read.parquet(path).count() == row.n_rows
