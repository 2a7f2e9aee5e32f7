"""Streams equal the batch results after restarts, replays and late rows."""

import glob
import os
import shutil

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.changes import latest_changes, merge_changes
from tessera.operators.facts import attribute_writes
from tessera.plans.build import ReportBuild
from tessera.plans.timeline import slot_counts
from tessera.schemas import FILE_METADATA
from tessera.sources.tables import read_sources
from tessera.streaming import changes, common, report, slots
from tests.helpers import rows_of


def _split(spark, df, key, parts, scratch, name):
    """Write ``df`` as ``parts`` files, one per hash bucket of ``key``; the
    files list in the order a stream should see them."""
    folder = f"{scratch}/{name}-parts"
    df.repartition(parts, key).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _deliver(files, stream_dir):
    os.makedirs(stream_dir, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(stream_dir, os.path.basename(f)))


def test_slot_counts_survive_restart(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    files = _split(spark, sources.file_metadata, "seq", 3, scratch, "meta")
    stream_dir, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(files[:1], stream_dir)
    slots.stream_slot_counts(spark, stream_dir, out, ckpt, max_files_per_trigger=1)
    _deliver(files[1:], stream_dir)
    got = slots.stream_slot_counts(spark, stream_dir, out, ckpt, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(slot_counts(sources.file_metadata))


def test_report_stream_equals_batch(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    files = _split(spark, sources.file_metadata, "seq", 4, scratch, "meta")
    stream_dir, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(files[:2], stream_dir)
    report.refresh_report(spark, sources, stream_dir, out, ckpt, max_files_per_trigger=1)
    _deliver(files[2:], stream_dir)
    got = report.refresh_report(spark, sources, stream_dir, out, ckpt, max_files_per_trigger=1)
    expected = ReportBuild(sources).report
    assert rows_of(got) == rows_of(expected.select(*got.columns))
    # replaying every batch from a fresh checkpoint changes nothing
    again = report.refresh_report(spark, sources, stream_dir, out, f"{scratch}/ckpt2", max_files_per_trigger=1)
    assert rows_of(again) == rows_of(expected.select(*got.columns))


def test_state_equals_the_writes_of_all_batches(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    files = _split(spark, sources.file_metadata, "seq", 3, scratch, "meta")
    _deliver(files, f"{scratch}/in")
    report.stream_cells(spark, sources, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expected = attribute_writes(sources.file_metadata)
    got = report.stored_writes(spark, f"{scratch}/ckpt/query")
    assert rows_of(got) == rows_of(expected.select(*got.columns))


def test_a_run_that_fails_to_publish_is_made_up_for(spark, data_root, scratch, monkeypatch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    _deliver(_split(spark, sources.file_metadata, "seq", 2, scratch, "meta"), f"{scratch}/in")
    paths = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def fail(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as broken:
        broken.setattr(report, "replace_tenants", fail)
        with pytest.raises(OSError):
            report.stream_cells(spark, sources, *paths, max_files_per_trigger=1)
    # Nothing new arrives, yet the batches read before are published now, and only once.
    expected = rows_of(ReportBuild(sources).cells.select("tenant", "code", "row_no", "value"))
    assert rows_of(report.stream_cells(spark, sources, *paths, max_files_per_trigger=1)) == expected
    monkeypatch.setattr(report, "replace_tenants", fail)
    assert rows_of(report.stream_cells(spark, sources, *paths, max_files_per_trigger=1)) == expected


def test_cells_stream_keeps_newest_write(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    fm = sources.file_metadata
    # newest writes first, so later batches carry older writes
    median = fm.approxQuantile("seq", [0.5], 0.0)[0]
    new, old = fm.where(F.col("seq") > median), fm.where(F.col("seq") <= median)
    stream_dir = f"{scratch}/in"
    _deliver(_split(spark, new, "seq", 1, scratch, "new"), stream_dir)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    report.stream_cells(spark, sources, stream_dir, out, ckpt, max_files_per_trigger=1)
    _deliver(_split(spark, old, "seq", 2, scratch, "old"), stream_dir)
    got = report.stream_cells(spark, sources, stream_dir, out, ckpt, max_files_per_trigger=1)
    expected = ReportBuild(sources).cells.select("tenant", "code", "row_no", "value")
    assert rows_of(got) == rows_of(expected)


def test_file_changes_stream(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    fc = sources.file_changes
    files = _split(spark, fc.unionByName(fc.limit(40)), "change_id", 3, scratch, "changes")
    stream_dir, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(files[:1], stream_dir)
    changes.stream_file_changes(spark, sources.case_file, stream_dir, out, ckpt, max_files_per_trigger=1)
    _deliver(files[1:], stream_dir)
    got = changes.stream_file_changes(spark, sources.case_file, stream_dir, out, ckpt, max_files_per_trigger=1)
    expected = merge_changes(sources.case_file, latest_changes(fc))
    assert rows_of(got) == rows_of(expected.select(*got.columns))


def test_batch_tenants_reads_escaped_names(spark, scratch):
    from tessera.streaming.common import batch_tenants
    names = ["Norte", "Sur / Este", "Isla=1", "Perú 50%"]
    df = spark.createDataFrame([(n, 1) for n in names], "tenant string, x int")
    df.write.partitionBy("tenant").parquet(f"{scratch}/b")
    assert batch_tenants(spark.read.parquet(f"{scratch}/b")) == sorted(names)


def test_deleting_every_file_of_a_tenant_empties_it(spark, scratch):
    from datetime import datetime, timezone
    from tests.helpers import make_sources
    # made-up snapshot: tenant T2 loses both of its files
    snap = [("T1", 1, "A", None, "Abierto", None, 1, 1), ("T2", 1, "B", None, "Abierto", None, 1, 1),
            ("T2", 2, "C", None, "Abierto", None, 1, 1)]
    at = datetime(2027, 1, 2, tzinfo=timezone.utc)
    log = [("T2", 1, 1, "delete", None, None, None, None, None, None, at),
           ("T2", 2, 2, "delete", None, None, None, None, None, None, at)]
    s = make_sources(spark, case_file=snap, file_changes=log)
    _deliver(_split(spark, s.file_changes, "change_id", 1, scratch, "log"), f"{scratch}/in")
    got = changes.stream_file_changes(spark, s.case_file, f"{scratch}/in", f"{scratch}/out",
                                      f"{scratch}/ckpt", max_files_per_trigger=1)
    assert [(r.tenant, r.id) for r in got.collect()] == [("T1", 1)]


def test_batch_without_active_rows(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    inactive = sources.file_metadata.where("active = 0").limit(20)
    stream_dir = f"{scratch}/in"
    _deliver(_split(spark, inactive, "seq", 1, scratch, "inactive"), stream_dir)
    got = report.stream_cells(spark, sources, stream_dir, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert got.count() == 0


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(1, 4), st.integers(0, 10_000), st.randoms(use_true_random=False))
def test_cells_stream_equals_batch_for_any_split(spark, data_root, batches, seed, rnd):
    import tempfile
    scratch = tempfile.mkdtemp(prefix="tessera-split-")
    sources = read_sources(spark, f"{data_root}/sf0.001")
    fm = sources.file_metadata.withColumn(
        "_b", F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(batches)))
    files = []
    for b in range(batches):
        part = fm.where(F.col("_b") == b).drop("_b")
        files += _split(spark, part, "seq", 1, scratch, f"b{b}")
    rnd.shuffle(files)
    stream_dir = f"{scratch}/in"
    for f in files:
        _deliver([f], stream_dir)
    got = report.stream_cells(spark, sources, stream_dir, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    expected = ReportBuild(sources).cells.select("tenant", "code", "row_no", "value")
    assert rows_of(got) == rows_of(expected)


def test_a_backlog_of_small_files_is_one_batch(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    _deliver(_split(spark, sources.file_metadata, "seq", 5, scratch, "meta"), f"{scratch}/in")
    for name, job in (("cells", lambda *paths: report.stream_cells(spark, sources, *paths)),
                      ("slots", lambda *paths: slots.stream_slot_counts(spark, *paths))):
        job(f"{scratch}/in", f"{scratch}/{name}", f"{scratch}/{name}-ckpt")
        query = f"{scratch}/{name}-ckpt" + ("/query" if name == "cells" else "")
        assert [f for f in os.listdir(f"{query}/commits") if f.isdigit()] == ["0"]


def test_many_batches_of_changes_rebuild_tenants_once(spark, data_root, scratch, monkeypatch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    _deliver(_split(spark, sources.file_changes, "change_id", 3, scratch, "changes"), f"{scratch}/in")
    calls, replace = [], changes.replace_tenants
    monkeypatch.setattr(changes, "replace_tenants", lambda *args: calls.append(args[2]) or replace(*args))
    got = changes.stream_file_changes(spark, sources.case_file, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt",
                                      max_files_per_trigger=1)
    assert len(calls) == 1
    assert rows_of(got) == rows_of(merge_changes(sources.case_file, latest_changes(sources.file_changes)).select(*got.columns))


def test_state_is_written_without_counting_its_rows(spark, data_root, scratch):
    sources = read_sources(spark, f"{data_root}/sf0.001")
    _deliver(_split(spark, sources.file_metadata, "seq", 1, scratch, "meta"), f"{scratch}/in")
    stream = common.read_stream(spark, f"{scratch}/in", FILE_METADATA)
    query = (attribute_writes(stream).writeStream.outputMode("update").format("noop").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/ckpt").start())
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] > 0 and state["numRowsTotal"] <= 0
