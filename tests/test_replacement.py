"""A rerun replaces everything, and earlier results stay readable."""

import datetime

from tests.helpers import make_sources, write_sources

from tessera.plans.report_queries import eav_report
from tessera.sinks.xlsx import decode_text, encode_text
from tessera.sources.snapshot import snapshot_sources
from tessera.streaming.changes import stream_file_changes

DAY = datetime.datetime(2025, 3, 1, 9, 30)
UTC = datetime.datetime(2027, 1, 2, tzinfo=datetime.timezone.utc)


def _folder(spark, scratch, name, active_b):
    """Two tenants with one made-up file each; the second may be inactive."""
    sources = make_sources(
        spark,
        classification=[("A", 1, "Vida"), ("B", 1, "Auto")],
        case_file=[("A", 10, "c-1", DAY, "Abierto", None, 1, 1), ("B", 10, "c-2", DAY, "Abierto", None, 1, active_b)],
        applicant=[(t, 10, "Ana", None, None, None, None) for t in "AB"],
        file_metadata=[(t, 10, "Pago", "Monto", "5", 1, i, UTC) for i, t in enumerate("AB")])
    folder = f"{scratch}/{name}"
    write_sources(sources, folder)
    return folder


def test_report_of_a_vanished_tenant_goes(spark, scratch):
    full, less = _folder(spark, scratch, "full", 1), _folder(spark, scratch, "less", 0)
    out = f"{scratch}/report"
    assert {r.tenant for r in eav_report(spark, full, out).collect()} == {"A", "B"}
    assert {r.tenant for r in eav_report(spark, less, out).collect()} == {"A"}


def test_two_calls_stay_readable(spark, scratch):
    full, less = _folder(spark, scratch, "full", 1), _folder(spark, scratch, "less", 0)
    first, second = eav_report(spark, full), eav_report(spark, less)
    assert (first.count(), second.count()) == (2, 1)
    assert snapshot_sources(spark, full).count() == snapshot_sources(spark, less).count() == 8


def test_deleted_files_stay_deleted_after_a_restart(spark, scratch):
    folder = _folder(spark, scratch, "full", 1)
    changes = f"{scratch}/changes"
    sources = make_sources(spark, file_changes=[("B", 1, 10, "delete", None, None, None, None, None, None, UTC)])
    sources.file_changes.write.parquet(changes)
    case_file = spark.read.parquet(f"{folder}/case_file.parquet")
    for _ in range(2):
        now = stream_file_changes(spark, case_file, changes, f"{scratch}/out", f"{scratch}/checkpoint")
        assert [r.tenant for r in now.collect()] == ["A"]


def test_neighbouring_escapes_read_back():
    text = "_x0041_x0042_ <b> _x005F_"  # made up: looks like escapes
    assert "_x005F_x0041_x005F_x0042_" in encode_text(text)
    assert decode_text("_x005F_x0041_x005F_x0042_") == "_x0041_x0042_"
