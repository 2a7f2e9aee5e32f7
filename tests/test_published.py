"""Strict runs, attribute tables and collated reports."""

from datetime import datetime, timezone

import pytest

from tessera.plans.attributes import ATTRIBUTES_SCHEMA, TYPED_ATTRIBUTES_SQL, typed_attributes, write_attributes
from tessera.plans.build import ReportBuild
from tessera.plans.collation import COLLATED_REPORT_SQL, collated_report
from tessera.plans.strict import STRICT_REPORT_RUN_SQL, published_report, strict_report_run, strict_run
from tessera.sinks.published import published
from tests.helpers import duck_rows, make_sources, rows_of

DAY = datetime(2024, 1, 1)
WRITTEN = datetime(2024, 1, 2, tzinfo=timezone.utc)


def _sources(spark, status="Open", value="1"):
    return make_sources(spark, [("T", 1, "N")], [("T", 7, "A", DAY, "Open", None, 1, 1), ("T", 8, "a ", DAY, status, None, 1, 1)],
                        [("T", 7, *[None] * 5), ("T", 8, *[None] * 5), ("T", 8, *[None] * 5)],
                        [("T", 7, "G", "x", value, 1, 1, WRITTEN), ("T", 8, "g", "X ", "007", 1, 2, WRITTEN)])


def test_refused_run_keeps_the_published_report(spark, scratch):
    assert published_report(spark, scratch) is None
    assert strict_run(ReportBuild(_sources(spark)), scratch).count() == 0
    first = rows_of(published_report(spark, scratch))
    assert sum(first.values()) == 2
    refused = strict_run(ReportBuild(_sources(spark, status=None, value="2")), scratch)
    assert [tuple(r) for r in refused.collect()] == [("T", "status", 2)]
    assert rows_of(published_report(spark, scratch)) == first
    strict_run(ReportBuild(_sources(spark, value="2")), scratch)
    assert rows_of(published_report(spark, scratch)) != first


def test_rerun_replaces_the_attributes(spark, scratch):
    write_attributes(ReportBuild(_sources(spark)), scratch)
    got = write_attributes(ReportBuild(_sources(spark, value="1,234.50")), scratch).collect()
    assert {(r.code, r.group_name, r.variable, r.text, r.number) for r in got} == {
        ("A", "G", "x", "1,234.50", 1234.5), ("a ", "g", "X ", "007", None)}


def test_failed_run_keeps_the_attributes(spark, scratch):
    before = rows_of(write_attributes(ReportBuild(_sources(spark)), scratch))
    broken = _sources(spark)
    broken = broken.with_tables(file_metadata=broken.file_metadata.selectExpr(
        "tenant", "file_id", "group_name", "name", "raise_error('lost') as value", "active", "seq", "written_at"))
    with pytest.raises(Exception, match="lost"):
        write_attributes(ReportBuild(broken), scratch)
    assert rows_of(published(spark, scratch, "attributes", ATTRIBUTES_SCHEMA)) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(collated_report, COLLATED_REPORT_SQL), (typed_attributes, TYPED_ATTRIBUTES_SQL),
                                        (strict_report_run, STRICT_REPORT_RUN_SQL)])
def test_queries_equal_their_sql(spark, data_root, folder, query, sql):
    got = query(spark, f"{data_root}/{folder}")
    columns, expected = duck_rows(f"{data_root}/{folder}", sql)
    assert got.columns == columns and rows_of(got) == expected
