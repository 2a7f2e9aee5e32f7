"""A stored report brought up to date, against one built from all metadata."""

from pyspark.sql import functions as F

from tessera.plans.append import append_writes
from tessera.plans.build import ReportBuild
from tests.helpers import make_sources, random_sources, rows_of


def _part(sources, condition):
    return sources.with_tables(file_metadata=sources.file_metadata.where(condition))


def test_report_appended_twice_equals_a_rebuild(spark):
    for seed in range(3):
        sources = random_sources(spark, seed)
        # The group F comes first in the catalog and holds only late attributes.
        late = F.when((F.col("seq") > 120) & (F.col("seq") % 3 == 0), "F").otherwise(F.col("group_name"))
        sources = sources.with_tables(file_metadata=sources.file_metadata.withColumn("group_name", late))
        before = ReportBuild(_part(sources, "seq <= 15"))
        report, catalog = before.report.checkpoint(), before.catalog.checkpoint()
        for part in ("seq > 15 and seq <= 130", "seq > 130"):
            report, catalog = append_writes(report, catalog, _part(sources, part))
            report, catalog = report.checkpoint(), catalog.checkpoint()
        rebuilt = ReportBuild(sources)
        assert rows_of(catalog) == rows_of(rebuilt.catalog)
        assert rows_of(report) == rows_of(rebuilt.report)


def test_nothing_new_and_nothing_stored(spark):
    sources, empty = random_sources(spark, 1), make_sources(spark)
    whole, nothing = ReportBuild(sources), ReportBuild(empty)
    same, _ = append_writes(whole.report, whole.catalog, _part(sources, "false"))
    assert rows_of(same) == rows_of(whole.report)
    first, _ = append_writes(nothing.report, nothing.catalog, sources)
    assert rows_of(first) == rows_of(whole.report)
