"""Jobs read and move their rows no more often than their results need."""

from tessera.sources.tables import read_sources


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_late_rows_are_found_in_place(spark, data_root):
    from tessera.plans.timeline import late_metadata
    assert "Exchange" not in plan(late_metadata(spark, f"{data_root}/sf0.001"))


def test_conflicts_read_the_values_once(spark, data_root):
    from tessera.plans.report_queries import cell_conflicts
    assert plan(cell_conflicts(spark, f"{data_root}/sf0.001")).count("value:string") == 1


def test_appending_reads_new_writes_once(spark, data_root):
    from tessera.plans.append import append_writes
    from tessera.plans.build import ReportBuild
    sources = read_sources(spark, f"{data_root}/sf0.001")
    nothing = ReportBuild(sources.with_tables(file_metadata=sources.file_metadata.where("false")))
    report, _ = append_writes(nothing.report, nothing.catalog, sources)
    assert "name:string,value:string" not in plan(report)


def test_run_slots_convert_the_time_of_a_write_once(spark, data_root):
    from tessera.plans.timeline import slot_counts
    text = plan(slot_counts(read_sources(spark, f"{data_root}/sf0.001").file_metadata))
    assert text.count("from_utc_timestamp(") == 1 and "convert_timezone(" not in text


def test_accuracy_keeps_only_values_that_may_differ(spark):
    from tessera.plans.accuracy import differing_facts
    # Made-up slots, as numbers: file 1 has a late write of x, file 2 only writes on time, file 3 changes its code's first row.
    writes = spark.createDataFrame([("T", 1, "x", 1, "a", 1, 2), ("T", 1, "x", 2, "b", 3, 3), ("T", 1, "y", 3, "c", 1, 1),
                                    ("T", 2, "x", 4, "d", 1, 1), ("T", 3, "y", 5, "e", 1, 1)],
                                   "tenant string, file_id long, variable string, seq long, value string, due_slot int, reported_slot int")
    described = spark.createDataFrame([("T", 1, "A", "x"), ("T", 1, "A", None), ("T", 2, "B", None), ("T", 3, "C", None)],
                                      "tenant string, file_id long, code string, late_variable string")
    first_rows = spark.createDataFrame([("T", "C", 1, False)], "tenant string, code string, slot int, same boolean")
    got = differing_facts(writes, described, first_rows).select("code", "variable", "win.value").collect()
    assert sorted(tuple(r) for r in got) == [("A", "x", "a"), ("A", "x", "b"), ("C", "y", "e")]
