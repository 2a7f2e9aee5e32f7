"""Each query against the SQL that states what it returns, over the test tables."""

import pytest

from tessera.plans import audits as au
from tessera.plans import changes as ch
from tessera.plans import report_queries as rq
from tessera.plans import runs as rn
from tessera.plans import timeline as tl
from tessera.sinks import files as fl
from tessera.sinks import sheet as sh
from tessera.sources import snapshot as sn
from tests.helpers import duck_rows, rows_of

CASES = {
    "filter_active_files": (rq.filter_active_files, rq.FILTER_ACTIVE_FILES_SQL),
    "filter_active_metadata": (rq.filter_active_metadata, rq.FILTER_ACTIVE_METADATA_SQL),
    "join_classification": (rq.join_classification, rq.JOIN_CLASSIFICATION_SQL),
    "join_applicant": (rq.join_applicant, rq.JOIN_APPLICANT_SQL),
    "join_metadata": (rq.join_metadata, rq.JOIN_METADATA_SQL),
    "project_facts": (rq.project_facts, rq.PROJECT_FACTS_SQL),
    "distinct_attributes": (rq.distinct_attributes, rq.DISTINCT_ATTRIBUTES_SQL),
    "number_catalog": (rq.number_catalog, rq.NUMBER_CATALOG_SQL),
    "lookup_first_variable": (rq.lookup_first_variable, rq.LOOKUP_FIRST_VARIABLE_SQL),
    "shadowed_columns": (rq.shadowed_columns, rq.SHADOWED_COLUMNS_SQL),
    "alias_collisions": (rq.alias_collisions, rq.ALIAS_COLLISIONS_SQL),
    "ordered_header": (rq.ordered_header, rq.ORDERED_HEADER_SQL),
    "case_insensitive_catalog": (rq.case_insensitive_catalog, rq.CASE_INSENSITIVE_CATALOG_SQL),
    "distinct_layout": (rq.distinct_layout, rq.DISTINCT_LAYOUT_SQL),
    "lookup_first_record": (rq.lookup_first_record, rq.LOOKUP_FIRST_RECORD_SQL),
    "blank_layout_rows": (rq.blank_layout_rows, rq.BLANK_LAYOUT_ROWS_SQL),
    "code_variants": (rq.code_variants, rq.CODE_VARIANTS_SQL),
    "format_creation_date": (rq.format_creation_date, rq.FORMAT_CREATION_DATE_SQL),
    "last_write_wins": (rq.last_write_wins, rq.LAST_WRITE_WINS_SQL),
    "cell_provenance": (rq.cell_provenance, rq.CELL_PROVENANCE_SQL),
    "match_group_report": (rq.match_group_report, rq.MATCH_GROUP_REPORT_SQL),
    "cell_conflicts": (rq.cell_conflicts, rq.CELL_CONFLICTS_SQL),
    "attribute_map": (rq.attribute_map, rq.ATTRIBUTE_MAP_SQL),
    "report_values": (rq.report_values, rq.REPORT_VALUES_SQL),
    "filter_known_variables": (rq.filter_known_variables, rq.FILTER_KNOWN_VARIABLES_SQL),
    "dense_grid": (rq.dense_grid, rq.DENSE_GRID_SQL),
    "pivot_dynamic": (rq.pivot_dynamic, rq.PIVOT_DYNAMIC_SQL),
    "validate_facts": (rq.validate_facts, rq.VALIDATE_FACTS_SQL),
    "eav_report": (rq.eav_report, rq.EAV_REPORT_SQL),
    "infer_cell_type": (rq.infer_cell_type, rq.INFER_CELL_TYPE_SQL),
    "to_report_timezone": (tl.to_report_timezone_query, tl.TO_REPORT_TIMEZONE_SQL),
    "assign_report_slot": (tl.assign_report_slot, tl.ASSIGN_REPORT_SLOT_SQL),
    "label_edition": (tl.label_edition, tl.LABEL_EDITION_SQL),
    "slot_arrival_counts": (tl.slot_arrival_counts, tl.SLOT_ARRIVAL_COUNTS_SQL),
    "late_metadata": (tl.late_metadata, tl.LATE_METADATA_SQL),
    "file_first_slot": (tl.file_first_slot, tl.FILE_FIRST_SLOT_SQL),
    "catalog_drift": (tl.catalog_drift, tl.CATALOG_DRIFT_SQL),
    "cells_as_of": (tl.cells_as_of, tl.CELLS_AS_OF_SQL),
    "report_changes_between": (tl.report_changes_between, tl.REPORT_CHANGES_BETWEEN_SQL),
    "lookback_report": (tl.lookback_report, tl.LOOKBACK_REPORT_SQL),
    "tenant_run_summary": (au.tenant_run_summary, au.TENANT_RUN_SUMMARY_SQL),
    "dropped_files": (au.dropped_files, au.DROPPED_FILES_SQL),
    "oversize_cells": (au.oversize_cells, au.OVERSIZE_CELLS_SQL),
    "column_type_profile": (au.column_type_profile, au.COLUMN_TYPE_PROFILE_SQL),
    "attribute_usage": (au.attribute_usage, au.ATTRIBUTE_USAGE_SQL),
    "hot_files": (au.hot_files, au.HOT_FILES_SQL),
    "hot_files_by_slot": (au.hot_files_by_slot, au.HOT_FILES_BY_SLOT_SQL),
    "apply_file_changes": (ch.apply_file_changes, ch.APPLY_FILE_CHANGES_SQL),
    "refresh_after_changes": (ch.refresh_after_changes, ch.REFRESH_AFTER_CHANGES_SQL),
    "snapshot_sources": (sn.snapshot_sources, sn.SNAPSHOT_SOURCES_SQL),
    "sheet_cells": (sh.sheet_cells, sh.SHEET_CELLS_SQL),
    "scheduled_report_run": (rn.scheduled_report_run, rn.SCHEDULED_REPORT_RUN_SQL),
    "report_file_name": (rn.report_file_name, rn.REPORT_FILE_NAME_SQL),
    "export_report_files": (fl.export_report_files, fl.EXPORT_REPORT_FILES_SQL),
}

# The report core, also checked on the table copy with nulls and repeats.
CORE = ["hot_files", "hot_files_by_slot", "attribute_usage", "project_facts", "number_catalog", "distinct_layout", "last_write_wins", "eav_report",
        "validate_facts", "tenant_run_summary", "dropped_files", "cell_conflicts",
        "report_values", "apply_file_changes", "late_metadata", "catalog_drift"]


def _check(spark, folder, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    assert rows_of(df) == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", CORE)
def test_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
