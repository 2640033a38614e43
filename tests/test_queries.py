"""Validate every built-in query that has an exact result against its reference SQL."""

import importlib
import importlib.util
from pathlib import Path

import pytest

from docketry.queries.catalog import QUERIES
from docketry.schema import INPUT_SCHEMAS
from tests.support.builders import write_table
from tests.support.odd_tables import write_edge_case_tables
from tests.support.results import (
    to_multiset,
    get_physical_plan,
    recorded_plans,
    run_duckdb_sql,
)

REFERENCE_SQL = {
    name: getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if importlib.util.find_spec(f"{query.__module__}_sql")
}

# Together these queries cover every page and file type. Only the sample data has the real-world formats.
SAMPLE_DATA_QUERIES = (
    "daily_docket_run",
    "docket_lines",
    "case_page_records",
    "case_page_failures",
    "read_backup_files",
    "consolidate_old_tabs",
    "county_docket_cells",
    "county_cases_with_parties",
    "action_outcome_flags",
    "landlord_name_clusters",
    "docket_dispositions",
    "sync_edited_sheet",
)

# These queries iterate, sample, fit models or read back their own output, all of which can fail on empty input.
EMPTY_TABLE_QUERIES = (
    "daily_docket_run",
    "ingest_batches_in_turn",
    "first_load_sorted",
    "export_case_sheet",
    "write_docket_backups",
    "replay_backup_files",
    "backfill_existing_store",
    "sync_edited_sheet",
    "regional_case_table",
    "county_docket_upsert",
    "county_payload_export",
    "household_case_groups",
    "stream_monthly_totals",
    "eviction_risk_scores",
    "landlord_segments",
    "tenant_record_linkage",
)


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_data, as_if_large, name):
    with recorded_plans() as plans:
        result_df = QUERIES[name](spark, str(odd_data))
        expected = run_duckdb_sql(REFERENCE_SQL[name], odd_data)
    assert expected.num_rows > 0
    assert to_multiset(result_df) == to_multiset(expected)
    plan = "".join([*plans, get_physical_plan(result_df)])
    assert not [
        operator
        for operator in ("Python", "CartesianProduct", "NestedLoopJoin")
        if operator in plan
    ]


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_reference_sql_on_sample_data(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    assert to_multiset(QUERIES[name](spark, str(data_dir))) == to_multiset(
        run_duckdb_sql(REFERENCE_SQL[name], data_dir)
    )


@pytest.mark.parametrize("name", EMPTY_TABLE_QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    for table in INPUT_SCHEMAS:
        write_table(tmp_path, table, [])
    assert QUERIES[name](spark, str(tmp_path)).count() == 0


def test_reports_use_predicate_pushdown_and_column_pruning(spark, odd_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    scan = get_physical_plan(QUERIES["weekly_trend"](spark, str(odd_data))).split(
        "FileScan"
    )[1]
    assert "EqualTo(case_type,FED)" in scan
    assert "action_history" not in scan and "plaintiff" not in scan


def test_top_filers_applies_window_group_limit_before_shuffle(spark, odd_data):
    plan = get_physical_plan(QUERIES["top_filers_by_month"](spark, str(odd_data)))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_docs_list_every_query_with_its_columns(odd_data):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    entries = {name: f"- `{name}`: {query.__doc__}" for name, query in QUERIES.items()}
    assert [line for line in docs.splitlines() if line.startswith("- ")] == list(
        entries.values()
    )
    for name, sql in REFERENCE_SQL.items():
        assert (
            f"{entries[name]}\n  - `{', '.join(run_duckdb_sql(sql, odd_data).column_names)}`"
            in docs
        )
