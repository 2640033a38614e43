"""Queries on CSV backups and legacy workbook tabs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.analytics.audits import reconcile
from docketry.operators.derive import derive_columns
from docketry.operators.joins import salted_join
from docketry.operators.notes import NOTES
from docketry.plans import backfill, daily
from docketry.plans.ingest import ALL_CASES
from docketry.queries.inputs import create_store_from_sheet
from docketry.queries.settings import RUN_DATE
from docketry.schema import CASE_COLUMNS, FILE_NOTE_COLUMNS, FLAG_COLUMNS, TABLE_COLUMNS
from docketry.scratch import new_scratch_path
from docketry.sources import backups, workbook
from docketry.sources.store import TableStore
from docketry.sources.tables import read_table


def _read_workbook(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "old_tabs"), read_table(
        spark, data_dir, "old_tab_rows"
    )


def read_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV backups into one table of string values, parsing each file with its own header."""
    rows = backups.parse_backup_rows(read_table(spark, data_dir, "backup_files"))
    note_columns = [col(NOTES)[name].alias(name) for name in FILE_NOTE_COLUMNS]
    return rows.select(
        "file_name", "line_no", *CASE_COLUMNS, *FLAG_COLUMNS, *note_columns
    )


def backup_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backup's layout, note columns and valid row count for review before a replay."""
    return backups.audit_layouts(read_table(spark, data_dir, "backup_files"))


def write_docket_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the eviction records as CSV per docket, then read the files back and summarize them."""
    cases = derive_columns(read_table(spark, data_dir, "case_records"))
    return backups.summarize_docket_backups(
        backups.read_backups(
            daily.publish_backups(cases, new_scratch_path(spark, "backups"))
        )
    )


def replay_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the case table from the CSV backups alone, and return it."""
    snapshot = backfill.replay_files(
        read_table(spark, data_dir, "backup_files"),
        new_scratch_path(spark, "store"),
        RUN_DATE,
    )
    return snapshot.read(ALL_CASES).select(*TABLE_COLUMNS)


def replay_backups_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV backups and their notes into the sheet with recomputed flags, and return the case table."""
    files = read_table(spark, data_dir, "backup_files")
    snapshot = backfill.upload_files(
        files, create_store_from_sheet(spark, data_dir), RUN_DATE
    )
    return snapshot.read(ALL_CASES).select(*TABLE_COLUMNS, *FILE_NOTE_COLUMNS)


def old_tab_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which legacy workbook tabs can be consolidated and why the others are rejected."""
    return workbook.validate_tabs(*_read_workbook(spark, data_dir))


def consolidate_old_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the valid tabs into one row per eviction case, and return that table."""
    snapshot = backfill.consolidate_tabs(
        *_read_workbook(spark, data_dir), new_scratch_path(spark, "workbook")
    )
    return snapshot.read(backfill.CONSOLIDATED_CASES).select(
        *TABLE_COLUMNS, *FILE_NOTE_COLUMNS
    )


def backfill_existing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sheet from the backups and legacy tabs, and return the case table with each case's source."""
    store = TableStore(spark, create_store_from_sheet(spark, data_dir))
    files = read_table(spark, data_dir, "backup_files")
    snapshot = backfill.backfill_store(
        store, "archive", RUN_DATE, files, _read_workbook(spark, data_dir)
    )
    cases = snapshot.read(ALL_CASES)
    sources = snapshot.read(backfill.BACKFILL_SOURCES)
    cases_with_source = salted_join(
        cases, sources, ["case_number"], spread_by=["row_id"]
    )
    return cases_with_source.select(
        "row_id", *TABLE_COLUMNS, *FILE_NOTE_COLUMNS, sources["latest_source"]
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether new records, backups or legacy tabs would add each case to the sheet or give it a later hearing."""
    tabs, rows = _read_workbook(spark, data_dir)
    valid_tabs = workbook.filter_valid_tabs(tabs, workbook.validate_tabs(tabs, rows))
    return reconcile(
        read_table(spark, data_dir, "stored_cases"),
        num_records=read_table(spark, data_dir, "case_records"),
        num_backup_rows=backups.parse_backup_rows(
            read_table(spark, data_dir, "backup_files")
        ),
        num_tab_rows=workbook.map_cells_to_columns(
            valid_tabs, rows, workbook.REQUIRED_COLUMNS
        ),
    )
