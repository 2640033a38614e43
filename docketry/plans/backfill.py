"""Backfill a case table from historical CSV backups and workbook tabs."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, struct, when

from docketry.functions import cells, history
from docketry.functions.columns import named
from docketry.functions.text import null_to_empty, unless_blank
from docketry.operators.derive import (
    filter_eviction_hearings,
    with_calendar,
    with_outcome_flags,
)
from docketry.operators.joins import split_by_key_bitmap
from docketry.operators.latest import get_latest_values, recency_rank
from docketry.operators.merge import (
    IS_NEW,
    SOURCE,
    get_value_columns,
    aggregate_cases,
    reorder_columns,
    merge_sources,
    union_stored_and_new,
)
from docketry.operators.notes import NOTES, expand_notes
from docketry.plans.ingest import (
    ALL_CASES,
    upsert_cases,
    stored_cases,
    write_case_table,
)
from docketry.schema import CASE_COLUMNS, FLAG_COLUMNS
from docketry.scratch import checkpoint
from docketry.sources import backups, workbook
from docketry.sources.files import Location
from docketry.sources.store import Snapshot, TableStore, Transaction
from docketry.threads import run_concurrently

REPLAYED_FILES = "replayed_files"
REPLAYED_ROWS = "replayed_rows"
UPLOADED_FILES = "uploaded_files"
TAB_SCREENING = "tab_screening"
CONSOLIDATED_CASES = "consolidated_cases"
BACKFILL_SOURCES = "backfill_sources"

_FILE_ORDER = ("file_name", "line_no")


def _get_valid_rows(
    files: DataFrame, run_date: date | str, missing_as_blank: bool = False
) -> DataFrame:
    rows = filter_eviction_hearings(
        backups.parse_backup_rows(files, missing_as_blank=missing_as_blank)
    )
    is_scrape_date_missing = array_contains("missing_columns", "scraped_on")
    return rows.withColumn(
        "scraped_on",
        when(is_scrape_date_missing, str(run_date)).otherwise(col("scraped_on")),
    )


def _aggregate_cases_with_notes(rows: DataFrame, *tie_breakers: str) -> DataFrame:
    """Aggregate to one row per case, including note columns. Break date ties by ``tie_breakers``, then file order."""
    value_columns = [
        name for name in get_value_columns(rows) if name not in (*_FILE_ORDER, IS_NEW)
    ]
    return aggregate_cases(
        rows, value_columns, recency_rank(*tie_breakers, *_FILE_ORDER)
    )


def _with_flags(rows: DataFrame, keep_saved: bool) -> DataFrame:
    """Derive outcome flags. With ``keep_saved``, cast the saved flags instead for files with all six extra columns."""
    flags = history.outcome("action_history")
    if keep_saved:
        saved_flags = struct(*[cells.flag(name).alias(name) for name in FLAG_COLUMNS])
        flags = when(col("needs_derive"), flags).otherwise(saved_flags)
    return rows.withColumn("flags", flags).select(
        *_FILE_ORDER, *CASE_COLUMNS, "flags.*", NOTES
    )


def replay_files(files: DataFrame, location: str, run_date: date | str) -> Snapshot:
    """Rebuild the case table and its totals from CSV backups alone.

    Files with all six extra columns keep their saved flags, which may include manual corrections; otherwise
    flags are derived from the action history. A missing ``scraped_on`` column defaults to ``run_date``. Each file
    is parsed once into ``replayed_rows``. Cases in new files are rebuilt from all their rows in that table, so the
    result is independent of file arrival order and batching. Raises ``ValueError`` if the store contains cases
    from any other source, since a rebuild would lose them.
    """

    def append_and_read_all(new_rows: DataFrame, transaction: Transaction) -> DataFrame:
        transaction.append(REPLAYED_ROWS, new_rows)
        return expand_notes(transaction.read(REPLAYED_ROWS))

    def apply(new_files: DataFrame, transaction: Transaction) -> None:
        if transaction.applied or UPLOADED_FILES in transaction:
            raise ValueError(
                f"{location} holds cases that no replay brought; upload the files to it instead."
            )
        new_rows = _with_flags(_get_valid_rows(new_files, run_date), keep_saved=True)
        if REPLAYED_ROWS in transaction:
            new_rows = checkpoint(new_rows)
            # Bitmap false positives are harmless: all rows of such a case match, so it is rebuilt unchanged.
            affected_rows, _ = split_by_key_bitmap(
                append_and_read_all(new_rows, transaction), new_rows, ["case_number"]
            )
            upsert_cases(transaction, _aggregate_cases_with_notes(affected_rows))
        else:
            write_case_table(
                transaction,
                _aggregate_cases_with_notes(append_and_read_all(new_rows, transaction)),
            )

    return TableStore(files.sparkSession, location).apply_unseen(
        files, "file_name", REPLAYED_FILES, apply
    )


def upload_files(
    files: DataFrame,
    location: str,
    run_date: date | str,
    skip: Collection[str] = (),
    *,
    keep_saved_flags: bool = False,
) -> Snapshot:
    """Merge CSV files, except those named in ``skip``, into the case table. Each file name is processed only once.

    Flags are recomputed unless ``keep_saved_flags`` is set, which handles them as in ``replay_files``. Notes are
    aggregated like other value columns, giving one row per case with the latest value of each note column. An
    empty field overwrites an older value; a column missing from the file does not.
    """

    def apply(new_files: DataFrame, transaction: Transaction) -> None:
        flagged_rows = _with_flags(
            _get_valid_rows(new_files, run_date, missing_as_blank=True),
            keep_saved_flags,
        )
        new_rows = expand_notes(checkpoint(flagged_rows))
        rows = union_stored_and_new(stored_cases(transaction, like=new_rows), new_rows)
        write_case_table(
            transaction, _aggregate_cases_with_notes(rows, IS_NEW, "row_id")
        )

    selected_files = files.filter(~col("file_name").isin(list(skip)))
    return TableStore(files.sparkSession, location).apply_unseen(
        selected_files, "file_name", UPLOADED_FILES, apply
    )


def replay_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    run_date: date | str,
    pattern: str = "*.csv",
) -> Snapshot:
    """Run ``replay_files`` on the files in ``folder`` that match ``pattern``."""
    return replay_files(
        backups.read_whole_files(spark, folder, pattern), location, run_date
    )


def upload_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    run_date: date | str,
    skip: Collection[str] = (),
    pattern: str = "*.csv",
    *,
    keep_saved_flags: bool = False,
) -> Snapshot:
    """Run ``upload_files`` on the matching files in ``folder``, which may also point to a single file of any size."""
    is_single_file = Location(spark, str(folder)).is_file()
    files = (
        backups.read_file_in_chunks(spark, folder)
        if is_single_file
        else backups.read_whole_files(spark, folder, pattern)
    )
    return upload_files(
        files, location, run_date, skip, keep_saved_flags=keep_saved_flags
    )


def consolidate_tabs(
    tabs: DataFrame,
    rows: DataFrame,
    location: str,
    ignored_titles: Sequence[str] = workbook.IGNORED_TITLES,
    *,
    blanks_overwrite: bool = True,
) -> Snapshot:
    """Publish one row per eviction case in a workbook as ``consolidated_cases``.

    Each column takes its value from the case's latest row whose tab has that column, or the latest non-blank
    value if ``blanks_overwrite`` is false. Saved extra columns are recomputed, and any other named column
    is kept as a note. ``tab_screening`` records why a tab was skipped.
    """
    with TableStore(tabs.sparkSession, location).transaction() as transaction:
        hearings = _screen_tab_hearings(transaction, tabs, rows, ignored_titles)
        transaction.replace(
            CONSOLIDATED_CASES, _get_latest_tab_values(hearings, blanks_overwrite)
        )
    return transaction


def _screen_tab_hearings(
    transaction: Transaction,
    tabs: DataFrame,
    rows: DataFrame,
    ignored_titles: Sequence[str],
) -> DataFrame:
    """Write tab validation results to ``tab_screening`` and return the eviction rows from valid tabs."""
    transaction.replace(
        TAB_SCREENING, workbook.validate_tabs(tabs, rows, ignored_titles)
    )
    valid_tabs = workbook.filter_valid_tabs(tabs, transaction.read(TAB_SCREENING))
    return expand_notes(
        checkpoint(
            filter_eviction_hearings(
                workbook.map_cells_to_columns(valid_tabs, rows, CASE_COLUMNS)
            )
        )
    )


def _get_latest_tab_values(hearings: DataFrame, blanks_overwrite: bool) -> DataFrame:
    value_columns = [name for name in get_value_columns(hearings) if name != "tab_id"]
    if not blanks_overwrite:
        hearings = hearings.withColumns(
            {name: unless_blank(named(name)) for name in value_columns}
        )
    rank = struct("hearing_date", "tab_id", "row_id")
    cases = get_latest_values(
        hearings, ["case_number"], ["hearing_date", *value_columns], rank
    )
    filled_cases = cases.withColumns(
        {name: null_to_empty(named(name)) for name in value_columns}
    )
    return reorder_columns(
        with_outcome_flags(with_calendar(filled_cases)).withColumn(
            "num_hearings", lit(1).cast("long")
        )
    )


def backfill_store(
    store: TableStore,
    backfill_id: str,
    run_date: date | str,
    files: DataFrame | None = None,
    tabs: tuple[DataFrame, DataFrame] | None = None,
    ignored_titles: Sequence[str] = workbook.IGNORED_TITLES,
) -> Snapshot:
    """Backfill an existing case table from CSV ``files``, a workbook's ``tabs`` and their rows, or both.

    Files are read as in ``replay_files``, including saved flags, and tabs as in ``consolidate_tabs``. When dates
    tie, files take precedence over the table, and the table over tabs. Stored notes are preserved, and missing
    notes are filled from tabs and files. ``backfill_sources`` records the source of each case's latest row, and
    ``tab_screening`` records why a tab was skipped. Idempotent per ``backfill_id``.
    """
    if files is None and tabs is None:
        raise ValueError("Give CSV files, a workbook or both.")

    def apply(transaction: Transaction) -> None:
        def load_files() -> DataFrame:
            rows = expand_notes(
                checkpoint(
                    _with_flags(_get_valid_rows(files, run_date), keep_saved=True)
                )
            )
            return rows.withColumn(SOURCE, lit("backup"))

        def load_tabs() -> DataFrame:
            cases = _get_latest_tab_values(
                _screen_tab_hearings(transaction, *tabs, ignored_titles),
                blanks_overwrite=True,
            )
            return checkpoint(cases).withColumn(SOURCE, lit("tabs"))

        loaders = [
            loader
            for loader, source in ((load_files, files), (load_tabs, tabs))
            if source is not None
        ]
        cases = checkpoint(
            merge_sources(
                transaction.read(ALL_CASES), run_concurrently(*loaders), _FILE_ORDER
            )
        )
        run_concurrently(
            lambda: write_case_table(transaction, cases.drop(SOURCE)),
            lambda: transaction.replace(
                BACKFILL_SOURCES,
                cases.select(
                    "case_number", col(SOURCE).alias("latest_source")
                ).distinct(),
            ),
        )

    return store.apply_once(f"backfill:{backfill_id}", apply)
