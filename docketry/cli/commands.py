"""CLI commands, one per function. Parameters after ``spark`` become options, and the docstring is the help text."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.analytics import caseload, forecast
from docketry.operators import derive, terminal
from docketry.operators.dockets import DocketRange
from docketry.plans import (
    backfill,
    counties,
    daily,
    exports,
    housekeeping,
    ingest,
    scoring,
    sync,
)
from docketry.queries.catalog import QUERIES
from docketry.queries.inputs import load_sheet_cases
from docketry.sources.backups import read_whole_files
from docketry.sources.csv_files import read_csv
from docketry.sources.sheet import read_sheet
from docketry.sources.store import Snapshot, TableStore
from docketry.sources.tables import read_table, read_table_stream
from docketry.streaming import actions, cases, pages

# Maps each streaming job name to its start function and source tables.
STREAMS = {
    "cases": (cases.keep_case_table, "case_records"),
    "monthly-totals": (cases.keep_monthly_totals, "case_records"),
    "weekly-hearings": (cases.keep_weekly_hearings, "case_records"),
    "case-flags": (actions.keep_case_flags, "case_actions"),
    "writ-alerts": (actions.raise_writ_alerts, "case_actions"),
    "page-intake": (pages.take_in_case_pages, "case_pages"),
    "page-pairs": (pages.match_pages, "docket_pages", "case_pages"),
}


def _read_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in names]


def daily_run(
    spark: SparkSession,
    tables: str,
    store: str,
    first_date: date,
    last_date: date,
    rooms: list[str],
) -> Snapshot:
    """Parse the pages of a range of dockets, back up their eviction records and merge them into the store."""
    docket_range = DocketRange(first_date, last_date, rooms)
    return daily.run_daily(
        *_read_tables(spark, tables, "docket_pages", "case_pages"), docket_range, store
    )


def scrape(
    spark: SparkSession,
    tables: str,
    store: str,
    first_date: date,
    last_date: date,
    rooms: list[str],
) -> Snapshot:
    """Publish the eviction records of a range of dockets without merging them."""
    docket_range = DocketRange(first_date, last_date, rooms)
    return daily.publish_scrape(
        *_read_tables(spark, tables, "docket_pages", "case_pages"), docket_range, store
    )


def import_sheet(spark: SparkSession, csv: str, store: str, batch_id: str) -> Snapshot:
    """Overwrite the store's case table with a CSV export of the case sheet."""
    return ingest.import_sheet(read_sheet(spark, csv), store, batch_id)


def import_notes(spark: SparkSession, csv: str, store: str, batch_id: str) -> Snapshot:
    """Import only the notes and new cases from a CSV export of the case sheet."""
    return ingest.import_notes(read_sheet(spark, csv), store, batch_id)


def sync_sheet(
    spark: SparkSession, handed_out: str, csv: str, store: str, batch_id: str
) -> Snapshot:
    """Apply the notes, corrections, deletions and new cases from an edited sheet to the store."""
    return sync.sync_sheet(
        read_sheet(spark, handed_out), read_sheet(spark, csv), store, batch_id
    )


def export_sheet(spark: SparkSession, store: str) -> str:
    """Export the store's case table and its totals as CSV sheets, and print the output folder for the cases."""
    return ingest.export_sheet(spark, store)


def first_load(spark: SparkSession, tables: str, store: str, batch_id: str) -> Snapshot:
    """Run the initial load of a store, using the scraped records as is."""
    ingest.run_initial_load(
        derive.derive_columns(read_table(spark, tables, "case_records")),
        store,
        batch_id,
    )
    return Snapshot(spark, store)


def merge(spark: SparkSession, tables: str, store: str, batch_id: str) -> Snapshot:
    """Merge the scraped records into the store as one batch."""
    return ingest.ingest_batch(
        derive.get_flagged_hearings(read_table(spark, tables, "case_records")),
        store,
        batch_id,
    )


def merge_in_turn(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Sequentially merge each batch of scraped records that has not been ingested yet."""
    return ingest.ingest_batches_sequentially(
        derive.get_flagged_hearings(read_table(spark, tables, "case_records")), store
    )


def back_up(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Write the scraped eviction records as one CSV backup per docket."""
    return daily.publish_backups(
        derive.derive_columns(read_table(spark, tables, "case_records")), store
    )


def replay(
    spark: SparkSession, folder: str, pattern: str, store: str, run_date: date
) -> Snapshot:
    """Rebuild a case table from a folder of CSV backups."""
    return backfill.replay_folder(spark, folder, store, run_date, pattern)


def upload(
    spark: SparkSession,
    folder: str,
    pattern: str,
    skip: list[str],
    keep_saved_flags: bool,
    store: str,
    run_date: date,
) -> Snapshot:
    """Merge a folder of CSV files and their notes into the store, recomputing their flags by default."""
    return backfill.upload_folder(
        spark, folder, store, run_date, skip, pattern, keep_saved_flags=keep_saved_flags
    )


def consolidate(
    spark: SparkSession, tables: str, store: str, ignore_titles: list[str]
) -> Snapshot:
    """Consolidate the tabs of a legacy workbook into one row per eviction case."""
    return backfill.consolidate_tabs(
        *_read_tables(spark, tables, "old_tabs", "old_tab_rows"), store, ignore_titles
    )


def backfill_store(
    spark: SparkSession,
    backups: str | None,
    workbook: str | None,
    store: str,
    batch_id: str,
    run_date: date,
) -> Snapshot:
    """Backfill the store's case table from CSV backups, a legacy workbook or both."""
    backup_files = read_whole_files(spark, backups) if backups else None
    workbook_dfs = (
        tuple(_read_tables(spark, workbook, "old_tabs", "old_tab_rows"))
        if workbook
        else None
    )
    return backfill.backfill_store(
        TableStore(spark, store), batch_id, run_date, backup_files, workbook_dfs
    )


def region(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Publish the eviction cases of the city and all counties as one table."""
    page_dfs = _read_tables(spark, tables, "county_pages", "terminal_pages")
    return counties.publish_region(load_sheet_cases(spark, tables), *page_dfs, store)


def county_docket(
    spark: SparkSession, tables: str, store: str, county: str | None
) -> Snapshot:
    """Publish the eviction cases from the docket pages of one county or all counties."""
    return counties.publish_county_docket(
        read_table(spark, tables, "county_pages"), store, county
    )


def county_upsert(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Upsert each county's cases from new docket pages into the store."""
    return counties.upsert_county_cases(
        read_table(spark, tables, "county_pages"), store
    )


def terminal_requests(spark: SparkSession, csv: str, tables: str) -> DataFrame:
    """List the pending terminal lookups for the case_number column of a CSV file."""
    return terminal.build_lookup_requests(
        read_csv(spark, csv), read_table(spark, tables, "terminal_pages")
    )


def terminal_parties(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Publish the parties of each case that was looked up in the state's terminal."""
    return counties.publish_terminal_parties(
        read_table(spark, tables, "terminal_pages"), store
    )


def export_records(spark: SparkSession, tables: str, store: str, size: int) -> Snapshot:
    """Export the eviction records as JSON request payloads."""
    return exports.export_records(
        read_table(spark, tables, "case_records"), store, size
    )


def export_counties(
    spark: SparkSession, tables: str, store: str, size: int
) -> Snapshot:
    """Export each county's eviction docket as JSON request payloads for its endpoint."""
    return exports.export_county_dockets(
        *_read_tables(spark, tables, "county_pages", "counties"), store, size
    )


def archive(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Copy only the eviction case pages to an archive."""
    return housekeeping.archive_eviction_pages(
        read_table(spark, tables, "case_pages"), store
    )


def quarantine(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Quarantine the case pages that produce no record, with the failure reason."""
    return housekeeping.quarantine_failed_pages(
        read_table(spark, tables, "case_pages"), store
    )


def compact_actions(spark: SparkSession, tables: str, store: str) -> Snapshot:
    """Deduplicate and publish the action log."""
    return housekeeping.compact_action_log(
        read_table(spark, tables, "case_actions"), store
    )


def train_risk(
    spark: SparkSession, tables: str, store: str, model: str, as_of: date
) -> Snapshot:
    """Train the risk model on cases heard before the as-of date, save it and score the later cases."""
    return scoring.train_and_score(load_sheet_cases(spark, tables), as_of, model, store)


def score_risk(
    spark: SparkSession, tables: str, store: str, model: str, as_of: date
) -> Snapshot:
    """Use a saved model to score the cases with a hearing on or after the as-of date."""
    upcoming_cases = load_sheet_cases(spark, tables).filter(
        col("hearing_date") >= as_of
    )
    return scoring.publish_scores(PipelineModel.load(model), upcoming_cases, store)


def outreach(spark: SparkSession, tables: str, as_of: date) -> DataFrame:
    """List the tenants with a hearing on or after the as-of date who have no attorney and no outreach note."""
    return caseload.build_outreach_list(load_sheet_cases(spark, tables), as_of)


def forecast_hearings(
    spark: SparkSession, tables: str, as_of: date, rooms: list[str]
) -> DataFrame:
    """Forecast weekly hearings per room for the quarter starting on the as-of date (a Monday)."""
    return forecast.forecast_hearings(
        read_table(spark, tables, "case_records"), as_of, rooms=rooms
    )


def stream(
    spark: SparkSession,
    job: str,
    tables: str,
    store: str,
    every: str | None,
    files_per_increment: int | None,
) -> Snapshot:
    """Run a streaming job that updates a table as new files arrive."""
    start_query, *table_names = STREAMS[job]
    start_query(
        *[
            read_table_stream(spark, tables, name, files_per_increment)
            for name in table_names
        ],
        store,
        every
    ).awaitTermination()
    return Snapshot(spark, store)


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined query."""
    return QUERIES[name](spark, tables)


def show(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read a published table, excluding internal (underscore-prefixed) columns."""
    df = TableStore(spark, store).read(table)
    return df.drop(*[name for name in df.columns if name.startswith("_")])


def superseded(spark: SparkSession, store: str) -> str:
    """List the folders of a store that no published table uses any more."""
    return "\n".join(TableStore(spark, store).superseded_folders())
