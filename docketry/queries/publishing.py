"""Queries that merge records into a store and return the published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, size

from docketry.operators.derive import derive_columns, get_flagged_hearings
from docketry.operators.joins import split_by_key_bitmap, salted_join
from docketry.operators.merge import preview_merge
from docketry.operators.totals import union_totals
from docketry.plans import daily, ingest, sync
from docketry.queries.inputs import create_store_from_sheet
from docketry.queries.settings import DOCKETS
from docketry.schema import FILE_NOTE_COLUMNS, FLAG_COLUMNS, HEARING_KEY, TABLE_COLUMNS
from docketry.scratch import new_scratch_path
from docketry.sources.sheet import load_sheet
from docketry.sources.store import Snapshot
from docketry.sources.tables import read_table


def _load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_flagged_hearings(read_table(spark, data_dir, "case_records"))


def _ingest_single_batch(spark: SparkSession, data_dir: str) -> Snapshot:
    return ingest.ingest_batch(
        _load_batch(spark, data_dir),
        create_store_from_sheet(spark, data_dir),
        batch_id="case_records",
    )


def daily_docket_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the run's dockets, back them up, merge them into the sheet, and return the published case table."""
    pages = read_table(spark, data_dir, "docket_pages"), read_table(
        spark, data_dir, "case_pages"
    )
    published = daily.run_daily(
        *pages, DOCKETS, create_store_from_sheet(spark, data_dir)
    )
    return published.read(ingest.ALL_CASES).drop("row_id")


def ingest_batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scraped records into the sheet as one batch, and return the published case table."""
    return _ingest_single_batch(spark, data_dir).read(ingest.ALL_CASES).drop("row_id")


def published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scraped records into the sheet as one batch, and return the published weekly and monthly totals."""
    published = _ingest_single_batch(spark, data_dir)
    return union_totals(
        published.read(ingest.WEEKLY_TOTALS), published.read(ingest.MONTHLY_TOTALS)
    )


def ingest_batches_in_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and publish the scraped batches sequentially, and return the final case table."""
    published = ingest.ingest_batches_sequentially(
        _load_batch(spark, data_dir), create_store_from_sheet(spark, data_dir)
    )
    return published.read(ingest.ALL_CASES).drop("row_id")


def first_load_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped records into a new store without merging, and return each with its row number."""
    batch = derive_columns(read_table(spark, data_dir, "case_records"))
    published = ingest.run_initial_load(
        batch, new_scratch_path(spark, "store"), batch_id="case_records"
    )
    return published.select(
        "record_id", "sheet_row", *HEARING_KEY, *FLAG_COLUMNS, "num_hearings"
    )


def batch_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates from merging the scraped records into the sheet. Nothing is written."""
    return preview_merge(
        load_sheet(read_table(spark, data_dir, "stored_cases")),
        _load_batch(spark, data_dir),
    )


def sync_edited_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync sheet edits into a store that has since ingested a batch, and return the case table with any conflicts."""
    sheets = read_table(spark, data_dir, "stored_cases"), read_table(
        spark, data_dir, "edited_cases"
    )
    published = sync.sync_sheet(
        *sheets,
        _ingest_single_batch(spark, data_dir).location,
        download_id="edited_cases"
    )
    columns = ["row_id", *TABLE_COLUMNS, *FILE_NOTE_COLUMNS]
    cases = published.read(ingest.ALL_CASES).select(columns)
    report = published.read(sync.SYNC_REPORT)
    candidates, unmatched = split_by_key_bitmap(
        cases, report.filter(size("conflicts") > 0), ["case_number"]
    )
    joined = salted_join(
        candidates, report, ["case_number"], spread_by=["row_id"], how="left"
    )
    all_cases = joined.unionByName(unmatched, allowMissingColumns=True)
    return all_cases.select(*columns, coalesce("conflicts", array()).alias("conflicts"))
