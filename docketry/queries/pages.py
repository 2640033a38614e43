"""Queries on the city court's docket and case pages, and on fetch status for all page types."""

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.requests import REQUEST_FIELDS
from docketry.operators import case_pages, dockets, fetches
from docketry.plans import daily, housekeeping
from docketry.queries.settings import DOCKETS
from docketry.schema import TABLE_COLUMNS
from docketry.scratch import new_scratch_path
from docketry.sources.tables import read_table


def docket_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return docket fetch coverage for every date and courtroom in the run."""
    return dockets.compute_docket_coverage(
        read_table(spark, data_dir, "docket_pages"), DOCKETS
    )


def docket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the docket pages into one row per listed party."""
    lines = dockets.docket_lines(read_table(spark, data_dir, "docket_pages"))
    return lines.select(
        "page_id", "line_no", "hearing_date", "room", *dockets.LINE_CLASSES
    )


def case_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build case page requests from the dockets, each with the ID of its latest fetched page."""
    requests = dockets.build_case_requests(read_table(spark, data_dir, "docket_pages"))
    return dockets.with_latest_page_id(
        requests, read_table(spark, data_dir, "case_pages")
    )


def case_page_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, type and total from each case page's status table."""
    return case_pages.extract_status_values(read_table(spark, data_dir, "case_pages"))


def case_page_party_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the party rows from all case pages."""
    return case_pages.extract_party_rows(read_table(spark, data_dir, "case_pages"))


def case_page_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the court action rows from all case pages."""
    return case_pages.extract_action_rows(read_table(spark, data_dir, "case_pages"))


def case_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per successfully parsed case page, regardless of case type."""
    return case_pages.select_case_records(
        case_pages.parse_pages(read_table(spark, data_dir, "case_pages"))
    )


def case_page_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine case pages that fail to parse and return them with the failure reason."""
    pages = read_table(spark, data_dir, "case_pages")
    return housekeeping.quarantine_failed_pages(
        pages, new_scratch_path(spark, "quarantine")
    ).read(housekeeping.QUARANTINE)


def archive_eviction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only eviction case pages, and count archived and excluded pages per scrape date."""
    pages = read_table(spark, data_dir, "case_pages")
    published = housekeeping.archive_eviction_pages(
        pages, new_scratch_path(spark, "archive")
    )
    return housekeeping.summarize_archive(pages, published.read(housekeeping.ARCHIVE))


def scrape_docket_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the run's eviction records with outcome flags; invalid pages go to an error table."""
    pages = read_table(spark, data_dir, "docket_pages"), read_table(
        spark, data_dir, "case_pages"
    )
    published = daily.publish_scrape(*pages, DOCKETS, new_scratch_path(spark, "scrape"))
    return published.read(daily.SCRAPED_CASES).select(*TABLE_COLUMNS)


def docket_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hearings by courtroom, month and disposition (held, continued, vacated or not yet recorded)."""
    return dockets.summarize_dispositions(read_table(spark, data_dir, "docket_pages"))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose latest fetch failed, across all page types."""
    return fetches.find_failed_requests(
        **{name: read_table(spark, data_dir, name) for name in REQUEST_FIELDS}
    )


def page_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the courts' HTML table headers to detect schema drift before it leaves a column empty."""
    table_names = ("case_pages", "county_pages", "terminal_pages")
    return fetches.audit_table_layouts(
        *[read_table(spark, data_dir, name) for name in table_names]
    )
