"""Queries that run a streaming job over all available input files and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.scratch import new_scratch_path
from docketry.sources.store import Snapshot
from docketry.sources.tables import read_table_stream
from docketry.streaming import actions, cases, pages


def _run_available_now(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *tables: str
) -> Snapshot:
    output_path = new_scratch_path(spark, "stream")
    job(
        *[read_table_stream(spark, data_dir, name) for name in tables], output_path
    ).awaitTermination()
    return Snapshot(spark, output_path)


def stream_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming records into the case table, handling late and out-of-order data."""
    return cases.read_case_table(
        _run_available_now(spark, data_dir, cases.keep_case_table, "case_records")
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly totals from streaming records, retracting a continued case from its previous month."""
    return _run_available_now(
        spark, data_dir, cases.keep_monthly_totals, "case_records"
    ).read(cases.MONTHLY_TOTALS)


def stream_weekly_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct eviction hearings per week and room from a stream that contains duplicates."""
    return _run_available_now(
        spark, data_dir, cases.keep_weekly_hearings, "case_records"
    ).read(cases.WEEKLY_HEARINGS)


def stream_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each case's outcome flags from a stream of court actions."""
    return _run_available_now(
        spark, data_dir, actions.keep_case_flags, "case_actions"
    ).read(actions.CASE_FLAGS)


def stream_writ_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per writ of restitution, raised when a scrape first shows it."""
    return _run_available_now(
        spark, data_dir, actions.raise_writ_alerts, "case_actions"
    ).read(actions.WRIT_ALERTS)


def stream_case_page_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse eviction records from a stream of case pages, routing failed pages to an error table."""
    return _run_available_now(
        spark, data_dir, pages.take_in_case_pages, "case_pages"
    ).read(pages.ACCEPTED_RECORDS)


def stream_docket_page_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join docket pages to the case pages they list, regardless of arrival order."""
    return _run_available_now(
        spark, data_dir, pages.match_pages, "docket_pages", "case_pages"
    ).read(pages.PAGE_PAIRS)
