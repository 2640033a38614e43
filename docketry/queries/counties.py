"""Queries on other counties' dockets and on the state's public terminal."""

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics import timelines
from docketry.operators import county, terminal
from docketry.plans import counties, exports
from docketry.queries.inputs import load_sheet_cases
from docketry.scratch import new_scratch_path
from docketry.sources.tables import read_table


def county_docket_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per county docket cell, with its column header from the source page."""
    return county.extract_docket_cells(read_table(spark, data_dir, "county_pages"))


def county_fed_docket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one row per county page and eviction case; unparseable pages go to an error table."""
    published = counties.publish_county_docket(
        read_table(spark, data_dir, "county_pages"), new_scratch_path(spark, "county")
    )
    return published.read(counties.COUNTY_DOCKET)


def county_docket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert eviction cases from the county pages into the county case table and return it."""
    published = counties.upsert_county_cases(
        read_table(spark, data_dir, "county_pages"), new_scratch_path(spark, "county")
    )
    return counties.read_county_cases(published)


def county_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and continued eviction cases per county and week."""
    return county.summarize_weekly_cases(read_table(spark, data_dir, "county_pages"))


def county_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each county's eviction docket as JSON payloads for its endpoint and return the payloads."""
    inputs = read_table(spark, data_dir, "county_pages"), read_table(
        spark, data_dir, "counties"
    )
    return exports.export_county_dockets(
        *inputs, new_scratch_path(spark, "export")
    ).read(exports.PAYLOADS)


def terminal_case_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the plaintiff and defendant of each looked-up case; failed lookups go to an error table."""
    pages = read_table(spark, data_dir, "terminal_pages")
    return counties.publish_terminal_parties(
        pages, new_scratch_path(spark, "terminal")
    ).read(counties.CASE_PARTIES)


def county_cases_with_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich county eviction cases with their parties from the terminal and their lookup status."""
    docket = county.build_eviction_docket(read_table(spark, data_dir, "county_pages"))
    return terminal.with_terminal_parties(
        docket, read_table(spark, data_dir, "terminal_pages")
    )


def case_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse looked-up case numbers into county, year and serial, using both strict and lenient patterns."""
    pages = read_table(spark, data_dir, "terminal_pages")
    return terminal.parse_case_numbers(pages, read_table(spark, data_dir, "counties"))


def terminal_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminal lookup paths for county eviction cases whose parties have not been fetched yet."""
    cases = county.extract_eviction_rows(read_table(spark, data_dir, "county_pages"))
    return terminal.build_lookup_requests(
        cases, read_table(spark, data_dir, "terminal_pages")
    )


def county_days_to_hearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from complaint to first hearing per county and filing year."""
    dockets = read_table(spark, data_dir, "county_pages")
    return timelines.days_to_hearing(
        dockets, read_table(spark, data_dir, "terminal_pages")
    )


def regional_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish city and county eviction cases as one table, with case and court counts per landlord."""
    pages = read_table(spark, data_dir, "county_pages"), read_table(
        spark, data_dir, "terminal_pages"
    )
    published = counties.publish_region(
        load_sheet_cases(spark, data_dir), *pages, new_scratch_path(spark, "region")
    )
    return counties.read_region(published)
