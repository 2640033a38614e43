"""Jobs that process other counties' dockets and pages from the state's public terminal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from docketry.analytics.region import regional_cases
from docketry.functions.text import folder_name
from docketry.operators import county, terminal
from docketry.operators.latest import RANKS
from docketry.scratch import checkpoint
from docketry.sources.store import Snapshot, TableStore, Transaction

COUNTY_DOCKET = "county_docket"
COUNTY_PAGE_PROBLEMS = "county_page_problems"
COUNTY_CASES = "county_cases"
LOADED_PAGES = "loaded_pages"
CASE_PARTIES = "case_parties"
TERMINAL_PAGE_PROBLEMS = "terminal_page_problems"
REGIONAL_CASES = "regional_cases"

_PARTITION_COLUMN = "county_folder"


def publish_county_docket(
    pages: DataFrame, location: str, only_county: str | None = None
) -> Snapshot:
    """Publish eviction cases from docket pages and a report of unparseable pages, optionally for a single county."""
    if only_county is not None:
        pages = pages.filter(col("county") == only_county)
    tables = {
        COUNTY_DOCKET: county.build_eviction_docket(pages),
        COUNTY_PAGE_PROBLEMS: county.find_page_issues(pages),
    }
    return TableStore(pages.sparkSession, location).publish(tables)


def upsert_county_cases(pages: DataFrame, location: str) -> Snapshot:
    """Upsert each county's eviction cases from docket pages.

    Previously loaded pages are skipped without parsing, and only cases on new pages are written. The result
    is independent of page load order and batching.
    """

    def apply(new_pages: DataFrame, transaction: Transaction) -> None:
        states = county.merge_case_states(
            county.to_case_states(county.build_eviction_docket(new_pages))
        )
        if COUNTY_CASES in transaction:
            states = checkpoint(
                states.withColumn(_PARTITION_COLUMN, folder_name("county"))
            )
            states = county.merge_case_states(
                states.unionByName(transaction.lookup(COUNTY_CASES, states))
            )
        sorted_states = states.withColumn(
            _PARTITION_COLUMN, folder_name("county")
        ).orderBy(_PARTITION_COLUMN, "case_number")
        transaction.upsert(
            COUNTY_CASES,
            sorted_states,
            county.COUNTY_CASE_KEY,
            partition_by=[_PARTITION_COLUMN],
        )

    return TableStore(pages.sparkSession, location).apply_unseen(
        pages, "page_id", LOADED_PAGES, apply
    )


def read_county_cases(snapshot: Snapshot, only_county: str | None = None) -> DataFrame:
    """Read the stored county cases, using partition pruning when ``only_county`` is given."""
    cases = snapshot.read(COUNTY_CASES)
    if only_county is not None:
        cases = cases.filter(
            (col(_PARTITION_COLUMN) == folder_name(lit(only_county)))
            & (col("county") == only_county)
        )
    return cases.drop(_PARTITION_COLUMN, RANKS)


def publish_terminal_parties(pages: DataFrame, location: str) -> Snapshot:
    """Publish the parties from each state case lookup, and lookups with an invalid case number or no party table."""
    tables = {
        CASE_PARTIES: terminal.case_parties(pages),
        TERMINAL_PAGE_PROBLEMS: terminal.find_page_problems(pages),
    }
    return TableStore(pages.sparkSession, location).publish(tables)


def publish_region(
    city_cases: DataFrame,
    county_pages: DataFrame,
    terminal_pages: DataFrame,
    location: str,
) -> Snapshot:
    """Overwrite ``regional_cases`` with the eviction cases from all courts, partitioned by court and county."""
    cases = regional_cases(city_cases, county_pages, terminal_pages).withColumn(
        _PARTITION_COLUMN, folder_name("county")
    )
    with TableStore(city_cases.sparkSession, location).transaction() as transaction:
        transaction.replace(
            REGIONAL_CASES, cases, partition_by=["court", _PARTITION_COLUMN]
        )
    return transaction


def read_region(
    snapshot: Snapshot, only_court: tuple[str, str] | None = None
) -> DataFrame:
    """Read all regional cases or a single ``(court, county)`` partition. The city's county is ``''``."""
    cases = snapshot.read(REGIONAL_CASES)
    if only_court:
        court, county_name = only_court
        cases = cases.filter(
            (col("court") == court)
            & (col(_PARTITION_COLUMN) == folder_name(lit(county_name)))
        )
    return cases.drop(_PARTITION_COLUMN)
