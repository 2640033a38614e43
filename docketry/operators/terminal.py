"""Parse case summaries from the state's public terminal, which supply the party names missing from county dockets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnotnull,
    struct,
    when,
)

from docketry.functions import case_numbers, html
from docketry.functions.columns import let
from docketry.functions.dates import readable_day
from docketry.functions.parties import filter_by_role
from docketry.functions.text import code, is_filled_in, unless_blank
from docketry.operators.county import COUNTY_CASE_KEY
from docketry.operators.joins import join_lookup
from docketry.operators.latest import get_latest_rows, get_latest_values

# The party table's HTML id, column headers and role labels.
PARTY_TABLE = "partyTable"
HEADINGS = {"party_name": "Party Name", "party_type": "Party Type"}
ROLES = {"plaintiff": "Plaintiff", "defendant": "Defendant"}

# The history table's HTML id and column headers, and the code of the event that opens a case.
HISTORY_TABLE = "caseHistoryTable"
HISTORY_HEADINGS = {"day": "Date", "event": "Event"}
COMPLAINT = "COMPLAINT"


def _party_table() -> Column:
    return html.first_table_with_id(html.strip_hidden_markup("html"), PARTY_TABLE)


def _summarize_lookups(pages: DataFrame) -> DataFrame:
    """Return ``has_parties`` for each requested case number, with the parties from the latest page that has them."""
    parties = html.records("table", HEADINGS, read=html.tidy_text, drop_ragged=False)
    parsed = pages.withColumn("table", _party_table()).withColumn("parties", parties)
    party_names = [
        let(
            array_join(filter_by_role("parties", label)["party_name"], "; "),
            unless_blank,
        ).alias(role)
        for role, label in ROLES.items()
    ]
    page_parties = parsed.select(
        "case_number",
        "page_id",
        isnotnull("parties").alias("has_parties"),
        *party_names
    )
    return get_latest_rows(
        page_parties, ["case_number"], struct("has_parties", "page_id")
    )


def case_parties(pages: DataFrame) -> DataFrame:
    """Return each case's lookup path, and the plaintiff and defendant from its latest page with a party table."""
    path = case_numbers.lookup_path("case_number").alias("lookup_path")
    return (
        _summarize_lookups(pages)
        .filter("has_parties")
        .select("case_number", "page_id", path, *ROLES)
    )


def resolve_parties(pages: DataFrame, manual_lookups: DataFrame) -> DataFrame:
    """Resolve each case's plaintiff and defendant from terminal pages and volunteers' ``manual_lookups``.

    Each party is taken from the case's page, falling back to the latest non-blank manual entry by ``lookup_id``.
    """
    rows = case_parties(pages).unionByName(
        manual_lookups.filter(case_numbers.is_case_number()), allowMissingColumns=True
    )
    cleaned = rows.withColumns(
        {role: when(is_filled_in(role), col(role)) for role in ROLES}
    )
    return get_latest_values(
        cleaned, ["case_number"], list(ROLES), struct("page_id", "lookup_id")
    )


def get_filing_dates(pages: DataFrame) -> DataFrame:
    """Return each case's ``filed_on``, the earliest complaint date on any of its pages."""
    table = html.first_table_with_id(html.strip_hidden_markup("html"), HISTORY_TABLE)
    events = pages.withColumn("table", table).select(
        "case_number", inline(html.records("table", HISTORY_HEADINGS))
    )
    complaints = events.filter(code("event") == COMPLAINT)
    return complaints.groupBy("case_number").agg(
        F.min(readable_day("day")).alias("filed_on")
    )


def find_page_problems(pages: DataFrame) -> DataFrame:
    """Return one row per page and problem: ``malformed_case_number`` or ``no_party_table``."""
    problems = array(
        when(case_numbers.lookup_path("case_number").isNull(), "malformed_case_number"),
        when(_party_table().isNull(), "no_party_table"),
    )
    return pages.select(
        "page_id", "case_number", explode(array_compact(problems)).alias("problem")
    )


def with_terminal_parties(docket: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each county case's latest docket entry with its parties and ``lookup_state``."""
    docket_entries = docket.select(
        *COUNTY_CASE_KEY, "page_id", "court_location", "hearing_dates"
    )
    cases = get_latest_rows(docket_entries, COUNTY_CASE_KEY, col("page_id")).drop(
        "page_id"
    )
    lookup_state = (
        when(isnotnull("plaintiff") & isnotnull("defendant"), "complete")
        .when(col("has_parties"), "partial")
        .when(~col("has_parties"), "failed")
        .otherwise("not_fetched")
    )
    enriched = cases.join(_summarize_lookups(pages), "case_number", "left")
    return enriched.select(*cases.columns, *ROLES, lookup_state.alias("lookup_state"))


def build_lookup_requests(cases: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the well-formed state case numbers with no party table fetched yet, with their ``lookup_path``.

    ``num_attempts`` counts the unsuccessful fetches for each case number.
    """
    attempts = pages.groupBy("case_number").agg(
        count("*").alias("num_attempts"),
        bool_or(_party_table().isNotNull()).alias("found"),
    )
    candidates = (
        cases.select("case_number")
        .distinct()
        .withColumn("lookup_path", case_numbers.lookup_path("case_number"))
    )
    lookups = candidates.join(attempts, "case_number", "left").fillna(
        {"num_attempts": 0, "found": False}
    )
    return lookups.filter(isnotnull("lookup_path") & ~col("found")).drop("found")


def parse_case_numbers(cases: DataFrame, counties: DataFrame) -> DataFrame:
    """Parse each distinct ``case_number`` strictly and leniently, adding its county and whether the results match."""
    strict = case_numbers.parse_parts_strict("case_number")
    lenient = case_numbers.parse_parts_lenient("case_number")
    parsed = cases.select("case_number").distinct().withColumns(strict | lenient)
    parses_match = isnotnull("county_code") & (array(*strict) == array(*lenient))
    enriched = join_lookup(
        parsed,
        counties.select("county_code", "county"),
        "county_code",
        spread_by=["case_number"],
    )
    return enriched.select(
        "case_number", *strict, "county", *lenient, parses_match.alias("readings_agree")
    )
