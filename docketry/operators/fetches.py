"""Monitor fetches for requests that need a retry and for schema drift in court tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    transform,
    when,
)

from docketry.functions import html
from docketry.functions.requests import request_key
from docketry.functions.text import null_to_empty
from docketry.operators import case_pages as city
from docketry.operators import county, terminal

# Expected headings for each table that is parsed by heading. Rows remain usable without the optional headings.
_HEADINGS = {
    city.PARTY_TABLE: city.PARTY_HEADINGS,
    city.ACTION_TABLE: city.ACTION_HEADINGS,
    county.DOCKET_TABLE: county.HEADINGS,
    terminal.PARTY_TABLE: terminal.HEADINGS,
    terminal.HISTORY_TABLE: terminal.HISTORY_HEADINGS,
}
_OPTIONAL_HEADINGS = [
    county.HEADINGS[name]
    for name in ("hearing_times", "durations", "locations", "divisions")
]


def _get_fetch_attempts(table_name: str, pages: DataFrame) -> DataFrame:
    if table_name == "case_pages":
        classified = city.parse_pages(pages)
    else:
        has_no_tables = ~html.has_tables(html.strip_hidden_markup("html"))
        classified = pages.withColumn(
            "reason",
            when(null_to_empty("html") == "", "no_content").when(
                has_no_tables, "no_tables"
            ),
        )
    return classified.select(
        lit(table_name).alias("page_table"),
        request_key(table_name),
        "page_id",
        "scraped_on",
        "reason",
    )


def find_failed_requests(**page_tables: DataFrame) -> DataFrame:
    """Return requests whose latest fetch failed, with attempt statistics and the failure ``reason``.

    A fetch fails if it returns no content, only a message, or a case page that yields no record (such as a
    truncated page). Each keyword is the name of a page table. No HTML is shuffled.
    """
    attempts = reduce(
        DataFrame.union,
        [_get_fetch_attempts(name, pages) for name, pages in page_tables.items()],
    )
    requests = attempts.groupBy("page_table", "request_key").agg(
        count("*").alias("num_attempts"),
        count("reason").alias("num_failures"),
        max_by("scraped_on", "page_id").alias("last_attempt_on"),
        max_by("scraped_on", when(isnull("reason"), col("page_id"))).alias(
            "last_success_on"
        ),
        max_by("reason", "page_id").alias("reason"),
    )
    return requests.filter(isnotnull("reason"))


def _extract_headers(pages: DataFrame, **tables: Column) -> DataFrame:
    """Return one row per page, table type and distinct header. Each keyword maps a type to an array of HTML tables."""

    def parse_header(table: Column) -> Column:
        return transform(html.cells(html.first_row(table)), html.tidy_text)

    tables_by_type = map_from_arrays(lit(list(tables)), array(*tables.values()))
    cleaned_pages = pages.withColumn("html", html.strip_hidden_markup("html"))
    extracted_tables = cleaned_pages.select(
        "scraped_on", explode(tables_by_type).alias("page_part", "tables")
    )
    headers = array_distinct(transform(array_compact("tables"), parse_header))
    return extracted_tables.select(
        "page_part", explode(headers).alias("headings"), "scraped_on"
    )


def audit_table_layouts(
    case_pages: DataFrame, county_pages: DataFrame, terminal_pages: DataFrame
) -> DataFrame:
    """Report the page count, dates seen and missing headings for each layout of the tables parsed by heading.

    When a court renames a column, the parsers silently return nulls. This audit reports the change as a new
    layout with ``missing_headings``. Headings that a county may omit go in ``missing_optional_headings``.
    """
    headers = _extract_headers(
        case_pages,
        **{
            name: html.tables_of_class("html", name)
            for name in (city.PARTY_TABLE, city.ACTION_TABLE)
        }
    )
    sources = (county_pages, [county.DOCKET_TABLE]), (
        terminal_pages,
        [terminal.PARTY_TABLE, terminal.HISTORY_TABLE],
    )
    for pages, table_ids in sources:
        tables = {
            table_id: array(html.first_table_with_id("html", table_id))
            for table_id in table_ids
        }
        headers = headers.union(_extract_headers(pages, **tables))

    layouts = headers.groupBy("page_part", "headings").agg(
        count("*").alias("num_pages"),
        F.min("scraped_on").alias("first_seen"),
        F.max("scraped_on").alias("last_seen"),
    )
    expected = map_from_arrays(
        lit(list(_HEADINGS)),
        lit([list(headings.values()) for headings in _HEADINGS.values()]),
    )
    missing = array_except(expected[col("page_part")], "headings")
    optional = lit(_OPTIONAL_HEADINGS)
    return layouts.select(
        "*",
        array_except(missing, optional).alias("missing_headings"),
        array_intersect(missing, optional).alias("missing_optional_headings"),
    )
