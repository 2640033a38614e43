"""Parse and aggregate other counties' weekly docket pages, which list one row per party and hearing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from docketry.functions import html
from docketry.functions.columns import array_tail, once
from docketry.functions.dates import readable_day, week_start
from docketry.operators.latest import merge_ranked_values, with_ranks

# The docket table's HTML id, its column headings and the hearing type that identifies evictions.
DOCKET_TABLE = "dockettable"
HEADINGS = {
    "case_number": "Case #",
    "hearing_dates": "Date",
    "hearing_times": "Time",
    "durations": "Duration",
    "party_names": "Name",
    "hearing_type": "Hearing Type",
    "locations": "Location",
    "divisions": "Division",
}
EVICTION_HEARING = "FED Hearing"

COUNTY_CASE_KEY = ("county", "case_number")
_PAGE_COLUMNS = ("county", "court_location", "scraped_on")
_REQUIRED_COLUMNS = ("case_number", "hearing_type")
_TRACKED_COLUMNS = (
    "court_location",
    "hearing_dates",
    "hearing_times",
    "party_names",
    "divisions",
)


def _extract_docket_tables(pages: DataFrame) -> DataFrame:
    table = html.first_table_with_id(html.strip_hidden_markup("html"), DOCKET_TABLE)
    return pages.withColumn("table", table).drop("html")


def _row_texts(row: Column) -> Column:
    return transform(html.cells(row), html.tidy_text)


def extract_docket_cells(pages: DataFrame) -> DataFrame:
    """Unpivot docket tables to one row per docket row and header cell, regardless of a page's columns."""
    rows = (
        _extract_docket_tables(pages)
        .withColumn("header", _row_texts(html.first_row("table")))
        .select(
            "page_id",
            "header",
            posexplode(array_tail(html.rows("table"))).alias("row_index", "row"),
        )
        .withColumn("texts", _row_texts(col("row")))
    )
    cells = rows.select(
        "page_id",
        "row_index",
        "texts",
        posexplode_outer("header").alias("index", "column_name"),
    )
    return cells.filter(isnotnull("index")).select(
        "page_id",
        (col("row_index") + 1).alias("row_no"),
        (col("index") + 1).alias("column_no"),
        "column_name",
        get("texts", "index").alias("cell_text"),
    )


def extract_eviction_rows(pages: DataFrame, **headings: str) -> DataFrame:
    """Extract eviction hearing rows with page metadata, ``case_number`` and one column per given heading."""
    headings = {name: HEADINGS[name] for name in _REQUIRED_COLUMNS} | headings
    records = html.records("table", headings, read=html.tidy_text, drop_ragged=False)
    docket_rows = _extract_docket_tables(pages).select(
        "page_id", *_PAGE_COLUMNS, inline(records)
    )
    return docket_rows.filter(
        (col("hearing_type") == EVICTION_HEARING) & isnotnull("case_number")
    )


def concat_distinct_texts(column: str) -> Column:
    """Aggregate a group's distinct strings, sorted and joined by ``'; '``. Return null if there are none."""
    return nullif(array_join(sort_array(collect_set(column)), "; "), lit(""))


def build_eviction_docket(
    pages: DataFrame, headings: Mapping[str, str] = HEADINGS
) -> DataFrame:
    """Return one row per page and eviction case, concatenating the distinct values for each of ``headings``.

    Each group is limited to one page, which bounds the size of the collected sets.
    """
    columns = [name for name in headings if name != "case_number"]
    grouped_cases = extract_eviction_rows(pages, **headings).groupBy(
        "page_id", "case_number", *_PAGE_COLUMNS
    )
    return grouped_cases.agg(
        *[concat_distinct_texts(name).alias(name) for name in columns]
    )


def find_page_issues(pages: DataFrame) -> DataFrame:
    """Return pages missing the docket table or a column required to identify evictions. Only headers are parsed."""
    headers = _extract_docket_tables(pages).select(
        "page_id", *_PAGE_COLUMNS, once(header=_row_texts(html.first_row("table")))
    )
    problem = when(isnull("header"), "no_docket_table")
    for name in _REQUIRED_COLUMNS:
        problem = problem.when(
            array_position("header", HEADINGS[name]) == 0, f"no_{name}_column"
        )
    return (
        headers.withColumn("problem", problem)
        .filter(isnotnull("problem"))
        .drop("header")
    )


def to_case_states(docket: DataFrame) -> DataFrame:
    """Convert each ``build_eviction_docket`` row to a single-page case state for ``merge_case_states``."""
    ranked = with_ranks(docket, _TRACKED_COLUMNS, struct("scraped_on", "page_id"))
    initial_stats = {
        "first_seen": col("scraped_on"),
        "last_seen": col("scraped_on"),
        "num_pages": lit(1).cast("long"),
    }
    return ranked.withColumns(initial_stats)


def merge_case_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per county and case. The merge is associative and commutative."""
    return merge_ranked_values(
        states,
        COUNTY_CASE_KEY,
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("num_pages").alias("num_pages"),
    )


def extract_hearing_days(pages: DataFrame) -> DataFrame:
    """Return the county, case, ``court_location`` and ``day`` of each eviction row with a parseable date."""
    eviction_rows = extract_eviction_rows(
        pages, day=HEADINGS["hearing_dates"]
    ).withColumn("day", readable_day("day"))
    return eviction_rows.filter(isnotnull("day")).select(
        *COUNTY_CASE_KEY, "court_location", "day"
    )


def summarize_weekly_cases(pages: DataFrame) -> DataFrame:
    """Count eviction cases, hearings, locations and cases heard for the first time, per county and week."""
    hearings = extract_hearing_days(pages).distinct()
    # After deduplication, a case has one row per day and courthouse, regardless of how many pages list it.
    first_day = F.min("day").over(Window.partitionBy(*COUNTY_CASE_KEY))
    return (
        hearings.withColumn(
            "new_case", when(col("day") == first_day, col("case_number"))
        )
        .groupBy("county", week_start("day").alias("week_start"))
        .agg(
            count_distinct("case_number").alias("num_cases"),
            count_distinct("case_number", "day").alias("num_hearings"),
            count_distinct("court_location").alias("num_locations"),
            count_distinct("new_case").alias("num_new_cases"),
        )
    )
