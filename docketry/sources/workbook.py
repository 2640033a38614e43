"""Parse and validate legacy workbook tabs, each of which has its own header.

``tabs`` has ``tab_id``, ``tab_title`` and ``header_cells``; ``rows`` has ``row_id``, ``tab_id`` and
``cells``. Both grow with the workbook and rows may be heavily skewed toward one tab, so the join is salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    lit,
    lower,
    map_from_arrays,
    size,
    transform,
    when,
)

from docketry.functions.case_numbers import is_case_number
from docketry.functions.columns import array_index_of
from docketry.functions.dates import readable_day
from docketry.functions.text import null_to_empty
from docketry.operators.derive import is_eviction
from docketry.operators.headers import source_headings
from docketry.operators.joins import salted_join
from docketry.operators.notes import NOTES
from docketry.schema import TABLE_COLUMNS

# Title keywords that identify tabs containing reports rather than cases.
IGNORED_TITLES = (
    "pine creek",
    "weekly_totals",
    "monthly_totals",
    "routes",
    "main evictors",
    "all cases",
    "lit drop",
)

# Present in legacy tabs and dropped on read.
DEPRECATED_COLUMNS = ("case number", "party_disposition", "initial_disposition")

# Date cells that are empty or were too narrow to display. These drop the row without invalidating the tab.
_MISSING_DATE_MARKERS = ("", "########")

REQUIRED_COLUMNS = ("case_type", "case_number", "hearing_date")
VERDICT_USED = "used"


def map_cells_to_columns(
    tabs: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``tab_id``, ``row_id``, the given case columns and a ``NOTES`` map of cells with unrecognized headings.

    A column is null if the tab lacks its heading, and ``''`` if the row lacks the cell. Rows with no match
    in ``tabs`` are dropped.
    """

    def get_indices(headings: Column) -> Column:
        return transform(
            headings, lambda heading: array_index_of("header_cells", heading)
        )

    def get_cell(index: Column) -> Column:
        return when(index >= 0, null_to_empty(get("cells", index)))

    notes = array_except(
        array_compact("header_cells"),
        source_headings(("", *DEPRECATED_COLUMNS, *TABLE_COLUMNS)),
    )
    layouts = tabs.select(
        "tab_id",
        get_indices(source_headings(columns)).alias("places"),
        notes.alias("notes"),
        get_indices(notes).alias("note_places"),
    )
    with_layout = salted_join(rows, layouts, ["tab_id"], spread_by=["row_id"])
    return with_layout.withColumn("values", transform("places", get_cell)).select(
        "tab_id",
        "row_id",
        *[col("values")[index].alias(name) for index, name in enumerate(columns)],
        map_from_arrays("notes", transform("note_places", get_cell)).alias(NOTES),
    )


def validate_tabs(
    tabs: DataFrame, rows: DataFrame, ignored_titles: Sequence[str] = IGNORED_TITLES
) -> DataFrame:
    """Return each tab's ``verdict``, row count and number of eviction hearings kept.

    The verdict is the first match among ``ignored_title``, ``empty``, ``missing_columns``, ``bad_date``
    and ``used``. A single eviction row with a malformed date, as opposed to a missing one, invalidates the
    whole tab.
    """
    is_candidate = is_eviction() & is_case_number()
    has_valid_date = readable_day("hearing_date").isNotNull()
    counts = (
        map_cells_to_columns(tabs, rows, REQUIRED_COLUMNS)
        .groupBy("tab_id")
        .agg(
            count("*").alias("num_rows"),
            count_if(is_candidate & has_valid_date).alias("num_dated"),
            bool_or(
                is_candidate
                & ~has_valid_date
                & ~col("hearing_date").isin(*_MISSING_DATE_MARKERS)
            ).alias("has_bad_date"),
        )
    )
    keywords = lit([keyword.lower() for keyword in ignored_titles]).cast(
        "array<string>"
    )
    verdict = (
        when(
            exists(keywords, lambda keyword: lower("tab_title").contains(keyword)),
            "ignored_title",
        )
        .when(col("num_rows").isNull(), "empty")
        .when(
            size(array_except(source_headings(REQUIRED_COLUMNS), "header_cells")) > 0,
            "missing_columns",
        )
        .when(col("has_bad_date"), "bad_date")
        .otherwise(VERDICT_USED)
    )
    return tabs.join(counts, "tab_id", "left").select(
        "tab_id",
        "tab_title",
        verdict.alias("verdict"),
        coalesce("num_rows", lit(0)).alias("num_rows"),
        when(verdict == VERDICT_USED, col("num_dated")).otherwise(0).alias("num_kept"),
    )


def filter_valid_tabs(tabs: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the tabs that passed ``validate_tabs``."""
    return tabs.join(
        validation_results.filter(col("verdict") == VERDICT_USED), "tab_id", "left_semi"
    )
