"""Parse the status, party and action tables of city court case pages into case records.

Each page is parsed by the task that reads it, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from docketry.functions import history, html
from docketry.functions.columns import once
from docketry.functions.dates import readable_time
from docketry.functions.parties import party_lists
from docketry.functions.text import null_to_empty
from docketry.operators.derive import is_eviction
from docketry.schema import CASE_COLUMNS, HEARING_KEY

# CSS classes of a case page's tables, and the label or heading that identifies each field.
STATUS_TABLE = "status"
PARTY_TABLE = "party"
ACTION_TABLE = "actions"
STATUS_LABELS = {
    "case_title": "Case Title:",
    "case_type": "Type:",
    "total_amount": "Total:",
}
PARTY_HEADINGS = {
    "party_type": "Party Type",
    "party_name": "Name",
    "attorney_name": "Attorney Name",
}
ACTION_HEADINGS = {
    "act_date": "Act Date",
    "act_description": "Description",
    "act_status": "Status",
}

PAGE_COLUMNS = ("page_id", *HEARING_KEY, "scraped_on")


def _with_tables(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_visible", html.strip_hidden_markup("html")).withColumns(
        {
            "_status_table": html.first_table_of_class("_visible", STATUS_TABLE),
            "_party_tables": html.tables_of_class("_visible", PARTY_TABLE),
            "_action_table": html.first_table_of_class("_visible", ACTION_TABLE),
        }
    )


def _parties() -> Column:
    return flatten(
        transform("_party_tables", lambda table: html.records(table, PARTY_HEADINGS))
    )


def _actions() -> Column:
    return html.records("_action_table", ACTION_HEADINGS)


def _status_columns() -> dict[str, Column]:
    """Extract each status field from ``_labelled``, using ``''`` for a missing label and null for a duplicate."""

    def get_value(label: str) -> Column:
        matches = F.filter("_labelled", lambda pair: pair["label"] == label)["value"]
        return when(size(matches) <= 1, null_to_empty(get(matches, 0)))

    return {name: get_value(label) for name, label in STATUS_LABELS.items()}


def _has_repeated_label() -> Column:
    return greatest(*map(isnull, STATUS_LABELS))


def with_status(pages: DataFrame) -> DataFrame:
    """Add the case title, type, total, ``repeated_label`` and ``has_status_table``. Only the status table is parsed."""
    parsed = once(
        has_status_table=isnotnull("_status_table"),
        _labelled=html.labelled_values("_status_table"),
    )
    extracted = (
        _with_tables(pages)
        .select(*pages.columns, parsed)
        .withColumns(_status_columns())
    )
    return extracted.withColumn(
        "repeated_label", col("has_status_table") & _has_repeated_label()
    ).drop("_labelled")


def extract_status_values(pages: DataFrame) -> DataFrame:
    """Return the case title, type and total for each page that has a status table."""
    pages_with_status = with_status(pages).filter("has_status_table")
    return pages_with_status.select(
        "page_id", "case_number", *STATUS_LABELS, "repeated_label"
    )


def _explode_numbered_rows(
    pages: DataFrame, rows: Column, row_number_col: str
) -> DataFrame:
    exploded = _with_tables(pages).select(
        "page_id", "case_number", posexplode(rows).alias("index", "row")
    )
    return exploded.select(
        "page_id", (col("index") + 1).alias(row_number_col), "case_number", "row.*"
    )


def extract_party_rows(pages: DataFrame) -> DataFrame:
    """Return one row per party across all party tables on each page. Ragged rows are dropped."""
    return _explode_numbered_rows(pages, _parties(), "party_no")


def extract_action_rows(pages: DataFrame) -> DataFrame:
    """Return the rows of each page's first action table, with a parsed ``acted_at``. Ragged rows are dropped."""
    return _explode_numbered_rows(pages, _actions(), "action_no").withColumn(
        "acted_at", readable_time("act_date")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``page_id``, the twelve case columns and a failure ``reason`` (null on success)."""
    parsed = _with_tables(pages).select(
        *PAGE_COLUMNS,
        once(
            _has_status=html.has_rows("_status_table"),
            _labelled=html.labelled_values("_status_table"),
            _parties=_parties(),
            _actions=_actions(),
            _is_blank=null_to_empty("html") == "",
        ),
    )
    keyed_by_date_text = transform(
        "_actions", lambda row, index: struct(row["act_date"], index, row.alias("row"))
    )
    action_history = history.render_history(sort_array(keyed_by_date_text)["row"])
    reason = (
        when(col("_is_blank"), "no_content")
        .when(~col("_has_status"), "no_status_table")
        .when(_has_repeated_label(), "repeated_label")
        .when(isnull("plaintiff"), "no_plaintiff")
        .when(isnull("defendant"), "no_defendant")
        .when(get("_actions", 0).isNull(), "no_actions")
    )
    extracted = parsed.withColumns(
        {
            **_status_columns(),
            **party_lists("_parties"),
            "action_history": action_history,
        }
    )
    return extracted.select("page_id", *CASE_COLUMNS, reason.alias("reason"))


def redact_non_eviction_cases(parsed: DataFrame) -> DataFrame:
    """Null out all extracted fields except in valid eviction records, to protect the parties in other cases."""
    extracted_columns = [name for name in CASE_COLUMNS if name not in PAGE_COLUMNS]
    is_valid_eviction = isnull("reason") & is_eviction()
    return parsed.withColumns(
        {name: when(is_valid_eviction, col(name)) for name in extracted_columns}
    )


def select_case_records(parsed: DataFrame) -> DataFrame:
    """Return the case records from successfully parsed pages."""
    return parsed.filter(isnull("reason")).drop("reason")


def select_parse_failures(parsed: DataFrame) -> DataFrame:
    """Return the identifiers and failure reason of each page that failed to parse, without any page content."""
    return parsed.filter(isnotnull("reason")).select(*PAGE_COLUMNS, "reason")
