"""Column names of the case table, and the declared schemas of the input tables."""

# The case type for evictions ("forcible entry and detainer") and the city courtrooms that hear them.
EVICTION_TYPE = "FED"
COURTROOMS = ("104", "170", "186", "175")

# Scraped columns followed by derived columns, in sheet order.
CASE_COLUMNS = (
    "case_number",
    "hearing_date",
    "room",
    "case_title",
    "case_type",
    "total_amount",
    "plaintiff",
    "defendant",
    "plaintiff_attorney",
    "defendant_attorney",
    "action_history",
    "scraped_on",
)
CALENDAR_COLUMNS = ("hearing_year", "hearing_month", "hearing_week")
FLAG_COLUMNS = ("writ_of_restitution", "evicted_flag")
EXTRA_COLUMNS = (*CALENDAR_COLUMNS, *FLAG_COLUMNS, "num_hearings")
TABLE_COLUMNS = (*CASE_COLUMNS, *EXTRA_COLUMNS)

# Descriptive case columns, excluding the case number and hearing date keys.
DETAIL_COLUMNS = CASE_COLUMNS[2:]
HEARING_KEY = ("case_number", "hearing_date", "room")

# Common manually entered columns. Any other column in a sheet, file or tab is also preserved as a note.
SHEET_NOTE_COLUMNS = ("outreach", "volunteer", "remarks")
FILE_NOTE_COLUMNS = (*SHEET_NOTE_COLUMNS, "unit_address")

# Maps column names to the headers used in CSV files and workbook tabs, where they differ.
_HEADER_ALIASES = {
    "hearing_date": "date",
    "case_type": "type",
    "hearing_year": "year",
    "hearing_month": "month",
    "hearing_week": "week",
}


def header_name(column: str) -> str:
    """Return the header used for a case table column in CSV files and workbook tabs."""
    return _HEADER_ALIASES.get(column, column)


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


INPUT_SCHEMAS = {
    "docket_pages": "page_id bigint, "
    + _string_columns_ddl("hearing_date", "room", "scraped_on", "html"),
    "case_pages": "page_id bigint, "
    + _string_columns_ddl(*HEARING_KEY, "scraped_on", "html"),
    "case_records": "record_id bigint, batch_no int, "
    + _string_columns_ddl(*CASE_COLUMNS),
    "stored_cases": "row_id bigint, "
    + _string_columns_ddl(*TABLE_COLUMNS, *SHEET_NOTE_COLUMNS),
    "edited_cases": "row_id bigint, "
    + _string_columns_ddl(*TABLE_COLUMNS, *FILE_NOTE_COLUMNS),
    "backup_files": _string_columns_ddl("file_name", "csv_text"),
    "old_tabs": "tab_id bigint, tab_title string, header_cells array<string>",
    "old_tab_rows": "row_id bigint, tab_id bigint, cells array<string>",
    "case_actions": "action_id bigint, scrape_id bigint, "
    + _string_columns_ddl(
        "case_number", "act_date", "act_description", "act_status", "scraped_on"
    ),
    "case_parties": "party_id bigint, scrape_id bigint, "
    + _string_columns_ddl(
        "case_number", "party_type", "party_name", "attorney_name", "scraped_on"
    ),
    "county_pages": "page_id bigint, "
    + _string_columns_ddl("county", "court_location", "scraped_on", "html"),
    "terminal_pages": "page_id bigint, "
    + _string_columns_ddl("case_number", "scraped_on", "html"),
    "terminal_lookups": "lookup_id bigint, "
    + _string_columns_ddl("case_number", "plaintiff", "defendant", "looked_up_on"),
    "counties": _string_columns_ddl("county_code", "county", "endpoint_id"),
}
