"""DuckDB SQL reference queries for ``backfill``."""

from docketry.queries import shared_sql as sql
from docketry.queries.records_sql import DERIVE_CASE_COLUMNS

_CASE_COLUMNS = ("case_number", "hearing_date", *sql.DETAILS)
_NOTE_COLUMNS = ("outreach", "volunteer", "remarks", "unit_address")
_HEADING_ALIASES = {"hearing_date": "date", "case_type": "type"}
_CASE_HEADINGS = [_HEADING_ALIASES.get(name, name) for name in _CASE_COLUMNS]
_EXTRA_HEADINGS = ["year", "month", "week", *sql.FLAGS, "num_hearings"]


def _select_by_heading(columns: tuple[str, ...], default_sql: str = "NULL") -> str:
    """Build SQL selecting ``line`` fields by ``header``: null for missing columns, ``default_sql`` for missing values."""
    headings = {name: _HEADING_ALIASES.get(name, name) for name in columns}
    return ", ".join(
        f"CASE WHEN list_contains(header, '{heading}') THEN coalesce({sql.cell_by_heading(heading)}, {default_sql}) END AS {name}"
        for name, heading in headings.items()
    )


_FILES = r"""
SELECT file_name, coalesce(list_transform(records[1], lambda name: lower(name)), []) AS header, records[2:] AS records
FROM (
    SELECT file_name, list_transform(regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+'), lambda record:
        list_transform(regexp_extract_all(',' || record, ',(("[^"]*")+|[^,]*)', 1), lambda field:
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS records
    FROM backup_files)"""

_FILE_LINES = f"""
SELECT file_name, header, line_no, list_transform(record, lambda field:
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null') THEN field END) AS line
FROM (
    SELECT file_name, header, unnest(records) AS record, generate_subscripts(records, 1)::INTEGER AS line_no
    FROM ({_FILES}))"""

READ_BACKUP_FILES = f"SELECT file_name, line_no, {_select_by_heading((*_CASE_COLUMNS, *sql.FLAGS, *_NOTE_COLUMNS))} FROM ({_FILE_LINES})"

_USABLE_BACKUP_ROWS = sql.eviction_hearings(f"({READ_BACKUP_FILES})")

BACKUP_LAYOUT_AUDIT = f"""
SELECT file_name, len(records) AS num_rows, coalesce(usable, 0) AS num_usable,
    list_sort(list_filter({_CASE_HEADINGS}, lambda name: NOT list_contains(header, name))) AS missing_columns,
    NOT list_has_all(header, {_EXTRA_HEADINGS}) AS needs_derive,
    list_sort(list_distinct(list_filter(header, lambda name:
        NOT list_contains({["", "party_disposition", *_CASE_HEADINGS, *_EXTRA_HEADINGS]}, name)))) AS note_columns
FROM ({_FILES})
    LEFT JOIN (SELECT file_name, count(*) AS usable FROM ({_USABLE_BACKUP_ROWS}) GROUP BY 1) USING (file_name)"""

WRITE_DOCKET_BACKUPS = f"""
SELECT hearing_date, coalesce(nullif(room, ''), 'unknown') AS room, count(*) AS num_rows,
    count(DISTINCT case_number) AS num_cases, {sql.EVICTIONS} AS num_evictions,
    coalesce(sum(length(action_history)), 0)::BIGINT AS history_chars
FROM ({DERIVE_CASE_COLUMNS})
GROUP BY 1, 2"""


def _replayed_rows(default_sql: str) -> str:
    rows_sql = f"""(
    SELECT * REPLACE (CASE WHEN list_contains(header, 'scraped_on') THEN scraped_on ELSE '2022-04-01' END AS scraped_on)
    FROM (
        SELECT file_name, line_no, header, {_select_by_heading((*_CASE_COLUMNS, *_NOTE_COLUMNS), default_sql)},
            {sql.cell_by_heading("writ_of_restitution")} AS saved_writ, {sql.cell_by_heading("evicted_flag")} AS saved_evicted
        FROM ({_FILE_LINES})))"""
    return sql.with_flags(sql.eviction_hearings(rows_sql))


_WITH_SAVED_FLAGS = f"""
SELECT * REPLACE (
    CASE WHEN keeps_flags THEN {sql.flag("saved_writ")} ELSE writ_of_restitution END AS writ_of_restitution,
    CASE WHEN keeps_flags THEN {sql.flag("saved_evicted")} ELSE evicted_flag END AS evicted_flag)
FROM (SELECT *, list_has_all(header, {_EXTRA_HEADINGS}) AS keeps_flags FROM ({_replayed_rows("NULL")}))"""

REPLAY_BACKUP_FILES = sql.aggregate_cases(_WITH_SAVED_FLAGS, "file_name, line_no")

_UPLOADED_ROWS = _replayed_rows("''")
REPLAY_BACKUPS_RECOMPUTE = sql.aggregate_cases(
    f"({sql.LOADED_SHEET}) UNION ALL BY NAME ({_UPLOADED_ROWS})",
    "row_id NULLS LAST, file_name, line_no",
    _NOTE_COLUMNS,
)

_TAB_ROWS = f"""
SELECT tab_id, row_id, {_select_by_heading((*_CASE_COLUMNS, *_NOTE_COLUMNS), "''")}
FROM (SELECT tab_id, row_id, header_cells AS header, cells AS line FROM old_tab_rows JOIN old_tabs USING (tab_id))"""

OLD_TAB_SCREENING = f"""
WITH counts AS (
    SELECT tab_id, count(*) AS found, count(day) FILTER (WHERE candidate) AS dated,
        bool_or(candidate AND day IS NULL AND hearing_date NOT IN ('', '########')) AS bad_date
    FROM (
        SELECT *, {sql.day("hearing_date")} AS day, case_type = 'FED' AND {sql.HAS_CASE_NUMBER} AS candidate
        FROM ({_TAB_ROWS}))
    GROUP BY tab_id)
SELECT tab_id, tab_title,
    CASE WHEN regexp_matches(lower(tab_title),
            'pine creek|weekly_totals|monthly_totals|routes|main evictors|all cases|lit drop') THEN 'ignored_title'
        WHEN found IS NULL THEN 'empty'
        WHEN NOT list_has_all(header_cells, ['type', 'case_number', 'date']) THEN 'missing_columns'
        WHEN bad_date THEN 'bad_date'
        ELSE 'used' END AS verdict,
    coalesce(found, 0) AS num_rows, CASE WHEN verdict = 'used' THEN dated ELSE 0 END AS num_kept
FROM old_tabs LEFT JOIN counts USING (tab_id)"""

_USABLE_TAB_ROWS = f"""
{sql.eviction_hearings(f"({_TAB_ROWS})")}
    AND tab_id IN (SELECT tab_id FROM ({OLD_TAB_SCREENING}) WHERE verdict = 'used')"""

_LATEST_TAB_VALUES = f"""
SELECT case_number, hearing_date, coalesce(COLUMNS(* EXCLUDE (case_number, hearing_date)), '')
FROM (
    SELECT case_number, {sql.last_values((*_CASE_COLUMNS[1:], *_NOTE_COLUMNS), "hearing_date, tab_id, row_id")}
    FROM ({_USABLE_TAB_ROWS}) GROUP BY case_number)"""

CONSOLIDATE_OLD_TABS = f"""
SELECT {sql.CASE_LIST}, {sql.CALENDAR}, writ_of_restitution, evicted_flag, 1::BIGINT AS num_hearings,
    {", ".join(_NOTE_COLUMNS)}
FROM ({sql.with_flags(_LATEST_TAB_VALUES)})"""

SOURCE_RECONCILIATION = f"""
SELECT case_number,
    count(*) FILTER (WHERE origin = 'sheet') AS num_stored,
    count(*) FILTER (WHERE origin = 'records') AS num_records,
    count(*) FILTER (WHERE origin = 'backups') AS num_backup_rows,
    count(*) FILTER (WHERE origin = 'tabs') AS num_tab_rows,
    max(hearing_date) FILTER (WHERE origin = 'sheet') AS stored_date,
    max(hearing_date) FILTER (WHERE origin <> 'sheet') AS source_date,
    CASE WHEN stored_date IS NULL THEN 'not_stored' WHEN source_date IS NULL THEN 'only_stored'
        WHEN source_date > stored_date THEN 'behind' ELSE 'current' END AS finding
FROM (
    SELECT case_number, hearing_date, 'sheet' AS origin FROM ({sql.eviction_hearings("stored_cases")})
    UNION ALL SELECT case_number, hearing_date, 'records' FROM ({sql.EVICTION_RECORDS})
    UNION ALL SELECT case_number, hearing_date, 'backups' FROM ({_USABLE_BACKUP_ROWS})
    UNION ALL SELECT case_number, hearing_date, 'tabs' FROM ({_USABLE_TAB_ROWS}))
GROUP BY case_number"""

_SOURCE_ORDER = (
    "hearing_date NULLS LAST, scraped_on NULLS LAST, side, row_id, file_name, line_no"
)
_INCOMING_NOTES = ", ".join(
    f"last({name} ORDER BY {_SOURCE_ORDER}) FILTER (WHERE {name} <> '' AND source <> 'stored') AS {name}"
    for name in _NOTE_COLUMNS
)

BACKFILL_EXISTING_STORE = f"""
WITH sheet AS (SELECT *, NULL::VARCHAR AS unit_address FROM ({sql.LOADED_SHEET})),
pooled AS MATERIALIZED (
    SELECT *, 1 AS side, 'tabs' AS source FROM ({CONSOLIDATE_OLD_TABS})
    UNION ALL BY NAME SELECT *, 2 AS side, 'stored' AS source FROM sheet
    UNION ALL BY NAME SELECT *, 3 AS side, 'backup' AS source FROM ({_WITH_SAVED_FLAGS})),
offered AS (
    SELECT case_number, {_INCOMING_NOTES},
        last(source ORDER BY {_SOURCE_ORDER}) FILTER (WHERE hearing_date IS NOT NULL) AS latest_source
    FROM pooled GROUP BY case_number)
SELECT row_id, cases.*,
    {", ".join(f"coalesce(nullif(sheet.{name}, ''), offered.{name}) AS {name}" for name in _NOTE_COLUMNS)}, latest_source
FROM ({sql.aggregate_cases("FROM pooled", "side, row_id, file_name, line_no")}) AS cases
    JOIN offered USING (case_number) LEFT JOIN sheet USING (case_number)"""
