"""DuckDB SQL equivalents of the queries in ``publishing``."""

from docketry.queries import shared_sql as sql
from docketry.queries.pages_sql import SCRAPED_PAGES
from docketry.queries.records_sql import DERIVE_CASE_COLUMNS


def _merge_query(stored: str, batch: str, batch_order: str = "record_id") -> str:
    """Build SQL that merges the ``batch`` relation into ``stored``, preserving each stored row's notes."""
    columns = f"{sql.CASE_LIST}, writ_of_restitution, evicted_flag"
    union_query = f"""
    SELECT {columns}, 0 AS side, row_id AS place FROM {stored}
    UNION ALL SELECT {columns}, 1, {batch_order} FROM {batch}"""
    return f"""
    SELECT cases.*, outreach, volunteer, remarks, row_id
    FROM ({sql.aggregate_cases(union_query, "side, place")}) AS cases LEFT JOIN {stored} USING (case_number)"""


_SHEET_AND_RECORDS = f"sheet AS MATERIALIZED ({sql.LOADED_SHEET}), batch AS MATERIALIZED ({sql.FLAGGED_RECORDS})"

DAILY_DOCKET_RUN = f"""
WITH sheet AS ({sql.LOADED_SHEET}), batch AS ({SCRAPED_PAGES})
SELECT * EXCLUDE (row_id) FROM ({_merge_query("sheet", "batch", "page_id")})"""

INGEST_BATCH_PUBLISH = f"WITH {_SHEET_AND_RECORDS} SELECT * EXCLUDE (row_id) FROM ({_merge_query('sheet', 'batch')})"

INGEST_BATCHES_IN_TURN = f"""
WITH RECURSIVE {_SHEET_AND_RECORDS},
turns AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS turn FROM batch),
versions AS (
    SELECT * EXCLUDE (row_id, turn), row_id, turn FROM (SELECT 0::BIGINT AS turn) LEFT JOIN sheet ON true
    UNION ALL (
        WITH current_table AS (SELECT * FROM versions),
        next_batch AS (SELECT * FROM turns WHERE turn = (SELECT max(turn) + 1 FROM current_table))
        SELECT * FROM ({_merge_query("current_table", "next_batch")}), (SELECT DISTINCT turn FROM next_batch)))
SELECT * EXCLUDE (row_id, turn) FROM versions
WHERE turn = (SELECT max(turn) FROM versions) AND case_number IS NOT NULL"""

PUBLISHED_TOTALS = f"""
WITH published AS ({INGEST_BATCH_PUBLISH})
SELECT 'week' AS grain, hearing_year, hearing_week AS period_no,
    date_trunc('week', min(hearing_date))::DATE AS period_start, {sql.TOTALS}
FROM published GROUP BY hearing_year, hearing_week
UNION ALL
SELECT 'month', hearing_year, hearing_month, date_trunc('month', min(hearing_date))::DATE, {sql.TOTALS}
FROM published GROUP BY hearing_year, hearing_month"""

FIRST_LOAD_SORTED = f"""
SELECT record_id, row_number() OVER (ORDER BY hearing_date, record_id) AS sheet_row, case_number, hearing_date, room,
    writ_of_restitution, evicted_flag, num_hearings
FROM ({DERIVE_CASE_COLUMNS})"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN was.row_id IS NOT NULL AND was.{name} IS DISTINCT FROM merged.{name} THEN '{name}' END"
    for name in ("hearing_date", *sql.DETAILS, *sql.FLAGS)
)

BATCH_CHANGE_LOG = f"""
WITH {_SHEET_AND_RECORDS},
merged AS (SELECT DISTINCT * EXCLUDE (outreach, volunteer, remarks, row_id) FROM ({_merge_query("sheet", "batch")})),
was AS (SELECT * FROM sheet QUALIFY row_id = max(row_id) OVER (PARTITION BY case_number))
SELECT case_number,
    CASE WHEN row_id IS NULL THEN 'inserted' WHEN len(changed_columns) > 0 THEN 'updated' ELSE 'unchanged' END
        AS change_kind,
    changed_columns, old_hearing_date, new_hearing_date
FROM (
    SELECT case_number, was.row_id, was.hearing_date AS old_hearing_date, merged.hearing_date AS new_hearing_date,
        list_sort(list_filter([{_DIFFERENCES}], lambda name: name IS NOT NULL)) AS changed_columns
    FROM merged LEFT JOIN was USING (case_number)
    WHERE case_number IN (SELECT case_number FROM batch))"""

_SYNCED_COLUMNS = ("hearing_date", *sql.DETAILS, *sql.FLAGS)


def _format_synced_columns(template: str) -> str:
    return ", ".join(template.replace("@", name) for name in _SYNCED_COLUMNS)


_IS_NEW = "@::VARCHAR <> '' AND NOT coalesce(list_contains(handed_@, @), false)"

SYNC_EDITED_SHEET = f"""
WITH handed AS (SELECT case_number, {_format_synced_columns("list(@) AS handed_@")} FROM ({sql.LOADED_SHEET}) GROUP BY 1),
edited AS ({sql.LOADED_SHEET.replace("stored_cases", "edited_cases")}),
store AS (
    SELECT DISTINCT case_number, num_hearings, {_format_synced_columns(f"@ AS kept_@, CASE WHEN {_IS_NEW} THEN @ END AS new_@")}
    FROM ({INGEST_BATCH_PUBLISH}) LEFT JOIN handed USING (case_number)),
edits AS (
    SELECT case_number, {_format_synced_columns("last(@ ORDER BY row_id) AS last_@")},
        {_format_synced_columns(f"last(@ ORDER BY row_id) FILTER (WHERE {_IS_NEW}) AS edit_@")}
    FROM edited LEFT JOIN handed USING (case_number) GROUP BY case_number),
cases AS (
    SELECT case_number, coalesce(num_hearings, 1) AS num_hearings,
        {_format_synced_columns("coalesce(new_@, edit_@, kept_@, last_@) AS @")},
        list_sort(list_distinct([{_format_synced_columns("CASE WHEN new_@ <> edit_@ THEN '@' END")}])) AS conflicts,
        list_bool_or([{_format_synced_columns("new_@ IS NOT NULL")}]) AS has_news
    FROM store FULL JOIN edits USING (case_number))
SELECT row_id, {sql.CASE_LIST}, {sql.CALENDAR}, writ_of_restitution, evicted_flag, num_hearings,
    outreach, volunteer, remarks, unit_address, conflicts
FROM cases
    LEFT JOIN (SELECT case_number, row_id, outreach, volunteer, remarks, unit_address FROM edited) USING (case_number)
WHERE hearing_date IS NOT NULL AND (row_id IS NOT NULL OR has_news)"""
