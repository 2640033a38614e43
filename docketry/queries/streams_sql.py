"""DuckDB SQL that computes the final results of the queries in ``streams``."""

from docketry.queries import shared_sql as sql
from docketry.queries.pages_sql import DOCKET_LINES, FLAGGED_PAGES
from docketry.queries.records_sql import CASE_OUTCOMES, LATEST_FIRST

STREAM_CASE_UPSERT = sql.aggregate_cases(sql.FLAGGED_RECORDS, "record_id")

STREAM_MONTHLY_TOTALS = f"""
SELECT hearing_year, hearing_month, {sql.TOTALS}
FROM (
    SELECT *, {sql.CALENDAR} FROM ({sql.FLAGGED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY {LATEST_FIRST}) = 1)
GROUP BY hearing_year, hearing_month"""

STREAM_WEEKLY_HEARINGS = f"""
SELECT date_trunc('week', hearing_date)::DATE AS week_start, coalesce(room, '') AS room,
    count(DISTINCT (case_number, hearing_date)) AS num_hearings
FROM ({sql.EVICTION_RECORDS})
GROUP BY 1, 2"""

STREAM_ACTION_FLAGS = f"SELECT case_number, writ_of_restitution, evicted_flag, last_action_at FROM ({CASE_OUTCOMES})"

STREAM_WRIT_ALERTS = f"""
SELECT DISTINCT case_number, acted_at AS writ_at FROM ({sql.CODED_ACTIONS}) WHERE action_code = {sql.WRIT}"""

STREAM_CASE_PAGE_INTAKE = FLAGGED_PAGES

_DAY_COLUMNS = (
    f"{sql.day('hearing_date')} AS hearing_day, {sql.day('scraped_on')} AS scrape_day"
)

STREAM_DOCKET_PAGE_MATCH = f"""
WITH listed AS (
    SELECT DISTINCT page_id AS docket_page_id, case_number, room, {_DAY_COLUMNS}
    FROM docket_pages JOIN (SELECT page_id, case_number FROM ({DOCKET_LINES})) USING (page_id)
    WHERE {sql.HAS_CASE_NUMBER}),
fetched AS (
    SELECT page_id AS case_page_id, case_number, room, {_DAY_COLUMNS}, coalesce(html, '') <> '' AS has_content
    FROM case_pages)
SELECT docket_page_id, case_page_id, case_number, hearing_day AS hearing_date, room, has_content
FROM listed JOIN fetched USING (case_number, room, hearing_day, scrape_day)"""
