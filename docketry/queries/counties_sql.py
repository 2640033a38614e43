"""DuckDB SQL equivalents of the queries in ``counties``."""

from docketry.queries import shared_sql as sql
from docketry.queries.records_sql import payload


def _pages_with_table_cells(pages: str, table_id: str) -> str:
    """Build SQL selecting the pages that contain the given HTML table, with its normalized cell text."""
    return f"""
    SELECT * EXCLUDE (html, markup), {sql.table_cells("markup", sql.tidy_text)} AS grid
    FROM (SELECT *, {sql.tables(sql.has_id(table_id))}[1] AS markup FROM {pages})
    WHERE markup IS NOT NULL"""


_DOCKET_LINES = f"""
SELECT * EXCLUDE (grid), grid[1] AS header, unnest(grid[2:]) AS line,
    generate_subscripts(grid[2:], 1)::INTEGER AS row_no
FROM ({_pages_with_table_cells("county_pages", "dockettable")})"""

COUNTY_DOCKET_CELLS = f"""
SELECT page_id, row_no, column_no, header[column_no] AS column_name, line[column_no] AS cell_text
FROM (SELECT *, generate_subscripts(header, 1)::INTEGER AS column_no FROM ({_DOCKET_LINES}))"""

_EVICTION_LINES = f"""
SELECT *, {sql.cell_by_heading("Case #")} AS case_number FROM ({_DOCKET_LINES})
WHERE {sql.cell_by_heading("Hearing Type")} = 'FED Hearing' AND {sql.cell_by_heading("Case #")} IS NOT NULL"""


def _distinct_texts(heading: str) -> str:
    return f"string_agg(DISTINCT {sql.cell_by_heading(heading)}, '; ' ORDER BY {sql.cell_by_heading(heading)})"


COUNTY_FED_DOCKET = f"""
SELECT page_id, case_number, county, court_location, scraped_on,
    {_distinct_texts("Date")} AS hearing_dates,
    {_distinct_texts("Time")} AS hearing_times,
    {_distinct_texts("Duration")} AS durations,
    {_distinct_texts("Name")} AS party_names,
    {_distinct_texts("Hearing Type")} AS hearing_type,
    {_distinct_texts("Location")} AS locations,
    {_distinct_texts("Division")} AS divisions
FROM ({_EVICTION_LINES})
GROUP BY page_id, case_number, county, court_location, scraped_on"""

_TRACKED_COLUMNS = (
    "court_location",
    "hearing_dates",
    "hearing_times",
    "party_names",
    "divisions",
)

COUNTY_DOCKET_UPSERT = f"""
SELECT county, case_number, {sql.last_values(_TRACKED_COLUMNS, "scraped_on, page_id")},
    min(scraped_on) AS first_seen, max(scraped_on) AS last_seen, count(*) AS num_pages
FROM ({COUNTY_FED_DOCKET})
GROUP BY county, case_number"""

COUNTY_WEEKLY_CASES = f"""
SELECT county, date_trunc('week', day)::DATE AS week_start, count(DISTINCT case_number) AS num_cases,
    count(DISTINCT (case_number, day)) AS num_hearings, count(DISTINCT court_location) AS num_locations,
    count(DISTINCT case_number) FILTER (WHERE day = first_day) AS num_new_cases
FROM (
    SELECT *, min(day) OVER (PARTITION BY county, case_number) AS first_day
    FROM (SELECT *, {sql.day(sql.cell_by_heading("Date"))} AS day FROM ({_EVICTION_LINES})))
WHERE day IS NOT NULL
GROUP BY 1, 2"""

_EXPORTED_COLUMNS = """case_number, court_location, scraped_on, hearing_dates, hearing_times, durations, party_names,
    hearing_type, locations, divisions"""

COUNTY_PAYLOAD_EXPORT = f"""
SELECT county, payload_no, endpoint_id, list(case_number ORDER BY page_id, case_number) AS case_numbers,
    {payload(_EXPORTED_COLUMNS, "page_id, case_number")} AS payload
FROM (
    SELECT *, (row_number() OVER (PARTITION BY county ORDER BY page_id, case_number) - 1) // 10 AS payload_no
    FROM ({COUNTY_FED_DOCKET})
        JOIN (SELECT county, min(endpoint_id) AS endpoint_id FROM counties GROUP BY county) USING (county)
    WHERE endpoint_id IS NOT NULL)
GROUP BY county, payload_no, endpoint_id"""

_STATE_NUMBER_PATTERN = r"^C([^ \t\r\n]{2})(20[0-9]{2})C([0-9]+)$"


def _concat_party_names(role: str) -> str:
    party_rows = f"list_filter(grid[2:], lambda line: {sql.cell_by_heading('Party Type')} = '{role}')"
    return f"list_aggregate(list_transform({party_rows}, lambda line: {sql.cell_by_heading('Party Name')}), 'string_agg', '; ')"


TERMINAL_CASE_PARTIES = rf"""
SELECT case_number, page_id,
    CASE WHEN regexp_matches(case_number, '{_STATE_NUMBER_PATTERN}')
        THEN regexp_replace(case_number, '{_STATE_NUMBER_PATTERN}', '\1/C/\2/C/\3') END AS lookup_path,
    {_concat_party_names("Plaintiff")} AS plaintiff, {_concat_party_names("Defendant")} AS defendant
FROM (SELECT *, grid[1] AS header FROM ({_pages_with_table_cells("terminal_pages", "partyTable")}))
QUALIFY page_id = max(page_id) OVER (PARTITION BY case_number)"""

COUNTY_CASES_WITH_PARTIES = f"""
SELECT county, case_number, court_location, hearing_dates, plaintiff, defendant,
    CASE WHEN plaintiff IS NOT NULL AND defendant IS NOT NULL THEN 'complete'
        WHEN found.page_id IS NOT NULL THEN 'partial'
        WHEN case_number IN (SELECT case_number FROM terminal_pages) THEN 'failed'
        ELSE 'not_fetched' END AS lookup_state
FROM (SELECT * FROM ({COUNTY_FED_DOCKET}) QUALIFY page_id = max(page_id) OVER (PARTITION BY county, case_number))
    LEFT JOIN ({TERMINAL_CASE_PARTIES}) AS found USING (case_number)"""

CASE_ID_PARTS = rf"""
SELECT case_number, county_code, case_year, case_serial, county, loose_county, loose_year, loose_serial,
    coalesce(county_code = loose_county AND case_year = loose_year AND case_serial = loose_serial, false)
        AS readings_agree
FROM (
    SELECT DISTINCT case_number,
        nullif(regexp_extract(case_number, '{_STATE_NUMBER_PATTERN}', 1), '') AS county_code,
        nullif(regexp_extract(case_number, '{_STATE_NUMBER_PATTERN}', 2), '') AS case_year,
        nullif(regexp_extract(case_number, '{_STATE_NUMBER_PATTERN}', 3), '') AS case_serial,
        nullif(regexp_extract(case_number, 'C([^ \t\r\n][^ \t\r\n])', 1), '') AS loose_county,
        nullif(regexp_extract(case_number, '20[0-9][0-9]'), '') AS loose_year,
        regexp_extract_all(case_number, 'C([0-9]+)', 1)[2] AS loose_serial
    FROM terminal_pages)
    LEFT JOIN counties USING (county_code)"""

TERMINAL_LOOKUP_REQUESTS = rf"""
SELECT case_number, regexp_replace(case_number, '{_STATE_NUMBER_PATTERN}', '\1/C/\2/C/\3') AS lookup_path,
    count(page_id) AS num_attempts
FROM (SELECT case_number FROM ({_EVICTION_LINES}) EXCEPT SELECT case_number FROM ({TERMINAL_CASE_PARTIES}))
    LEFT JOIN terminal_pages USING (case_number)
WHERE regexp_matches(case_number, '{_STATE_NUMBER_PATTERN}')
GROUP BY case_number"""

COUNTY_DAYS_TO_HEARING = f"""
WITH heard AS (
    SELECT county, case_number, min({sql.day(sql.cell_by_heading("Date"))}) AS heard_on FROM ({_EVICTION_LINES}) GROUP BY 1, 2),
events AS (
    SELECT case_number, grid[1] AS header, unnest(grid[2:]) AS line
    FROM ({_pages_with_table_cells("terminal_pages", "caseHistoryTable")})),
filed AS (
    SELECT case_number, min({sql.day(sql.cell_by_heading("Date"))}) AS filed_on
    FROM events WHERE {sql.code(sql.cell_by_heading("Event"))} = 'COMPLAINT' GROUP BY case_number)
SELECT county, year(filed_on)::INTEGER AS filing_year, count(*) AS num_cases,
    min(heard_on - filed_on)::INTEGER AS min_days, avg(heard_on - filed_on) AS avg_days,
    max(heard_on - filed_on)::INTEGER AS max_days
FROM heard JOIN filed USING (case_number)
WHERE heard_on >= filed_on
GROUP BY 1, 2"""


def _split_party_names(separator: str) -> str:
    names = f"list_transform(string_split(coalesce(defendant, ''), '{separator}'), lambda piece: trim(piece, ' '))"
    return f"list_filter({names}, lambda name: {sql.code('name')} NOT IN ('', 'ALLOTHEROCCUPANTS'))"


REGIONAL_CASE_TABLE = f"""
WITH last_days AS (
    SELECT county, case_number, max({sql.day(sql.cell_by_heading("Date"))}) AS day FROM ({_EVICTION_LINES}) GROUP BY 1, 2),
cases AS (
    SELECT 'city' AS court, '' AS county, case_number, hearing_date, room AS location, plaintiff,
        {_split_party_names("|")} AS defendants, writ_of_restitution, evicted_flag
    FROM ({sql.SHEET_CASES})
    UNION ALL SELECT 'county', county, case_number, day, court_location, plaintiff, {_split_party_names(";")}, NULL, NULL
    FROM ({COUNTY_CASES_WITH_PARTIES}) JOIN last_days USING (county, case_number))
SELECT * EXCLUDE (landlord), CASE WHEN landlord <> '' THEN count(*) OVER same END AS plaintiff_cases,
    CASE WHEN landlord <> '' THEN count(DISTINCT (court, county)) OVER same END AS plaintiff_courts
FROM (SELECT *, {sql.code("plaintiff")} AS landlord FROM cases)
WINDOW same AS (PARTITION BY landlord)"""
