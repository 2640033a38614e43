"""DuckDB SQL equivalents of the queries in ``pages``."""

from docketry.queries import shared_sql as sql


def _element_text(css_class: str) -> str:
    pattern = rf"(?s)<(\w+)[^>]*{sql.has_class(css_class)}[^>]*>(.*)"
    end_tag = f"'</' || lower(regexp_extract(tr, '{pattern}', 1))"
    rest = f"regexp_extract(tr, '{pattern}', 4)"
    content = f"left({rest}, instr(lower({rest}) || {end_tag}, {end_tag}) - 1)"
    return f"CASE WHEN regexp_matches(tr, '{pattern}') THEN {sql.text(content)} END"


DOCKET_LINES = f"""
SELECT * FROM (
    SELECT page_id, (place - 1)::INTEGER AS line_no, hearing_date, room,
        {_element_text("case_no")} AS case_number,
        {_element_text("center")} AS center,
        {_element_text("courtroom")} AS courtroom,
        {_element_text("disposition")} AS disposition,
        {_element_text("defendant")} AS party_name,
        {_element_text("date")} AS listed_time
    FROM (
        SELECT page_id, hearing_date, room, unnest(trs) AS tr, generate_subscripts(trs, 1) AS place
        FROM (SELECT *, {sql.rows(sql.VISIBLE_HTML)} AS trs FROM docket_pages)))
WHERE line_no > 0 AND case_number IS NOT NULL"""

DOCKET_REQUEST_GRID = f"""
WITH grid AS (
    SELECT day::DATE AS hearing_date, unnest(['104', '170', '186', '175']) AS room
    FROM generate_series(DATE '2019-01-01', DATE '2021-12-31', INTERVAL 1 DAY) AS days(day)),
listed AS (SELECT page_id, count(*) AS lines FROM ({DOCKET_LINES}) WHERE case_number <> '' GROUP BY page_id),
fetched AS (
    SELECT {sql.day("hearing_date")} AS hearing_date, room, page_id, lines
    FROM docket_pages LEFT JOIN listed USING (page_id))
SELECT hearing_date, room, 'date=' || hearing_date || '&room=' || room AS request_key,
    count(page_id) AS num_pages, coalesce(sum(lines), 0)::BIGINT AS num_listed,
    CASE WHEN num_pages = 0 THEN 'missing' WHEN num_listed = 0 THEN 'no_cases' ELSE 'listed' END AS coverage
FROM grid LEFT JOIN fetched USING (hearing_date, room)
GROUP BY hearing_date, room"""

CASE_FETCH_REQUESTS = f"""
WITH listed AS (
    SELECT case_number, {sql.day("hearing_date")} AS day, room, count(*) AS num_lines
    FROM ({DOCKET_LINES}) WHERE {sql.HAS_CASE_NUMBER} GROUP BY ALL),
fetched AS (
    SELECT case_number, {sql.day("hearing_date")} AS day, room, max(page_id) AS case_page_id
    FROM case_pages GROUP BY ALL)
SELECT case_number, day AS hearing_date, room, num_lines,
    'casenumber=' || case_number || '&date=' || day || '&room=' || room AS request_key, case_page_id
FROM listed LEFT JOIN fetched USING (case_number, day, room)
WHERE day IS NOT NULL"""


def _labelled(label: str) -> str:
    label_filter = f"FILTER (WHERE label = '{label}')"
    return f"CASE count(*) {label_filter} WHEN 0 THEN '' WHEN 1 THEN min(found) {label_filter} END"


_STATUS_ROWS = f"""
SELECT page_id, case_number, {sql.rows("status")} AS trs
FROM (SELECT *, {sql.tables(sql.has_class("status"))}[1] AS status FROM case_pages)
WHERE status IS NOT NULL"""

CASE_PAGE_STATUS_VALUES = f"""
WITH status_rows AS ({_STATUS_ROWS}),
status_cells AS (
    SELECT page_id, tds, generate_subscripts(tds, 1) AS place
    FROM (SELECT page_id, {sql.cells("unnest(trs)")} AS tds FROM status_rows)),
pairs AS (
    SELECT page_id, {sql.text("tds[place]")} AS label, {sql.text("tds[place + 1]")} AS found
    FROM status_cells WHERE tds[place + 1] ILIKE '<td%')
SELECT page_id, case_number,
    {_labelled("Case Title:")} AS case_title,
    {_labelled("Type:")} AS case_type,
    {_labelled("Total:")} AS total_amount,
    case_title IS NULL OR case_type IS NULL OR total_amount IS NULL AS repeated_label
FROM status_rows LEFT JOIN pairs USING (page_id)
GROUP BY page_id, case_number"""


def _well_formed_rows(tables_expr: str) -> str:
    """Build SQL selecting the HTML table rows whose cell count matches their header, numbered per page."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY table_no, place)::INTEGER AS line_no
    FROM (
        SELECT page_id, case_number, table_no, grid[1] AS header, unnest(grid) AS line,
            generate_subscripts(grid, 1) AS place
        FROM (
            SELECT *, {sql.table_cells("markup")} AS grid
            FROM (
                SELECT page_id, case_number, unnest(found) AS markup, generate_subscripts(found, 1) AS table_no
                FROM (SELECT *, {tables_expr} AS found FROM case_pages))))
    WHERE place > 1 AND len(line) = len(header)"""


CASE_PAGE_PARTY_ROWS = f"""
SELECT page_id, line_no AS party_no, case_number, {sql.cell_by_heading("Party Type")} AS party_type,
    {sql.cell_by_heading("Name")} AS party_name, {sql.cell_by_heading("Attorney Name")} AS attorney_name
FROM ({_well_formed_rows(sql.tables(sql.has_class("party")))})"""

CASE_PAGE_ACTION_ROWS = f"""
SELECT *, {sql.time("act_date")} AS acted_at
FROM (
    SELECT page_id, line_no AS action_no, case_number, {sql.cell_by_heading("Act Date")} AS act_date,
        {sql.cell_by_heading("Description")} AS act_description, {sql.cell_by_heading("Status")} AS act_status
    FROM ({_well_formed_rows(sql.tables(sql.has_class("actions")) + "[:1]")}))"""


def _concat_by_role(column: str, role: str, separator: str) -> str:
    return f"string_agg(coalesce({column}, ''), '{separator}' ORDER BY party_no) FILTER (WHERE party_type = '{role}')"


PARSED_PAGES = f"""
WITH sides AS (
    SELECT page_id,
        {_concat_by_role("party_name", "PLAINTIFF", ", ")} AS plaintiff,
        {_concat_by_role("party_name", "DEFENDANT", "| ")} AS defendant,
        {_concat_by_role("attorney_name", "PLAINTIFF", ", ")} AS plaintiff_attorney,
        {_concat_by_role("attorney_name", "DEFENDANT", ", ")} AS defendant_attorney
    FROM ({CASE_PAGE_PARTY_ROWS}) GROUP BY page_id),
histories AS (
    SELECT page_id, string_agg(concat(act_date, '|', act_description, '|', act_status), ', '
        ORDER BY act_date, action_no) AS action_history
    FROM ({CASE_PAGE_ACTION_ROWS}) GROUP BY page_id)
SELECT page_id, {sql.CASE_LIST},
    CASE WHEN coalesce(html, '') = '' THEN 'no_content'
        WHEN coalesce(len(trs), 0) = 0 THEN 'no_status_table'
        WHEN repeated_label THEN 'repeated_label'
        WHEN plaintiff IS NULL THEN 'no_plaintiff'
        WHEN defendant IS NULL THEN 'no_defendant'
        WHEN action_history IS NULL THEN 'no_actions' END AS reason
FROM case_pages
    LEFT JOIN ({_STATUS_ROWS}) USING (page_id, case_number)
    LEFT JOIN ({CASE_PAGE_STATUS_VALUES}) USING (page_id, case_number)
    LEFT JOIN sides USING (page_id)
    LEFT JOIN histories USING (page_id)"""

CASE_PAGE_RECORDS = (
    f"SELECT * EXCLUDE (reason) FROM ({PARSED_PAGES}) WHERE reason IS NULL"
)

CASE_PAGE_FAILURES = f"""
SELECT page_id, case_number, hearing_date, room, scraped_on, reason FROM ({PARSED_PAGES}) WHERE reason IS NOT NULL"""

ARCHIVE_EVICTION_PAGES = f"""
SELECT scraped_on, count(*) FILTER (WHERE kept) AS pages_kept, count(*) FILTER (WHERE NOT kept) AS pages_left_out,
    count(DISTINCT case_number) FILTER (WHERE NOT kept) AS cases_left_out
FROM (
    SELECT *, case_number IN (SELECT case_number FROM ({CASE_PAGE_STATUS_VALUES}) WHERE case_type = 'FED') AS kept
    FROM case_pages)
GROUP BY scraped_on"""

_RUN_REQUESTS = f"""
SELECT * FROM ({CASE_FETCH_REQUESTS})
WHERE hearing_date BETWEEN DATE '2019-01-01' AND DATE '2021-12-31' AND room IN ('104', '170', '186', '175')"""

FLAGGED_PAGES = sql.with_flags(sql.eviction_hearings(f"({CASE_PAGE_RECORDS})"))
SCRAPED_PAGES = f"SELECT * FROM ({FLAGGED_PAGES}) WHERE page_id IN (SELECT case_page_id FROM ({_RUN_REQUESTS}))"

SCRAPE_DOCKET_CASES = f"""
SELECT {sql.CASE_LIST}, {sql.CALENDAR}, writ_of_restitution, evicted_flag,
    count(*) OVER (PARTITION BY case_number, hearing_date) AS num_hearings
FROM ({SCRAPED_PAGES})"""

DOCKET_DISPOSITIONS = f"""
WITH lines AS (
    SELECT *, {sql.day("hearing_date")} AS day, {sql.code("disposition")} AS outcome FROM ({DOCKET_LINES})),
hearings AS (
    SELECT day, room, coalesce(last(outcome ORDER BY page_id, line_no) FILTER (WHERE outcome <> ''), '') AS disposition
    FROM lines WHERE {sql.HAS_CASE_NUMBER} GROUP BY case_number, day, room
    UNION ALL SELECT day, room, outcome FROM (
        SELECT DISTINCT day, room, outcome, listed_time, row_number() OVER (PARTITION BY page_id, outcome, listed_time)
        FROM lines WHERE NOT {sql.HAS_CASE_NUMBER} AND outcome <> ''))
SELECT *, num_hearings / sum(num_hearings) OVER (PARTITION BY room, month_start) AS month_share
FROM (
    SELECT room, date_trunc('month', day)::DATE AS month_start, disposition, count(*) AS num_hearings
    FROM hearings WHERE day IS NOT NULL GROUP BY ALL)"""

_FETCH_FAILURE = rf"""CASE WHEN coalesce(html, '') = '' THEN 'no_content'
    WHEN NOT regexp_matches({sql.VISIBLE_HTML}, '(?i)<table\b') THEN 'no_tables' END"""
_DOCKET_WEEK = f"coalesce(date_trunc('week', {sql.day('scraped_on')} + 2)::DATE::VARCHAR, scraped_on)"

REFETCH_QUEUE = f"""
WITH attempts AS (
    SELECT 'docket_pages' AS page_table, 'date=' || hearing_date || '&room=' || room AS request_key,
        page_id, scraped_on, {_FETCH_FAILURE} AS failure
    FROM docket_pages
    UNION ALL SELECT 'case_pages', 'casenumber=' || case_number || '&date=' || hearing_date || '&room=' || room,
        page_id, scraped_on, reason
    FROM case_pages LEFT JOIN (SELECT page_id, reason FROM ({CASE_PAGE_FAILURES})) USING (page_id)
    UNION ALL SELECT 'county_pages',
        'county=' || county || '&location=' || court_location || '&week=' || {_DOCKET_WEEK},
        page_id, scraped_on, {_FETCH_FAILURE}
    FROM county_pages
    UNION ALL SELECT 'terminal_pages', 'casenumber=' || case_number, page_id, scraped_on, {_FETCH_FAILURE}
    FROM terminal_pages)
SELECT page_table, request_key, count(*) AS num_attempts, count(failure) AS num_failures,
    last(scraped_on ORDER BY page_id) AS last_attempt_on,
    last(scraped_on ORDER BY page_id) FILTER (WHERE failure IS NULL) AS last_success_on,
    last(failure ORDER BY page_id) AS reason
FROM attempts
GROUP BY page_table, request_key
HAVING reason IS NOT NULL"""


def _select_tables(
    pages: str, page_part: str, tables_expr: str, expected_headings: list[str]
) -> str:
    return f"""
    SELECT page_id, scraped_on, '{page_part}' AS page_part, {expected_headings} AS needed, unnest({tables_expr}) AS markup
    FROM {pages}"""


_DOCKET_HEADINGS = [
    "Case #",
    "Date",
    "Time",
    "Duration",
    "Name",
    "Hearing Type",
    "Location",
    "Division",
]
_TABLE_SPECS = [
    (
        "case_pages",
        "party",
        sql.tables(sql.has_class("party")),
        ["Party Type", "Name", "Attorney Name"],
    ),
    (
        "case_pages",
        "actions",
        sql.tables(sql.has_class("actions")),
        ["Act Date", "Description", "Status"],
    ),
    (
        "county_pages",
        "dockettable",
        sql.tables(sql.has_id("dockettable")) + "[:1]",
        _DOCKET_HEADINGS,
    ),
    (
        "terminal_pages",
        "partyTable",
        sql.tables(sql.has_id("partyTable")) + "[:1]",
        ["Party Name", "Party Type"],
    ),
    (
        "terminal_pages",
        "caseHistoryTable",
        sql.tables(sql.has_id("caseHistoryTable")) + "[:1]",
        ["Date", "Event"],
    ),
]
_OPTIONAL_HEADINGS = "('Time', 'Duration', 'Location', 'Division')"

PAGE_TABLE_LAYOUTS = f"""
SELECT page_part, headings, count(DISTINCT page_id) AS num_pages, min(scraped_on) AS first_seen,
    max(scraped_on) AS last_seen,
    list_filter(needed, lambda name: NOT list_contains(headings, name) AND name NOT IN {_OPTIONAL_HEADINGS}) AS missing_headings,
    list_filter(needed, lambda name: NOT list_contains(headings, name) AND name IN {_OPTIONAL_HEADINGS})
        AS missing_optional_headings
FROM (
    SELECT *, coalesce({sql.table_cells("markup", sql.tidy_text)}[1], []) AS headings
    FROM ({" UNION ALL ".join(_select_tables(*spec) for spec in _TABLE_SPECS)}))
GROUP BY page_part, headings, needed"""
