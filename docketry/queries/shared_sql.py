"""DuckDB expressions and subqueries shared by the SQL versions of the queries.

The statements are written for clarity, with windows and plain joins, and share no logic with the Spark jobs.
"""

DETAILS = (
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
FLAGS = ("writ_of_restitution", "evicted_flag")
DETAIL_LIST = ", ".join(DETAILS)
CASE_LIST = f"case_number, hearing_date, {DETAIL_LIST}"

HAS_CASE_NUMBER = "case_number NOT IN ('', 'nan')"
WRIT = "'WRITOFRESTITUTION'"
DISMISSALS = "('DISMISSEDWITHPREJUDICE', 'DISMISSEDWITHOUTPREJUDICE')"

CALENDAR = """year(hearing_date)::INTEGER AS hearing_year,
    month(hearing_date)::INTEGER AS hearing_month,
    weekofyear(hearing_date)::INTEGER AS hearing_week"""

WRITS = "count(*) FILTER (WHERE writ_of_restitution)"
EVICTIONS = "count(*) FILTER (WHERE evicted_flag)"
TOTALS = f"""count(*) AS num_fed_hearings,
    {WRITS} AS num_writ_restitution,
    {EVICTIONS} AS num_evictions,
    {EVICTIONS} / count(*) AS eviction_rate,
    {WRITS} / count(*) AS judgement_rate,
    ({WRITS} - {EVICTIONS}) / count(*) AS mediation_rate"""


def code(expr: str) -> str:
    """Normalize a string to uppercase alphanumeric characters."""
    return rf"upper(replace(regexp_replace(coalesce({expr}, ''), '[^\pL\pN]', '', 'g'), 'ß', 'ss'))"


def time(expr: str) -> str:
    """Parse a string as a timestamp, yielding null if it is invalid."""
    time_pattern = (
        r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d| (0?[1-9]|1[0-2]):[0-5]\d [AP]M)?"
    )
    formats = [
        date_fmt + time_fmt
        for date_fmt in ("%Y-%m-%d", "%m/%d/%Y")
        for time_fmt in ("", " %H:%M:%S", " %I:%M %p")
    ]
    with_full_year = (
        rf"regexp_replace(trim({expr}, ' '), '^(\d+/\d+/)(\d\d( |$))', '\120\2')"
    )
    pattern = rf"((19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(19|20)\d\d){time_pattern}"
    return f"CASE WHEN regexp_full_match({with_full_year}, '{pattern}') THEN try_strptime({with_full_year}, {formats}) END"


def day(expr: str) -> str:
    """Parse a string as a date, yielding null if it is invalid."""
    return f"({time(expr)})::DATE"


def flag(expr: str) -> str:
    """Parse a string as a boolean, yielding null if it is invalid."""
    return f"CASE lower(trim({expr}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def tenants(defendant: str) -> str:
    """Extract the distinct normalized tenant names from a pipe-delimited defendant string."""
    codes = (
        f"list_transform(string_split({defendant}, '|'), lambda piece: {code('piece')})"
    )
    return f"list_distinct(list_filter({codes}, lambda name: name NOT IN ('', 'ALLOTHEROCCUPANTS')))"


def last_values(columns: tuple[str, ...], order_by: str) -> str:
    """Build aggregate expressions for each column's last non-null value."""
    return ", ".join(
        f"last({name} ORDER BY {order_by}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in columns
    )


def eviction_hearings(relation: str) -> str:
    """Parse ``hearing_date`` and filter a table or subquery to eviction rows with a case number and a valid date."""
    return f"""
    SELECT * FROM (SELECT * REPLACE ({day("hearing_date")} AS hearing_date) FROM {relation})
    WHERE case_type = 'FED' AND {HAS_CASE_NUMBER} AND hearing_date IS NOT NULL"""


def action_times(codes: str) -> str:
    """Extract the timestamp strings of the ``action_history`` entries with one of the given action codes."""
    entries = "list_transform(string_split(coalesce(action_history, ''), ','), lambda e: string_split(e, '|'))"
    return f"list_transform(list_filter({entries}, lambda f: {code('f[2]')} IN {codes}), lambda f: f[1])"


def with_flags(query: str) -> str:
    """Add the writ and eviction flags, derived from ``action_history``, to a query."""
    return f"""
    SELECT * EXCLUDE (writs, dismissals), len(writs) > 0 AS writ_of_restitution,
        len(writs) > 0 AND NOT coalesce(
            list_max(list_transform(dismissals, lambda t: {time("t")}))
            >= list_max(list_transform(writs, lambda t: {time("t")})), false) AS evicted_flag
    FROM (SELECT *, {action_times(f"({WRIT})")} AS writs, {action_times(DISMISSALS)} AS dismissals FROM ({query}))"""


def aggregate_cases(
    query: str, arrival_order: str, note_columns: tuple[str, ...] = ()
) -> str:
    """Aggregate a query to one row per case with the latest non-null values, dropping cases with no hearing date."""
    order_by = f"hearing_date NULLS LAST, scraped_on NULLS LAST, {arrival_order}"
    return f"""
    SELECT {CASE_LIST}, {CALENDAR}, {", ".join((*FLAGS, "num_hearings", *note_columns))}
    FROM (
        SELECT case_number, max(hearing_date) AS hearing_date, {last_values((*DETAILS, *FLAGS, *note_columns), order_by)},
            count(*) FILTER (WHERE hearing_date = last_day) AS num_hearings
        FROM (SELECT *, max(hearing_date) OVER (PARTITION BY case_number) AS last_day FROM ({query}))
        GROUP BY case_number)
    WHERE hearing_date IS NOT NULL"""


def _number(column: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract(trim({column}, ' '), '^(\d{{1,9}})(\.0)?$', 1) AS {data_type}) AS {column}"


TYPED_SHEET = f"""
SELECT * REPLACE (
    {day("hearing_date")} AS hearing_date,
    {flag("writ_of_restitution")} AS writ_of_restitution,
    {flag("evicted_flag")} AS evicted_flag,
    {_number("hearing_year", "INTEGER")},
    {_number("hearing_month", "INTEGER")},
    {_number("hearing_week", "INTEGER")},
    {_number("num_hearings", "BIGINT")})
FROM stored_cases"""

LOADED_SHEET = f"{TYPED_SHEET} WHERE {HAS_CASE_NUMBER}"

SHEET_CASES = f"""
SELECT *, {code("plaintiff")} AS plaintiff_code FROM ({LOADED_SHEET})
WHERE case_type = 'FED' AND hearing_date IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY case_number)"""

EVICTION_RECORDS = eviction_hearings("case_records")
FLAGGED_RECORDS = with_flags(EVICTION_RECORDS)

CODED_ACTIONS = f"""
SELECT *, {code("act_description")} AS action_code, {time("act_date")} AS acted_at
FROM case_actions WHERE {HAS_CASE_NUMBER}"""

VISIBLE_HTML = "regexp_replace(html, '(?s)<!--.*?-->', '', 'g')"


def has_class(class_name: str) -> str:
    """Build a regex that matches a class attribute containing the given class."""
    return rf"""\s(?i:class)=["'']([^"'']*\s)?{class_name}(\s[^"'']*)?["'']"""


def has_id(element_id: str) -> str:
    """Build a regex that matches an id attribute with exactly the given value."""
    return rf"""\s(?i:id)=["'']{element_id}["'']"""


def tables(attribute_pattern: str) -> str:
    """Extract the page's HTML tables that match the attribute pattern."""
    return f"regexp_extract_all({VISIBLE_HTML}, '(?s)<(?i:table)[^>]*{attribute_pattern}.*?</(?i:table)>')"


def rows(markup: str) -> str:
    """Extract the inner HTML of each table row."""
    return rf"regexp_extract_all({markup}, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)"


def cells(row: str) -> str:
    """Extract each cell of a row, including its tags."""
    return rf"regexp_extract_all({row}, '(?is)<t[dh]\b.*?</t[dh]>')"


def text(markup: str) -> str:
    """Strip HTML tags and decode the entities used in court pages."""
    text_expr = f"regexp_replace({markup}, '</?[a-zA-Z][^>]*>', '', 'g')"
    for entity, code_point in {
        "lt": 60,
        "gt": 62,
        "quot": 34,
        "#39": 39,
        "nbsp": 160,
        "amp": 38,
    }.items():
        text_expr = f"replace({text_expr}, '&{entity};', chr({code_point}))"
    return text_expr


def tidy_text(markup: str) -> str:
    """Extract text from markup with whitespace collapsed and trimmed, yielding null if it is empty."""
    return rf"nullif(trim(regexp_replace({text(markup)}, '[ \t\r\n]+', ' ', 'g'), ' '), '')"


def table_cells(table: str, parse_cell=text) -> str:
    """Parse an HTML table into a list of rows, each a list of cell values."""
    return f"list_transform({rows(table)}, lambda tr: list_transform({cells('tr')}, lambda td: {parse_cell('td')}))"


def cell_by_heading(heading: str) -> str:
    """Look up a cell in ``line`` by the position of its heading in ``header``."""
    return f"line[list_position(header, '{heading}')]"
