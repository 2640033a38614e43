"""DuckDB SQL equivalents of the queries in ``records``."""

from docketry.queries import shared_sql as sql

DERIVE_CASE_COLUMNS = f"""
SELECT record_id, batch_no, {sql.CASE_LIST}, {sql.CALENDAR}, writ_of_restitution, evicted_flag,
    count(*) OVER (PARTITION BY case_number, hearing_date) AS num_hearings
FROM ({sql.FLAGGED_RECORDS})"""

HISTORY_ENTRIES = f"""
SELECT record_id, place::INTEGER AS entry_no, case_number, {sql.time("parts[1]")} AS acted_at,
    CASE WHEN len(parts) > 1 THEN {sql.code("parts[2]")} END AS action_code,
    parts[3] AS act_status, len(parts) <> 3 AS malformed
FROM (
    SELECT record_id, case_number, string_split(unnest(entries), '|') AS parts, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, string_split(action_history, ',') AS entries FROM case_records WHERE action_history <> ''))"""

_DATED_RECORDS = f"""
SELECT * REPLACE ({sql.day("hearing_date")} AS hearing_date) FROM case_records WHERE {sql.HAS_CASE_NUMBER}"""

HEARINGS_PER_CASE_DATE = f"""
SELECT case_number, hearing_date, count(*) AS num_hearings, count(DISTINCT nullif(room, '')) AS num_rooms,
    count(DISTINCT nullif(scraped_on, '')) AS num_scrape_days
FROM ({_DATED_RECORDS}) WHERE hearing_date IS NOT NULL
GROUP BY case_number, hearing_date"""

DEDUPE_HEARING_RECORDS = f"""
SELECT record_id, {sql.CASE_LIST}, count(*) OVER hearing AS num_copies
FROM case_records WHERE {sql.HAS_CASE_NUMBER}
WINDOW hearing AS (PARTITION BY case_number, hearing_date, room)
QUALIFY record_id = min(record_id) OVER hearing"""

LATEST_CASE_VALUES = f"""
SELECT case_number,
    {sql.last_values(("hearing_date", *sql.DETAILS), "hearing_date NULLS LAST, scraped_on NULLS LAST, record_id")},
    count(*) AS num_records
FROM ({_DATED_RECORDS})
GROUP BY case_number"""

LATEST_FIRST = "hearing_date DESC, scraped_on DESC NULLS FIRST, record_id DESC"

LATEST_WHOLE_RECORD = f"""
SELECT {sql.CASE_LIST}, record_id, batch_no FROM ({sql.EVICTION_RECORDS})
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY {LATEST_FIRST}) = 1"""


def payload(fields: str, order_by: str) -> str:
    """Build an aggregate expression that serializes a group's rows as one JSON request body."""
    return f"to_json({{'records': list({{'fields': struct_pack({fields})}} ORDER BY {order_by})}})::VARCHAR"


EXPORT_PAYLOAD_BATCHES = f"""
SELECT payload_no, count(*)::INTEGER AS num_records, min(record_id) AS first_record_id,
    max(record_id) AS last_record_id, {payload(sql.CASE_LIST, "record_id")} AS payload
FROM (
    SELECT *, (row_number() OVER (ORDER BY record_id) - 1) // 10 AS payload_no
    FROM case_records WHERE case_type = 'FED')
GROUP BY payload_no"""

CASE_OUTCOMES = f"""
SELECT case_number, writ_of_restitution,
    writ_of_restitution AND NOT coalesce(latest_dismissal_at >= latest_writ_at, false) AS evicted_flag,
    latest_writ_at, latest_dismissal_at, last_action_at
FROM (
    SELECT case_number, bool_or(action_code = {sql.WRIT}) AS writ_of_restitution,
        max(acted_at) FILTER (WHERE action_code = {sql.WRIT}) AS latest_writ_at,
        max(acted_at) FILTER (WHERE action_code IN {sql.DISMISSALS}) AS latest_dismissal_at,
        max(acted_at) AS last_action_at
    FROM ({sql.CODED_ACTIONS}) GROUP BY case_number)"""

ACTION_OUTCOME_FLAGS = f"SELECT * EXCLUDE (last_action_at) FROM ({CASE_OUTCOMES})"

ACTION_HISTORY_ASSEMBLY = f"""
SELECT scrape_id, case_number,
    string_agg(concat(act_date, '|', act_description, '|', act_status), ', '
        ORDER BY coalesce(act_date, ''), action_id) AS action_history,
    count(*) AS num_actions,
    bool_or(regexp_matches(concat(act_date, act_description, act_status), '[,|]')) AS ambiguous
FROM (SELECT DISTINCT * FROM case_actions WHERE {sql.HAS_CASE_NUMBER})
GROUP BY scrape_id, case_number"""

PARTY_LISTS_BY_ROLE = f"""
SELECT scrape_id, case_number,
    string_agg(party, ', ' ORDER BY party_id) FILTER (WHERE sues) AS plaintiff,
    string_agg(party, '| ' ORDER BY party_id) FILTER (WHERE is_sued) AS defendant,
    string_agg(attorney, ', ' ORDER BY party_id) FILTER (WHERE sues) AS plaintiff_attorney,
    string_agg(attorney, ', ' ORDER BY party_id) FILTER (WHERE is_sued) AS defendant_attorney,
    count(*) FILTER (WHERE sues) AS num_plaintiffs,
    count(*) FILTER (WHERE is_sued) AS num_defendants
FROM (
    SELECT DISTINCT *, coalesce(party_name, '') AS party, coalesce(attorney_name, '') AS attorney,
        party_type = 'PLAINTIFF' AS sues, party_type = 'DEFENDANT' AS is_sued
    FROM case_parties WHERE {sql.HAS_CASE_NUMBER})
GROUP BY scrape_id, case_number"""

ACTION_VOCABULARY = f"""
SELECT action_code, count(*) AS num_lines,
    count(DISTINCT case_number) FILTER (WHERE {sql.HAS_CASE_NUMBER}) AS num_cases,
    count(DISTINCT act_description) AS num_spellings,
    first(act_description ORDER BY uses DESC, act_description) AS usual_spelling,
    CASE WHEN action_code = {sql.WRIT} THEN 'writ'
        WHEN action_code IN {sql.DISMISSALS} THEN 'dismissal'
        WHEN action_code LIKE '%RESTITUTION%' OR action_code LIKE '%DISMISS%' THEN 'near_miss'
        ELSE 'other' END AS outcome_role
FROM (
    SELECT *, {sql.code("act_description")} AS action_code, count(*) OVER (PARTITION BY act_description) AS uses
    FROM (SELECT DISTINCT * FROM case_actions WHERE act_description IS NOT NULL))
GROUP BY action_code"""

COMPACT_ACTION_LOG = f"""
SELECT case_number, coalesce(act_date, '') AS act_date, action_code, acted_at,
    last(act_status ORDER BY scraped_on, action_id) FILTER (WHERE act_status IS NOT NULL) AS latest_status,
    min(scraped_on) AS first_seen, max(scraped_on) AS last_seen, count(DISTINCT scrape_id) AS num_scrapes
FROM ({sql.CODED_ACTIONS})
GROUP BY 1, 2, 3, 4"""


def _filter_latest_scrape(query: str, log_table: str) -> str:
    return f"""
    SELECT * FROM ({query}) JOIN (SELECT DISTINCT scrape_id, case_number, scraped_on FROM {log_table})
        USING (scrape_id, case_number)
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY scraped_on DESC, scrape_id DESC) = 1"""


CASE_RECORDS_FROM_LOGS = sql.with_flags(
    f"""
SELECT case_number, plaintiff, defendant, plaintiff_attorney, defendant_attorney, action_history
FROM ({_filter_latest_scrape(PARTY_LISTS_BY_ROLE, "case_parties")})
    FULL JOIN ({_filter_latest_scrape(ACTION_HISTORY_ASSEMBLY, "case_actions")}) USING (case_number)"""
)
