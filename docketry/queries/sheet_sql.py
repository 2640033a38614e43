"""DuckDB SQL equivalents of the queries in ``sheet``."""

from docketry.queries import shared_sql as sql

LOAD_STORED_CASES = sql.LOADED_SHEET

STORED_CASE_PROBLEMS = f"""
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN NOT {sql.HAS_CASE_NUMBER} THEN 'no_case_number' WHEN copy_no > 1 THEN 'repeated_case' END,
        CASE WHEN hearing_date IS NULL THEN 'bad_date'
            WHEN hearing_year IS DISTINCT FROM year(hearing_date)
                OR hearing_month IS DISTINCT FROM month(hearing_date)
                OR hearing_week IS DISTINCT FROM weekofyear(hearing_date) THEN 'calendar_mismatch' END,
        CASE WHEN case_type <> 'FED' THEN 'not_fed' END,
        CASE WHEN writ_of_restitution IS NULL OR evicted_flag IS NULL THEN 'bad_flag'
            WHEN evicted_flag AND NOT writ_of_restitution THEN 'evicted_without_writ' END]) AS problem,
        case_number
    FROM (SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY row_id) AS copy_no FROM ({sql.TYPED_SHEET})))
WHERE problem IS NOT NULL"""

_SAVED_FLAGS = f"""
SELECT row_id, case_number, writ_of_restitution AS stored_writ, evicted_flag AS stored_evicted, action_history
FROM ({sql.LOADED_SHEET})"""

STALE_FLAG_AUDIT = f"""
SELECT row_id, case_number, stored_writ, stored_evicted,
    writ_of_restitution AS history_writ, evicted_flag AS history_evicted
FROM ({sql.with_flags(_SAVED_FLAGS)})
WHERE stored_writ IS DISTINCT FROM writ_of_restitution OR stored_evicted IS DISTINCT FROM evicted_flag"""

_NOTE_COLUMNS = ("outreach", "volunteer", "remarks")
_OLDEST_FIRST = "hearing_date NULLS FIRST, CASE WHEN trim(seen, ' ') <> '' THEN seen END NULLS FIRST, row_id"
_LAST_NON_BLANK_VALUES = ", ".join(
    f"coalesce(last({name} ORDER BY {_OLDEST_FIRST}) FILTER (WHERE trim({name}, ' ') <> ''), '') AS {name}"
    for name in sql.DETAILS
)
_FIRST_NOTE_ROW_IDS = ", ".join(
    f"min(row_id) OVER (PARTITION BY case_number, {name}) AS first_{name}"
    for name in _NOTE_COLUMNS
)
_CONCATENATED_NOTES = ", ".join(
    f"""coalesce(string_agg({name}, '; ' ORDER BY row_id)
        FILTER (WHERE trim({name}, ' ') <> '' AND row_id = first_{name}), '') AS {name}"""
    for name in _NOTE_COLUMNS
)

_CASES_BY_NUMBER = f"""
SELECT min(row_id) AS row_id, case_number, {_LAST_NON_BLANK_VALUES}, {_CONCATENATED_NOTES},
    {sql.last_values(("hearing_date", "num_hearings"), _OLDEST_FIRST)}
FROM (SELECT *, scraped_on AS seen, {_FIRST_NOTE_ROW_IDS} FROM ({sql.LOADED_SHEET}) WHERE case_type = 'FED')
GROUP BY case_number"""

DEDUPLICATED_SHEET = f"""
SELECT row_id, {sql.CASE_LIST}, {sql.CALENDAR}, writ_of_restitution, evicted_flag,
    coalesce(num_hearings, 1) AS num_hearings, outreach, volunteer, remarks
FROM ({sql.with_flags(_CASES_BY_NUMBER)})
WHERE hearing_date IS NOT NULL"""

EXPORT_CASE_SHEET = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY hearing_date NULLS FIRST, row_id) AS row_id) FROM ({sql.LOADED_SHEET})"""

_ROWS_WITH_HEARING_DATE = f"""
SELECT hearing_date, {sql.CALENDAR}, writ_of_restitution, evicted_flag
FROM ({sql.LOADED_SHEET}) WHERE hearing_date IS NOT NULL"""

WEEKLY_TOTALS = f"""
SELECT hearing_year, hearing_week, date_trunc('week', min(hearing_date))::DATE AS week_start, {sql.TOTALS}
FROM ({_ROWS_WITH_HEARING_DATE}) GROUP BY hearing_year, hearing_week"""

WEEKLY_TOTALS_ISO = f"""
SELECT date_trunc('week', hearing_date)::DATE AS week_start, isoyear(hearing_date)::INTEGER AS iso_year,
    hearing_week AS iso_week, {sql.TOTALS}
FROM ({_ROWS_WITH_HEARING_DATE}) GROUP BY 1, 2, 3"""

MONTHLY_TOTALS = f"""
SELECT hearing_year, hearing_month, {sql.TOTALS} FROM ({_ROWS_WITH_HEARING_DATE}) GROUP BY hearing_year, hearing_month"""
