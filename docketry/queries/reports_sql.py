"""DuckDB SQL equivalents of the queries in ``reports``."""

from docketry.queries import shared_sql as sql
from docketry.queries.records_sql import CASE_OUTCOMES, LATEST_FIRST

COURTROOM_OUTCOME_SUBTOTALS = f"""
WITH cases AS ({sql.SHEET_CASES})
SELECT 'room_month' AS grain, room, strftime(hearing_date, '%Y-%m') AS period, {sql.TOTALS} FROM cases GROUP BY 2, 3
UNION ALL SELECT 'room_year', room, strftime(hearing_date, '%Y'), {sql.TOTALS} FROM cases GROUP BY 2, 3
UNION ALL SELECT 'room', room, 'all', {sql.TOTALS} FROM cases GROUP BY room
UNION ALL SELECT 'total', 'all', 'all', {sql.TOTALS} FROM cases HAVING count(*) > 0"""

WEEKLY_TREND = f"""
WITH cases AS (SELECT *, date_trunc('week', hearing_date)::DATE AS week_start FROM ({sql.SHEET_CASES})),
mondays AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM cases),
weeks AS (
    SELECT week_start, count(case_number) AS num_cases, {sql.EVICTIONS} AS num_evictions
    FROM mondays LEFT JOIN cases USING (week_start) GROUP BY week_start)
SELECT *, avg(num_cases) OVER (ORDER BY week_start ROWS 3 PRECEDING) AS avg_cases_4w,
    sum(num_evictions) OVER (ORDER BY week_start)::BIGINT AS evictions_to_date,
    lag(num_cases, 52) OVER (ORDER BY week_start) AS cases_year_before
FROM weeks"""

REPRESENTATION_OUTCOMES = f"""
SELECT *, num_fed_hearings / sum(num_fed_hearings) OVER (PARTITION BY hearing_year) AS year_share
FROM (
    SELECT year(hearing_date)::INTEGER AS hearing_year,
        {sql.code("plaintiff_attorney")} <> '' AS plaintiff_represented,
        {sql.code("defendant_attorney")} <> '' AS defendant_represented, {sql.TOTALS}
    FROM ({sql.SHEET_CASES}) GROUP BY 1, 2, 3)"""

CLAIM_AMOUNTS_MONTHLY = rf"""
SELECT date_trunc('month', hearing_date)::DATE AS month_start, count(*) AS num_cases, count(amount) AS num_amounts,
    sum(amount)::DECIMAL(28, 2) AS sum_amount,
    list(amount ORDER BY amount NULLS LAST)[(count(amount) + 1) // 2] AS median_amount,
    list(amount ORDER BY amount NULLS LAST)[(9 * count(amount) + 9) // 10] AS p90_amount
FROM (
    SELECT hearing_date,
        CASE WHEN regexp_full_match(bare, '\d{{1,12}}(\.\d\d?)?') THEN bare::DECIMAL(18, 2) END AS amount
    FROM (
        SELECT *, replace(regexp_replace(trim(total_amount, ' '), '^\$', ''), ',', '') AS bare
        FROM ({sql.SHEET_CASES})))
GROUP BY 1"""

RESCRAPE_WORKLIST = f"""
SELECT hearing_date, room, count(*) AS num_cases, count(*) FILTER (WHERE unresolved) AS num_unresolved,
    count(*) FILTER (WHERE unresolved AND seen <= hearing_date) AS num_seen_early,
    min(seen) FILTER (WHERE unresolved) AS oldest_scrape
FROM (
    SELECT *, {sql.day("scraped_on")} AS seen,
        len({sql.action_times(f"({sql.WRIT})")}) + len({sql.action_times(sql.DISMISSALS)}) = 0 AS unresolved
    FROM ({sql.SHEET_CASES}))
GROUP BY hearing_date, room
HAVING bool_or(unresolved)"""

OUTREACH_LIST = f"""
SELECT case_number, {sql.code("piece")} AS defendant_code, trim(piece, ' ') AS defendant_name, hearing_date,
    (hearing_date - DATE '2021-10-01')::INTEGER AS days_until, room, plaintiff
FROM (
    SELECT *, unnest(string_split(defendant, '|')) AS piece,
        generate_subscripts(string_split(defendant, '|'), 1) AS place
    FROM ({sql.SHEET_CASES}))
WHERE days_until >= 0 AND {sql.code("defendant_attorney || outreach")} = ''
    AND defendant_code NOT IN ('', 'ALLOTHEROCCUPANTS')
QUALIFY place = min(place) OVER (PARTITION BY case_number, defendant_code)"""

_CASES_WITH_PLAINTIFF = f"SELECT * FROM ({sql.SHEET_CASES}) WHERE plaintiff_code <> ''"

MAIN_EVICTORS = f"""
SELECT *, num_evictions / num_cases AS eviction_rate, row_number() OVER ranked AS evictor_rank,
    sum(num_evictions) OVER ranked / nullif(sum(num_evictions) OVER (), 0) AS cumulative_share
FROM (
    SELECT plaintiff_code, first(plaintiff ORDER BY uses DESC, plaintiff) AS plaintiff_name, count(*) AS num_cases,
        {sql.WRITS} AS num_writs, {sql.EVICTIONS} AS num_evictions
    FROM (SELECT *, count(*) OVER (PARTITION BY plaintiff) AS uses FROM ({_CASES_WITH_PLAINTIFF}))
    GROUP BY plaintiff_code)
WINDOW ranked AS (ORDER BY num_evictions DESC, num_cases DESC, plaintiff_code)"""

TOP_FILERS_BY_MONTH = f"""
WITH counts AS (
    SELECT date_trunc('month', hearing_date)::DATE AS month_start, plaintiff_code, count(*) AS num_cases
    FROM ({_CASES_WITH_PLAINTIFF}) GROUP BY 1, 2)
SELECT counts.month_start,
    row_number() OVER (PARTITION BY counts.month_start ORDER BY counts.num_cases DESC, counts.plaintiff_code)::INTEGER
        AS filer_rank,
    counts.plaintiff_code, counts.num_cases,
    counts.num_cases / sum(counts.num_cases) OVER (PARTITION BY counts.month_start) AS month_share,
    coalesce(earlier.num_cases, 0) AS cases_month_before
FROM counts LEFT JOIN counts AS earlier
    ON earlier.plaintiff_code = counts.plaintiff_code AND earlier.month_start + INTERVAL 1 MONTH = counts.month_start
QUALIFY filer_rank <= 5"""

_TENANCIES = f"SELECT *, unnest({sql.tenants('defendant')}) AS defendant_code FROM ({_CASES_WITH_PLAINTIFF})"

SERIAL_FILINGS = f"""
SELECT plaintiff_code, defendant_code, count(*) AS num_cases, {sql.EVICTIONS} AS num_evictions,
    min(hearing_date) AS first_hearing, max(hearing_date) AS last_hearing, min(gap)::INTEGER AS shortest_gap_days
FROM (
    SELECT *, hearing_date - lag(hearing_date) OVER (PARTITION BY plaintiff_code, defendant_code ORDER BY hearing_date)
        AS gap
    FROM ({_TENANCIES}))
GROUP BY plaintiff_code, defendant_code
HAVING count(*) >= 2"""

ATTORNEY_OUTCOMES = f"""
SELECT party_type, {sql.code("attorney_name")} AS attorney_code, count(DISTINCT case_number) AS num_cases,
    count(DISTINCT nullif({sql.code("party_name")}, '')) AS num_clients,
    count(DISTINCT case_number) FILTER (WHERE writ_of_restitution) AS num_writs,
    count(DISTINCT case_number) FILTER (WHERE evicted_flag) AS num_evictions,
    num_evictions / num_cases AS eviction_rate
FROM case_parties LEFT JOIN ({CASE_OUTCOMES}) USING (case_number)
WHERE {sql.HAS_CASE_NUMBER} AND party_type IN ('PLAINTIFF', 'DEFENDANT') AND attorney_code <> ''
GROUP BY 1, 2"""

_FILINGS = f"""
SELECT DISTINCT {sql.code("party_name")} AS node, case_number
FROM case_parties WHERE party_type = 'PLAINTIFF' AND {sql.HAS_CASE_NUMBER} AND node <> ''"""

# Label each node with the smallest reachable node. Requires ``nodes`` and symmetric ``links`` CTEs.
_CONNECTED_COMPONENTS = """
reach AS (
    SELECT node, node AS reached FROM nodes
    UNION SELECT links.node, reached FROM links JOIN reach ON links.other = reach.node WHERE reached < links.node),
components AS (SELECT node, min(reached) AS component FROM reach GROUP BY node)"""

# Two codes are within one edit if both match a pattern in which "?" stands for zero or one character.
LANDLORD_NAME_CLUSTERS = f"""
WITH RECURSIVE filings AS ({_FILINGS}),
nodes AS (SELECT DISTINCT node FROM filings),
patterns AS (
    SELECT node, left(node, place) || '?' || substr(node, place + skipped + 1) AS pattern
    FROM (SELECT node, unnest(range(length(node) + 1)) AS place FROM nodes WHERE length(node) >= 10),
        (VALUES (0), (1)) AS edits(skipped)),
links AS (SELECT DISTINCT a.node, b.node AS other FROM patterns AS a JOIN patterns AS b USING (pattern)),
{_CONNECTED_COMPONENTS}
SELECT node AS plaintiff_code, component AS cluster_code, cluster_size, cluster_cases
FROM components JOIN (
    SELECT component, count(DISTINCT node) AS cluster_size, count(DISTINCT case_number) AS cluster_cases
    FROM components JOIN filings USING (node) GROUP BY component) USING (component)"""

LANDLORD_PORTFOLIOS = f"""
WITH RECURSIVE filings AS ({_FILINGS}),
nodes AS (SELECT DISTINCT node FROM filings),
links AS (SELECT DISTINCT a.node, b.node AS other FROM filings AS a JOIN filings AS b USING (case_number)),
{_CONNECTED_COMPONENTS}
SELECT node AS plaintiff_code, component AS portfolio_code, portfolio_size, portfolio_cases, portfolio_evictions
FROM components JOIN (
    SELECT component, count(DISTINCT node) AS portfolio_size, count(DISTINCT case_number) AS portfolio_cases,
        count(DISTINCT case_number) FILTER (WHERE evicted_flag) AS portfolio_evictions
    FROM components JOIN filings USING (node) LEFT JOIN ({CASE_OUTCOMES}) USING (case_number)
    GROUP BY component) USING (component)"""

HOUSEHOLD_CASE_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT case_number AS node, hearing_date FROM ({sql.SHEET_CASES})),
tenancies AS ({_TENANCIES}),
links AS (
    SELECT DISTINCT a.case_number AS node, b.case_number AS other
    FROM tenancies AS a JOIN tenancies AS b USING (plaintiff_code, defendant_code)),
{_CONNECTED_COMPONENTS}
SELECT node AS case_number, first(node) OVER filed AS first_case, row_number() OVER filed AS filing_no,
    count(*) OVER (PARTITION BY component) AS group_size
FROM components JOIN nodes USING (node)
WINDOW filed AS (PARTITION BY component ORDER BY hearing_date, node)"""

CASE_MILESTONES = f"""
SELECT case_number,
    min(acted_at::DATE) FILTER (WHERE action_code = 'COMPLAINTFILED') AS filed_on,
    min(acted_at::DATE) FILTER (WHERE action_code = 'RETURNOFSERVICE') AS served_on,
    min(acted_at::DATE) FILTER (WHERE action_code = 'JUDGMENTFORPOSSESSION') AS judgment_on,
    min(acted_at::DATE) FILTER (WHERE action_code = {sql.WRIT}) AS writ_on,
    min(acted_at::DATE) FILTER (WHERE action_code IN {sql.DISMISSALS}) AS dismissed_on,
    (writ_on - filed_on)::INTEGER AS days_to_writ
FROM ({sql.CODED_ACTIONS}) WHERE acted_at IS NOT NULL
GROUP BY case_number"""

DEFAULT_JUDGMENTS = f"""
WITH responses AS (
    SELECT case_number, acted_at::DATE AS day FROM ({sql.CODED_ACTIONS})
    WHERE action_code IN ('ANSWERFILED', 'ENTRYOFAPPEARANCE', 'STIPULATIONFILED'))
SELECT date_trunc('month', filed_on)::DATE AS month_start, count(*) AS num_cases, count(judgment_on) AS num_judgments,
    count(*) FILTER (WHERE by_default) AS num_defaults, count(writ_on) FILTER (WHERE by_default) AS num_default_writs,
    num_defaults / nullif(num_judgments, 0) AS default_share
FROM (
    SELECT *, judgment_on IS NOT NULL AND NOT EXISTS (
        SELECT * FROM responses WHERE case_number = cases.case_number AND day <= judgment_on) AS by_default
    FROM ({CASE_MILESTONES}) AS cases WHERE filed_on IS NOT NULL)
GROUP BY 1"""

ACTION_TRANSITIONS = f"""
SELECT from_code, to_code, count(*) AS num_transitions, count(DISTINCT case_number) AS num_cases,
    avg(gap) AS avg_days, max(gap)::INTEGER AS max_days
FROM (
    SELECT case_number, action_code AS from_code, lead(action_code) OVER in_order AS to_code,
        lead(acted_at::DATE) OVER in_order - acted_at::DATE AS gap
    FROM (SELECT DISTINCT case_number, acted_at, action_code FROM ({sql.CODED_ACTIONS}))
    WHERE acted_at IS NOT NULL AND action_code <> ''
    WINDOW in_order AS (PARTITION BY case_number ORDER BY acted_at, action_code))
WHERE to_code IS NOT NULL
GROUP BY from_code, to_code"""

OPEN_CASE_BACKLOG = f"""
WITH cases AS (
    SELECT filed_on,
        CASE WHEN least(writ_on, dismissed_on) < filed_on THEN filed_on ELSE least(writ_on, dismissed_on) END
            AS resolved_on
    FROM ({CASE_MILESTONES}) WHERE filed_on IS NOT NULL),
court_days AS (
    SELECT unnest(generate_series(min(filed_on), max(coalesce(resolved_on, filed_on)), INTERVAL 1 DAY))::DATE
        AS court_day
    FROM cases)
SELECT court_day, count(*) FILTER (WHERE filed_on = court_day) AS num_opened,
    count(*) FILTER (WHERE resolved_on = court_day) AS num_resolved,
    count(*) FILTER (WHERE resolved_on IS NULL OR resolved_on > court_day) AS num_open
FROM court_days JOIN cases ON filed_on <= court_day
GROUP BY court_day"""

WRIT_SURVIVAL_CURVE = f"""
WITH observed AS (SELECT case_number, max({sql.day("scraped_on")}) AS last_seen FROM case_actions GROUP BY case_number),
defended AS (
    SELECT DISTINCT case_number, true AS has_attorney FROM case_parties
    WHERE party_type = 'DEFENDANT' AND {sql.code("attorney_name")} <> ''),
endings AS (
    SELECT has_attorney IS NOT NULL AS represented,
        coalesce(days_to_writ, last_seen - filed_on)::INTEGER AS duration_days,
        count(writ_on) AS num_writs, count(*) - count(writ_on) AS num_censored
    FROM ({CASE_MILESTONES}) JOIN observed USING (case_number) LEFT JOIN defended USING (case_number)
    WHERE duration_days >= 0 GROUP BY 1, 2)
SELECT *, product(1 - num_writs / num_at_risk) OVER (PARTITION BY represented ORDER BY duration_days) AS survival
FROM (
    SELECT represented, duration_days,
        sum(num_writs + num_censored) OVER (PARTITION BY represented ORDER BY duration_days DESC)::BIGINT
            AS num_at_risk,
        num_writs, num_censored
    FROM endings)"""

HEARING_CONTINUANCES = f"""
SELECT case_number, hearing_date, row_number() OVER in_order::INTEGER AS hearing_no,
    hearing_date = max(hearing_date) OVER (PARTITION BY case_number) AS is_latest, rooms,
    (hearing_date - lag(hearing_date) OVER in_order)::INTEGER AS days_since_previous,
    CASE WHEN len(rooms) > 0 AND len(lag(rooms) OVER in_order) > 0
        THEN NOT list_has_any(rooms, lag(rooms) OVER in_order) END AS room_changed
FROM (
    SELECT case_number, hearing_date, coalesce(list(DISTINCT room ORDER BY room) FILTER (WHERE room <> ''), []) AS rooms
    FROM ({sql.EVICTION_RECORDS}) GROUP BY case_number, hearing_date)
WINDOW in_order AS (PARTITION BY case_number ORDER BY hearing_date)"""

CASE_OUTCOME_VERSIONS = f"""
WITH kept AS (
    SELECT * FROM (SELECT *, {sql.day("scraped_on")} AS day FROM ({sql.FLAGGED_RECORDS})) WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_number, day ORDER BY hearing_date DESC, record_id DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY case_number ORDER BY day)
        - row_number() OVER (PARTITION BY case_number, hearing_date, writ_of_restitution, evicted_flag ORDER BY day)
        AS run
    FROM kept)
SELECT case_number, row_number() OVER in_order::INTEGER AS version_no, hearing_date, writ_of_restitution, evicted_flag,
    min(day) AS valid_from, lead(min(day)) OVER in_order AS valid_to, count(*) AS num_scrape_days
FROM runs
GROUP BY case_number, hearing_date, writ_of_restitution, evicted_flag, run
WINDOW in_order AS (PARTITION BY case_number ORDER BY min(day))"""

MONTHLY_TOTALS_AS_KNOWN = f"""
WITH flagged AS ({sql.FLAGGED_RECORDS})
SELECT as_of_batch, date_trunc('month', hearing_date)::DATE AS month_start, count(*) AS num_cases,
    {sql.WRITS} AS num_writ_restitution, {sql.EVICTIONS} AS num_evictions
FROM (
    SELECT * FROM flagged JOIN (SELECT DISTINCT batch_no AS as_of_batch FROM flagged) ON batch_no <= as_of_batch
    QUALIFY row_number() OVER (PARTITION BY as_of_batch, case_number ORDER BY {LATEST_FIRST}) = 1)
GROUP BY 1, 2"""
