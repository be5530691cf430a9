"""Reference SQL for the named jobs, in DuckDB's dialect.

Each constant is a complete query over views named like the monitor's
tables (``watchlist``, ``monitor_runs``, ``monograph_history``,
``check_feed``, ``page_fetches``).  They restate each job's result with
window functions and plain regular expressions, independently of the Spark
plans, and the tests compare the two.  The shared pieces below are common
table expressions; each constant ends with its own ``SELECT``.
"""

from __future__ import annotations

from changewatch.functions.codes import WHITESPACE, WS_CLASS

# Trim set of normalize_code as a DuckDB expression.
_WS_CHARS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def _trim(x: str) -> str:
    return f"trim({x}, {_WS_CHARS})"


def _strict(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND {x} NOT LIKE '0000-%' THEN try_strptime({x}, '%Y-%m-%d')::DATE END)")


def _lenient(x: str) -> str:
    t = _trim(x)
    pattern = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
               r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?")
    return (f"(CASE WHEN regexp_full_match({t}, '{pattern}') AND {t} NOT LIKE '0000-%' "
            f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE END)")


# The labelled-date rules without atomic groups: RE2 does not backtrack.
_VALUE = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
_PRODUCT = f"(?is)Product{WS_CLASS}+Monograph.*?Date[^0-9]*{_VALUE}"
_VETERINARY = f"(?is)Veterinary.*?Monograph.*?Date[^0-9]*{_VALUE}"
_GENERIC = f"(?is)Monograph.*?Date[^0-9]*{_VALUE}"
_NOTICE = "(?i)Electronic{w}+product{w}+monograph{w}+is{w}+not{w}+available".format(w=WS_CLASS)


def _x(body: str, pattern: str) -> str:
    return f"nullif(regexp_extract({body}, '{pattern}', 1), '')"


LEGACY = f"""
legacy AS (
  SELECT line_no, {_trim('drug_code')} AS drug_code,
         {_lenient('pm_update_date')} AS pm_update_date,
         {_lenient('detected_on')} AS detected_on, dpd_url
  FROM monograph_history
),
known AS (
  SELECT drug_code, pm_update_date AS pm_update_date_old, line_no, detected_on FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_code
             ORDER BY (detected_on IS NULL) DESC, detected_on DESC, line_no DESC) AS rn
    FROM legacy) WHERE rn = 1
)"""

WATCHED = f"""
wl AS (
  SELECT row_id, source_file, sheet_row, "Drug_code" AS raw_code, {_trim('"Drug_code"')} AS drug_code
  FROM watchlist
),
watched AS (
  SELECT drug_code, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
         min(row_id) AS first_row_id
  FROM wl WHERE drug_code <> '' GROUP BY drug_code
)"""

FEED = f"""
feed_obs AS (
  SELECT event_id AS source_id, run_id, {_trim('drug_code')} AS drug_code, dpd_url,
         {_strict('pm_update_date')} AS pm_update_date, fetch_status, checked_on
  FROM check_feed
),
feed_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_code, run_id
             ORDER BY (pm_update_date IS NULL) DESC, pm_update_date DESC, fetch_status, source_id) AS rn
    FROM feed_obs) WHERE rn = 1
)"""

REQUESTS = f"""
req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY check_id) AS rn FROM page_fetches
  ) WHERE rn = 1
),
feat0 AS (
  SELECT *,
    coalesce(http_status IN (403, 429, 500, 502, 503)
             OR (http_status IS NULL AND error_class IN ('ConnectTimeout', 'ReadTimeout')), false) AS retryable,
    CASE WHEN attempt BETWEEN 1 AND 5 AND http_status = 200 AND body IS NOT NULL
         THEN {_x('body', _PRODUCT)} END AS p,
    CASE WHEN attempt BETWEEN 1 AND 5 AND http_status = 200 AND body IS NOT NULL
         THEN {_x('body', _VETERINARY)} END AS v,
    CASE WHEN attempt BETWEEN 1 AND 5 AND http_status = 200 AND body IS NOT NULL
         THEN {_x('body', _GENERIC)} END AS g,
    CASE WHEN attempt BETWEEN 1 AND 5 AND http_status = 200 AND body IS NOT NULL
         THEN regexp_matches(body, '{_NOTICE}') END AS notice,
    CASE WHEN attempt = 6 AND http_status = 200 AND body IS NOT NULL
         THEN {_x('body', _VALUE)} END AS fb
  FROM req
),
feat AS (
  SELECT *, coalesce(p, v, g) AS pm_text,
    CASE WHEN p IS NOT NULL THEN 'product' WHEN v IS NOT NULL THEN 'veterinary'
         WHEN g IS NOT NULL THEN 'generic' END AS rule,
    (attempt BETWEEN 1 AND 5 AND NOT retryable) OR attempt = 6 AS decides,
    CASE WHEN attempt = 6 THEN CASE WHEN http_status = 200 AND fb IS NOT NULL
                                    THEN 'OK_FALLBACK' ELSE 'FAILED' END
         WHEN http_status = 200 THEN CASE WHEN coalesce(p, v, g) IS NOT NULL THEN 'OK'
                                          WHEN coalesce(notice, false) THEN 'NO_E_PM'
                                          ELSE 'NOT_FOUND' END
         WHEN http_status IS NOT NULL THEN 'HTTP_' || CAST(http_status AS VARCHAR)
         ELSE 'REQUEST_ERR: ' || coalesce(error_class, '') END AS status
  FROM feat0
),
first_req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY attempt, fetch_id) AS rn
                 FROM feat) WHERE rn = 1
),
decider AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY attempt, fetch_id) AS rn
                 FROM feat WHERE decides) WHERE rn = 1
),
checks AS (
  SELECT f.check_id, f.run_id, f.drug_code AS raw_code, f.checked_on, f.url,
         coalesce(d.status, 'FAILED') AS fetch_status, d.attempt AS deciding_attempt,
         CASE WHEN d.status = 'OK' THEN d.pm_text WHEN d.status = 'OK_FALLBACK' THEN d.fb END AS date_text,
         CASE WHEN d.status = 'OK' THEN d.rule END AS rule,
         (SELECT count(*) FROM req r WHERE r.check_id = f.check_id) AS n_requests
  FROM first_req f LEFT JOIN decider d USING (check_id)
),
check_obs AS (
  SELECT check_id AS source_id, run_id, {_trim('raw_code')} AS drug_code, url AS dpd_url,
         {_strict('date_text')} AS pm_update_date, fetch_status, checked_on
  FROM checks
),
check_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_code, run_id
             ORDER BY (pm_update_date IS NULL) DESC, pm_update_date DESC, fetch_status, source_id) AS rn
    FROM check_obs) WHERE rn = 1
)"""

LATEST = f"""
{WATCHED},
{REQUESTS},
{LEGACY},
r AS (SELECT max(run_id) AS r FROM page_fetches),
this_run AS (SELECT run_date, url_template FROM monitor_runs WHERE run_id = (SELECT r FROM r)),
snap AS (
  SELECT w.drug_code,
         coalesce(o.dpd_url, replace((SELECT url_template FROM this_run), '{{code}}', w.drug_code)) AS dpd_url,
         o.pm_update_date, coalesce(o.fetch_status, 'FAILED') AS fetch_status,
         (SELECT run_date FROM this_run) AS checked_on, k.pm_update_date_old,
         CASE WHEN o.pm_update_date IS NOT NULL AND (k.pm_update_date_old IS NULL
                   OR o.pm_update_date <> k.pm_update_date_old) THEN 1 ELSE 0 END AS has_changed
  FROM watched w
  LEFT JOIN (SELECT * FROM check_one WHERE run_id = (SELECT r FROM r)) o USING (drug_code)
  LEFT JOIN known k USING (drug_code)
)"""


def _replay(obs: str) -> str:
    return f"""
replayed AS (
  SELECT o.*, coalesce(last_value(o.pm_update_date IGNORE NULLS) OVER (
             PARTITION BY o.drug_code ORDER BY o.run_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), k.pm_update_date_old) AS pm_update_date_old
  FROM {obs} o LEFT JOIN known k USING (drug_code)
),
flagged AS (
  SELECT *, CASE WHEN pm_update_date IS NOT NULL AND (pm_update_date_old IS NULL
                 OR pm_update_date <> pm_update_date_old) THEN 1 ELSE 0 END AS has_changed
  FROM replayed
),
changes AS (
  SELECT drug_code, run_id, pm_update_date, pm_update_date_old, checked_on AS detected_on,
         dpd_url, fetch_status
  FROM flagged WHERE has_changed = 1
)"""


ALL_OBS = """
all_obs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY drug_code, run_id
             ORDER BY (pm_update_date IS NULL) DESC, pm_update_date DESC, fetch_status, source_id) AS rn
    FROM (SELECT * FROM feed_obs UNION ALL SELECT * FROM check_obs)) WHERE rn = 1
)"""

BACKFILL = f"WITH {FEED},\n{REQUESTS},\n{LEGACY},\n{ALL_OBS},\n{_replay('all_obs')}"

CHANGE_COLUMNS = "drug_code, run_id, pm_update_date, pm_update_date_old, detected_on, dpd_url, fetch_status"

# ---------------------------------------------------------------- watchlist

WATCHLIST_SCAN_SQL = 'SELECT row_id, source_file, sheet_row, "Drug_code" FROM watchlist'
NORMALIZE_CODE_SQL = f'SELECT row_id, {_trim(chr(34) + "Drug_code" + chr(34))} AS drug_code FROM watchlist'
DISTINCT_CODES_SQL = f"WITH {WATCHED} SELECT drug_code FROM watched"
WATCHLIST_INGEST_SQL = f"WITH {WATCHED} SELECT * FROM watched"
WATCHLIST_REJECTS_SQL = f"""WITH {WATCHED}
SELECT row_id, source_file, sheet_row, CASE WHEN raw_code IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM wl WHERE drug_code IS NULL OR drug_code = ''"""
BUILD_URL_SQL = f"""WITH {WATCHED}
SELECT drug_code, replace((SELECT url_template FROM monitor_runs ORDER BY run_id DESC LIMIT 1),
                          '{{code}}', drug_code) AS dpd_url
FROM watched"""

# ---------------------------------------------------------------- pages and requests

EXTRACT_PM_DATE_SQL = f"""WITH pages AS (
  SELECT DISTINCT fetch_id, body FROM page_fetches WHERE http_status = 200 AND body IS NOT NULL
), x AS (SELECT fetch_id, {_x('body', _PRODUCT)} AS p, {_x('body', _VETERINARY)} AS v,
                {_x('body', _GENERIC)} AS g FROM pages)
SELECT fetch_id, coalesce(p, v, g) AS pm_date_text,
       CASE WHEN p IS NOT NULL THEN 'product' WHEN v IS NOT NULL THEN 'veterinary'
            WHEN g IS NOT NULL THEN 'generic' END AS rule
FROM x"""
DETECT_NO_MONOGRAPH_SQL = f"""SELECT DISTINCT fetch_id, regexp_matches(body, '{_NOTICE}') AS has_notice
FROM page_fetches WHERE http_status = 200 AND body IS NOT NULL"""
EXTRACT_FALLBACK_DATE_SQL = f"""SELECT DISTINCT fetch_id, {_x('body', _VALUE)} AS fallback_text
FROM page_fetches WHERE http_status = 200 AND body IS NOT NULL"""
FETCH_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM page_fetches"
RESOLVE_ATTEMPTS_SQL = f"""WITH {REQUESTS}
SELECT check_id, raw_code AS drug_code, run_id, checked_on, fetch_status, deciding_attempt, date_text
FROM checks"""
CLASSIFY_STATUS_SQL = f"WITH {REQUESTS} SELECT check_id, fetch_status FROM checks"
OBSERVATION_PROJECT_SQL = f"""WITH {REQUESTS}
SELECT source_id AS check_id, run_id, drug_code, dpd_url, pm_update_date, fetch_status, checked_on
FROM check_obs"""
CHECK_RETRY_COST_SQL = f"""WITH {REQUESTS},
c AS (
  SELECT check_id, count(*) AS n_requests,
         count(*) FILTER (WHERE attempt BETWEEN 1 AND 5 AND retryable) AS n_retries,
         coalesce(sum(CASE WHEN attempt BETWEEN 1 AND 5 AND retryable THEN
             CASE WHEN http_status IS NOT NULL THEN 4 * attempt ELSE 5 * attempt END END), 0) AS backoff_seconds,
         bool_or(attempt = 6) AS fell_back
  FROM feat GROUP BY check_id
)
SELECT c.check_id, f.drug_code, f.run_id, c.n_requests, c.n_retries,
       CAST(c.backoff_seconds AS BIGINT) AS backoff_seconds, c.fell_back
FROM c JOIN first_req f USING (check_id)"""
STATUS_COUNTS_FETCH_LOG_SQL = f"""WITH {REQUESTS}
SELECT run_id, fetch_status, count(*) AS n_checks, count(DISTINCT {_trim('raw_code')}) AS n_codes,
       CAST(sum(n_requests) AS BIGINT) AS n_requests
FROM checks GROUP BY run_id, fetch_status"""
EXTRACTION_RULE_MIX_PER_RUN_SQL = f"""WITH {REQUESTS}
SELECT run_id,
       CASE WHEN fetch_status = 'OK' THEN rule WHEN fetch_status = 'OK_FALLBACK' THEN 'fallback'
            WHEN fetch_status = 'NO_E_PM' THEN 'notice' WHEN fetch_status = 'NOT_FOUND' THEN 'none'
            ELSE 'no_page' END AS rule,
       count(*) AS n_checks, count(*) FILTER (WHERE {_strict('date_text')} IS NULL) AS n_null_dates
FROM checks GROUP BY ALL"""
ATTEMPT_LOG_VIOLATIONS_SQL = f"""WITH {REQUESTS},
per AS (
  SELECT check_id, count(*) AS n, count(DISTINCT attempt) AS na, min(attempt) AS lo, max(attempt) AS hi,
         bool_or((http_status IS NULL) = (error_class IS NULL)) AS bad_fields,
         bool_or(attempt = 6) AS has6,
         count(DISTINCT attempt) FILTER (WHERE attempt BETWEEN 1 AND 5 AND retryable) AS n_retried,
         bool_or(attempt BETWEEN 1 AND 5 AND NOT retryable) AS any_final,
         min(attempt) FILTER (WHERE decides) AS decided_at,
         count(DISTINCT (run_id, drug_code, checked_on, url)) AS nk
  FROM feat GROUP BY check_id
)
SELECT check_id, 'attempt_gap' AS problem FROM per WHERE n <> na OR lo <> 1 OR hi <> n
UNION ALL SELECT check_id, 'both_or_neither' FROM per WHERE bad_fields
UNION ALL SELECT check_id, 'early_fallback' FROM per WHERE has6 AND (n_retried < 5 OR any_final)
UNION ALL SELECT check_id, 'after_decision' FROM per WHERE hi > decided_at
UNION ALL SELECT check_id, 'mixed_keys' FROM per WHERE nk > 1"""

# ---------------------------------------------------------------- feed

FEED_DEDUP_SQL = "SELECT DISTINCT * FROM check_feed"
DEDUP_OBSERVATIONS_SQL = f"""WITH {FEED}
SELECT drug_code, run_id, source_id AS event_id, dpd_url, pm_update_date, fetch_status, checked_on
FROM feed_one"""
FEED_BAD_EVENTS_SQL = f"""WITH e AS (SELECT DISTINCT event_id, run_id, drug_code, fetch_status, pm_update_date
                               FROM check_feed),
r AS (SELECT *,
  CASE WHEN NOT coalesce(regexp_full_match(fetch_status,
            '(OK|OK_FALLBACK|NO_E_PM|NOT_FOUND|FAILED|HTTP_[0-9]{{3}}|REQUEST_ERR: .+)'), false) THEN 'status'
       WHEN fetch_status IN ('OK', 'OK_FALLBACK') AND pm_update_date IS NOT NULL
            AND {_strict('pm_update_date')} IS NULL THEN 'date'
       WHEN fetch_status NOT IN ('OK', 'OK_FALLBACK') AND pm_update_date IS NOT NULL THEN 'date' END AS reason
  FROM e)
SELECT * FROM r WHERE reason IS NOT NULL"""
STATUS_COUNTS_PER_RUN_SQL = f"""WITH e AS (SELECT DISTINCT event_id, run_id, fetch_status, {_trim('drug_code')} AS drug_code
                               FROM check_feed)
SELECT run_id, fetch_status, count(*) AS n_checks, count(DISTINCT drug_code) AS n_codes
FROM e GROUP BY run_id, fetch_status"""
LATE_FEED_EVENTS_SQL = """WITH e AS (SELECT DISTINCT event_id, run_id, drug_code, received_at FROM check_feed),
nxt AS (SELECT r.run_id, (SELECT m.started_at FROM monitor_runs m WHERE m.run_id > r.run_id
                          ORDER BY m.run_id LIMIT 1) AS next_started
        FROM (SELECT DISTINCT run_id FROM check_feed) r)
SELECT e.event_id, e.run_id, e.drug_code, e.received_at,
       CAST(floor((epoch_us(e.received_at) - epoch_us(n.next_started)) / 1e6) AS BIGINT) AS lateness_seconds
FROM e JOIN nxt n USING (run_id) WHERE e.received_at > n.next_started"""

# ---------------------------------------------------------------- history

COERCE_DATE_SQL = f"""SELECT line_no, {_lenient('pm_update_date')} AS pm_update_date,
       {_lenient('detected_on')} AS detected_on FROM monograph_history"""
HISTORY_SCAN_SQL = f"WITH {LEGACY} SELECT line_no, drug_code, pm_update_date, detected_on, dpd_url FROM legacy"
LEGACY_HISTORY_IMPORT_SQL = f"""WITH {LEGACY}
SELECT line_no, drug_code, pm_update_date, detected_on, dpd_url, CAST(0 AS BIGINT) AS run_id FROM legacy"""
HISTORY_BAD_ROWS_SQL = f"""WITH b AS (
  SELECT line_no, drug_code, pm_update_date, detected_on,
         {_lenient('pm_update_date')} IS NULL AS pb, {_lenient('detected_on')} IS NULL AS db
  FROM monograph_history)
SELECT line_no, drug_code, pm_update_date, detected_on,
       CASE WHEN pb AND db THEN 'both' WHEN pb THEN 'pm_update_date' ELSE 'detected_on' END AS bad_field
FROM b WHERE pb OR db"""
LAST_KNOWN_SQL = f"WITH {LEGACY} SELECT drug_code, pm_update_date_old, line_no FROM known"
STATE_AS_OF_DATE_SQL = f"""WITH {LEGACY}
SELECT drug_code, pm_update_date, detected_on FROM (
  SELECT *, row_number() OVER (PARTITION BY drug_code ORDER BY detected_on DESC, line_no DESC) AS rn
  FROM legacy WHERE detected_on IS NOT NULL AND detected_on <= DATE '2025-01-01') WHERE rn = 1"""
REPEATED_HISTORY_LINES_SQL = f"""WITH {LEGACY}
SELECT drug_code, pm_update_date, count(*) AS n_lines, min(detected_on) AS first_detected_on,
       max(detected_on) AS last_detected_on
FROM legacy WHERE pm_update_date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""
UNWATCHED_HISTORY_CODES_SQL = f"""WITH {LEGACY}, {WATCHED}
SELECT drug_code, count(*) AS n_lines, max(detected_on) AS last_detected_on
FROM legacy WHERE drug_code NOT IN (SELECT drug_code FROM watched) GROUP BY drug_code"""

# ---------------------------------------------------------------- latest run of the request log

MONITOR_RUN_LATEST_SQL = f"WITH {LATEST} SELECT * FROM snap"
SNAPSHOT_SINK_SQL = MONITOR_RUN_LATEST_SQL
SNAPSHOT_SCAN_SQL = MONITOR_RUN_LATEST_SQL
SNAPSHOT_PUBLISH_SQL = MONITOR_RUN_LATEST_SQL
CHANGE_FLAG_SQL = f"WITH {LATEST} SELECT drug_code, pm_update_date, pm_update_date_old, has_changed FROM snap"
CHANGED_ROWS_SQL = f"""WITH {LATEST}
SELECT drug_code, pm_update_date, checked_on AS detected_on, dpd_url FROM snap WHERE has_changed = 1"""
ERROR_ROWS_SQL = f"""WITH {LATEST}
SELECT drug_code, fetch_status FROM snap WHERE regexp_matches(fetch_status, 'ERR|FAILED')"""
ALERT_ROWS_SQL = f"WITH {LATEST} SELECT drug_code, pm_update_date, dpd_url FROM snap WHERE has_changed = 1"
RUN_SUMMARY_SQL = f"""WITH {LATEST}
SELECT count(*) AS codes_tested, count(pm_update_date) AS dates_found,
       count(*) FILTER (WHERE has_changed = 1) AS changes FROM snap"""
SNAPSHOT_ORDER_SQL = f"""WITH {LATEST}
SELECT row_number() OVER (ORDER BY drug_code) AS pos, drug_code FROM snap"""
HISTORY_APPEND_SQL = f"""WITH {LATEST}
SELECT drug_code, pm_update_date, detected_on, dpd_url, CAST(0 AS BIGINT) AS run_id FROM legacy
UNION ALL
SELECT drug_code, pm_update_date, checked_on, dpd_url, (SELECT r FROM r) FROM snap WHERE has_changed = 1"""
HISTORY_SINK_SQL = HISTORY_APPEND_SQL
ATTACH_LAST_KNOWN_SQL = f"""WITH {REQUESTS}, {LEGACY}
SELECT o.drug_code, o.pm_update_date, o.fetch_status, k.pm_update_date_old
FROM check_one o LEFT JOIN known k USING (drug_code)
WHERE o.run_id = (SELECT max(run_id) FROM page_fetches)"""

# ---------------------------------------------------------------- latest run of the feed

MONITOR_RUN_SQL = f"""WITH {FEED}, {LEGACY}
SELECT o.drug_code, o.dpd_url, o.pm_update_date, o.fetch_status, o.checked_on, k.pm_update_date_old,
       CASE WHEN o.pm_update_date IS NOT NULL AND (k.pm_update_date_old IS NULL
                 OR o.pm_update_date <> k.pm_update_date_old) THEN 1 ELSE 0 END AS has_changed
FROM feed_one o LEFT JOIN known k USING (drug_code)
WHERE o.run_id = (SELECT max(run_id) FROM check_feed)"""

# ---------------------------------------------------------------- replay and backfill

MONITOR_REPLAY_SQL = f"""WITH {FEED}, {LEGACY}, {_replay('feed_one')}
SELECT drug_code, dpd_url, pm_update_date, fetch_status, checked_on, pm_update_date_old, has_changed, run_id
FROM flagged"""
MONITOR_STREAM_SQL = f"""WITH {FEED}, {LEGACY}, {_replay('feed_one')}
SELECT {CHANGE_COLUMNS} FROM changes"""
FETCH_LOG_CHANGE_STREAM_SQL = f"""WITH {REQUESTS}, {LEGACY}, {_replay('check_one')}
SELECT {CHANGE_COLUMNS} FROM changes"""
MONITOR_BACKFILL_SQL = f"{BACKFILL} SELECT {CHANGE_COLUMNS} FROM changes"
FIRST_SIGHTINGS_SQL = f"{BACKFILL} SELECT {CHANGE_COLUMNS} FROM changes WHERE pm_update_date_old IS NULL"
BACKWARD_CHANGES_SQL = f"""{BACKFILL} SELECT {CHANGE_COLUMNS} FROM changes
WHERE pm_update_date_old IS NOT NULL AND pm_update_date < pm_update_date_old"""
FALLBACK_CHANGES_SQL = f"{BACKFILL} SELECT {CHANGE_COLUMNS} FROM changes WHERE fetch_status = 'OK_FALLBACK'"
CHANGE_KIND_COUNTS_SQL = f"""{BACKFILL}
SELECT run_id, min(detected_on) AS detected_on,
       count(*) FILTER (WHERE pm_update_date_old IS NULL) AS first_sightings,
       count(*) FILTER (WHERE pm_update_date > pm_update_date_old) AS forward,
       count(*) FILTER (WHERE pm_update_date < pm_update_date_old) AS backward
FROM changes GROUP BY run_id"""
RUN_SUMMARY_ALL_RUNS_SQL = f"""{BACKFILL}
SELECT run_id, min(checked_on) AS checked_on, count(*) AS codes_tested,
       count(pm_update_date) AS dates_found, count(*) FILTER (WHERE has_changed = 1) AS changes
FROM flagged GROUP BY run_id"""
CURRENT_STATE_UPSERT_SQL = f"""{BACKFILL},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY drug_code ORDER BY run_id DESC) AS rn
                 FROM changes) WHERE rn = 1
)
SELECT coalesce(l.drug_code, k.drug_code) AS drug_code,
       CASE WHEN l.drug_code IS NOT NULL THEN l.pm_update_date ELSE k.pm_update_date_old END AS pm_update_date,
       l.run_id AS last_run_id,
       CASE WHEN l.drug_code IS NOT NULL THEN l.detected_on ELSE k.detected_on END AS detected_on
FROM latest l FULL OUTER JOIN known k USING (drug_code)"""
PM_DATE_TIMELINE_SQL = f"""{BACKFILL},
log AS (
  SELECT drug_code, pm_update_date, 0 AS o1, line_no AS o2 FROM legacy
  UNION ALL SELECT drug_code, pm_update_date, 1, run_id FROM changes
)
SELECT drug_code,
       coalesce(list(pm_update_date ORDER BY o1, o2) FILTER (WHERE pm_update_date IS NOT NULL),
                []::DATE[]) AS dates,
       count(*) AS n_lines,
       (list(pm_update_date ORDER BY o1, o2) FILTER (WHERE pm_update_date IS NOT NULL))[-1] AS last_date
FROM log GROUP BY drug_code"""
HISTORY_EXPORT_CSV_SQL = f"""{BACKFILL},
log AS (
  SELECT drug_code, pm_update_date, detected_on, dpd_url, 0 AS o1, line_no AS o2, '' AS o3 FROM legacy
  UNION ALL SELECT drug_code, pm_update_date, detected_on, dpd_url, 1, run_id, drug_code FROM changes
)
SELECT row_number() OVER (ORDER BY o1, o2, o3) AS pos, drug_code, pm_update_date, detected_on, dpd_url
FROM log"""
CONSECUTIVE_FAILURE_STREAKS_SQL = f"""WITH {FEED}, {REQUESTS}, {ALL_OBS},
t AS (SELECT *, count(pm_update_date) OVER (PARTITION BY drug_code ORDER BY run_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM all_obs)
SELECT drug_code, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_runs,
       arg_max(fetch_status, run_id) AS last_status
FROM t WHERE pm_update_date IS NULL GROUP BY drug_code, grp HAVING count(*) >= 3"""
NO_MONOGRAPH_PRODUCTS_SQL = f"""WITH {FEED}, {REQUESTS}, {ALL_OBS}
SELECT drug_code, run_id, checked_on FROM (
  SELECT *, row_number() OVER (PARTITION BY drug_code ORDER BY run_id DESC) AS rn FROM all_obs)
WHERE rn = 1 AND fetch_status = 'NO_E_PM'"""
ERROR_ROWS_ALL_RUNS_SQL = f"""WITH {FEED}, {REQUESTS}, {ALL_OBS}
SELECT run_id, drug_code, fetch_status, checked_on FROM all_obs
WHERE regexp_matches(fetch_status, 'ERR|FAILED')"""

# ---------------------------------------------------------------- audits

UNCHECKED_WATCH_CODES_SQL = f"""WITH {WATCHED}
SELECT drug_code, n_rows FROM watched
WHERE drug_code NOT IN (SELECT {_trim('drug_code')} FROM check_feed WHERE drug_code IS NOT NULL)
  AND drug_code NOT IN (SELECT {_trim('drug_code')} FROM page_fetches WHERE drug_code IS NOT NULL)"""
ABORTED_RUN_LEFTOVERS_SQL = f"""WITH {WATCHED},
seen AS (SELECT run_id, {_trim('drug_code')} AS drug_code FROM check_feed
         UNION SELECT run_id, {_trim('drug_code')} FROM page_fetches)
SELECT r.run_id, r.run_date, w.drug_code
FROM monitor_runs r, watched w
WHERE r.status = 'aborted'
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.run_id = r.run_id AND s.drug_code = w.drug_code)"""


# ---------------------------------------------------------------- further reports

CODE_CHANGE_FREQUENCY_SQL = f"""{BACKFILL}
SELECT drug_code, count(*) AS n_changes,
       count(*) FILTER (WHERE pm_update_date_old IS NOT NULL AND pm_update_date < pm_update_date_old) AS n_backward,
       min(run_id) AS first_change_run_id, max(run_id) AS last_change_run_id,
       arg_max(pm_update_date, run_id) AS last_pm_update_date
FROM changes GROUP BY drug_code"""
RUN_DURATION_HEALTH_SQL = """WITH c AS (
  SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_id, event_id AS id, 0 AS src FROM check_feed
                                     UNION SELECT DISTINCT run_id, check_id, 1 FROM page_fetches)
  GROUP BY run_id)
SELECT r.run_id, r.run_date, r.status,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_seconds,
       coalesce(c.n, 0) AS n_checks,
       CASE WHEN (epoch_us(r.finished_at) - epoch_us(r.started_at)) > 0
            THEN coalesce(c.n, 0) * 60 / ((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6) END
         AS checks_per_minute
FROM monitor_runs r LEFT JOIN c USING (run_id)"""
REQUEST_LATENCY_PER_RUN_SQL = """WITH r AS (SELECT DISTINCT fetch_id, run_id, http_status, elapsed_ms FROM page_fetches)
SELECT run_id, CASE WHEN http_status IS NULL THEN 'error'
                    ELSE CAST(http_status // 100 AS VARCHAR) || 'xx' END AS outcome,
       count(*) AS n_requests, avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM r GROUP BY ALL"""

RUN_REQUEST_BUDGET_SQL = f"""WITH per_check AS ({CHECK_RETRY_COST_SQL})
SELECT run_id, count(*) AS n_checks, CAST(sum(n_requests) AS BIGINT) AS n_requests,
       CAST(sum(backoff_seconds) AS BIGINT) AS backoff_seconds,
       count(*) FILTER (WHERE fell_back) AS n_fallbacks,
       count(*) * 2.5 + floor((count(*) - 1) / 3) * 8 + sum(backoff_seconds) AS paced_seconds
FROM per_check GROUP BY run_id"""

STALE_PRODUCTS_SQL = f"""WITH cur AS ({CURRENT_STATE_UPSERT_SQL}),
day AS (SELECT run_date FROM monitor_runs ORDER BY run_id DESC LIMIT 1),
w AS (SELECT DISTINCT {_trim('"Drug_code"')} AS drug_code FROM watchlist
      WHERE {_trim('"Drug_code"')} <> '')
SELECT w.drug_code, c.pm_update_date, c.last_run_id,
       CAST(datediff('day', c.pm_update_date, (SELECT run_date FROM day)) AS INTEGER) AS age_days
FROM w LEFT JOIN cur c USING (drug_code)
WHERE c.pm_update_date IS NULL
   OR c.pm_update_date < (SELECT run_date FROM day) - INTERVAL 5 YEAR"""


RESUME_ABORTED_RUNS_SQL = f"""WITH {FEED}, {REQUESTS}, {ALL_OBS}, {WATCHED},
resumable AS (SELECT run_id, run_date, url_template,
                     (SELECT min(f.run_id) FROM page_fetches f WHERE f.run_id > r.run_id) AS next_run
              FROM monitor_runs r WHERE status = 'aborted' AND run_id IN (SELECT run_id FROM page_fetches)),
answers AS (SELECT run_id, drug_code, min(source_id) AS source_id
            FROM check_obs GROUP BY ALL)
SELECT run_id, drug_code, dpd_url, pm_update_date, fetch_status, checked_on, false AS resumed
FROM all_obs WHERE run_id IN (SELECT run_id FROM resumable)
UNION ALL
SELECT r.run_id, w.drug_code, replace(r.url_template, '{{code}}', w.drug_code), o.pm_update_date,
       coalesce(o.fetch_status, 'FAILED'), r.run_date, true
FROM resumable r CROSS JOIN watched w
LEFT JOIN answers a ON a.run_id = r.next_run AND a.drug_code = w.drug_code
LEFT JOIN check_obs o ON o.source_id = a.source_id
WHERE NOT EXISTS (SELECT 1 FROM all_obs s WHERE s.run_id = r.run_id AND s.drug_code = w.drug_code)"""
CSV_HISTORY_RUNS_SQL = f"""WITH RECURSIVE {REQUESTS}, {LEGACY}, {WATCHED},
turns AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS n FROM (SELECT DISTINCT run_id FROM page_fetches)),
seen AS (SELECT t.n, o.drug_code, o.pm_update_date, o.dpd_url, r.run_date
         FROM check_one o JOIN turns t USING (run_id) JOIN monitor_runs r USING (run_id)
         WHERE o.pm_update_date IS NOT NULL),
latest AS (
  SELECT 0 AS n, w.drug_code, k.pm_update_date_old AS known, l.detected_on,
         l.line_no IS NOT NULL AND l.detected_on IS NULL AS undated,
         NULL::DATE AS new_date, NULL::DATE AS run_date, NULL::VARCHAR AS dpd_url
  FROM watched w LEFT JOIN known k USING (drug_code) LEFT JOIN legacy l USING (line_no)
  UNION ALL
  SELECT n, drug_code, CASE WHEN moves THEN new_date ELSE known END, CASE WHEN moves THEN run_date ELSE detected_on END,
         undated, new_date, run_date, dpd_url
  FROM (SELECT *, new_date IS NOT NULL AND NOT undated AND coalesce(detected_on <= run_date, true) AS moves
        FROM (SELECT l.n + 1 AS n, l.drug_code, l.known, l.detected_on, l.undated, s.run_date, s.dpd_url,
                     CASE WHEN s.pm_update_date IS DISTINCT FROM l.known THEN s.pm_update_date END AS new_date
              FROM latest l LEFT JOIN seen s ON s.n = l.n + 1 AND s.drug_code = l.drug_code
              WHERE l.n < (SELECT max(n) FROM turns)))),
lines AS (SELECT 0 AS n, line_no, drug_code, pm_update_date, detected_on, dpd_url FROM legacy
          UNION ALL SELECT n, 0, drug_code, new_date, run_date, dpd_url FROM latest WHERE new_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY n, line_no, drug_code) AS pos, drug_code, pm_update_date, detected_on, dpd_url
FROM lines"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
