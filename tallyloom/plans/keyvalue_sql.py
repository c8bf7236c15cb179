"""DuckDB statements of what the key-value jobs in ``keyvalue`` return."""

from __future__ import annotations

from tallyloom.plans.sql_common import decode_sql, kv_cte

_WITH = "WITH " + kv_cte() + " "
_GOOD = "good AS (SELECT * FROM kv WHERE NOT malformed)"
_LATEST = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_ts DESC, file_path DESC, "
    "line_no DESC) AS rn FROM good)"
)

WELL_FORMED_PAIRS_SQL = _WITH + "SELECT line_id, key, value FROM kv WHERE NOT malformed"

MALFORMED_LINES_SQL = _WITH + "SELECT line_id, file_path, line_no, line FROM kv WHERE malformed"

MALFORMED_LINE_REASONS_SQL = (
    _WITH + "SELECT line_id, file_path, line_no, CASE "
    "WHEN len(p) = 0 AND strpos(line, '=') = 0 THEN 'blank' WHEN len(p) = 0 THEN 'only_separators' "
    "WHEN strpos(line, '=') = 0 THEN 'no_separator' ELSE 'missing_half' END AS reason FROM kv WHERE malformed"
)

LATEST_VALUE_PER_KEY_SQL = _WITH + ", " + _GOOD + ", " + _LATEST + " SELECT key, value FROM ranked WHERE rn = 1"

LATEST_VALUE_PER_HOST_AND_KEY_SQL = (
    _WITH + ", " + _GOOD + ", h AS (SELECT *, regexp_extract(file_path, '^/landing/config/([^/]+)', 1) AS host "
    "FROM good), r AS (SELECT *, row_number() OVER (PARTITION BY host, key ORDER BY file_ts DESC, file_path DESC, "
    "line_no DESC) AS rn FROM h) SELECT host, key, value FROM r WHERE rn = 1"
)

KEY_STATS_SQL = (
    _WITH + ", " + _GOOD + ", " + _LATEST + ", s AS (SELECT key, count(*) AS lines, count(DISTINCT file_path) AS files, "
    "count(DISTINCT value) AS values FROM good GROUP BY key) "
    "SELECT s.key, s.lines, s.files, s.values, r.value AS last_value FROM s JOIN ranked r ON r.key = s.key AND r.rn = 1"
)

CONFLICTING_KEYS_SQL = (
    _WITH + ", " + _GOOD + " SELECT file_path, key, count(DISTINCT value) AS values, count(*) AS lines "
    "FROM good GROUP BY file_path, key HAVING count(DISTINCT value) >= 2"
)

FILE_SUMMARY_SQL = (
    _WITH + "SELECT file_path, max(file_ts) AS file_ts, count(*) AS lines, "
    "CAST(sum(CASE WHEN malformed THEN 1 ELSE 0 END) AS BIGINT) AS malformed, count(DISTINCT key) AS keys, "
    "sum(CASE WHEN malformed THEN 1 ELSE 0 END) = 0 AS loadable FROM kv GROUP BY file_path"
)

FAILED_FILES_SQL = (
    _WITH + "SELECT file_path, max(file_ts) AS file_ts, count(*) AS bad_lines, min(line_no) AS first_bad_line_no, "
    "arg_min(line, line_no) AS first_bad_line FROM kv WHERE malformed GROUP BY file_path"
)

VALUE_CHANGES_SQL = (
    _WITH + ", " + _GOOD + ", l AS (SELECT line_id, key, value, lag(value) OVER (PARTITION BY key "
    "ORDER BY file_ts, file_path, line_no, line_id) AS old_value FROM good) "
    "SELECT line_id, key, old_value, value AS new_value FROM l WHERE old_value IS NULL OR old_value <> value"
)

_FIRST_FILE = "(SELECT min(file_path) FROM prop_lines)"

FIRST_FILE_LOAD_SQL = (
    _WITH + ", f AS (SELECT * FROM kv WHERE file_path = " + _FIRST_FILE + "), "
    "r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY line_no DESC) AS rn FROM f "
    "WHERE NOT malformed) SELECT key, value FROM r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM f WHERE malformed)"
)

FIRST_FILE_DIFF_SQL = (
    _WITH + ", f AS (SELECT * FROM kv WHERE file_path = " + _FIRST_FILE + "), "
    "r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY line_no DESC) AS rn FROM f "
    "WHERE NOT malformed), n AS (SELECT key, value AS new_value FROM r WHERE rn = 1 "
    "AND NOT EXISTS (SELECT 1 FROM f WHERE malformed)), "
    "s AS (SELECT " + decode_sql("prop_key") + " AS key, " + decode_sql("prop_value") + " AS old_value FROM prop_store) "
    "SELECT n.key, s.old_value, n.new_value, CASE WHEN s.old_value IS NULL THEN 'added' "
    "WHEN s.old_value = n.new_value THEN 'same' ELSE 'changed' END AS change FROM n LEFT JOIN s ON s.key = n.key"
)

_HOSTS = (
    "hosted AS (SELECT *, regexp_extract(file_path, '^/landing/config/([^/]+)', 1) AS host FROM kv "
    "WHERE regexp_extract(file_path, '^/landing/config/([^/]+)', 1) <> ''), "
    "settings AS (SELECT host, key, arg_max(value, (file_ts, file_path, line_no, line_id)) AS value FROM hosted "
    "WHERE NOT malformed GROUP BY host, key)"
)

BUSIEST_HOSTS_COMPARED_SQL = (
    _WITH + ", " + _HOSTS + ", busy AS (SELECT host, row_number() OVER (ORDER BY count(*) DESC, host) AS place FROM hosted GROUP BY host), "
    "a AS (SELECT key, value FROM settings WHERE host = (SELECT host FROM busy WHERE place = 1)), "
    "b AS (SELECT key, value FROM settings WHERE host = (SELECT host FROM busy WHERE place = 2)) "
    "SELECT key, a.value AS value_a, b.value AS value_b, CASE WHEN b.value IS NULL THEN 'only_a' WHEN a.value IS NULL THEN 'only_b' "
    "WHEN a.value = b.value THEN 'same' ELSE 'different' END AS status FROM a FULL JOIN b USING (key)"
)

UNCOMMON_SETTINGS_SQL = (
    _WITH + ", " + _HOSTS + ", n AS (SELECT key, value, count(*) AS n FROM settings GROUP BY key, value), "
    "m AS (SELECT key, max(n) AS common_hosts, CAST(sum(n) AS BIGINT) AS hosts FROM n GROUP BY key), "
    "c AS (SELECT key, list(value ORDER BY value) AS common_values FROM n JOIN m USING (key) WHERE n = common_hosts GROUP BY key) "
    "SELECT host, key, value, common_values, common_hosts, hosts FROM settings JOIN c USING (key) JOIN m USING (key) "
    "WHERE NOT list_contains(common_values, value)"
)
