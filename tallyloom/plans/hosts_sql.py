"""DuckDB statements of what the jobs in ``hosts`` return."""

from tallyloom.plans.sql_common import kv_cte

_SETTINGS = "WITH RECURSIVE " + kv_cte() + (
    ", s AS (SELECT *, regexp_extract(file_path, '^/landing/config/([^/]+)', 1) AS host FROM kv WHERE NOT malformed)"
)

RELEASE_IN_FORCE_SQL = _SETTINGS + (
    ", c AS (SELECT host, file_ts, arg_max(value, (file_path, line_no, line_id)) AS value FROM s "
    "WHERE host <> '' AND key = 'app.release' GROUP BY host, file_ts), "
    "e AS (SELECT DISTINCT event_id, source, ts FROM stream_events) "
    "SELECT event_id, source, ts, value, file_ts AS set_at FROM e ASOF LEFT JOIN c ON source = host AND ts >= file_ts"
)

HALF_HOUR_SESSIONS_SQL = (
    "WITH e AS (SELECT DISTINCT event_id, source, ts FROM stream_events WHERE source IS NOT NULL), "
    "g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY source ORDER BY ts) >= INTERVAL 30 MINUTE, true)::INT AS opens FROM e), "
    "n AS (SELECT *, sum(opens) OVER (PARTITION BY source ORDER BY ts) AS session FROM g) "
    "SELECT source, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM n GROUP BY source, session"
)

HOST_FAMILIES_SQL = _SETTINGS + (
    ", l AS (SELECT host, key, arg_max(value, (file_ts, file_path, line_no, line_id)) AS value FROM s WHERE host <> '' GROUP BY host, key), "
    "n AS (SELECT host, count(*) AS settings FROM l GROUP BY host), "
    "o AS (SELECT a.host AS a, b.host AS b, count(*) AS shared FROM l a JOIN l b ON a.key = b.key AND a.value = b.value AND a.host <> b.host GROUP BY ALL), "
    "k AS (SELECT a, b FROM o JOIN n x ON x.host = a JOIN n y ON y.host = b WHERE 10 * shared >= 9 * (x.settings + y.settings - shared)), "
    "r AS (SELECT host AS start, host AS reached FROM n UNION SELECT start, b FROM r JOIN k ON reached = a) "
    "SELECT host, settings, (SELECT count(*) FROM k WHERE a = host) AS similar_hosts, (SELECT min(reached) FROM r WHERE start = host) AS family FROM n"
)

KEYS_SET_TOGETHER_SQL = _SETTINGS + (
    ", k AS (SELECT DISTINCT host, key FROM s WHERE host <> ''), n AS (SELECT key, count(*) AS hosts FROM k GROUP BY key), "
    "p AS (SELECT a.key AS if_key, b.key AS then_key, count(*) AS hosts_both FROM k a JOIN k b ON a.host = b.host AND a.key <> b.key GROUP BY ALL) "
    "SELECT if_key, then_key, x.hosts AS hosts_if, y.hosts AS hosts_then, hosts_both FROM p JOIN n x ON x.key = if_key JOIN n y ON y.key = then_key "
    "WHERE hosts_both >= 10 AND 10 * hosts_both >= 9 * x.hosts"
)
