"""DuckDB statements of what the jobs in ``releases`` return."""

from tallyloom.plans.sql_common import TOKEN_RE, decode_sql, kv_cte, stop_cte

_CHANGES = (
    "WITH " + kv_cte() + ", f AS (SELECT file_path, regexp_extract(file_path, '^/landing/config/([^/]+)', 1) AS host, "
    "max(file_ts) AS changed_at, arg_max(value, (line_no, line_id)) AS new_value FROM kv WHERE key = 'app.release' GROUP BY file_path), "
    "p AS (SELECT *, lag(new_value) OVER (PARTITION BY host ORDER BY changed_at, file_path) AS old_value FROM f WHERE host <> ''), "
)

EVENTS_AROUND_RELEASES_SQL = _CHANGES + (
    "c AS (SELECT * FROM p WHERE old_value IS NULL OR old_value <> new_value), "
    "e AS (SELECT DISTINCT event_id, source, ts FROM stream_events) "
    "SELECT file_path, host, changed_at, old_value, new_value, "
    "count(event_id) FILTER (ts < changed_at) AS events_before, count(event_id) FILTER (ts >= changed_at) AS events_after "
    "FROM c LEFT JOIN e ON source = host AND ts >= changed_at - INTERVAL 24 HOUR AND ts < changed_at + INTERVAL 24 HOUR "
    "GROUP BY ALL"
)

WORDS_NEW_AFTER_RELEASES_SQL = _CHANGES + (
    "c AS (SELECT file_path, host, changed_at FROM p WHERE old_value <> new_value), " + stop_cte() + ", "
    f"t AS (SELECT DISTINCT event_id, source, ts, unnest(regexp_extract_all({decode_sql('body')}, '{TOKEN_RE}')) AS word FROM stream_events), "
    "w AS (SELECT *, min(ts) OVER (PARTITION BY source, word) AS first FROM t WHERE word NOT IN (SELECT word FROM stop)) "
    "SELECT file_path, word, host, count(DISTINCT event_id) AS events FROM c JOIN w ON source = host AND first >= changed_at "
    "AND ts < changed_at + INTERVAL 24 HOUR GROUP BY ALL"
)

HOSTS_PER_RELEASE_AND_DAY_SQL = (
    "WITH " + kv_cte() + ", s AS (SELECT *, regexp_extract(file_path, '^/landing/config/([^/]+)', 1) AS host FROM kv WHERE key = 'app.release'), "
    "d AS (SELECT DISTINCT file_ts::DATE AS day FROM s WHERE host <> ''), "
    "h AS (SELECT day, host, arg_max(value, (file_ts, file_path, line_no, line_id)) AS value FROM d JOIN s ON file_ts::DATE <= day "
    "WHERE host <> '' GROUP BY day, host) SELECT day, value, count(*) AS hosts FROM h GROUP BY day, value"
)
