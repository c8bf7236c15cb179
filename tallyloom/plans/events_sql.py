"""DuckDB statements of what the event-log jobs in ``events`` return."""

from __future__ import annotations

from tallyloom.plans.sql_common import decode_sql, valid_sql, with_kept

_DAY = "CAST(timezone('UTC', ts) AS DATE)"
_HOUR = "date_trunc('hour', timezone('UTC', ts))"
_LAG = "(epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0"
_TOKS = "coalesce(len(regexp_extract_all(" + decode_sql("body") + ", '[^ \\t\\n\\r\\f]+')), 0)"

DISTINCT_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM stream_events"

REDELIVERED_EVENTS_SQL = (
    "SELECT event_id, any_value(stream) AS stream, count(*) AS copies FROM stream_events "
    "GROUP BY event_id HAVING count(*) > 1"
)

INVALID_UTF8_EVENTS_SQL = (
    "SELECT event_id, any_value(stream) AS stream, CAST(any_value(octet_length(body)) AS INTEGER) AS body_bytes, "
    f"count(*) AS copies FROM stream_events WHERE body IS NOT NULL AND NOT {valid_sql('body')} GROUP BY event_id"
)

HEADER_ENTRIES_SQL = (
    "WITH e AS (SELECT DISTINCT ON (event_id) event_id, headers FROM stream_events) "
    "SELECT event_id, CAST(i AS INTEGER) AS position, headers[i].name AS name, headers[i].value AS value "
    "FROM e, range(1, len(headers) + 1) r(i) WHERE headers IS NOT NULL"
)

EVENTS_PER_STREAM_HOUR_SQL = (
    f"SELECT stream, {_HOUR} AS hour, count(*) AS rows, count(DISTINCT event_id) AS events "
    "FROM stream_events GROUP BY ALL"
)

STREAM_DAILY_HEALTH_SQL = (
    f"SELECT stream, {_DAY} AS day, count(*) AS rows, count(DISTINCT event_id) AS events, "
    "CAST(sum(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_bodies, "
    f"CAST(sum(CASE WHEN body IS NOT NULL AND NOT {valid_sql('body')} THEN 1 ELSE 0 END) AS BIGINT) AS bad_utf8, "
    f"CAST(sum({_TOKS}) AS BIGINT) AS tokens FROM stream_events GROUP BY ALL"
)

LATE_OR_EARLY_EVENTS_SQL = (
    f"SELECT DISTINCT event_id, stream, ts, ingest_ts, {_LAG} AS lag_seconds, "
    f"CASE WHEN {_LAG} < 0 THEN 'early' ELSE 'late' END AS kind FROM stream_events "
    f"WHERE {_LAG} > 3600 OR {_LAG} < 0"
)

ARRIVAL_LAG_STATS_SQL = (
    f"WITH e AS (SELECT DISTINCT event_id, stream, {_DAY} AS day, {_LAG} AS lag FROM stream_events), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY stream, day ORDER BY lag) AS rk, "
    "count(*) OVER (PARTITION BY stream, day) AS n FROM e) "
    "SELECT stream, day, count(*) AS events, "
    "max(CASE WHEN rk = greatest(ceil(0.5 * n), 1) THEN lag END) AS p50, "
    "max(CASE WHEN rk = greatest(ceil(0.95 * n), 1) THEN lag END) AS p95, "
    "max(lag) AS max_lag, count(*) FILTER (WHERE lag > 3600) AS late FROM r GROUP BY stream, day"
)

LATE_DROPPED_WORD_COUNTS_SQL = (
    "WITH rows AS (SELECT row_number() OVER () AS rid, " + _HOUR + " AS window_start, "
    + decode_sql("body") + " AS text FROM stream_events "
    "WHERE timezone('UTC', ingest_ts) >= " + _HOUR + " + INTERVAL 2 HOUR), "
    "tok AS (SELECT rid, window_start, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM rows), "
    "stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' "
    "AND entry <> '') SELECT window_start, word, count(*) AS cnt, count(DISTINCT rid) AS rows FROM tok "
    "WHERE word NOT IN (SELECT word FROM stop) GROUP BY window_start, word"
)

SLIDING_DAY_WINDOW_WORD_COUNTS_SQL = (
    with_kept("epoch_us(ts) // 21600000000 AS slot")
    + ", w AS (SELECT slot - k AS start_slot, word FROM kept, range(0, 4) r(k)) "
    "SELECT make_timestamp(start_slot * 21600000000) AS window_start, word, count(*) AS cnt FROM w GROUP BY ALL"
)

STOP_LIST_ENTRIES_SQL = (
    "SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' AND entry <> ''"
)

_PAD = "'^[' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || " \
    "chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || " \
    "chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || " \
    "chr(65279) || ']'"

STOP_LIST_QUALITY_SQL = (
    "WITH pad AS (SELECT " + _PAD + " AS lead_re) "
    "SELECT list_id, list_path, count(*) AS lines, count(*) FILTER (WHERE entry = '') AS empty, "
    "count(DISTINCT entry) FILTER (WHERE entry <> '') AS distinct, "
    "count(*) FILTER (WHERE entry <> '') - count(DISTINCT entry) FILTER (WHERE entry <> '') AS repeated, "
    "count(*) FILTER (WHERE entry <> '' AND (regexp_matches(entry, (SELECT lead_re FROM pad)) OR "
    "regexp_matches(entry, replace(substr((SELECT lead_re FROM pad), 2), ']', ']$')))) AS padded, "
    "count(*) FILTER (WHERE entry <> '' AND lower(entry) <> entry) AS not_lower "
    "FROM stop_lists GROUP BY list_id, list_path"
)
