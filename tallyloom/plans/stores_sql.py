"""DuckDB statements of what the store jobs in ``stores`` return."""

from __future__ import annotations

from tallyloom.plans.sql_common import decode_sql, kv_cte, with_kept, with_tokens

_UNSIGNED = "CAST(('0x' || hex(count_value)) AS BIGINT)"
_SIGNED = f"(CASE WHEN {_UNSIGNED} >= 2147483648 THEN {_UNSIGNED} - 4294967296 ELSE {_UNSIGNED} END)"
_STORED = (
    "stored AS (SELECT " + decode_sql("word_key") + " AS word, "
    f"CASE WHEN octet_length(count_value) = 4 THEN {_SIGNED} END AS cnt FROM count_store)"
)

STORED_COUNTS_DECODED_SQL = "WITH " + _STORED + ", raw AS (SELECT * FROM count_store) SELECT word, cnt FROM stored WHERE cnt IS NOT NULL"

STORED_COUNTS_UNREADABLE_SQL = (
    "SELECT " + decode_sql("word_key") + " AS word, CAST(octet_length(count_value) AS INTEGER) AS value_length, "
    "count_value AS raw FROM count_store WHERE octet_length(count_value) <> 4"
)

STORED_PROPS_DECODED_SQL = (
    "SELECT " + decode_sql("prop_key") + " AS key, " + decode_sql("prop_value") + " AS value, "
    "try(decode(prop_value)) IS NOT NULL AS valid FROM prop_store"
)

FRESH_COUNTS_ENCODED_SQL = (
    with_kept() + ", c AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word) "
    "SELECT encode(word) AS word_key, unhex(lpad(hex(cnt % 4294967296), 8, '0')) AS count_value FROM c"
)

FRESH_VERSUS_STORED_COUNTS_SQL = (
    with_kept() + ", fresh AS (SELECT word, count(*) AS new_cnt FROM kept GROUP BY word), " + _STORED + " "
    "SELECT coalesce(s.word, f.word) AS word, s.cnt AS old_cnt, f.new_cnt, CASE WHEN s.word IS NULL THEN 'new' "
    "WHEN f.word IS NULL THEN 'stale' WHEN s.cnt = f.new_cnt THEN 'same' ELSE 'changed' END AS change "
    "FROM stored s FULL OUTER JOIN fresh f ON f.word = s.word"
)

STORED_COUNTS_OF_STOP_WORDS_SQL = (
    "WITH " + _STORED + ", stop AS (SELECT DISTINCT entry AS word FROM stop_lists "
    "WHERE list_path = '/config/stopwords/basic.txt' AND entry <> '') "
    "SELECT word, cnt AS stored_cnt FROM stored WHERE word IN (SELECT word FROM stop)"
)

STORE_AFTER_WORD_COUNT_SQL = (
    with_kept() + ", fresh AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word), " + _STORED + " "
    "SELECT word, cnt FROM fresh UNION ALL SELECT word, cnt FROM stored "
    "WHERE cnt IS NOT NULL AND word NOT IN (SELECT word FROM fresh)"
)

STORE_AFTER_TWO_RUNS_SQL = (
    with_tokens() + ", all_counts AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word), "
    "a AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/none.txt' AND entry <> ''), "
    "b AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' AND entry <> ''), "
    "counted AS (SELECT * FROM all_counts WHERE word NOT IN (SELECT word FROM a) OR word NOT IN (SELECT word FROM b)), "
    + _STORED + " SELECT word, cnt FROM counted UNION ALL SELECT word, cnt FROM stored "
    "WHERE cnt IS NOT NULL AND word NOT IN (SELECT word FROM counted)"
)

_PROPS = "props AS (SELECT " + decode_sql("prop_key") + " AS key, " + decode_sql("prop_value") + " AS value FROM prop_store)"

STORE_AFTER_UPSERT_OF_ALL_LINES_SQL = (
    "WITH " + kv_cte() + ", " + _PROPS + ", r AS (SELECT key, value, row_number() OVER (PARTITION BY key "
    "ORDER BY file_ts DESC, file_path DESC, line_no DESC) AS rn FROM kv WHERE NOT malformed), "
    "u AS (SELECT key, value FROM r WHERE rn = 1) "
    "SELECT key, value FROM u UNION ALL SELECT key, value FROM props WHERE key NOT IN (SELECT key FROM u)"
)

STORE_AFTER_FIRST_FILE_LOAD_SQL = (
    "WITH " + kv_cte() + ", " + _PROPS + ", f AS (SELECT * FROM kv WHERE file_path = (SELECT min(file_path) FROM prop_lines)), "
    "r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY line_no DESC) AS rn FROM f WHERE NOT malformed), "
    "u AS (SELECT key, value FROM r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM f WHERE malformed)) "
    "SELECT key, value FROM u UNION ALL SELECT key, value FROM props WHERE key NOT IN (SELECT key FROM u)"
)

STORE_AFTER_LOADING_EVERY_FILE_SQL = (
    "WITH " + kv_cte() + ", " + _PROPS + ", badf AS (SELECT DISTINCT file_path FROM kv WHERE malformed), "
    "g AS (SELECT * FROM kv WHERE file_path NOT IN (SELECT file_path FROM badf)), "
    "r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY file_ts DESC, file_path DESC, line_no DESC) "
    "AS rn FROM g), u AS (SELECT key, value FROM r WHERE rn = 1) "
    "SELECT key, value FROM u UNION ALL SELECT key, value FROM props WHERE key NOT IN (SELECT key FROM u)"
)

STORE_VERSIONS_OVER_TWO_RUNS_SQL = (
    with_tokens() + ", all_counts AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word), "
    "a AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/none.txt' AND entry <> ''), "
    "b AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' AND entry <> ''), "
    "ca AS (SELECT * FROM all_counts WHERE word NOT IN (SELECT word FROM a)), "
    "cab AS (SELECT * FROM all_counts WHERE word NOT IN (SELECT word FROM a) OR word NOT IN (SELECT word FROM b)), "
    + _STORED + ", s AS (SELECT word, cnt FROM stored WHERE cnt IS NOT NULL) "
    "SELECT 1 AS version, word, cnt FROM s "
    "UNION ALL SELECT 2, word, cnt FROM ca UNION ALL SELECT 2, word, cnt FROM s WHERE word NOT IN (SELECT word FROM ca) "
    "UNION ALL SELECT 3, word, cnt FROM cab UNION ALL SELECT 3, word, cnt FROM s WHERE word NOT IN (SELECT word FROM cab)"
)

STORE_WITH_NEW_ARRIVALS_SQL = (
    with_kept("ingest_ts") + ", " + _STORED + ", both_counts AS (SELECT word, cnt FROM stored WHERE cnt IS NOT NULL "
    "UNION ALL SELECT word, 1 FROM kept WHERE ingest_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00') "
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM both_counts GROUP BY word"
)

_LAST_PROPS = (
    "props AS (SELECT " + decode_sql("prop_key") + " AS key, arg_max(" + decode_sql("prop_value") + ", prop_key) AS value FROM prop_store GROUP BY 1)"
)

VALUES_OF_EVERY_VERSION_SQL = (
    "WITH " + kv_cte() + ", " + _LAST_PROPS + ", good AS (SELECT * FROM kv WHERE file_path NOT IN (SELECT file_path FROM kv WHERE malformed)), "
    "v AS (SELECT file_path, row_number() OVER (ORDER BY max(file_ts), file_path) AS version FROM good GROUP BY file_path), "
    "s AS (SELECT key, version, arg_max(value, line_no) AS value, file_path FROM good JOIN v USING (file_path) GROUP BY key, version, file_path "
    "UNION ALL SELECT key, 0, value, NULL FROM props) "
    "SELECT key, version, lead(version) OVER (PARTITION BY key ORDER BY version) AS next_version, value, file_path FROM s"
)
