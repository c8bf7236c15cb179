"""DuckDB statements of what the word jobs in ``words`` return (basic stop list)."""

from __future__ import annotations

from tallyloom.plans.sql_common import decode_sql, with_kept, with_tokens

EVENT_BODIES_AS_TEXT_SQL = f"SELECT event_id, {decode_sql('body')} AS body FROM stream_events"

EVENT_TOKENS_SQL = with_tokens("event_id") + " SELECT event_id, word FROM tok"

EVENT_TOKENS_KEPT_SQL = with_kept("event_id") + " SELECT event_id, word FROM kept"

TOKEN_OCCURRENCES_SQL = with_tokens() + " SELECT word, count(*) AS cnt FROM tok GROUP BY word"

NON_STOP_WORD_COUNTS_SQL = with_kept() + " SELECT word, count(*) AS cnt FROM kept GROUP BY word"

NON_STOP_WORD_COUNTS_PER_STREAM_SQL = (
    with_kept("stream") + " SELECT stream, word, count(*) AS cnt FROM kept GROUP BY stream, word"
)

NON_STOP_WORD_COUNTS_PER_SOURCE_SQL = (
    with_kept("source") + " SELECT source, word, count(*) AS cnt FROM kept GROUP BY source, word"
)

_DAY = "CAST(timezone('UTC', ts) AS DATE)"
_HOUR = "date_trunc('hour', timezone('UTC', ts))"

NON_STOP_WORD_COUNTS_PER_DAY_SQL = (
    with_kept(f"{_DAY} AS day") + " SELECT day, word, count(*) AS cnt FROM kept GROUP BY day, word"
)

_LANG = "lower(trim(list_filter(headers, lambda h: h.name = 'lang')[1].value, ' '))"

NON_STOP_WORD_COUNTS_PER_LANG_SQL = (
    with_kept(f"{_LANG} AS lang") + " SELECT lang, word, count(*) AS cnt FROM kept GROUP BY lang, word"
)

NON_STOP_WORD_COUNTS_DISTINCT_EVENTS_SQL = (
    "WITH ev AS (SELECT DISTINCT event_id, " + decode_sql("body") + " AS text FROM stream_events), "
    "tok AS (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM ev), "
    "stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' "
    "AND entry <> ''), kept AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stop)) "
    "SELECT word, count(*) AS cnt FROM kept GROUP BY word"
)

DAILY_WORD_TREND_SQL = (
    with_kept(f"{_DAY} AS day")
    + ", daily AS (SELECT day, word, count(*) AS cnt FROM kept GROUP BY day, word) "
    "SELECT d.day, d.word, d.cnt, coalesce(p.cnt, 0) AS prev_cnt FROM daily d "
    "LEFT JOIN daily p ON p.word = d.word AND p.day = d.day - INTERVAL 1 DAY"
)

TOP_100_WORDS_SQL = (
    with_kept()
    + ", c AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM c "
    "ORDER BY cnt DESC, word LIMIT 100"
)

TOP_20_WORDS_PER_STREAM_SQL = (
    with_kept("stream")
    + ", c AS (SELECT stream, word, count(*) AS cnt FROM kept GROUP BY stream, word), "
    "r AS (SELECT stream, CAST(row_number() OVER (PARTITION BY stream ORDER BY cnt DESC, word) AS INTEGER) AS rank, "
    "word, cnt FROM c) SELECT * FROM r WHERE rank <= 20"
)

DISTINCT_WORDS_PER_DAY_SQL = (
    with_kept(f"{_DAY} AS day")
    + ", days AS (SELECT DISTINCT " + _DAY + " AS day FROM stream_events) "
    "SELECT d.day, count(DISTINCT k.word) AS words, count(k.word) AS tokens "
    "FROM days d LEFT JOIN kept k ON k.day = d.day GROUP BY d.day"
)

FIRST_DAY_OF_EACH_WORD_SQL = (
    with_kept(f"{_DAY} AS day")
    + ", daily AS (SELECT day, word, count(*) AS cnt FROM kept GROUP BY day, word) "
    "SELECT word, min(day) AS first_day, arg_min(cnt, day) AS cnt_first_day FROM daily GROUP BY word"
)

WORD_DOCUMENT_FREQUENCY_SQL = (
    with_kept("event_id") + " SELECT word, count(DISTINCT event_id) AS events, count(*) AS cnt FROM kept GROUP BY word"
)

INVERTED_INDEX_SQL = (
    with_kept("event_id") + " SELECT word, list_sort(list(DISTINCT event_id)) AS event_ids FROM kept GROUP BY word"
)

ADJACENT_WORD_PAIRS_SQL = (
    "WITH ev AS (SELECT " + decode_sql("body") + " AS text FROM stream_events), "
    "arr AS (SELECT regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS t FROM ev), "
    "pairs AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: {'first': t[i], 'second': t[i + 1]})) AS p "
    "FROM arr WHERE len(t) >= 2) "
    "SELECT p.first AS first, p.second AS second, count(*) AS cnt FROM pairs GROUP BY 1, 2"
)

CASE_VARIANTS_SQL = (
    with_tokens()
    + ", c AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word) "
    "SELECT lower(word) AS form, list_sort(list(word)) AS variants, sum(cnt) AS cnt FROM c "
    "GROUP BY lower(word) HAVING count(*) > 1"
)

TOKEN_LENGTHS_PER_STREAM_SQL = (
    with_tokens("stream")
    + " SELECT stream, CAST(length(word) AS INTEGER) AS length, count(*) AS occurrences, "
    "count(DISTINCT word) AS words FROM tok GROUP BY stream, length(word)"
)

NON_PRINTABLE_TOKENS_SQL = (
    with_tokens()
    + " SELECT word, count(*) AS cnt, "
    "regexp_matches(word, '[\\x00-\\x1F\\x7F-\\x{9F}\\x{200B}\\x{FEFF}]') AS has_control "
    "FROM tok WHERE regexp_matches(word, '[^\\x21-\\x7E]') GROUP BY word"
)

STOP_WORD_HITS_SQL = (
    with_tokens()
    + ", stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' "
    "AND entry <> '') SELECT s.word, count(t.word) AS removed FROM stop s LEFT JOIN tok t ON t.word = s.word "
    "GROUP BY s.word"
)

STOP_LIST_COVERAGE_SQL = (
    with_tokens()
    + ", entries AS (SELECT DISTINCT list_id, entry AS word FROM stop_lists WHERE entry <> ''), "
    "lists AS (SELECT DISTINCT list_id, list_path FROM stop_lists), "
    "total AS (SELECT count(*) AS n FROM tok), "
    "hits AS (SELECT e.list_id, count(*) AS removed, count(DISTINCT t.word) AS words "
    "FROM tok t JOIN entries e ON e.word = t.word GROUP BY e.list_id) "
    "SELECT l.list_id, l.list_path, coalesce(h.removed, 0) AS removed, coalesce(h.words, 0) AS words, "
    "CASE WHEN (SELECT n FROM total) = 0 THEN 0.0 ELSE coalesce(h.removed, 0) / (SELECT n FROM total) END AS share "
    "FROM lists l LEFT JOIN hits h USING (list_id)"
)

EVENT_TOKEN_STATS_SQL = (
    "WITH ev AS (SELECT DISTINCT event_id, body FROM stream_events), "
    "t AS (SELECT event_id, octet_length(body) AS body_bytes, " + decode_sql("body") + " AS text FROM ev), "
    "a AS (SELECT event_id, body_bytes, text, regexp_extract_all(text, '[^ \\t\\n\\r\\f]+') AS toks FROM t), "
    "stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' "
    "AND entry <> '') "
    "SELECT event_id, CAST(body_bytes AS INTEGER) AS body_bytes, "
    "CAST(CASE WHEN text IS NULL OR text = '' THEN 0 ELSE "
    "len(string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) END AS INTEGER) AS lines, "
    "CAST(coalesce(len(toks), 0) AS INTEGER) AS tokens, "
    "CAST(coalesce(len(list_distinct(toks)), 0) AS INTEGER) AS distinct_tokens, "
    "CAST(coalesce(len(toks), 0) AS INTEGER) - CAST((SELECT count(*) FROM (SELECT unnest(a2.toks) AS w FROM a a2 "
    "WHERE a2.event_id = a.event_id) u WHERE u.w IN (SELECT word FROM stop)) AS INTEGER) AS kept FROM a"
)

EVENT_BODY_LINES_SQL = (
    "WITH ev AS (SELECT event_id, " + decode_sql("body") + " AS text FROM stream_events), "
    "l AS (SELECT event_id, string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS ls "
    "FROM ev WHERE text IS NOT NULL AND text <> '') "
    "SELECT event_id, CAST(i AS INTEGER) AS line_no, ls[i] AS line FROM l, range(1, len(ls) + 1) r(i)"
)

SOURCE_SKEW_SQL = (
    with_tokens("source")
    + ", r AS (SELECT source, count(*) AS rows FROM stream_events GROUP BY source), "
    "t AS (SELECT source, count(*) AS tokens FROM tok GROUP BY source) "
    "SELECT r.source, r.rows, r.rows / (SELECT count(*) FROM stream_events) AS share, coalesce(t.tokens, 0) AS tokens "
    "FROM r LEFT JOIN t ON t.source IS NOT DISTINCT FROM r.source"
)

STOP_WORD_CANDIDATES_SQL = (
    with_tokens("event_id")
    + ", stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_path = '/config/stopwords/basic.txt' "
    "AND entry <> ''), n AS (SELECT count(DISTINCT event_id) AS n FROM stream_events), "
    "w AS (SELECT word, count(DISTINCT event_id) AS events FROM tok GROUP BY word) "
    "SELECT word, events, events / (SELECT n FROM n) AS share FROM w "
    "WHERE events / (SELECT n FROM n) >= 0.2 AND word NOT IN (SELECT word FROM stop)"
)

INVERTED_INDEX_IN_BLOCKS_SQL = (
    with_kept("event_id")
    + ", d AS (SELECT DISTINCT word, event_id FROM kept), "
    "r AS (SELECT word, event_id, row_number() OVER (PARTITION BY word ORDER BY event_id) AS rn FROM d) "
    "SELECT word, CAST((rn - 1) // 10000 AS INTEGER) AS block, list_sort(list(event_id)) AS event_ids "
    "FROM r GROUP BY word, (rn - 1) // 10000"
)

EVENT_KEYWORDS_SQL = (
    with_kept("event_id") + ", n AS (SELECT event_id, count(*) AS copies FROM stream_events GROUP BY event_id), "
    "tf AS (SELECT event_id, word, count(*) // any_value(copies) AS cnt FROM kept JOIN n USING (event_id) GROUP BY event_id, word), "
    "df AS (SELECT word, count(*) AS events FROM tf GROUP BY word), "
    "s AS (SELECT event_id, word, round(cnt * ln((SELECT count(*) FROM n) / events), 6) AS score FROM tf JOIN df USING (word)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY score DESC, word) AS rank FROM s) "
    "SELECT event_id, CAST(rank AS INTEGER) AS rank, word, score FROM r WHERE rank <= 10"
)
