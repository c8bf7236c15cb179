"""DuckDB statement of what ``run_request_validation`` returns."""

from __future__ import annotations

SUBMISSION_CHECKS_SQL = (
    "WITH p AS (SELECT run_id, program, CASE WHEN program = 'word_count' THEN 'stopwords.file' "
    "WHEN program = 'kv_load' THEN 'local.file' END AS argname, args FROM run_requests), "
    "v AS (SELECT run_id, program, argname, list_filter(args, lambda a: a.name = argname)[-1].value AS value FROM p), "
    "q AS (SELECT *, regexp_replace(regexp_replace(value, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*', ''), "
    "'^[A-Za-z][A-Za-z0-9+.\\-]*:(/)', '\\1') AS path FROM v) "
    "SELECT run_id, program, CASE WHEN argname IS NULL OR value IS NULL THEN NULL ELSE path END AS path, "
    "CASE WHEN argname IS NULL THEN 'unknown_program' WHEN value IS NULL THEN 'missing_argument' "
    "WHEN program = 'word_count' AND path NOT IN (SELECT list_path FROM stop_lists) THEN 'not_found' "
    "WHEN program = 'kv_load' AND path NOT IN (SELECT file_path FROM prop_lines) THEN 'not_found' END AS error "
    "FROM q"
)
