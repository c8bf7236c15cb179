"""Jobs over the table folders: results against DuckDB statements of the same
semantics, properties of the counts, and the shape of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from tallyloom.operators.legacy import decode_count_store, decode_prop_store
from tallyloom.operators.store import VersionedTable
from tallyloom.plans import events, events_sql, hosts, hosts_sql, keyvalue, keyvalue_sql, releases, releases_sql, requests, requests_sql, sketches
from tallyloom.plans import stores, stores_sql, words, words_sql
from tallyloom.sources.tables import MissingInput, count_store_raw, prop_lines, prop_store_raw, run_requests

PAIRS = [
    (words.event_scan, words_sql.EVENT_BODIES_AS_TEXT_SQL),
    (words.body_lines, words_sql.EVENT_BODY_LINES_SQL),
    (words.tokens, words_sql.EVENT_TOKENS_SQL),
    (words.tokens_kept, words_sql.EVENT_TOKENS_KEPT_SQL),
    (words.token_counts, words_sql.TOKEN_OCCURRENCES_SQL),
    (words.word_count, words_sql.NON_STOP_WORD_COUNTS_SQL),
    (words.word_count_per_stream, words_sql.NON_STOP_WORD_COUNTS_PER_STREAM_SQL),
    (words.word_count_per_source, words_sql.NON_STOP_WORD_COUNTS_PER_SOURCE_SQL),
    (words.word_count_daily, words_sql.NON_STOP_WORD_COUNTS_PER_DAY_SQL),
    (words.word_count_by_lang, words_sql.NON_STOP_WORD_COUNTS_PER_LANG_SQL),
    (words.word_count_dedup, words_sql.NON_STOP_WORD_COUNTS_DISTINCT_EVENTS_SQL),
    (words.word_trend_daily, words_sql.DAILY_WORD_TREND_SQL),
    (words.top_words, words_sql.TOP_100_WORDS_SQL),
    (words.top_words_per_stream, words_sql.TOP_20_WORDS_PER_STREAM_SQL),
    (words.distinct_words_per_day, words_sql.DISTINCT_WORDS_PER_DAY_SQL),
    (words.new_words_by_day, words_sql.FIRST_DAY_OF_EACH_WORD_SQL),
    (words.word_document_frequency, words_sql.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.inverted_index, words_sql.INVERTED_INDEX_SQL),
    (words.inverted_index_blocks, words_sql.INVERTED_INDEX_IN_BLOCKS_SQL),
    (words.word_bigram_count, words_sql.ADJACENT_WORD_PAIRS_SQL),
    (words.word_case_variants, words_sql.CASE_VARIANTS_SQL),
    (words.word_length_distribution, words_sql.TOKEN_LENGTHS_PER_STREAM_SQL),
    (words.unusual_tokens, words_sql.NON_PRINTABLE_TOKENS_SQL),
    (words.stopword_hits, words_sql.STOP_WORD_HITS_SQL),
    (words.stop_list_coverage, words_sql.STOP_LIST_COVERAGE_SQL),
    (words.event_token_stats, words_sql.EVENT_TOKEN_STATS_SQL),
    (words.source_skew_report, words_sql.SOURCE_SKEW_SQL),
    (words.stop_word_candidates, words_sql.STOP_WORD_CANDIDATES_SQL),
    (events.event_dedup, events_sql.DISTINCT_EVENTS_SQL),
    (events.duplicate_event_report, events_sql.REDELIVERED_EVENTS_SQL),
    (events.event_body_invalid_utf8, events_sql.INVALID_UTF8_EVENTS_SQL),
    (events.header_pairs, events_sql.HEADER_ENTRIES_SQL),
    (events.events_per_hour, events_sql.EVENTS_PER_STREAM_HOUR_SQL),
    (events.stream_daily_stats, events_sql.STREAM_DAILY_HEALTH_SQL),
    (events.late_events, events_sql.LATE_OR_EARLY_EVENTS_SQL),
    (events.ingest_lag_stats, events_sql.ARRIVAL_LAG_STATS_SQL),
    (events.late_dropped_word_counts, events_sql.LATE_DROPPED_WORD_COUNTS_SQL),
    (events.sliding_word_count, events_sql.SLIDING_DAY_WINDOW_WORD_COUNTS_SQL),
    (events.stop_list_load, events_sql.STOP_LIST_ENTRIES_SQL),
    (events.stop_list_quality, events_sql.STOP_LIST_QUALITY_SQL),
    (keyvalue.kv_parse, keyvalue_sql.WELL_FORMED_PAIRS_SQL),
    (keyvalue.kv_malformed, keyvalue_sql.MALFORMED_LINES_SQL),
    (keyvalue.kv_malformed_reasons, keyvalue_sql.MALFORMED_LINE_REASONS_SQL),
    (keyvalue.kv_latest, keyvalue_sql.LATEST_VALUE_PER_KEY_SQL),
    (keyvalue.kv_latest_per_host, keyvalue_sql.LATEST_VALUE_PER_HOST_AND_KEY_SQL),
    (keyvalue.kv_key_stats, keyvalue_sql.KEY_STATS_SQL),
    (keyvalue.kv_conflicting_keys, keyvalue_sql.CONFLICTING_KEYS_SQL),
    (keyvalue.kv_file_summary, keyvalue_sql.FILE_SUMMARY_SQL),
    (keyvalue.kv_failed_files, keyvalue_sql.FAILED_FILES_SQL),
    (keyvalue.kv_value_changes, keyvalue_sql.VALUE_CHANGES_SQL),
    (keyvalue.kv_diff, keyvalue_sql.FIRST_FILE_DIFF_SQL),
    (stores.count_store_decode, stores_sql.STORED_COUNTS_DECODED_SQL),
    (stores.count_store_bad_values, stores_sql.STORED_COUNTS_UNREADABLE_SQL),
    (stores.prop_store_decode, stores_sql.STORED_PROPS_DECODED_SQL),
    (stores.count_store_encode, stores_sql.FRESH_COUNTS_ENCODED_SQL),
    (stores.count_store_diff, stores_sql.FRESH_VERSUS_STORED_COUNTS_SQL),
    (stores.stale_stop_words, stores_sql.STORED_COUNTS_OF_STOP_WORDS_SQL),
    (stores.word_count_job, stores_sql.STORE_AFTER_WORD_COUNT_SQL),
    (stores.word_count_rerun, stores_sql.STORE_AFTER_TWO_RUNS_SQL),
    (stores.word_count_store_history, stores_sql.STORE_VERSIONS_OVER_TWO_RUNS_SQL),
    (stores.keyed_upsert, stores_sql.STORE_AFTER_UPSERT_OF_ALL_LINES_SQL),
    (stores.kv_load_job, stores_sql.STORE_AFTER_FIRST_FILE_LOAD_SQL),
    (stores.kv_load_all_files, stores_sql.STORE_AFTER_LOADING_EVERY_FILE_SQL),
    (requests.run_request_validation, requests_sql.SUBMISSION_CHECKS_SQL),
    (words.event_keywords, words_sql.EVENT_KEYWORDS_SQL),
    (keyvalue.kv_host_config_diff, keyvalue_sql.BUSIEST_HOSTS_COMPARED_SQL),
    (keyvalue.kv_config_drift, keyvalue_sql.UNCOMMON_SETTINGS_SQL),
    (releases.release_traffic_change, releases_sql.EVENTS_AROUND_RELEASES_SQL),
    (releases.release_new_words, releases_sql.WORDS_NEW_AFTER_RELEASES_SQL),
    (releases.release_rollout_daily, releases_sql.HOSTS_PER_RELEASE_AND_DAY_SQL),
    (stores.word_count_incremental, stores_sql.STORE_WITH_NEW_ARRIVALS_SQL),
    (stores.kv_store_history, stores_sql.VALUES_OF_EVERY_VERSION_SQL),
    (hosts.setting_at_event, hosts_sql.RELEASE_IN_FORCE_SQL),
    (hosts.host_sessions, hosts_sql.HALF_HOUR_SESSIONS_SQL),
    (hosts.similar_host_configs, hosts_sql.HOST_FAMILIES_SQL),
    (hosts.setting_rules, hosts_sql.KEYS_SET_TOGETHER_SQL),
]

SCALES = os.environ.get("JOB_SCALES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_counts_add_up_and_exclude_stop_words(spark):
    folder = data_dir("sf0.001")
    counts = words.word_count(spark, folder)
    kept = words.tokens_kept(spark, folder).count()
    assert counts.agg(F.sum("cnt")).first()[0] == kept
    stop = [r["word"] for r in events.stop_list_load(spark, folder).collect()]
    assert counts.where(F.col("word").isin(stop)).count() == 0


def test_counts_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    base = spark_rows(words.word_count(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert spark_rows(words.word_count(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_missing_stop_list_fails_before_anything_is_written(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "store")
    with pytest.raises(MissingInput):
        stores.word_count_job(spark, folder, list_path="/config/stopwords/absent.txt", store_root=root)
    with pytest.raises(MissingInput):
        stores.word_count_job(spark, folder, list_path=None, store_root=root)
    assert not os.path.exists(root)


def test_word_count_job_rerun_gives_the_same_store(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "store")
    first = spark_rows(stores.word_count_job(spark, folder, store_root=root))
    second = spark_rows(stores.word_count_job(spark, folder, store_root=root))
    assert first == second
    assert VersionedTable(spark, root).version() == 3


def test_keyed_upsert_applied_twice_changes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "props")
    once = spark_rows(stores.keyed_upsert(spark, folder, store_root=root))
    assert spark_rows(stores.keyed_upsert(spark, folder, store_root=root)) == once


def test_rejected_load_leaves_the_store_unchanged(spark, tmp_path):
    folder = data_dir("sf0.01")
    lines = prop_lines(spark, folder)
    bad_file = keyvalue.kv_failed_files(spark, folder).orderBy("file_path").first()["file_path"]
    root = str(tmp_path / "props")
    store = stores.open_prop_store(spark, root, prop_store_raw(spark, folder))
    before = spark_rows(store.read())
    result = stores.run_kv_load(spark, store, lines, bad_file)
    assert not result.loaded and "malformed" in result.error
    assert spark_rows(store.read()) == before
    with pytest.raises(MissingInput):
        stores.run_kv_load(spark, store, lines, "/landing/none.properties")


def test_replay_matches_running_each_submission_in_turn(spark, tmp_path):
    folder = data_dir("sf0.01")
    replayed = requests.replay_run_requests(spark, folder, root=str(tmp_path / "replay"))
    counts = VersionedTable(spark, str(tmp_path / "counts"))
    counts.commit(decode_count_store(count_store_raw(spark, folder)))
    props = VersionedTable(spark, str(tmp_path / "props"))
    props.commit(decode_prop_store(prop_store_raw(spark, folder)).select("key", "value"))
    valid = requests.run_request_validation(spark, folder).where(F.col("error").isNull())
    order = valid.join(run_requests(spark, folder), "run_id").orderBy("submitted_at", "run_id").collect()
    lines = prop_lines(spark, folder)
    for run in order:
        if run["program"] == "word_count":
            stores.run_word_count(spark, folder, counts, run["path"])
        else:
            stores.run_kv_load(spark, props, lines, run["path"])
    want_counts = sorted((r["word"], r["cnt"]) for r in counts.read().collect())
    want_props = sorted((r["key"], r["value"]) for r in props.read().collect())
    got = replayed.collect()
    assert sorted((r["key"], r["cnt"]) for r in got if r["store"] == "count_store") == want_counts
    assert sorted((r["key"], r["value"]) for r in got if r["store"] == "prop_store") == want_props


def test_normalized_count_matches_python(spark):
    from tallyloom.functions.unicode import normal_form

    folder = data_dir("sf0.001")
    raw = {r["word"]: r["cnt"] for r in words.token_counts(spark, folder).collect()}
    stop = {normal_form(r["word"]) for r in events.stop_list_load(spark, folder).collect()} - {""}
    want = {}
    for w, c in raw.items():
        f = normal_form(w)
        if f and f not in stop:
            want[f] = want.get(f, 0) + c
    got = {r["word"]: r["cnt"] for r in words.word_count_normalized(spark, folder).collect()}
    assert got == want


def test_sketches_stay_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r["word"]: r["cnt"] for r in words.word_count(spark, folder).collect()}
    n = sum(exact.values())
    est = {r["word"]: r["est"] for r in sketches.approx_word_count(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    assert sum(est[w] - c <= 0.0001 * n for w, c in exact.items()) >= 0.99 * len(exact)
    heavy = {r["word"]: r["cnt"] for r in sketches.approx_heavy_hitters(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(heavy)
    assert all(exact.get(w, 0) >= 0.0005 * n and abs(c - exact[w]) <= 0.0005 * n for w, c in heavy.items())
    approx_days = {r["day"]: r["words"] for r in sketches.approx_distinct_words_daily(spark, folder).collect()}
    exact_days = {r["day"]: r["words"] for r in words.distinct_words_per_day(spark, folder).collect()}
    assert set(approx_days) == set(exact_days)
    assert all(abs(approx_days[d] - v) <= 0.05 * v for d, v in exact_days.items())


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_has_one_shuffle_a_broadcast_anti_join_and_no_python(spark):
    folder = data_dir("sf0.1")
    df = words.word_count(spark, folder)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    token_side = plan[: plan.index("BroadcastHashJoin")]
    assert token_side.count("Exchange hashpartitioning(word") == 1
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<body:binary>" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_index_blocks_reassemble_the_full_index(spark):
    folder = data_dir("sf0.001")
    full = {r["word"]: list(r["event_ids"]) for r in words.inverted_index(spark, folder).collect()}
    blocks = {}
    for r in words.inverted_index_blocks(spark, folder, block_size=3).collect():
        blocks.setdefault(r["word"], {})[r["block"]] = list(r["event_ids"])
    assert set(blocks) == set(full)
    for word, ids in full.items():
        parts = blocks[word]
        assert sorted(parts) == list(range(len(parts)))
        assert all(len(p) <= 3 for p in parts.values())
        assert [i for b in sorted(parts) for i in parts[b]] == ids
