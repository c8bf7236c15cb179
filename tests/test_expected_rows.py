"""Jobs over a small event log and property table with the rows written out.

The events are made up for the test: a late event without words, a day of stop
words only, a redelivered event and a null body.
"""

import datetime as dt

import pytest

from tallyloom.operators.store import VersionedTable
from tallyloom.plans import events, keyvalue, releases, sketches, stores, words

LIST = "/lists/and.txt"
DAY = dt.date(2026, 3, 1)


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (1, "s", at(1, 1), at(1, 1, 1), b"Data and data\tand more data"),
        (2, "s", at(1, 2), at(1, 5), b"late and late"),
        (3, "s", at(1, 2), at(1, 5), b""),
        (4, "s", at(1, 2), at(1, 5), b" \r\n "),
        (5, "s", at(2, 1), at(2, 1), b"and and"),
        (6, "t", at(3, 1), at(3, 1, 2), b"more"), (6, "t", at(3, 1), at(3, 1, 2), b"more"),
        (7, "t", at(4, 1), at(4, 1), None),
    ]
    spark.createDataFrame(
        [(i, s, "h", t, a, None, b) for i, s, t, a, b in rows],
        "event_id BIGINT, stream STRING, source STRING, ts TIMESTAMP, ingest_ts TIMESTAMP, headers ARRAY<STRUCT<name: STRING, value: STRING>>, body BINARY",
    ).write.parquet(f"{root}/stream_events.parquet")
    spark.createDataFrame([(1, LIST, 1, "and"), (1, LIST, 2, "")], "list_id BIGINT, list_path STRING, line_no INT, entry STRING").write.parquet(
        f"{root}/stop_lists.parquet")
    lines = [(1, "/a", 1, "k=1", at(1)), (2, "/a", 2, "k = 1", at(1)), (3, "/b", 1, "k=2", at(5)), (4, "/b", 2, "oops", at(5)), (5, "/c", 1, "j=2=3", at(6))]
    spark.createDataFrame(lines, "line_id BIGINT, file_path STRING, line_no INT, line STRING, file_ts TIMESTAMP").write.parquet(f"{root}/prop_lines.parquet")
    return root


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_word_counts(spark, folder):
    counted = [("Data", 1), ("data", 2), ("late", 2), ("more", 3)]
    assert rows(words.word_count(spark, folder, list_path=LIST), "word", "cnt") == counted
    assert rows(words.word_count_dedup(spark, folder, list_path=LIST), "word", "cnt") == [*counted[:3], ("more", 2)]
    assert rows(sketches.approx_word_count(spark, folder, list_path=LIST), "word", "est") == counted
    assert rows(words.word_document_frequency(spark, folder, list_path=LIST), "word", "events", "cnt") == [
        ("Data", 1, 1), ("data", 1, 2), ("late", 1, 2), ("more", 2, 3)]
    assert rows(words.stop_word_candidates(spark, folder, 0.2, LIST), "word", "events") == [("more", 2)]
    assert rows(words.inverted_index_blocks(spark, folder, 1, LIST), "word", "block", "event_ids") == [
        ("Data", 0, [1]), ("data", 0, [1]), ("late", 0, [2]), ("more", 0, [1]), ("more", 1, [6])]


def test_days_of_stop_words_report_zero(spark, folder):
    days = [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    assert rows(words.distinct_words_per_day(spark, folder, LIST), "day", "words", "tokens") == [
        (days[0], 4, 6), (days[1], 0, 0), (days[2], 1, 2), (days[3], 0, 0)]
    assert rows(sketches.approx_distinct_words_daily(spark, folder, LIST), "day", "words") == list(zip(days, (4, 0, 1, 0), strict=True))


def test_late_events_without_words_count_nothing(spark, folder):
    got = events.late_dropped_word_counts(spark, folder, LIST).collect()
    assert [(r["word"], r["cnt"], r["rows"]) for r in got] == [("late", 2, 1)]


def test_lag_and_distinct_events(spark, folder):
    lags = events.ingest_lag_stats(spark, folder).where("stream = 's'")
    assert rows(lags, "day", "events", "p50", "p95", "max_lag") == [(DAY, 4, 10800.0, 10800.0, 10800.0), (dt.date(2026, 3, 2), 1, 0.0, 0.0, 0.0)]
    assert sorted(r["events"] for r in sketches.approx_distinct_events_per_stream(spark, folder).collect()) == [1, 1, 1, 1, 3]
    assert rows(sketches.approx_ingest_lag_quantiles(spark, folder), "stream", "p50", "p99") == [("s", 10800.0, 10800.0), ("t", 120.0, 120.0)]


def test_property_lines(spark, folder):
    assert rows(keyvalue.kv_latest(spark, folder), "key", "value") == [("j", "2"), ("k", "2")]
    assert sorted(tuple(r) for r in keyvalue.kv_value_changes(spark, folder).collect()) == [(1, "k", None, "1"), (3, "k", "1", "2"), (5, "j", None, "2")]
    assert rows(keyvalue.kv_failed_files(spark, folder), "file_path") == [("/b",)]


def test_keywords_ignore_redelivered_copies(spark, folder):
    # Seven events: 'data' and 'late' are in one of them, 'more' in two.
    assert [tuple(r) for r in words.event_keywords(spark, folder, 2, LIST).orderBy("event_id", "rank").collect()] == [
        (1, 1, "data", 3.89182), (1, 2, "Data", 1.94591), (2, 1, "late", 3.89182), (6, 1, "more", 1.252763)]


@pytest.mark.parametrize("common", [0, 1])
def test_keywords_take_more_tasks_for_more_text(spark, folder, monkeypatch, common):
    # All words are common with 0, none with 1.
    expected = rows(words.event_keywords(spark, folder, 2, LIST), "event_id", "rank", "word", "score")
    monkeypatch.setattr(words, "TASK_BYTES", 1)
    monkeypatch.setattr(words, "COMMON", common)
    job = words.event_keywords(spark, folder, 2, LIST)
    assert job.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows(job, "event_id", "rank", "word", "score") == expected


@pytest.fixture(scope="module")
def with_stores(spark, folder):
    # Two keys whose bad bytes decode alike, and one count of the wrong length.
    counts = [(b"more", b"\x00\x00\x00\x05"), (b"\xff", b"\x00\x00\x00\x01"), (b"\xfe", b"\x00\x00\x00\x02"), (b"bad", b"\x01")]
    spark.createDataFrame(counts, "word_key BINARY, count_value BINARY").write.parquet(f"{folder}/count_store.parquet")
    props = [(b"k", b"0"), (b"\xff", b"last"), (b"\xfe", b"first")]
    spark.createDataFrame(props, "prop_key BINARY, prop_value BINARY").write.parquet(f"{folder}/prop_store.parquet")
    return folder


def test_new_arrivals_are_added_once(spark, with_stores, tmp_path):
    def count(root, until=None):
        job = stores.word_count_incremental(spark, with_stores, LIST, at(1, 3), until, str(tmp_path / root))
        return rows(job, "word", "cnt")

    after = [("late", 2), ("more", 7), ("\ufffd", 3)]
    assert count("once") == after
    assert count("steps", at(2)) == [("late", 2), ("more", 5), ("\ufffd", 3)]
    assert count("steps", at(3, 1, 2)) == [("late", 2), ("more", 5), ("\ufffd", 3)]
    assert count("steps") == after
    version = VersionedTable(spark, str(tmp_path / "steps")).version()
    assert count("steps") == after
    assert VersionedTable(spark, str(tmp_path / "steps")).version() == version


def test_store_history(spark, with_stores):
    got = stores.kv_store_history(spark, with_stores).orderBy("key", "version").collect()
    assert [tuple(r) for r in got] == [
        ("j", 2, None, "2", "/c"), ("k", 0, 1, "0", None), ("k", 1, None, "1", "/a"), ("\ufffd", 0, None, "last", None)]


@pytest.fixture(scope="module")
def hosts(spark, tmp_path_factory):
    """Three hosts; h1 changes its release twice, a day apart, and sends four events."""
    root = str(tmp_path_factory.mktemp("hosts"))
    files = [("h1/1/a", at(2), ["app.release=1", "x=1", "y=1"]), ("h1/2/a", at(3), ["app.release=2", "oops"]), ("h1/3/a", at(4), ["app.release = 2"]),
             ("h2/1/a", at(2), ["app.release=2", "x=1"]), ("h3/1/a", at(2), ["x=2"])]
    lines = [("/landing/config/" + f, n, line, time) for f, time, file in files for n, line in enumerate(file, 1)] + [("/else/h9/a", 1, "x=9", at(5))]
    spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "line_id BIGINT, file_path STRING, line_no INT, line STRING, file_ts TIMESTAMP").write.parquet(
        f"{root}/prop_lines.parquet")
    sent = [(1, "h1", at(1)), (2, "h1", at(2)), (2, "h1", at(2)), (3, "h1", at(2, 23, 59)), (4, "h1", at(3)), (5, None, at(3)), (6, "h3", at(2))]
    spark.createDataFrame(sent, "event_id BIGINT, source STRING, ts TIMESTAMP").write.parquet(f"{root}/stream_events.parquet")
    return root


def test_events_around_releases(spark, hosts):
    got = releases.release_traffic_change(spark, hosts)
    assert rows(got.fillna("-"), "host", "old_value", "new_value", "events_before", "events_after") == [
        ("h1", "-", "1", 1, 2), ("h1", "1", "2", 2, 1), ("h2", "-", "2", 0, 0)]


def test_hosts_per_release(spark, hosts):
    got = releases.release_rollout_daily(spark, hosts)
    assert sorted((r.day.day, r.value, r.hosts) for r in got.collect()) == [(2, "1", 1), (2, "2", 1), (3, "2", 2), (4, "2", 2)]


def test_words_new_after_a_release(spark, hosts, tmp_path):
    """A word counts from its first event on the host; the first release is no change."""
    spark.read.parquet(f"{hosts}/prop_lines.parquet").write.parquet(f"{tmp_path}/prop_lines.parquet")
    sent = [(1, "h1", at(2), "old the"), (2, "h1", at(3), "old new new the"), (2, "h1", at(3), "old new new the"), (3, "h1", at(3, 23, 59), "new last"),
            (4, "h1", at(4), "late new"), (5, "h2", at(3), "new"), (6, None, at(3), "none"), (7, "h1", at(3), None)]
    spark.createDataFrame(sent, "event_id BIGINT, source STRING, ts TIMESTAMP, body STRING").selectExpr(
        "event_id", "source", "ts", "cast(body as binary) as body").write.parquet(f"{tmp_path}/stream_events.parquet")
    spark.createDataFrame([("/s", "basic", 1, "the")], "list_path STRING, list_id STRING, line_no INT, entry STRING").write.parquet(f"{tmp_path}/stop_lists.parquet")
    got = releases.release_new_words(spark, str(tmp_path), list_path="/s")
    assert rows(got, "file_path", "word", "host", "events") == [
        ("/landing/config/h1/2/a", "last", "h1", 1), ("/landing/config/h1/2/a", "new", "h1", 2)]


def test_hosts_compared(spark, hosts):
    same = [("app.release", "2", "2", "same"), ("x", "1", "1", "same"), ("y", "1", None, "only_a")]
    assert rows(keyvalue.kv_host_config_diff(spark, hosts), "key", "value_a", "value_b", "status") == same
    assert rows(keyvalue.kv_host_config_diff(spark, hosts, "h3", "h1"), "key", "value_a", "value_b", "status") == [
        ("app.release", None, "2", "only_b"), ("x", "2", "1", "different"), ("y", None, "1", "only_b")]
    assert [tuple(r) for r in keyvalue.kv_config_drift(spark, hosts).collect()] == [("h3", "x", "2", ["1"], 2, 3)]
