"""Words new after a release, on events and property files made up here."""

import datetime as dt

from compare import rows_shuffled

from tallyloom.plans import releases


def test_new_words_are_found_without_shuffling_every_word_of_every_event(spark, tmp_path):
    start = dt.datetime(2026, 3, 2)
    common = " ".join(f"w{i}" for i in range(50))
    events = [(i, "h", start + dt.timedelta(minutes=3 * i), f"{common} {'oops oops' if 700 <= i < 1300 else ''}".encode()) for i in range(1500)]
    events += events[690:710]  # delivered twice
    files = [("a", 0, "v1"), ("b", 30, "v2"), ("c", 40, "v3"), ("d", 41, "v3")]
    lines = [(i, f"/landing/config/h/{f}", 1, f"app.release={v}", start + dt.timedelta(hours=h)) for i, (f, h, v) in enumerate(files)]
    spark.createDataFrame(events, "event_id long, source string, ts timestamp, body binary").repartition(3).write.parquet(f"{tmp_path}/stream_events.parquet")
    spark.createDataFrame(lines, "line_id long, file_path string, line_no int, line string, file_ts timestamp").write.parquet(f"{tmp_path}/prop_lines.parquet")
    spark.createDataFrame([(1, "/stop", 1, "w0")], "list_id long, list_path string, line_no int, entry string").write.parquet(f"{tmp_path}/stop_lists.parquet")
    out = releases.release_new_words(spark, str(tmp_path), list_path="/stop")
    assert rows_shuffled(out) < 3 * len(events)
    # "oops" comes 35 hours after the start and stays for 30 hours; release v2 came at 30 hours.
    assert [tuple(r) for r in out.select("file_path", "word", "host", "events").collect()] == [("/landing/config/h/b", "oops", "h", 380)]
