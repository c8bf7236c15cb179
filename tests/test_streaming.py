"""Streaming jobs driven by small files of events and property lines written
by the tests themselves (all rows are made up for the tests)."""

import datetime as dt

from tallyloom.streaming.batches import add_batch, latest_rows

UTC = dt.timezone.utc


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1, hour, minute, tzinfo=UTC)


def event(event_id, ts, ingest, body):
    return (event_id, "weblog", "host-1", ts, ingest, None, None if body is None else bytearray(body.encode()))


def table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def stop_list(spark):
    return spark.createDataFrame([("the",)], "word STRING")


def test_a_batch_that_is_tried_again_changes_nothing(spark, tmp_path):
    root, schema = str(tmp_path / "rows"), "word STRING, cnt BIGINT"
    assert latest_rows(spark, root, schema, ["word"]).count() == 0
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 3)], []]):
        for _ in range(2):
            add_batch(spark.createDataFrame(rows, schema), root, batch)
    assert table(latest_rows(spark, root, schema, ["word"]), "word", "cnt") == [("a", 3), ("b", 1)]
