"""Continuous word counts over an event stream.

Each ``start_*`` function takes a streaming DataFrame with the event-log
schema (from ``sources.event_stream`` or any other source), a static stop-word
DataFrame, and folders for results and the checkpoint, and returns the
running ``StreamingQuery``. Progress lives in the checkpoint: a stopped query
restarted on the same checkpoint resumes exactly where it stopped, without
recounting or skipping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.text import decode_utf8, utc_hour
from tallyloom.operators.tokens import remove_stopwords, tokenize
from tallyloom.streaming.batches import add_batch, latest_rows

DEFAULT_TRIGGER = {"availableNow": True}


def _kept(events: DataFrame, stop: DataFrame, keep=()) -> DataFrame:
    text = events.select(*keep, decode_utf8("body").alias("text"))
    return remove_stopwords(tokenize(text, keep=keep), stop)


# ---------------------------------------------------------------- running totals


def start_word_count(
    events: DataFrame,
    stop: DataFrame,
    result_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the count of every non-stop word as events arrive.

    The counts live in Spark's checkpointed state store; after each
    micro-batch the words whose count changed are added to ``result_root``.
    ``word_count_result`` reads the current table.
    """
    counts = _kept(events, stop).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: add_batch(batch, result_root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def word_count_result(spark, result_root: str) -> DataFrame:
    """The current (word, cnt) table written by ``start_word_count``."""
    return latest_rows(spark, result_root, "word STRING, cnt BIGINT", ["word"])


# ---------------------------------------------------------------- hourly windows

WINDOW = "1 hour"
ALLOWED_LATENESS_HOURS = 1


def start_windowed_word_count(
    events: DataFrame,
    stop: DataFrame,
    result_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count non-stop words in tumbling UTC hours of event time, accepting a
    row only if it arrives (ingest_ts) before its window start plus two hours,
    that is within one hour after the window closes.

    The arrival rule is applied to each row exactly. The watermark follows the earlier
    of a row's event and arrival times, so a producer whose clock runs ahead never
    closes the windows of others. Its own rows are counted apart until the result is
    read, as they belong to a later window than the hour in which they arrive.
    Rejected rows are written to ``<result_root>/late`` by a second query.
    Returns (counts query, late-rows query).
    """
    window_start = utc_hour("ts")
    deadline = window_start + F.expr(f"INTERVAL {ALLOWED_LATENESS_HOURS + 1} HOURS")
    tagged = events.withColumn("_on_time", F.col("ingest_ts") < deadline)
    timed = tagged.where("_on_time").select("body", window_start.alias("window_start"), F.least("ts", "ingest_ts").alias("clock"))
    kept = _kept(timed.withWatermark("clock", f"{ALLOWED_LATENESS_HOURS + 1} hours"), stop, keep=("window_start", "clock"))
    counts = kept.groupBy(F.window("clock", WINDOW), "window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.select("window_start", "word", "cnt")
    counts_query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{result_root}/windows")
        .option("checkpointLocation", f"{checkpoint}/windows")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    late = tagged.where(~F.col("_on_time")).select(
        "event_id", "stream", "ts", "ingest_ts", window_start.alias("window_start")
    )
    late_query = (
        late.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{result_root}/late")
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    return counts_query, late_query


def windowed_word_count_result(spark, result_root: str) -> DataFrame:
    """(window_start, word, cnt) for every window emitted so far."""
    return spark.read.parquet(f"{result_root}/windows").groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt"))


def late_rows_result(spark, result_root: str) -> DataFrame:
    """Rows rejected as too late by ``start_windowed_word_count``."""
    return spark.read.parquet(f"{result_root}/late")


# ---------------------------------------------------------------- first sightings


def start_first_seen_words(
    events: DataFrame,
    stop: DataFrame,
    result_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report each non-stop word once, the first time it is ever seen, with
    the event_id and ingest_ts of the earliest-arriving row holding it.

    Micro-batches follow arrival order. The seen words live in Spark's
    checkpointed state store, each with the time of the micro-batch that first
    held it; a word is reported by that micro-batch alone, also when it is
    retried, as its time is part of the checkpoint.
    """
    kept = _kept(events, stop, keep=("event_id", "ingest_ts")).withColumn("batch_time", F.current_timestamp())
    seen = kept.groupBy("word").agg(
        F.min(F.struct("ingest_ts", "event_id")).alias("f"), F.min("batch_time").alias("born"), F.max("batch_time").alias("now"))
    found = seen.where("born = now").select("word", F.col("f.event_id").alias("event_id"), F.col("f.ingest_ts").alias("ingest_ts"))
    return (
        found.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: add_batch(batch, result_root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def first_seen_result(spark, result_root: str) -> DataFrame:
    """(word, event_id, ingest_ts) for every word reported so far."""
    return latest_rows(spark, result_root, "word STRING, event_id BIGINT, ingest_ts TIMESTAMP", ["word"])
