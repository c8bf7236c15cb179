"""Event-log health jobs: redeliveries, bad bodies, headers, volume and lag,
event-time windows, and stop-list file checks.

Events may be delivered more than once; copies are identical rows with the
same event_id. Jobs that speak of distinct events fold copies with an
aggregate keyed by event_id, which Spark computes partially in every task,
so even an event delivered very many times never gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import (
    PADDING_CHARS,
    decode_utf8,
    is_valid_utf8,
    length_of,
    seconds_between,
    token_array,
    utc_day,
    utc_hour,
)
from tallyloom.operators.dedup import distinct_rows
from tallyloom.operators.ordered import nearest_rank_percentiles
from tallyloom.operators.tokens import remove_stopwords, tokenize_flagged
from tallyloom.session import spread
from tallyloom.sources.tables import DEFAULT_STOP_LIST, stop_lists, stop_words, stop_words_of, stream_events

LATE_AFTER_SECONDS = 3600


def lag_seconds():
    """Arrival lag: ingest_ts minus ts in fractional seconds."""
    return seconds_between("ingest_ts", "ts")


def event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct event_id with all columns unchanged; only rows
    whose id may repeat are shuffled (see ``operators.dedup``)."""
    events = stream_events(spark, folder)
    return distinct_rows(events).select(*events.columns)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once, with their stream and copy count."""
    per = stream_events(spark, folder).groupBy("event_id").agg(
        F.first("stream").alias("stream"), F.count(F.lit(1)).alias("copies")
    )
    return per.where(F.col("copies") > 1)


def event_body_invalid_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events whose non-null body is not valid UTF-8."""
    bad = stream_events(spark, folder).where(F.col("body").isNotNull() & ~is_valid_utf8("body"))
    return bad.groupBy("event_id").agg(
        F.first("stream").alias("stream"),
        F.first(F.octet_length("body")).cast("int").alias("body_bytes"),
        F.count(F.lit(1)).alias("copies"),
    )


def header_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per header entry of each distinct event, numbered from 1."""
    events = stream_events(spark, folder).select("event_id", "headers")
    flat = events.select("event_id", F.posexplode("headers").alias("pos", "h")).select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("h.name").alias("name"),
        F.col("h.value").alias("value"),
    )
    return flat.distinct()


def events_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct events per stream and UTC hour of event time."""
    per_event = stream_events(spark, folder).groupBy("stream", utc_hour("ts").alias("hour"), "event_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_event.groupBy("stream", "hour").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("events"))


def stream_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and UTC day: rows, distinct events, null bodies, bodies that
    are not valid UTF-8 and token occurrences."""
    events = spread(stream_events(spark, folder).select("stream", "ts", "event_id", "body"))
    rows = events.select(
        "stream",
        utc_day("ts").alias("day"),
        "event_id",
        F.col("body").isNull().cast("int").alias("null_body"),
        (F.col("body").isNotNull() & ~is_valid_utf8("body")).cast("int").alias("bad"),
        length_of(token_array(decode_utf8("body"))).alias("toks"),
    )
    per_event = rows.groupBy("stream", "day", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("null_body").alias("nb"), F.sum("bad").alias("bad"), F.sum("toks").alias("toks")
    )
    return per_event.groupBy("stream", "day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("nb").cast("bigint").alias("null_bodies"),
        F.sum("bad").cast("bigint").alias("bad_utf8"),
        F.sum("toks").cast("bigint").alias("tokens"),
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events that arrived over an hour after their event time
    ('late') or before it ('early')."""
    rows = stream_events(spark, folder).select("event_id", "stream", "ts", "ingest_ts", lag_seconds().alias("lag_seconds"))
    odd = rows.where((F.col("lag_seconds") > LATE_AFTER_SECONDS) | (F.col("lag_seconds") < 0)).distinct()
    return odd.withColumn("kind", F.when(F.col("lag_seconds") < 0, F.lit("early")).otherwise(F.lit("late")))


def ingest_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact arrival-lag statistics per stream and UTC day over distinct
    events: count, nearest-rank p50 and p95, maximum and late events.

    Lags are ranked second by second, so a stream-day holding a large share of
    all events is still spread over many tasks.
    """
    base = (
        stream_events(spark, folder)
        .select("event_id", "stream", utc_day("ts").alias("day"), lag_seconds().alias("lag"))
        .distinct()
    )
    stats = base.groupBy("stream", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late"),
    )
    pct = nearest_rank_percentiles(base, ["stream", "day"], "lag", {"p50": 0.5, "p95": 0.95})
    joined = stats.join(pct, ["stream", "day"], "left")
    return joined.select("stream", "day", "events", "p50", "p95", "max_lag", "late")


def _window_rows(spark: SparkSession, folder: str, list_path: str | None):
    stop = stop_words(spark, folder, list_path)
    events = spread(stream_events(spark, folder).select("ts", "ingest_ts", "body"))
    return stop, events


def late_dropped_word_counts(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Kept-word counts of the rows an hourly event-time count drops as too
    late (arrival at or after the window start plus two hours), per window,
    with the number of dropped rows holding each word."""
    stop, events = _window_rows(spark, folder, list_path)
    hour = utc_hour("ts")
    dropped = events.where(F.col("ingest_ts") >= hour + F.expr("INTERVAL 2 HOURS")).select(
        hour.alias("window_start"), decode_utf8("body").alias("text")
    )
    kept = remove_stopwords(tokenize_flagged(dropped, keep=("window_start",)), stop)
    return kept.groupBy("window_start", "word").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("first").cast("bigint").alias("rows")
    )


SLIDE_HOURS = 6
WINDOW_HOURS = 24


def sliding_word_count(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Kept-word counts over 24-hour event-time windows starting every 6 hours
    (UTC); each row falls in the four windows containing its ts.

    Words are first counted per 6-hour slot; only those counts are then copied
    into the windows that cover the slot, instead of copying every token.
    """
    stop, events = _window_rows(spark, folder, list_path)
    slot_us = SLIDE_HOURS * 3_600_000_000
    slot = F.floor(F.unix_micros("ts") / F.lit(slot_us))
    tokens = events.select(slot.alias("slot"), F.explode(token_array(decode_utf8("body"))).alias("word"))
    per_slot = remove_stopwords(tokens, stop).groupBy("slot", "word").agg(F.count(F.lit(1)).alias("cnt"))
    covering = F.sequence(F.col("slot") - F.lit(WINDOW_HOURS // SLIDE_HOURS - 1), F.col("slot"))
    spread_out = per_slot.select(F.explode(covering).alias("start_slot"), "word", "cnt")
    return spread_out.groupBy(
        F.timestamp_micros(F.col("start_slot") * F.lit(slot_us)).alias("window_start"), "word"
    ).agg(F.sum("cnt").alias("cnt"))


# ---------------------------------------------------------------- stop-word files


def stop_list_load(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """The set of words one stop-word file removes, entries taken verbatim."""
    return stop_words_of(stop_lists(spark, folder), list_path)


def _char_class(chars: str) -> str:
    return "[" + "".join(f"\\u{ord(c):04X}" for c in chars) + "]"


def stop_list_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per stop-word file: lines, empty lines, distinct and repeated entries,
    entries padded with whitespace or a byte-order mark, and entries that are
    not lower-case."""
    lists = stop_lists(spark, folder)
    padding = _char_class(PADDING_CHARS)
    entry = F.col("entry")
    nonempty = entry != ""
    rows = lists.select(
        "list_id",
        "list_path",
        F.when(nonempty, entry).alias("ne"),
        (~nonempty).cast("int").alias("empty"),
        (nonempty & entry.rlike(f"^{padding}|{padding}$")).cast("int").alias("padded"),
        (nonempty & (F.lower(entry) != entry)).cast("int").alias("not_lower"),
    )
    per_entry = rows.groupBy("list_id", "list_path", "ne").agg(
        F.count(F.lit(1)).alias("n"), F.sum("empty").alias("empty"), F.sum("padded").alias("padded"),
        F.sum("not_lower").alias("not_lower"),
    )
    per_list = per_entry.groupBy("list_id", "list_path").agg(
        F.sum("n").alias("lines"),
        F.sum("empty").cast("bigint").alias("empty"),
        F.count("ne").alias("distinct"),
        F.sum(F.when(F.col("ne").isNotNull(), F.col("n"))).alias("_nonempty"),
        F.sum("padded").cast("bigint").alias("padded"),
        F.sum("not_lower").cast("bigint").alias("not_lower"),
    )
    return per_list.select(
        "list_id", "list_path", "lines", "empty", "distinct",
        (F.coalesce("_nonempty", F.lit(0)) - F.col("distinct")).cast("bigint").alias("repeated"),
        "padded", "not_lower",
    )
