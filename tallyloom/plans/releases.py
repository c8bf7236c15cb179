"""What changes of a host's settings do to the events that it sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8, token_array, utc_day
from tallyloom.operators.dedup import distinct_rows
from tallyloom.operators.keyvalue import latest_per_key
from tallyloom.operators.ordered import total_before, with_previous
from tallyloom.operators.tokens import remove_stopwords
from tallyloom.plans.hosts import host_settings
from tallyloom.session import checkpointed
from tallyloom.sources.tables import DEFAULT_STOP_LIST, stop_words, stream_events

HOUR = 3_600_000_000  # microseconds
MINUTE = HOUR // 60


def setting_changes(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """(file_path, host, changed_at, old_value, new_value) for every property
    file that gives its host another value of ``key`` than the host's previous
    file with it, or its first one (old_value null)."""
    lines = host_settings(spark, folder).where(F.col("key") == key)
    files = latest_per_key(lines, ["line_no", "line_id"], by=("host", "file_path", "file_ts")).withColumnsRenamed(
        {"file_ts": "changed_at", "value": "new_value"})
    known = with_previous(files, ["host"], ["changed_at", "file_path"], "new_value", utc_day("changed_at"), out="old_value")
    return known.where("old_value is null or old_value <> new_value").select("file_path", "host", "changed_at", "old_value", "new_value")


def release_traffic_change(spark: SparkSession, folder: str, key: str = "app.release", hours: int = 24) -> DataFrame:
    """Each host's distinct events in the ``hours`` before and after every
    change of its release setting.

    An event may lie near many changes, so events are not joined with changes.
    The number of events before the three edges of each change's two periods
    comes from one running total per host, cut into minutes.
    """
    changes = checkpointed(setting_changes(spark, folder, key))
    edges = F.explode(F.array(*[
        F.struct(F.lit(shift * HOUR).alias("shift"), F.lit(before).alias("before"), F.lit(after).alias("after"))
        for shift, before, after in ((-hours, -1, 0), (0, 1, -1), (hours, 0, 1))])).alias("e")
    wanted = changes.select("host", "file_path", "changed_at", edges).select(
        "host", "file_path", (F.unix_micros("changed_at") + F.col("e.shift")).alias("at"), "e.before", "e.after", F.lit(0).cast("bigint").alias("events"))
    sent = stream_events(spark, folder).select("event_id", F.col("source").alias("host"), F.unix_micros("ts").alias("at"))
    sent = distinct_rows(sent.join(changes.select("host").distinct(), "host", "left_semi"))
    points = wanted.unionByName(sent.groupBy("host", "at").agg(F.count(F.lit(1)).alias("events")), allowMissingColumns=True)
    totals = total_before(points, ["host"], "at", "events", F.floor(F.col("at") / MINUTE), out="total").where("file_path is not null")
    counts = totals.groupBy("file_path").agg(
        F.sum(F.col("before") * F.col("total")).alias("events_before"), F.sum(F.col("after") * F.col("total")).alias("events_after"))
    return changes.join(counts, "file_path")


def release_new_words(
    spark: SparkSession, folder: str, key: str = "app.release", hours: int = 24, list_path: str | None = DEFAULT_STOP_LIST
) -> DataFrame:
    """Non-stop words that a host's events hold for the first time in the
    ``hours`` after a change of its release, and in how many distinct events of
    that time. A host's first release changes nothing.

    Whole events are shuffled by host and day, which also spreads a busy host.
    There each word of a day becomes one row with the times of its events. Of these
    rows only those near a word's first time on its host meet the changes.
    """
    span, day = hours * HOUR, 24 * HOUR
    changes = checkpointed(setting_changes(spark, folder, key).where("old_value is not null").select(
        "host", "file_path", F.unix_micros("changed_at").alias("since")))
    sent = stream_events(spark, folder).select(F.col("source").alias("host"), F.unix_micros("ts").alias("at"), "event_id", "body")
    sent = sent.join(changes.select("host").distinct(), "host", "left_semi").withColumn("day", F.floor(F.col("at") / day)).repartition("host", "day")
    once = sent.dropDuplicates(["host", "day", "event_id"])
    held = once.select("host", "day", "at", F.explode(F.array_distinct(token_array(decode_utf8("body")))).alias("word"))
    daily = remove_stopwords(held, stop_words(spark, folder, list_path)).groupBy("host", "day", "word").agg(F.collect_list("at").alias("times"))

    of_word = Window.partitionBy("host", "word")
    begun = daily.withColumn("first", F.min(F.array_min("times")).over(of_word)).where(F.array_min("times") < F.col("first") + span)
    words = begun.groupBy("host", "word", "first").agg(F.flatten(F.collect_list("times")).alias("times")).withColumn("part", F.floor(F.col("first") / span))
    own = F.floor(F.col("since") / span)
    near = changes.withColumn("part", F.explode(F.array(own, own + 1)))
    fresh = words.join(near, ["host", "part"]).where((F.col("first") >= F.col("since")) & (F.col("first") < F.col("since") + span))
    events = F.size(F.filter("times", lambda at: at < F.col("since") + span)).cast("long")
    return fresh.select("file_path", "word", "host", events.alias("events"))


def release_rollout_daily(spark: SparkSession, folder: str, key: str = "app.release") -> DataFrame:
    """Number of hosts on every value of ``key`` at the end of each UTC day on
    which some host's file sets it.

    A host counts for its value from the day it set it until the day of its next
    one. These stays are added up per value and pair of days before they are
    spread over the days between.
    """
    lines = host_settings(spark, folder).where(F.col("key") == key).withColumn("day", utc_day("file_ts"))
    latest = checkpointed(latest_per_key(lines, ["file_ts", "file_path", "line_no", "line_id"], by=("host", "day")))
    days = latest.select("day").distinct()
    following = F.lead("day").over(Window.partitionBy("host").orderBy("day"))
    stays = latest.withColumn("until", following).groupBy("value", "day", "until").agg(F.count(F.lit(1)).alias("hosts"))
    last = F.coalesce(F.date_sub("until", 1), F.lit(days.agg(F.max("day")).first()[0]).cast("date"))
    held = stays.select("value", "hosts", F.explode(F.sequence("day", last)).alias("day")).groupBy("day", "value").agg(F.sum("hosts").alias("hosts"))
    return held.join(days, "day", "left_semi").select("day", "value", "hosts")
