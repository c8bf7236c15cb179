"""What the words of the event log tell beyond their counts: likely
misspellings, periods in which a word bursts, and phrases that recur."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8, token_array, utc_day
from tallyloom.functions.unicode import normalize_words
from tallyloom.operators.dedup import distinct_rows
from tallyloom.plans.words import token_counts
from tallyloom.session import checkpointed
from tallyloom.sources.tables import stream_events

# ---------------------------------------------------------------- misspellings

LONG_WORD = 48  # characters up to which all shortened forms of a word are listed


def shared_forms(word: str) -> Column:
    """Strings of which two words that are one edit apart share at least one.

    A word of ordinary length yields itself and each form without one of its
    characters. One edit changes only one end of a long word, so it yields its
    first and its last 24 characters, marked to tell them from words.
    """
    w, size = F.col(word), F.char_length(word)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, size)))
    short = F.when(size <= LONG_WORD + 1, F.array_distinct(F.concat(F.array(w), without))).otherwise(F.array().cast("array<string>"))
    half = F.lit(LONG_WORD // 2)
    ends = F.when(size > LONG_WORD, F.array(F.concat(F.left(w, half), F.lit("…")), F.concat(F.lit("…"), F.right(w, half))))
    return F.concat(short, F.coalesce(ends, F.array().cast("array<string>")))


def one_edit_apart(a: str, b: str) -> Column:
    """True if inserting, deleting or replacing one character of ``a`` or swapping
    two neighbours gives ``b``."""
    x, y, size = F.col(a), F.col(b), F.char_length(a)
    apart = F.levenshtein(a, b, 2)
    swapped = F.exists(F.sequence(F.lit(1), size - 1), lambda i: F.concat(
        F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.lit(1)), F.substring(x, i, F.lit(1)), F.substring(x, i + 2, size)) == y)
    return (apart == 1) | ((apart == 2) & (size == F.char_length(b)) & (size > 1) & swapped)


def word_misspellings(spark: SparkSession, folder: str, times: int = 100, shortest: int = 4) -> DataFrame:
    """Words one edit away from a word at least ``times`` as frequent, with the
    most frequent such word.

    Case, Unicode form and surrounding punctuation do not matter. Only words of
    letters and marks count, with at least ``shortest`` of them. Words meet through
    shortened forms that they share, never all with all.
    """
    forms = token_counts(spark, folder).select(normalize_words("word").alias("word"), "cnt")
    words = checkpointed(forms.where(F.col("word").rlike(rf"\A[\p{{L}}\p{{M}}]{{{shortest},}}\z")).groupBy("word").agg(F.sum("cnt").alias("cnt")))
    most = words.agg(F.max("cnt")).first()[0] or 0
    rare = words.where(F.col("cnt") * times <= most).withColumn("form", F.explode(shared_forms("word")))
    frequent = words.where(F.col("cnt") >= times).select(F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"))
    met = rare.join(frequent.withColumn("form", F.explode(shared_forms("suggestion"))), "form")
    near = met.where((F.col("suggestion_cnt") >= F.col("cnt") * times) & one_edit_apart("word", "suggestion"))
    best = F.min_by(F.struct("suggestion", "suggestion_cnt"), F.struct(-F.col("suggestion_cnt"), "suggestion"))
    return near.groupBy("word", "cnt").agg(best.alias("best")).select("word", "cnt", "best.*")


# ---------------------------------------------------------------- bursts


def burst_runs(held: Column, events: list[int], share: Column) -> Column:
    """First and (excluded) last days of the bursts of one word, in turn, as an
    array: the cheapest choice of normal and burst days.

    ``held`` is the number of events with the word on each day, ``events`` that of
    all events, and ``share`` the word's share of them. On a burst day the share is
    taken to be twice as high. A burst costs ln(number of days) to begin.
    """
    state = "struct<cost: double, days: int, runs: array<int>>"
    begin = math.log(len(events))
    drop = F.log(1 - 2 * share) - F.log(1 - share)

    def to(old: Column, cost: Column | float, days: int, run: list[Column]) -> Column:
        return F.struct(old["cost"] + cost, old["days"] + days, F.concat(old["runs"], F.array(*run).cast("array<int>"))).cast(state)

    def next_day(now: Column, i: Column) -> Column:
        own = held[i]
        more = -(own * math.log(2) + (F.lit(events)[i] - own) * drop)
        normal = F.least(now["normal"], to(now["burst"], 0.0, 0, [i]))
        burst = F.least(to(now["normal"], more + begin, 1, [i]), to(now["burst"], more, 1, []))
        return F.struct(normal.alias("normal"), burst.alias("burst"))

    none = F.array().cast("array<int>")
    start = F.struct(*[F.struct(F.lit(cost), F.lit(0), none).cast(state).alias(name) for name, cost in (("normal", 0.0), ("burst", math.inf))])
    days = F.sequence(F.lit(0), F.lit(len(events) - 1))
    return F.aggregate(days, start, next_day, lambda end: F.least(end["normal"], to(end["burst"], 0.0, 0, [F.lit(len(events))]))["runs"])


def word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a word occurs in unusually many events.

    Days are those with events. A word has two states, normal and burst, and the
    cheapest sequence of states explains its days. A word found in so few events that
    they cannot pay for the start of a burst is left out before its days are gathered.
    """
    log = stream_events(spark, folder).withColumn("day", utc_day("ts"))
    days = distinct_rows(log.select("event_id", "day")).groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    dates, events = [r.day for r in days], [r.n for r in days]
    texts = distinct_rows(log.select("event_id", "day", "body"))
    held = texts.select("day", F.explode(F.array_distinct(token_array(decode_utf8("body")))).alias("word")).groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
    words = held.groupBy("word").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    able = words.where((F.col("total") * math.log(2) > math.log(max(len(days), 1))) & (F.col("total") * 2 < sum(events)))
    if not days:
        return able.select("word", F.lit(None).cast("date").alias("start_day"), F.lit(None).cast("date").alias("end_day"), F.col("total").alias("events"))
    dated = F.lit(dates)
    daily = able.select("word", (F.col("total") / sum(events)).alias("share"), F.transform(dated, lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0))).alias("held"))
    runs = daily.withColumn("runs", burst_runs(F.col("held"), events, F.col("share"))).where(F.size("runs") > 0)
    each = runs.select("word", "held", "runs", F.explode(F.sequence(F.lit(0), F.size("runs") - 2, F.lit(2))).alias("i")).select(
        "word", "held", F.col("runs")[F.col("i")].alias("first"), F.col("runs")[F.col("i") + 1].alias("end"))
    total = F.aggregate(F.slice("held", F.col("first") + 1, F.col("end") - F.col("first")), F.lit(0).cast("long"), lambda a, b: a + b)
    return each.select("word", dated[F.col("first")].alias("start_day"), dated[F.col("end") - 1].alias("end_day"), total.alias("events"))


# ---------------------------------------------------------------- phrases


def frequent_phrases(spark: SparkSession, folder: str, percent: float = 1.0) -> DataFrame:
    """Word sequences found in at least ``percent`` of all distinct events (and in
    two), unless a longer frequent one holds them.

    Sequences grow by one word per step. A sequence can only be frequent if both the
    one without its last and the one without its first word are, so each step looks
    only where two frequent ones overlap. There are at most 100 / ``percent`` frequent
    sequences of one length per word of a mean event, however large the log is. Only
    pairs of words that occur often enough are shuffled by event.
    """
    events = checkpointed(distinct_rows(stream_events(spark, folder).select("event_id", "body")).select("event_id", decode_utf8("body").alias("text")))
    enough = max(2, math.ceil(events.count() * percent / 100))
    in_event = Window.partitionBy("event_id").orderBy("at")

    def common(ids: DataFrame) -> DataFrame:
        return F.broadcast(checkpointed(ids.groupBy("id").agg(F.count(F.lit(1)).alias("events")).where(F.col("events") >= enough).select("id")))

    hashed = events.select("event_id", F.transform(token_array("text"), lambda w: F.xxhash64(w)).alias("ids"))
    single = common(hashed.select(F.explode(F.array_distinct("ids")).alias("id")))
    neighbours = F.zip_with("ids", F.slice("ids", F.lit(2), F.size("ids")), lambda a, b: F.struct(a.alias("first"), b.alias("second")))

    def of_common_words(pairs: DataFrame) -> DataFrame:
        for side in ("first", "second"):
            pairs = pairs.join(single.withColumnRenamed("id", side), side, "left_semi")
        return pairs.withColumn("id", F.xxhash64("first", "second"))

    placed = of_common_words(hashed.select("event_id", F.posexplode(neighbours).alias("at", "p")).select("event_id", "at", "p.*"))
    # A pair found in enough events occurs at least as often; the loop below counts its events.
    found = checkpointed(placed.join(common(placed), "id", "left_semi").select("event_id", "at", "id", "first", "second"))
    longest, words = [], 2
    before = None
    while True:
        # One occurrence per event counts; the least one serves as the example.
        once = found.groupBy("event_id", "id").agg(F.min("at").alias("at"), F.any_value("first").alias("first"), F.any_value("second").alias("second"))
        example = F.min(F.struct("event_id", "at")).alias("example")
        frequent = checkpointed(once.groupBy("id").agg(F.count(F.lit(1)).alias("events"), example, F.any_value("first").alias("first"), F.any_value("second").alias("second")).where(F.col("events") >= enough))
        if before is not None:
            inside = frequent.select(F.col("first").alias("id")).union(frequent.select("second"))
            longest.append(before.join(inside, "id", "left_anti").select("example", "events", F.lit(words - 1).alias("words")))
        if frequent.isEmpty():
            break
        kept = found.join(frequent.select("id"), "id", "left_semi")
        follower = F.lead(F.struct("at", "id")).over(in_event)
        pairs = kept.withColumn("next", follower).where(F.col("next.at") == F.col("at") + 1)
        found = checkpointed(pairs.select("event_id", "at", F.xxhash64("id", "next.id").alias("id"), F.col("id").alias("first"), F.col("next.id").alias("second")))
        before, words = frequent, words + 1
    if not longest:
        return events.where("false").select(F.lit("").alias("phrase"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("events"))
    all_found = longest[0]
    for more in longest[1:]:
        all_found = all_found.union(more)
    named = all_found.select("example.event_id", "example.at", F.col("words").alias("n"), "events").join(events, "event_id")
    return named.select(F.array_join(F.slice(token_array("text"), F.col("at") + 1, F.col("n")), " ").alias("phrase"), F.col("n").alias("words"), "events")
