"""Word-count jobs over the event log.

Each job reads the ``stream_events`` table (and a stop-word file from
``stop_lists`` where it drops stop words) from ``folder`` and returns a lazy
DataFrame. Unless a job says otherwise, every row counts, redelivered copies
included, exactly as a count over the raw log would.

Shape of the plans: scan only the needed columns -> decode -> tokenize ->
broadcast anti join with the stop list -> partial aggregate -> one shuffle ->
final aggregate. Hot words are absorbed by the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8, length_of, line_array, token_array, utc_day
from tallyloom.functions.unicode import normalize_words
from tallyloom.operators.dedup import distinct_rows
from tallyloom.operators.tokens import (
    blank_stopwords,
    count_words,
    remove_stopwords,
    tokenize,
    tokenize_flagged,
    tokenize_outer,
    top_k,
    top_k_per_group,
)
from tallyloom.session import checkpointed, spread
from tallyloom.sources.tables import DEFAULT_STOP_LIST, stop_lists, stop_words, stream_events


def day_col():
    """UTC day of event time, as column ``day``."""
    return utc_day("ts").alias("day")


def lang_col():
    """Declared language: the first 'lang' header, trimmed of spaces and
    lower-cased ('EN' and 'en' agree, 'en-gb' stays apart); null if absent."""
    first = F.get(F.filter("headers", lambda h: h["name"] == "lang"), 0)
    return F.lower(F.trim(first["value"])).alias("lang")


def event_text(spark: SparkSession, folder: str, cols: Sequence = ("event_id",)) -> DataFrame:
    """Selected event columns plus ``text``, the body decoded as UTF-8."""
    events = stream_events(spark, folder)
    narrow = spread(events.select(*cols, "body"))
    names = [c if isinstance(c, str) else narrow.columns[i] for i, c in enumerate(cols)]
    return narrow.select(*names, decode_utf8("body").alias("text"))


def event_tokens(spark: SparkSession, folder: str, cols: Sequence = ("event_id",)) -> DataFrame:
    """One row per token occurrence with the selected event columns."""
    text = event_text(spark, folder, cols)
    return tokenize(text, keep=[c for c in text.columns if c != "text"])


def kept_tokens(
    spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST, cols: Sequence = ("event_id",)
) -> DataFrame:
    """Token occurrences left after removing the stop words of ``list_path``."""
    stop = stop_words(spark, folder, list_path)
    return remove_stopwords(event_tokens(spark, folder, cols), stop)


# ---------------------------------------------------------------- scans


def event_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every event row with its body as text (bad bytes become U+FFFD)."""
    return stream_events(spark, folder).select("event_id", decode_utf8("body").alias("body"))


def body_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each body split into its text lines, blank lines kept, numbered from 1."""
    text = event_text(spark, folder, ("event_id",))
    return text.select("event_id", F.posexplode(line_array("text")).alias("pos", "line")).select(
        "event_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(event_id, word) for every whitespace token of every body."""
    return event_tokens(spark, folder, ("event_id",))


def tokens_kept(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """(event_id, word) for every token that is not a stop word."""
    return kept_tokens(spark, folder, list_path, ("event_id",))


# ---------------------------------------------------------------- counts


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token, with no stop list."""
    return count_words(event_tokens(spark, folder, ()))


def word_count(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Occurrences of every non-stop word over the whole log."""
    return count_words(kept_tokens(spark, folder, list_path, ()))


def word_count_per_stream(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Non-stop word counts per stream."""
    return count_words(kept_tokens(spark, folder, list_path, ("stream",)), by=("stream",))


def word_count_per_source(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Non-stop word counts per producing host; null hosts form one group.

    The grouping key is (source, word), so even a host that sends a large share
    of all rows spreads over every reducer, one row per word.
    """
    return count_words(kept_tokens(spark, folder, list_path, ("source",)), by=("source",))


def word_count_daily(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Non-stop word counts per UTC day of event time."""
    return count_words(kept_tokens(spark, folder, list_path, (day_col(),)), by=("day",))


def word_count_by_lang(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Non-stop word counts per declared language: the first 'lang' header,
    trimmed of spaces and lower-cased; null when absent."""
    return count_words(kept_tokens(spark, folder, list_path, (lang_col(),)), by=("lang",))


def word_count_dedup(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Non-stop word counts with each event counted once.

    Copies of an event are identical rows. Only rows whose id may repeat are
    de-duplicated through a shuffle (see ``operators.dedup``); that step is an
    aggregate computed partially per task, so many copies of one event never
    meet in one task.
    """
    stop = stop_words(spark, folder, list_path)
    events = distinct_rows(spread(stream_events(spark, folder).select("event_id", "body")))
    text = events.select(decode_utf8("body").alias("text"))
    return count_words(remove_stopwords(tokenize(text), stop))


def word_trend_daily(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Daily non-stop word counts with the word's count on the previous
    calendar day (0 when it did not occur then)."""
    daily = word_count_daily(spark, folder, list_path)
    w = Window.partitionBy("word").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_cnt = F.lag("cnt").over(w)
    return daily.select(
        "day",
        "word",
        "cnt",
        F.when(F.date_add(prev_day, 1) == F.col("day"), prev_cnt).otherwise(F.lit(0)).cast("bigint").alias("prev_cnt"),
    )


def top_words(spark: SparkSession, folder: str, k: int = 100, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """The ``k`` most frequent non-stop words, ranked; ties by word."""
    return top_k(word_count(spark, folder, list_path), k)


def top_words_per_stream(
    spark: SparkSession, folder: str, k: int = 20, list_path: str | None = DEFAULT_STOP_LIST
) -> DataFrame:
    """The ``k`` most frequent non-stop words of each stream, ranked."""
    return top_k_per_group(word_count_per_stream(spark, folder, list_path), k, ("stream",))


def distinct_words_per_day(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Per UTC day with events: distinct kept words and kept occurrences.

    Two aggregation levels ((day, word), then day) keep the distinct count
    exact and partial-aggregated; days without kept tokens report zeros.
    """
    stop = stop_words(spark, folder, list_path)
    text = event_text(spark, folder, (day_col(),))
    kept = blank_stopwords(tokenize_outer(text, keep=("day",)), stop)
    per_word = kept.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return per_word.groupBy("day").agg(
        F.count("word").alias("words"),
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("tokens"),
    )


def new_words_by_day(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """The first UTC day each non-stop word occurs, and its count that day."""
    daily = word_count_daily(spark, folder, list_path)
    first = daily.groupBy("word").agg(F.min(F.struct("day", "cnt")).alias("f"))
    return first.select("word", F.col("f.day").alias("first_day"), F.col("f.cnt").alias("cnt_first_day"))


def event_words(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences of distinct events: word, ``first`` (1 on one of the
    word's occurrences in the event, else 0) and ``copies``, how often the event
    was delivered. Copies are folded before tokenizing, so each body is shuffled
    once and no (event, word) pair ever is."""
    events = spread(stream_events(spark, folder).select("event_id", "body"))
    folded = events.groupBy("event_id").agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("copies"))
    return tokenize_flagged(folded.select("copies", decode_utf8("body").alias("text")), keep=("copies",))


def word_document_frequency(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Per non-stop word: distinct events holding it and total occurrences."""
    kept = remove_stopwords(event_words(spark, folder), stop_words(spark, folder, list_path))
    return kept.groupBy("word").agg(F.sum("first").cast("bigint").alias("events"), F.sum("copies").cast("bigint").alias("cnt"))


TASK_BYTES = 8_000_000  # text whose words one task counts
COMMON = 5  # a word is common if more events than this, times the number of tasks, hold it


def event_keywords(spark: SparkSession, folder: str, k: int = 10, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """The ``k`` non-stop words that set each event apart from the rest of the
    log: (event_id, rank, word, score), score being the word's occurrences in
    the event times ln(events / events with the word), to 6 decimals.

    Copies of an event are folded first. The number of tasks follows the amount of
    text, so that a task's memory does not grow with the log. How many events hold a
    common word is broadcast, and only the best ``k`` common words of an event move on.
    All others are joined by a shuffle, in which no single word can fill a task.
    """
    events = stream_events(spark, folder).select("event_id", "body")
    text = checkpointed(distinct_rows(spread(events)).select("event_id", decode_utf8("body").alias("text")))
    total, size = text.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    stop = stop_words(spark, folder, list_path)
    held = remove_stopwords(text.select(F.explode(F.array_distinct(token_array("text"))).alias("word")), stop)
    holding = checkpointed(held.groupBy("word").agg(F.count(F.lit(1)).alias("events")))
    common = F.broadcast(holding.where(F.col("events") > COMMON * tasks))
    kept = remove_stopwords(tokenize(text.repartition(tasks, "event_id"), keep=("event_id",)), stop)
    score = F.round(F.col("cnt") * F.log(F.lit(total) / F.col("events")), 6).alias("score")
    in_common = count_words(kept.join(common, "word"), ("event_id", "events")).select("event_id", "word", score)
    others = count_words(remove_stopwords(kept, common.select("word")), ("event_id",)).repartition(tasks, "word")
    scored = others.join(holding.repartition(tasks, "word"), "word").select("event_id", "word", score)
    best_common = top_k_per_group(in_common, k, ("event_id",), count_col="score").drop("rank")
    return top_k_per_group(best_common.unionByName(scored).repartition(tasks, "event_id"), k, ("event_id",), count_col="score")


ID_RANGE = 100_000  # ids whose postings are gathered together


def postings(spark: SparkSession, folder: str, list_path: str | None) -> DataFrame:
    """(word, part, ids): the ascending distinct ids of the events that hold a word,
    one row for each range of ids. Every task gathers its own ids before the shuffle,
    which so carries each word once for many ids."""
    text = event_text(spark, folder)
    held = text.select("event_id", F.explode(F.array_distinct(token_array("text"))).alias("word"))
    kept = remove_stopwords(held, stop_words(spark, folder, list_path))
    return kept.groupBy("word", F.floor(F.col("event_id") / ID_RANGE).alias("part")).agg(F.array_sort(F.collect_set("event_id")).alias("ids"))


def inverted_index(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Word -> ascending distinct event ids whose body holds it.

    The ids of a word come in sorted ranges, so that the last step only puts
    arrays one after the other.
    """
    ranges = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return postings(spark, folder, list_path).groupBy("word").agg(F.flatten(ranges["ids"]).alias("event_ids"))


POSTING_BLOCK = 10_000


def inverted_index_blocks(
    spark: SparkSession, folder: str, block_size: int = POSTING_BLOCK, list_path: str | None = DEFAULT_STOP_LIST
) -> DataFrame:
    """Word -> event ids in blocks of at most ``block_size`` ascending ids.

    Block ``b`` of a word holds its ids ranked b*block_size+1 to
    (b+1)*block_size. Ids are gathered within ranges of ids, which are then cut
    where blocks end, so a word found in most events is spread over many bounded
    rows and many tasks.
    """
    ranges = postings(spark, folder, list_path).withColumn("n", F.size("ids"))
    earlier = Window.partitionBy("word").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.join(ranges.select("word", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["word", "part"])
    first, last = F.floor(F.col("before") / block_size), F.floor((F.col("before") + F.col("n") - 1) / block_size)
    cut = placed.withColumn("block", F.explode(F.sequence(first, last).cast("array<int>")))
    start = F.greatest(F.col("block").cast("long") * block_size - F.col("before"), F.lit(0))
    end = F.least((F.col("block").cast("long") + 1) * block_size - F.col("before"), F.col("n"))
    pieces = cut.select("word", "block", F.slice("ids", (start + 1).cast("int"), (end - start).cast("int")).alias("ids"))
    return pieces.groupBy("word", "block").agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("event_ids"))


def word_bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each pair of adjacent tokens within one body."""
    text = event_text(spark, folder, ())
    toks = token_array("text")
    n = F.size(toks)
    pairs = F.when(
        n >= 2,
        F.zip_with(F.slice(toks, 1, n - 1), F.slice(toks, 2, n - 1), lambda a, b: F.struct(a.alias("first"), b.alias("second"))),
    )
    exploded = text.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def word_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case forms written with more than one distinct spelling, with the
    sorted spellings and their total occurrences."""
    counts = token_counts(spark, folder).withColumn("form", F.lower("word"))
    forms = counts.groupBy("form").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("word")).alias("variants"),
        F.sum("cnt").alias("cnt"),
    )
    return forms.where(F.col("_n") > 1).select("form", "variants", "cnt")


def word_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and token length in code points: occurrences and distinct tokens."""
    per_word = count_words(event_tokens(spark, folder, ("stream",)), by=("stream",))
    return per_word.groupBy("stream", F.char_length("word").cast("int").alias("length")).agg(
        F.sum("cnt").alias("occurrences"), F.count(F.lit(1)).alias("words")
    )


def unusual_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens holding any code point outside U+0021-007E, with their count and
    whether they hold a control or invisible character (below U+0020,
    U+007F-009F, U+200B or U+FEFF)."""
    toks = event_tokens(spark, folder, ()).where(F.col("word").rlike(r"[^\x21-\x7E]"))
    return count_words(toks).select(
        "word", "cnt", F.col("word").rlike(r"[\x00-\x1F\x7F-\x9F\u200B\uFEFF]").alias("has_control")
    )


def word_count_normalized(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Word counts where case, Unicode form and surrounding punctuation do not
    matter: tokens and stop entries are both taken to NFKC, lower-cased and
    stripped of leading and trailing punctuation.

    Tokens are counted first, so the normalising step runs once per distinct
    token rather than once per occurrence.
    """
    raw_stop = stop_words(spark, folder, list_path)
    stop = raw_stop.select(normalize_words("word").alias("word")).where(F.col("word") != "").distinct()
    counts = token_counts(spark, folder).select(normalize_words("word").alias("word"), "cnt")
    kept = remove_stopwords(counts.where(F.col("word") != ""), stop)
    return kept.groupBy("word").agg(F.sum("cnt").alias("cnt"))


# ---------------------------------------------------------------- stop lists


def stopword_hits(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Per stop word of the list, how many token occurrences it removed (0 if none).

    Only matching tokens survive the broadcast inner join, so the shuffle
    carries at most one row per stop word per task.
    """
    stop = stop_words(spark, folder, list_path)
    hits = event_tokens(spark, folder, ()).join(stop, "word", "inner").groupBy("word").agg(
        F.count(F.lit(1)).alias("removed")
    )
    return stop.join(hits, "word", "left").select("word", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))


def stop_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For every stop-word file: occurrences and distinct words it would remove,
    and the removed share of all tokens.

    Tokens are counted once. The per-list sums and the grand total come out of
    one aggregation over the union of two views of those counts, so both read
    the same shuffle. A token is never empty, so empty entries need no filter:
    they match nothing.
    """
    lists = stop_lists(spark, folder)
    entries = lists.select("list_id", F.col("entry").alias("word")).distinct()
    counts = token_counts(spark, folder)
    matched = counts.join(entries, "word", "inner").select("list_id", "cnt", F.lit(1).alias("hit"))
    everything = counts.select(F.lit(None).cast("bigint").alias("list_id"), "cnt", F.lit(0).alias("hit"))
    sums = matched.unionByName(everything).groupBy("list_id").agg(
        F.sum("cnt").alias("removed"), F.sum("hit").alias("words")
    )
    # sums has one row per list plus the total row; a window over it is tiny.
    total = F.max(F.when(F.col("list_id").isNull(), F.col("removed"))).over(Window.partitionBy())
    per_list = sums.withColumn("_total", total).where(F.col("list_id").isNotNull())
    ids = lists.select("list_id", "list_path").distinct()
    out = ids.join(per_list, "list_id", "left")
    removed = F.coalesce("removed", F.lit(0)).cast("bigint")
    grand = F.max("_total").over(Window.partitionBy())
    return out.select(
        "list_id",
        "list_path",
        removed.alias("removed"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.when(F.coalesce(grand, F.lit(0)) == 0, F.lit(0.0)).otherwise(removed / grand).cast("double").alias("share"),
    )


def stop_word_candidates(
    spark: SparkSession, folder: str, min_share: float = 0.2, list_path: str | None = DEFAULT_STOP_LIST
) -> DataFrame:
    """Words found in at least ``min_share`` of distinct events that the stop
    list does not remove yet: the usual candidates for a stop list.

    Columns: word, events (distinct events holding it), share (of all distinct
    events). The number of events comes from a scalar subquery.
    """
    stop = stop_words(spark, folder, list_path)
    per_word = event_words(spark, folder).groupBy("word").agg(F.sum("first").cast("bigint").alias("events"))
    total = stream_events(spark, folder).select("event_id").distinct().agg(F.count(F.lit(1))).scalar()
    share = (F.col("events") / total).cast("double")
    candidates = per_word.where(share >= F.lit(min_share)).select("word", "events", share.alias("share"))
    return remove_stopwords(candidates, stop)


# ---------------------------------------------------------------- per event


def event_token_stats(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Per distinct event: body bytes, lines, tokens, distinct tokens and tokens
    left after the stop list.

    One pass: tokens are exploded with a broadcast stop-word flag and folded
    back per event_id (partially in every task). Copies of an event are
    identical, so the stop hits of one copy are the total hits scaled by
    tokens / exploded rows, an exact integer ratio.
    """
    stop = stop_words(spark, folder, list_path).withColumn("_stop", F.lit(1))
    events = spread(stream_events(spark, folder).select("event_id", "body"))
    text = decode_utf8("body")
    toks = token_array(text)
    # Per-row figures are computed in their own projection, below the explode:
    # computed beside it they would be re-evaluated for every token of the body.
    per_row = events.select(
        "event_id",
        F.octet_length("body").cast("int").alias("body_bytes"),
        F.size(line_array(text)).cast("int").alias("lines"),
        toks.alias("toks"),
    ).select(
        "event_id",
        "body_bytes",
        "lines",
        "toks",
        length_of("toks").cast("int").alias("tokens"),
        length_of(F.array_distinct("toks")).cast("int").alias("distinct_tokens"),
    )
    rows = per_row.select(
        "event_id", "body_bytes", "lines", "tokens", "distinct_tokens", F.explode_outer("toks").alias("word")
    )
    flagged = rows.join(stop, "word", "left")
    per_event = flagged.groupBy("event_id").agg(
        F.first("body_bytes").alias("body_bytes"),
        F.first("lines").alias("lines"),
        F.first("tokens").alias("tokens"),
        F.first("distinct_tokens").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("_stop"), F.lit(0)).alias("_hits"),
    )
    hits_one_copy = F.when(F.col("tokens") == 0, F.lit(0)).otherwise(F.col("_hits") * F.col("tokens") / F.col("_rows"))
    return per_event.select(
        "event_id",
        "body_bytes",
        "lines",
        "tokens",
        "distinct_tokens",
        (F.col("tokens") - hits_one_copy).cast("int").alias("kept"),
    )


def source_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share of all rows and token occurrences per producing host.

    The total row count is a scalar subquery over the table, which Parquet
    answers from its footers without reading any column.
    """
    text = event_text(spark, folder, ("source",))
    per = text.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(length_of(token_array("text"))).cast("bigint").alias("tokens"),
    )
    total = stream_events(spark, folder).agg(F.count(F.lit(1))).scalar()
    return per.select("source", "rows", (F.col("rows") / total).cast("double").alias("share"), "tokens")
