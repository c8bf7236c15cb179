"""Store jobs: decode and encode the legacy byte stores, and run the word-count
job and key-value loads that upsert into versioned keyed stores.

A store is a ``VersionedTable`` (see ``operators.store``). When a job starts
on an empty store root it first imports the legacy byte table as version 1,
writing rows it cannot read to ``<root>/quarantine``. Every successful run
adds one version; a failed run adds none, so the previous version stays
current and readable.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8, int32_be_decode, utc_hour
from tallyloom.operators.keyvalue import MalformedLine, latest_per_key, parse_key_values
from tallyloom.operators.legacy import (
    count_store_bad_values as _bad_values,
    decode_count_store,
    decode_prop_store,
    encode_count_store,
)
from tallyloom.operators.ordered import rank_within_groups, with_previous
from tallyloom.operators.store import VersionedTable, upsert
from tallyloom.operators.tokens import count_words, remove_stopwords, tokenize
from tallyloom.plans.keyvalue import LINE_ORDER, default_file, file_lines, load_file_pairs
from tallyloom.plans.textfiles import kv_load_text_file
from tallyloom.plans.words import event_tokens, word_count
from tallyloom.session import fresh_dir, spread
from tallyloom.sources.tables import (
    DEFAULT_STOP_LIST,
    MissingInput,
    count_store_raw,
    prop_lines,
    prop_store_raw,
    stop_words,
    stream_events,
)

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- codecs


def count_store_decode(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Stored word counts as (word, cnt). Rows whose value is not 4 bytes are
    left out and written, with their length and bytes, to ``quarantine`` (a
    fresh folder under the work folder by default) before the result is
    returned."""
    raw = count_store_raw(spark, folder)
    _bad_values(raw).write.mode("errorifexists").parquet(quarantine or fresh_dir(spark, "count-store-quarantine"))
    return decode_count_store(raw)


def count_store_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose count bytes cannot be read as a 32-bit count."""
    return _bad_values(count_store_raw(spark, folder))


def prop_store_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Stored key-value pairs as text, flagging values that are not UTF-8."""
    return decode_prop_store(prop_store_raw(spark, folder))


def count_store_encode(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """A fresh stop-word count in the legacy byte form, ready to write back."""
    return encode_count_store(word_count(spark, folder, list_path))


def count_store_diff(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Fresh counts against stored counts: 'new', 'stale', 'same' or 'changed'
    per word found on either side."""
    fresh = word_count(spark, folder, list_path).select("word", F.col("cnt").alias("new_cnt"), F.lit(True).alias("_f"))
    stored = count_store_raw(spark, folder).select(
        decode_utf8("word_key").alias("word"), int32_be_decode("count_value").alias("old_cnt"), F.lit(True).alias("_s")
    )
    both = stored.join(fresh, "word", "full_outer")
    change = (
        F.when(F.col("_s").isNull(), F.lit("new"))
        .when(F.col("_f").isNull(), F.lit("stale"))
        .when(F.col("old_cnt") == F.col("new_cnt"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("word", "old_cnt", "new_cnt", change.alias("change"))


def stale_stop_words(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Stored counts of words the stop list now removes (reruns keep them)."""
    stop = stop_words(spark, folder, list_path)
    stored = count_store_raw(spark, folder).select(
        decode_utf8("word_key").alias("word"), int32_be_decode("count_value").alias("stored_cnt")
    )
    return stored.join(stop, "word", "left_semi")


# ---------------------------------------------------------------- stores


def open_count_store(spark: SparkSession, root: str, legacy: DataFrame, mark: int | None = None) -> VersionedTable:
    """The word-count store at ``root``; an empty root first imports ``legacy``
    (word_key, count_value bytes) and quarantines unreadable counts. Keys that
    decode to the same word add up. ``mark``: the arrival time, in
    microseconds, up to which the imported counts go, if that is known."""
    store = VersionedTable(spark, root)
    if store.version() == 0:
        _bad_values(legacy).write.mode("append").parquet(f"{store.root}/quarantine")
        store.commit(decode_count_store(legacy).groupBy("word").agg(F.sum("cnt").alias("cnt")), mark)
    return store


def imported_props(legacy: DataFrame) -> DataFrame:
    """(key, value) of the legacy key-value table, invalid UTF-8 replaced by
    U+FFFD; of keys that decode alike, the last in byte order counts."""
    typed = decode_prop_store(legacy.select("*", F.col("prop_key").alias("_raw")), keep=("_raw",))
    return typed.groupBy("key").agg(F.max_by("value", "_raw").alias("value"))


def open_prop_store(spark: SparkSession, root: str, legacy: DataFrame) -> VersionedTable:
    """The key-value store at ``root``; an empty root first imports ``legacy``
    (prop_key, prop_value bytes)."""
    store = VersionedTable(spark, root)
    if store.version() == 0:
        store.commit(imported_props(legacy))
    return store


def run_word_count(
    spark: SparkSession, folder: str, store: VersionedTable, list_path: str | None, stop: DataFrame | None = None
) -> int:
    """Count non-stop words over the whole log and upsert the counts: a counted
    word gets its new count (replacing, not adding to, the old one); stored
    words not counted now keep theirs. Returns the new version.

    The stop list (``stop``, or the file ``list_path`` names) is resolved
    before anything is read or written, so a missing list fails up front.
    """
    if stop is None:
        if list_path is None:
            raise MissingInput("the word-count job needs a stop-word list")
        stop = stop_words(spark, folder, list_path)
    fresh = count_words(remove_stopwords(event_tokens(spark, folder, ()), stop))
    return store.commit(upsert(store.read(), fresh, "word"))


def word_count_job(
    spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST, store_root: str | None = None
) -> DataFrame:
    """The whole word-count job against the stored table; returns the store
    after the run. ``store_root`` defaults to a fresh folder seeded from the
    legacy ``count_store`` table."""
    if list_path is None:
        raise MissingInput("the word-count job needs a stop-word list")
    stop = stop_words(spark, folder, list_path)
    store = open_count_store(spark, store_root or fresh_dir(spark, "count-store"), count_store_raw(spark, folder))
    run_word_count(spark, folder, store, list_path, stop)
    return store.read()


def word_count_rerun(
    spark: SparkSession,
    folder: str,
    first_list: str = "/config/stopwords/none.txt",
    second_list: str = DEFAULT_STOP_LIST,
    store_root: str | None = None,
) -> DataFrame:
    """Run the word-count job with one list, then again with another, on the
    same store; words the second list removes keep their first-run counts.

    Both lists are resolved before anything is written. The second run reads
    the version the first one committed.
    """
    first_stop = stop_words(spark, folder, first_list)
    second_stop = stop_words(spark, folder, second_list)
    store = open_count_store(spark, store_root or fresh_dir(spark, "count-store"), count_store_raw(spark, folder))
    run_word_count(spark, folder, store, first_list, first_stop)
    run_word_count(spark, folder, store, second_list, second_stop)
    return store.read()


def word_count_store_history(
    spark: SparkSession,
    folder: str,
    first_list: str = "/config/stopwords/none.txt",
    second_list: str = DEFAULT_STOP_LIST,
    store_root: str | None = None,
) -> DataFrame:
    """(version, word, cnt) for every version of a word-count store that is
    seeded from the legacy table and then run with two stop lists in turn:
    version 1 is the import, 2 and 3 the two runs. It shows which stored
    counts each run replaced and which stale ones it left behind."""
    root = store_root or fresh_dir(spark, "count-store")
    word_count_rerun(spark, folder, first_list, second_list, store_root=root)
    return VersionedTable(spark, root).history().select("version", "word", "cnt")


# The arrival time up to which the legacy word-count table has counted the log.
LEGACY_COUNTED_UNTIL = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _micros(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def add_new_arrivals(
    spark: SparkSession, folder: str, store: VersionedTable, stop: DataFrame, until: dt.datetime | None = None
) -> int:
    """Add the non-stop words of events that arrived since the store's newest
    version to its counts; returns the version that is then current.

    Each version records the arrival time up to which it has counted, so a run
    reads only what came after it, and a run without new arrivals writes nothing.
    ``until`` leaves later arrivals to the next run; by default all of them
    count. Where events may still land with the arrival time of the last one,
    give an ``until`` that lies safely in the past.
    """
    since = store.mark()
    if since is None:
        raise ValueError(f"store {store.root} does not say up to when it has counted")
    new = stream_events(spark, folder).where(F.col("ingest_ts") >= F.timestamp_micros(F.lit(since)))
    if until is not None:
        new = new.where(F.col("ingest_ts") < F.timestamp_micros(F.lit(_micros(until))))
    last = new.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    if last is None:
        return store.version()
    mark = last + 1 if until is None else _micros(until)
    # Events that land while this runs stay out, also if they are older than ``until``'s.
    bodies = spread(new.where(F.col("ingest_ts") < F.timestamp_micros(F.lit(mark))).select("body"))
    added = count_words(remove_stopwords(tokenize(bodies.select(decode_utf8("body").alias("text"))), stop))
    return store.commit(store.read().unionByName(added).groupBy("word").agg(F.sum("cnt").alias("cnt")), mark)


def word_count_incremental(
    spark: SparkSession,
    folder: str,
    list_path: str | None = DEFAULT_STOP_LIST,
    counted_until: dt.datetime = LEGACY_COUNTED_UNTIL,
    until: dt.datetime | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Bring the stored word counts up to date without recounting the log;
    returns the store after the run.

    An empty ``store_root`` (a fresh folder by default) first imports the legacy
    table, which has counted all arrivals before ``counted_until``. Stored words
    that the stop list now removes keep their count.
    """
    stop = stop_words(spark, folder, list_path)
    root = store_root or fresh_dir(spark, "count-store")
    store = open_count_store(spark, root, count_store_raw(spark, folder), _micros(counted_until))
    add_new_arrivals(spark, folder, store, stop, until)
    return store.read()


@dataclass
class LoadResult:
    file_path: str
    loaded: bool
    version: int
    error: str | None = None


def run_kv_load(spark: SparkSession, store: VersionedTable, lines: DataFrame, file_path: str | None) -> LoadResult:
    """Load one property file into the store, atomically.

    A missing file fails before anything is written. A malformed line fails
    the whole load: nothing is written, the failure is recorded under
    ``<root>/failures`` and the store keeps its current version.
    """
    file_lines(lines, file_path)
    return _load_pairs(spark, store, file_path, lambda: load_file_pairs(lines, file_path))


def _load_pairs(spark: SparkSession, store: VersionedTable, file_path: str, read: Callable[[], DataFrame]) -> LoadResult:
    try:
        pairs = read()
    except MalformedLine as err:
        log.warning("key-value load rejected: %s", err)
        record = spark.createDataFrame([(file_path, str(err))], "file_path STRING, error STRING")
        record.coalesce(1).write.mode("append").json(f"{store.root}/failures")
        return LoadResult(file_path, False, store.version(), str(err))
    version = store.commit(upsert(store.read(), pairs, "key"))
    return LoadResult(file_path, True, version)


def kv_load_job(
    spark: SparkSession, folder: str, file_path: str | None = None, store_root: str | None = None
) -> DataFrame:
    """The whole key-value load of one file into the stored table; returns the
    store after the run (unchanged when the file is rejected)."""
    lines = prop_lines(spark, folder)
    path = file_path or default_file(lines)
    file_lines(lines, path)
    store = open_prop_store(spark, store_root or fresh_dir(spark, "prop-store"), prop_store_raw(spark, folder))
    run_kv_load(spark, store, lines, path)
    return store.read()


def kv_text_file_to_store(spark: SparkSession, path: str | None, legacy: DataFrame, store_root: str | None = None) -> DataFrame:
    """Load the plain text file of ``key=value`` lines at ``path`` into the
    key-value store, all or nothing; returns the store after the run.

    A missing path fails before anything is written. A malformed line fails the
    load: it is recorded under ``<root>/failures`` and the store stays as it is.
    An empty ``store_root`` first imports ``legacy``, the byte-valued table.
    """
    if path is None:
        raise MissingInput("a property file is required")
    spark.read.text(path)  # raises if there is no such file
    store = open_prop_store(spark, store_root or fresh_dir(spark, "prop-store"), legacy)
    _load_pairs(spark, store, path, lambda: kv_load_text_file(spark, path))
    return store.read()


def keyed_upsert(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Upsert the latest value of every key on any well-formed line (malformed
    lines skipped) into the stored table, as a new version."""
    lines = prop_lines(spark, folder)
    updates = latest_per_key(parse_key_values(lines).where(F.col("key").isNotNull()), LINE_ORDER)
    store = open_prop_store(spark, store_root or fresh_dir(spark, "prop-store"), prop_store_raw(spark, folder))
    store.commit(upsert(store.read(), updates, "key"))
    return store.read()


def loadable_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into those of files without malformed lines and a
    report of rejected files (path, file_ts, bad lines, first bad line).

    The rejected files are found by an aggregate over the malformed lines
    only; the lines are then filtered by an anti join against that list of
    paths, which Spark broadcasts or splits where a file is skewed.
    """
    parsed = parse_key_values(lines)
    bad = parsed.where(F.col("key").isNull())
    first = F.min(F.struct("line_no", "line"))
    rejected = bad.groupBy("file_path").agg(
        F.max("file_ts").alias("file_ts"), F.count(F.lit(1)).alias("bad_lines"), first.alias("_f")
    ).select("file_path", "file_ts", "bad_lines",
             F.col("_f.line_no").alias("first_bad_line_no"), F.col("_f.line").alias("first_bad_line"))
    bad_files = bad.select("file_path").distinct()
    good = parsed.join(bad_files, "file_path", "left_anti")
    return good, rejected


def kv_load_all_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load every property file in (file_ts, file_path) order as separate
    atomic loads, and return the final stored table.

    Loading files one after another, each replacing the values of its keys, is
    the same as taking for every key the value on its latest line among the
    files that load; rejected files change nothing. So the whole sequence is
    one aggregate and one upsert. Rejected files are listed under
    ``<root>/failed_files``.
    """
    store = open_prop_store(spark, store_root or fresh_dir(spark, "prop-store"), prop_store_raw(spark, folder))
    good, rejected = loadable_lines(prop_lines(spark, folder))
    rejected.write.mode("append").parquet(f"{store.root}/failed_files")
    updates = latest_per_key(good, LINE_ORDER)
    store.commit(upsert(store.read(), updates, "key"))
    return store.read()


VERSIONS_PER_SLICE = 100_000  # versions of one key that are looked at together


def kv_store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the value that each version of the key-value store set:
    (key, version, next_version, value, file_path).

    Version 0 is the legacy table. Property files then load one by one, in the
    order (file_ts, file_path); each that has no malformed line makes the next
    version. ``next_version`` is the next one that sets the key (null if none),
    so version v of the store is the rows with version <= v < next_version. The
    history follows from the lines alone, without writing any of the versions.
    """
    good, _ = loadable_lines(prop_lines(spark, folder))
    files = good.groupBy("file_path").agg(F.max("file_ts").alias("file_ts"))
    versions = rank_within_groups(files, [], ["file_ts", "file_path"], utc_hour("file_ts"), out="version").drop("file_ts")
    loaded = latest_per_key(good, ["line_no"], by=("file_path", "key")).join(versions, "file_path")
    first = imported_props(prop_store_raw(spark, folder)).select(
        "key", "value", F.lit(0).cast("bigint").alias("version"), F.lit(None).cast("string").alias("file_path"))
    # From the last version to the first, the previous row holds the next version.
    back = loaded.unionByName(first).withColumn("_back", -F.col("version"))
    found = with_previous(back, ["key"], ["_back"], "version", F.floor(F.col("_back") / VERSIONS_PER_SLICE), out="next_version")
    return found.select("key", F.col("version").cast("bigint").alias("version"), F.col("next_version").cast("bigint").alias("next_version"), "value", "file_path")
