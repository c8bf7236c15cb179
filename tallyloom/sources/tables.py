"""Readers for the Parquet tables a deployment keeps in one folder.

``folder`` is always an argument; nothing here names a fixed location.
Column lists are selected right after the scan so only those columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8

# The stop list a word count uses when the caller names none.
DEFAULT_STOP_LIST = "/config/stopwords/basic.txt"


class MissingInput(ValueError):
    """A job argument names an input that does not exist."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event log: event_id, stream, source, ts, ingest_ts, headers, body."""
    return read_table(spark, folder, "stream_events")


def with_text(events: DataFrame, body: str = "body", out: str = "text") -> DataFrame:
    """Add the body decoded as UTF-8 text (bad bytes become U+FFFD)."""
    return events.withColumn(out, decode_utf8(body))


def stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    """All stop-word files, one row per line: list_id, list_path, line_no, entry."""
    return read_table(spark, folder, "stop_lists")


def stop_words_of(lists: DataFrame, list_path: str | None) -> DataFrame:
    """The words one stop-word file removes: its distinct non-empty entries,
    verbatim (no trimming, case folding or normalisation; a byte-order mark
    stays). Raises ``MissingInput`` when no file has that path.
    """
    if list_path is None:
        raise MissingInput("a stop-word list is required")
    lines = lists.where(F.col("list_path") == F.lit(list_path))
    if lines.isEmpty():
        raise MissingInput(f"no stop-word list at {list_path}")
    return lines.where(F.col("entry") != "").select(F.col("entry").alias("word")).distinct()


def stop_words(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    return stop_words_of(stop_lists(spark, folder), list_path)


def prop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of property files: line_id, file_path, line_no, line, file_ts."""
    return read_table(spark, folder, "prop_lines")


def count_store_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy word-count store: word_key BINARY, count_value BINARY."""
    return read_table(spark, folder, "count_store")


def prop_store_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy key-value store: prop_key BINARY, prop_value BINARY."""
    return read_table(spark, folder, "prop_store")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Job submissions: run_id, program, submitted_at, args."""
    return read_table(spark, folder, "run_requests")
