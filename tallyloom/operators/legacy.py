"""Codecs between the legacy byte-valued stores and typed tables.

The word-count store keeps a word's UTF-8 bytes as key and a 4-byte big-endian
signed integer as value; the key-value store keeps UTF-8 bytes on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8, int32_be_decode, int32_be_encode, is_valid_utf8


def decode_count_store(raw: DataFrame) -> DataFrame:
    """Typed (word, cnt) for rows whose value is exactly 4 bytes; negative
    (wrapped) counts stay negative. Other rows are left out; see
    ``count_store_bad_values``."""
    return raw.where(F.octet_length("count_value") == 4).select(
        decode_utf8("word_key").alias("word"),
        int32_be_decode("count_value").alias("cnt"),
    )


def count_store_bad_values(raw: DataFrame) -> DataFrame:
    """Quarantine: rows whose value is not 4 bytes, with its length and bytes."""
    return raw.where(F.octet_length("count_value") != 4).select(
        decode_utf8("word_key").alias("word"),
        F.octet_length("count_value").cast("int").alias("value_length"),
        F.col("count_value").alias("raw"),
    )


def encode_count_store(counts: DataFrame, word_col: str = "word", count_col: str = "cnt") -> DataFrame:
    """Typed counts back to the legacy byte form (word_key, count_value); the
    count is written modulo 2^32, as a 32-bit sum would have wrapped."""
    return counts.select(
        F.encode(F.col(word_col), "UTF-8").alias("word_key"),
        int32_be_encode(count_col).alias("count_value"),
    )


def decode_prop_store(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Text (key, value) with invalid UTF-8 replaced by U+FFFD, and ``valid``
    telling whether the value bytes were well-formed, after the ``keep`` columns."""
    return raw.select(
        *keep,
        decode_utf8("prop_key").alias("key"),
        decode_utf8("prop_value").alias("value"),
        is_valid_utf8("prop_value").alias("valid"),
    )
