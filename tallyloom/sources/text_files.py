"""Plain-text inputs: line files such as property files and stop-word files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import decode_utf8, line_array


def _check_visible(path: str) -> None:
    # Spark skips files whose names start with '_' or '.', which would turn a
    # real input into an empty one without any error.
    name = posixpath.basename(path.rstrip("/"))
    if name.startswith(("_", ".")):
        raise ValueError(f"{path}: names starting with '_' or '.' are skipped by Spark")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, blank lines included.

    Lines end at LF, CR or CRLF. ``seq`` orders the lines as they appear: file
    path, then block offset, then position within the block. It is taken on the
    scan, before any shuffle, so later steps can keep "the last line wins".
    """
    _check_visible(path)
    raw = spark.read.text(path)
    return raw.select(
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("seq"),
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file (or folder of them) as the set of words it removes:
    each non-empty line, verbatim, once.

    Files are read as bytes, so a byte-order mark at the start of a file stays
    part of the first entry, as it does for a plain line reader; Spark's text
    source would drop it. Lines end at LF, CR or CRLF; bad UTF-8 becomes U+FFFD.
    """
    _check_visible(path)
    files = spark.read.format("binaryFile").load(path)
    lines = files.select(F.explode(line_array(decode_utf8("content"))).alias("word"))
    return lines.where(F.col("word") != "").distinct()
