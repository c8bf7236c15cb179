"""Token operators: split text into words, drop stop words, count.

All of them are DataFrame-to-DataFrame functions over native expressions.
Counting relies on Spark's partial aggregation: every task pre-counts its own
words before the shuffle, so a word that makes up a large share of the log (a
hot key) costs one row per task, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import token_array


def tokenize(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (), out: str = "word") -> DataFrame:
    """One row per token occurrence of ``text_col``, with the ``keep`` columns.

    Null or empty text yields no rows.
    """
    return df.select(*keep, F.explode(token_array(text_col)).alias(out))


def tokenize_outer(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (), out: str = "word") -> DataFrame:
    """Like ``tokenize`` but a row without tokens still appears once, with a
    null word, so per-group totals can report zero."""
    return df.select(*keep, F.explode_outer(token_array(text_col)).alias(out))


def remove_stopwords(tokens: DataFrame, stop: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop every token exactly equal to a stop word; all others stay, repeats too.

    ``stop`` has one column ``word``. Matching is byte-exact and case-sensitive.
    A null token is kept (it equals nothing). The join is an anti join, so the
    small stop list is broadcast and the token side is never shuffled.
    """
    stop_keyed = stop.select(F.col("word").alias(word_col)) if word_col != "word" else stop
    return tokens.join(stop_keyed, on=word_col, how="left_anti").select(*tokens.columns)


def blank_stopwords(tokens: DataFrame, stop: DataFrame) -> DataFrame:
    """Like ``remove_stopwords``, but a stop word becomes null and its row stays,
    so a group that holds nothing else can still report zero."""
    flagged = tokens.join(stop.select("word", F.lit(True).alias("_stop")), "word", "left")
    return flagged.withColumn("word", F.when(F.col("_stop").isNull(), F.col("word"))).select(*tokens.columns)


def tokenize_flagged(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``tokenize`` with ``first``: 1 on one occurrence of each word in its row
    and 0 on the others, so that one pass counts occurrences and rows."""
    words = df.select(*keep, F.array_sort(token_array(text_col)).alias("_words")).where(F.size("_words") > 0)
    # In sorted order, the first of each run of equal words.
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("_words", 1, F.size("_words") - 1))
    first = F.zip_with("_words", before, lambda now, last: F.coalesce(now != last, F.lit(True)).cast("int"))
    zipped = words.select(*keep, F.explode(F.arrays_zip(F.col("_words").alias("word"), first.alias("first"))).alias("_t"))
    return zipped.select(*keep, "_t.word", "_t.first")


def count_words(tokens: DataFrame, by: Sequence[str] = (), word_col: str = "word", out: str = "cnt") -> DataFrame:
    """Occurrences per (``by``..., word): the grouped sum of ones."""
    return tokens.groupBy(*by, word_col).agg(F.count(F.lit(1)).alias(out))


def top_k(counts: DataFrame, k: int, count_col: str = "cnt", word_col: str = "word") -> DataFrame:
    """The ``k`` largest counts, ties broken by word in code-point order, with
    ``rank`` 1..k. Each task keeps only its own top ``k`` before the final merge."""
    if k < 0:
        raise ValueError("k must be non-negative")
    best = counts.orderBy(F.col(count_col).desc(), F.col(word_col).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(word_col).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), word_col, count_col)


def top_k_per_group(
    counts: DataFrame, k: int, group: Sequence[str], count_col: str = "cnt", word_col: str = "word"
) -> DataFrame:
    """The ``k`` largest counts within each group, ranked 1..k.

    Spark plans ``row_number() <= k`` with a group limit below the shuffle, so
    each task forwards at most ``k`` rows per group however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(word_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*group, F.col("rank").cast("int"), word_col, count_col)
