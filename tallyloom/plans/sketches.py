"""Approximate jobs for very large logs: one pass, bounded memory per task.

Each uses a mergeable sketch, so tasks build partial sketches that Spark
combines after the shuffle; no task ever holds a set of all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import utc_day, utc_hour
from tallyloom.operators.tokens import blank_stopwords, tokenize_outer
from tallyloom.plans.events import lag_seconds
from tallyloom.plans.words import event_text, kept_tokens
from tallyloom.sources.tables import DEFAULT_STOP_LIST, stop_words, stream_events

# Distinct counts use HLL sketches with 2**16 registers: relative standard
# error about 0.4%, so a 5% miss is a 12-sigma event. Small sets are kept
# exactly (list and set modes), so tiny groups are counted without error.
HLL_LG_K = 16


def approx_distinct(col: str):
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))

# Rank accuracy of the quantile sketch: rank error about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_events_per_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct events per stream and UTC hour, redeliveries folded."""
    events = stream_events(spark, folder)
    return events.groupBy("stream", utc_hour("ts").alias("hour")).agg(
        approx_distinct("event_id").alias("events")
    )


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 of arrival lag per stream, over all rows."""
    q = F.percentile_approx(lag_seconds(), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per = stream_events(spark, folder).groupBy("stream").agg(q.alias("q"))
    return per.select("stream", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def approx_distinct_words_daily(
    spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST
) -> DataFrame:
    """Estimated distinct non-stop words per UTC day with events (0 when the
    day has no kept token)."""
    stop = stop_words(spark, folder, list_path)
    text = event_text(spark, folder, (utc_day("ts").alias("day"),))
    kept = blank_stopwords(tokenize_outer(text, keep=("day",)), stop)
    return kept.groupBy("day").agg(F.coalesce(approx_distinct("word"), F.lit(0)).alias("words"))


# Frequent-items sketch size: tracked items bound the count error to about
# 3.5 / HEAVY_TRACKED of all kept tokens (0.021%), below the 0.05% allowed.
HEAVY_SHARE = 0.001
HEAVY_TRACKED = 16_384
HEAVY_CUTOFF = 0.00075


def approx_heavy_hitters(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Non-stop words making up at least 0.1% of kept tokens, with approximate
    counts, from one frequent-items sketch.

    At most 1/0.00075 words can reach the cut-off, so asking the sketch for
    its top 2,000 loses none. Reporting words estimated at 0.075% or more
    keeps every word at 0.1% and no word below 0.05%, given the sketch error.
    """
    kept = kept_tokens(spark, folder, list_path, ())
    k = int(1 / HEAVY_CUTOFF) + 667
    sketch = kept.agg(
        F.expr(f"approx_top_k(word, {k}, {HEAVY_TRACKED})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = sketch.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias("word"), F.col("t.count").alias("cnt"))
    return items.where(F.col("cnt") >= F.col("n") * F.lit(HEAVY_CUTOFF)).select("word", F.col("cnt").cast("bigint"))


# A word's estimate exceeds its count by what the other words in its counter
# add up to: N / COUNTERS on average, so over 0.0001 * N for fewer than 1 in 200.
COUNTERS = 1 << 21


def approx_word_count(spark: SparkSession, folder: str, list_path: str | None = DEFAULT_STOP_LIST) -> DataFrame:
    """Estimated count of every non-stop word, never below the true count.

    Words are hashed into a fixed number of counters, so a task's memory is
    bounded by these and not by the vocabulary. Each distinct word then reads
    its counter.
    """
    counter = F.pmod(F.xxhash64("word"), F.lit(COUNTERS)).alias("counter")
    kept = kept_tokens(spark, folder, list_path, ())
    counts = kept.groupBy(counter).agg(F.count(F.lit(1)).alias("est"))
    return kept.select("word").distinct().withColumn("counter", counter).join(counts, "counter").select("word", "est")
