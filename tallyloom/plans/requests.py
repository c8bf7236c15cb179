"""Job submissions: validate their arguments and replay the valid ones.

A submission names a program ('word_count' or 'kv_load', exact case) and
runtime arguments; the word count needs 'stopwords.file', the load needs
'local.file'. A repeated argument counts by its last occurrence. Paths may
carry a scheme and authority (file:///a, hdfs://host:port/a), which are
dropped before the path is looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import uri_path
from tallyloom.operators.keyvalue import latest_per_key
from tallyloom.operators.legacy import decode_count_store, decode_prop_store
from tallyloom.operators.store import VersionedTable, upsert
from tallyloom.plans.stores import loadable_lines
from tallyloom.plans.words import token_counts
from tallyloom.session import fresh_dir
from tallyloom.sources.tables import (
    count_store_raw,
    prop_lines,
    prop_store_raw,
    run_requests,
    stop_lists,
)

# Program name -> the runtime argument naming its input.
REQUIRED_ARGUMENT = {"word_count": "stopwords.file", "kv_load": "local.file"}


def validate_requests(requests: DataFrame, list_paths: DataFrame, file_paths: DataFrame) -> DataFrame:
    """(run_id, program, path, error) for each submission.

    ``list_paths`` and ``file_paths`` hold the known inputs in a ``path``
    column. error is 'unknown_program', 'missing_argument', 'not_found' or
    null for a valid submission.
    """
    program = F.col("program")
    arg_name = F.when(program == "word_count", F.lit(REQUIRED_ARGUMENT["word_count"])).when(
        program == "kv_load", F.lit(REQUIRED_ARGUMENT["kv_load"])
    )
    chosen = F.try_element_at(F.filter("args", lambda a: a["name"] == arg_name), F.lit(-1))
    value = chosen["value"]
    parsed = requests.select(
        "run_id",
        "program",
        arg_name.isNotNull().alias("_known"),
        uri_path(value).alias("path"),
    )
    known = list_paths.select(F.lit("word_count").alias("program"), "path").unionByName(
        file_paths.select(F.lit("kv_load").alias("program"), "path")
    )
    asked = parsed.where(F.col("path").isNotNull()).select("program", "path").distinct()
    found = known.join(asked, ["program", "path"], "inner").distinct().withColumn("_found", F.lit(True))
    joined = parsed.join(found, ["program", "path"], "left")
    error = (
        F.when(~F.col("_known"), F.lit("unknown_program"))
        .when(F.col("path").isNull(), F.lit("missing_argument"))
        .when(F.col("_found").isNull(), F.lit("not_found"))
    )
    return joined.select(
        "run_id", "program", F.when(F.col("_known"), F.col("path")).alias("path"), error.alias("error")
    )


def run_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each submission with its resolved input path and error, if any."""
    lists = stop_lists(spark, folder).select(F.col("list_path").alias("path")).distinct()
    files = prop_lines(spark, folder).select(F.col("file_path").alias("path")).distinct()
    return validate_requests(run_requests(spark, folder), lists, files)


def replay_run_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Execute every valid submission in submission order against both stores
    and return the final tables as (store, key, value, cnt): word counts with
    store 'count_store' and cnt set, key-value pairs with store 'prop_store'
    and value set.

    Each word count recounts the whole log and replaces the counts of the
    words its list keeps, so after all of them a word carries its full count
    if any run kept it, else its stored count. Each load replaces the values
    of its file's keys unless the file is rejected, so a key ends with its
    value from the latest loadable file. Both stores are therefore computed in
    one pass each, however many submissions there are, and written as one new
    version each.
    """
    root = root or fresh_dir(spark, "replay")
    valid = run_request_validation(spark, folder).where(F.col("error").isNull())
    requests = run_requests(spark, folder).select("run_id", "submitted_at")
    runs = valid.join(requests, "run_id")

    # Word counts.
    wc_runs = runs.where(F.col("program") == "word_count").select("run_id", F.col("path").alias("list_path"))
    n_runs = wc_runs.count()
    counts_store = VersionedTable(spark, f"{root}/count_store")
    counts_store.commit(decode_count_store(count_store_raw(spark, folder)))
    if n_runs > 0:
        entries = stop_lists(spark, folder).where(F.col("entry") != "").select("list_path", F.col("entry").alias("word"))
        per_word = entries.join(wc_runs, "list_path").groupBy("word").agg(F.count_distinct("run_id").alias("_runs"))
        removed_by_all = per_word.where(F.col("_runs") == n_runs).select("word")
        fresh = token_counts(spark, folder).join(removed_by_all, "word", "left_anti")
        counts_store.commit(upsert(counts_store.read(), fresh, "word"))

    # Key-value loads.
    # Of several submissions of a file only the last one leaves its values.
    kv_runs = runs.where(F.col("program") == "kv_load").groupBy(F.col("path").alias("file_path")).agg(
        F.max(F.struct("submitted_at", "run_id")).alias("_run")
    ).select("file_path", "_run.submitted_at", "_run.run_id")
    props_store = VersionedTable(spark, f"{root}/prop_store")
    props_store.commit(decode_prop_store(prop_store_raw(spark, folder)).select("key", "value"))
    # Only the files some submission names are checked and loaded.
    requested = prop_lines(spark, folder).join(kv_runs.select("file_path").distinct(), "file_path", "left_semi")
    good, _rejected = loadable_lines(requested)
    loaded = good.join(kv_runs, "file_path", "inner")
    updates = latest_per_key(loaded, ["submitted_at", "run_id", "line_no"])
    props_store.commit(upsert(props_store.read(), updates, "key"))

    counts = counts_store.read().select(
        F.lit("count_store").alias("store"), F.col("word").alias("key"), F.lit(None).cast("string").alias("value"), "cnt"
    )
    props = props_store.read().select(
        F.lit("prop_store").alias("store"), "key", "value", F.lit(None).cast("bigint").alias("cnt")
    )
    return counts.unionByName(props)
