"""Key-value jobs over property-file lines (the ``prop_lines`` table).

Lines are ordered by (file_ts, file_path, line_no): files by modification
time, then path, lines by position. "Latest" always means last in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import utc_day
from tallyloom.operators.keyvalue import (
    is_malformed,
    latest_per_key,
    malformed_reason,
    parse_key_values,
    require_well_formed,
    well_formed_pairs,
)
from tallyloom.operators.legacy import decode_prop_store
from tallyloom.operators.ordered import with_previous
from tallyloom.sources.tables import MissingInput, prop_lines, prop_store_raw

LINE_ORDER = ("file_ts", "file_path", "line_no")


def host_col():
    """The path segment after '/landing/config/' in file_path."""
    return F.regexp_extract("file_path", r"^/landing/config/([^/]+)", 1).alias("host")


def kv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, key, value) for every well-formed line."""
    return well_formed_pairs(prop_lines(spark, folder)).select("line_id", "key", "value")


def kv_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot yield both a key and a value."""
    return prop_lines(spark, folder).where(is_malformed()).select("line_id", "file_path", "line_no", "line")


def kv_malformed_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line with why it fails."""
    lines = prop_lines(spark, folder).withColumn("reason", malformed_reason())
    return lines.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "reason")


def kv_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One value per key: the one on its latest well-formed line."""
    return latest_per_key(well_formed_pairs(prop_lines(spark, folder)), LINE_ORDER)


def kv_latest_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Effective configuration per host: latest value of each key among the
    host's files."""
    pairs = well_formed_pairs(prop_lines(spark, folder)).withColumn("host", host_col())
    return latest_per_key(pairs, LINE_ORDER, by=("host", "key"))


def kv_key_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: lines setting it, distinct files, distinct values, latest value."""
    pairs = well_formed_pairs(prop_lines(spark, folder))
    ordering = F.struct(*[F.col(c) for c in LINE_ORDER])
    return pairs.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_path").alias("files"),
        F.count_distinct("value").alias("values"),
        F.max_by("value", ordering).alias("last_value"),
    )


def kv_conflicting_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys set to two or more different values inside one file."""
    pairs = well_formed_pairs(prop_lines(spark, folder))
    per_value = pairs.groupBy("file_path", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy("file_path", "key").agg(
        F.count(F.lit(1)).alias("values"), F.sum("n").alias("lines")
    )
    return per_key.where(F.col("values") >= 2)


def kv_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, malformed lines, distinct keys and whether it loads."""
    lines = parse_key_values(prop_lines(spark, folder))
    per_key = lines.groupBy("file_path", "key").agg(
        F.max("file_ts").alias("file_ts"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).alias("bad"),
    )
    per_file = per_key.groupBy("file_path").agg(
        F.max("file_ts").alias("file_ts"),
        F.sum("n").alias("lines"),
        F.sum("bad").cast("bigint").alias("malformed"),
        F.count("key").alias("keys"),
    )
    return per_file.withColumn("loadable", F.col("malformed") == 0)


def kv_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files a load would reject, with the count and the first malformed line."""
    bad = prop_lines(spark, folder).where(is_malformed())
    first = F.min(F.struct("line_no", "line"))
    per_file = bad.groupBy("file_path").agg(
        F.max("file_ts").alias("file_ts"), F.count(F.lit(1)).alias("bad_lines"), first.alias("_f")
    )
    return per_file.select(
        "file_path", "file_ts", "bad_lines",
        F.col("_f.line_no").alias("first_bad_line_no"), F.col("_f.line").alias("first_bad_line"),
    )


def kv_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed line that sets its key for the first time or to a
    value different from the key's previous line."""
    pairs = well_formed_pairs(prop_lines(spark, folder)).select("line_id", "key", "value", *LINE_ORDER)
    with_prev = with_previous(pairs, ["key"], list(LINE_ORDER) + ["line_id"], "value", utc_day("file_ts"), out="old_value")
    changed = with_prev.where(F.col("old_value").isNull() | (F.col("old_value") != F.col("value")))
    return changed.select("line_id", "key", "old_value", F.col("value").alias("new_value"))


# ---------------------------------------------------------------- hosts


def host_settings(spark: SparkSession, folder: str) -> DataFrame:
    """(host, key, value): what each host's latest well-formed line with the key
    sets. Files outside the hosts' configuration folder do not count."""
    pairs = well_formed_pairs(prop_lines(spark, folder)).withColumn("host", host_col()).where("host <> ''")
    return latest_per_key(pairs, [*LINE_ORDER, "line_id"], by=("host", "key"))


def kv_host_config_diff(spark: SparkSession, folder: str, host_a: str | None = None, host_b: str | None = None) -> DataFrame:
    """Compare the effective configuration of two hosts: a row per key that
    either sets, with both values (null where unset) and 'only_a', 'only_b',
    'same' or 'different'. By default these are the two hosts with most lines."""
    if host_a is None or host_b is None:
        hosts = prop_lines(spark, folder).select(host_col()).where("host <> ''").groupBy("host").count()
        busiest = [r["host"] for r in hosts.orderBy(F.desc("count"), "host").limit(3).collect()]
        host_a = host_a or next((h for h in busiest if h != host_b), None)
        host_b = host_b or next((h for h in busiest if h != host_a), None)
    host = F.col("host")
    both = host_settings(spark, folder).where(host.isin([h for h in (host_a, host_b) if h is not None])).groupBy("key").agg(
        F.max(F.when(host == F.lit(host_a), F.col("value"))).alias("value_a"),
        F.max(F.when(host == F.lit(host_b), F.col("value"))).alias("value_b"))
    status = (
        F.when(F.col("value_b").isNull(), F.lit("only_a"))
        .when(F.col("value_a").isNull(), F.lit("only_b"))
        .when(F.col("value_a") == F.col("value_b"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return both.withColumn("status", status)


def kv_config_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose effective value of a key is not the one most hosts have.

    ``common_values`` are the values held by the most hosts (several if they
    tie), ``common_hosts`` the number of hosts holding each of them, and
    ``hosts`` how many hosts set the key. Common values are only gathered for
    keys with other values, so a key that differs on every host costs nothing.
    """
    settings = host_settings(spark, folder)
    per_value = settings.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    uneven = per_value.groupBy("key").agg(
        F.max("n").alias("common_hosts"), F.min("n").alias("_least"), F.sum("n").alias("hosts")).where("_least < common_hosts").drop("_least")
    counted = per_value.join(uneven, "key")
    common = counted.where("n = common_hosts").groupBy("key").agg(F.array_sort(F.collect_list("value")).alias("common_values"))
    rare = counted.where("n < common_hosts").drop("n")
    return settings.join(rare, ["key", "value"]).join(common, "key").select(
        "host", "key", "value", "common_values", "common_hosts", "hosts")


# ---------------------------------------------------------------- one file


def default_file(lines: DataFrame) -> str:
    """The first file_path in ascending order."""
    row = lines.agg(F.min("file_path").alias("p")).collect()[0]
    if row["p"] is None:
        raise MissingInput("there are no property files")
    return row["p"]


def file_lines(lines: DataFrame, file_path: str | None) -> DataFrame:
    """The lines of one property file; a path naming no file is an error."""
    if file_path is None:
        raise MissingInput("a property file is required")
    selected = lines.where(F.col("file_path") == F.lit(file_path))
    if selected.limit(1).count() == 0:
        raise MissingInput(f"no property file at {file_path}")
    return selected


def load_file_pairs(lines: DataFrame, file_path: str) -> DataFrame:
    """(key, value) of one file, the line with the largest line_no winning for a
    repeated key; raises ``MalformedLine`` naming the first malformed line."""
    selected = file_lines(lines, file_path)
    require_well_formed(selected, ["line_no"], label=file_path)
    return latest_per_key(well_formed_pairs(selected), ["line_no"])


def kv_load(spark: SparkSession, folder: str, file_path: str | None = None) -> DataFrame:
    """One property file as a table with one value per key; fails on any
    malformed line. Defaults to the first file in path order."""
    lines = prop_lines(spark, folder)
    return load_file_pairs(lines, file_path or default_file(lines))


def kv_diff(spark: SparkSession, folder: str, file_path: str | None = None) -> DataFrame:
    """What loading one file would change in the stored table: per key of the
    file, the stored and new value and 'added', 'same' or 'changed'. A file
    with a malformed line would not load, so the preview is empty."""
    lines = prop_lines(spark, folder)
    path = file_path or default_file(lines)
    selected = file_lines(lines, path)
    stored = decode_prop_store(prop_store_raw(spark, folder)).select("key", F.col("value").alias("old_value"))
    bad = selected.where(is_malformed()).limit(1).count() > 0
    new = latest_per_key(well_formed_pairs(selected), ["line_no"]).withColumnRenamed("value", "new_value")
    if bad:
        new = new.where(F.lit(False))
    out = new.join(stored, "key", "left")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("old_value") == F.col("new_value"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return out.select("key", "old_value", "new_value", change.alias("change"))
