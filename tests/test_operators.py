"""Operators checked against brute-force Python versions on rows built here,
including a hot key that holds a third of all rows."""

import math
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators.keyvalue import MalformedLine, latest_per_key, require_well_formed, well_formed_pairs
from tallyloom.operators.ordered import nearest_rank_percentiles, rank_within_groups, with_previous
from tallyloom.operators.store import VersionedTable, upsert
from tallyloom.operators.tokens import top_k, top_k_per_group


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def hot_key_rows(n=3000, seed=5):
    """Lines of (line_id, key, value, ts); key 'hot' holds a third of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 200)}"
        rows.append((i, key, str(rng.randint(0, 3)), rng.randint(0, 10**6)))
    return rows


def test_previous_value_matches_brute_force_with_hot_key(spark):
    rows = hot_key_rows()
    df = spark.createDataFrame(rows, "line_id BIGINT, key STRING, value STRING, ts BIGINT")
    got = {r["line_id"]: r["prev"] for r in with_previous(df, ["key"], ["ts", "line_id"], "value", F.floor(F.col("ts") / 50_000), out="prev").collect()}
    last = {}
    want = {}
    for line_id, key, value, ts in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        want[line_id] = last.get(key)
        last[key] = value
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ordered_operators_with_other_columns_and_no_shared_shuffle(spark, reuse):
    rows = [(*r, "x" * (r[0] % 9)) for r in hot_key_rows()]
    df = spark.createDataFrame(rows, "line_id BIGINT, key STRING, value STRING, ts BIGINT, note STRING").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        plain = Window.partitionBy("key").orderBy("ts", "line_id")
        want = df.select("line_id", "note", F.lag("value").over(plain).alias("prev"), F.row_number().over(plain).alias("rank"))
        cut = F.floor(F.col("ts") / 50_000)
        got = with_previous(df, ["key"], ["ts", "line_id"], "value", cut, out="prev")
        got = rank_within_groups(got, ["key"], ["ts", "line_id"], cut).select("line_id", "note", "prev", "rank")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()), key=lambda r: r[0])
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_rank_and_percentiles_match_brute_force(spark):
    rng = random.Random(9)
    rows = [("big" if i % 2 else f"g{i % 7}", float(rng.randint(0, 500))) for i in range(4000)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    ranked = rank_within_groups(df, ["g"], ["v"], F.floor(F.col("v") / 10), out="rank")
    by_group = {}
    for r in ranked.collect():
        by_group.setdefault(r["g"], []).append((r["rank"], r["v"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        assert [p[1] for p in pairs] == sorted(v for gg, v in rows if gg == g)
    pct = {r["g"]: (r["p50"], r["p95"]) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in by_group:
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert pct[g] == (vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])


def test_latest_per_key_and_malformed_check(spark):
    lines = spark.createDataFrame(
        [(1, "a=1"), (2, "b=2"), (3, "a=3"), (4, "oops"), (5, "b = 5 = 6")], "line_no INT, line STRING"
    )
    latest = latest_per_key(well_formed_pairs(lines), ["line_no"])
    assert rows_of(latest, "key", "value") == [("a", "3"), ("b", "5")]
    with pytest.raises(MalformedLine, match="line_no=4"):
        require_well_formed(lines, ["line_no"])


UPSERT_CASES = [
    ([], [("a", 1), ("b", 2)], [("a", 1), ("b", 2)]),
    ([("a", 2), ("b", 1)], [("a", 5), ("c", 1)], [("a", 5), ("b", 1), ("c", 1)]),
    ([("a", 2)], [], [("a", 2)]),
]


@pytest.mark.parametrize("before,updates,after", UPSERT_CASES)
def test_upsert_cases(spark, before, updates, after):
    schema = "word STRING, cnt BIGINT"
    got = upsert(spark.createDataFrame(before, schema), spark.createDataFrame(updates, schema), "word")
    assert rows_of(got, "word", "cnt") == after


def test_upsert_twice_changes_nothing(spark):
    schema = "word STRING, cnt BIGINT"
    existing = spark.createDataFrame([("a", 2), ("b", 1)], schema)
    updates = spark.createDataFrame([("a", 5), ("c", 1)], schema)
    once = upsert(existing, updates, "word")
    assert rows_of(upsert(once, updates, "word"), "word", "cnt") == rows_of(once, "word", "cnt")


def test_versioned_table_keeps_old_version_when_a_write_fails(spark):
    store = VersionedTable(spark, tempfile.mkdtemp(prefix="store-"))
    store.commit(spark.createDataFrame([("a", 2)], "key STRING, value STRING"))
    failing = spark.createDataFrame([("a", "9"), ("oops", None)], "key STRING, value STRING").select(
        "key", F.when(F.col("value").isNull(), F.raise_error(F.lit("malformed line"))).otherwise(F.col("value")).alias("value")
    )
    with pytest.raises(Exception):
        store.commit(upsert(store.read(), failing, "key"))
    assert store.version() == 1
    assert rows_of(store.read(), "key", "value") == [("a", "2")]
    store.commit(spark.createDataFrame([("a", "3")], "key STRING, value STRING"))
    assert store.version() == 2
    assert rows_of(store.read_version(1), "key", "value") == [("a", "2")]


def test_top_k_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "word STRING, cnt BIGINT")
    assert [tuple(r) for r in top_k(counts, 3).collect()] == [(1, "c", 7), (2, "a", 5), (3, "b", 5)]
    grouped = spark.createDataFrame([("s", "x", 2), ("s", "y", 3), ("t", "x", 1)], "stream STRING, word STRING, cnt BIGINT")
    got = rows_of(top_k_per_group(grouped, 1, ["stream"]), "stream", "rank", "word", "cnt")
    assert got == [("s", 1, "y", 3), ("t", 1, "x", 1)]


def test_distinct_rows_keeps_one_copy_per_id(spark):
    from tallyloom.operators.dedup import distinct_rows

    rows = [(i, f"body {i}") for i in range(500)]
    rows += [(7, "body 7")] * 1000 + [(42, "body 42")] * 3
    df = spark.createDataFrame(rows, "event_id BIGINT, body STRING").repartition(5)
    got = sorted(tuple(r) for r in distinct_rows(df).collect())
    assert got == [(i, f"body {i}") for i in range(500)]


def test_loadable_lines_rejects_whole_files_only(spark):
    from tallyloom.plans.stores import loadable_lines

    rows = [(i, "/big", i + 1, f"k{i % 50}={i}") for i in range(3000)]
    rows += [(5000, "/bad", 1, "a=1"), (5001, "/bad", 2, "oops"), (5002, "/bad", 3, "=x")]
    rows += [(6000, "/ok", 1, "a = 2")]
    lines = spark.createDataFrame(rows, "line_id BIGINT, file_path STRING, line_no INT, line STRING").withColumn(
        "file_ts", F.lit("2026-03-01 00:00:00").cast("timestamp")
    )
    good, rejected = loadable_lines(lines)
    assert good.select("file_path").distinct().count() == 2
    assert good.count() == 3001
    assert rows_of(rejected, "file_path", "bad_lines", "first_bad_line_no", "first_bad_line") == [("/bad", 2, 2, "oops")]


def test_spread_follows_its_setting(spark):
    from tallyloom.session import SPREAD_SETTING, spread

    narrow = spark.range(0, 100, numPartitions=1)
    assert spread(narrow) is narrow
    spark.conf.set(SPREAD_SETTING, "5")
    try:
        assert spread(narrow).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SPREAD_SETTING)
