"""Host jobs on rows built here, against plain Python over all pairs and events."""

import datetime as dt
import random

import pytest
from compare import rows_shuffled

from tallyloom.operators.ordered import sessions, with_value_in_force
from tallyloom.plans import hosts


def test_value_in_force_matches_a_search_with_a_hot_key(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.randint(-50, 1000)) for i in range(2000)]
    changes = sorted({(k, rng.randint(-80, 1200)) for k in ["hot", "a", "c"] for _ in range(30)})
    df = spark.createDataFrame(rows, "id long, key string, at long").repartition(4)
    known = spark.createDataFrame([(k, at, f"v{at}") for k, at in changes], "key string, at long, value string")
    out = {r.id: r.value for r in with_value_in_force(df, known, ["key"], "at", 100).collect()}
    for i, key, at in rows:
        before = [a for k, a in changes if k == key and a <= at]
        assert out[i] == (f"v{max(before)}" if before else None)
    assert with_value_in_force(df.limit(0), known, ["key"], "at", 100).count() == 0
    assert with_value_in_force(df, known.limit(0), ["key"], "at", 100).where("value is null").count() == 2000


def test_sessions_end_at_a_pause_of_exactly_the_gap(spark):
    df = spark.createDataFrame([("a", t) for t in [0, 29, 58, 88, 117, 117, 500, 529, 559, -1]] + [("b", 5)], "key string, at long")
    out = {tuple(r) for r in sessions(df, ["key"], "at", 30).collect()}
    assert out == {("a", -1, 58, 4), ("a", 88, 117, 3), ("a", 500, 529, 2), ("a", 559, 559, 1), ("b", 5, 5, 1)}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Made-up hosts: clones, chains of near clones, and hosts of their own."""
    rng = random.Random(9)
    settings = {}
    for family in range(6):
        base = {f"k{family}.{i}": "1" for i in range(rng.choice([9, 20, 40]))}
        for member in range(12):
            own = dict(base)
            if member % 3:
                own[f"k{family}.{rng.randrange(len(base))}"] = rng.choice(["2", "3"])
                base = own
            settings[f"h{family}-{member:02}"] = own
    settings |= {f"lone{i}": {"only": str(i)} for i in range(3)} | {f"one{i}": {"shared": "x"} for i in range(15)}
    now = dt.datetime(2026, 3, 1)
    rows = [(f"/landing/config/{h}/d/app.properties", n, f"{k} = {v}", now) for h, own in settings.items() for n, (k, v) in enumerate(own.items())]
    rows += [(f"/landing/config/{h}/c/old.properties", 1, "k0.1=old", now - dt.timedelta(1)) for h in settings if h.startswith("h0")]
    rows += [("/elsewhere/x.properties", 1, "a=b", now), ("/landing/config/lone0/d/bad.properties", 1, "nothing", now)]
    folder = str(tmp_path_factory.mktemp("fleet"))
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, file_path string, line_no int, line string, file_ts timestamp")
    lines.repartition(3).write.parquet(f"{folder}/prop_lines.parquet")
    return folder, settings


def test_families_match_a_comparison_of_all_pairs(spark, fleet):
    folder, settings = fleet
    sets = {h: set(own.items()) for h, own in settings.items()}
    near = {a: [b for b in sets if a != b and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])] for a in sets}

    def family(host):
        found, ahead = {host}, [host]
        while ahead:
            new = set(near[ahead.pop()]) - found
            found |= new
            ahead += new
        return min(found)

    out = {tuple(r) for r in hosts.similar_host_configs(spark, folder).collect()}
    assert out == {(h, len(sets[h]), len(near[h]), family(h)) for h in sets}
    assert any(len(near[h]) not in (0, 14) for h in sets)


def test_rules_match_counts_of_all_pairs(spark, fleet):
    folder, settings = fleet
    having = {}
    for host, own in settings.items():
        for key in own:
            having.setdefault(key, set()).add(host)
    for least, percent in ((10, 90), (3, 70), (1, 100)):
        both = {(a, b): len(having[a] & having[b]) for a in having for b in having if a != b}
        wanted = {(a, b, len(having[a]), len(having[b]), n) for (a, b), n in both.items() if n >= least and 100 * n >= percent * len(having[a])}
        out = [tuple(r) for r in hosts.setting_rules(spark, folder, least, percent).collect()]
        assert len(out) == len(wanted) and set(out) == wanted


def test_rules_between_many_keys_shuffle_no_pair_for_each_host(spark, tmp_path):
    """Made-up hosts that all set the same keys, so that every pair of keys is a rule."""
    keys, fleet = 280, 12
    lines = spark.range(keys * fleet).selectExpr(
        "id as line_id", f"concat('/landing/config/h', id % {fleet}, '/d/app.properties') as file_path", "cast(id as int) as line_no",
        f"concat('k', id div {fleet}, ' = 1') as line", "timestamp'2026-03-01' as file_ts")
    lines.write.parquet(f"{tmp_path}/prop_lines.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        out = hosts.setting_rules(spark, str(tmp_path))
        assert rows_shuffled(out) < 3 * keys * keys
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert out.count() == keys * (keys - 1) and out.where(f"hosts_if <> {fleet} or hosts_then <> {fleet} or hosts_both <> {fleet}").isEmpty()
