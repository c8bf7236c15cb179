"""What hosts are set to and when they are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.components import connected_components
from tallyloom.operators.dedup import distinct_rows
from tallyloom.operators.keyvalue import latest_per_key, well_formed_pairs
from tallyloom.operators.ordered import sessions, with_value_in_force
from tallyloom.plans.keyvalue import host_col
from tallyloom.session import checkpointed
from tallyloom.sources.tables import prop_lines, stream_events

MINUTE = 60_000_000  # microseconds


def host_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The well-formed lines of all hosts' files, with ``host``, ``key`` and ``value``."""
    return well_formed_pairs(prop_lines(spark, folder)).withColumn("host", host_col()).where("host <> ''")


def setting_at_event(spark: SparkSession, folder: str, key: str = "app.release") -> DataFrame:
    """For every distinct event, the value of ``key`` in force on its host when it
    happened, and since when. Files dated after an event never count for it."""
    lines = host_settings(spark, folder).where(F.col("key") == key).withColumnRenamed("file_ts", "set_at")
    changes = latest_per_key(lines, ["file_path", "line_no", "line_id"], by=("host", "set_at"))
    events = distinct_rows(stream_events(spark, folder).select("event_id", "source", "ts"))
    known = with_value_in_force(
        events.withColumns({"host": F.col("source"), "at": F.unix_micros("ts")}), changes.withColumn("at", F.unix_micros("set_at")),
        ["host"], "at", 360 * MINUTE)
    return known.select("event_id", "source", "ts", "value", "set_at")


def host_sessions(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """Runs of distinct events of one host without a pause of ``minutes`` or more."""
    events = distinct_rows(stream_events(spark, folder).select("event_id", "source", F.unix_micros("ts").alias("at")).where("source is not null"))
    found = sessions(events, ["source"], "at", minutes * MINUTE)
    return found.select("source", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), F.col("rows").alias("events"))


def similar_host_configs(spark: SparkSession, folder: str, percent: int = 90) -> DataFrame:
    """Hosts whose effective settings overlap by at least ``percent`` of all that
    either has: how many each one has, and the smallest name in its family.

    Hosts with equal settings are compared as one. Two sets that overlap so far must
    share one of their rarest settings, as many as may differ and one more, so only
    sets that meet in one of these are compared.
    """
    latest = latest_per_key(host_settings(spark, folder), ["file_ts", "file_path", "line_no", "line_id"], by=("host", "key"))
    own = latest.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("key", "value"))).alias("items"))
    hosts = checkpointed(own.withColumn("config", F.sha2(F.to_json("items"), 256)))
    sets = checkpointed(hosts.groupBy("config").agg(
        F.min("host").alias("name"), F.count(F.lit(1)).alias("members"), F.any_value("items").alias("items")).withColumn("size", F.size("items")))

    single = sets.select("name", "size", F.explode("items").alias("item"))
    ranked = single.join(single.groupBy("item").agg(F.count(F.lit(1)).alias("holders")), "item")
    rarest = F.array_sort(F.collect_list(F.struct("holders", "item")))
    enough = F.ceil(F.col("size") * percent / 100).cast("int")
    first = ranked.groupBy("name", "size").agg(rarest.alias("items")).select(
        "name", "size", F.explode(F.slice("items", F.lit(1), F.col("size") - enough + 1)).alias("rare")).select("name", "size", "rare.item")
    near = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
    meeting = first.alias("a").join(first.alias("b"), (F.col("a.item") == F.col("b.item")) & (F.col("a.name") < F.col("b.name")) & near)
    pairs = meeting.select(F.col("a.name").alias("a"), F.col("b.name").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("name").alias(side), F.col("items").alias(f"items_{side}"), F.col("members").alias(f"members_{side}")), side)
    shared = F.size(F.array_intersect("items_a", "items_b"))
    links = checkpointed(pairs.where(shared * 100 >= (F.size("items_a") + F.size("items_b") - shared) * percent).select("a", "b", "members_a", "members_b"))

    others = links.select(F.col("a").alias("name"), F.col("members_b").alias("n")).union(links.select("b", "members_a")).groupBy("name").agg(F.sum("n").alias("others"))
    families = connected_components(links.select("a", "b")).withColumnsRenamed({"node": "name", "component": "family"})
    found = sets.join(others, "name", "left").join(families, "name", "left")
    return hosts.select("host", "config").join(found, "config").select(
        "host", F.col("size").cast("long").alias("settings"),
        (F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("similar_hosts"), F.coalesce("family", "name").alias("family"))


KEYS_TOGETHER = 256  # keys that are counted with each other in one go


def setting_rules(spark: SparkSession, folder: str, hosts: int = 10, percent: int = 90) -> DataFrame:
    """Pairs of keys that at least ``hosts`` hosts set both, these being at least
    ``percent`` of the hosts that set the first one.

    Keys are dealt into parts and numbered there. Each host sends one row for every
    two parts that it has keys of, and all hosts of two parts meet in one task. So
    pairs of keys are first listed where they are counted, and never shuffled one
    by one. One count serves both directions of a pair.
    """
    kept = host_settings(spark, folder).select("host", "key").distinct()
    per_key = checkpointed(kept.groupBy("key").agg(F.count(F.lit(1)).alias("hosts")).where(F.col("hosts") >= hosts))
    parts = per_key.count() // KEYS_TOGETHER + 1
    together = per_key.groupBy(F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part")).agg(F.collect_list(F.struct("key", "hosts")).alias("keys"))
    keys = checkpointed(together.select("part", F.posexplode("keys").alias("at", "k")).select("part", "at", "k.*"))
    own = checkpointed(kept.join(keys.drop("hosts"), "key").groupBy("host", "part").agg(F.collect_list("at").alias("keys")))

    a, b = (own.select("host", F.col("part").alias(f"part_{side}"), F.col("keys").alias(f"keys_{side}")) for side in "ab")
    met = a.join(b, "host").where("part_a <= part_b").drop("host").repartition("part_a", "part_b")
    pairs = met.select("part_a", "part_b", F.explode("keys_a").alias("at_a"), "keys_b").select("part_a", "part_b", "at_a", F.explode("keys_b").alias("at_b"))
    both = pairs.where("part_a < part_b or at_a < at_b").groupBy("part_a", "part_b", "at_a", "at_b").agg(F.count(F.lit(1)).alias("hosts_both"))
    named = both.where(F.col("hosts_both") >= hosts)
    for side in "ab":
        named = named.join(keys.select(*[F.col(c).alias(f"{c}_{side}") for c in keys.columns]), [f"part_{side}", f"at_{side}"])
    ways = F.explode(F.array(*[
        F.struct(F.col(f"key_{x}").alias("if_key"), F.col(f"key_{y}").alias("then_key"), F.col(f"hosts_{x}").alias("hosts_if"), F.col(f"hosts_{y}").alias("hosts_then"))
        for x, y in ("ab", "ba")]))
    return named.select(ways.alias("way"), "hosts_both").select("way.*", "hosts_both").where(F.col("hosts_both") * 100 >= F.col("hosts_if") * percent)
