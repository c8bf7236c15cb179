"""Mix sources to target weights, in blocks of words.

The words of a source, laid end to end, form blocks of a fixed length. The mix
is a sequence of slots in shards. Each slot draws its source, so that a shard
holds multinomial counts of the sources. The n-th slot of a source takes the
block that a pseudorandom permutation of the source's blocks puts at n; a
second pass over a source uses another permutation. All of it follows from
hashes, so a rerun gives the same mix.

A slot draws from its own stretch of the unit interval, not from all of it:
the counts keep their expected values and vary by about one block per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
DOCS_PER_SLICE = 20_000  # documents that are numbered together


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(``source``, ``source_no``, ``source_size``, ``target``) from one row per
    document with ``source`` and ``size``.

    Sources in order (null last) have the weights in turn and share ``share``
    times all words. No source gets over ``most`` times its size; what it would
    get beyond that goes to the others by weight. The windows below see one row
    per source.
    """
    everyone = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = total.withColumn("source_no", F.row_number().over(everyone)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
    # In order of size per weight, the sources before the water line are full.
    # The line is where the rest, shared by the weights left, is highest.
    order = Window.partitionBy().orderBy(F.col("source_size") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    line = weighted.withColumn("level", (share * F.sum("source_size").over(everything) - full) / left)
    return line.select("source", "source_no", "source_size", F.least(
        most * F.col("source_size"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1, chosen by ``seed``.

    The index is written as two digits in base ceil(sqrt(n)), which are mixed in
    turn. The few results beyond n-1 are mixed again until they fall below n.
    """
    base = F.ceil(F.sqrt(n.cast("double"))).cast("long")

    def mixed(x: Column) -> Column:
        high, low = F.floor(x / base).cast("long"), x % base
        for step in range(2):
            high = (high + F.pmod(F.xxhash64(low, seed, F.lit(2 * step)), base)) % base
            low = (low + F.pmod(F.xxhash64(high, seed, F.lit(2 * step + 1)), base)) % base
        return high * base + low

    once = mixed(index)
    # A cycle leaves 0 .. n-1 for at most as many steps as there are numbers beyond.
    again = F.aggregate(F.sequence(F.lit(0).cast("long"), base * base - n), once, lambda x, _: F.when(x < n, x).otherwise(mixed(x)))
    return F.when(once < n, once).otherwise(again)


def _numbered(sized: DataFrame) -> DataFrame:
    """Add ``offset``: how many words of its source lie before a document.
    Documents are numbered in slices, so a large source is not one task."""
    slices = F.pmod(F.xxhash64("doc_id", "mark"), F.greatest(F.ceil(F.col("n_docs") / DOCS_PER_SLICE), F.lit(1)))
    count = sized.groupBy("source_no").agg(F.count(F.lit(1)).alias("n_docs"))
    # Dealt out by slice, since rows that already lie together by source would stay so.
    sliced = sized.join(count, "source_no").withColumn("slice", slices).repartition("source_no", "slice")
    before = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("source_no", "slice").agg(F.sum("size").alias("words")).select(
        "source_no", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source_no", "slice").orderBy("doc_id", "mark").rowsBetween(Window.unboundedPreceding, -1)
    return sliced.join(starts, ["source_no", "slice"]).withColumn(
        "offset", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))).drop("slice", "start", "n_docs")


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """(``shard``, ``slot``, ``source_no``, ``block``): the mix, block by block.
    ``length``: words of a source, repeated rows counted once."""
    spark = sources.sparkSession
    blocks = F.ceil(F.col("length") / BLOCK_WORDS)
    shares = sources.where("target > 0").select("source_no", blocks.alias("n"), (blocks * F.col("target") / F.col("source_size")).alias("wanted"))
    total = shares.agg(F.sum("wanted")).first()[0] or 0.0
    shards = max(1, -(-round(total) // SHARD_SLOTS))
    per_shard = max(1, round(total / shards)) if total else 0
    upto = F.sum("wanted").over(Window.partitionBy().orderBy("source_no")) / F.lit(total or 1.0) * per_shard
    edges = shares.withColumn("high", upto).withColumn("low", F.coalesce(F.lag("high").over(Window.partitionBy().orderBy("source_no")), F.lit(0.0)))
    # The last source ends where the last slot does, whatever the rounding.
    last = F.max("source_no").over(Window.partitionBy())
    edges = edges.withColumn("high", F.when(F.col("source_no") == last, F.lit(per_shard + 1.0)).otherwise(F.col("high")))
    # Each slot number meets the sources whose share reaches into its stretch.
    meets = edges.withColumn("slot", F.explode(F.sequence(F.floor("low").cast("long"), F.least(F.floor("high"), F.lit(per_shard)).cast("long"))))
    drawn = spark.range(shards * per_shard).select(F.floor(F.col("id") / max(per_shard, 1)).alias("shard"), (F.col("id") % max(per_shard, 1)).alias("slot"))
    u = F.col("slot") + F.pmod(F.xxhash64("shard", "slot", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    slots = drawn.withColumn("u", u).join(meets, "slot").where("u >= low and u < high").select("shard", "slot", "source_no", "n")
    # A source's slots follow one another within a shard.
    runs = slots.groupBy("source_no", "shard").agg(F.min("slot").alias("from"), F.count(F.lit(1)).alias("m"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source_no", "shard", "from", F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("taken"))
    turn = slots.join(runs, ["source_no", "shard"]).withColumn("turn", F.col("taken") + F.col("slot") - F.col("from"))
    return turn.withColumn("pass", F.floor(F.col("turn") / F.col("n"))).withColumn(
        "block", permuted(F.col("turn") % F.col("n"), F.col("n"), F.xxhash64("source_no", "pass", F.lit(seed)))).select(
        "shard", "slot", "source_no", "pass", "block")


def mix_sources(
    documents: DataFrame, text: str = "text", weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 1
) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words the mix takes, repeats counted)
    and ``pieces``: (``first`` word, ``words``, ``times``) for each part of it.

    No part is taken more than ``most`` times. Documents without words, or with
    a null text, take no part but are returned. A null source is a source, the
    last one. Rows that repeat id, source and text are taken alike; others with
    a repeated or null id are documents of their own.
    """
    return _plan(documents, text, weights, share, most, seed).drop("mark")


def _mark(text: str) -> Column:
    """Tells apart rows with the same id (or none) but another text or source."""
    return F.xxhash64(text, F.isnull("source"), "source")


def _plan(documents: DataFrame, text: str, weights: tuple[int, ...], share: float, most: int, seed: int) -> DataFrame:
    """The rows of ``mix_sources``, with their ``mark``."""
    sizes = checkpointed(documents.select(
        "doc_id", "source", _mark(text).alias("mark"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = checkpointed(source_targets(sizes, list(weights), share, float(most)))
    known = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    distinct = known.where("size > 0").select("doc_id", "mark", "size", "source_no").distinct()
    numbered = _numbered(distinct)

    lengths = distinct.groupBy("source_no").agg(F.sum("size").alias("length"))
    times = _slots(sources.join(lengths, "source_no"), seed).where(F.col("pass") < most).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    end = F.col("offset") + F.col("size")
    parts = numbered.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("offset") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
    begin = F.greatest(F.col("block") * BLOCK_WORDS, F.col("offset"))
    parts = parts.select("doc_id", "mark", "source_no", "block", (begin - F.col("offset")).alias("first"),
                         (F.least((F.col("block") + 1) * BLOCK_WORDS, end) - begin).alias("words"))
    taken = parts.join(times, ["source_no", "block"]).groupBy("doc_id", "mark").agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"), F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("pieces"))
    same = F.col("all.doc_id").eqNullSafe(F.col("some.doc_id")) & (F.col("all.mark") == F.col("some.mark"))
    return known.alias("all").join(taken.alias("some"), same, "left").select(
        "all.doc_id", "all.mark", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces")


def mixed_documents(
    documents: DataFrame, text: str = "text", weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 1
) -> DataFrame:
    """``documents`` as mixed: a row for the words taken at least once, one for
    those taken at least twice, and so on. A row that keeps all words keeps its
    text as it is. Documents of which nothing is taken are left out."""
    plan = _plan(documents, text, weights, share, most, seed).where("taken > 0").groupBy("doc_id", "mark").agg(
        F.first("size").alias("size"), F.first("pieces").alias("pieces"))  # repeated rows have one plan
    given = documents.withColumn(text, F.struct(F.col(text).alias("body"), _mark(text).alias("mark")))
    same = F.col("given.doc_id").eqNullSafe(F.col("plan.doc_id")) & (F.col(f"given.{text}.mark") == F.col("plan.mark"))
    copies = F.explode(F.sequence(F.lit(1), F.array_max(F.transform("plan.pieces", lambda p: p["times"])).cast("int"))).alias("copy")
    rows = given.alias("given").join(plan.alias("plan"), same).select(F.struct("given.*").alias("row"), "plan.size", "plan.pieces", copies)
    rows = rows.withColumn("pieces", F.filter("pieces", lambda p: p["times"] >= F.col("copy")))
    kept = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    body = F.col(f"row.{text}.body")
    words = F.regexp_extract_all(body, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("pieces", lambda p: F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")))), "")
    rows = rows.withColumn("body", F.when(kept == F.col("size"), body).otherwise(cut))
    new = {text.lower(): F.col("body")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("body").cast(documents.schema["n_chars"].dataType)
    return rows.select(*[new.get(c.lower(), F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
