"""Credentials in texts, told from copied examples by who else holds them.

Fixed patterns find assignments, access keys and hex strings. A wider pattern
finds random-looking tokens, most of which are harmless. The hashes of all
these values are counted over the corpus: how many documents (repositories)
and how many sources (owners) hold them. A value that many owners hold, or a few
owners in many documents, is a copied example. A random token of one owner alone, or
of few in few documents, looks like a live credential and is reported as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpointed

# Kinds in the order in which spans with one start are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 12
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# At least 20 characters with a digit, a small and a capital letter.
TOKEN = "(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]+"
KINDS = ["assign", "access", "hex", "owned"]
AT_ONCE = 256  # matches of a text that are placed together
_SPANS = "array<struct<start: int, rank: int, end: int, value: bigint>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches with their positions in code points.

    The text between matches comes from ``split``; summing lengths gives the
    positions. Matches whose ``group`` is shorter than ``least`` are dropped.
    Lists grow by copying, so matches are placed in runs of AT_ONCE.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    texts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    parts = F.transform(texts, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["whole"]), F.lit(0)).alias("whole"),
        F.coalesce(F.length(p["value"]) >= least, F.lit(False)).alias("good"), F.xxhash64(p["value"]).alias("value")))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + part["whole"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["good"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def in_runs(all_parts: Column) -> Column:
        last = F.floor((F.size(all_parts) - 1) / AT_ONCE).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_parts, i * AT_ONCE + 1, F.lit(AT_ONCE)))

    def starts(runs: Column) -> Column:
        lengths = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, p: n + p["gap"] + p["whole"]))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))

    def place(runs: Column, first: Column) -> Column:
        def one(run: Column, i: Column) -> Column:
            start = F.struct(first[i].alias("at"), F.array().cast(_SPANS).alias("found"))
            return F.aggregate(run, start, step, lambda s: s["found"])

        return F.flatten(F.transform(runs, one))

    placed = _with(_with(parts, in_runs), lambda runs: _with(starts(runs), lambda first: place(runs, first)))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(_SPANS))


def _clear(spans: DataFrame) -> DataFrame:
    """``spans`` without the tokens that overlap another kind of span in the same document."""
    document, at, end = Window.partitionBy("id", "key"), F.col("span.start"), F.col("span.end")
    fixed = F.col("span.rank") < 4
    before = F.max(F.when(fixed, end)).over(document.orderBy(at).rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(fixed, at)).over(document.orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, 0))
    met = F.coalesce(before > at, F.lit(False)) | F.coalesce(after < end, F.lit(False))
    return spans.withColumn("met", met).where(fixed | ~F.col("met")).drop("met")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_credentials(documents: DataFrame, text: str = "text", owner: str = "source", most_owners: int = 2, most_documents: int = 20) -> DataFrame:
    """Spans of credentials in every document.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex`` (pattern matches),
    ``base_sha256`` (digest of the list of these), ``spans`` (all spans as
    kind:start:end, in code points) and ``n_live``, how many of them hold a
    value that one owner holds, or at most ``most_owners`` in at most
    ``most_documents`` documents. Random-looking tokens count as spans (kind
    ``owned``) only if they are such values and lie outside the others. A null text
    is empty; documents without an owner share one. Every row is a document of its
    own, also if its id is null or repeated.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = documents.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(_spans(body, ASSIGN, 1, 2, ASSIGN_LEAST), _spans(body, ACCESS, 2), _spans(body, HEX, 3)).alias("base"),
        _spans(body, TOKEN, 4).alias("tokens"))
    # Positions and hashes only; cut here so that the texts are searched once.
    # Rows with one key have the same id and spans, and so the same result.
    found = checkpointed(found.withColumn("key", F.xxhash64("doc_id", "base", "tokens")).withColumn("id", F.coalesce("doc_id", F.lit(0))))

    each = found.select("id", "key", "owner", F.explode(F.concat("base", "tokens")).alias("span"))
    each = checkpointed(_clear(each.groupBy("id", "key", "owner", "span").agg(F.count(F.lit(1)).alias("rows"))).withColumn("value", F.col("span.value")))
    # A document counts once for each value that it holds, and each task adds up the
    # documents of an owner, so that an example found everywhere costs few rows.
    holding = each.groupBy("value", "owner", "id", "key").agg(F.max("rows").alias("documents"))
    holders = holding.groupBy("value", "owner").agg(F.sum("documents").alias("documents")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))
    few = holders.where((F.col("owners") == 1) | (F.col("owners") <= most_owners) & (F.col("documents") <= most_documents)).select("value")
    live = each.join(few, "value").groupBy("id", "key").agg(F.collect_set("span").alias("live"))

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    alive = F.coalesce(F.col("live"), F.array().cast(_SPANS))
    everything = F.concat("base", F.filter(alive, lambda s: s["rank"] == 4))
    return found.join(live, ["id", "key"], "left").select(
        "doc_id", count(1).alias("n_assign"), count(2).alias("n_access"), count(3).alias("n_hex"),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(everything).alias("spans"),
        F.size(alive).cast("long").alias("n_live"))
