"""Web archives (WARC) as a table of record chunks, written and read by Spark.

A payload longer than a chunk becomes several WARC segment records, so neither
the writer's output nor the reader ever holds a whole oversized record: the
archive is read as rows of (record, chunk number, chunk), and the digest of a
segmented payload is carried from chunk to chunk.

Each archive has an id of its own, which stands in the first header line of
every record. The reader splits the files at that line, which no payload can
hold, as the id is drawn when the archive is written.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 18  # at most 1 MiB of UTF-8
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 50_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _first_line(archive_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> str:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``)
    to the new ``folder``; returns the archive's id.

    The payload is the HTML in UTF-8, a null one is empty. Of pages with equal
    payloads of at least 100 bytes, the one with the smallest id is a response
    and the others are revisits that refer to it and hold no payload.

    A page without an id is always a response. Rows that repeat an id become a
    record each, and none of them refers to another.
    """
    archive_id = str(uuid.uuid4())
    payload = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha2(payload.cast("binary"), 256).alias("digest"))
    long = digested.where(F.octet_length(payload) >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    copied = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = long.join(copied, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    body = F.when(F.col("refers_to").isNull(), payload).otherwise("")
    n_chunks = F.greatest(F.ceil(F.length(body) / CHUNK_CHARS), F.lit(1)).cast("int")
    records = digested.join(revisits, ["page_id", "digest"], "left").withColumn("record", F.monotonically_increasing_id()).select(
        "record", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "refers_to", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        F.octet_length(payload).alias("bytes"), "digest",
        body.alias("body"), n_chunks.alias("n_chunks"), F.explode(F.sequence(F.lit(1), n_chunks)).alias("chunk"))

    first, more = F.col("chunk") == 1, F.col("n_chunks") > 1
    part = F.when(more, F.substring("body", (F.col("chunk") - 1) * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS))).otherwise(F.col("body"))
    block = F.concat(F.when(first, _HTTP).otherwise(""), part)
    name = F.concat(F.lit(f"<urn:uuid:{archive_id}:"), F.col("page_id"), F.lit(":"), F.col("chunk").cast("string"), F.lit(">"))

    def line(header: str, value: Column | str) -> Column:
        return F.concat(F.lit(header + ": "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    head = F.concat(
        line("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", name),
        line("WARC-Date", captured),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        line("X-Record-Number", F.col("record").cast("string")),
        F.when(F.col("refers_to").isNotNull(), F.concat(
            line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            line("WARC-Refers-To", F.concat(F.lit(f"<urn:uuid:{archive_id}:"), F.col("refers_to").cast("string"), F.lit(":1>"))))).otherwise(""),
        F.when(more, line("WARC-Segment-Number", F.col("chunk").cast("string"))).otherwise(""),
        F.when(~first, line("WARC-Segment-Origin-ID", F.concat(
            F.lit(f"<urn:uuid:{archive_id}:"), F.col("page_id"), F.lit(":1>")))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")))
    value = F.concat(F.lit(_first_line(archive_id)), head, F.lit("\r\n"), block, F.lit("\r\n"))
    records.select(value.alias("value"), more.alias("segmented")).write.partitionBy("segmented").option(
        "lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    return archive_id


def read_chunks(spark: SparkSession, folder: str, archive_id: str) -> DataFrame:
    """The archive as chunk rows: ``record``, which the chunks of one record
    share, ``page_id``, ``chunk`` (from 1), ``segmented``,
    ``record_type``, ``refers_to``, ``stated_bytes``, ``stated_digest``, ``url``
    and ``payload``, the chunk's part of the payload."""
    rows = spark.read.option("lineSep", _first_line(archive_id)).text(folder).where("value <> ''")
    # An archive without records has no files, and so no folder that names this column.
    segmented = F.col("segmented").cast("boolean") if "segmented" in rows.columns else F.lit(False)
    rows = rows.withColumn("segmented", segmented)
    split = rows.withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
    # What follows the headers, without the two line ends that close a record.
    block = F.substring("value", F.length("head") + 5, F.length("value") - F.length("head") - 8)

    def header(name: str, pattern: str) -> Column:
        return F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)

    return split.select(
        header("X-Record-Number", r"(\d+)").cast("long").alias("record"),
        F.nullif(header("WARC-Record-ID", r"<[^>]*:(-?\d+):\d+>"), F.lit("")).cast("long").alias("page_id"),
        header("WARC-Record-ID", r"<[^>]*:(\d+)>").cast("int").alias("chunk"), "segmented",
        header("WARC-Type", r"(\w+)").alias("record_type"),
        F.nullif(header("WARC-Refers-To", r"<[^>]*:(-?\d+):1>"), F.lit("")).cast("long").alias("refers_to"),
        header("X-Payload-Length", r"(\d+)").cast("long").alias("stated_bytes"),
        header("WARC-Payload-Digest", r"sha256:(\w+)").alias("stated_digest"),
        header("WARC-Target-URI", r"([^\r\n]*)").alias("url"), block.alias("block")).select(
        "record", "page_id", "chunk", "segmented", "record_type", "refers_to", "stated_bytes", "stated_digest", "url",
        F.when(F.col("record_type") == "continuation", F.col("block")).otherwise(
            F.substring("block", F.lit(len(_HTTP) + 1), F.length("block"))).alias("payload"))


def _digest_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from its chunks in order; holds one chunk at a time."""
    now, size, digest = None, 0, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"record": pa.array([now], pa.int64()), "payload_bytes": pa.array([size], pa.int64()),
                                           "payload_digest": pa.array([digest.hexdigest()])})

    for batch in batches:
        for record, chunk in zip(batch.column(0), batch.column(1), strict=True):
            if record.as_py() != now:
                if now is not None:
                    yield done()
                now, size, digest = record.as_py(), 0, hashlib.sha256()
            data = chunk.as_buffer()
            size += data.size
            digest.update(data)
    if now is not None:
        yield done()


def read_records(spark: SparkSession, folder: str, archive_id: str) -> DataFrame:
    """(``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url``, ``intact``) of every record of an archive.

    Size and digest are those of the payload as read; a revisit states those of
    the response it refers to. ``intact``: they are what the record states.
    """
    chunks = read_chunks(spark, folder, archive_id)
    known = ["page_id", "record_type", "refers_to", "url", "stated_bytes", "stated_digest"]
    revisit = F.col("record_type") == "revisit"
    whole = chunks.where("not segmented").select(
        *known, F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha2(F.col("payload").cast("binary"), 256)).alias("payload_digest"))
    segments = chunks.where("segmented")
    digested = segments.select("record", "chunk", "payload").repartition("record").sortWithinPartitions("record", "chunk").select(
        "record", F.col("payload").cast("binary")).mapInArrow(_digest_segments, "record long, payload_bytes long, payload_digest string")
    long = segments.where("chunk = 1").select("record", *known).join(digested, "record").drop("record")
    return whole.unionByName(long).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url",
        ((F.col("payload_bytes") == F.col("stated_bytes")) & (F.col("payload_digest") == F.col("stated_digest"))).alias("intact"))
