"""Continuous key-value loads: property files land whole, each well-formed
file is upserted into the key-value table, each malformed file is rejected.

Files are applied in arrival order. A file is atomic: a single malformed line
rejects the whole file, which then changes nothing; its malformed lines are
quarantined. The table is the starting store overlaid with the accepted
updates, so every micro-batch writes only what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.keyvalue import is_malformed
from tallyloom.operators.store import upsert
from tallyloom.plans.stores import loadable_lines
from tallyloom.streaming.batches import add_batch, latest_rows

LINE_ORDER = ("file_ts", "file_path", "line_no")
UPDATES = "key STRING, value STRING, file_ts TIMESTAMP, file_path STRING, line_no INT"
REJECTED = "file_path STRING, file_ts TIMESTAMP, line_no INT, line STRING"


def start_kv_upsert(
    lines: DataFrame, result_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each arriving well-formed property file; see module docs.

    ``lines`` is a stream of property-file lines in which every landed file
    holds whole property files. The file source checkpoint records which
    files are done; accepted updates go to ``<result_root>/updates`` and
    rejected files with their malformed lines to ``<result_root>/rejected``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, _ = loadable_lines(batch)
        order = F.struct(*LINE_ORDER)
        best = good.groupBy("key").agg(F.max_by(F.struct("value", *LINE_ORDER), order).alias("b"))
        updates = best.select("key", "b.value", "b.file_ts", "b.file_path", "b.line_no")
        rejected = batch.where(is_malformed()).select("file_path", "file_ts", "line_no", "line")
        add_batch(rejected, f"{result_root}/rejected", batch_id)
        add_batch(updates, f"{result_root}/updates", batch_id)

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def kv_table(spark: SparkSession, base: DataFrame, result_root: str) -> DataFrame:
    """The key-value table after every batch so far: ``base`` (key, value)
    with each key's latest accepted value applied."""
    latest = latest_rows(spark, f"{result_root}/updates", UPDATES, ["key"], LINE_ORDER)
    return upsert(base.select("key", "value"), latest.select("key", "value"), "key")


def rejected_lines(spark: SparkSession, result_root: str) -> DataFrame:
    """Malformed lines of every rejected file so far."""
    return latest_rows(spark, f"{result_root}/rejected", REJECTED, ["file_path", "line_no", "line"])
