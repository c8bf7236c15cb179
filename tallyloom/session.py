"""Session settings, the shared work folder and partition-shaping helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming counts keep one state entry per word; RocksDB keeps that state
    # off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

def build_session(master: str | None = None, app_name: str = "tallyloom", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for store versions, stream checkpoints and lineage cuts.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). A session
    without one uses a folder in its warehouse, which all executors share too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tallyloom-work")
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the work folder, so that later steps never compute it again."""
    work_root(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work folder, for one run of one job."""
    return f"{work_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a ``with`` block, such as the start of a stream, which
    keeps those it was started with. The former ones come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


SPREAD_SETTING = "spark.tallyloom.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan out over as many partitions as the setting
    ``spark.tallyloom.inputPartitions`` names, before heavy work on each row.

    Unset by default, which leaves the scan as it is. It helps where a table has
    fewer row groups than the cluster has cores; elsewhere it only costs a shuffle.
    """
    partitions = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(partitions)) if partitions else df
