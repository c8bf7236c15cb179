"""Results of streams that change rows they have returned before.

Each micro-batch adds the rows that it changed to a folder of its own. A batch that is
tried again adds the same rows once more, which readers do not notice, as they take one
row per key: that of the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(root)


def latest_rows(spark: SparkSession, root: str, schema: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row of ``schema`` per ``keys``: that of the newest batch, and within it the
    greatest in ``order``. Empty if nothing was written yet."""
    try:
        rows = spark.read.schema(f"{schema}, batch INT").parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    best = F.max_by(F.struct(*keys, *values), F.struct("batch", *order)).alias("latest")
    return rows.groupBy(*keys).agg(best).select("latest.*").select(*[c for c in rows.columns if c != "batch"])
