"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["stream_events", "stop_lists", "prop_lines", "count_store", "prop_store", "run_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v.tolist())
    if type(v).__name__ == "Timestamp":
        return _norm(v.to_pydatetime())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    df.sparkSession.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    pdf = df.toPandas()
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=_key)[:5]
        missing = sorted(ws - gs, key=_key)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}; only in spark {extra}; only in duckdb {missing}"
        )


def rows_shuffled(df) -> int:
    """Runs ``df`` and returns how many rows its own plan (without the steps that
    were checkpointed before) sent through shuffles."""
    df.collect()

    def below(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(below(node.children().apply(i)) for i in range(node.children().size()))

    return below(df._jdf.queryExecution().executedPlan())
