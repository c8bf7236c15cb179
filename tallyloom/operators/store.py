"""Keyed stores kept as versioned Parquet tables, and the upsert that feeds them.

Plain Parquet has no MERGE, and overwriting a table that the same job reads
destroys it. A store is therefore a folder of immutable versions:

    <root>/data/v=<n>-<id>/   one complete snapshot per successful run
    <root>/commits/          one JSON record per committed version

A run writes its snapshot into a folder no one has used before, and only then
appends a commit record. Readers take the highest committed version, so a run
that fails part-way leaves the previous version current and readable. One
writer per store is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _read_records(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """Commit records, or None before the first commit. Any other read error is
    raised, so that a store that cannot be read never counts as empty."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_COMMIT_SCHEMA = "version BIGINT, dir STRING, rows BIGINT, mark BIGINT"


def upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keyed upsert: rows of ``updates`` replace rows of ``existing`` with the
    same key; all other existing rows stay unchanged.

    ``updates`` must be unique on the key. Each side is read once, through one
    full outer join on the key, so an expensive ``updates`` plan (a whole word
    count, say) is never computed twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in updates.columns if c not in keys]
    missing = [c for c in values if c not in existing.columns]
    if missing:
        raise ValueError(f"existing table lacks columns {missing}")
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in values], F.lit(True).alias("_u_hit"))
    e = existing.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in values])
    joined = e.join(u, on=keys, how="full_outer")
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    return joined.select(
        *keys,
        *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(f"_e_{c}")).alias(c) for c in values],
    )


class VersionedTable:
    """A keyed table stored as immutable, committed Parquet versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return _read_records(self.spark, _COMMIT_SCHEMA, f"{self.root}/commits")

    def latest(self) -> tuple[int, str] | None:
        """(version, folder) of the newest committed version, or None."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        return int(row[0]["version"]), row[0]["dir"]

    def version(self) -> int:
        """Newest committed version number; 0 for a store with none."""
        found = self.latest()
        return found[0] if found else 0

    def mark(self) -> int | None:
        """How far the newest version has read its input, as its job recorded it."""
        commits = self._commits()
        row = None if commits is None else commits.orderBy(F.col("version").desc()).select("mark").first()
        return row["mark"] if row else None

    def read(self) -> DataFrame:
        """The newest committed snapshot."""
        found = self.latest()
        if found is None:
            raise FileNotFoundError(f"store {self.root} has no committed version")
        return self.spark.read.parquet(f"{self.root}/data/{found[1]}")

    def read_version(self, version: int) -> DataFrame:
        commits = self._commits()
        rows = [] if commits is None else commits.where(F.col("version") == version).limit(1).collect()
        if not rows:
            raise FileNotFoundError(f"store {self.root} has no version {version}")
        return self.spark.read.parquet(f"{self.root}/data/{rows[0]['dir']}")

    def history(self) -> DataFrame:
        """Rows of every committed version, with its ``version`` first.

        One read per committed version: their number grows with runs, not data.
        """
        commits = self._commits()
        rows = [] if commits is None else commits.select("version", "dir").orderBy("version").collect()
        if not rows:
            raise FileNotFoundError(f"store {self.root} has no committed version")
        parts = [
            self.spark.read.parquet(f"{self.root}/data/{r['dir']}").select(F.lit(r["version"]).alias("version"), "*")
            for r in rows
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def commit(self, df: DataFrame, mark: int | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns its number.
        ``mark`` goes into the same commit record, so the two never disagree.

        The snapshot goes to a folder never used before, so nothing that a
        reader may be using is ever overwritten or deleted.
        """
        version = self.version() + 1
        folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{folder}")
        written = self.spark.read.parquet(f"{self.root}/data/{folder}")
        rows = written.count()
        record = self.spark.createDataFrame([(version, folder, rows, mark)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/commits")
        return version
