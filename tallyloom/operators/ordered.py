"""Order-dependent operators that never gather one group into one task.

A window partitioned by a key puts every row of that key in a single task; a
key holding a third of all rows would then be a third of the job in one task.
Here each group is cut into slices, given by an expression over the row itself
that never falls along the order: a day, a whole second, a range of ids. A
window works within a slice, and what crosses from one slice to the next, the
last value or the number of rows, comes from a table with one row per slice.

Keys and slices must not be null. Columns named ``_slice`` and the like are
used on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, slice_by: Column, out: str = "previous"
) -> DataFrame:
    """Add ``out``: ``value`` on the previous row with the same keys in
    ``order`` (which must order rows uniquely within a key), or null."""
    sliced = df.withColumn("_slice", slice_by)
    rows = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = sliced.withColumn("_prev", F.lag(value).over(rows)).withColumn("_first", F.row_number().over(rows) == 1)
    last = sliced.groupBy(*keys, "_slice").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    slices = Window.partitionBy(*keys).orderBy("_slice")
    before = last.select(*keys, "_slice", F.lag("_last").over(slices).alias("_before"))
    joined = local.join(before, [*keys, "_slice"], "left")
    result = joined.withColumn(out, F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev")))
    return result.drop("_slice", "_prev", "_first", "_before")


def rank_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], slice_by: Column, out: str = "rank"
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group under
    ``order`` (ties in any order)."""
    sliced = df.withColumn("_slice", slice_by)
    sizes = sliced.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    rows = Window.partitionBy(*groups, "_slice").orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(rows)).join(offsets, [*groups, "_slice"])
    return local.withColumn(out, F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")


def total_before(df: DataFrame, groups: Sequence[str], at: str, value: str, slice_by: Column, out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group whose
    ``at`` (a whole number) is smaller, 0 if there are none."""
    sliced = df.withColumn("_slice", slice_by)
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*groups, "_slice").agg(F.sum(value).alias("_n")).select(
        *groups, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy(*groups, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(value).over(smaller), F.lit(0))).join(offsets, [*groups, "_slice"])
    return local.withColumn(out, F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")


def nearest_rank_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: for each name -> p, the
    smallest value with at least ``p`` of the group's values at or below it
    (rank ceil(p * n)). Null values are ignored.

    Equal values are counted first; the groups are cut at whole numbers.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_copies"))
    sliced = counts.withColumn("_slice", F.floor(value))
    sizes = sliced.groupBy(*groups, "_slice").agg(F.sum("_copies").alias("_n"))
    slices = Window.partitionBy(*groups).orderBy("_slice")
    offsets = sizes.select(
        *groups, "_slice", (F.sum("_n").over(slices) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"))
    within = Window.partitionBy(*groups, "_slice").orderBy(value)
    upto = sliced.withColumn("_upto", F.sum("_copies").over(within)).join(offsets, [*groups, "_slice"])
    reached = F.col("_offset") + F.col("_upto")
    return upto.groupBy(*groups).agg(*[
        F.min(F.when(reached >= F.greatest(F.ceil(F.lit(p) * F.col("_total")), F.lit(1)), F.col(value))).alias(name)
        for name, p in probs.items()])


def with_value_in_force(rows: DataFrame, changes: DataFrame, keys: Sequence[str], at: str, width: int) -> DataFrame:
    """``rows`` with the columns of the latest of ``changes`` that has the same
    keys and an ``at`` (a whole number) no greater than theirs, or nulls.

    ``changes`` hold one row per keys and ``at``; its ``at`` is not returned. Both
    are cut into slices of ``width``. Each change is copied into the slices up to
    the next one of its keys, so that a slice knows all it needs and a key with very
    many rows is spread over tasks. Rows with a null key have no change.
    """
    last = rows.agg(F.max(at)).first()[0]
    own = [c for c in changes.columns if c not in (*keys, at)]
    following = F.lead(at).over(Window.partitionBy(*keys).orderBy(at))
    until = F.least(F.coalesce(following, F.lit(last)), F.lit(last))
    copies = F.explode(F.sequence(F.floor(F.col(at) / width), F.floor(F.col("_until") / width)))
    known = changes.withColumn("_until", until).where(F.col(at) <= F.col("_until")).select(
        *keys, F.col(at).alias("_at"), F.struct(*own).alias("_value"), copies.alias("_slice"))
    both = rows.select("*", F.col(at).alias("_at"), F.floor(F.col(at) / width).alias("_slice"), F.lit(1).alias("_row")).unionByName(
        known, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_at", F.asc_nulls_first("_row")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_row = 1")
    return found.select(*rows.columns, "_value.*")


def sessions(rows: DataFrame, keys: Sequence[str], at: str, gap: int) -> DataFrame:
    """(keys, ``first``, ``last``, ``rows``): runs of rows in which each ``at`` (a
    whole number) follows the one before by less than ``gap``.

    Rows in the same stretch of length ``gap`` always belong together, so each task
    adds them up before the shuffle, and only stretches are put in order.
    """
    stretches = rows.groupBy(*keys, F.floor(F.col(at) / gap).alias("_stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy(*keys).orderBy("first")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True)).cast("int")
    numbered = stretches.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows")).drop("_session")
