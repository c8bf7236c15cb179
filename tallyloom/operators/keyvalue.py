"""Key-value line operators: parse ``key=value`` lines, find malformed ones and
keep one value per key.

A line is split at every '=', each piece is trimmed of Unicode whitespace and
empty pieces are dropped; the key is the first piece left and the value the
second, later pieces are ignored. A line with fewer than two pieces is
malformed. There is no comment, quote or escape syntax: '# k=v' is the pair
('# k', 'v').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import kv_pieces


class MalformedLine(ValueError):
    """A key-value load met a line without both a key and a value."""


def parse_key_values(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``key`` and ``value``; both are null on a malformed line."""
    pieces = F.col("_pieces")
    well_formed = F.size(pieces) >= 2
    return (
        df.withColumn("_pieces", kv_pieces(line_col))
        .withColumn("key", F.when(well_formed, F.get(pieces, 0)))
        .withColumn("value", F.when(well_formed, F.get(pieces, 1)))
        .drop("_pieces")
    )


def is_malformed(line_col: str = "line") -> Column:
    """True for a line that cannot yield both a key and a value (null included)."""
    return F.coalesce(F.size(kv_pieces(line_col)) < 2, F.lit(True))


def malformed_reason(line_col: str = "line") -> Column:
    """Why a line is malformed, or null for a well-formed line.

    'blank': nothing left and no '=' (empty or whitespace only);
    'only_separators': nothing left but '=' occurs;
    'no_separator': one piece and no '=';
    'missing_half': one piece and '=' occurs ('k=', '=v').
    """
    line = F.col(line_col)
    n = F.size(kv_pieces(line_col))
    has_eq = F.coalesce(F.instr(line, "=") > 0, F.lit(False))
    return (
        F.when(line.isNull() | ((n == 0) & ~has_eq), F.lit("blank"))
        .when(n == 0, F.lit("only_separators"))
        .when((n == 1) & ~has_eq, F.lit("no_separator"))
        .when(n == 1, F.lit("missing_half"))
    )


def well_formed_pairs(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the well-formed lines, with ``key`` and ``value``."""
    return parse_key_values(df, line_col).where(F.col("key").isNotNull())


def latest_per_key(pairs: DataFrame, order: Sequence[str], by: Sequence[str] = ("key",)) -> DataFrame:
    """One row per key (within ``by``) holding the value of its latest line.

    ``order`` names columns that order lines uniquely; the greatest wins. The
    aggregate keeps a running maximum, so it is computed partially in every
    task and a key set on a large share of lines is not gathered in one place.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    return pairs.groupBy(*by).agg(F.max_by(F.col("value"), ordering).alias("value"))


def first_malformed(lines: DataFrame, order: Sequence[str], line_col: str = "line") -> list:
    """The earliest malformed line in ``order`` as a one-element list, or []."""
    bad = lines.where(is_malformed(line_col)).orderBy(*order).limit(1)
    return bad.collect()


def require_well_formed(lines: DataFrame, order: Sequence[str], line_col: str = "line", label: str = "input") -> None:
    """Raise ``MalformedLine`` naming the first malformed line, if there is one.

    The check runs eagerly over every line (a filter, then a top-1), so a load
    never writes anything when its input holds a malformed line.
    """
    bad = first_malformed(lines, order, line_col)
    if bad:
        row = bad[0].asDict()
        where = ", ".join(f"{c}={row[c]!r}" for c in order if c in row)
        raise MalformedLine(f"{label}: malformed line ({where}): {row.get(line_col)!r}")
