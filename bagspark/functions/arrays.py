"""Array expressions for score vectors and feature arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(scores: str | Column) -> Column:
    """0-based position of the largest element; the first wins a tie."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def top_two_positions(scores: str | Column) -> Column:
    """Struct (first, second): positions ranked 1 and 2 by score, ties to the lower position."""
    ranked = F.array_sort(F.transform(_col(scores), lambda s, i: F.struct((-s).alias("neg"), i.alias("pos"))))
    return F.struct(ranked[0]["pos"].alias("first"), ranked[1]["pos"].alias("second"))


def expand_array(df, column: str, names: Sequence[str], keep: Sequence[str] = ()):
    """Spread an array column into one column per name; short arrays give nulls."""
    c = F.col(column)
    return df.select(*keep, *[F.try_element_at(c, F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def fuse(vector: str | Column, *attributes: str | Column) -> Column:
    """Append scalar attributes (as doubles) to a numeric array."""
    v = F.transform(_col(vector), lambda x: x.cast("double"))
    return F.concat(v, F.array(*[_col(a).cast("double") for a in attributes]))
