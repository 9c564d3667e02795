"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Leaves the ``used`` columns and packs all others into one, ``_others``.

    Names that the operator gives to columns of its own, names with dots and repeated
    names do no harm then.  The returned function unpacks a result: the table's columns
    as they were, then those whose names it is given.
    """
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    at = {next(i for i, c in enumerate(df.columns) if c.lower() == name): name for name in used}
    others = [f"c{i}" for i in range(len(df.columns)) if i not in at] or [F.lit(0).alias("none")]
    packed = numbered.select(*[F.col(f"c{i}").alias(name) for i, name in at.items()], F.struct(*others).alias("_others"))

    def unpacked(result: DataFrame, *added: str) -> DataFrame:
        own = [F.col(at[i] if i in at else f"_others.c{i}").alias(f"c{i}") for i in range(len(df.columns))]
        return result.select(*own, *added).toDF(*df.columns, *added)

    return packed, unpacked
