"""Joins whose small side is broadcast only after its size was checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a narrow table that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def join_narrow(df: DataFrame, narrow: DataFrame, on: str | Column | list[str], how: str) -> DataFrame:
    """Joins a table of a few numbers a row, sending it to all executors if it is small.

    The rows of ``narrow`` are counted first: up to ``BROADCAST_ROWS`` they are
    broadcast and ``df`` stays where it is; beyond that both sides are shuffled.
    """
    small = narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(narrow) if small else narrow, on, how)
