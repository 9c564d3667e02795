"""Comparing the members of groups without listing their pairs.

Rows reach a task sorted by group, so a task sees whole groups one after the
other.  Groups larger than a task should hold are cut into blocks, and every two
blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.operators.sized_join import join_narrow


def in_blocks(df: DataFrame, group: str, member: str, size: int, weight: str | None = None) -> DataFrame:
    """Deals the rows of each group into parts in which every two rows meet.

    Groups of up to ``size`` rows are one part.  Larger ones are cut into blocks
    by a hash of ``member``; a part joins two blocks.  With ``weight``, the sum of that
    column counts instead of the rows.  Adds ``part`` (array of the
    two block numbers, equal for the pairs within a block) and ``side`` (the
    row's own block).
    """
    total = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(group).agg(F.ceil(total / size).cast("int").alias("_blocks"))
    large = stored(counts.where("_blocks > 1"), "large-groups")
    side = F.pmod(F.xxhash64(member), F.coalesce("_blocks", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)
    part = F.transform(others, lambda o: F.array(F.least(o, F.col("side")), F.greatest(o, F.col("side"))))
    dealt = join_narrow(df, large, group, "left").withColumn("side", side).withColumn("part", F.explode(part))
    return dealt.drop("_blocks")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Regroups batches sorted by ``keys`` into tables that cut no group.

    The flag tells whether the table's groups are whole.  A group of more than
    ``most`` rows comes in pieces with the flag off, so that memory stays bounded.
    """
    rest: list[pa.RecordBatch] = []  # rows of the group that is still open
    held, key, cut_up = 0, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        begins = [*starts(pa.Table.from_batches([batch]), keys).tolist(), batch.num_rows]
        head = begins[1] if [batch.column(k)[0] for k in keys] == key else 0
        if head:
            rest.append(batch.slice(0, head))
            held += head
        if head < batch.num_rows:
            last = begins[-2]
            between = [batch.slice(head, last - head)] if last > head else []
            if cut_up and rest:
                yield pa.Table.from_batches(rest), False
                rest = []
            if rest or between:
                yield pa.Table.from_batches(rest + between), True
            rest, held, cut_up = [batch.slice(last)], batch.num_rows - last, False
            key = [batch.column(k)[last] for k in keys]
        if most and held > most:
            yield pa.Table.from_batches(rest), False
            rest, held, cut_up = [], 0, True
    if rest:
        yield pa.Table.from_batches(rest), not cut_up


def starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of a sorted table begins."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``n`` members.

    ``near(i, rest)`` marks the members of ``rest`` that link with ``i``.  Members
    already reached are compared with those left only, so a group of near copies
    costs little more than its size.
    """
    rest, links = np.arange(n), []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = near(i, rest)
            found = rest[hit].tolist()
            links += [(i, j) for j in found]
            reached += found
            rest = rest[~hit]
    return links
