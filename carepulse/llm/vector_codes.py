"""Vector code compression: every part of a vector becomes the number of a codebook entry.

Finding the nearest entry of every part again and again is what costs.  So each part keeps,
from one round to the next, its ``b`` closest entries with a lower bound of each distance,
in order, and one outer bound for all other entries.  When the entries move, the bounds
shrink by as much.  A part whose own entry is nearer than all its bounds keeps it; where the
bounds leave it open, distances are compared as exact whole numbers: first to the entries
held, then, if the outer bound doesn't settle it, to all.  ``b`` adapts after each round to
how many entries were needed.

Bounds only save work; codes are always those of the nearest entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from carepulse.llm.integer_vectors import rows_as_binary, rows_from_binary, scaled_down, summed, usable
from carepulse.llm.storage import stored

#: Vectors compared at a time, and the share of parts whose needs ``b`` must cover.
BLOCK, COVERED = 1024, 0.99


class Bounds(NamedTuple):
    """What is known of each part, one row per part: its own entry comes first in ``near``."""

    near: np.ndarray  # numbers of the closest entries
    low: np.ndarray  # lower bounds of their distances
    outer: np.ndarray  # lower bound of the distance to every other entry


def _down(x: np.ndarray) -> np.ndarray:
    """The next smaller short number: rounding must not raise a lower bound."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _closest(distances: np.ndarray, b: int) -> Bounds:
    """Bounds from the exact squared distances to all entries; ties go to the smaller number."""
    order = np.argsort(distances, axis=1, kind="stable")
    ranked = np.sqrt(np.take_along_axis(distances, order[:, : b + 1], 1).astype(float))
    outer = ranked[:, b] if distances.shape[1] > b else np.full(len(distances), np.inf)
    return Bounds(order[:, :b], _down(ranked[:, :b]), _down(outer))


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each part to its own row of entries, or to the same for all."""
    return ((parts[:, None, :] - entries) ** 2).sum(-1)


def moved_bounds(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds) -> tuple[Bounds, np.ndarray]:
    """The nearest entries after they moved by ``moved``, and how many held entries each part needed.

    A part that needed the distances to all entries counts one more than it holds.
    """
    b = old.near.shape[1]
    near, low, outer = old.near.copy(), _down(old.low - moved[old.near]), _down(old.outer - moved.max())
    exact = ((parts - entries[near[:, 0]]) ** 2).sum(1)
    low[:, 0] = _down(np.sqrt(exact.astype(float)))
    own = np.sqrt(exact.astype(float))
    needed = np.where(low[:, 1:] <= own[:, None], np.arange(2, b + 1), 1).max(1, initial=1)
    open_ = np.flatnonzero(needed > 1)
    if len(open_):
        held = near[open_]
        squares = _squares(parts[open_], entries[held])
        order = np.lexsort((held, squares), axis=1)
        near[open_], squares = np.take_along_axis(held, order, 1), np.take_along_axis(squares, order, 1)
        low[open_], own[open_] = _down(np.sqrt(squares.astype(float))), np.sqrt(squares[:, 0].astype(float))
    beyond = np.flatnonzero(outer <= own)
    if len(beyond):
        near[beyond], low[beyond], outer[beyond] = _closest(_squares(parts[beyond], entries[None]), b)
        needed[beyond] = b + 1
    order = np.argsort(low[:, 1:], axis=1, kind="stable") + 1
    near[:, 1:], low[:, 1:] = np.take_along_axis(near, order, 1), np.take_along_axis(low, order, 1)
    return Bounds(near, low, outer), needed


def fewer(bounds: Bounds, b: int) -> Bounds:
    """Keeps the ``b`` closest entries; the outer bound then covers the others too."""
    if bounds.near.shape[1] <= b:
        return bounds
    return Bounds(bounds.near[:, :b], bounds.low[:, :b], np.minimum(bounds.outer, bounds.low[:, b:].min(1)))


def _cut(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as ``parts`` equal parts; zeros fill up the last one, which changes no distance."""
    width = -(-values.shape[1] // parts)
    return np.pad(values, ((0, 0), (0, parts * width - values.shape[1]))).reshape(len(values), parts, width)


_STATE = ["cut", "near", "low", "outer", "needed"]


def _state_columns(row: pa.Array, cut: np.ndarray, each: list[Bounds], needed: np.ndarray) -> pa.RecordBatch:
    stacked = [np.stack(x, 1) for x in zip(*each, strict=True)]
    arrays = [cut, stacked[0].astype(np.uint16), stacked[1].astype(np.float32), stacked[2].astype(np.float32), needed.astype(np.uint16)]
    return pa.RecordBatch.from_arrays([row, *map(rows_as_binary, arrays)], ["row", *_STATE])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Compresses vectors to ``parts`` codes each.

    ``vectors`` has ``vec_id``, ``embedding`` and any further columns.  Components count as
    ``floor(scale * x)``.  Rows whose vector is null, empty, or holds null or non-finite
    components are left out, as are those whose length isn't the most frequent one.  The
    codebook of a part starts as that part of the vectors with the ``entries`` smallest ids
    (null ids last; fewer vectors give fewer entries).  Each round assigns every part to its
    nearest entry and moves each entry to its parts' mean, rounded down; unused ones stay.

    Returns ``row`` (a struct of all columns but the vector), ``codes`` (array of int, one per
    part) and ``error`` (squared distances summed over the parts), and the codebooks as an
    array by part, entry and component.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c.lower() != "embedding"]
    vectors = vectors.where(usable("embedding") & (F.size("embedding") > 0))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("embedding") == (lengths["length"] if lengths else 0))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()["embedding"]
    vectors = vectors.select(F.struct(*others).alias("row"), "embedding")
    row = vectors.schema["row"]
    coded = StructType([row, StructField("codes", ArrayType(IntegerType())), StructField("error", LongType())])
    if not len(first):
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((parts, 0, 1), np.int64)
    books = _cut(scaled_down(first.combine_chunks(), scale), parts).transpose(1, 0, 2).copy()
    _, count, width = books.shape
    schema = StructType([row, *[StructField(c, BinaryType()) for c in _STATE]])
    b = max(1, count // 4)

    def begin(batches: Iterator[pa.RecordBatch], b: int = b) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            cut = _cut(scaled_down(batch.column("embedding"), scale), parts)
            each = [_closest(_squares(cut[:, p], books[p][None]), b) for p in range(parts)]
            yield _state_columns(batch.column("row"), cut, each, np.zeros((len(cut), parts)))

    state = stored(vectors.mapInArrow(begin, schema), "code-bounds")
    for _ in range(rounds):

        def sums(whole: pa.RecordBatch, b: int = b) -> np.ndarray:
            """Per entry its parts' sums and number, then how many parts needed how many entries."""
            out, needs = np.zeros((parts * count, width + 1), np.int64), np.zeros(b + 2, np.int64)
            for batch in _slices([whole]):
                cut = rows_from_binary(batch.column("cut"), np.int64, parts, width)
                own = rows_from_binary(batch.column("near"), np.uint16, parts, -1)[:, :, 0] + np.arange(parts) * count
                np.add.at(out, own.ravel(), np.c_[cut.reshape(-1, width), np.ones(own.size, np.int64)])
                needs += np.bincount(rows_from_binary(batch.column("needed"), np.uint16, parts).ravel(), minlength=b + 2)
            return np.r_[out.ravel(), needs]

        total = summed(state, sums, parts * count * (width + 1) + b + 2)
        needs, total = total[-b - 2 :].astype(float), total[: -b - 2].reshape(parts, count, width + 1)
        used = total[:, :, -1] > 0
        new = books.copy()
        new[used] = (total[used][:, :-1] // total[used][:, -1:]).astype(np.int64)
        # a little more than the way gone, as rounding must not lower it
        moved = np.sqrt(((new - books) ** 2).sum(-1).astype(float)) * (1 + 1e-9)
        books = new
        held, needs[0] = b, 0  # zero: the part was compared with all entries to begin with
        if needs.any():
            b = max(1, count // 8, min(b, int(np.searchsorted(np.cumsum(needs), COVERED * needs.sum()))))

        def again(batches: Iterator[pa.RecordBatch], books: np.ndarray = books, moved: np.ndarray = moved, held: int = held, b: int = b) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                cut = rows_from_binary(batch.column("cut"), np.int64, parts, width)
                near, low = (rows_from_binary(batch.column(c), t, parts, held) for c, t in (("near", np.uint16), ("low", np.float32)))
                outer = rows_from_binary(batch.column("outer"), np.float32, parts)
                found = [moved_bounds(cut[:, p], books[p], moved[p], fewer(Bounds(near[:, p].astype(np.int64), low[:, p], outer[:, p]), b)) for p in range(parts)]
                yield _state_columns(batch.column("row"), cut, [f[0] for f in found], np.stack([f[1] for f in found], 1))

        state = stored(state.mapInArrow(again, schema), "code-bounds", state)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            cut = rows_from_binary(batch.column("cut"), np.int64, parts, width)
            codes = rows_from_binary(batch.column("near"), np.uint16, parts, -1)[:, :, 0]
            error = ((cut - books[np.arange(parts), codes]) ** 2).sum((1, 2))
            offsets = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists, pa.array(error)], ["row", "codes", "error"])

    return state.mapInArrow(finish, coded), books
