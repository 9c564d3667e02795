"""Centroid clustering over blocks of near vectors.

1. A Hilbert curve through the main axes of the data puts vectors that are near each other
   in a row.  Vectors are written in this order, in blocks, each with its box: the least and
   the greatest value of every component.
2. In each round a task reads blocks.  The box tells which centroids can be the nearest one
   of some vector in it: the others are farther away than the one in the middle, wherever
   in the box a vector lies.  Only the remaining centroids are compared, with exact whole
   numbers.
3. Tasks send partial sums of the vectors of each centroid; the new centroids are all that
   the driver holds.

The order only decides how many centroids a block can leave out, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.integer_vectors import scaled_down, summed, usable
from carepulse.llm.storage import stored

#: Axes of the curve and bits of each; together they fit a long.
AXES, BITS = 9, 7
#: Vectors in a block, and about how many are sampled to find the main axes.
BLOCK, SAMPLED = 256, 8192


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of grid cells, given as rows of numbers below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)  # turn the lower half, mirror the upper one
            axis ^= swap
            x[0] ^= np.where(upper, low, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    mirrored = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        mirrored ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x ^ mirrored:
            place = place << 1 | axis >> bit & 1
    return place


def main_axes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The directions in which a sample spreads most, and its least and greatest value on each."""
    centred = sample - sample.mean(0)
    axes = np.linalg.svd(centred.T @ centred)[0][:, :AXES]
    along = sample @ axes
    return axes, along.min(0), along.max(0)


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that are nearest to some point of a box, ties included.

    One centroid is farther than another in the whole box if it is so in the corner that
    favours it most.
    """
    middle = ((2 * centroids - low - high) ** 2).sum(1).argmin()
    apart = centroids - centroids[middle]
    most = 2 * np.maximum(low * apart, high * apart).sum(1)
    return np.flatnonzero((centroids**2).sum(1) - (centroids[middle] ** 2).sum() <= most)


def nearest(values: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number in a tie, and the squared distance."""
    some = possible_centroids(low, high, centroids)
    best, distance = np.full(len(values), some[0]), ((values - centroids[some[0]]) ** 2).sum(1)
    for i in some[1:]:
        other = ((values - centroids[i]) ** 2).sum(1)
        closer = other < distance
        best[closer], distance[closer] = i, other[closer]
    return best, distance


def _ordered_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of vectors near each other: ``ids``, ``vectors``, and the box ``low``, ``high``."""
    total = vectors.count()
    sample = vectors.select("embedding").sample(min(1.0, SAMPLED / max(1, total)), seed=1).limit(2 * SAMPLED).toArrow()
    column = sample["embedding"].combine_chunks() if len(sample) else vectors.select("embedding").limit(1).toArrow()["embedding"].combine_chunks()
    axes, least, most = main_axes(scaled_down(column, scale).astype(float))
    schema = vectors.schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = scaled_down(batch.column("embedding"), scale) @ axes
            cells = np.clip((along - least) / np.maximum(most - least, 1e-9) * 2**BITS, 0, 2**BITS - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_place(cells, BITS))], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                values = scaled_down(batch.column("embedding"), scale)
                offsets = pa.array([0, len(values)], pa.int32())
                row = [pa.ListArray.from_arrays(offsets, batch.column("vec_id"))]
                row += [pa.array([x.tobytes()], pa.binary()) for x in (values, values.min(0), values.max(0))]
                yield pa.RecordBatch.from_arrays(row, ["ids", "vectors", "low", "high"])

    kind = schema["vec_id"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"vec_id {kind}, embedding {schema['embedding'].dataType.simpleString()}, place long")
    order = ["place", F.xxhash64("vec_id")]  # the hash parts equal vectors, however many there are
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    return placed.mapInArrow(pack, f"ids array<{kind}>, vectors binary, low binary, high binary")


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for i in range(batch.num_rows):
        low, high = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int64) for c in ("low", "high"))
        yield batch.column("ids")[i].values, np.frombuffer(batch.column("vectors")[i].as_buffer(), np.int64).reshape(-1, len(low)), low, high


def cluster_vectors(vectors: DataFrame, starts: DataFrame, rounds: int, scale: int, length: int) -> tuple[DataFrame, np.ndarray]:
    """Clusters the vectors of ``length`` components around moving centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; rows whose vector is null, of another
    length, or holds null or non-finite components are left out.  Components count as
    ``floor(scale * x)``.  The vectors of ``starts``, in its order, are the first centroids;
    each of ``rounds`` rounds moves every centroid to its vectors' mean, rounded down, and
    leaves one without vectors where it is.

    Returns ``vec_id, cluster, distance`` (squared) for each vector, repeated ids and null
    ids included, and the centroids, one a row.  Without any vector both are empty.
    """
    vectors = vectors.select("vec_id", "embedding").where(usable("embedding") & (F.size("embedding") == length))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long"
    first = starts.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((0, length), np.int64)
    centroids = scaled_down(first, scale)
    blocks = stored(_ordered_blocks(vectors, scale), "vector-blocks")
    count, width = len(centroids), length + 1
    for _ in range(rounds):

        def sums(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            out = np.zeros((count, width), np.int64)
            for _, values, low, high in _blocks(batch):
                np.add.at(out, nearest(values, low, high, centroids)[0], np.c_[values, np.ones(len(values), np.int64)])
            return out.ravel()

        total = summed(blocks, sums, count * width).reshape(count, width)
        used = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[used] = (total[used, :-1] // total[used, -1:]).astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, values, low, high in _blocks(batch):
                cluster, distance = nearest(values, low, high, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, schema), centroids
