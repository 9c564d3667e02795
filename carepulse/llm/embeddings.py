"""Near-duplicate embeddings: spherical k-means cells, compared block by block.

1. Equal vectors are taken together.
2. Spherical k-means, fitted on a bounded sample, gives every vector to the cell of its
   nearest centre.  Two similar vectors lie at most ``sqrt(2 - 2 * similarity)`` apart, so
   if a border parts them, one lies within half of that from it.  Vectors that near to the
   border of another cell visit that cell too, and no pair is lost.
3. Within a cell, cosines are matrix products of the vectors at home there with all that
   are there; double precision decides.  Cells too large for a task are cut into blocks that meet
   two by two, some of the blocks at a time, so that the disk space for shuffled copies grows
   with the vectors only.  Where cells would take more copies than blocks alone, there is one
   cell.  Tasks return the number of links of each vector and links enough to connect
   what is connected.

Null vectors, vectors with null or non-finite parts, and zero vectors link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.groups import in_blocks, starts, whole_groups
from carepulse.llm.storage import stored
from carepulse.operators.sized_join import join_narrow

#: Numbers that a block of vectors holds, and cosines computed at a time.
BLOCK_NUMBERS, COSINES = 2**21, 2**21
#: Vectors per cell on average, the most cells, and sampled vectors per cell for the fit.
CELL_VECTORS, MOST_CELLS, SAMPLED = 4096, 8192, 20
#: Copies of a vector that are shuffled at a time, on average.
ROUND_COPIES = 2
_LINKS = "a long, b long, links long"


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors as rows of length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x /= np.abs(x).max(1)[:, None]  # squares of very large or small numbers would leave the range
    return x / np.linalg.norm(x, axis=1)[:, None]


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: centres of length 1; cells left empty keep their centre."""
    centres = vectors[np.random.default_rng(1).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for at in range(0, len(vectors), 1024):
            some = vectors[at : at + 1024]
            np.add.at(sums, (some @ centres.T).argmax(1), some)
        length = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def nearby_cells(vectors: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and a matrix that marks the cells it lives in or visits."""
    near = vectors @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 1e-18))
    there = near[np.arange(len(near)), home][:, None] - near <= margin * apart
    there[np.arange(len(near)), home] = True
    return home, there


def worthwhile_cells(sample: np.ndarray, centres: np.ndarray, margin: float, total: int, block: int) -> tuple[np.ndarray, float]:
    """The centres, or only one if their cells part too little; and how many copies of a vector they take.

    A vector is copied to each cell it visits, and there to each block of the cell.
    Vectors without clusters visit most cells, so that one cell for all takes fewer copies.
    """
    if len(centres) > 1:
        visits = sum(nearby_cells(sample[at : at + 512], centres, margin)[1].sum(0) for at in range(0, len(sample), 512)) / len(sample)
        copies = float((visits * np.ceil(visits * total / block)).sum())
        if copies <= ceil(total / block):
            return centres, copies
    return centres[:1], ceil(total / block)


def _cells(centres: np.ndarray, margin: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each cell that a vector lives in or visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                home, there = nearby_cells(_unit(batch.column("embedding")), centres, margin)
                row, cell = np.nonzero(there)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(home) + 1)), pa.int32()), pa.array(cell, pa.int32()))
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), batch.column("node").take(take), batch.column("copies").take(take), batch.column("embedding").take(take), pa.array(home[row], pa.int32()), lists.take(take)],
                    ["cell", "node", "copies", "embedding", "home", "cells"],
                )

    return run


def join_groups(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of ``a[i]`` and ``b[i]``; ``least`` holds the smallest member of everyone's group."""
    while True:
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(least, high[apart], low[apart])
        while (least[least] != least).any():
            least[:] = least[least]


def links_between(x: np.ndarray, short: np.ndarray, rows: np.ndarray, others: np.ndarray | None, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of ``rows`` with ``others``, or among each other, a block at a time.

    Products of single precision (``short``) leave few pairs, which double precision decides.
    """
    within = others is None
    others = rows if others is None else others
    least, step = similarity - (x.shape[1] + 2) * 2e-7, max(1, COSINES // max(1, len(others)))
    right = short[others]
    for at in range(0, len(rows), step):
        some, to = rows[at : at + step], at if within else 0
        if to == len(others):
            return
        a, b = np.divmod(np.flatnonzero(short[some] @ right[to:].T >= least), len(others) - to)
        if within:
            a, b = a[b > a], b[b > a]
        a, b = some[a], others[b + to]
        near = np.concatenate([(x[a[i : i + 65536]] * x[b[i : i + 65536]]).sum(1) >= similarity for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        yield a[near], b[near]


def _compare(keys: list[str], similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within the parts of cells.

    A pair meets where one of the two is at home.  If that is so in two cells, it is
    compared in the smaller one only.
    """

    def linked(table: pa.Table, cell: int) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        x = _unit(table["embedding"].chunk(0))
        short = x.astype(np.float32)
        node, copies, home, side = (table[c].to_numpy() for c in ("node", "copies", "home", "side"))
        lists = table["cells"].chunk(0)
        visited, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(x)), np.diff(lists.offsets.to_numpy()))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        sides = [(i, j)] if i == j else [(i, j), (j, i)]
        count, least = np.zeros(len(x), np.int64), np.arange(len(x))
        for other in np.unique(home).tolist():
            ours, theirs = home == cell, home == other
            if other < cell:  # whoever visits the other cell is compared there
                ours[owner[visited == other]] = False
            for one, two in sides[:1] if other == cell else sides:
                rows, others = np.flatnonzero(ours & (side == one)), np.flatnonzero(theirs & (side == two))
                for a, b in links_between(x, short, rows, None if other == cell and one == two else others, similarity):
                    np.add.at(count, a, copies[b])
                    np.add.at(count, b, copies[a])
                    join_groups(least, a, b)
        counted, hung = np.flatnonzero(count), np.flatnonzero(least != np.arange(len(x)))
        yield pa.RecordBatch.from_arrays([pa.array(node[counted]), pa.nulls(len(counted), pa.int64()), pa.array(count[counted])], ["a", "b", "links"])
        yield pa.RecordBatch.from_arrays([pa.array(node[hung]), pa.array(node[least[hung]]), pa.nulls(len(hung), pa.int64())], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, keys):
            begin = starts(table, keys)
            for at, end in zip(begin, np.r_[begin[1:], len(table)], strict=True):
                if end - at > 1:
                    yield from linked(table.slice(at, end - at), int(table["cell"][int(at)].as_py()))

    return run


def _distinct_vectors(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, copies, embedding`` for every distinct vector; only repeated ones are shuffled."""
    repeated = stored(nodes.groupBy("node").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-vectors")
    alone = join_narrow(rows, repeated.select("node"), "node", "left_anti").select("node", F.lit(1).cast("long").alias("copies"), "embedding")
    several = join_narrow(rows, repeated.select("node"), "node", "left_semi").groupBy("node")
    return alone.unionByName(several.agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding")))


def border_margin(similarity: float) -> float:
    """How near to a border one of two similar vectors lies that it parts."""
    return sqrt(max(0.0, 2 - 2 * similarity)) / 2 + 1e-9


def embedding_groups(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``similarity``;
    ``component_id`` is the smallest ``vec_id`` that links reach, the own one included;
    ``kept`` marks the one representative that bears it.
    """
    value = F.col("embedding")
    usable = F.coalesce(
        (F.size(value) > 0)
        & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists(value, lambda v: v != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64(value)).alias("node"), "embedding")
    nodes = stored(rows.select("vec_id", "node", F.size("embedding").alias("length")), "vector-hashes")
    known = nodes.where("node is not null")
    total, shortest, longest = known.agg(F.count_distinct("node"), F.min("length"), F.max("length")).first()
    if shortest != longest:
        raise ValueError("embeddings of different lengths can't be compared")
    if not total:
        return nodes.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sets = _distinct_vectors(rows.where("node is not null").drop("vec_id"), known)
    cells = min(MOST_CELLS, ceil(total / CELL_VECTORS))
    share = ceil(min(1.0, SAMPLED * cells / total) * 1_000_000) if cells > 1 else 0
    sample = sets.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share) if share else sets.limit(1)
    sample = _unit(sample.select("embedding").toArrow()["embedding"].combine_chunks())
    margin, block = border_margin(similarity), max(1024, BLOCK_NUMBERS // longest)
    centres, copies = worthwhile_cells(sample, fit_centres(sample, cells), margin, total, block)

    kind = sets.schema["embedding"].dataType.simpleString()
    schema = f"cell int, node long, copies long, embedding {kind}, home int, cells array<int>"
    placed = sets.mapInArrow(_cells(centres, margin), schema)
    placed = in_blocks(placed, "cell", "node", block)
    placed = placed.withColumns({"i": F.col("part")[0], "j": F.col("part")[1]}).drop("part")
    keys = ["cell", "i", "j"]
    rounds = ceil(copies / ROUND_COPIES)
    found = None
    for turn in range(rounds):
        now = placed.where((F.col("cell") + F.col("i") + F.col("j")) % rounds == turn)
        links = now.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(keys, similarity), _LINKS)
        links = stored(links, "cosine-links")  # deletes what was shuffled for it
        found = found.unionByName(links) if found else links
    counts = found.where("links is not null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))

    several = known.groupBy("node").agg(F.count("*").alias("copies")).where("copies > 1")
    touched = several.join(counts, "node", "full").join(groups, "node", "full")
    touched = touched.select("node", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    touched = stored(touched, "linked-vectors")
    own = join_narrow(nodes.drop("length"), touched, "node", "left")
    least = stored(own.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id")), "vector-groups")
    out = join_narrow(own, least, "component", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
