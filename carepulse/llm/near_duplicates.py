"""Near-duplicate documents by word shingles: MinHash signatures joined within a
Hamming distance, links confirmed on the full shingle sets.

1. A document's set is its distinct runs of ``shingle_words`` words.  Equal sets
   are taken together, so a thousand copies cost as much as one.
2. A set's signature has ``SYMBOLS`` 8-bit MinHash symbols, cut into chunks.  Two
   signatures that differ in fewer than twice as many symbols as there are chunks
   have, by the pigeonhole principle, a chunk with one difference at most.  Each
   chunk is therefore looked up once with each of its symbols left out, which finds
   every pair within that distance.  The chunks are as wide as the similarity asks:
   a pair at the threshold goes beyond the distance in less than one case of a
   thousand.
3. Sets joined by chains of such pairs are compared in full, and the links with
   enough similarity form the final groups.

Documents without words or text link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from carepulse.llm.columns import set_aside
from carepulse.llm.components import connected_components
from carepulse.llm.groups import in_blocks, spanning_links, starts, whole_groups
from carepulse.llm.storage import stored
from carepulse.llm.text import SPACED, add_text_columns, find_words, mix64, random64
from carepulse.operators.sized_join import join_narrow

SYMBOLS = 60
#: Sets of one group, and shingles in them, that a task holds at a time.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2**22
BLOCK_SIGNATURES = 8192

_ORDER = random64(16, 5)
_HASHES = random64(SYMBOLS, 7)
_TOP = random64(1, 9)[0]
#: Differing half-bytes in a byte.
_HALVES = np.array([(x > 15) + (x % 16 > 0) for x in range(256)], dtype=np.uint8)

SIGNATURE = [StructField("n_shingles", LongType()), StructField("set_hash", LongType()), StructField("signature", BinaryType())]
LINKS = StructType([StructField(c, LongType()) for c in ("a", "b", "bucket")])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 52-bit hashes: all sets in a row, and each set's length.

    A text of fewer than ``size`` words, but not none, has its whole word sequence
    as its one shingle.
    """
    words = find_words(texts, SPACED)
    counts = np.bincount(words.row, minlength=len(texts))
    first = np.cumsum(counts) - counts
    at = np.flatnonzero(words.row[: max(0, len(words.row) - size + 1)] == words.row[size - 1 :])
    hashes = sum(words.hash[at + j] * _ORDER[j] for j in range(size)) if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    lone = counts[short].astype(np.uint64)
    for j in range(size - 1):
        has = counts[short] > j
        lone[has] += words.hash[first[short[has]] + j] * _ORDER[j]
    rows = np.r_[words.row[at], short].astype(np.uint64)
    keys = np.unique((rows << np.uint64(52)) | (mix64(np.r_[hashes, lone]) >> np.uint64(12)))
    lengths = np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << 52) - 1), lengths


def _set_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each non-empty set."""
    full = lengths[lengths > 0]
    return mix64(np.add.reduceat(mix64(values), np.cumsum(full) - full)).view(np.int64) if len(full) else np.zeros(0, np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as binary values."""
    n, width = rows.shape
    offsets = np.arange(n + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Binary values of one length as the rows of a byte matrix."""
    chunks = [c for c in column.chunks if len(c)]
    return np.concatenate([np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) for c in chunks])


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Adds ``n_shingles``, ``set_hash`` and ``signature``; the last two are null without words."""

    def compute(texts: pa.Array) -> list:
        values, lengths = shingle_sets(texts, shingle_words)
        full = np.flatnonzero(lengths)
        begin = np.cumsum(lengths[full]) - lengths[full]
        symbols = np.zeros((len(full), SYMBOLS), np.uint8)
        for j in range(SYMBOLS if len(full) else 0):
            symbols[:, j] = (np.minimum.reduceat(values * _HASHES[j], begin) * _TOP) >> np.uint64(56)
        at = np.full(len(texts), -1)
        at[full] = np.arange(len(full))
        take = pa.array(at, mask=at < 0)
        return [lengths, pa.array(_set_hashes(values, lengths)).take(take), _binary(symbols).take(take)]

    return add_text_columns(docs, SIGNATURE, compute)


def chunk_width(similarity: float, missed: float = 1e-3) -> int:
    """The widest chunk for which a pair at ``similarity`` stays within the distance but for ``missed`` of the cases."""
    for width in (10, 6, 5, 4, 3):
        least = 2 * SYMBOLS // width
        far = sum(comb(SYMBOLS, d) * (1 - similarity) ** d * similarity ** (SYMBOLS - d) for d in range(least, SYMBOLS + 1))
        if far <= missed:
            return width
    return 2


def _bucket_keys(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``bucket, node, short`` for every chunk of a signature with one symbol left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                symbols = _matrix(pa.chunked_array([batch.column("signature")]))
                short = _binary((symbols[:, ::2] & 15) | (symbols[:, 1::2] << 4))
                for out in range(SYMBOLS):
                    chunk = out - out % width
                    key = np.full(len(symbols), out + 1, np.uint64)
                    for j in range(chunk, chunk + width):
                        if j != out:
                            key = (key << np.uint64(8) | symbols[:, j]) if width <= 7 else mix64(key + symbols[:, j])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("node"), short], ["bucket", "node", "short"])

    return run


def _close_signatures(keys: list[str], distance: int, most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links signatures of a bucket that differ in at most ``distance`` symbols.

    Buckets of more than ``most`` rows come back as rows with ``b`` null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, whole in whole_groups(batches, keys, most):
            if not whole:
                yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.nulls(len(table), pa.int64()), table["bucket"].combine_chunks()], schema=_ARROW)
                continue
            begin = starts(table, keys)
            size = np.diff(np.r_[begin, len(table)])
            shared = np.repeat(size > 1, size)
            if not shared.any():
                continue
            table, size = table.filter(pa.array(shared)), size[size > 1]
            begin = np.cumsum(size) - size
            node, short = table["node"].to_numpy(), _matrix(table["short"])
            first = np.repeat(begin, size)
            hit = _HALVES[short ^ short[first]].sum(1) <= distance
            far = np.add.reduceat(~hit, begin)
            plain = np.repeat(far == 0, size) & (np.arange(len(node)) != first)
            a, b = [node[first[plain]]], [node[plain]]
            for at, n in zip(begin[(far > 0) & (size > 2)].tolist(), size[(far > 0) & (size > 2)].tolist(), strict=True):
                own = short[at : at + n]
                links = spanning_links(n, lambda i, rest, own=own: _HALVES[own[rest] ^ own[i]].sum(1) <= distance)
                if links:
                    i, j = np.array(links).T
                    a.append(node[at + i])
                    b.append(node[at + j])
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.nulls(len(pairs), pa.int64())], schema=_ARROW)

    return run


_ARROW = pa.schema([(c, pa.int64()) for c in ("a", "b", "bucket")])


def candidate_links(sets: DataFrame, similarity: float, most: int = BLOCK_SIGNATURES) -> DataFrame:
    """Links ``a, b`` that connect all sets whose signatures lie within the distance.

    ``sets`` has one row for each distinct set: ``node`` and ``signature``.
    """
    width = chunk_width(similarity)
    distance = 2 * SYMBOLS // width - 1
    keyed = sets.mapInArrow(_bucket_keys(width), "bucket long, node long, short binary")
    found = keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_close_signatures(["bucket"], distance, most), LINKS)
    found = stored(found.distinct(), "close-signatures")
    large = found.where("b is null").select("bucket", F.col("a").alias("node"))
    links = found.where("b is not null").select("a", "b")
    if large.isEmpty():
        return links
    dealt = in_blocks(large, "bucket", "node", most).join(keyed.select("node", "short").distinct(), "node")
    dealt = dealt.select("bucket", "node", "short", F.col("part")[0].alias("i"), F.col("part")[1].alias("j"))
    keys = ["bucket", "i", "j"]
    more = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_close_signatures(keys, distance, None), LINKS)
    return links.unionByName(more.select("a", "b"))


def _similar_sets(keys: list[str], percent: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the sets of a group whose shared part is at least ``percent`` of their union."""

    def near_in(values: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(v) for v in values])
        ids = np.unique(np.concatenate(values), return_inverse=True)[1].astype(np.int32)
        begin = np.cumsum(sizes) - sizes
        held = {"rest": np.arange(len(values)), "ids": ids, "begin": begin}

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            if len(rest) < 0.7 * len(held["rest"]):
                held["rest"], size = rest, sizes[rest]
                held["begin"] = np.cumsum(size) - size
                held["ids"] = ids[np.repeat(begin[rest] - held["begin"], size) + np.arange(size.sum())]
            marks = np.zeros(ids.max() + 1, bool)
            marks[ids[begin[i] : begin[i] + sizes[i]]] = True
            shared = np.add.reduceat(marks[held["ids"]], held["begin"], dtype=np.int64)[np.searchsorted(held["rest"], rest)]
            return 100 * shared >= percent * (sizes[rest] + sizes[i] - shared)

        return near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, keys):
            node, packed = table["node"].to_numpy(), table["shingles"]
            begin = starts(table, keys)
            for at, end in zip(begin, np.r_[begin[1:], len(table)], strict=True):
                values = [np.frombuffer(x.as_buffer(), np.uint64) for x in packed.slice(at, end - at)]
                links = spanning_links(len(values), near_in(values)) if len(values) > 1 else []
                if links:
                    i, j = np.array(links).T
                    yield pa.RecordBatch.from_arrays([pa.array(node[at + i]), pa.array(node[at + j])], ["a", "b"])

    return run


def _grouped_rows(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_shingles, component, component_id``.

    ``component`` tells groups apart, also those whose ids are null or repeated; it is
    null for documents that are surely alone.
    """
    percent = round(100 * similarity, 6)
    docs = docs.select("doc_id", "text")
    rows = stored(signatures(docs, shingle_words).withColumn("text_hash", F.xxhash64("text")).drop("text"), "signatures")
    sets = rows.where("set_hash is not null").groupBy(F.col("set_hash").alias("node"))
    sets = stored(sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "sets")
    close = connected_components(candidate_links(sets.select("node", "signature"), similarity))
    close = stored(join_narrow(sets.select("node", "doc_id", "n_shingles"), close, "node", "inner"), "close-sets")

    def packed(texts: pa.Array) -> list:
        values, lengths = shingle_sets(texts, shingle_words)
        offsets = np.r_[0, np.cumsum(lengths)] * 8
        whole = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
        hashes = np.zeros(len(texts), np.int64)
        hashes[lengths > 0] = _set_hashes(values, lengths)
        return [hashes, whole.cast(pa.binary())]

    wanted = close.select(F.col("doc_id").alias("id")).distinct()
    texts = join_narrow(docs, wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    full = add_text_columns(texts, [StructField("node", LongType()), StructField("shingles", BinaryType())], packed).drop("text")
    full = full.join(close.select("node", "component"), "node").dropDuplicates(["node"])
    share = F.greatest(F.lit(1 / BLOCK_SETS), F.col("n_shingles") / BLOCK_SHINGLES)
    parts = in_blocks(close.select("node", "component", share.alias("share")), "component", "node", 1, "share")
    parts = parts.select("node", "component", F.col("part")[0].alias("i"), F.col("part")[1].alias("j"))
    keys = ["component", "i", "j"]
    dealt = full.drop("component").join(parts, "node").repartition(*keys).sortWithinPartitions(*keys)
    linked = connected_components(dealt.mapInArrow(_similar_sets(keys, percent), "a long, b long"))

    grouped = join_narrow(sets.select("node", "doc_id", "copies"), linked, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("copies > 1 or component != node or doc_id is null").select("component").distinct()
    several = stored(join_narrow(grouped, least, "component", "left_semi"), "several")
    names = several.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = stored(several.join(names, "component").select(F.col("node").alias("set_hash"), "component", "component_id"), "group-names")
    out = join_narrow(rows.drop("signature"), names, "set_hash", "left")
    return out.select("doc_id", "text_hash", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents link when their sets share at least ``similarity`` of their union.
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included; ``kept`` marks the document that bears it.  A null ``doc_id`` never
    names a group that has another id.
    """
    out = _grouped_rows(docs, shingle_words, similarity)
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keeps one document of each group, with all its columns; documents without words stay.

    Documents are told apart by id and text, so those without an id and those that
    share one are judged by their own texts.
    """
    docs, unpacked = set_aside(docs, "doc_id", "text")
    rows = stored(_grouped_rows(docs, shingle_words, similarity).where("component is not null"), "groups")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = rows.groupBy("component").agg(F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1").select("component", "first")
    judged = join_narrow(rows, stored(first, "first-of-group"), "component", "inner")
    judged = judged.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.first(own.eqNullSafe(F.col("first"))).alias("stays"), F.count("*").alias("n"))
    judged = stored(judged.where("not stays or n > 1"), "judged")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    kept = join_narrow(docs, judged.where("not stays"), same, "left_anti")
    again = judged.where("stays")
    if again.isEmpty():
        return unpacked(kept)
    once = join_narrow(kept, again, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return unpacked(join_narrow(kept, again, same, "left_anti").unionByName(once))
