"""Whole-column text helpers shared by the corpus operators.

Arrow hands a text column to a Python task as one run of UTF-8 bytes, so words
are found and hashed for a block of documents with a few numpy passes and
without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes hashed in one pass; longer texts are cut between words.
SEGMENT_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)


def word_bytes(separators: str) -> np.ndarray:
    """Marks, for each byte value, whether it belongs to a word."""
    marks = np.ones(256, dtype=bool)
    marks[list(separators.encode("latin-1"))] = False
    return marks


#: Words between ASCII white space.
SPACED = word_bytes(" \t\n\x0b\x0c\r")
#: Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = word_bytes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random64(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers for a seed."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = random64(256, 11)[_LOWER]
_STEP = 0x9E3779B97F4A7C17


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)])


_POWERS, _INVERSES = _powers(_STEP, SEGMENT_BYTES), _powers(pow(_STEP, -1, 1 << 64), SEGMENT_BYTES)


class Words(NamedTuple):
    """Words of a block of texts, in order: hash, index of the text, byte span."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts (one more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, marks: np.ndarray) -> Words:
    """Finds and hashes the words of each text, A-Z taken as a-z; null has none."""
    data, offsets = utf8(texts)
    n, at, parts = len(data), 0, []
    firsts = np.unique(offsets[:-1])
    while at < n:
        stop, powers, inverses = min(n, at + SEGMENT_BYTES), _POWERS, _INVERSES
        if stop < n:
            gaps = np.flatnonzero(~marks[data[at:stop]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:  # one word fills the segment: take all that follows with it
                stop = n
                powers, inverses = _powers(_STEP, n - at), _powers(pow(_STEP, -1, 1 << 64), n - at)
        inside = marks[data[at:stop]]
        new = firsts[np.searchsorted(firsts, at) : np.searchsorted(firsts, stop)] - at
        before = np.r_[False, inside[:-1]]
        before[new] = False
        after = np.r_[inside[1:], False]
        after[new[new > 0] - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data[at:stop]] * powers[: stop - at])]
        parts.append((mix64((sums[end] - sums[start]) * inverses[start]), start + at, end + at))
        at = stop
    if not parts:
        return Words(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    hashes, start, end = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, np.searchsorted(offsets, start, side="right") - 1, start, end)


def blocks(batch: pa.RecordBatch, text: str, max_bytes: int, max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into slices of at most ``max_rows`` rows and about ``max_bytes`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    at, total = 0, np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    while at < batch.num_rows:
        stop = int(np.searchsorted(total, total[at] + max_bytes, side="right")) - 1
        stop = min(max(stop, at + 1), at + max_rows, batch.num_rows)
        yield batch.slice(at, stop - at)
        at = stop


def add_text_columns(
    df: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.Array], list],
    text: str = "text",
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Adds columns that ``compute`` derives from a block of whole texts.

    ``compute`` gets the texts as an Arrow array and returns one array per
    field.  A computed column replaces an input column of the same name.
    """
    new = {f.name.lower() for f in fields}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in new]
    at = next(i for i, f in enumerate(df.schema) if f.name.lower() == text.lower())
    # Spark passes columns on by name, which fails for names with a dot
    numbered = df.toDF(*map(str, range(len(df.columns))))
    schema = StructType([numbered.schema[i] for i in keep] + [StructField(f"new{i}", f.dataType) for i, f in enumerate(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, str(at), max_bytes):
                kept = [part.column(i) for i in keep]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(at))]
                yield pa.RecordBatch.from_arrays(kept + made, names=schema.names)

    return numbered.mapInArrow(run, schema).toDF(*[df.columns[i] for i in keep], *[f.name for f in fields])
