"""Tokenised corpora as Arrow files of equal-length sequences.

The corpus is one stream of token ids in ascending ``doc_id`` order, each document
followed by an end id.  Every file holds a stretch of that stream as fixed-size
lists: ``tokens`` and, marking what isn't padding, ``mask``.  All record batches of a
file but the last have the same number of sequences, so sequence ``i`` lies in batch
``i // BATCH_SEQUENCES`` and can be mapped into memory and used without copying or
decoding.  The Parquet table ``index`` beside the files says where each document is.

Files are written by the tasks through pyarrow's file systems (local and network
mounts, S3, GCS, HDFS).  A task that runs again writes a file of a new name; only files
in the index belong to the corpus.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carepulse.llm.text import blocks

BATCH_SEQUENCES = 256
#: Encoded pieces that a task remembers.
KNOWN_PIECES, LONGEST_KNOWN = 500_000, 40


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


#: Runs that byte-level tokenizers always part: Latin letters, marks, a lone line break.
_RUNS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[!-&(-/:-@\\[-`{-~]+|(?<=\\S)\n(?=\\S)")


class PieceEncoder(dict):
    """Encodes texts by a byte-level BPE tokenizer, each distinct piece between spaces once.

    Such tokenizers never join what a single space between two other characters
    parts.  Texts with other white space next to a space are encoded as a whole.
    So are texts with the string of an added token, which has an id of its own.  The dictionary has
    the ids of the short pieces met so far; a blank before a piece marks the first one of
    a text, which has no space before it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges, self.letters = self.tokenizer.model, _byte_letters()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype(self.code)

    def _whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, letters: str) -> bytes:
        return array(self.code, [t.id for t in self.merges.tokenize(letters)]).tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        if piece.isascii() and piece.isalpha():  # the usual case, without what follows
            return self._remember(piece, self._run("\u0120" + piece))
        word = piece.removeprefix(" ")
        first, space = (" ", "") if piece[:1] == " " else ("", " ")
        if not word or word.strip() != word:
            ids = None  # other white space beside the space: the text is encoded as a whole
        elif word.isalpha() and max(word) <= "\u024f":  # letters only are one run for the merges
            ids = self._run((space + word).encode().decode("latin-1").translate(self.letters))
        elif len(runs := _RUNS.findall(word)) > 1 and "".join(runs) == word:
            ids = self[first + runs[0]] + b"".join([self[" " + run] if run != "\n" else self._whole(run) for run in runs[1:]])
        else:
            ids = self._whole(space + word)
        return self._remember(piece, ids)

    def _remember(self, piece: str, ids: bytes | None) -> bytes | None:
        """Keeps short pieces, a bounded number of them; long ones hardly ever come again."""
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as integers of this encoder's type."""
        out = []
        for text in texts:
            if any(token in text for token in self.added):
                out.append(self._whole(text))
                continue
            pieces = text.split(" ")
            pieces[0] = " " + pieces[0]
            try:
                out.append(b"".join(map(self.__getitem__, pieces)))
            except TypeError:
                out.append(self._whole(text))
        return out


@cache
def _encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept while a Python worker lives."""
    return PieceEncoder(path)


class _Writer:
    """Appends ids to a file of sequences."""

    def __init__(self, root: str, name: str, length: int, kind: np.dtype) -> None:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        self.length, self.kind, self.rest, self.filled = length, kind, [], 0
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(f"{folder}/{name}")
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.rest.append(ids)
        self.filled += len(ids)
        if self.filled >= (size := BATCH_SEQUENCES * self.length * self.kind.itemsize):
            data = b"".join(self.rest)
            for at in range(0, len(data) - size + 1, size):
                self._write(data[at : at + size])
            self.rest = [data[len(data) - len(data) % size :]]
            self.filled = len(self.rest[0])

    def _write(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.kind)
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[: len(ids)] = ids
        columns = [padded, np.arange(len(padded)) < len(ids)]
        self.file.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.filled:
            self._write(b"".join(self.rest))
        self.file.close()
        self.sink.close()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, sequence_length: int = 2048) -> DataFrame:
    """Encodes whole ``text``s into token files under ``path`` and returns their index.

    The index has a row per document: ``doc_id``, ``file``, ``at`` (place of its first
    id in the file), ``start`` (ids of all documents before it) and ``n_tokens`` (with
    the end id).  Null texts count as empty.  Rows of the same ``doc_id`` lie side by
    side, null ids first.  ``tokenizer`` is the tokenizer's file, which every executor
    must see.
    """
    key = next(f for f in docs.schema if f.name.lower() == "doc_id")
    schema = StructType([StructField("doc_id", key.dataType)]).add("part", "integer").add("file", "string").add("at", "long").add("n_tokens", "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        end, name = np.array([end_id], encoder.type).tobytes(), f"tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer, at = _Writer(path, name, sequence_length, encoder.type), 0
        for whole in batches:
            for batch in blocks(whole, "text", 1 << 20):
                ids = [x + end for x in encoder([t or "" for t in batch.column("text").to_pylist()])]
                sizes = np.array([len(x) // encoder.type.itemsize for x in ids], np.int64)
                for x in ids:
                    writer.add(x)
                first = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                n = len(ids)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(first), pa.array(sizes)], [f.name for f in schema])
        writer.close()

    order = ["doc_id", F.xxhash64("text")]
    encoded = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, schema)
    encoded.write.parquet(f"{path}/encoded")
    encoded = docs.sparkSession.read.schema(schema).parquet(f"{path}/encoded")
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    index = encoded.join(F.broadcast(totals), "part").select("doc_id", "file", "at", (F.col("before") + F.col("at")).alias("start"), "n_tokens")
    index.write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a corpus of token files lies."""
    return spark.read.parquet(f"{path}/index")


class TokenFile:
    """Random access to the sequences and ids of one file."""

    def __init__(self, root: str, name: str) -> None:
        store, folder = fs.FileSystem.from_uri(root)
        local = isinstance(store, fs.LocalFileSystem)
        self.source = pa.memory_map(f"{folder}/{name}") if local else store.open_input_file(f"{folder}/{name}")
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("tokens").type.list_size
        self.open: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of the ``i``-th sequence."""
        batch = self.file.get_batch(i // BATCH_SEQUENCES)
        tokens, mask = (batch.column(c)[i % BATCH_SEQUENCES].values for c in ("tokens", "mask"))
        return tokens.to_numpy(), mask

    def ids(self, at: int, n: int) -> np.ndarray:
        """``n`` ids from place ``at`` of the file's stream."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while n > 0:
            if self.open[0] != at // size:
                self.open = (at // size, self.file.get_batch(at // size).column("tokens").flatten().to_numpy())
            parts.append(self.open[1][at % size : at % size + n])
            at, n = at + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def map_documents(spark: SparkSession, path: str, field: StructField, compute: Callable[[np.ndarray], object]) -> DataFrame:
    """Reads every document back from its file; adds what ``compute`` makes of its ids to the index."""
    index = read_index(spark, path)
    schema = StructType([*index.schema, field])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            made = []
            for own, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens")), strict=True):
                if own != name:
                    name, file = own, TokenFile(path, own)
                made.append(compute(file.ids(at, n)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made)], [f.name for f in schema])

    files = index.select("file").distinct().count()
    return index.repartition(max(1, files), "file").sortWithinPartitions("file", "at").mapInArrow(read, schema)
