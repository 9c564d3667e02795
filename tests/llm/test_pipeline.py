"""The corpus pipeline over made-up documents with columns of awkward names."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from carepulse.llm.token_files import PieceEncoder

COLUMNS = "doc_id long, text string, lang string, id long, text_hash string, `_before` int, `meta.url` string, `_others` string, score int, n int"


def _folder(spark, root, docs):
    folder = tempfile.mkdtemp(dir=root)
    labels = [(i, int(i % 5 > 0), 0) for i in range(200)]
    tables = {
        "documents": spark.createDataFrame(docs, COLUMNS),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q", "one two three four five six seven eight nine ten eleven")], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_documents_keep_their_columns(spark, scratch_root):
    draw, rows = random.Random(2), []
    for i in range(200):
        words = ["same"] * 50 if i % 5 == 0 else ["".join(draw.choice("abcdefg") for _ in range(5)) for _ in range(50)]
        rows.append((i, " ".join(words), "en" if i % 2 else "de", 7, "h", 1, f"u{i}", "o", 3, 4))
    odd = [(None, None, None, None, None, None, None, None, None, None), (300, "", "en", 1, "", 1, "", "", 1, 1)]
    copies = [(400 + i, rows[1][1], *rows[1][2:]) for i in range(3)]
    leaked = (500, rows[2][1] + " one two three four five six seven eight nine ten", *rows[2][2:])
    out = corpus_pipeline.run(spark, _folder(spark, scratch_root, [*rows, *rows[:9], *odd, *odd, *copies, leaked]))
    assert out.columns == ["doc_id", "text", "lang", "id", "text_hash", "_before", "meta.url", "_others", "score", "n", "shard", "slot"]
    kept = {r["doc_id"]: r for r in out.collect()}
    good = {i for i in range(200) if i % 5}
    assert good - {2} <= set(kept) and not {400, 401, 402, 500} & set(kept)
    assert all((kept[i]["text"], kept[i]["meta.url"], kept[i]["id"], kept[i]["score"]) == (rows[i][1], f"u{i}", 7, 3) for i in good - {2})


def test_an_empty_corpus(spark, scratch_root):
    assert corpus_pipeline.run(spark, _folder(spark, scratch_root, [])).count() == 0


def test_long_pieces_are_not_remembered(monkeypatch):
    """Text without spaces would fill the memory."""
    encoder = PieceEncoder.__new__(PieceEncoder)
    monkeypatch.setattr(encoder, "_run", lambda letters: letters.encode(), raising=False)
    for piece in ("word", "x" * 1_000_000):
        assert encoder[piece] == ("Ġ" + piece).encode()
    assert list(encoder) == ["word"]
