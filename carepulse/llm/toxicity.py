"""Toxicity by compression distance.

Two zstandard dictionaries are made, one from ordinary text and one from toxic text.
A window of a few words that is toxic becomes shorter with the second.  Compressors
save hardly anything on single short words, so words are compressed as codes of eight
bytes: a known word saves most of its code, and unrelated words share nothing.

The ordinary dictionary holds the commonest words.  The toxic one has these too, so
that they cancel out, and the words typical of toxic texts.  What the windows of a text
save is turned into a probability by logistic regression on texts that took no part
in the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from carepulse.llm.labelled import labelled_texts
from carepulse.llm.storage import stored
from carepulse.llm.text import ALPHANUMERIC, add_text_columns, blocks, find_words, random64

WINDOW_WORDS = 12
COMMON_WORDS = 1000
TOXIC_WORDS = 1000
_FILLER = random64(WINDOW_WORDS, 13).tobytes()


@dataclass
class ToxicityModel:
    """Dictionary words as hashes, rarest first, and the weights of a text's savings."""

    common: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor for ordinary and one for toxic text."""
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, hash_log=14, chain_log=14, search_log=4, min_match=6, target_length=16,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        end = bytes(16)  # the last bytes of a dictionary aren't found
        words = (self.common, np.r_[self.toxic, self.common])
        kinds = [zstandard.ZstdCompressionDict(w.tobytes() + end, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for w in words]
        return [zstandard.ZstdCompressor(dict_data=d, compression_params=settings) for d in kinds]

    def savings(self, texts: pa.Array) -> np.ndarray:
        """For each text: the most a window saves, the mean of all windows, and their sum's logarithm."""
        words = find_words(texts, ALPHANUMERIC)
        codes, first = words.hash.tobytes(), np.searchsorted(words.row, np.arange(len(texts) + 1)).tolist()
        ordinary, toxic = (c.compress for c in self.compressors)
        out = np.zeros((len(texts), 3))
        for i, (at, end) in enumerate(zip(first, first[1:], strict=False)):
            begins = [*range(at, end - WINDOW_WORDS, WINDOW_WORDS), max(at, end - WINDOW_WORDS)] if end > at else []
            windows = [codes[8 * j : 8 * min(j + WINDOW_WORDS, end)] for j in begins]
            if 0 < end - at < WINDOW_WORDS:  # too short to be compressed on its own
                windows[0] += _FILLER[len(windows[0]) :]
            saved = [max(0, len(ordinary(w)) - len(toxic(w))) for w in windows]
            if any(saved):
                out[i] = max(saved), sum(saved) / len(saved), np.log1p(sum(saved))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return _sigmoid(_terms(self.savings(texts)) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(savings: np.ndarray) -> np.ndarray:
    most, mean, total = savings.T
    return np.stack([np.ones(len(most)), np.minimum(most, 12) / 6, np.minimum(mean, 4), total, most > 0], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; both classes weigh the same."""
    share = np.clip(np.mean(y), 1e-6, 1 - 1e-6) if len(y) else 0.5
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(bend, slope)
    return w


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary texts of a block each word occurs."""
    for whole in batches:
        for batch in blocks(whole, "text", 4 << 20):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            label = batch.column("label").to_numpy()
            pairs = np.unique(np.stack([words.hash, words.row.astype(np.uint64)], 1), axis=0)
            word, at = np.unique(pairs[:, 0], return_inverse=True)
            toxic = np.bincount(at, label[pairs[:, 1].astype(int)], minlength=len(word)).astype(np.int64)
            ordinary = np.bincount(at, minlength=len(word)) - toxic
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(toxic), pa.array(ordinary)], ["word", "toxic", "ordinary"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> ToxicityModel:
    """Makes the dictionaries and fits the scores to ``labels.toxic``.

    About ``max_rows`` labelled documents are read at most, a fifth of them for the
    scores.  Without toxic or without ordinary examples every score is one half.
    """
    rows = stored(labelled_texts(docs, labels, "toxic", max_rows), "labelled-texts")
    learn = rows.where("fold > 0")
    counts = learn.select("text", "label").mapInArrow(_word_counts, "word long, toxic long, ordinary long")
    counts = stored(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "word-counts")
    n = {r["label"]: r["count"] for r in learn.groupBy("label").count().collect()}
    toxic, ordinary = n.get(1.0, 0), n.get(0.0, 0)
    # typical of toxic texts: there in several, and far more often than in ordinary ones
    typical = (F.col("toxic") >= max(3, toxic // 400)) & (F.col("toxic") * ordinary > 25 * toxic * (F.col("ordinary") + 0.5))
    words = [
        np.array([r["word"] for r in counts.where(kind).orderBy(F.desc(by), "word").limit(most).collect()][::-1], np.int64)
        for kind, by, most in ((~typical, "ordinary", COMMON_WORDS), (typical, "toxic", TOXIC_WORDS))
    ]
    model = ToxicityModel(*words, np.zeros(5))
    held = add_text_columns(rows.where("fold = 0"), [StructField(f"s{i}", DoubleType()) for i in range(3)], lambda t: list(model.savings(t).T))
    held = np.array([tuple(r) for r in held.select("label", "s0", "s1", "s2").collect()], float).reshape(-1, 4)
    if toxic and ordinary:
        model.weights = fit_logistic(_terms(held[:, 1:]), held[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic; null texts count as empty."""
    return add_text_columns(docs, [StructField("score", DoubleType())], lambda texts: [model.scores(texts)])
