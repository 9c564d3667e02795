"""Text quality by a sparse ensemble of rules over simple statistics.

Shallow trees are grown on the statistics of labelled texts.  Every path from a root
becomes a rule, a conjunction of comparisons; logistic regression with a lasso penalty
gives most rules the weight zero.  What remains is one Spark column expression, so
scoring needs no model at run time and can be read: see ``RuleEnsemble.describe``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from carepulse.llm.labelled import labelled_texts
from carepulse.llm.storage import stored
from carepulse.llm.text import SPACED, add_text_columns, find_words, utf8

#: Statistics of a text; all but the first two are shares between 0 and 1.
STATISTICS = (
    "log_words",  # natural logarithm of one more than the number of words
    "word_bytes",  # mean length of a word
    "distinct_words",
    "repeated_next",  # words equal to the word before
    "top_word",  # the commonest word
    "one_byte_words",
    "upper",  # bytes by class
    "digits",
    "marks",
    "sentence_ends",
    "line_breaks",
    "beyond_ascii",
    "marked_words",  # words that end in a mark other than punctuation
)
FIELDS = [StructField(f"stat_{name}", DoubleType()) for name in STATISTICS]

_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "marks": np.isin(_BYTE, list(b"!#$%&*+/<=>@\\^_`{|}~")),
    "sentence_ends": np.isin(_BYTE, list(b".?;:")),
    "line_breaks": _BYTE == 10,
    "beyond_ascii": _BYTE > 127,
}


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    n = len(texts)
    data, offsets = utf8(texts)
    words = find_words(texts, SPACED)
    count = np.bincount(words.row, minlength=n)
    each, length = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)
    total = lambda row, weights=None: np.bincount(row, weights, minlength=n)
    size = words.end - words.start
    order = np.lexsort((words.hash, words.row))
    row, value = words.row[order], words.hash[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (value[1:] != value[:-1])]) if len(row) else np.zeros(0, int)
    top = np.zeros(n)
    np.maximum.at(top, row[first], np.diff(np.r_[first, len(row)]))
    again = np.r_[False, (words.row[1:] == words.row[:-1]) & (words.hash[1:] == words.hash[:-1])][: len(row)]
    found = {
        "log_words": np.log1p(count),
        "word_bytes": total(words.row, size) / each,
        "distinct_words": total(row[first]) / each,
        "repeated_next": total(words.row[again]) / each,
        "top_word": top / each,
        "one_byte_words": total(words.row[size == 1]) / each,
        "marked_words": total(words.row[_CLASSES["marks"][data[words.end - 1]]]) / each if len(row) else np.zeros(n),
    }
    for name, members in _CLASSES.items():
        sums = np.r_[0, np.cumsum(members[data], dtype=np.int64)]
        found[name] = (sums[offsets[1:]] - sums[offsets[:-1]]) / length
    return [found[name].astype(float) for name in STATISTICS]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds one ``stat_`` column for each of ``STATISTICS``; null texts count as empty."""
    return add_text_columns(docs, FIELDS, _statistics)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules: a rule is a tuple of ``(column, is at most, threshold)``."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        terms = [F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for weight, rule in self.rules]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """The rules in words, weightiest first."""
        ordered = sorted(self.rules, key=lambda r: -abs(r[0]))
        return [f"{w:+.3f} if " + " and ".join(f"{c} {'<=' if low else '>'} {t:g}" for c, low, t in rule) for w, rule in ordered]


def _holds(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c) <= t if low else F.col(c) > t for c, low, t in rule])


def tree_paths(description: str) -> set[tuple[tuple[int, bool, float], ...]]:
    """The paths of printed decision trees, also those that end above a leaf."""
    paths, open_ = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            open_ = []
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent = len(found[1])
            open_ = [step for step in open_ if step[0] < indent]
            open_.append((indent, (int(found[2]), found[3] == "<=", float(found[4]))))
            paths.add(tuple(step for _, step in open_))
    return paths


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fits the ensemble on rows with a ``label`` of 0 or 1 and the statistics."""
    columns = [f.name for f in FIELDS]
    rows = stored(labelled.select("label", *columns), "labelled-statistics")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:  # one class or none: its share, smoothed
        ones, total = counts.get(1.0, 0) + 1, sum(counts.values()) + 2
        return RuleEnsemble(float(np.log(ones / (total - ones))), ())
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1)
    grown = forest.fit(VectorAssembler(inputCols=columns, outputCol="x").transform(rows))
    rules = [tuple((columns[i], low, t) for i, low, t in path) for path in sorted(tree_paths(grown.toDebugString))]
    tested = rows.select("label", *[_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    model = lasso.fit(VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="x").transform(tested))
    weights = model.coefficients.toArray().tolist()
    return RuleEnsemble(float(model.intercept), tuple((w, rule) for w, rule in zip(weights, rules, strict=True) if w))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> RuleEnsemble:
    """Fits the ensemble to ``labels.quality``, on about ``max_rows`` labelled documents at most."""
    return fit_rules(text_statistics(labelled_texts(docs, labels, "quality", max_rows)))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Adds ``score``, the probability that a text is of quality 1."""
    return text_statistics(docs).withColumn("score", ensemble.score()).drop(*[f.name for f in FIELDS])
