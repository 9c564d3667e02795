"""Training rows for classifiers: the texts of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.operators.sized_join import join_narrow


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label, fold`` of about ``max_rows`` labelled documents at most.

    Rows whose label is neither 0 nor 1 are left out.  Which documents are taken
    depends on a hash of their id, as does ``fold``, a number from 0 to 4.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = stored(known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label")), "labels")
    share = min(1.0, max_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    rows = join_narrow(docs.select("doc_id", "text"), known.where(draw < share * 1_000_000), "doc_id", "inner")
    return rows.select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)).cast("int").alias("fold"))
