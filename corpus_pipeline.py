"""A training corpus from raw documents: good texts, once each, free of benchmark
passages, with languages in the wanted proportions, dealt to shards.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables ``labels``
and ``benchmark``, and returns what it keeps; the last one adds the shard and the slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm import stages
from carepulse.llm.storage import stored

STAGES = [
    ("quality", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark", stages.keep_unseen_by_benchmark),
    ("mixing", stages.mix_languages),
    ("sharding", stages.deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages in order; each one's result is written and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
