"""The operators applied to whole tables: each job takes the session and the folder of
the tables ``documents``, ``benchmark``, ``embeddings`` and ``labels``."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from carepulse.llm import (
    decontamination,
    embeddings,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secrets,
    sharding,
    token_files,
    toxicity,
    vector_codes,
    zone_clusters,
)
from carepulse.llm.stages import LANGUAGE_WEIGHTS, SHARDS
from carepulse.llm.storage import stored
from carepulse.operators.sized_join import join_narrow
from carepulse.session import new_work_dir

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _spans(column: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _held_out(folds: int, held: int) -> Column:
    """Whether a document is held out from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ensemble = quality.fit_quality(docs, _table(spark, folder, "labels").where(~_held_out(5, 0)))
    scored = quality.score_quality(docs, ensemble)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents as token files and reads every document back: place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, END_ID)

    def checksum(ids: np.ndarray) -> int:
        return zlib.crc32(ids.astype("<u4").tobytes())

    read = token_files.map_documents(spark, path, StructField("ids_crc32", LongType()), checksum)
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the plain kinds, a digest of their spans, and all spans."""
    found = secrets.secret_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("secrets")).alias("spans"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 % of the union shared."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark, in windows of ten words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, _table(spark, folder, "benchmark"), window=10)
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0)).alias("longest_match"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.embedding_groups(_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the language model and under word counts."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _held_out(7, 2).alias("held_out"))
    return language_model.score_texts(docs)


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the languages' tokens to match their weights.

    The languages of the documents in ``labels`` are known to the classifier; all
    others are told by their text.
    """
    docs = _table(spark, folder, "documents")
    known = docs.join(_table(spark, folder, "labels").select("doc_id").distinct(), "doc_id", "left_semi")
    return mixing.domain_rates(docs.select("doc_id", "text"), mixing.fit_domains(known, "lang"), LANGUAGE_WEIGHTS, least=1.0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for each document, and its shard after one more is added."""
    docs = _table(spark, folder, "documents")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    tree = sharding.balanced_tree(SHARDS)
    key = sharding.document_key(docs)
    placed = docs.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, tree).alias("shard"),
        sharding.shard_of(key, sharding.with_shard(tree, SHARDS)).alias("grown_shard"),
    )
    return sharding.with_slots(placed)


#: Phrases that tell licence terms even where no licence is named, and their labels.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence terms of every document: places of the usual phrases, all labels, and how
    much the terms restrict reuse (all rights reserved: entirely)."""
    found = licenses.license_terms(_table(spark, folder, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    base = F.array_sort(F.array_distinct("places.label"))
    reserved = F.array_contains("places.label", "reserved")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.concat_ws(",", base).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base, "licenses"))).alias("labels"),
        F.when(reserved, 1.0).otherwise(F.col("restriction")).alias("score"),
    )


def _checksum(numbers: np.ndarray) -> str:
    """SHA-256 of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codes of one byte, with its error and that of its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vector_codes.encode_vectors(vectors)
    coded = stored(coded.select("row.vec_id", "row.label", F.col("codes"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return join_narrow(coded, by_label, F.col("label").eqNullSafe(F.col("_label")), "inner").select(
        "vec_id",
        F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(_checksum(books)).alias("codebooks_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of 64 components in 16 clusters, with their distances from the centroids."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    usable = vectors.where(zone_clusters.usable("embedding") & (F.size("embedding") == 64))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = usable.orderBy(draw.asc_nulls_last(), "embedding").limit(16)
    clustered, centroids = zone_clusters.cluster_vectors(vectors, starts, rounds=3, scale=64, length=64)
    clustered = stored(clustered, "vector-clusters")
    sums = clustered.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    known = [(s["cluster"], s["cluster_inertia"], _checksum(centroids[s["cluster"]])) for s in sums]
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, centroid_sha256 string")
    total = clustered.agg(F.try_sum("distance")).first()[0]
    return clustered.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
