"""Linking fact records to listed hospitals when their ids are damaged.

Every fact dataset names the hospital by id, name and state.  A record links
to the listing in two exact steps:

1. ``id``: its zero-padded id is a listed id;
2. ``name_state``: otherwise, its normalised name and state identify exactly
   one listed hospital.

Records are first reduced to their distinct (id, name, state) signatures
with row counts, and both steps are equi-joins against small per-key tables,
so no candidate pairs are ever generated.  A name and state shared by two
listed hospitals links nothing (``ambiguous``); nothing is guessed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.parsing import pad_identifier

# Accented letters and the base letters they normalise to, position by position.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"

# Name column of each dataset that carries facility names.
NAME_COLUMNS = {
    "hospital_general_info": "hospital_name",
    "readmissions": "facility_name",
    "timely_effective_care": "facility_name",
    "medicare_spending": "facility_name",
    "complications_deaths": "facility_name",
    "hospital_info_updates": "hospital_name",
}


def normalize_name(c: Column | str) -> Column:
    """Lower case, accents folded, punctuation to blanks, blanks collapsed."""
    c = F.col(c) if isinstance(c, str) else c
    folded = F.translate(F.lower(c), ACCENTED, UNACCENTED)
    spaced = F.regexp_replace(folded, r"[^a-z0-9]+", " ")
    return F.nullif(F.trim(spaced), F.lit(""))


def _signatures(df: DataFrame, name_col: str) -> DataFrame:
    """Distinct (id, normalised name, normalised state) with row counts.

    Raw signatures are counted first, so the name normalisation (regular
    expressions) runs once per distinct raw signature, not once per row.
    """
    raw = df.groupBy(
        F.col("facility_id").alias("source_id"), F.col(name_col).alias("_name"), F.col("state").alias("_state")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return raw.groupBy(
        "source_id",
        normalize_name("_name").alias("norm_name"),
        F.upper(F.trim(F.col("_state"))).alias("norm_state"),
    ).agg(F.sum("_rows").alias("rows"))


def link_facilities(listing: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Link every distinct (dataset, id, name, state) record to a listed id.

    Columns: dataset, source_id (as written), padded_id, norm_name,
    norm_state, linked_facility_id, method (``id``, ``name_state``,
    ``ambiguous`` or ``unlinked``), rows (records with this signature).
    """
    listed = _signatures(listing, NAME_COLUMNS["hospital_general_info"]).select(
        pad_identifier("source_id").alias("facility_id"), "norm_name", "norm_state"
    ).where(F.col("facility_id").isNotNull())
    listed_ids = listed.select("facility_id").distinct().withColumn("_listed", F.lit(True))
    by_name = (
        listed.where(F.col("norm_name").isNotNull() & F.col("norm_state").isNotNull())
        .groupBy("norm_name", "norm_state")
        .agg(F.count_distinct("facility_id").alias("_ids"), F.min("facility_id").alias("_name_match"))
    )
    parts = []
    for name, df in facts.items():
        sig = _signatures(df, NAME_COLUMNS[name]).withColumn("padded_id", pad_identifier("source_id"))
        parts.append(sig.withColumn("dataset", F.lit(name)))
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p)
    joined = records.join(
        listed_ids, records["padded_id"] == listed_ids["facility_id"], "left"
    ).drop("facility_id").join(by_name, on=["norm_name", "norm_state"], how="left")
    by_id = F.coalesce(F.col("_listed"), F.lit(False))
    method = (
        F.when(by_id, F.lit("id"))
        .when(F.col("_ids") == 1, F.lit("name_state"))
        .when(F.col("_ids") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unlinked"))
    )
    linked = F.when(by_id, F.col("padded_id")).when(F.col("_ids") == 1, F.col("_name_match"))
    return joined.select(
        "dataset",
        "source_id",
        "padded_id",
        "norm_name",
        "norm_state",
        linked.alias("linked_facility_id"),
        method.alias("method"),
        F.col("rows").cast("long"),
    )
