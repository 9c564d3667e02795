"""Hospital listings over time: the base listing plus quarterly re-releases.

* ``base_listing``        one row per hospital from the base extract;
* ``hospital_info_upsert`` the current listing (newest release wins);
* ``hospital_info_history`` a type-2 history with validity intervals;
* ``rating_changes_by_state`` and ``new_hospitals_listed`` compare them.

Choosing one row per hospital is an aggregation over a sort-key struct, so a
hospital with many rows costs one partial row per task.  Where the order
mixes directions (newest release first, then text ascending) the choice is
made in two aggregation steps: first within each (hospital, release), then
across releases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.parsing import is_decimal_text, pad_identifier
from carepulse.operators.relational import nulls_last_key, pick_row_per_key

LISTING_COLUMNS = [
    "hospital_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "hospital_overall_rating",
    "emergency_services",
]

# Text order that decides between two listings of the same hospital (and
# release): rating, then ownership, then name, ascending with nulls last.
TIE_ORDER = ["hospital_overall_rating", "hospital_ownership", "hospital_name"]

UPSERT_COLUMNS = ["facility_id", *LISTING_COLUMNS, "source", "release_ts"]

HISTORY_COLUMNS = ["facility_id", *LISTING_COLUMNS, "valid_from", "valid_to", "is_current"]


def _tie_keys() -> list:
    rest = [c for c in LISTING_COLUMNS if c not in TIE_ORDER]
    return [nulls_last_key(c) for c in TIE_ORDER] + [nulls_last_key(c) for c in rest]


def base_listing(hospitals: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """One row per padded id of the base listing (first in text order), with the
    ``further`` columns of that row."""
    rows = hospitals.withColumn("facility_id", pad_identifier("facility_id")).where(
        F.col("facility_id").isNotNull()
    )
    return pick_row_per_key(rows, ["facility_id"], _tie_keys(), [*LISTING_COLUMNS, *further], largest=False)


def latest_updates(updates: DataFrame) -> DataFrame:
    """One row per padded id of the re-releases: the newest release, ties in
    text order.  Columns: facility_id, the listing columns, release_ts."""
    rows = updates.withColumn("facility_id", pad_identifier("facility_id")).where(
        F.col("facility_id").isNotNull()
    )
    per_release = pick_row_per_key(
        rows, ["facility_id", "release_ts"], _tie_keys(), LISTING_COLUMNS, largest=False
    )
    return pick_row_per_key(
        per_release, ["facility_id"], [F.col("release_ts")], [*LISTING_COLUMNS, "release_ts"], largest=True
    )


def hospital_info_upsert(hospitals: DataFrame, updates: DataFrame) -> DataFrame:
    """The current listing: per hospital the newest re-release, else the base
    row.  Applying the same updates again gives the same table."""
    base = base_listing(hospitals)
    newest = latest_updates(updates)
    b = base.alias("b")
    u = newest.alias("u")
    joined = b.join(u, on="facility_id", how="full_outer")
    has_update = F.col("u.release_ts").isNotNull()
    picked = [F.when(has_update, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in LISTING_COLUMNS]
    return joined.select(
        "facility_id",
        *picked,
        F.when(has_update, F.lit("update")).otherwise(F.lit("base")).alias("source"),
        F.col("u.release_ts").alias("release_ts"),
    )


def hospital_info_history(hospitals: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-2 history: per hospital the base row (valid from null) and every
    re-release that changes one of the listing columns, each valid until the
    next version.

    The window runs per hospital over its distinct versions only.
    """
    base = base_listing(hospitals).withColumn("valid_from", F.lit(None).cast("timestamp"))
    releases = (
        updates.withColumn("facility_id", pad_identifier("facility_id"))
        .where(F.col("facility_id").isNotNull())
        .select("facility_id", *LISTING_COLUMNS, F.col("release_ts").alias("valid_from"))
        .distinct()
    )
    events = base.select("facility_id", *LISTING_COLUMNS, "valid_from").unionByName(releases)
    order = Window.partitionBy("facility_id").orderBy(
        F.col("valid_from").asc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in TIE_ORDER],
        *[F.col(c).asc_nulls_last() for c in LISTING_COLUMNS if c not in TIE_ORDER],
    )
    content = F.struct(*LISTING_COLUMNS)
    previous = F.lag(content).over(order)
    changed = events.withColumn("_prev", previous).where(
        F.col("_prev").isNull() | ~content.eqNullSafe(F.col("_prev"))
    )
    version_order = Window.partitionBy("facility_id").orderBy(
        F.col("valid_from").asc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in TIE_ORDER],
        *[F.col(c).asc_nulls_last() for c in LISTING_COLUMNS if c not in TIE_ORDER],
    )
    following = F.lead("valid_from").over(version_order)
    last = F.lead(F.lit(1)).over(version_order).isNull()
    return changed.select(
        "facility_id", *LISTING_COLUMNS, "valid_from", following.alias("valid_to"), last.alias("is_current")
    )


def rating_changes_by_state(hospitals: DataFrame, updates: DataFrame) -> DataFrame:
    """Per current state: hospitals whose star rating rose, fell or held
    between the base listing and the current listing (both ratings numeric)."""
    base = base_listing(hospitals).select(
        "facility_id", F.col("hospital_overall_rating").alias("_base_rating")
    )
    current = hospital_info_upsert(hospitals, updates)
    both = current.join(base, on="facility_id", how="inner").where(
        is_decimal_text("hospital_overall_rating") & is_decimal_text("_base_rating")
    )
    now = F.col("hospital_overall_rating").cast("double")
    before = F.col("_base_rating").cast("double")
    return both.groupBy("state").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(now > before).alias("improved"),
        F.count_if(now < before).alias("worsened"),
        F.count_if(now == before).alias("unchanged"),
    )


def new_hospitals_listed(hospitals: DataFrame, updates: DataFrame) -> DataFrame:
    """Hospitals that appear in re-releases but not in the base listing, with
    their first release, name and state at that release, and the number of
    releases listing them."""
    base_ids = hospitals.select(pad_identifier("facility_id").alias("facility_id")).where(
        F.col("facility_id").isNotNull()
    )
    rows = updates.withColumn("facility_id", pad_identifier("facility_id")).where(
        F.col("facility_id").isNotNull()
    )
    fresh = rows.join(base_ids.distinct(), on="facility_id", how="left_anti")
    first = pick_row_per_key(
        fresh,
        ["facility_id"],
        [F.col("release_ts"), nulls_last_key("hospital_name"), nulls_last_key("state")],
        ["release_ts", "hospital_name", "state"],
        largest=False,
        extra_aggs=[F.count_distinct("release_ts").alias("releases")],
    )
    return first.select(
        "facility_id",
        F.col("release_ts").alias("first_release_ts"),
        "hospital_name",
        "state",
        F.col("releases").cast("long"),
    )
