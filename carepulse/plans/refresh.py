"""Keeping the dashboard tables up to date as hospital listings are released again.

The tables are the current listing, the hospital master and the state summary; they are
published together (see ``carepulse.sources.versions``).  A refresh rebuilds only what the
new releases change: the master rows of the hospitals whose listing differs, and the
summaries of the states that these hospitals are in or have left.  The readmission and
spending rows of other hospitals are filtered out at the scan's first join.  The result is
the same as that of building everything anew, in whatever order releases arrive, and a
release that was applied before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.parsing import pad_identifier
from carepulse.operators.sized_join import join_narrow
from carepulse.plans.cleaning import clean_hospitals, clean_readmissions, clean_spending
from carepulse.plans.listings import LISTING_COLUMNS, base_listing, latest_updates
from carepulse.plans.master import build_hospital_master, build_state_summary
from carepulse.sources.versions import current_version, new_version, publish, version_folder

LISTING, MASTER, STATES = "hospital_listing", "hospital_master", "state_summary"
#: What re-releases don't carry; it stays as first listed.
CONTACT_COLUMNS = ["address", "city", "zip_code", "county_name", "phone_number"]
_RELEASED = [*LISTING_COLUMNS, "source", "release_ts"]


def _state_summary(master: DataFrame, listing: DataFrame) -> DataFrame:
    """The state summary with the number of hospitals whose listing is a re-release."""
    updated = listing.where(F.col("state").isNotNull()).groupBy("state")
    updated = updated.agg(F.count_if(F.col("source") == "update").alias("updated_hospitals"))
    return build_state_summary(master).join(updated, "state")


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def dashboard_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of ``hospital_listing``, ``hospital_master`` or ``state_summary``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no dashboard tables under {root}")
    return spark.read.parquet(f"{version_folder(root, version)}/{name}")


def create_dashboard_tables(spark: SparkSession, root: str, hospitals: DataFrame, readmissions: DataFrame, spending: DataFrame) -> None:
    """Publishes the first version, from the base listing alone."""
    version = new_version()
    folder = version_folder(root, version)
    listing = base_listing(hospitals, CONTACT_COLUMNS)
    listing = listing.withColumn("source", F.lit("base")).withColumn("release_ts", F.lit(None).cast("timestamp"))
    listing = _written(listing, f"{folder}/{LISTING}")
    master = build_hospital_master(clean_hospitals(listing), clean_readmissions(readmissions), clean_spending(spending))
    master = _written(master, f"{folder}/{MASTER}")
    _written(_state_summary(master, listing), f"{folder}/{STATES}")
    publish(spark, root, version, [LISTING, MASTER, STATES])


def changed_listings(listing: DataFrame, updates: DataFrame) -> DataFrame:
    """The hospitals whose current listing ``updates`` change or add, as they are now.

    ``previous_state`` is the state they were listed in before, null for new hospitals.
    """
    applied = listing.where("source = 'update'").select("facility_id", *LISTING_COLUMNS, "release_ts")
    newest = latest_updates(updates.select(applied.columns).unionByName(applied)).withColumn("source", F.lit("update"))
    before, now = listing.alias("before"), newest.alias("now")
    differs = ~F.struct(*[f"now.{c}" for c in _RELEASED]).eqNullSafe(F.struct(*[f"before.{c}" for c in _RELEASED]))
    return now.join(before, "facility_id", "left").where(differs).select(
        "facility_id",
        *[f"now.{c}" for c in LISTING_COLUMNS],
        *[f"before.{c}" for c in CONTACT_COLUMNS],
        "now.source",
        "now.release_ts",
        F.col("before.state").alias("previous_state"),
    )


def refresh_dashboard_tables(spark: SparkSession, root: str, updates: DataFrame, readmissions: DataFrame, spending: DataFrame) -> DataFrame:
    """Applies re-released listings to the tables under ``root``; returns the state summary.

    ``readmissions`` and ``spending`` are the raw extracts that the tables were built from;
    they are read for changed hospitals only, so that those listed for the first time get
    their rows.  Without any change no new version is published.
    """
    version = new_version()
    folder = version_folder(root, version)
    listing, master, states = (dashboard_table(spark, root, name) for name in (LISTING, MASTER, STATES))
    changed = _written(changed_listings(listing, updates), f"{folder}/changed_hospitals")
    if changed.isEmpty():
        return states
    ids = changed.select("facility_id")

    def of_changed(facts: DataFrame) -> DataFrame:
        return join_narrow(facts.withColumn("facility_id", pad_identifier("facility_id")), ids, "facility_id", "left_semi")

    def replaced(table: DataFrame, rows: DataFrame) -> DataFrame:
        return join_narrow(table, ids, "facility_id", "left_anti").unionByName(rows)

    listing = _written(replaced(listing, changed.drop("previous_state")), f"{folder}/{LISTING}")
    rebuilt = build_hospital_master(
        clean_hospitals(changed), clean_readmissions(of_changed(readmissions)), clean_spending(of_changed(spending))
    )
    master = _written(replaced(master, rebuilt), f"{folder}/{MASTER}")
    touched = changed.select(F.explode(F.array("state", "previous_state")).alias("state")).distinct()
    anew = _state_summary(master.join(touched, "state", "left_semi"), listing)
    states = _written(states.join(touched, "state", "left_anti").unionByName(anew), f"{folder}/{STATES}")
    publish(spark, root, version, [LISTING, MASTER, STATES])
    return states
