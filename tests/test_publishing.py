"""Publishing all tables or none, and refreshing the dashboard tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carepulse.operators.quality import FAIL
from carepulse.plans import jobs, publishing, refresh
from carepulse.plans.cleaning import clean_hospitals, clean_readmissions, clean_spending
from carepulse.plans.listings import hospital_info_upsert
from carepulse.plans.master import build_hospital_master, build_state_summary
from carepulse.plans.transform_stage import MissingInputError
from carepulse.plans.validation import ValidationFailedError
from carepulse.sources.tables import table_path
from carepulse.sources.versions import current_version, publications
from tests.compare import assert_same_rows, rows_of_spark

LEAST = dict.fromkeys(("hospital_master", "readmissions_detail", "state_summary"), 1)


def _inputs(folder):
    return {name: table_path(folder, name) for name in publishing.PUBLISHED_INPUTS}


def _as_text(df):
    return df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def test_tables_are_published_whole_or_not_at_all(spark, scratch_root, sf_small, odd_dir, monkeypatch):
    root = tempfile.mkdtemp(dir=scratch_root)
    # too few rows: refused, reported, nothing published
    summary, results = publishing.try_to_publish(spark, _inputs(sf_small), root)
    assert {(r["status"], r["published"]) for r in summary.collect()} == {("FAIL", False)}
    assert {r.check for r in results if r.status == FAIL} == {"row_count"}
    assert current_version(spark, root) is None
    with pytest.raises(FileNotFoundError):
        publishing.published_table(spark, root, "hospital_master")
    # good: published, with texts as they were
    rows = {r["table_name"]: r for r in publishing.publish_or_fail(spark, _inputs(odd_dir), root, LEAST).collect()}
    assert all(r["published"] and r["failed_checks"] == 0 for r in rows.values())
    master = jobs.hospital_master(spark, odd_dir)
    assert rows["hospital_master"]["rows"] == master.count()
    before = rows_of_spark(publishing.published_table(spark, root, "hospital_master").fillna(""))
    assert_same_rows(before, rows_of_spark(_as_text(master)))
    # warnings are those of the separate quality queries
    warned = jobs.dq_null_rates_processed(spark, odd_dir).select("dataset", "status")
    warned = warned.union(jobs.dq_range_checks(spark, odd_dir).select("dataset", "status"))
    warned = warned.union(jobs.dq_referential_readmissions(spark, odd_dir).select(F.lit("readmissions_detail"), "status"))
    repeats = master.groupBy("facility_id").count().where("count > 1").limit(1).select(F.lit("hospital_master"), F.lit("WARN"))
    expected = {r["dataset"]: r["count"] for r in warned.union(repeats).where("status = 'WARN'").groupBy("dataset").count().collect()}
    assert {name: r["warned_checks"] for name, r in rows.items()} == {name: expected.get(name, 0) for name in rows}
    # refused, failed and stopped runs leave the published tables alone
    with pytest.raises(ValidationFailedError, match="row_count"):
        publishing.publish_or_fail(spark, _inputs(sf_small), root)
    with pytest.raises(MissingInputError, match="medicare_spending"):
        publishing.try_to_publish(spark, {**_inputs(sf_small), "medicare_spending": f"{root}/none"}, root, LEAST)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(publishing, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        publishing.try_to_publish(spark, _inputs(sf_small), root, LEAST)
    monkeypatch.undo()
    assert_same_rows(rows_of_spark(publishing.published_table(spark, root, "hospital_master").fillna("")), before)
    # the next good run replaces them all
    publishing.publish_or_fail(spark, _inputs(sf_small), root, LEAST)
    assert publishing.published_table(spark, root, "hospital_master").count() == jobs.hospital_master(spark, sf_small).count()
    assert publications(spark, root).count() == 2


def test_refreshing_in_steps_equals_building_anew(spark, scratch_root, odd_dir):
    root = tempfile.mkdtemp(dir=scratch_root)
    base, updates, readmissions, spending = (
        jobs.raw(spark, odd_dir, name) for name in ("hospital_general_info", "hospital_info_updates", "readmissions", "medicare_spending")
    )
    refresh.create_dashboard_tables(spark, root, base, readmissions, spending)
    late = F.pmod(F.hash("facility_id", "release_ts"), F.lit(2)) == 0  # arrives in two parts, in no order
    refresh.refresh_dashboard_tables(spark, root, updates.where(late), readmissions, spending)
    states = refresh.refresh_dashboard_tables(spark, root, updates, readmissions, spending)
    listing = hospital_info_upsert(base, updates)
    anew = build_hospital_master(clean_hospitals(listing), clean_readmissions(readmissions), clean_spending(spending))
    assert_same_rows(rows_of_spark(states.drop("updated_hospitals")), rows_of_spark(build_state_summary(anew)))
    master = refresh.dashboard_table(spark, root, "hospital_master")
    assert_same_rows(rows_of_spark(master.select(anew.columns)), rows_of_spark(anew))
    # once more: nothing to do
    version = current_version(spark, root)
    again = refresh.refresh_dashboard_tables(spark, root, updates, readmissions, spending)
    assert current_version(spark, root) == version
    assert_same_rows(rows_of_spark(again), rows_of_spark(states))


def test_a_hospital_counts_in_its_current_state_only(spark, scratch_root):
    """Made-up listings: one hospital moves from the only row of its state, one is new."""
    root = tempfile.mkdtemp(dir=scratch_root)
    text = "facility_id string, hospital_name string, state string, hospital_type string, hospital_ownership string, hospital_overall_rating string, emergency_services string"
    contact = "address string, city string, zip_code string, county_name string, phone_number string"
    base = spark.createDataFrame(
        [("10001", "A", "AL", "t", "Proprietary", "2", "Yes", "1 Main St", "x", "1", "c", "p"), ("20001", "B", "AK", "t", "Physician", "3", "No", "2 Main St", "x", "1", "c", "p")],
        f"{text}, {contact}",
    )
    updates = spark.createDataFrame([("020001", "B", "AL", "t", "Physician", "4", "No", 1), ("030001", "C", "AZ", "t", "Tribal", "5", "No", 1)], f"{text}, day int")
    updates = updates.withColumn("release_ts", F.timestamp_seconds(F.col("day") * 86400)).drop("day")
    readmissions = spark.createDataFrame(
        [("30001", "HF", "1.2", "100", "20")],
        "facility_id string, measure_name string, excess_readmission_ratio string, number_of_discharges string, number_of_readmissions string",
    )
    spending = spark.createDataFrame([("030001", "0.9", 1), ("10001", "1.1", 2)], "facility_id string, score string, source_line long")
    refresh.create_dashboard_tables(spark, root, base, readmissions, spending)
    refresh.refresh_dashboard_tables(spark, root, updates, readmissions, spending)
    found = refresh.dashboard_table(spark, root, "state_summary").orderBy("state").select("state", "hospital_count", "avg_star_rating", "pct_penalized", "avg_mspb_score", "updated_hospitals")
    assert [tuple(r) for r in found.collect()] == [("AL", 2, 3.0, None, 1.1, 1), ("AZ", 1, 5.0, 1.0, 0.9, 1)]
    moved = refresh.dashboard_table(spark, root, "hospital_master").where("facility_id = '020001'").first()
    assert (moved["address"], moved["state"], moved["quality_tier"]) == ("2 Main St", "AL", "Above Average")
