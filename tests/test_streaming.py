"""Streaming jobs: exactly-once landing across restarts, out-of-order upserts.

Arrivals are simulated by writing small Parquet files into a landing folder
between two runs of the same query (same checkpoint).
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from carepulse.plans.listings import hospital_info_upsert
from carepulse.plans.timely import timely_latest_scores
from carepulse.streaming import listings as stream_listings
from carepulse.streaming import timely as stream_timely
from carepulse.streaming.sources import LISTING_UPDATE_SCHEMA, TIMELY_SCHEMA, read_arrivals

T = datetime


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _timely_rows():
    # made-up timely-care rows for the test: a re-landed copy, a correction
    # landed later, a late row, a malformed date and a zero-stripped id
    base = ("Test Hospital", "TX", "Emergency", "OP_18b", "Median time", None, None, None, "01/01/2024")
    return [
        ("480000", *base[:5], "120", "300", None, "01/01/2024", "12/31/2024", T(2025, 4, 10, 8, 0)),
        ("480000", *base[:5], "120", "300", None, "01/01/2024", "12/31/2024", T(2025, 4, 10, 8, 0)),
        ("480000", *base[:5], "135", "300", None, "01/01/2024", "12/31/2024", T(2025, 5, 2, 9, 30)),
        ("10001", *base[:5], "Not Available", None, "5", "01/01/2024", "12/31/2024", T(2025, 4, 11, 0, 0)),
        ("010001", *base[:5], "99", "10", None, "01/01/2024", "12/31/2024", T(2025, 11, 30, 0, 0)),
        ("020002", *base[:5], "88", "10", None, "01/01/2024", "31/12/2024", T(2025, 4, 12, 0, 0)),
        ("020002", *base[:5], None, None, None, "01/01/2024", "12/31/2024", T(2025, 6, 29, 0, 0)),
    ]


def _write_file(spark, folder, name, rows, schema):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".dir", part), path)


def _landing(scratch_root):
    root = tempfile.mkdtemp(dir=scratch_root)
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    return root, inbox


def test_landing_survives_restart_without_loss_or_repeats(spark, scratch_root):
    root, inbox = _landing(scratch_root)
    rows = _timely_rows()
    _write_file(spark, inbox, "a.parquet", rows[:4], TIMELY_SCHEMA)
    args = (os.path.join(root, "raw"), os.path.join(root, "cp"))
    stream_timely.land_timely(read_arrivals(spark, inbox, TIMELY_SCHEMA), *args).awaitTermination()
    _write_file(spark, inbox, "b.parquet", rows[4:], TIMELY_SCHEMA)
    # a second run with the same checkpoint picks up only the new file
    stream_timely.land_timely(read_arrivals(spark, inbox, TIMELY_SCHEMA), *args).awaitTermination()
    stream_timely.land_timely(read_arrivals(spark, inbox, TIMELY_SCHEMA), *args).awaitTermination()
    landed = spark.read.parquet(args[0])
    assert _sorted(landed.collect()) == _sorted(spark.createDataFrame(rows, TIMELY_SCHEMA).collect())


def test_dedup_keeps_one_copy_across_files(spark, scratch_root):
    root, inbox = _landing(scratch_root)
    rows = _timely_rows()
    _write_file(spark, inbox, "a.parquet", rows[:2], TIMELY_SCHEMA)
    args = (os.path.join(root, "raw"), os.path.join(root, "cp"))
    stream_timely.dedup_timely(read_arrivals(spark, inbox, TIMELY_SCHEMA), *args).awaitTermination()
    _write_file(spark, inbox, "b.parquet", rows, TIMELY_SCHEMA)
    stream_timely.dedup_timely(read_arrivals(spark, inbox, TIMELY_SCHEMA), *args).awaitTermination()
    landed = spark.read.parquet(args[0])
    assert landed.count() == len(set(rows))
    assert _sorted(landed.collect()) == _sorted(spark.createDataFrame(rows, TIMELY_SCHEMA).distinct().collect())


def test_quarantine_routes_every_row_once(spark, scratch_root):
    root, inbox = _landing(scratch_root)
    rows = _timely_rows()
    _write_file(spark, inbox, "a.parquet", rows, TIMELY_SCHEMA)
    main, quarantine, cp = (os.path.join(root, x) for x in ("main", "quarantine", "cp"))
    stream_timely.quarantine_late_rows(read_arrivals(spark, inbox, TIMELY_SCHEMA), main, quarantine, cp).awaitTermination()
    routed = stream_timely.read_routed(spark, main, quarantine).collect()
    assert len(routed) == len(rows)
    reasons = sorted((r["facility_id"], r["end_date"], r["reason"] or "") for r in routed)
    assert ("010001", "12/31/2024", "late") in reasons
    assert ("020002", "31/12/2024", "bad_date") in reasons
    # exactly 180 days after the period end is on time
    assert ("020002", "12/31/2024", "") in reasons


def test_landing_counts(spark, scratch_root):
    root, inbox = _landing(scratch_root)
    rows = _timely_rows()
    _write_file(spark, inbox, "a.parquet", rows[:3], TIMELY_SCHEMA)
    table, cp = os.path.join(root, "counts"), os.path.join(root, "cp")
    stream_timely.count_landings(read_arrivals(spark, inbox, TIMELY_SCHEMA), table, cp).awaitTermination()
    _write_file(spark, inbox, "b.parquet", rows[3:], TIMELY_SCHEMA)
    stream_timely.count_landings(read_arrivals(spark, inbox, TIMELY_SCHEMA), table, cp).awaitTermination()
    counts = {(str(r["landing_date"]), r["measure_id"]): (r["rows"], r["late_rows"])
              for r in spark.read.parquet(table).collect()}
    assert counts[("2025-04-10", "OP_18b")] == (2, 0)
    assert counts[("2025-11-30", "OP_18b")] == (1, 1)
    assert sum(v[0] for v in counts.values()) == len(rows)


def test_latest_scores_ignore_older_versions_arriving_late(spark, scratch_root):
    root, inbox = _landing(scratch_root)
    rows = _timely_rows()
    newest_first = [rows[2], rows[4], rows[6]]
    older_later = [r for r in rows if r not in newest_first]
    table, cp = os.path.join(root, "current"), os.path.join(root, "cp")
    _write_file(spark, inbox, "a.parquet", newest_first, TIMELY_SCHEMA)
    stream_timely.upsert_latest_scores(read_arrivals(spark, inbox, TIMELY_SCHEMA), table, cp).awaitTermination()
    _write_file(spark, inbox, "b.parquet", older_later, TIMELY_SCHEMA)
    stream_timely.upsert_latest_scores(read_arrivals(spark, inbox, TIMELY_SCHEMA), table, cp).awaitTermination()
    streamed = stream_timely.read_latest_scores(spark, table)
    batch = timely_latest_scores(spark.createDataFrame(rows, TIMELY_SCHEMA))
    assert _sorted(streamed.collect()) == _sorted(batch.collect())
    hot = streamed.where(F.col("facility_id") == "480000").first()
    assert (hot["score"], hot["versions"], hot["distinct_scores"]) == ("135", 3, 2)


def test_latest_scores_keep_their_state_in_the_table(spark, scratch_root):
    root, inbox = _landing(scratch_root)
    rows = _timely_rows()
    table, cp = os.path.join(root, "current"), os.path.join(root, "cp")
    for name, some in (("a.parquet", rows[:3]), ("b.parquet", rows[3:])):
        _write_file(spark, inbox, name, some, TIMELY_SCHEMA)
        query = stream_timely.upsert_latest_scores(read_arrivals(spark, inbox, TIMELY_SCHEMA), table, cp)
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == len(some) and not query.lastProgress["stateOperators"]
    # as if the second run had stopped before it could note that its batch was done
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(cp, "commits", name))
    stream_timely.upsert_latest_scores(read_arrivals(spark, inbox, TIMELY_SCHEMA), table, cp).awaitTermination()
    batch = timely_latest_scores(spark.createDataFrame(rows, TIMELY_SCHEMA))
    assert _sorted(stream_timely.read_latest_scores(spark, table).collect()) == _sorted(batch.collect())


def test_listing_merge_matches_batch_upsert_in_any_arrival_order(spark, scratch_root):
    # made-up listing rows and re-releases for the test
    base_rows = [
        ("10001", "Alpha", "AL", "Acute", "Proprietary", "3", "Yes"),
        ("010001", "Alpha dup", "AL", "Acute", "Proprietary", "2", "Yes"),
        ("020002", "Beta", "AK", "Acute", "Tribal", "Not Available", "No"),
    ]
    hospitals = spark.createDataFrame(
        base_rows,
        "facility_id string, hospital_name string, state string, hospital_type string, "
        "hospital_ownership string, hospital_overall_rating string, emergency_services string",
    )
    updates = [
        (T(2025, 7, 1), "10001", "Alpha New", "AL", "Acute", "Proprietary", "5", "Yes"),
        (T(2025, 1, 1), "010001", "Alpha Old", "AL", "Acute", "Proprietary", "4", "Yes"),
        (T(2025, 7, 1), "010001", "Alpha Tie", "AL", "Acute", "Proprietary", "4", "Yes"),
        (T(2025, 4, 1), "990001", "Gamma", "TX", "Acute", "Physician", None, "Yes"),
        (T(2025, 4, 1), "990001", "Gamma", "TX", "Acute", "Physician", None, "Yes"),
    ]
    root, inbox = _landing(scratch_root)
    table, cp = os.path.join(root, "listing"), os.path.join(root, "cp")
    stream_listings.write_base_snapshot(hospitals, table)
    _write_file(spark, inbox, "a.parquet", [updates[0], updates[3]], LISTING_UPDATE_SCHEMA)
    stream_listings.merge_listing_updates(read_arrivals(spark, inbox, LISTING_UPDATE_SCHEMA), table, cp).awaitTermination()
    _write_file(spark, inbox, "b.parquet", [updates[1], updates[2], updates[4]], LISTING_UPDATE_SCHEMA)
    stream_listings.merge_listing_updates(read_arrivals(spark, inbox, LISTING_UPDATE_SCHEMA), table, cp).awaitTermination()
    streamed = stream_listings.read_current_listing(spark, table)
    batch = hospital_info_upsert(hospitals, spark.createDataFrame(updates, LISTING_UPDATE_SCHEMA))
    assert _sorted(streamed.collect()) == _sorted(batch.collect())
    alpha = streamed.where(F.col("facility_id") == "010001").first()
    # newest release wins; at equal release time the lower rating text sorts first
    assert (alpha["hospital_name"], alpha["source"]) == ("Alpha Tie", "update")
    beta = streamed.where(F.col("facility_id") == "020002").first()
    assert (beta["source"], beta["release_ts"]) == ("base", None)


def test_row_fingerprint_distinguishes_nulls_empties_and_separators(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("", "a"), ("a|1:b", None), ("a", "|1:b"), (None, "a")], "x string, y string"
    )
    keys = [r["k"] for r in df.select(stream_timely.row_fingerprint(["x", "y"]).alias("k")).collect()]
    assert keys[0] == keys[4]
    assert len(set(keys[:4])) == 4


def test_row_fingerprint_ignores_the_session_time_zone(spark):
    rows = spark.createDataFrame([(T(2025, 1, 1, 12, 0),)], "landed_at timestamp")
    first = rows.select(stream_timely.row_fingerprint(["landed_at"]).alias("k")).first()["k"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        second = rows.select(stream_timely.row_fingerprint(["landed_at"]).alias("k")).first()["k"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert first == second


def test_arrivals_found_for_single_files_and_part_folders(spark, scratch_root, sf_small):
    from carepulse.streaming import jobs as stream_jobs

    folder, glob = stream_jobs.arrival_location(spark, sf_small, "timely_effective_care")
    assert (folder, glob) == (sf_small, "timely_effective_care.parquet")
    root = tempfile.mkdtemp(dir=scratch_root)
    spark.read.parquet(os.path.join(sf_small, "timely_effective_care.parquet")).repartition(3).write.parquet(
        os.path.join(root, "timely_effective_care.parquet")
    )
    folder, glob = stream_jobs.arrival_location(spark, root, "timely_effective_care")
    assert glob == "*.parquet" and folder.endswith("timely_effective_care.parquet")
    landed = stream_jobs.stream_land_timely(spark, root)
    assert landed.count() == spark.read.parquet(os.path.join(sf_small, "timely_effective_care.parquet")).count()
