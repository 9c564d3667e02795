"""Sources and sinks: CSV extracts, paged JSON, landing, the transform stage."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carepulse.plans.transform_stage import MissingInputError, build_processed_tables
from carepulse.sources.csv import read_extract_csv, write_csv
from carepulse.sources.json_pages import parse_pages
from carepulse.sources.landing import LandingError, land_all, land_dataset
from carepulse.sources.registry import DATASETS, dataset
from carepulse.sources.tables import table_path


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _fresh(scratch_root: str) -> str:
    return tempfile.mkdtemp(dir=scratch_root)


def test_registry_has_five_unique_datasets():
    assert [d.name for d in DATASETS] == [
        "hospital_general_info", "readmissions", "timely_effective_care", "medicare_spending", "complications_deaths"
    ]
    assert len({d.dataset_id for d in DATASETS}) == 5
    assert dataset("readmissions").landed_name == "readmissions"


def test_read_extract_csv_quotes_newlines_and_null_tokens(spark, scratch_root):
    folder = _fresh(scratch_root)
    # made-up extract rows for the test
    text = (
        'Facility ID,Hospital Name,Score (%),Footnote\n'
        '010001,"Main, Street ""North"" Hospital",12,"line one\nline two"\n'
        '010002,Plain,N/A,\n'
        '010003,Other,Not Available,NULL\n'
    )
    with open(os.path.join(folder, "extract.csv"), "w") as f:
        f.write(text)
    df = read_extract_csv(spark, folder, multiline=True, with_order=True)
    assert df.columns[:4] == ["facility_id", "hospital_name", "score", "footnote"]
    rows = df.orderBy("_source_row").collect()
    assert rows[0]["facility_id"] == "010001"
    assert rows[0]["hospital_name"] == 'Main, Street "North" Hospital'
    assert rows[0]["footnote"] == "line one\nline two"
    assert rows[1]["score"] is None and rows[1]["footnote"] is None
    assert rows[2]["score"] == "Not Available"
    assert rows[2]["footnote"] is None


def test_csv_round_trip(spark, scratch_root):
    folder = _fresh(scratch_root)
    df = spark.createDataFrame([("010001", 'a "q", b'), ("000002", None)], "facility_id string, name string")
    write_csv(df, os.path.join(folder, "out"))
    back = read_extract_csv(spark, os.path.join(folder, "out"))
    assert _sorted(back.collect()) == _sorted(df.collect())


def _pages(spark):
    # made-up pages of a paged interface for the test
    rows = [
        (1, "ds", 0, 200, json.dumps([{"facility_id": "010001", "score": "1.00"}, {"facility_id": "10002"}])),
        (2, "ds", 0, 200, json.dumps([{"facility_id": "010001", "score": "1.00"}, {"facility_id": "10002"}])),
        (3, "ds", 2, 503, None),
        (4, "ds", 2, 200, json.dumps([{"facility_id": "010003", "footnote": "Ünïcode  text", "extra": "x"}])),
        (5, "ds", 3, 200, "[]"),
    ]
    return spark.createDataFrame(
        rows, "page_id long, dataset_id string, page_offset long, http_status int, body string"
    ).withColumn("fetched_at", F.current_timestamp())


def test_parse_pages_dedups_skips_failures_and_unions_keys(spark):
    out = parse_pages(_pages(spark), ["facility_id", "score", "footnote", "never_seen"])
    assert out.columns == [
        "dataset_id", "page_offset", "record_index", "facility_id", "score", "footnote", "never_seen", "extra"
    ]
    rows = sorted(out.collect(), key=lambda r: (r["page_offset"], r["record_index"]))
    assert [(r["page_offset"], r["record_index"], r["facility_id"]) for r in rows] == [
        (0, 0, "010001"), (0, 1, "10002"), (2, 0, "010003")
    ]
    assert rows[1]["score"] is None
    assert rows[2]["footnote"] == "Ünïcode  text"
    assert all(r["never_seen"] is None for r in rows)


def test_land_all_continues_after_a_failure(spark, scratch_root):
    zone = _fresh(scratch_root)
    good = spark.createDataFrame([("1", None), ("1", None), ("2", "x")], "a string, b string")

    def broken():
        raise OSError("source unavailable")

    sources = {d.name: (lambda: good) for d in DATASETS}
    sources["readmissions"] = broken
    audit = {r["dataset"]: r for r in land_all(spark, sources, zone).collect()}
    assert list(audit) == [d.name for d in DATASETS]
    assert audit["readmissions"]["status"] == "failed"
    assert "source unavailable" in audit["readmissions"]["error"]
    assert audit["readmissions"]["rows"] is None
    ok = audit["hospital_general_info"]
    assert (ok["status"], ok["rows"], ok["columns"], ok["error"]) == ("success", 3, 2, None)
    landed = spark.read.parquet(ok["output_path"])
    assert _sorted(landed.collect()) == _sorted(good.collect())
    with pytest.raises(LandingError):
        land_dataset(dataset("readmissions"), broken, zone)


def test_landing_twice_replaces_the_copy(spark, scratch_root):
    zone = _fresh(scratch_root)
    df = spark.createDataFrame([("1",), ("2",)], "a string")
    land_dataset(dataset("medicare_spending"), lambda: df, zone)
    record = land_dataset(dataset("medicare_spending"), lambda: df, zone)
    assert spark.read.parquet(record.output_path).count() == 2


def test_transform_stage_refuses_missing_inputs(spark, scratch_root, sf_small):
    out = _fresh(scratch_root)
    inputs = {n: table_path(sf_small, n) for n in ("hospital_general_info", "readmissions", "medicare_spending")}
    inputs["timely_effective_care"] = os.path.join(scratch_root, "does-not-exist")
    with pytest.raises(MissingInputError, match="timely_effective_care"):
        build_processed_tables(spark, inputs, out)
    assert os.listdir(out) == []


def test_transform_stage_rerun_gives_same_tables(spark, scratch_root, sf_small):
    out = _fresh(scratch_root)
    inputs = {n: table_path(sf_small, n) for n in
              ("hospital_general_info", "readmissions", "timely_effective_care", "medicare_spending")}
    first = {r["table_name"]: r["rows"] for r in build_processed_tables(spark, inputs, out).collect()}
    master_1 = _sorted(spark.read.parquet(os.path.join(out, "hospital_master")).collect())
    second = {r["table_name"]: r["rows"] for r in build_processed_tables(spark, inputs, out).collect()}
    assert first == second
    assert _sorted(spark.read.parquet(os.path.join(out, "hospital_master")).collect()) == master_1
    assert first["hospital_master"] == spark.read.parquet(inputs["hospital_general_info"]).count()


def test_transform_stage_from_csv_extracts(spark, scratch_root, sf_small):
    csv_root = _fresh(scratch_root)
    names = ("hospital_general_info", "readmissions", "timely_effective_care", "medicare_spending")
    for name in names:
        df = spark.read.parquet(table_path(sf_small, name))
        if name == "medicare_spending":
            # the extract file carries rows in line order and no line number
            df = df.orderBy("source_line").drop("source_line").coalesce(1)
        write_csv(df, os.path.join(csv_root, name))
    out_csv, out_parquet = _fresh(scratch_root), _fresh(scratch_root)
    inputs_csv = {n: os.path.join(csv_root, n) for n in names}
    counts = build_processed_tables(spark, inputs_csv, out_csv, input_format="csv", output_format="csv").collect()
    inputs_parquet = {n: table_path(sf_small, n) for n in names}
    build_processed_tables(spark, inputs_parquet, out_parquet)
    from_csv = spark.read.option("header", True).csv(os.path.join(out_csv, "hospital_master"))
    from_parquet = spark.read.parquet(os.path.join(out_parquet, "hospital_master"))
    cols = ["facility_id", "star_rating", "mspb_score", "readmission_rate", "quality_tier"]
    as_text = from_parquet.select(*[F.col(c).cast("string").alias(c) for c in cols])
    assert _sorted(from_csv.select(*cols).collect()) == _sorted(as_text.collect())
    assert {r["table_name"]: r["rows"] for r in counts}["hospital_master"] == from_parquet.count()


def test_line_breaks_inside_quoted_fields_keep_rows_whole(spark, scratch_root):
    # made-up listing: an address of two lines
    path = os.path.join(scratch_root, "two-line-address.csv")
    with open(path, "w") as file:
        file.write('facility_id,address\n010001,"1 Main St\nSuite 2"\n010002,plain\n')
    rows = [tuple(r) for r in read_extract_csv(spark, path).orderBy("facility_id").collect()]
    assert rows == [("010001", "1 Main St\nSuite 2"), ("010002", "plain")]
