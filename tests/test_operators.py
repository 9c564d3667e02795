"""Generic operators: header normalisation, row picking, group flags, tiles."""

from __future__ import annotations

import contextlib
import io
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepulse.operators import (
    attach_group_flag,
    global_ntile,
    keep_first,
    key_repeat_rows,
    nulls_last_key,
    orphan_keys,
    pick_row_per_key,
    select_available,
    standardize_columns,
)


def test_standardize_columns_cases(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int").toDF(
        "Hospital Name", "STATE", "Score (%)", "Measure ID #", "Excess  Readmission   Ratio"
    )
    assert standardize_columns(df).columns == [
        "hospital_name", "state", "score", "measure_id", "excess_readmission_ratio"
    ]


def test_standardize_columns_keeps_non_ascii_letters(spark):
    df = spark.createDataFrame([(1,)], "a int").toDF("Código Área")
    assert standardize_columns(df).columns == ["código_área"]


def test_standardize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("A b", "a-b")
    with pytest.raises(ValueError, match="a_b"):
        standardize_columns(df)


def test_standardize_columns_renames(spark):
    df = spark.createDataFrame([(1,)], "a int").toDF("Facility Name")
    assert standardize_columns(df, {"facility_name": "hospital_name"}).columns == ["hospital_name"]


def test_select_available_keeps_order_and_skips_missing(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    assert select_available(df, ["a", "x", "b"]).columns == ["a", "b"]


def test_keep_first_keeps_a_null_first_value(spark):
    df = spark.createDataFrame(
        [("1", 3, 0.9), ("1", 1, None), ("1", 2, 1.1), ("2", 5, 1.0)], "k string, line long, v double"
    )
    out = {r["k"]: r["v"] for r in keep_first(df, ["k"], "line", ["v"]).collect()}
    assert out == {"1": None, "2": 1.0}


def test_pick_row_per_key_nulls_last_ascending(spark):
    df = spark.createDataFrame([("1", None, "x"), ("1", "b", "y"), ("1", "a", "z")], "k string, t string, p string")
    out = pick_row_per_key(df, ["k"], [nulls_last_key("t")], ["p"], largest=False).first()
    assert out["p"] == "z"


def test_attach_group_flag_and_null_keys(spark):
    df = spark.createDataFrame(
        [("1", True), ("1", False), ("2", False), (None, True)], "k string, f boolean"
    )
    rows = sorted(attach_group_flag(df, "k", "f", "any_f").collect(), key=lambda r: (r["k"] is None, r["k"] or ""))
    assert [(r["k"], r["any_f"]) for r in rows] == [("1", True), ("1", True), ("2", False), (None, None)]


def test_orphan_keys_distinct_non_null(spark):
    child = spark.createDataFrame([("A",), ("B",), ("B",), ("Z",), (None,)], "fk string")
    parent = spark.createDataFrame([("A",), ("B",), ("C",)], "pk string")
    assert [r["fk"] for r in orphan_keys(child, "fk", parent, "pk").collect()] == ["Z"]


def test_key_repeat_rows_counts_every_row_of_a_repeated_key(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,), (None,)], "id long")
    assert key_repeat_rows(df, ["id"]).first()["key_repeat_rows"] == 4


@pytest.mark.parametrize("n", list(range(0, 14)) + [101])
def test_global_ntile_equals_builtin_ntile(spark, n):
    rng = random.Random(n)
    rows = [(f"f{i:04d}", float(rng.choice([1, 2, 2, 3, 3, 3, 4, 5]))) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v double")
    order = [F.col("v").asc(), F.col("id").asc()]
    ours = {r["id"]: r["t"] for r in global_ntile(df, 4, order, "t", partitions=3).collect()}
    builtin = {r["id"]: r["t"] for r in df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("t")).collect()}
    assert ours == builtin
    if n:
        sizes = [list(ours.values()).count(t) for t in range(1, 5)]
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_global_ntile_does_not_depend_on_partition_count(spark):
    rows = [(f"f{i:03d}", float(i % 7)) for i in range(57)]
    df = spark.createDataFrame(rows, "id string, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {r["id"]: r["t"] for r in global_ntile(df, 4, order, "t", partitions=1).collect()}
    b = {r["id"]: r["t"] for r in global_ntile(df, 4, order, "t", partitions=7).collect()}
    assert a == b


def test_global_ntile_plan_has_no_window_over_rows(spark):
    df = spark.createDataFrame([(f"f{i}", float(i)) for i in range(20)], "id string, v double")
    tiled = global_ntile(df, 4, [F.col("v"), F.col("id")], "t", partitions=4)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        tiled.explain()
    plan = buffer.getvalue()
    assert "ntile" not in plan.lower()
    # the two windows left (offsets and total) run over one row per partition,
    # above the per-partition count
    assert plan.count("Window ") <= 2
    assert plan.index("Window ") < plan.index("HashAggregate")


def test_distinct_count_by_ignores_null_values_and_keeps_null_groups(spark):
    from carepulse.operators import distinct_count_by

    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), (None, "x"), (None, "z"), ("b", None)],
        "g string, v string",
    )
    got = {r["g"]: r["n"] for r in distinct_count_by(df, ["g"], "v", "n").collect()}
    # a group whose values are all null has no row; join back with a default of 0
    assert got == {"a": 2, None: 2}
