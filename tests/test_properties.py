"""Property tests: operators against brute-force Python on random small tables.

Each example builds one small DataFrame (with nulls, repeated rows and
repeated keys) and compares the Spark result with a direct computation.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepulse.functions import pad_identifier, parse_decimal, percent_half_up
from carepulse.operators import global_ntile, key_repeat_rows, nulls_last_key, pick_row_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", None])
texts = st.one_of(st.none(), st.sampled_from(["", "x", "y", "z", "Z", "é"]))
small_ints = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


@SETTINGS
@given(st.lists(st.tuples(keys, small_ints, texts, st.integers(0, 9)), min_size=0, max_size=25))
def test_pick_row_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, o long, t string, p long")
    got = {
        r["k"]: (r["o"], r["t"], r["p"])
        for r in pick_row_per_key(df, ["k"], [F.col("o"), nulls_last_key("t")], ["o", "t", "p"], largest=False).collect()
    }

    def sort_key(row):
        _, o, t, p = row
        # ascending order, null first for the plain column (struct order),
        # nulls last for the text, then the payload
        return (o is not None, o if o is not None else 0, t is None, t or "", p)

    expected = {}
    for row in rows:
        best = expected.get(row[0])
        if best is None or sort_key(row) < sort_key(best):
            expected[row[0]] = row
    assert got == {k: (r[1], r[2], r[3]) for k, r in expected.items()}


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.integers(1, 5)), min_size=0, max_size=40),
    st.integers(min_value=1, max_value=6),
    st.integers(min_value=1, max_value=5),
)
def test_global_ntile_matches_builtin(spark, values, tiles, partitions):
    rows = [(f"id{i:03d}", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = {r["id"]: r["t"] for r in global_ntile(df, tiles, order, "t", partitions=partitions).collect()}
    builtin = {
        r["id"]: r["t"] for r in df.select("id", F.ntile(tiles).over(Window.orderBy(*order)).alias("t")).collect()
    }
    assert ours == builtin


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=0, max_size=30))
def test_key_repeat_rows_matches_brute_force(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    counts = {}
    for i in ids:
        counts[i] = counts.get(i, 0) + 1
    assert key_repeat_rows(df, ["id"]).first()["key_repeat_rows"] == sum(n for n in counts.values() if n > 1)


_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

number_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[+-]?[0-9]{1,4}(\.[0-9]{0,4})?\Z"),
    st.text(alphabet=" 0123456789.,-+eNaA_d", max_size=6),
)


@SETTINGS
@given(st.lists(number_texts, min_size=1, max_size=30))
def test_parse_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["x"] for r in df.select(parse_decimal("v").alias("x")).collect()]
    expected = [float(v) if v is not None and _DECIMAL.fullmatch(v) else None for v in values]
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789AB-", max_size=8)), min_size=1, max_size=30))
def test_pad_identifier_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["x"] for r in df.select(pad_identifier("v").alias("x")).collect()]
    assert got == [None if v is None else ("0" * (6 - len(v)) + v if len(v) < 6 else v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 10_000)), min_size=1, max_size=30))
def test_percent_half_up_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r["p"] for r in df.select(percent_half_up("n", "d", 1).alias("p")).collect()]
    expected = [
        None if d == 0 else float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        for n, d in pairs
    ]
    assert got == expected
