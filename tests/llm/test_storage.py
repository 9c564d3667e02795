"""Intermediate tables replace each other; nothing else is ever deleted."""

from __future__ import annotations

import os

from carepulse.llm.storage import stored


def test_a_replaced_table_is_deleted_and_others_stay(spark, scratch_root):
    path = os.path.join(scratch_root, "own-table")
    spark.range(3).write.mode("overwrite").parquet(path)
    own = spark.read.parquet(path)
    first = stored(own, "first", own)
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert os.path.exists(path) and os.path.exists(folder)
    second = stored(first.selectExpr("id + 1 as id"), "second", first)
    assert not os.path.exists(folder) and sorted(r.id for r in second.collect()) == [1, 2, 3]
