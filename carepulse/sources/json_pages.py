"""Records of a paged JSON interface, landed as one row per fetched page.

A landed page carries the dataset id, the offset of its first record, the
HTTP status and the body: a JSON array of flat objects whose keys may vary
from page to page.  Parsing is a parallel scan over pages: failed fetches
are skipped, a page fetched more than once is taken once, and every object
becomes a row with one text column per key seen anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.relational import pick_row_per_key

# Explicit schema of a page body: an array of objects with text values.
BODY_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

PAGE_KEY = ["dataset_id", "page_offset"]

HTTP_OK = 200


def unique_pages(pages: DataFrame) -> DataFrame:
    """Successful pages, one per (dataset, offset): the first fetch by page id."""
    ok = pages.where((F.col("http_status") == HTTP_OK) & F.col("body").isNotNull())
    return pick_row_per_key(ok, PAGE_KEY, [F.col("page_id")], ["body"], largest=False)


def page_records(pages: DataFrame) -> DataFrame:
    """One row per object of every unique page: dataset_id, page_offset,
    record_index (0-based position in the page) and ``record``, a map of the
    object's keys to their text values."""
    parsed = unique_pages(pages).select(*PAGE_KEY, F.from_json("body", BODY_SCHEMA).alias("_records"))
    return parsed.select(*PAGE_KEY, F.posexplode("_records").alias("record_index", "record")).select(
        *PAGE_KEY, F.col("record_index").cast("int"), "record"
    )


def seen_keys(records: DataFrame) -> list[str]:
    """Distinct object keys over all records, sorted.

    The result has one entry per distinct key name (a schema, not data),
    found with a distributed distinct before it reaches the driver.
    """
    keys = records.select(F.explode(F.map_keys("record")).alias("key")).distinct()
    return sorted(r["key"] for r in keys.collect())


def flatten_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spread the record maps into text columns, in ``columns`` order; a key
    an object lacks gives null."""
    return records.select(*PAGE_KEY, "record_index", *[F.col("record")[k].alias(k) for k in columns])


def parse_pages(pages: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Flat table of all records: the expected columns first (present even
    when no page carries them), then any other key seen, alphabetically."""
    records = page_records(pages)
    extra = [k for k in seen_keys(records) if k not in set(expected)]
    return flatten_records(records, [*expected, *extra])
