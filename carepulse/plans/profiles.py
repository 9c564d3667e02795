"""One nested record per hospital, for look-up pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.parsing import pad_identifier, parse_decimal, parse_extract_date

#: The record's lists and their entries.
LISTS = {
    "readmissions": "struct<fiscal_year:int,measure_name:string,excess_readmission_ratio:double>",
    "timely_care": "struct<measure_id:string,end_date:date,score:string>",
    "complications": "struct<measure_id:string,compared_to_national:string,score:double>",
}
_ENTRIES = LISTS | {
    "listing": "struct<hospital_name:string,state:string,hospital_overall_rating:string>",
    "spending": "struct<source_line:bigint,mspb_score:double>",
}


def _entries(rows: DataFrame, kind: str, *fields: Column | str) -> DataFrame:
    """The rows as entries of one kind, with nulls for the other kinds."""
    columns = [(F.struct(*fields) if name == kind else F.lit(None)).cast(entry).alias(name) for name, entry in _ENTRIES.items()]
    return rows.select(pad_identifier("facility_id").alias("facility_id"), *columns)


def hospital_profiles(
    listing: DataFrame, program_rows: DataFrame, timely_scores: DataFrame, complications: DataFrame, spending: DataFrame
) -> DataFrame:
    """A record for each hospital of the current listing, with its facts from four sources.

    ``program_rows`` holds the readmission rows of all program years and ``timely_scores``
    the current timely-care scores.  All sources go into one table of entries, which is
    shuffled once: tasks first drop repeated entries of a hospital, so only different ones
    travel.  Lists are sorted by their entries' fields, nulls first, and are empty where a
    hospital has no entry.  ``mspb_score`` is that of the first spending row.
    """
    entries = [
        _entries(listing, "listing", "hospital_name", "state", "hospital_overall_rating"),
        _entries(program_rows, "readmissions", "fiscal_year", "measure_name", "excess_readmission_ratio"),
        _entries(timely_scores, "timely_care", "measure_id", parse_extract_date("end_date"), "score"),
        _entries(complications, "complications", "measure_id", "compared_to_national", parse_decimal("score")),
        _entries(spending, "spending", "source_line", parse_decimal("score")),
    ]
    rows = entries[0]
    for more in entries[1:]:
        rows = rows.unionByName(more)
    profiles = rows.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.max("listing").alias("listing"),
        F.min("spending").alias("spending"),
        *[F.sort_array(F.collect_set(name)).alias(name) for name in LISTS],
    )
    return profiles.where(F.col("listing").isNotNull()).select("facility_id", "listing.*", "spending.mspb_score", *LISTS)
