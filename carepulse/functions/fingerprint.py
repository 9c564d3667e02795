"""One short value that stands for a whole row."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str], timestamps: Collection[str] = ("landed_at",)) -> Column:
    """SHA-256 of an unambiguous encoding of a row.

    Each value is written with its length in front (so separators inside
    values cannot collide), nulls get a marker of their own (so null equals
    null and differs from empty text), and the columns named in ``timestamps``
    are encoded as epoch microseconds (independent of the session time zone).
    """
    parts = []
    for c in columns:
        value = (F.unix_micros(F.col(c)) if c in timestamps else F.col(c)).cast("string")
        parts.append(F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("~")))
    return F.sha2(F.concat_ws("|", *parts), 256)
