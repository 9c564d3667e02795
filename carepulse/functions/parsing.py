"""Column helpers that parse raw extract text.

Raw extracts carry every measure as text, with suppression markers such as
``Not Available``, ``N/A`` or ``Too Few to Report`` in place of numbers, and
identifiers that may have lost their leading zeros on the way.  These helpers
turn that text into typed columns without ever raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A value counts as a number only when the whole text is a plain decimal
# number: optional sign, digits with an optional fraction.  No blanks, thousands
# separators, exponents, letters or NaN/Infinity spellings.  The pattern ends
# with \z, not $, because $ would also accept a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Certification numbers are six characters long.
FACILITY_ID_WIDTH = 6

# Dates in the extracts are written month/day/year.
EXTRACT_DATE_FORMAT = "MM/dd/yyyy"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_identifier(c: ColumnOrName, width: int = FACILITY_ID_WIDTH) -> Column:
    """Left-pad an id with zeros to ``width`` characters; never truncate.

    ``10001`` becomes ``010001``; ``1234567`` stays as it is; null stays null.
    ``lpad`` alone would cut long values, so it only runs on short ones.
    """
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def is_decimal_text(c: ColumnOrName) -> Column:
    """True when the text is wholly a decimal number; null for null input."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: ColumnOrName) -> Column:
    """Text -> double when it is wholly a decimal number, else null.

    The regular expression guard keeps out what a cast would accept but the
    extracts never mean as numbers (``NaN``, ``1d``, ``1e3``, `` 42``,
    ``1,234``), so no NaN can reach a comparison.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def yes_flag(c: ColumnOrName) -> Column:
    """True when the lower-cased text is exactly ``yes``; null gives false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("yes"), F.lit(False))


def threshold_flag(c: ColumnOrName, threshold: float = 1.0) -> Column:
    """True when the value is strictly above ``threshold``; null gives false."""
    return F.coalesce(_col(c) > F.lit(threshold), F.lit(False))


def membership_flag(c: ColumnOrName, members) -> Column:
    """True when the value is one of ``members``; null gives false."""
    return F.coalesce(_col(c).isin(list(members)), F.lit(False))


def parse_extract_date(c: ColumnOrName) -> Column:
    """``MM/DD/YYYY`` text -> date; anything else (including null) -> null."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.try_to_date(c, EXTRACT_DATE_FORMAT),
    )


def midnight_utc(c: ColumnOrName, plus_days: int = 0) -> Column:
    """Midnight UTC of an ``MM/DD/YYYY`` date (plus whole days), as a timestamp.

    Built from the day number, so the session time zone plays no part.
    """
    days = F.unix_date(parse_extract_date(c)) + F.lit(plus_days)
    return F.timestamp_seconds(days.cast("long") * F.lit(86400))


def landed_late(end_date: ColumnOrName, landed_at: ColumnOrName, days: int = 180) -> Column:
    """True when ``landed_at`` is more than ``days`` days after the period end.

    Exactly ``days`` days is on time.  A period end that is not a valid date
    gives null.
    """
    return _col(landed_at) > midnight_utc(end_date, days)
