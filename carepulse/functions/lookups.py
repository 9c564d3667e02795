"""Reference lookups used to recode raw text, and the helper that applies them.

Each lookup is a literal Spark map, so Catalyst folds it into the projection:
no join and no shuffle, whatever the table size.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# HHS regions: region number -> two-letter state and territory codes.
HHS_REGION_STATES = {
    1: ["CT", "ME", "MA", "NH", "RI", "VT"],
    2: ["NJ", "NY", "PR", "VI"],
    3: ["DE", "DC", "MD", "PA", "VA", "WV"],
    4: ["AL", "FL", "GA", "KY", "MS", "NC", "SC", "TN"],
    5: ["IL", "IN", "MI", "MN", "OH", "WI"],
    6: ["AR", "LA", "NM", "OK", "TX"],
    7: ["IA", "KS", "MO", "NE"],
    8: ["CO", "MT", "ND", "SD", "UT", "WY"],
    9: ["AZ", "CA", "HI", "NV", "GU", "AS"],
    10: ["AK", "ID", "OR", "WA"],
}

STATE_TO_REGION = {
    state: f"Region {number}"
    for number, states in HHS_REGION_STATES.items()
    for state in states
}

# Ownership text as published -> ownership category.  Matching is exact.
OWNERSHIP_CATEGORIES = {
    "Government - Federal": "Government",
    "Government - Hospital District or Authority": "Government",
    "Government - Local": "Government",
    "Government - State": "Government",
    "Proprietary": "For-Profit",
    "Voluntary non-profit - Church": "Non-Profit",
    "Voluntary non-profit - Other": "Non-Profit",
    "Voluntary non-profit - Private": "Non-Profit",
    "Tribal": "Tribal",
    "Physician": "Physician-Owned",
}

# Key timely-and-effective-care measures: measure id -> description.
KEY_MEASURES = {
    "OP_18b": "ED Wait Time (median minutes)",
    "OP_22": "ED Left Without Being Seen (%)",
    "IMM_3": "Healthcare Workers Influenza Vaccination (%)",
    "SEP_1": "Sepsis Bundle Compliance (%)",
    "OP_23": "ED Head CT Results Within 45 Minutes (%)",
    "EDV": "Emergency Department Volume",
}

# Timely-care measures of which a smaller score is better.
LESS_IS_BETTER = ["OP_18b", "OP_18c", "OP_22", "OP_40", "OP_3b", "ED_2", "PC_01", "SAFE_OPI"]

# Readmission conditions of the reduction program, in report order.
READMISSION_CONDITIONS = ["AMI", "HF", "PN", "COPD", "THA/TKA", "CABG"]

# Emergency-department volume categories reported under EDV.
EDV_CATEGORIES = ["low", "medium", "high", "very high"]


def literal_map(mapping: dict) -> Column:
    """A ``MapType`` literal built from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def map_lookup(c: Column | str, mapping: dict) -> Column:
    """Exact, case-sensitive recode; unmapped and null values give null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(literal_map(mapping), c)


def hhs_region(state: Column | str) -> Column:
    """``Region N`` for a state code, null when the code is not mapped."""
    return map_lookup(state, STATE_TO_REGION)


def ownership_category(ownership: Column | str) -> Column:
    """Ownership category of a published ownership text, null when unlisted."""
    return map_lookup(ownership, OWNERSHIP_CATEGORIES)
