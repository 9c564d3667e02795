"""Column -> Column helpers: parsing, lookups, rounding and labels."""

from carepulse.functions.labels import bin_values, case_label, quality_tier
from carepulse.functions.lookups import (
    hhs_region,
    literal_map,
    map_lookup,
    ownership_category,
)
from carepulse.functions.parsing import (
    is_decimal_text,
    landed_late,
    membership_flag,
    midnight_utc,
    pad_identifier,
    parse_decimal,
    parse_extract_date,
    threshold_flag,
    yes_flag,
)
from carepulse.functions.rounding import (
    exact_mean,
    percent_half_up,
    round_half_even,
    round_half_up,
    rounded_mean,
    rounded_value,
)

__all__ = [
    "bin_values",
    "case_label",
    "exact_mean",
    "percent_half_up",
    "hhs_region",
    "is_decimal_text",
    "landed_late",
    "literal_map",
    "map_lookup",
    "membership_flag",
    "midnight_utc",
    "ownership_category",
    "pad_identifier",
    "parse_decimal",
    "parse_extract_date",
    "quality_tier",
    "round_half_even",
    "round_half_up",
    "rounded_mean",
    "rounded_value",
    "threshold_flag",
    "yes_flag",
]
