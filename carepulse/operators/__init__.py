"""Generic DataFrame -> DataFrame operators."""

from carepulse.operators.relational import (
    attach_group_flag,
    distinct_count_by,
    filter_not_null,
    keep_first,
    key_repeat_rows,
    left_enrich,
    nulls_last_key,
    orphan_keys,
    pick_row_per_key,
    require_columns,
    select_available,
    share_of_group,
    standardize_columns,
)
from carepulse.operators.tiles import global_ntile, global_position, tile_of_position

__all__ = [
    "attach_group_flag",
    "distinct_count_by",
    "filter_not_null",
    "global_ntile",
    "global_position",
    "keep_first",
    "key_repeat_rows",
    "left_enrich",
    "nulls_last_key",
    "orphan_keys",
    "pick_row_per_key",
    "require_columns",
    "select_available",
    "share_of_group",
    "standardize_columns",
    "tile_of_position",
]
