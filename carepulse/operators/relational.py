"""Generic relational operators: DataFrame -> DataFrame.

The operators here take their key and value columns as arguments and know
nothing about hospitals.  Several of them replace a window over a key with an
aggregation: an aggregate combines rows map-side before the shuffle, so a key
that holds a third of all rows still ships one partial row per task, while a
window would pull every row of that key into a single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def standardize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Normalise headers: lower case, non-word characters to ``_``, runs of
    ``_`` collapsed, outer ``_`` stripped.  ``renames`` then maps normalised
    names to preferred ones.

    Raises ``ValueError`` when two headers normalise to the same name.
    """
    names = []
    for original in df.columns:
        name = re.sub(r"[^\w]", "_", original.lower())
        name = re.sub(r"_+", "_", name).strip("_")
        names.append((renames or {}).get(name, name))
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(
                f"columns {seen[name]!r} and {original!r} both normalise to {name!r}"
            )
        seen[name] = original
    return df.toDF(*names)


def select_available(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null in any of ``columns``."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def nulls_last_key(c: Column | str) -> Column:
    """A sort key that orders like ``c`` ascending with nulls last.

    Structs compare field by field and a null field sorts first, so the
    leading ``isNull`` flag moves nulls behind every value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(c.isNull().alias("is_null"), c.alias("value"))


def pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    largest: bool = True,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the row whose ``order`` struct is largest (or smallest).

    ``order`` is a list of sort-key columns compared left to right; a struct
    comparison treats a null field as smaller than any value.  The payload
    columns are carried inside the same struct, so the choice is
    deterministic even when the order ties, and the whole selection is a
    single aggregation with a map-side partial step (skew-safe).
    ``extra_aggs`` are more aggregate expressions over the same groups.
    """
    fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    packed = F.struct(*fields)
    best = (F.max(packed) if largest else F.min(packed)).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    extra_names = [c for c in out.columns if c not in set(keys) | {"_best"}]
    return out.select(
        *keys, *[F.col("_best")[c].alias(c) for c in payload], *extra_names
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    payload: Sequence[str],
) -> DataFrame:
    """First row per key by an explicit order column (file order), even when
    that row's values are null.  ``order_by`` must be unique within a key for
    the choice to be unambiguous.
    """
    return pick_row_per_key(df, keys, [F.col(order_by)], payload, largest=False)


def attach_group_flag(df: DataFrame, key: str, flag: str, out: str) -> DataFrame:
    """Put "any row of my group has ``flag``" on every row as ``out``.

    Aggregates the flag per key (partial aggregation, so a hot key is cheap)
    and joins the per-key result back; adaptive execution turns the join into
    a broadcast when the per-key table is small, and splits a skewed key's
    partition otherwise.  Rows with a null key get a null ``out``.
    """
    per_key = df.groupBy(key).agg(F.bool_or(F.col(flag)).alias(out))
    return df.join(per_key, on=key, how="left")


def left_enrich(df: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join to a right side unique on ``key``; unmatched rows keep nulls."""
    return df.join(right, on=key, how="left")


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null child keys that no parent row carries."""
    keys = child.select(F.col(child_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull())
    return keys.join(parents, on="_key", how="left_anti").withColumnRenamed("_key", child_key)


def share_of_group(
    df: DataFrame, group: Sequence[str], cell: Sequence[str], count_name: str = "count"
) -> DataFrame:
    """Row counts per ``group + cell`` and each count's share of its group.

    The window runs over the aggregated cells only, never over raw rows.
    """
    counts = df.groupBy(*group, *cell).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*group))
    return counts.withColumn("_group_total", total)


def distinct_count_by(df: DataFrame, group: Sequence[str], column: str, alias: str) -> DataFrame:
    """Per group, the number of distinct non-null values of ``column``.

    Kept apart from other aggregates of the same groups on purpose: a
    distinct count mixed into an aggregation makes Spark keep the other
    aggregates' partial buffers per (group, value), which is costly for
    percentile buffers.  Join the result back on ``group``.
    """
    return (
        df.select(*group, column)
        .where(F.col(column).isNotNull())
        .distinct()
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias(alias))
    )


def key_repeat_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row DataFrame: how many rows share their key with another row.

    Every row of a repeated key counts (keys 1, 2, 2, 3 give 2), and null
    keys equal each other, as ``groupBy`` groups nulls together.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("key_repeat_rows")
    )
