"""Sharding by a hierarchical weighted hash tree.

A key descends from the regions to the racks of the region it draws, and to the
shards of that rack.  At each level every child draws a number from the hash of the
key and the child's name, ``-ln(u) / weight``, and the smallest draw wins: children get
keys in proportion to their weights.  A child's draw depends on nothing but itself, so
a changed weight moves keys only between that child's subtree and its siblings.  A
shard added as a region of its own takes keys from everywhere and gives none to others.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.columns import set_aside
from carepulse.llm.storage import stored
from carepulse.operators.sized_join import join_narrow

#: region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def balanced_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """Shards from 0 on, of weight 1, in regions of ``racks`` racks of ``per_rack`` shards."""
    tree: Tree = {}
    for shard in range(shards):
        region, place = divmod(shard, racks * per_rack)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{place // per_rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, as a region of its own: no key moves between the others."""
    return {**tree, f"shard{shard}": {"rack0": {shard: weight}}}


def _draw(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child that wins the draw of ``key``."""
    draws = []
    for name, (weight, value) in children.items():
        # 53 bits of the hash as a number between 0 and 1, both excluded
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.ln(u) / F.lit(weight)).alias("draw"), value.alias("value")))
    return (draws[0] if len(draws) == 1 else F.least(*draws))["value"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key.  Children of weight 0 or less get nothing."""
    regions = {}
    for region, racks in tree.items():
        inner = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{s}": (w, F.lit(s)) for s, w in shards.items() if w > 0}
            if leaves:
                inner[f"{region}/{rack}"] = (sum(w for w, _ in leaves.values()), _draw(key, leaves))
        if inner:
            regions[region] = (sum(w for w, _ in inner.values()), _draw(key, inner))
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")
    return _draw(key, regions)


def document_key(docs: DataFrame) -> Column:
    """``doc_id`` as the key; documents without one are spread by their text."""
    text = F.coalesce(F.xxhash64("text").cast("string"), F.lit("")) if "text" in docs.columns else F.lit("")
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), text))


def with_slots(placed: DataFrame, rows_per_block: int = 100_000) -> DataFrame:
    """Adds ``slot``, each row's place in its ``shard``, gapless from 0.

    Rows are counted in blocks of about ``rows_per_block`` and numbered within them,
    so no task sorts a whole shard.
    """
    blocks = max(1, ceil(placed.count() / rows_per_block))
    ties = [c for c in placed.columns if c.lower() in ("text", "text_crc32")]
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("doc_id", *ties), F.lit(blocks)).cast("int"))
    counts = placed.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    counts = stored(counts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")), "shard-blocks")
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id", *ties))
    numbered = placed.withColumn("slot", within.cast("long") - 1)
    out = join_narrow(numbered, counts, ["shard", "_block"], "inner")
    return out.select(*[c for c in placed.columns if c != "_block"], (F.col("slot") + F.col("_before")).alias("slot"))


def assign_shards(docs: DataFrame, tree: Tree) -> DataFrame:
    """Adds ``shard`` and ``slot`` by ``doc_id``; columns of these names are replaced.

    Equal ids share a shard; documents without an id are placed by their text.
    """
    docs = docs.drop("shard", "slot")
    packed, unpacked = set_aside(docs, *[c.lower() for c in docs.columns if c.lower() in ("doc_id", "text")])
    return unpacked(with_slots(packed.withColumn("shard", shard_of(document_key(packed), tree))), "shard", "slot")
