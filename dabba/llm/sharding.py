"""Sharding by a hierarchical weighted hash tree: region, then rack, then shard.

At every level each child draws a number from a hash of the row's key and the child's name,
scaled by the child's weight, and the least draw wins. A child therefore receives keys in
proportion to its weight, and the only keys that move when weights change are those of the
changed subtree: a child that gains weight only takes keys in, one that loses weight only gives
keys away, and its siblings keep everything else.

A tree is a list of regions, ``(name, [(rack, [(shard, weight), ...]), ...])``; a rack or region
weighs as much as its shards. A null key counts as one more key value, so rows with a null key
share a shard. Equal keys always share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.numbering import running_start, uniform

Rack = tuple[str, list[tuple[int, float]]]
Tree = list[tuple[str, list[Rack]]]


def even_tree(shards: int, racks_per_region: int = 3, shards_per_rack: int = 4) -> Tree:
    """Shards 0, 1, ... of equal weight, filling racks and regions in order."""
    racks = [
        (f"rack{start}", [(s, 1.0) for s in range(start, min(start + shards_per_rack, shards))])
        for start in range(0, shards, shards_per_rack)
    ]
    return [
        (f"region{start}", racks[start : start + racks_per_region])
        for start in range(0, len(racks), racks_per_region)
    ]


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and a region that holds one new shard: rows move into that shard only."""
    return [*tree, (f"region-of-{shard}", [(f"rack-of-{shard}", [(shard, weight)])])]


def _literal(tree: Tree) -> Column:
    def node(name: str, weight: float, children: Column | None, shard: int | None = None) -> Column:
        own = [F.lit(name).alias("name"), F.lit(float(weight)).alias("weight")]
        return F.struct(*own, children.alias("children") if children is not None else F.lit(shard).alias("shard"))

    regions = []
    for region, racks in tree:
        nodes = []
        for rack, shards in racks:
            leaves = F.array(*[node(f"{region}/{rack}/{s}", w, None, s) for s, w in shards])
            nodes.append(node(f"{region}/{rack}", sum(w for _, w in shards), leaves))
        total = sum(w for _, shards in racks for _, w in shards)
        regions.append(node(region, total, F.array(*nodes)))
    return F.array(*regions)


def _winner(children: Column, key: Column) -> Column:
    """The child with the least hash draw; children without weight never win."""

    def draw(child: Column) -> Column:
        waiting = -F.log(uniform(key, child["name"])) / child["weight"]
        return F.when(child["weight"] > 0, F.struct(waiting.alias("draw"), child.alias("child")))

    drawn = F.transform(children, draw)
    return F.array_min(drawn)["child"]


def assign_shards(docs: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``docs`` with ``name``, the shard that the tree gives to each row's ``key``."""
    return (
        docs.withColumn("_region", _winner(_literal(tree), F.col(key)))
        .withColumn("_rack", _winner(F.col("_region.children"), F.col(key)))
        .withColumn(name, _winner(F.col("_rack.children"), F.col(key))["shard"])
        .drop("_region", "_rack")
    )


def number_slots(placed: DataFrame, order: list[str], shard: str = "shard") -> DataFrame:
    """``placed`` with ``slot``, each row's gapless place in its shard from 0."""
    return running_start(placed, [shard], order, name="slot")
