"""A hash tree over a data set whose nodes keep the hash states before each child.

Rows are leaves. Within a group, every ``FANOUT`` consecutive nodes become their hash until one node
remains, the group's subroot; subroots in order of their group are combined in the same way to the
root. All digests are SHA-256 as lower-case hexadecimal text, and a node hashes its children's digests
one after another.

Every node stores the state its hash had before each child. To see what a changed leaf does to the
root, ``folded_root`` takes up the state before that leaf, feeds the new digest and only the siblings
to its right, and goes on in the same way at every level above.

A group may hold any share of all rows: leaves are numbered by range, and a node is built from at most
``FANOUT`` rows. A null group comes first. Rows that repeat group and order are interchangeable; each
is a leaf of its own. An empty table has no root and gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dabba.llm.ordering import with_positions
from dabba.llm.sha_states import absorb, blocks_of, finish, first_states, state_bytes, states_from
from dabba.llm.storage import stored

FANOUT = 16
_STEP = "array<struct<slot: int, state: binary, left: string, right: string>>"


def leaf_digest(*columns: str) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and the value, and ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def _node(children: pa.Array) -> pa.Array:
    """Digest of each node from its children's joined digests, and the states before each child."""
    blocks, starts = blocks_of(children)
    sizes = np.diff(starts)
    before = np.zeros((len(blocks), 32), np.uint8)
    state = first_states(len(children))
    for slot in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > slot)
        at = starts[rows] + slot
        before[at] = state_bytes(state[:, rows])
        state[:, rows] = absorb(state[:, rows], blocks[at])
    digests = [d.tobytes().decode() for d in finish(state, sizes)]
    states = [before[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
    return pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(states, pa.binary())], ["digest", "states"])


def _fold(leaves: pa.Array, slots: pa.Array, states: pa.Array, right: pa.Array) -> pa.Array:
    """The root above each leaf, from the state before it and its right siblings on every level."""
    current = blocks_of(leaves)[0].copy()
    starts = np.concatenate([[0], np.cumsum(np.diff(slots.offsets.to_numpy()))])
    slot = slots.flatten().to_numpy(zero_copy_only=False)
    resumed = np.frombuffer(b"".join(states.flatten().to_pylist()), np.uint8).reshape(-1, 32)
    siblings, first = blocks_of(right.flatten())
    depth = np.diff(starts)
    for level in range(int(depth.max(initial=0))):
        rows = np.flatnonzero(depth > level)
        at = starts[rows] + level
        state = absorb(states_from(resumed[at]), current[rows])
        after = first[at + 1] - first[at]
        for i in range(int(after.max(initial=0))):
            some = np.flatnonzero(after > i)
            state[:, some] = absorb(state[:, some], siblings[first[at[some]] + i])
        current[rows] = finish(state, slot[at] + 1 + after)
    return pa.array([digest.tobytes().decode() for digest in current], pa.string())


@dataclass(frozen=True)
class Tree:
    """Leaves (group, position, members, digest and others) and the levels of nodes above them.

    A node has the columns of a leaf and ``children``, their joined digests, and ``states``, the hash
    states before each of them, 32 bytes each. ``members`` counts the nodes of a level in a group.
    """

    leaves: DataFrame
    levels: list[DataFrame]

    def tops(self) -> DataFrame:
        """The last node of each group: (group, digest)."""
        tops = [rows.where("members = 1").select("group", "digest") for rows in [self.leaves, *self.levels]]
        found = tops[0]
        for more in tops[1:]:
            found = found.union(more)
        return found


def _grown(leaves: DataFrame) -> Tree:
    """The levels above ``leaves``, each a sixteenth of the one below."""
    levels, below = [], leaves
    largest = leaves.agg(F.max("members")).first()[0] or 0
    while largest > 1:
        ordered = F.array_sort(F.collect_list(F.struct("position", "digest")))
        parents = (
            below.where("members > 1")
            .groupBy("group", F.floor(F.col("position") / FANOUT).alias("position"), F.ceil(F.col("members") / FANOUT).alias("members"))
            .agg(F.array_join(ordered["digest"], "").alias("children"))
        )
        below = stored(parents.withColumn("node", F.arrow_udf(_node, "struct<digest: string, states: binary>")("children")).select("group", "position", "members", "children", "node.*"))
        levels.append(below)
        largest = -(-largest // FANOUT)
    return Tree(leaves, levels)


def build(rows: DataFrame, group: str, order: list[Column | str], digest: str) -> tuple[Tree, Tree]:
    """The trees of all groups, and the tree that joins their subroots.

    ``rows`` holds a leaf's digest in column ``digest``; all its columns stay in the leaves' struct
    ``row``. It is read once.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    leaves = rows.select(
        key.alias("group"), F.struct(*ordered).alias("at"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row")
    )
    groups = _grown(stored(with_positions(stored(leaves), "group", ["at", "digest"]).drop("at")))
    tops = stored(groups.tops().select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"))
    return groups, _grown(stored(with_positions(tops, "group", ["name"])))


def _below(rows: DataFrame, parents: DataFrame, carried: list[str]) -> DataFrame:
    """``rows`` with the path that leads from each to the root through its parent."""
    up = parents.select("group", F.col("position").alias("up"), F.col("children").alias("all"), F.col("states").alias("kept"), "path", *carried)
    slot = (F.col("position") % FANOUT).cast("int")
    step = F.struct(
        slot.alias("slot"),
        F.substring("kept", slot * 32 + 1, F.lit(32)).alias("state"),
        F.substring("all", F.lit(1), slot * 64).alias("left"),
        F.substring("all", slot * 64 + 65, F.lit(64 * FANOUT)).alias("right"),
    )
    joined = rows.withColumn("up", F.floor(F.col("position") / FANOUT)).join(up, ["group", "up"])
    return joined.select(*rows.columns, F.concat(F.array(step), "path").alias("path"), *carried)


def _with_paths(tree: Tree, above: DataFrame | None, carried: list[str]) -> DataFrame:
    """The leaves of ``tree`` with their paths; ``above`` has the path and more for each group's top."""
    parents = None
    for rows in [*reversed(tree.levels), tree.leaves]:
        top = rows.where("members = 1")
        if above is None:
            top = top.select("*", F.array().cast(_STEP).alias("path"), F.col("digest").alias("root"))
        else:
            top = top.join(above, "group")
        top = top.select(*rows.columns, "path", *carried)
        parents = top if parents is None else top.union(_below(rows.where("members > 1"), parents, carried))
    return parents


def with_proofs(groups: Tree, joined: Tree) -> DataFrame:
    """One row per leaf: ``row``, ``digest``, ``subroot``, ``root`` and ``path``.

    ``path`` has one step for each level up to the root: the leaf's or node's ``slot`` among its
    parent's children, the parent's hash ``state`` before it, and the digests ``left`` and ``right``.
    """
    subroots = _with_paths(joined, None, ["root"])
    above = subroots.select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(groups, above, ["subroot", "root"]).select("row", "digest", "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All sibling digests of a path, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that results if the leaf at ``path`` has digest ``leaf``."""
    return F.arrow_udf(_fold, "string")(leaf, path["slot"], path["state"], path["right"])
