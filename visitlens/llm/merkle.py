"""A Merkle manifest of a table: one root for all rows, and a witness for each.

Every row is a leaf.  The leaves of a group (such as a source) form a tree in
which 16 consecutive nodes have one parent; the groups' roots form one more
tree.  A witness names the siblings on the way from a leaf to the root, so a
copy of a single row can be checked against the root alone.

Leaves arrive as a stream, a block of 4,096 to a task.  While a subtree is
open, the leaves below hold partial witnesses; when its last sibling arrives,
the witness of each grows by one step.  The roots of the blocks are appended
to trees of their own in the same way, until one node is left.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.order import placed
from visitlens.session import new_run_dir

FAN = 16
"""Children of a node."""

BLOCK = FAN**3
"""Leaves that one task appends to one tree."""

WITNESS = "array<struct<place: int, siblings: string>>"
"""For each level, the place of the own node in its run and the digests of the others, from left to right."""


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 over ``values`` as text: ``-`` for null, else the byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to by its ``witness``."""
    def parent(node: Column, step: Column) -> Column:
        left = step["place"] * 64
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), left), node, F.substring(step["siblings"], left + 1, F.length(step["siblings"]))), 256)

    return F.aggregate(witness, leaf, parent)


def siblings_digest(witness: Column) -> Column:
    """Hex SHA-256 over all digests of a witness, level by level."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: s["siblings"]), ""), 256)


class OpenTree:
    """A tree that leaves are appended to; ``steps[level][node]`` is what a completed run adds to the witnesses below that node."""

    def __init__(self, levels: int):
        self.open: list[list[str]] = [[] for _ in range(levels + 1)]
        self.steps: list[list[tuple[int, str]]] = [[] for _ in range(levels)]

    def append(self, digest: str, level: int = 0) -> None:
        self.open[level].append(digest)
        if level < len(self.steps) and len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        text = "".join(run)
        self.steps[level] += [(i, text[: 64 * i] + text[64 * i + 64:]) for i in range(len(run))]
        self.append(sha256(text.encode()).hexdigest(), level + 1)

    def close(self) -> str:
        """Completes the runs that are still short and returns the root."""
        for level in range(len(self.steps)):
            if self.open[level]:
                self._complete(level)
        return self.open[-1][0]

    def witness(self, leaf: int) -> list[tuple[int, str]]:
        return [steps[leaf // FAN**level] for level, steps in enumerate(self.steps)]


def _grow(digests: Iterable[str], nodes: int) -> OpenTree:
    """The tree over one block of a layer of ``nodes`` nodes; in a layer of several blocks all are equally high."""
    levels = 0
    while FAN**levels < min(nodes, BLOCK):
        levels += 1
    tree = OpenTree(levels)
    for digest in digests:
        tree.append(digest)
    return tree


def _block_root(block: pa.Table) -> pa.Table:
    """One node of the next layer."""
    block, nodes, place = block.sort_by("place"), block["nodes"][0].as_py(), block["place"][0].as_py()
    root = _grow(block["digest"].to_pylist(), nodes).close()
    return pa.table({"group": block["group"].slice(0, 1), "place": pa.array([place // BLOCK]), "nodes": pa.array([-(-nodes // BLOCK)]),
                     "digest": pa.array([root])})


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of one block with their witnesses, which go on with the one of the block's root."""
    nodes, top = nodes.sort_by("place"), above.to_pylist()[0]
    tree = _grow(nodes["digest"].to_pylist(), nodes["nodes"][0].as_py())
    tree.close()
    rest = [(s["place"], s["siblings"]) for s in top["witness"]]
    witnesses = [tree.witness(leaf) + rest for leaf in range(len(nodes))]
    steps, each = [step for w in witnesses for step in w], len(witnesses[0])
    pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], t) for k, t in enumerate((pa.int32(), pa.string()))], ["place", "siblings"])
    witness = pa.ListArray.from_arrays(pa.array([each * n for n in range(len(nodes) + 1)], pa.int32()), pairs)
    same = {name: pa.array([top[name]] * len(nodes), pa.string()) for name in ("subroot", "root")}
    return pa.table({**{c: nodes[c] for c in nodes.column_names if c != "block"}, **same, "witness": witness})


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """The placed ``leaves`` and above them the roots of their blocks, up to a layer with one node for each group."""
    spark, folder, layers = leaves.sparkSession, new_run_dir(leaves.sparkSession, "merkle"), [leaves]
    while len(layers) == 1 or (layers[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        roots = layers[-1].groupBy("group", _block()).applyInArrow(_block_root, "group string, place bigint, nodes bigint, digest string")
        roots.write.parquet(f"{folder}/{len(layers)}")
        layers.append(spark.read.parquet(f"{folder}/{len(layers)}"))
    return layers


def _witnessed(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest layer with their witnesses; ``tops`` has those of the groups' roots."""
    for layer in reversed(layers[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema)
        tops = layer.groupBy("group", _block()).cogroup(tops.groupBy("group", F.col("place").alias("block"))).applyInArrow(
            _extend, f"{schema}, subroot string, root string, witness {WITNESS}")
    return tops


def manifest(rows: DataFrame, digest: Column, id_col: str, group_col: str, claimed: Column | None = None) -> DataFrame:
    """The leaf, the group's root, the table's root and the witness of every row.

    ``digest`` is the leaf of a row (see ``row_digest``); ``claimed`` may give
    the digest of a copy that is to be checked.  Leaves of a group ascend by id,
    groups by their name in bytes, null first in both; rows that repeat an id
    are ordered by their digest and have a witness each.  A group of one row is
    its own root, as is a table of one group.  An empty table gives an empty
    result.  Other columns of ``rows`` don't matter unless ``digest`` uses them.

    Returns id, group, leaf, claimed, subroot, root and witness.
    """
    leaves = placed(rows.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), digest.alias("digest"),
                                (digest if claimed is None else claimed).alias("claimed")), ["group", "id", "digest"])
    layers = _layers(leaves)
    groups = _layers(placed(layers[-1].select(F.lit("all").alias("group"), F.col("group").alias("name"), "digest"), ["group", "name"]))
    top = groups[-1].select("group", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                            F.expr(f"cast(array() as {WITNESS})").alias("witness"))
    tops = _witnessed(groups, top).select(F.col("name").alias("group"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"),
                                          "root", "witness")
    return _witnessed(layers, tops).select("id", "group", F.col("digest").alias("leaf"), "claimed", "subroot", "root", "witness")
