"""A Merkle manifest of a dataset: one digest for all rows and a short proof for each.

Rows are the leaves of one hash tree per group, and the groups' roots are the
leaves of a last tree. Trees are built by time-forward processing: a node's
digest is a message to its parent, held in a priority queue ordered by node
label (level, then place), so a node is worked out once all its children have
reported. A reversed sweep then hands each node's proof down to its children.

A task sweeps one block of neighbouring leaves, a few levels high. The
messages that leave a block, its top digest upwards and its proof downwards,
wait in tables in the session's shared folder, so the queue as a whole is as
large as the data and no task holds more than a block of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.operators.records import number_rows
from propensity.plans.session import stored

#: Levels that one task works on at a time.
BLOCK_LEVELS = 3
PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value's UTF-8 length, a colon and the value, or ``-`` for null."""
    def part(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def climb(leaves: Sequence[str], levels: int, fanout: int) -> list[list[str]]:
    """The digests of a block by level, ending with its single top node."""
    found: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(leaves)]  # in label order, so a heap
    children: list[str] = []
    while queue:
        level, place, digest = heappop(queue)
        found[level].append(digest)
        if level == levels:
            break
        children.append(digest)
        last = place == -(-len(leaves) // fanout**level) - 1
        if last or len(children) == fanout:
            heappush(queue, (level + 1, place // fanout, hashlib.sha256("".join(children).encode()).hexdigest()))
            children = []
    return found


def descend(found: list[list[str]], proof: tuple, fanout: int) -> list[tuple]:
    """The proof of every leaf of a block: (digests to its left, to its right) by level, then the top node's ``proof``."""
    queue = [(1 - len(found), 0, proof)]
    leaves = []
    while queue:
        level, place, proof = heappop(queue)
        if not level:
            leaves.append(proof)
            continue
        run = found[-level - 1][place * fanout : (place + 1) * fanout]
        for k in range(len(run)):
            siblings = "".join(run[:k]), "".join(run[k + 1 :])
            heappush(queue, (level + 1, place * fanout + k, (siblings, *proof)))
    return leaves


def _levels(nodes: int, fanout: int) -> int:
    """Levels that a block rises in a tree of ``nodes`` leaves."""
    levels = 0
    while levels < BLOCK_LEVELS and fanout**levels < nodes:
        levels += 1
    return levels


def _in_order(block: pa.Table) -> tuple[pa.Table, list[str], int]:
    block = block.sort_by("_place")
    return block, block.column("_digest").to_pylist(), block.column("_nodes")[0].as_py()


def _top(fanout: int):
    def run(block: pa.Table) -> pa.Table:
        block, digests, nodes = _in_order(block)
        return pa.table({
            "_tree": block.column("_tree")[:1], "_place": pa.array([block.column("_place")[0].as_py() // fanout**BLOCK_LEVELS]),
            "_nodes": pa.array([-(-nodes // fanout**BLOCK_LEVELS)]),
            "_digest": pa.array([climb(digests, _levels(nodes, fanout), fanout)[-1][0]])})
    return run


def _prove(fanout: int, names: Sequence[str]):
    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, digests, nodes = _in_order(block)
        before = tuple((p["left"], p["right"]) for p in above.column("_proof")[0].as_py())
        proofs = descend(climb(digests, _levels(nodes, fanout), fanout), before, fanout)
        steps = [step for proof in proofs for step in proof]
        offsets = [0]
        for proof in proofs:
            offsets.append(offsets[-1] + len(proof))
        sides = [pa.array([step[k] for step in steps], pa.string()) for k in (0, 1)]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(sides, names=["left", "right"]))
        subroot = pa.array([above.column("_subroot")[0].as_py()] * len(block), pa.string())
        return pa.table([*(block.column(c) for c in names), lists, subroot], names=[*names, "_proof", "_subroot"])
    return run


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    return nodes.withColumn("_block", F.floor(F.col("_place") / fanout**BLOCK_LEVELS).cast("bigint"))


def _rise(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Nodes of every pass, from the leaves (``_tree``, ``_place``, ``_nodes``, ``_digest``) to one node a tree."""
    passes = [nodes]
    while (passes[-1].agg(F.max("_nodes")).first()[0] or 1) > 1:
        passes.append(stored(
            _blocks(passes[-1].select("_tree", "_place", "_nodes", "_digest"), fanout).groupBy("_tree", "_block")
            .applyInArrow(_top(fanout), "_tree bigint, _place bigint, _nodes bigint, _digest string"), "manifest-nodes"))
    return passes


def _fall(passes: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Hand proofs (``_tree``, ``_place``, ``_proof``, ``_subroot``) down from the last pass to the leaves."""
    for nodes in reversed(passes[:-1]):
        fields = [f for f in nodes.schema if f.name != "_digest" or nodes is passes[0]]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        above = (_blocks(nodes, fanout).groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_place"))
                 .applyInArrow(_prove(fanout, [f.name for f in fields]), f"{schema}, _proof {PROOF}, _subroot string"))
    return above


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf",
                   fanout: int = 16) -> DataFrame:
    """Hash rows into one tree per ``group``, leaves ascending by ``order``, and the trees into one root.

    ``leaf`` holds each row's digest (see ``row_digest``). Every ``fanout``
    neighbouring nodes, the last ones maybe fewer, become the digest of their
    joined digests until one is left. Groups follow each other in byte order,
    null first. Adds ``subroot`` (the group's digest), ``root`` and ``proof``:
    per level from the leaf to the root the digests to its left and right.
    Rows without an ``order`` value come first; ties are ordered by digest.
    Columns of ``rows`` named like an added one are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    renamed = stored(rows.select(*[F.col(c).alias(f"c{k}") for k, c in enumerate(kept)]), "manifest-leaves")
    name = {c: f"c{k}" for k, c in enumerate(kept)}
    numbered = number_rows(renamed, (name[group], name[order], name[leaf]), out="_at")
    trees = stored(numbered.groupBy(F.col(name[group]).alias("_group"))
                   .agg(F.min("_at").alias("_tree"), F.count(F.lit(1)).alias("_nodes")), "manifest-groups")
    leaves = stored(numbered.join(trees, F.col(name[group]).eqNullSafe(F.col("_group")))
                    .select("_tree", (F.col("_at") - F.col("_tree")).alias("_place"), "_nodes",
                            F.col(name[leaf]).alias("_digest"), *[name[c] for c in kept if c != leaf]), "manifest-leaves")
    passes = _rise(leaves, fanout)
    # The groups' roots are in turn the leaves of one tree, in the order in which the groups were numbered.
    tops = number_rows(passes[-1].select(F.col("_tree").alias("_of"), "_digest"), ("_of",), out="_at")
    tops = stored(tops.select(F.lit(0).cast("bigint").alias("_tree"), (F.col("_at") - 1).alias("_place"),
                              F.lit(trees.count()).cast("bigint").alias("_nodes"), "_digest", "_of"), "manifest-groups")
    over = _rise(tops, fanout)
    root = over[-1].select("_digest").first()
    start = over[-1].select("_tree", "_place", F.array().cast(PROOF).alias("_proof"), F.lit(None).cast("string").alias("_subroot"))
    if len(over) > 1:
        start = _fall(over, start, fanout).select(F.col("_of").alias("_tree"), F.lit(0).cast("bigint").alias("_place"),
                                                  "_proof", F.col("_digest").alias("_subroot"))
    else:
        start = tops.select(F.col("_of").alias("_tree"), "_place", F.array().cast(PROOF).alias("_proof"),
                            F.col("_digest").alias("_subroot"))
    if len(passes) > 1:
        proved = _fall(passes, start, fanout)
    else:
        proved = leaves.join(start.drop("_place"), "_tree")
    return proved.select(*[(F.col("_digest") if c == leaf else F.col(name[c])).alias(c) for c in kept],
                         F.col("_subroot").alias("subroot"), F.lit(root and root[0]).cast("string").alias("root"),
                         F.col("_proof").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, joined from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
