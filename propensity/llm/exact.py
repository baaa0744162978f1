"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Every task first collapses the copies among its own rows, so a text that
fills a third of the table leaves each task once. What is left is
partitioned by length and content hash; the owner of a partition inserts the
full byte strings into a trie, where equal texts end at the same node. That
node keeps the smallest identifier and the number of copies.

A trie that outgrows its memory gives up its heaviest subtree: the texts in
it, and later ones that belong there, are written to the session's shared
folder and partitioned anew, finer, in a further pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.wordhash import text_slices
from propensity.plans.session import stored

#: Bytes of text that one trie may hold.
TRIE_BYTES = 32 << 20
#: Rows among which a task collapses copies at a time.
TASK_ROWS = 200_000


@dataclass(slots=True)
class Node:
    """A trie node: the bytes that lead to it and what lies below, by first byte."""

    edge: bytes
    below: dict[int, Node] = field(default_factory=dict)
    #: For the end of a text: its smallest (unnumbered, rank, row), its copies and the groups they came in.
    owner: tuple[bool, int, int] | None = None
    copies: int = 0
    groups: list[int] = field(default_factory=list)

    def add(self, owner: tuple[bool, int, int], copies: int, groups: list[int]) -> None:
        self.owner = owner if self.owner is None else min(owner, self.owner)
        self.copies += copies
        self.groups += groups


def _common_length(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``edge`` the text repeats from ``at`` on."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed radix trie over byte strings."""

    def __init__(self) -> None:
        self.top = Node(b"")
        self.held = 0
        self.given_up: tuple[bytes, ...] = ()

    def end_of(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if it is new."""
        node, at = self.top, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.held += len(child.edge)
                return child
            if not text.startswith(child.edge, at):
                same = _common_length(child.edge, text, at)
                upper = Node(child.edge[:same], {child.edge[same]: child})
                child.edge = child.edge[same:]
                node.below[text[at]] = child = upper
            at += len(child.edge)
            node = child
        return node

    def ends(self, top: Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, Node]]:
        """Every text at or below a node, with the node at which it ends."""
        stack = [(top or self.top, prefix)]
        while stack:
            node, before = stack.pop()
            text = before + node.edge
            if node.owner is not None:
                yield text, node
            stack += [(child, text) for child in node.below.values()]

    def give_up(self) -> list[tuple[bytes, Node]]:
        """Drop the heaviest subtree below the first fork and return its texts; later ones are refused.

        The last text is never given up, so every pass settles some.
        """
        node, prefix = self.top, b""
        while len(node.below) == 1 and (only := next(iter(node.below.values()))).below:
            node, prefix = only, prefix + only.edge
        weight = {first: sum(len(n.edge) for n in _below(child)) for first, child in node.below.items()}
        heaviest = max(weight, key=weight.get)
        if weight[heaviest] == self.held:
            return []
        self.held -= weight[heaviest]
        self.given_up += (prefix + bytes([heaviest]),)
        return list(self.ends(node.below.pop(heaviest), prefix))


def _below(top: Node) -> Iterator[Node]:
    stack = [top]
    while stack:
        node = stack.pop()
        yield node
        stack += node.below.values()


#: What is known of a distinct text; ``text`` is null once its owner has settled it.
_HEAD = "text binary, unnumbered boolean, rank bigint, row bigint, copies bigint, groups array<bigint>"
_HEAD_NAMES = [part.split()[0] for part in _HEAD.split(", ")]
_HEAD_TYPES = [pa.binary(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]


def _heads(found: list[tuple[bytes | None, Node]]) -> pa.StructArray:
    columns = [[text for text, _ in found], *([end.owner[k] for _, end in found] for k in range(3)),
               [end.copies for _, end in found], [end.groups for _, end in found]]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _HEAD_TYPES)], names=_HEAD_NAMES)


def _collapsed(trie: Trie, rows: list[tuple]) -> pa.RecordBatch:
    """The rows inserted into a task's trie; the first of each text has a ``head``."""
    heads = list(trie.ends())
    place = {end.groups[0]: k for k, (_, end) in enumerate(heads)}
    numbers, ranks, digests, ends = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array(ranks, pa.int64()), pa.array(digests, pa.string()),
         pa.array([end.groups[0] for end in ends], pa.int64()),
         _heads(heads).take(pa.array([place.get(n) for n in numbers], pa.int64()))],
        names=["row", "rank", "sha256", "group_row", "head"])


def _collapse(limit: int):
    """Number every row and name the first equal one in its task, which alone carries the text on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        trie, rows = Trie(), []
        for batch in batches:
            for part in text_slices(batch):
                for text, rank in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("rank").to_pylist()):
                    text = (text or b"").lower()
                    end = trie.end_of(text)
                    end.add((rank is None, rank or 0, row), 1, [] if end.groups else [row])
                    rows.append((row, rank, hashlib.sha256(text).hexdigest(), end))
                    row += 1
                if trie.held > limit or len(rows) > TASK_ROWS:
                    yield _collapsed(trie, rows)
                    trie, rows = Trie(), []
        if rows:
            yield _collapsed(trie, rows)
    return run


def _own(limit: int):
    """Merge equal texts of a partition; texts of subtrees that were given up come back with their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            for part in text_slices(batch):
                spilled = []
                for head in part.to_pylist():
                    text, owner = head["text"], (head["unnumbered"], head["rank"], head["row"])
                    refused = text.startswith(trie.given_up)
                    end = Node(b"") if refused else trie.end_of(text)
                    end.add(owner, head["copies"], head["groups"])
                    if refused:
                        spilled.append((text, end))
                    elif trie.held > limit:
                        spilled += trie.give_up()
                if spilled:
                    yield pa.RecordBatch.from_struct_array(_heads(spilled))
        found = [(None, end) for _, end in trie.ends()]
        for at in range(0, len(found), 10_000):
            yield pa.RecordBatch.from_struct_array(_heads(found[at : at + 10_000]))
    return run


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest",
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Group rows whose texts are the same but for ASCII case, and say which row of a group stays.

    Returns one row per row of ``docs``: the key, ``keep_id`` (key of the row
    that stays: the ``smallest`` or ``largest`` of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the text in ASCII lower case. Null texts
    equal empty ones. Keys are bigints; of rows with the same key one stays,
    and a row without a key stays only if its group has no other.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(keep)
    turned = F.bitwise_not if keep == "largest" else lambda c: c
    rows = stored(docs.select(F.col(text).alias("text"), turned(F.col(key)).cast("bigint").alias("rank"))
                  .mapInArrow(_collapse(trie_bytes), f"row bigint, rank bigint, sha256 string, group_row bigint, head struct<{_HEAD}>"),
                  "document-texts")
    left, owners = rows.filter("head is not null").select("head.*"), None
    while size := left.agg(F.sum(F.octet_length("text") + 1)).first()[0]:
        parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + 2 * size // trie_bytes)
        done = stored(left.repartition(parts, F.octet_length("text"), F.xxhash64("text"))
                      .mapInArrow(_own(trie_bytes), _HEAD), "text-owners")
        found, left = done.filter("text is null"), done.filter("text is not null")
        owners = found if owners is None else owners.unionByName(found)
    columns = [turned(F.col("rank")).alias(key), turned(F.col("keep_rank")).alias("keep_id"),
               F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
               F.col("sha256").alias("text_sha256")]
    if owners is None:
        return rows.selectExpr("*", "rank keep_rank", "row keep_row", "0L copies").select(columns)
    owners = owners.select(F.explode("groups").alias("group_row"), "copies", F.col("row").alias("keep_row"),
                           F.when(~F.col("unnumbered"), F.col("rank")).alias("keep_rank"))
    return rows.drop("head").join(owners, "group_row").select(columns)
