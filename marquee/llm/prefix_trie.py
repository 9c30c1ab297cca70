"""Counts how conversations share their openings, as a trie of all distinct prefixes.

A prefix is told by a digest chained over its turns, so texts are hashed where they are
read and never shuffled.  Prefixes that very many conversations share are few; they are
counted by grouping and form the top of the trie.  Below them hang subtrees of few
conversations each, which are dealt out in shards.  Each shard gives its nodes slots by
a minimal perfect hash, keeps their counts in flat arrays, and adds them up towards the
top through an array of parent slots, deepest nodes first.  The sums of the subtrees
then enter the top, which is added up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import sorted_groups

#: A prefix of at least this many conversations belongs to the top, or of more if the
#: top would else have over ``MOST_TOP`` nodes.
TOP_CONVERSATIONS = 1000
MOST_TOP = 500_000
SHARD_TURNS = 50_000

_ROOT = bytes(16)
_NO_PARENT = b"\xff" * 16
_NO_ENDS = hashlib.sha256().hexdigest()
_PATH = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"
_NODE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class SlotTable:
    """A minimal perfect hash over distinct 16-byte digests, given as pairs of numbers.

    Each level hashes the digests still without a slot to twice as many places; those
    alone in their place are numbered in its order, the others go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, done = digests, 0
        while len(left):
            at = self._place(left, len(self._levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self._levels.append((alone, done + np.cumsum(alone) - 1))
            done += int(alone.sum())
            left = left[~alone[at]]
        self._digests = np.zeros_like(digests)
        self._digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93) + digests[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xA24BAED4963EE407)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, slots) in enumerate(self._levels):
            at = self._place(digests[left], level, len(alone))
            found[left[alone[at]]] = slots[at[alone[at]]]
            left = left[~alone[at]]
        return found

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, checked against the digest that owns it; -1 for those not in the table."""
        found = self._slots(digests)
        if len(self._digests):
            found[(self._digests[found] != digests).any(axis=1)] = -1
        return found


def _numbers(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(d or _NO_PARENT for d in digests.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The node of every prefix of each conversation, from turns sorted by conversation."""
    row = None
    for batch in batches:
        for conv_id, said, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "words")), strict=True):
            if row is None or row[0] != conv_id:
                if row is not None:
                    yield [*row, True]
                row = [conv_id, 0, _ROOT, None, 0]
            if said is not None:
                yield [*row, False]
                row = [conv_id, row[1] + 1, hashlib.blake2b(row[2] + said, digest_size=16).digest(), row[2], words]
    if row is not None:
        yield [*row, True]


def _batches(rows: Iterable[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


_PATH_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("ends", pa.bool_())]
)


def _path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(_paths(batches), _PATH_ARROW)


def _dealt_rows(top, shards: int):
    """Nodes below the top with the shard of their subtree, and conversations that end in the top with shard -1."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = -1
        for row in _paths(batches):
            if row[2] in top.value:
                if row[5]:
                    yield [-1, *row]
            else:
                if row[3] is None or row[3] in top.value:
                    shard = int.from_bytes(row[2][:6]) % shards
                yield [shard, *row]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(dealt(batches), pa.schema([("shard", pa.int64()), *_PATH_ARROW]))

    return rows


def _summed(nodes: dict[str, np.ndarray], ends: list[str], below: np.ndarray) -> pa.RecordBatch:
    """All figures of some distinct nodes; ``below`` has children, leaves and tokens of subtrees counted elsewhere."""
    table = SlotTable(nodes["node"])
    slot, parent = table.find(nodes["node"]), table.find(nodes["parent"])
    n = len(slot)
    up = np.empty(n, dtype=np.int64)
    up[slot] = parent
    children, leaves, saved, conv_id, depth = (np.empty(n, dtype=np.int64) for _ in range(5))
    own = (nodes["n_convs"] - 1) * nodes["words"]
    for flat, values in ((children, below[0]), (leaves, below[1]), (saved, below[2] + own), (conv_id, nodes["conv_id"]), (depth, nodes["depth"])):
        flat[slot] = values
    children += np.bincount(up[up >= 0], minlength=n)
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    order = order[up[order] >= 0]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(leaves, up[level], leaves[level])
        np.add.at(saved, up[level], saved[level])
    as_bytes = [pa.array([d.tobytes() for d in nodes[c]], pa.binary()) for c in ("node", "parent")]
    above = pa.array(conv_id[up[slot]], mask=parent < 0)
    figures = [nodes["conv_id"], nodes["depth"], above, nodes["n_convs"], children[slot], leaves[slot], saved[slot]]
    return pa.RecordBatch.from_arrays([*as_bytes, *map(pa.array, figures), pa.array(ends, pa.string())], names=[c.split()[0] for c in _NODE.split(", ")])


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, 1):
        digests, conv_id = _numbers(group.column("node")), group.column("conv_id").to_numpy()
        order = np.lexsort((conv_id, digests[:, 1], digests[:, 0]))
        digests, conv_id = digests[order], conv_id[order]
        first = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])
        nodes = {c: group.column(c).to_numpy()[order[first]] for c in ("depth", "words")}
        nodes |= {"node": digests[first], "parent": _numbers(group.column("parent"))[order[first]], "conv_id": conv_id[first]}
        nodes["n_convs"] = np.diff(np.append(first, len(order)))
        last = np.flatnonzero(group.column("ends").to_numpy()[order])
        owner = np.searchsorted(first, last, side="right") - 1
        ends = [_NO_ENDS] * len(first)
        for some in np.split(np.arange(len(last)), np.flatnonzero(np.diff(owner)) + 1) if len(last) else []:
            ends[owner[some[0]]] = hashlib.sha256(",".join(map(str, conv_id[last[some]].tolist())).encode()).hexdigest()
        yield _summed(nodes, ends, np.zeros((3, len(first)), dtype=np.int64))


def _end_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the conversations that end in each node, from rows sorted by node and conversation."""

    def hashed() -> Iterator[list]:
        at, running = None, hashlib.sha256()
        for batch in batches:
            for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node != at:
                    if at is not None:
                        yield [at, running.hexdigest()]
                    at, running = node, hashlib.sha256(str(conv_id).encode())
                else:
                    running.update(f",{conv_id}".encode())
        if at is not None:
            yield [at, running.hexdigest()]

    yield from _batches(hashed(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def _top_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if len(b)]
    if held:
        rows = pa.Table.from_batches(held)
        nodes = {c: rows.column(c).to_numpy() for c in ("conv_id", "depth", "words", "n_convs")}
        nodes |= {c: _numbers(rows.column(c)) for c in ("node", "parent")}
        below = np.stack([rows.column(c).to_numpy() for c in ("children", "leaves", "saved")])
        yield _summed(nodes, rows.column("ends_sha256").to_pylist(), below)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, top_conversations: int = TOP_CONVERSATIONS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns go by number (null first), equal
    numbers by role and a hash of the text.  ``conversations`` (conv_id) names
    conversations that may have no turns.  A null role or text is empty; turns without a
    conv_id are left out.  No conversations, no rows.

    Returns conv_id (smallest of the conversations that begin so), depth (turns),
    parent_conv_id (conv_id of the prefix one turn shorter), n_convs, n_children,
    n_leaves (longest prefixes below, itself if it is one), saved_tokens (words of last
    turns that need not be read again, for all prefixes below and this one) and
    ends_sha256 (hash of the sorted, comma-joined ids of conversations that end here).

    A conversation's turns pass through one task, which holds one of them at a time.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), said.alias("said"), words.alias("words"))
    if conversations is not None:
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]]
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), *empty))
    rows = rows.where("conv_id is not null")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said")
    n = rows.count()

    paths = ordered.mapInArrow(_path_rows, _PATH)
    counted = paths.groupBy("node", "parent", "depth", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    top = counted.where(F.col("n_convs") >= max(top_conversations, n // MOST_TOP)).checkpoint(eager=True)
    names = spark.sparkContext.broadcast(frozenset(bytes(r["node"]) for r in top.select("node").toLocalIterator()))
    dealt = ordered.mapInArrow(_dealt_rows(names, n // SHARD_TURNS + 1), f"shard long, {_PATH}").checkpoint(eager=True)

    sharded = dealt.where("shard >= 0").repartition("shard").sortWithinPartitions("shard")
    lower = sharded.mapInArrow(_shard_rows, _NODE).checkpoint(eager=True)

    ended = dealt.where("shard < 0").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = ended.mapInArrow(_end_rows, "node binary, ends_sha256 string")
    hanging = lower.where("parent_conv_id is null").groupBy(F.col("parent").alias("node"))
    below = hanging.agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    whole = top.join(ends, "node", "left").join(below, "node", "left").fillna(0, ["children", "leaves", "saved"]).fillna(_NO_ENDS, ["ends_sha256"])
    upper = whole.repartition(1).mapInArrow(_top_rows, _NODE)

    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id")))
    placed = lower.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    figures = [c.split()[0] for c in _NODE.split(", ")][2:]
    return placed.select(*figures).union(upper.select(*figures))
