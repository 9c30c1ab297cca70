"""Packs tokenised documents into sequences of a fixed length with almost no gaps.

Only the number of pieces of each length matters to how they combine, so the plan
is made over that histogram (one entry per length up to the sequence length),
whatever the number of documents.  For each length the planner looks up single
lengths, sums of two and sums of three that fill the gap exactly, consumes them as
often as all of them are available, and places what is left by best fit.  Workers
then look up the place of each piece from its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import encoder, tokenizer_path
from marquee.session import new_run_dir

SEQUENCE_TOKENS = 1024
END_ID = 2


@dataclass(frozen=True)
class Fill:
    """``count`` sequences that each hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    count: int


def plan_fills(pieces: dict[int, int], capacity: int) -> list[Fill]:
    """Combine pieces, given as length -> number, into sequences of at most ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.items():
        left[length] = n
    fills: list[Fill] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            found = _exact_complement(left, length, capacity - length)
            if found is None:
                break
            lengths = (length, *found)
            count = min(int(left[x]) // lengths.count(x) for x in lengths)
            for x in lengths:
                left[x] -= count
            fills.append(Fill(lengths, count))
    return fills + _best_fit(left, capacity)


def _exact_complement(left: np.ndarray, length: int, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the largest first."""
    if gap == 0:
        return ()
    free = left[: gap + 1].copy()
    if length <= gap:
        free[length] -= 1
    if free[gap] > 0:
        return (gap,)
    have = np.flatnonzero(free > 0)
    pairs = have[(free[gap - have] > 0) & ((have * 2 != gap) | (free[have] > 1))]
    if len(pairs):
        return int(pairs[-1]), int(gap - pairs[-1])
    for first in have[::-1]:
        rest = gap - int(first)
        free[first] -= 1
        seconds = have[have < rest]
        seconds = seconds[(free[seconds] > 0) & (free[rest - seconds] > 0)]
        seconds = seconds[(seconds * 2 != rest) | (free[seconds] > 1)]
        free[first] += 1
        if len(seconds):
            return int(first), int(seconds[-1]), int(rest - seconds[-1])
    return None


def _best_fit(left: np.ndarray, capacity: int) -> list[Fill]:
    """Longest pieces first, each into the fullest sequence that still has room; equal ones move together."""
    open_by_gap: dict[int, list[Fill]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, n)
                fill = Fill((length,) * each, n // each)
                gap = capacity
            else:
                held = open_by_gap[gap].pop()
                each = min(gap // length, n)
                count = min(held.count, n // each)
                if count < held.count:
                    open_by_gap[gap].append(Fill(held.lengths, held.count - count))
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                fill = Fill(held.lengths + (length,) * each, count)
            n -= each * fill.count
            open_by_gap.setdefault(gap - each * length, []).append(fill)
    return [fill for fills in open_by_gap.values() for fill in fills]


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: its ids and the end id, cut where longer than ``capacity``.

    The first piece takes what is over, so all others are full.  A null text has no
    ids but the end id.  ``part`` and ``nth`` number pieces of one length by task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for i, j, ids, offsets in encoder(tokenizer).encode(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(j - i), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(nth == 0, 0, first[doc] + (nth - 1) * capacity)
                length = np.where(nth == 0, first[doc], capacity)
                at = offsets[doc] + start
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc + i)),
                        pa.array(nth, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.array(np.full(len(doc), part), pa.int32()),
                        pa.array(rank, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    )


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts' ids, each followed by ``end_id``."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row
    per piece.  Pieces of a sequence lie side by side from 0.  Null and empty texts
    take one token, repeated documents are packed as often as they occur, and an
    empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "packing")
    cut_documents(documents, tokenizer, capacity, end_id).write.mode("overwrite").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_fills(totals, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first_rank, sequence, offset = places
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (3, 5))
            at = np.searchsorted(keys, length * _RANKS + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


_RANKS = 1 << 50


def _places(fills: list[Fill]) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length, in order of length and rank: key, first rank, first sequence and offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for fill in fills:
        offset = 0
        for length in fill.lengths:
            rank = used.get(length, 0)
            rows.append((length * _RANKS + rank, rank, sequence, offset))
            used[length] = rank + fill.count
            offset += length
        sequence += fill.count
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return tuple(np.ascontiguousarray(c) for c in table.T)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the corpus packed into sequences of 1,024 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, tokenizer_path("byte_bpe_50k.json"))
