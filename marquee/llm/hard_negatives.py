"""Mines hard negatives: close vectors of another label, but less close than a positive.

Components are scaled and rounded down, so scores are exact integers.  One component is
added to every candidate that makes all equally long; the nearest then has the largest
inner product.  Candidates are dealt out to the closest of some centres, in blocks of
bounded size, and each block is a cover tree: every level halves the radius around its
centres.  Radii bound the scores below a node.  Anchors visit only branches that can hold
one of their results, and there descend into the best nodes first, leaving out those that
lie outside their window or below what they have found already.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import matrix

SCALE = 256
BLOCK_ROWS = 2000
MOST_BRANCHES = 256
#: Candidates that every task knows; what they score is where a search starts from.
SAMPLE_ROWS = 2000
LEAF_ROWS = 32
REQUESTS_AT_ONCE = 256

_ANY = 1 << 62
_FIELDS = "unit long, asks int, vec_id long, label long, low long, high long, least long, vector array<long>"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NAMES = [c.split()[0] for c in _FIELDS.split(", ")]


@dataclass
class Space:
    """The candidates' common length, squared, and whether scores are exact in double precision."""

    longest: int

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that makes them all equally long."""
        rest = np.sqrt(np.maximum(self.longest - (rows * rows).sum(axis=1, keepdims=True), 0))
        return np.hstack([rows, rest])

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Distances between lifted rows."""
        return np.sqrt(np.maximum(2.0 * self.longest - 2 * (left @ right.T), 0))

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Exact inner products of rows as they were."""
        if self.longest < 1 << 52:
            return (left @ right.T).astype(np.int64)
        return left.astype(np.int64) @ right.astype(np.int64).T


@dataclass
class Node:
    centre: int
    radius: float
    rows: np.ndarray
    below: list[Node]


def cover_tree(distance: np.ndarray) -> Node:
    """A tree over all rows of a distance matrix; each row stands in one node."""

    def grow(members: np.ndarray, radius: float) -> Node:
        node = Node(int(members[0]), radius, members, [])
        if len(members) > LEAF_ROWS and radius > 0:
            alone, left = [], members
            while len(left):
                away = distance[left[0], left]
                near = away <= radius / 2
                if near.sum() == 1:
                    alone.append(left[0])
                else:
                    node.below.append(grow(left[near], float(away[near].max())))
                left = left[~near]
            node.rows = np.array(alone, dtype=np.int64)
        return node

    return grow(np.arange(len(distance)), float(distance[0].max()))


def best_of(request: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` finds of each request: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, request))
    ranked = request[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


class Block:
    """Some candidates in a cover tree."""

    def __init__(self, space: Space, vec_id: np.ndarray, label: np.ndarray, rows: np.ndarray):
        self.space, self.vec_id, self.label, self.rows = space, vec_id, label, rows
        lifted = space.lifted(rows)
        self.tree = cover_tree(space.distances(lifted, lifted))

    def search(self, asked: dict[str, np.ndarray], k: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(request, score, vec_id) of each request's best candidates within its window."""
        rows, least, high = asked["vector"], asked["least"].copy(), asked["high"]
        length = np.linalg.norm(rows, axis=1)
        found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        queue = [(0.0, 0, self.tree, np.full(len(rows), np.inf), np.full(len(rows), -np.inf))]
        pushed = 1
        while queue:
            _, _, node, most, fewest = heapq.heappop(queue)
            open_ = np.flatnonzero((most >= least) & (fewest <= high))
            if not len(open_):
                continue
            if len(node.rows):
                score = self.space.scores(rows[open_], self.rows[node.rows])
                fits = (self.label[node.rows] == asked["label"][open_, None]) == same
                fits &= (score >= least[open_, None]) & (score <= high[open_, None]) & (self.vec_id[node.rows] != asked["vec_id"][open_, None])
                if score.shape[1] > k:
                    fits &= score >= np.partition(np.where(fits, score, -_ANY), -k, axis=1)[:, -k, None]
                request, at = np.nonzero(fits)
                new = (open_[request], score[request, at], self.vec_id[node.rows[at]])
                found = tuple(np.concatenate(pair) for pair in zip(found, new, strict=True))
                best = best_of(*found, k)
                found = tuple(c[best] for c in found)
                begins = np.searchsorted(found[0], np.arange(len(rows) + 1))
                full = np.flatnonzero(np.diff(begins) == k)
                least[full] = np.maximum(least[full], found[1][begins[full + 1] - 1])
            if node.below:
                score = self.space.scores(rows[open_], self.rows[[n.centre for n in node.below]])
                for n, column in zip(node.below, score.T, strict=True):
                    # Half a point more than the radius allows makes up for rounding.
                    reach = length[open_] * n.radius + 0.5
                    bounds = np.full((2, len(rows)), -np.inf)
                    bounds[1] = np.inf
                    bounds[0, open_], bounds[1, open_] = column + reach, column - reach
                    heapq.heappush(queue, (-float(bounds[0].max()), pushed, n, *bounds))
                    pushed += 1
        return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, dict[str, np.ndarray]]]:
    """(unit, asks, columns) of runs of rows that belong together."""
    for batch in batches:
        keys = [batch.column(k).to_numpy() for k in (0, 1)]
        edges = np.flatnonzero(np.r_[True, (np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0), True]) if len(batch) else []
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            part = batch.slice(i, j - i)
            columns = {c: part.column(c).to_numpy() for c in _NAMES[:-1]} | {"vector": matrix(part.column("vector"))}
            yield int(keys[0][i]), int(keys[1][i]), columns


def _found_rows(space: Space, k: int, same: bool):
    """Search each block for its requests, which follow its candidates."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, block = None, [], None
        for unit, asks, columns in _runs(batches):
            if unit != at:
                at, held, block = unit, [], None
            if not asks:
                held.append(columns)
                continue
            if block is None:
                if not held:
                    continue
                block = Block(space, *(np.concatenate([h[c] for h in held]) for c in ("vec_id", "label", "vector")))
            for start in range(0, len(columns["vec_id"]), REQUESTS_AT_ONCE):
                asked = {c: v[start : start + REQUESTS_AT_ONCE] for c, v in columns.items()}
                request, score, vec_id = block.search(asked, k, same)
                about = [asked[c][request] for c in ("vec_id", "low", "high")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, about), pa.array(vec_id), pa.array(score)], names=["anchor_id", "low", "high", "vec_id", "score"])

    return rows


@dataclass
class Index:
    """Candidates dealt out to branches, and what every task knows of them."""

    space: Space
    candidates: DataFrame
    sample: dict[str, np.ndarray]
    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def search(self, requests: DataFrame, k: int, same: bool) -> DataFrame:
        """(anchor_id, low, high, vec_id, score, rank): the best ``k`` candidates of each request.

        ``requests`` has vec_id, label, vector, low and high.  ``same`` asks for the
        anchor's own label, or else for all others.
        """
        routed = requests.select("vec_id", "label", "low", "high", "vector").mapInArrow(self._routed_rows(k, same), _FIELDS)
        ordered = self.candidates.union(routed).repartition("unit").sortWithinPartitions("unit", "asks")
        found = ordered.mapInArrow(_found_rows(self.space, k, same), "anchor_id long, low long, high long, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def _routed_rows(self, k: int, same: bool):
        space, sample, centres, radii, blocks = self.space, self.sample, self.centres, self.radii, self.blocks

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1024):
                    part = batch.slice(start, 1024)
                    vectors = matrix(part.column("vector"))
                    vec_id, label, low, high = (part.column(c).to_numpy() for c in ("vec_id", "label", "low", "high"))
                    score = space.scores(vectors, sample["vector"])
                    fits = ((sample["label"] == label[:, None]) == same) & (sample["vec_id"] != vec_id[:, None])
                    score = np.where(fits & (score >= low[:, None]) & (score <= high[:, None]), score, -_ANY)
                    least = low
                    if score.shape[1] >= k:
                        least = np.maximum(low, np.partition(score, -k, axis=1)[:, -k])
                    middle = vectors @ centres[:, :-1].T
                    reach = np.linalg.norm(vectors, axis=1)[:, None] * radii + 0.5
                    request, branch = np.nonzero((middle + reach >= least[:, None]) & (middle - reach <= high[:, None]) & (blocks > 0))
                    times = blocks[branch]
                    block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    request, unit = np.repeat(request, times), np.repeat(branch, times) * (1 << 32) + block
                    own = part.take(pa.array(request))
                    columns = [pa.array(unit), pa.array(np.ones(len(unit), np.int32)), *(own.column(c) for c in ("vec_id", "label", "low", "high"))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(least[request]), own.column("vector")], names=_NAMES)

        return rows


def _index(rows: DataFrame, space: Space) -> Index:
    """Deal out the candidates (vec_id, label, vector) to branches."""
    n = rows.count()
    spread = F.pmod(F.xxhash64("vec_id", "label"), F.lit(max(n, 1)))
    some = rows.where(spread < SAMPLE_ROWS).orderBy(spread, "vec_id").limit(SAMPLE_ROWS).collect()
    sample = {c: np.array([r[c] for r in some], dtype=np.int64) for c in ("vec_id", "label")}
    sample["vector"] = np.array([r["vector"] for r in some], dtype=np.float64).reshape(len(some), -1)
    lifted = space.lifted(sample["vector"])
    chosen, away = [0], space.distances(lifted, lifted[:1])[:, 0]
    for _ in range(min(n // BLOCK_ROWS, MOST_BRANCHES - 1, len(some) - 1)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, space.distances(lifted, lifted[chosen[-1:]])[:, 0])
    centres = lifted[chosen]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                distance = space.distances(space.lifted(matrix(part.column("vector"))), centres)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(distance.argmin(axis=1)), pa.array(distance.min(axis=1))], names=[*part.schema.names, "branch", "away"]
                )

    placed = rows.mapInArrow(nearest, "vec_id long, label long, vector array<long>, branch long, away double").checkpoint(eager=True)
    radii, blocks = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
    for r in placed.groupBy("branch").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        radii[r["branch"]], blocks[r["branch"]] = r["radius"], -(-r["n"] // BLOCK_ROWS)
    parts = F.element_at(F.lit(blocks.tolist()), F.col("branch").cast("int") + 1)
    unit = F.col("branch") * (1 << 32) + F.pmod(F.xxhash64("vec_id"), parts)
    nothing = [F.lit(0).cast("long").alias(c) for c in ("low", "high", "least")]
    return Index(space, placed.select(unit.alias("unit"), F.lit(0).alias("asks"), "vec_id", "label", *nothing, "vector"), sample, centres, radii, blocks)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, from_percent: int = 30, to_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the closest vectors of other labels within a window.

    ``vectors`` has vec_id, embedding and an integer label; ``anchors`` names some vec_id.
    Components x become floor(256 * x), and a score is the inner product with the anchor;
    ties go to the smaller vec_id.  Positives are the anchor's first ``positives`` other
    rows of its label.  Negatives score from ``from_percent`` to ``to_percent`` of the
    positive.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; an anchor without positives or negatives has no rows.

    Rows with a null label or vector, or a null or non-finite component, take no part.
    Short vectors count as if zeros followed.  Rows that are given twice count once.
    Scores must fit in 64 bits.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long"))
    known = vectors.where(F.col("label").isNotNull() & finite).select("vec_id", "label", whole.alias("vector")).distinct().checkpoint(eager=True)
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    width, longest = known.agg(F.max(F.greatest(F.size("vector"), F.lit(1))), F.max(length)).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    known = known.withColumn("vector", filled)

    # Of equal vectors with one label, only the smallest ids can be among the first.
    equal = Window.partitionBy("label", "vector").orderBy("vec_id")
    first = known.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    index = _index(first.checkpoint(eager=True), Space(longest))

    asked = known.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    near = index.search(asked.select("*", F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")), positives, same=True)
    window = [F.expr(f"(score * {from_percent} + 99) div 100").alias("low"), F.expr(f"score * {to_percent} div 100").alias("high")]
    # A negative score has no window: 30 % of it is more than 90 %.
    near = near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), *window)
    near = near.checkpoint(eager=True)
    requests = near.select(F.col("anchor_id").alias("vec_id"), "low", "high").distinct().join(asked, "vec_id")
    found = index.search(requests, negatives, same=False)
    found = found.select("anchor_id", "low", "high", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(found, ["anchor_id", "low", "high"]).select(*[c.split()[0] for c in _RESULT.split(", ")])
