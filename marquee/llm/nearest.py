"""Nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample and split it by projections on the line
between two of its vectors; every vector is then indexed under its leaf in each
tree.  A query takes leaves from all trees through one priority queue, those first
whose boundaries it is least far beyond.  How many leaves that takes is measured on
the sample, for a stated share of true neighbours.  All vectors in the leaves found
are compared with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.blocks import matrix, sorted_groups

TREES = 4
#: Vectors that trees are fitted on, and the fewest of them in a leaf.
SAMPLE_VECTORS, LEAST_IN_LEAF = 20_000, 16
LEAF_VECTORS = 800
#: Share of true neighbours in the sample that the leaves searched must hold.
RECALL = 0.97
TRIAL_QUERIES = 200
BLOCK_ROWS = 2000


@dataclass
class Forest:
    """Complete binary trees of one depth; node k has children 2k + 1 and 2k + 2."""

    normals: np.ndarray  # tree, inner node, component
    limits: np.ndarray  # tree, inner node
    visits: int = 0

    @property
    def inner(self) -> int:
        return self.limits.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered across the forest."""
        found = []
        for tree, (normals, limits) in enumerate(zip(self.normals, self.limits, strict=True)):
            node = np.zeros(len(vectors), dtype=np.int64)
            while self.inner and node[:1].size and node[0] < self.inner:
                beyond = np.einsum("ij,ij->i", vectors, normals[node]) > limits[node]
                node = 2 * node + 1 + beyond
            found.append(node - self.inner + tree * (self.inner + 1))
        return np.stack(found, axis=1)

    def search(self, vectors: np.ndarray, visits: int) -> Iterator[list[int]]:
        """For each query, the ``visits`` leaves that come first out of the shared queue."""
        margins = np.einsum("qd,tnd->qtn", vectors, self.normals, optimize=True) - self.limits
        trees, inner = range(len(self.limits)), self.inner
        for margin in margins.tolist():
            queue, found = [(0.0, tree, 0) for tree in trees], []
            while queue and len(found) < visits:
                cost, tree, node = heapq.heappop(queue)
                while node < inner:
                    beyond = margin[tree][node]
                    near, far = (2 * node + 2, 2 * node + 1) if beyond > 0 else (2 * node + 1, 2 * node + 2)
                    heapq.heappush(queue, (max(cost, abs(beyond)), tree, far))
                    node = near
                found.append(node - inner + tree * (inner + 1))
            yield found


def fit_forest(sample: np.ndarray, n: int, neighbours: int, recall: float = RECALL) -> Forest:
    """Trees for ``n`` vectors like those of the sample, and how many leaves a query needs."""
    width = sample.shape[1]
    leaves = min(n / LEAF_VECTORS, len(sample) / LEAST_IN_LEAF)
    depth = max(0, int(np.ceil(np.log2(leaves)))) if leaves > 1 else 0
    inner, draw = 2**depth - 1, np.random.default_rng(11)
    forest = Forest(np.zeros((TREES, inner, width)), np.zeros((TREES, inner)))
    for tree in range(TREES):
        inside = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = inside.pop(node)
            ends = sample[draw.choice(rows, 2)] if len(rows) else np.zeros((2, width))
            normal = ends[0] - ends[1]
            if not normal.any():
                normal = draw.standard_normal(width)
            normal /= np.linalg.norm(normal)
            along = sample[rows] @ normal
            limit = np.median(along) if len(rows) else 0.0
            forest.normals[tree, node], forest.limits[tree, node] = normal, limit
            inside[2 * node + 1], inside[2 * node + 2] = rows[along <= limit], rows[along > limit]
    forest.visits = _visits_needed(forest, sample, neighbours, recall)
    return forest


def _visits_needed(forest: Forest, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """Leaves to take so that they hold the given share of the sample's own nearest neighbours."""
    all_leaves = TREES * (forest.inner + 1)
    if len(sample) < 2:
        return all_leaves
    trial = np.random.default_rng(5).permutation(len(sample))[:TRIAL_QUERIES]
    own = forest.leaves(sample)
    needed = []
    for at, found in zip(trial, forest.search(sample[trial], all_leaves), strict=True):
        order = np.empty(all_leaves, dtype=np.int64)
        order[found] = np.arange(all_leaves)
        distance = ((sample - sample[at]) ** 2).sum(axis=1)
        distance[at] = np.inf
        needed.append(order[own[np.argsort(distance)[: min(neighbours, len(sample) - 1)]]].min(axis=1))
    return int(np.quantile(np.concatenate(needed), recall, method="higher")) + 1


def _usable(embedding: Column) -> Column:
    """Whether a vector is not null or zero and holds finite numbers only."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _with_leaves(forest: Forest, searching: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                vectors = matrix(part.column(1))
                found = list(forest.search(vectors, forest.visits)) if searching else forest.leaves(vectors).tolist()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int32()))], names=["id", "embedding", "leaves"])

    return rows


def _nearest_rows(neighbours: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            asks = group.column("asks").to_numpy()
            ids, vectors = group.column("id").to_numpy(), matrix(group.column("embedding"))
            queries, others, names = vectors[asks], vectors[~asks], ids[~asks]
            if not len(queries) or not len(others):
                continue
            rough = (queries**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * queries @ others.T
            rough[ids[asks][:, None] == names] = np.inf
            last = min(neighbours, len(others)) - 1
            # Rounding differs between rough and exact distances: keep whatever could tie with the last.
            edge = np.partition(rough, last, axis=1)[:, last] + 1e-9 * (1 + (queries**2).sum(axis=1))
            query, other = np.nonzero((rough <= edge[:, None]) & np.isfinite(rough))
            score = np.sqrt(((queries[query] - others[other]) ** 2).sum(axis=1))
            order = np.lexsort((names[other], score, query))
            query, other, score = query[order], other[order], score[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[asks][query[first]]), pa.array(names[other[first]]), pa.array(score[first])],
                names=["query_id", "vec_id", "score"],
            )

    return rows


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """For each query its ``neighbours`` nearest vectors found, by Euclidean distance in double precision.

    Both tables have vec_id and embedding, with vectors of one length; a query's own
    vec_id is no neighbour of it.  Returns query_id, rank (from 1), vec_id and score
    (the distance); ties go to the smaller vec_id.  Vectors that are null or zero or
    hold null or non-finite components take no part.  With too few vectors a query
    gets all of them, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    stored, asked = (
        t.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding")).where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        for t in (vectors, queries)
    )
    n = stored.count()
    chosen = stored.where(F.pmod(F.xxhash64("id"), F.lit(max(n, 1))) < SAMPLE_VECTORS).select("embedding").limit(2 * SAMPLE_VECTORS)
    sample = np.array([r[0] for r in chosen.collect()], dtype=np.float64)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = fit_forest(sample, n, neighbours)

    kind = stored.schema["embedding"].dataType.simpleString()
    leafed = f"id long, embedding {kind}, leaves array<int>"
    asked = asked.mapInArrow(_with_leaves(forest, searching=True), leafed).checkpoint(eager=True)
    stored = stored.mapInArrow(_with_leaves(forest, searching=False), leafed)

    def sized(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # As many rows as the forest has leaves at most.
    sizes = F.broadcast(sized(stored, "stored_blocks").join(sized(asked, "asked_blocks"), "leaf").checkpoint(eager=True))

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        each = rows.select("id", "embedding", F.explode("leaves").alias("leaf")).join(sizes, "leaf")
        each = each.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        each = each.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return each.select("leaf", "stored_blocks", "asked_blocks", F.lit(asks).alias("asks"), "id", "embedding")

    keys = ["leaf", "stored_blocks", "asked_blocks"]
    met = dealt(stored, "stored_blocks", "asked_blocks", False).union(dealt(asked, "asked_blocks", "stored_blocks", True))
    found = met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_nearest_rows(neighbours), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_hundredth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of each embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
