"""Links embedding vectors that point in nearly the same direction.

Filters are directions; a vector passes those that it is almost as close to as to
its closest one (a spherical cap around the vector).  Filters are products: each
part of the vector has its own small random codebook, and a filter joins one code
of every part.  Decoding works part by part on how far each code falls behind the
best one, so the filters that a vector passes are listed without trying them all.
Two vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.blocks import hubs, matrix, paired_blocks, sorted_groups
from marquee.operators.graph import link_components

COSINE = 0.98
PARTS = 2
#: How far behind its closest filter a vector may be to pass one.  At a cosine of 0.98
#: and 64 components, a shared filter is missed in fewer than one of 10,000 pairs.
SLACK = 0.1
BLOCK_ROWS = 2000


def codebooks(width: int, codes: int) -> list[np.ndarray]:
    """Random unit directions for each part of vectors of ``width`` components."""
    books = []
    for k, part in enumerate(np.array_split(np.arange(width), min(PARTS, width))):
        book = np.random.default_rng([width, codes, k]).standard_normal((codes, len(part)))
        books.append(book / np.linalg.norm(book, axis=1, keepdims=True))
    return books


def passed_filters(vectors: np.ndarray, books: list[np.ndarray], slack: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for all filters within ``slack`` of each unit vector's closest one, ordered by both."""
    row, name, behind, at = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors)), 0
    for book in books:
        closeness = vectors[:, at : at + book.shape[1]] @ book.T
        at += book.shape[1]
        lag = closeness.max(axis=1, keepdims=True) - closeness
        which, code = np.nonzero(lag <= slack)
        count = np.bincount(which, minlength=len(vectors))
        begin = np.cumsum(count) - count
        times = count[row]
        pick = np.arange(times.sum()) + np.repeat(begin[row] - (np.cumsum(times) - times), times)
        row, behind = np.repeat(row, times), np.repeat(behind, times) + lag[which, code][pick]
        name = np.repeat(name, times) * len(book) + code[pick]
        near = behind <= slack
        row, name, behind = row[near], name[near], behind[near]
    return row, name


def _filter_rows(codes: int, slack: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                sizes = part.column(3).value_lengths().to_numpy()
                for width in np.unique(sizes):
                    some = part.take(pa.array(np.flatnonzero(sizes == width)))
                    vectors = matrix(some.column(3))
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    row, name = passed_filters(vectors, codebooks(int(width), codes), slack)
                    ends = np.searchsorted(row, np.arange(len(some) + 1))
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(name))
                    yield pa.RecordBatch.from_arrays([*some.columns, lists], names=[*part.schema.names, "filters"])

    return rows


def _link_rows(cosine: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 4):
            if len(group) < 2:
                continue
            this, low, high = (group.column(k)[0].as_py() for k in (1, 2, 3))
            node, times, block = (group.column(c).to_numpy() for c in ("node", "times", "block"))
            vectors = matrix(group.column("embedding"))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            linked = vectors @ vectors.T >= cosine
            np.fill_diagonal(linked, False)
            if low != high:
                linked &= block[:, None] != block
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)] & ~_met_before(group.column("filters").combine_chunks(), some, this)
            node, times = node[some], times[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(linked @ times), pa.array(hubs(linked, node))], names=["node", "links", "hub"]
            )

    return rows


def _met_before(filters: pa.ListArray, rows: np.ndarray, this: int) -> np.ndarray:
    """Which pairs of rows share a filter of a smaller number than ``this``; they are counted there."""
    filters = filters.take(pa.array(rows))
    names = filters.flatten().to_numpy()
    owner = np.repeat(np.arange(len(rows)), filters.value_lengths().to_numpy())
    earlier = names < this
    distinct, column = np.unique(names[earlier], return_inverse=True)
    shares = np.zeros((len(rows), len(distinct)), dtype=np.float32)
    shares[owner[earlier], column] = 1
    return shares @ shares.T > 0


def link_vectors(vectors: DataFrame, cosine: float = COSINE, slack: float = SLACK) -> DataFrame:
    """Find all vectors of one label whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` has vec_id, embedding and label.  Returns one row per vector: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id that links
    reach, itself included) and kept (whether that is its own).  Vectors that are null
    or zero, hold a null or non-finite component or have no label link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    parts = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    known = parts.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"), "embedding", "label")
    distinct = (
        known.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("times"), F.min("vec_id").alias("first"), F.first("embedding").alias("embedding"), F.first("label").alias("label"))
        .checkpoint(eager=True)
    )
    n = distinct.count()
    codes = 1 << min(12, max(2, round(np.log2(max(n, 1)) / 2 - 2)))
    listed = distinct.select(F.xxhash64("label", F.size("embedding")).alias("among"), "node", "times", "embedding").mapInArrow(
        _filter_rows(codes, slack), "among long, node long, times long, embedding array<double>, filters array<long>"
    )
    spread = listed.select("*", F.explode("filters").alias("filter"))
    dealt = paired_blocks(spread, ["among", "filter"], "node", BLOCK_ROWS)
    keys = ["among", "filter", "low", "high"]
    ordered = dealt.select(*keys, "block", "node", "times", "embedding", "filters").repartition(*keys).sortWithinPartitions(*keys)
    links = ordered.mapInArrow(_link_rows(cosine), "node long, links long, hub long").checkpoint(eager=True)

    near = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = link_components(links.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = distinct.join(groups, "node", "left").select("node", "times", "first", F.coalesce("component", "node").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = members.join(smallest, "component").join(near, "node", "left")
    found = found.select("node", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id")
    alone = {"n_links": F.lit(0), "component_id": F.col("vec_id")}
    joined = known.select("vec_id", "node").join(found, "node", "left")
    filled = joined.select("vec_id", *[F.coalesce(F.col(c), other).cast("long").alias(c) for c, other in alone.items()])
    return filled.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings, within each label."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
