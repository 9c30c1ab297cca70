"""Splits large groups of rows into pairs of blocks, and streams sorted rows group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, keys: list[str], spread: str, block_rows: int, weight: Column | None = None) -> DataFrame:
    """Deal out every group so that any two of its rows meet in a task with about two blocks of rows.

    A group of up to ``block_rows`` rows stays whole.  A larger one is cut by the
    hash of column ``spread`` into blocks, and each pair of blocks becomes a group
    of its own: columns ``low`` and ``high`` name the pair, ``block`` the row's own.
    A row counts as ``weight`` rows, or as one.
    Sizes are counted before the shuffle, so no task ever holds a whole large group.
    """
    sizes = rows.groupBy(*keys).agg(F.sum(F.lit(1) if weight is None else weight).alias("n")).where(F.col("n") > block_rows)
    sizes = sizes.select(*keys, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    dealt = (
        rows.join(sizes, keys, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(spread), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return dealt.select(*rows.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def sorted_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The rows of each group in turn, from rows sorted by their first ``n_keys`` columns, which hold integers."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(n_keys)], axis=1)
        edges = (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()
        if held and (keys[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip([0, *edges], [*edges, len(batch)], strict=True):
            if low:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def hubs(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The smallest node that each row reaches through links of this group."""
    row, other = np.nonzero(linked)
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    found = node.copy()
    while len(row):
        near = np.minimum.reduceat(found[other], begins)
        if (near >= found[row[begins]]).all():
            break
        found[row[begins]] = np.minimum(found[row[begins]], near)
    return found
