"""Encodes texts with randomly drawn segmentations, and decodes any of them to the same text.

Training on several segmentations of a text makes a model less dependent on one.
The weights of all paths through a unit's lattice are summed forwards; a path is
then drawn backwards, each edge in proportion to the weight of the paths that end
with it.  Draws depend on the row's key alone, so a rerun gives the same ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.lattice import Lattice, Pieces, draws, pieces, units_of
from marquee.llm.tokens import tokenizer_path
from marquee.llm.wordhash import slices

#: At 1, paths are drawn by their weight; below, more evenly; above, the best ones more often.
SHARPNESS = 1.0


def sample_ids(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, vocabulary: Pieces, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and each text's range of them."""
    units = units_of(data, offsets)
    if not len(units.start):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    lattice = Lattice(units, vocabulary)
    weights = vocabulary.weights[:, None] ** sharpness
    reach = lattice.forward(weights)[:, 0]
    share = reach[lattice.source] * weights[lattice.piece, 0] / reach[lattice.target]
    # The edges into a node share out the range from 0 to 1, the longest piece first.
    upto = np.cumsum(share)
    groups = np.flatnonzero(np.diff(lattice.target, prepend=-1))
    edges = np.diff(np.append(groups, len(share)))
    before = np.repeat(upto[groups] - share[groups], edges)
    upto -= before
    upto[np.append(groups[1:], len(share)) - 1] = 1.0
    first = np.zeros(lattice.nodes, dtype=np.int64)
    first[lattice.target[groups]] = groups

    text = np.repeat(np.arange(len(offsets) - 1), np.diff(units.bounds))
    seeds = keys[text] + (np.arange(len(text)) - units.bounds[text]).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    live, node = np.arange(len(text)), lattice.last[units.code]
    owners, ids, step = [], [], 0
    while len(live):
        edge, draw = first[node], draws(seeds[live], step)
        past = np.flatnonzero(upto[edge] <= draw)
        while len(past):
            edge[past] += 1
            past = past[upto[edge[past]] <= draw[past]]
        owners.append(live)
        ids.append(lattice.piece[edge])
        node = lattice.source[edge]
        going = node > lattice.begin[units.code[live]]
        live, node, step = live[going], node[going], step + 1
    owner, steps = np.concatenate(owners), np.repeat(np.arange(step), [len(x) for x in owners])
    size = np.bincount(owner, minlength=len(text))
    ends = np.cumsum(size)
    drawn = np.empty(len(owner), dtype=np.int32)
    drawn[ends[owner] - 1 - steps] = np.concatenate(ids)
    return drawn, np.concatenate([[0], ends])[units.bounds]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: Pieces) -> list[bytes]:
    """The texts that ranges of ids spell."""
    spelled = vocabulary.spelled
    return [b"".join([spelled[k] for k in ids[a:b].tolist()])[1:] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def encode_sampled(documents: DataFrame, model: str, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """Draw one segmentation of each document.

    Returns doc_id, ids and restored, whether decoding the ids gave back the very
    text.  A null or empty text has no ids.  Rows with the same doc_id and text get
    the same ids.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            for i, j, data, offsets in slices(batch.column(1)):
                ids, ends = sample_ids(data, offsets, keys[i:j], vocabulary, sharpness)
                raw = data.tobytes()
                texts = zip(offsets[:-1].tolist(), offsets[1:].tolist(), decode_ids(ids, ends, vocabulary), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[i:j],
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        pa.array([raw[a:b] == text for a, b, text in texts], pa.bool_()),
                    ],
                    names=["doc_id", "ids", "restored"],
                )

    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), key).mapInArrow(
        rows, "doc_id long, ids array<int>, restored boolean"
    )


def sampled_corpus_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One sampled segmentation of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_sampled(documents, tokenizer_path("piece_bpe_32k.model"))
