"""Removes passages that occur more than once in a corpus, down to single words.

Repeats are found by counting hashes of blocks, not by parsing texts.  The windows of a text that
share their smallest eight-word hash form a block; the same passage is cut into the
same blocks wherever it stands.  Counting blocks by that hash tells three cases
apart for the whole corpus at once:

* the hash occurs once: none of the block's windows occurs elsewhere;
* all its blocks are alike: every window of the block is repeated;
* its blocks differ: a repeated passage may begin or end here, and each window of the block is
  checked on its own against those of the other blocks.

Only boundary windows are ever compared one by one, so a passage shared by very
many documents costs each of them a few rows.  Windows and blocks are compared by
64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.wordhash import Words, mix, sequence_hashes, slices, sliding, words_of
from marquee.session import new_run_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


@dataclass
class Blocks:
    """Runs of windows with the same smallest anchor hash, and the windows' own hashes."""

    anchor: np.ndarray
    first: np.ndarray  # the word at which the run's first window starts
    size: np.ndarray
    windows: np.ndarray  # hash of the window that starts at each word


def blocks_of(words: Words, width: int) -> Blocks:
    """Cut the texts' windows of ``width`` words into blocks."""
    anchor_words = min(ANCHOR_WORDS, width)
    smallest = sliding(sequence_hashes(words.hashes, anchor_words), width - anchor_words + 1, np.minimum)
    starts = np.flatnonzero(words.starts(width))
    found = smallest[starts]
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = (np.diff(starts) != 1) | (found[1:] != found[:-1])
    at = np.flatnonzero(begins)
    return Blocks(found[at], starts[at], np.diff(np.append(at, len(starts))), sequence_hashes(words.hashes, width))


def _within(blocks: Blocks, values: np.ndarray) -> np.ndarray:
    """Sums of a per-word array over the windows of each block."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[blocks.first + blocks.size] - sums[blocks.first]


def _repeats_itself(blocks: Blocks, width: int) -> np.ndarray:
    """Whether a block may hold the same window twice, as in text that repeats a few words."""
    near, again = width - min(ANCHOR_WORDS, width), np.zeros(len(blocks.windows), dtype=np.int64)
    for step in range(1, near + 1):
        again[:-step] |= blocks.windows[:-step] == blocks.windows[step:]
    return (blocks.size > near + 1) | (_within(blocks, again) > 0)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _block_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offsets in slices(batch.column(1)):
                words = words_of(data, offsets)
                blocks = blocks_of(words, width)
                text = np.searchsorted(words.bounds, blocks.first, side="right") - 1
                content = mix(_within(blocks, blocks.windows) + blocks.size.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + i)),
                        _signed(blocks.anchor),
                        _signed(content),
                        pa.array(_repeats_itself(blocks, width)),
                    ],
                    names=["key", "anchor", "content", "twice"],
                )

    return rows


def _matching(blocks: Blocks, anchors: pa.Array) -> np.ndarray:
    """Blocks whose anchor is in any of the lists; what an anchor means is the same for every document."""
    known = np.unique(anchors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    if not len(known):
        return np.zeros(len(blocks.anchor), dtype=bool)
    return known[np.minimum(np.searchsorted(known, blocks.anchor), len(known) - 1)] == blocks.anchor


def _starts_in(blocks: Blocks, chosen: np.ndarray) -> np.ndarray:
    """First words of all windows of the chosen blocks."""
    first, size = blocks.first[chosen], blocks.size[chosen]
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def _boundary_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, boundary = (batch.column(batch.schema.get_field_index(c)) for c in ("key", "text", "boundary"))
            for i, j, data, offsets in slices(texts):
                words = words_of(data, offsets)
                blocks = blocks_of(words, width)
                at = _starts_in(blocks, _matching(blocks, boundary[i:j]))
                text = np.searchsorted(words.bounds, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(text + i)), _signed(blocks.windows[at]), pa.array(at - words.bounds[text], pa.int32())],
                    names=["key", "window", "at"],
                )

    return rows


def _kept_rows(width: int, as_is: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, texts, copied, found = (
                batch.column(batch.schema.get_field_index(c)) for c in ("document", "text", "copied", "found")
            )
            for i, j, data, offsets in slices(texts):
                words = words_of(data, offsets)
                blocks = blocks_of(words, width)
                lists = found[i:j]
                text = np.repeat(np.arange(j - i), lists.value_lengths().fill_null(0).to_numpy())
                at = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.bounds[text]
                repeated = np.concatenate([_starts_in(blocks, _matching(blocks, copied[i:j])), at])
                depth = np.zeros(len(words.start) + width + 1, dtype=np.int64)
                np.add.at(depth, repeated, 1)
                np.subtract.at(depth, repeated + width, 1)
                removed = np.cumsum(depth)[: len(words.start)] > 0
                before = np.concatenate([[0], np.cumsum(removed)])
                n_removed = np.diff(before[words.bounds])
                kept = kept_text(words, offsets, ~removed)
                if as_is:
                    kept = pc.if_else(pa.array(n_removed == 0), texts[i:j].cast(pa.string()), kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        document[i:j],
                        kept,
                        pa.array(np.diff(words.bounds), pa.int64()),
                        pa.array(n_removed, pa.int64()),
                    ],
                    names=["document", "kept", "n_words", "n_removed"],
                )

    return rows


def kept_text(words: Words, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    n = len(words.data)
    edge = np.zeros(n + 2, dtype=np.int8)
    start, end = words.start[keep], words.end[keep]
    np.add.at(edge, start, 1)
    np.subtract.at(edge, np.minimum(end + 1, n), 1)
    # A word that ends a text has no space of its own after it; the next text's first byte isn't one.
    last = np.isin(end, offsets[1:]) & (end < n)
    np.subtract.at(edge, end[last], 1)
    np.add.at(edge, end[last] + 1, 1)
    taken = np.cumsum(edge[:n]) > 0
    spaced = words.data.copy()
    spaced[end[end < n][~last[end < n]]] = 32
    raw = spaced[taken].tobytes()
    ends = np.concatenate([[0], np.cumsum(taken)])[offsets].tolist()
    return pa.array([raw[a:b].rstrip(b" ") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()).cast(pa.string())


def remove_repeated_passages(documents: DataFrame, width: int = WINDOW_WORDS, as_is: bool = False) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also starts anywhere else.

    Returns one row per document: ``document`` (its columns but the text), ``kept``
    (the other words joined by one space), ``n_words`` and ``n_removed``.  With
    ``as_is``, a text that loses nothing keeps its own white space.  A null or empty
    text has no words.  A document that occurs twice, under one id or two,
    loses all its windows.  Documents shorter than a window stay whole.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "passages")
    text = F.col("text").cast("string")
    rest = F.struct(*[documents[c] for c in documents.columns if c != "text"])
    keyed = documents.select(_row_key(documents).alias("key"), rest.alias("document"), text.alias("text"))

    keyed.select("key", "text").mapInArrow(_block_rows(width), "key long, anchor long, content long, twice boolean").write.parquet(
        f"{folder}/blocks"
    )
    blocks = spark.read.parquet(f"{folder}/blocks")
    anchors = (
        blocks.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("twice").alias("twice"))
        .where("n > 1 or twice")
        .select("anchor", (F.col("twice") | (F.col("low") != F.col("high"))).alias("differs"))
    )
    marks = (
        blocks.select("anchor", "key")
        .join(anchors, "anchor")
        .groupBy("key")
        .agg(
            F.collect_set(F.when(~F.col("differs"), F.col("anchor"))).alias("copied"),
            F.collect_set(F.when(F.col("differs"), F.col("anchor"))).alias("boundary"),
        )
    )
    marks.write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")

    # Both joins with the texts deal them out by key in the same way, so they are shuffled once.
    boundary = keyed.join(marks.where("size(boundary) > 0").select("key", "boundary"), "key")
    windows = boundary.mapInArrow(_boundary_rows(width), "key long, window long, at int")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    found = windows.join(repeated, "window").groupBy("key").agg(F.collect_set("at").alias("found"))

    marked = keyed.join(marks.select("key", "copied"), "key", "left").join(found, "key", "left")
    kind = marked.schema["document"].dataType.simpleString()
    return marked.select("document", "text", "copied", "found").mapInArrow(
        _kept_rows(width, as_is), f"document {kind}, kept string, n_words long, n_removed long"
    )


def _row_key(documents: DataFrame) -> Column:
    """Tells documents apart, also where ids are missing or repeated with another text."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def corpus_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: its words, how many stand in repeated passages, and a hash of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
