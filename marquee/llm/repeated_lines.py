"""Removes lines that many documents share, such as menus, notices and licence headers.

Two Bloom filters over the hashes of all lines tell which lines can be repeated: one
holds lines seen in some document, the other those seen in a second one.  They are
built segment by segment from bit positions of four bytes, and only the second is kept
and sent to all tasks; its size follows the number of lines up to ``MOST_BITS``.  Only
lines that it holds are shuffled, as pairs of hashes, and counted exactly.  With more
lines than the filter can tell apart, more of them are counted; results stay the same.

A line's key is the line without ASCII white space at both ends and with A-Z in lower
case.  Keys are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.wordhash import ByteHashes, slices

BITS_PER_LINE = 16
MOST_BITS = 1 << 29
SEGMENT = 1 << 17
#: Bit positions that a task gathers before it hands them on.
HELD = 1 << 20
#: A line found in at least this many documents is boilerplate.
BOILERPLATE_DOCUMENTS = 10

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Lines:
    """The lines of consecutive texts: byte spans, the text each belongs to, and hashes of their keys."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    filled: np.ndarray  # whether the key is not empty
    keys: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, key) of every different filled key of each text."""
        text, keys = self.text[self.filled], self.keys[self.filled]
        order = np.lexsort((keys, text))
        text, keys = text[order], keys[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
        return text[new], keys[new]


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Split texts at line feeds; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    inner = np.flatnonzero(~_WHITE[data])
    first, last = np.searchsorted(inner, start), np.searchsorted(inner, end)
    filled = last > first
    keys = np.zeros(len(start), dtype=np.uint64)
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    keys[filled] = ByteHashes(lower).of(inner[first[filled]], inner[last[filled] - 1] + 1)
    return Lines(start, end, text, filled, keys)


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each key in a filter of ``bits`` bits, a power of two."""
    low = keys & np.uint64(bits - 1)
    high = (keys >> np.uint64(32)) & np.uint64(bits - 1)
    return np.concatenate([low, high]).astype(np.uint32)


def _place_rows(bits: int):
    """Bit positions of the lines of each document, by segment; those met again are given twice."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        places = np.sort(np.concatenate(held))
        few = np.ones(len(places), dtype=bool)
        few[2:] = places[2:] != places[:-2]
        places = places[few]
        segment = places // SEGMENT
        edges = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
        ends = pa.py_buffer((4 * edges).astype(np.int32).tobytes())
        inside = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, ends, pa.py_buffer((places % SEGMENT).astype(np.uint32).tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(segment[edges[:-1]], pa.int32()), inside], names=["segment", "places"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                places = _places(lines_of(data, offsets).distinct()[1], bits)
                if len(places):
                    held.append(places)
                if sum(map(len, held)) >= HELD:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    return rows


def _second_sights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The twice-seen filter of each segment, from rows sorted by segment."""

    def packed() -> pa.RecordBatch:
        bits = np.packbits(twice, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([bits], pa.binary())], names=["segment", "bits"])

    at = None
    once = twice = np.zeros(0, dtype=bool)
    for batch in batches:
        for segment, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if segment != at:
                if twice.any():
                    yield packed()
                at, once, twice = segment, np.zeros(SEGMENT, dtype=bool), np.zeros(SEGMENT, dtype=bool)
            places = np.frombuffer(row.as_buffer(), dtype=np.uint32)
            twice[places[once[places]]] = True
            twice[places[1:][places[1:] == places[:-1]]] = True
            once[places] = True
    if twice.any():
        yield packed()


def repeat_filter(texts: DataFrame) -> np.ndarray:
    """A Bloom filter, as packed bits, that holds every line key found in two rows of column ``text`` or more."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    n = texts.agg(F.coalesce(F.sum(breaks), F.lit(0)) + F.count("*")).first()[0]
    bits = min(MOST_BITS, max(SEGMENT, 1 << int(n * BITS_PER_LINE).bit_length()))
    places = texts.select("text").mapInArrow(_place_rows(bits), "segment int, places binary")
    dealt = places.repartition("segment").sortWithinPartitions("segment")
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in dealt.mapInArrow(_second_sights, "segment int, bits binary").toLocalIterator():
        found[row["segment"] * SEGMENT // 8 :][: SEGMENT // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found


def _suspect_rows(filter_bits):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = filter_bits.value
        for batch in batches:
            for i, _, data, offsets in slices(batch.column(2)):
                text, keys = lines_of(data, offsets).distinct()
                places = _places(keys, 8 * len(held))
                seen = (held[places >> 3] >> (places & 7).astype(np.uint8)) & 1
                both = (seen[: len(keys)] & seen[len(keys) :]).astype(bool)
                row = pa.array(text[both] + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(keys[both].view(np.int64))], names=["row", "doc_id", "line"]
                )

    return rows


def _listed(column: pa.Array, i: int, j: int) -> np.ndarray:
    """Lists of line hashes of texts ``i`` to ``j``, each hash mixed with its text's number."""
    lists = column[i:j]
    return _of_text(lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(j - i), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))


def _of_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    return keys.astype(np.int64, copy=False).view(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in slices(batch.column(1)):
            lines = lines_of(data, offsets)
            named = _of_text(lines.keys, lines.text)
            lost = lines.filled & np.isin(named, _listed(batch.column(2), i, j))
            opened = np.flatnonzero(lines.filled & np.isin(named, _listed(batch.column(3), i, j)))
            if len(opened):
                _, first = np.unique(named[opened], return_index=True)
                lost[np.delete(opened, first)] = True
            kept = np.flatnonzero(~lost)
            # Every kept line but a text's first takes the line feed before it along.
            start = lines.start[kept] - (np.diff(lines.text[kept], prepend=-1) == 0)
            size = len(data) + 1
            inside = np.cumsum(np.bincount(start, minlength=size) - np.bincount(lines.end[kept], minlength=size))[:-1] > 0
            ends = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int64)
            text = pa.LargeStringArray.from_buffers(j - i, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[inside].tobytes()))
            counts = [np.bincount(lines.text, minlength=j - i), np.bincount(lines.text[lost], minlength=j - i)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[i:j], text.cast(pa.string()), *map(pa.array, counts)], names=["document", "kept", "n_lines", "n_dropped"]
            )


def drop_repeated_lines(documents: DataFrame, min_documents: int = BOILERPLATE_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Drop every line whose key is found in at least ``min_documents`` documents (two or more).

    Returns one row per document: ``document`` (its columns but the text), ``kept`` (the
    other lines joined by line feeds), ``n_lines`` (before dropping) and ``n_dropped``.
    With ``keep_first``, the document with the smallest doc_id keeps the first such line.
    A null or empty text is one empty line; blank lines always stay.  A key counts once
    in each row, so a document that is given twice counts as two.  No documents, no rows.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is found in two documents or more")
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rest = F.struct(*[documents[f"`{c}`"] for c in documents.columns if c != "text"])
    keyed = documents.select(F.xxhash64("doc_id", text).alias("row"), F.col("doc_id").cast("long").alias("id"), rest.alias("document"), text.alias("text"))

    filter_bits = spark.sparkContext.broadcast(repeat_filter(keyed))
    suspects = keyed.select("row", "id", "text").mapInArrow(_suspect_rows(filter_bits), "row long, doc_id long, line long").checkpoint(eager=True)
    repeated = suspects.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_documents)
    # Apart from the count, so that the join can split the lines that very many documents have.
    repeated = repeated.checkpoint(eager=True)
    opens = F.lit(keep_first) & F.col("doc_id").eqNullSafe(F.col("first"))
    lost = (
        suspects.join(repeated, "line")
        .groupBy("row")
        .agg(F.collect_set(F.when(~opens, F.col("line"))).alias("gone"), F.collect_set(F.when(opens, F.col("line"))).alias("opened"))
    )
    marked = keyed.join(lost, "row", "left").select("document", "text", "gone", "opened")
    counts = StructType().add("kept", "string").add("n_lines", "long").add("n_dropped", "long")
    return marked.mapInArrow(_kept_rows, StructType([marked.schema["document"], *counts]))


def corpus_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of the corpus: its lines, how many are boilerplate, and a hash of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = drop_repeated_lines(documents)
    return found.select(F.col("document.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
