"""Groups documents that are near copies, by weighted minimum hashing with darts.

A text weighs each of its five-word shingles by how often it occurs.  Hashed darts
fall on the region of every shingle over time, at random but alike in every text,
and each dart has one of ``COORDINATES`` coordinates.  The signature keeps the
earliest dart of each coordinate; two texts agree on a coordinate with a probability
equal to their weighted Jaccard similarity.  Time runs just long enough for a text
to hit all coordinates, so a signature costs a few darts per coordinate.

Texts that agree on a band of coordinates are candidates.  Candidates are compared
exactly: first with a few hubs of their band, then, where a band still holds texts
that aren't connected, all with each other, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.blocks import hubs, paired_blocks, sorted_groups
from marquee.llm.wordhash import mix, sequence_hashes, slices, words_of
from marquee.operators.graph import link_components
from marquee.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 coordinates miss a pair at a similarity of 0.8 with a chance of 0.007 %.
BANDS, BAND_ROWS = 24, 5
COORDINATES = BANDS * BAND_ROWS
#: Each band takes its hub by one of these orders, so that texts meet several hubs.
ORDERS = 4
BLOCK_ROWS = 250
#: Texts are compared in blocks of about so many characters; a long one counts as several.
BLOCK_CHARACTERS = 1 << 20

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, element) for every shingle occurrence; the n-th of one kind in a text is an element of its own.

    A text with fewer words than a shingle has one shingle of them all.
    """
    words = words_of(data, offsets)
    counts = np.diff(words.bounds)
    at = np.flatnonzero(words.starts(width))
    text = np.searchsorted(words.bounds, at, side="right") - 1
    shingle = sequence_hashes(words.hashes, width)[at]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        whole = sequence_hashes(words.hashes, size)[words.bounds[short]]
        text, shingle = np.concatenate([text, short]), np.concatenate([shingle, whole + _U(size)])
    tagged = mix(shingle + text.astype(_U) * _STEP)
    order = np.argsort(tagged)
    tagged = tagged[order]
    begins = np.flatnonzero(np.append(True, tagged[1:] != tagged[:-1])) if len(tagged) else np.zeros(0, np.int64)
    nth = np.arange(len(tagged)) - np.repeat(begins, np.diff(np.append(begins, len(tagged))))
    return text[order], mix(shingle[order] + nth.astype(_U) * _STEP)


def _waits(seeds: np.ndarray) -> np.ndarray:
    """Exponentially distributed times drawn from hashes."""
    return -np.log(((seeds >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53)


def signatures(text: np.ndarray, element: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """The earliest dart on each coordinate for texts 0 to n - 1, which must all have elements."""
    found = np.zeros((n, coordinates), dtype=_U)
    weight = np.bincount(text, minlength=n)
    until = coordinates * (np.log(coordinates) + 1) / np.maximum(weight, 1)
    todo = np.ones(n, dtype=bool)
    while todo.any():
        live = todo[text]
        owner, darts = text[live], element[live]
        times = np.zeros(len(owner))
        hits = []
        while len(owner):
            darts = mix(darts + _STEP)
            times = times + _waits(darts)
            inside = times <= until[owner]
            owner, darts, times = owner[inside], darts[inside], times[inside]
            hits.append((owner, darts, times))
        owner, darts, times = (np.concatenate(x) for x in zip(*hits, strict=True))
        place = owner * coordinates + (mix(darts) % _U(coordinates)).astype(np.int64)
        late_first = np.argsort(-times)
        found.reshape(-1)[place[late_first]] = darts[late_first]
        missed = np.bincount(np.unique(place) // coordinates, minlength=n) < coordinates
        todo &= missed
        until *= 2
    return found


def _signature_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offsets in slices(batch.column(1)):
                text, element = weighted_shingles(data, offsets, width)
                some, text = np.unique(text, return_inverse=True)
                darts = signatures(text, element, len(some))
                bands = np.zeros((len(some), BANDS), dtype=_U)
                for k in range(BAND_ROWS):
                    bands = mix(bands * _STEP + darts[:, k::BAND_ROWS])
                bands += np.arange(BANDS, dtype=_U)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(some + i)),
                        _lists(mix(bands).view(np.int64)),
                    ],
                    names=["node", "bands"],
                )

    return rows


def _lists(values: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1)))


def _similar_rows(width: int, similarity: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            characters = np.cumsum(sum(pc.fill_null(pc.utf8_length(batch.column(c)), 0).to_numpy(zero_copy_only=False) for c in (2, 3)))
            block = np.maximum(characters // BLOCK_CHARACTERS, np.arange(len(batch)) // BLOCK_ROWS)
            for some in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(block)) + 1) if len(batch) else []:
                part = batch.slice(some[0], len(some))
                pair, element = [], []
                for column in (2, 3):
                    for i, _, data, offsets in slices(part.column(column)):
                        text, found = weighted_shingles(data, offsets, width)
                        pair.append(text + i)
                        element.append(mix(found + (text + i).astype(_U) * _STEP))
                pair, element = np.concatenate(pair), np.concatenate(element)
                order = np.argsort(element)
                shared = pair[order][1:][element[order][1:] == element[order][:-1]]
                both = np.bincount(shared, minlength=len(part))
                alike = both >= similarity * (np.bincount(pair, minlength=len(part)) - both) - 1e-9
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return rows


def _linked_rows(width: int, similarity: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            node = group.column("node").to_numpy()
            shared, size = _overlaps(group.column("text").combine_chunks(), width)
            linked = shared >= similarity * (size[:, None] + size - shared) - 1e-6
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(hubs(linked, node))], names=["a", "b"])

    return rows


def _overlaps(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How many weighted shingles each pair of texts shares, and how many each has."""
    owner, element = [], []
    for i, _, data, offsets in slices(texts):
        text, found = weighted_shingles(data, offsets, width)
        owner.append(text + i)
        element.append(found)
    owner, element = np.concatenate(owner), np.concatenate(element)
    _, column, times = np.unique(element, return_inverse=True, return_counts=True)
    common = times[column] > 1
    rows, columns = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((len(texts), len(texts)), dtype=np.float32)
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    for low in range(0, columns[-1] + 1 if len(columns) else 0, 4096):
        some = slice(*np.searchsorted(columns, [low, low + 4096]))
        has = np.zeros((len(texts), 4096), dtype=np.float32)
        has[rows[some], columns[some] - low] = 1
        shared += has @ has.T
    return shared, np.bincount(owner, minlength=len(texts))


def text_node(text: Column) -> Column:
    """What stands for all documents with exactly this text."""
    return F.xxhash64(text.cast("string"))


def near_copies(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of texts connected by a weighted Jaccard similarity of at least ``similarity``.

    Returns (node, class) for each distinct text that has a near copy with another
    text; ``node`` is ``text_node`` of the text and ``class`` the smallest node of its
    class.  Texts without words are near copies of nothing.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-copies")
    texts = documents.select(text_node(F.col("text")).alias("node"), F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long"))
    signed = texts.select("node", "text").mapInArrow(_signature_rows(width), "node long, bands array<long>")
    signed.write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    members = signed.select("node", F.posexplode("bands").alias("at", "band"))
    order = F.xxhash64("node", F.col("at") % ORDERS)
    firsts = members.groupBy("band").agg(F.min_by("node", order).alias("hub"), F.min("node").alias("low"), F.max("node").alias("high"))
    firsts = firsts.where("low <> high").select("band", "hub")
    members.join(firsts, "band").select("node", "band", "hub").distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # One document stands for all with the same text; its id spreads them over tasks.
    one = texts.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(members.select("node").distinct(), "node")
    same = (texts["node"] == one["node"]) & texts["doc_id"].eqNullSafe(one["doc_id"])
    texts.join(one, same, "left_semi").select("node", "text").write.parquet(f"{folder}/texts")
    chosen = spark.read.parquet(f"{folder}/texts")

    def alike(pairs: DataFrame) -> DataFrame:
        first = chosen.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
        second = chosen.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
        return both.mapInArrow(_similar_rows(width, similarity), "a long, b long").checkpoint(eager=True)

    ends = F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")
    links = alike(members.where("node <> hub").select(*ends).distinct())
    classes = link_components(links).checkpoint(eager=True)

    known = members.select("node", "band").join(classes, "node", "left").withColumn("known", F.coalesce("component", "node"))
    mixed = known.groupBy("band").agg(F.min("known").alias("first"), F.max("known").alias("last")).where("first <> last")
    unsettled = known.join(mixed, "band").select("band", "node").join(chosen, "node")
    keys = ["band", "low", "high"]
    weight = 1 + F.floor(F.length("text") * BLOCK_ROWS / BLOCK_CHARACTERS)
    dealt = paired_blocks(unsettled, ["band"], "node", BLOCK_ROWS, weight).select(*keys, "node", "text")
    ordered = dealt.repartition(*keys).sortWithinPartitions(*keys)
    more = ordered.mapInArrow(_linked_rows(width, similarity), "a long, b long").where("a <> b")
    return link_components(links.union(more)).select("node", F.col("component").alias("class"))


def _node_with_words(documents: DataFrame) -> Column:
    return F.when(documents["text"].rlike(r"[^\x20\x09-\x0D]"), text_node(documents["text"]))


def grouped_documents(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, component_id (smallest doc_id among its copies and near copies) and kept.

    ``kept`` marks the document whose own id that is, so one of each group stays.
    Documents without words are alone.  So are those without an id, unless they copy
    a document that has one.
    """
    classes = near_copies(documents, width, similarity)
    rows = documents.select(F.col("doc_id").cast("long"), _node_with_words(documents).alias("node"))
    placed = rows.join(classes, "node", "left").select("doc_id", F.coalesce("class", "node").alias("class"))
    smallest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(smallest, "class", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_copies(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each group of copies and near copies, with all its columns.

    That is the one with the smallest doc_id; one without an id stays only where the
    group has no other.  Of rows with the same id and text one stays.  Documents
    without words all stay.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    rows = documents.select(F.struct("*").alias("document"), _node_with_words(documents).alias("node"), order.alias("place"))
    classes = near_copies(documents, width, similarity)
    placed = rows.where("node is not null").select("node", "place").join(classes, "node", "left")
    chosen = placed.groupBy(F.coalesce("class", "node").alias("class")).agg(F.min(F.struct("place", "node")).alias("first"))
    kept = rows.join(chosen.select("first.node", "first.place"), ["node", "place"], "left_semi").dropDuplicates(["node", "place"])
    return kept.select("document.*").union(rows.where("node is null").select("document.*"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of copies and near copies among all documents."""
    return grouped_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
