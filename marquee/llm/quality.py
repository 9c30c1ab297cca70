"""Scores text quality by the labels of the most similar documents in a latent space.

A document is counted by the kinds of neighbouring characters it has and by how soon
its words come again, so the space describes form in any language, not topic.  The
counts are weighted as terms are in search, and reduced to a few latent dimensions by
a singular value decomposition of a bounded labelled sample.  Each document is then
compared with every labelled vector, and the nearest vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import in_fold, with_labels
from marquee.llm.wordhash import mix, slices, words_of

SAMPLE_ROWS = 4000
DIMENSIONS = 32
NEIGHBOURS = 15
KEEP_FROM = 0.7
FOLDS, TEST_FOLD = 4, 2

_KINDS = np.full(256, 5, dtype=np.int64)
for _kind, _chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\x0b\x0c\r"]):
    _KINDS[[ord(c) for c in _chars]] = _kind
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KINDS[_MARKS] = np.arange(6, 6 + len(_MARKS))
N_KINDS = 6 + len(_MARKS)
#: Words by the logarithm of how many words ago they last stood, and at the end new words.
GAPS = 17
TERMS = N_KINDS * N_KINDS + GAPS
#: How much words count against characters; there are far fewer kinds of them.
GAP_WEIGHT = 4


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, pairs of neighbouring character kinds, and words by how many words ago they last stood."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = _KINDS[data]
    pairs = kinds[:-1] * N_KINDS + kinds[1:] + owner[:-1] * TERMS
    counts = np.bincount(pairs[owner[:-1] == owner[1:]], minlength=n * TERMS)
    words = words_of(data, offsets, marks_apart=True)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    tagged = mix(words.hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(tagged, kind="stable")
    again = np.flatnonzero(tagged[order][1:] == tagged[order][:-1])
    gap = np.minimum(np.log2(order[again + 1] - order[again]).astype(np.int64), GAPS - 2)
    counts += np.bincount(text[order[again]] * TERMS + N_KINDS * N_KINDS + gap, minlength=n * TERMS)
    counts = counts.reshape(n, TERMS)
    counts[:, -1] = np.diff(words.bounds) - counts[:, N_KINDS * N_KINDS :].sum(axis=1)
    return counts.astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LatentVotes:
    """Term weights, latent directions, and the labelled vectors that vote."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray) -> LatentVotes:
        """From the term counts of labelled documents, one row each."""
        rarity = np.log((len(counts) + 1) / (1 + (counts > 0).sum(axis=0))) + 0.1
        rarity[N_KINDS * N_KINDS :] *= GAP_WEIGHT
        model = LatentVotes(rarity.astype(np.float32), np.eye(counts.shape[1], dtype=np.float32), np.zeros((0, 0)), labels.astype(np.float64))
        weighted = model.place(counts)
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        model.directions = directions[:, ::-1][:, :DIMENSIONS]
        model.vectors = model.place(counts)
        return model

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without terms stays at 0."""
        return _unit(_unit(np.log1p(counts) * self.rarity) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine; their overall share where none is near."""
        base = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), base)
        cosines = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), base).clip(0, 1)


def fit_quality(documents: DataFrame, labels: DataFrame) -> LatentVotes:
    """Fit on about ``SAMPLE_ROWS`` labelled documents outside the held-out quarter."""
    known = with_labels(documents, labels, "quality", SAMPLE_ROWS, in_fold(F.col("doc_id"), FOLDS, TEST_FOLD))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                counts = term_counts(data, offsets)
                text, term = np.nonzero(counts)
                ends = pa.array(np.searchsorted(text, np.arange(j - i + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[i:j],
                        batch.column(2)[i:j],
                        pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(counts[text, term])),
                    ],
                    names=["doc_id", "label", "terms", "counts"],
                )

    chosen = known.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("label").cast("int"))
    found = chosen.mapInArrow(rows, "doc_id long, label int, terms array<int>, counts array<float>").orderBy("doc_id").collect()
    counts = np.zeros((len(found), TERMS), dtype=np.float32)
    for k, row in enumerate(found):
        counts[k, row["terms"]] = row["counts"]
    return LatentVotes.fit(counts, np.array([row["label"] for row in found]))


def score_quality(documents: DataFrame, model: LatentVotes) -> DataFrame:
    """All columns of ``documents`` in struct ``document``, and ``score``: how likely its quality label is 1."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(model.score(term_counts(data, offsets)))], names=["document", "score"])

    whole = documents.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"))
    return whole.mapInArrow(rows, f"document {whole.schema['document'].dataType.simpleString()}, score double")


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from those outside the held-out quarter."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = score_quality(documents, model).select(F.col("document.doc_id").alias("doc_id"), "score")
    held_out = in_fold(F.col("doc_id"), FOLDS, TEST_FOLD).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
