"""Tells the language of texts from pieces of a fixed public vocabulary.

Each language has its own probability for every piece.  A word's likelihood in a
language sums over all ways to cut it into pieces, by one forward pass for all
languages; a text's is the product over its words.  The probabilities are fitted
by expectation over the same lattices on a bounded number of whole texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import in_fold, sample_of_each
from marquee.llm.lattice import Lattice, Pieces, Units, pieces, units_of
from marquee.llm.tokens import tokenizer_path
from marquee.llm.wordhash import slices
from marquee.session import new_run_dir

#: Texts to learn each language from.
SAMPLE_TEXTS = 500
ROUNDS = 2
#: Likelihoods that a task remembers, counted over all languages.
MOST_LOGS = 4_000_000
UNKNOWN = "und"
FOLDS, TEST_FOLD = 5, 0


def _expected_pieces(sample: DataFrame, languages: list[str], weights: np.ndarray, model: str) -> np.ndarray:
    """How often each language's texts are expected to use each piece, given the weights so far.

    Tasks read the texts; what leaves them is one row for each piece of the vocabulary.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, expected = pieces(model), np.zeros_like(weights)
        for batch in batches:
            column = np.array([languages.index(lang) for lang in batch.column(1).to_pylist()])
            for i, j, data, offsets in slices(batch.column(0)):
                if not len(data):
                    continue
                units = units_of(data, offsets)
                owner = column[i:j][np.repeat(np.arange(j - i), np.diff(units.bounds))]
                times = np.bincount(units.code * len(languages) + owner, minlength=len(units.first) * len(languages)).reshape(-1, len(languages))
                lattice = Lattice(units, vocabulary)
                forward, backward = lattice.forward(weights), lattice.backward(weights)
                unit = np.searchsorted(lattice.last, lattice.target)
                share = forward[lattice.source] * weights[lattice.piece] * backward[lattice.target]
                share *= (times / np.maximum(forward[lattice.last], 1e-300))[unit]
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(lattice.piece, share[:, k], minlength=len(weights))
        piece, language = np.nonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(expected[piece, language])], names=["piece", "language", "n"])

    counted = sample.select("text", "label").mapInArrow(rows, "piece long, language long, n double")
    total = np.zeros_like(weights)
    for row in counted.groupBy("piece", "language").agg(F.sum("n").alias("n")).collect():
        total[row["piece"], row["language"]] = row["n"]
    return total


def fit_languages(sample: DataFrame, model: str) -> tuple[list[str], np.ndarray]:
    """The languages of the sample (text, label) and, for each, a probability of every piece."""
    languages = sorted(r["label"] for r in sample.select("label").distinct().collect())
    prior = np.repeat(pieces(model).weights[:, None], len(languages), axis=1)
    weights = prior = prior / prior.sum(axis=0)
    for _ in range(ROUNDS if languages else 0):
        expected = prior + _expected_pieces(sample, languages, weights, model)
        weights = expected / expected.sum(axis=0)
    return languages, weights


class UnitLogs:
    """Log-likelihoods of units in each language, remembered from one slice of text to the next, since words recur."""

    def __init__(self, vocabulary: Pieces, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights
        self.hashes, self.logs = np.zeros(0, np.uint64), np.zeros((0, weights.shape[1]))

    def of(self, units: Units) -> np.ndarray:
        """One row for each distinct unit, one column for each language."""
        at = np.searchsorted(self.hashes, units.hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == units.hashes[known]
        logs, new = np.empty((len(at), self.weights.shape[1])), np.flatnonzero(~known)
        logs[known] = self.logs[at[known]]
        if len(new):
            lattice = Lattice(replace(units, first=units.first[new]), self.vocabulary)
            logs[new] = np.log(np.maximum(lattice.forward(self.weights)[lattice.last], 1e-300))
        if self.logs.size + logs[new].size > MOST_LOGS:
            self.hashes, self.logs = units.hashes, logs
        else:
            self.hashes = np.insert(self.hashes, at[new], units.hashes[new])
            self.logs = np.insert(self.logs, at[new], logs[new], axis=0)
        return logs


def identify_languages(documents: DataFrame, sample: DataFrame, model: str) -> DataFrame:
    """Predict the language of every document from its text, as learned from ``sample`` (text, label).

    Returns doc_id, lang_pred (a language of the sample, or ``und`` for a text that is
    null or has no letter) and score, the probability of that language against the
    others (0 for ``und``).  Without any sample every text is ``und``; an empty table of
    documents gives no rows.
    """
    languages, weights = fit_languages(sample, model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_logs, names = UnitLogs(pieces(model), weights), np.array([*languages, UNKNOWN])
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for i, j, data, offsets in slices(batch.column(1)):
                best, score = np.full(j - i, len(languages)), np.zeros(j - i)
                if len(data) and languages:
                    units = units_of(data, offsets)
                    each = unit_logs.of(units)
                    owner = np.repeat(np.arange(j - i), np.diff(units.bounds))
                    logs = np.stack([np.bincount(owner, each[units.code, k], minlength=j - i) for k in range(len(languages))], axis=1)
                    share = np.exp(logs - logs.max(axis=1, keepdims=True))
                    known = lettered[i:j].astype(bool)
                    best[known] = logs.argmax(axis=1)[known]
                    score[known] = (share.max(axis=1) / share.sum(axis=1))[known]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(names[best]), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long"), text, lettered).mapInArrow(rows, "doc_id long, lang_pred string, score double")


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), FOLDS, TEST_FOLD)
    folder = f"{new_run_dir(spark, 'languages')}/sample"
    # Stored, so that the documents are read once for all steps of the fit.
    sample_of_each(documents.where(~held_out), F.col("lang"), SAMPLE_TEXTS).repartition("doc_id").write.parquet(folder)
    found = identify_languages(documents, spark.read.schema("text string, label string").parquet(folder), tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
