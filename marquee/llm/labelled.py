"""Bounded samples of labelled documents for fitting classifiers, and the split that keeps test rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in one of ``folds`` parts, told by its id alone; one without an id is in part 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds == fold


def sample_of_each(documents: DataFrame, label: Column, rows: int) -> DataFrame:
    """About ``rows`` documents (doc_id, text, label) of every label, or all that a rarer one has.

    Rows without a label or a text are left out.  The same rows are chosen on every run.
    """
    known = documents.select("doc_id", F.col("text").cast("string").alias("text"), label.alias("label"))
    known = known.where("label is not null and text is not null")
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))
    return known.join(sizes, "label").where(F.pmod(F.xxhash64("doc_id"), F.col("size")) < rows).select("doc_id", "text", "label")


def with_labels(documents: DataFrame, labels: DataFrame, label: str, rows: int, unseen: Column) -> DataFrame:
    """Documents joined to at most ``rows`` labels, none of them ``unseen``; few enough to send to every task."""
    known = labels.where(F.col(label).isNotNull() & ~unseen).select(F.col("doc_id"), F.col(label).alias("label"))
    n = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < rows).dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").join(F.broadcast(chosen.limit(2 * rows)), "doc_id")
