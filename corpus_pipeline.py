"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before has kept and writes its own, so a
run can be looked at, or resumed, between any two of them.  All but the last return
the columns of the documents; the last returns where each piece of text is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.near_copies import without_near_copies
from marquee.llm.packing import pack_documents
from marquee.llm.quality import KEEP_FROM, fit_quality, score_quality
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.tokens import tokenizer_path
from marquee.llm.toxicity import REJECT_FROM, fit_toxicity, score_toxicity
from marquee.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose form is like that of others labelled as good."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= KEEP_FROM).select("document.*")


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with toxic clauses."""
    grammar = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, grammar).where(F.col("score") < REJECT_FROM).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return without_near_copies(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that occur more than once; other texts stay as they are."""
    found = remove_repeated_passages(docs, as_is=True)
    columns = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*[columns.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near copies", distinct_documents),
    ("repeated passages", distinct_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the stored result of the one before."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
