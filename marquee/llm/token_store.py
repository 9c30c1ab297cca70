"""Stores the token ids of documents in a compact binary form and reads them back.

A store is a folder of Parquet files whose rows are blocks of documents in
ascending order of doc_id.  A block holds one zstandard frame per document, the
byte offsets of the frames, and the hash of the dictionary that all frames share,
so one short document is read without decompressing its neighbours.  Frames hold
little-endian ids of 16 bits where the vocabulary allows it, else of 32.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.packing import END_ID, with_end
from marquee.llm.tokens import encoder, tokenizer_path
from marquee.session import new_run_dir

DICTIONARY_BYTES = 1 << 16
#: The dictionary is trained on about this many documents, and this many ids of each at most.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 1000, 4096
BLOCK_DOCUMENTS = 1024

BLOCK_SCHEMA = (
    "shard int, block int, start long, dictionary string, id_bytes int, "
    "doc_ids array<long>, n_tokens array<long>, frame_ends array<long>, frames binary"
)


def train_dictionary(documents: DataFrame, n: int, tokenizer: str) -> bytes:
    """A zstandard dictionary from a sample of the ``n`` documents; empty if that is too small to train on."""
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(n, 1))) < SAMPLE_DOCUMENTS
    sample = documents.where(chosen).select(F.left(F.col("text").cast("string"), F.lit(4 * SAMPLE_IDS)))
    texts = [r[0] for r in sample.collect() if r[0]]
    words, samples = encoder(tokenizer), []
    for _, _, ids, offsets in words.encode(pa.array(texts, pa.string())):
        samples += [_pack(ids[a : min(b, a + SAMPLE_IDS)], id_bytes(tokenizer)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def id_bytes(tokenizer: str) -> int:
    return 2 if encoder(tokenizer).library.get_vocab_size() <= 1 << 16 else 4


def _pack(ids: np.ndarray, width: int) -> bytes:
    return ids.astype(f"<u{width}").tobytes()


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_store(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> bytes:
    """Encode every document, add ``end_id``, and write the store; returns its dictionary.

    A null text counts as empty.  Documents with the same doc_id are stored one after
    the other, those without one first.
    """
    n = documents.count()
    dictionary = train_dictionary(documents, n, tokenizer)
    width, digest = id_bytes(tokenizer), hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(**_codec(dictionary)).compress
        for batch in batches:
            for i, j, ids, offsets in encoder(tokenizer).encode(batch.column(1)):
                ids, offsets = with_end(ids, offsets, end_id)
                packed, ends = ids.astype(f"<u{width}"), offsets.tolist()
                frames = [compress(packed[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(np.diff(offsets)), pa.array(frames, pa.binary())], names=["doc_id", "n", "frame"]
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for a in range(0, len(batch), BLOCK_DOCUMENTS):
                rows = batch.slice(a, BLOCK_DOCUMENTS)
                frames, sizes = rows.column(2).to_pylist(), rows.column(1).to_numpy()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard,
                            "block": block,
                            "start": start,
                            "dictionary": digest,
                            "id_bytes": width,
                            "doc_ids": rows.column(0).to_pylist(),
                            "n_tokens": sizes.tolist(),
                            "frame_ends": np.cumsum([len(f) for f in frames]).tolist(),
                            "frames": b"".join(frames),
                        }
                    ],
                    schema=_ARROW_SCHEMA,
                )
                block, start = block + 1, start + int(sizes.sum())

    # Each task gets the next range of ids, so the files follow one another as the ids do.
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"), F.xxhash64("text"))
    blocks = ordered.mapInArrow(lambda batches: write(encode(batches)), BLOCK_SCHEMA)
    blocks.write.mode("overwrite").option("compression", "uncompressed").parquet(folder)
    return dictionary


_ARROW_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("start", pa.int64()),
        ("dictionary", pa.string()),
        ("id_bytes", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("frame_ends", pa.list_(pa.int64())),
        ("frames", pa.binary()),
    ]
)


def documents_in(block: dict, dictionary: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of each document of a block, given as a row of the store."""
    if hashlib.sha256(dictionary).hexdigest() != block["dictionary"]:
        raise ValueError("the block was written with another dictionary")
    decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
    begin = 0
    for doc_id, end in zip(block["doc_ids"], block["frame_ends"], strict=True):
        yield doc_id, np.frombuffer(decompress(block["frames"][begin:end]), dtype=f"<u{block['id_bytes']}")
        begin = end


def read_store(spark: SparkSession, folder: str, dictionary: bytes) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and the crc32 of its ids."""
    blocks = spark.read.parquet(folder)
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
                found = [(d, len(ids), zlib.crc32(ids.astype("<u4"))) for d, ids in documents_in(block, dictionary)]
                doc_ids, sizes, sums = zip(*found, strict=True)
                starts = block["before"] + block["start"] + np.cumsum(sizes) - np.array(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.join(before, "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus written as a token store, described from what is read back."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{new_run_dir(spark, 'tokens')}/store"
    dictionary = write_store(documents, tokenizer_path("word_bpe_49k.json"), folder)
    return read_store(spark, folder, dictionary)
