"""Incremental ingestion of landing files into append-only bronze tables.

Each feed is a Structured Streaming file source over its landing folder with
a declared schema.  Files are taken in modification-time order (the order
they landed), up to half a gigabyte per micro-batch, so that many small files do not
make many batches, and the checkpoint records
which files each batch holds, so a restart resumes where the last committed
batch ended and a replayed batch reads exactly the same files.

Every micro-batch goes through ``foreachBatch`` and writes three things under
a folder named by its batch id.  A replayed batch whose output is committed
is skipped, and one that died mid-write rewrites only its own folder, so a
replay never duplicates rows:

* ``bronze/<entity>/batch_id=N``: rows passing both bronze rules, with the
  landing file's relative path in ``source_file``, its arrival time in
  ``landed_at``, the full path in ``_source_file`` and the load time in
  ``_ingested_at``;
* ``quality/<entity>/batch_id=N``: per landing file, rows kept, dropped and
  failing each rule;
* ``quarantine/<entity>/batch_id=N``: the dropped rows with the rules they failed.

The schema grows, never shrinks: before a run, fields seen in files that no run
has loaded are appended to the stored schema (files are not opened for this if their
landing recorded that they hold known fields only), and the stream restarts on the
same checkpoint with the wider schema; older rows read the new field as NULL.

Files are recognised by path alone, however old their modification time, so a
backfill or a copy that keeps its times is loaded too.  The stream remembers every
path it has seen (some hundred bytes each, in the checkpoint and on the driver); a
deployment that lands millions of files moves loaded ones out of the landing folder.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from marquee.operators.quality import all_hold, failed_rules, holds
from marquee.schemas import BY_ENTITY, FeedSpec
from marquee.sources.landing import entity_folder, file_in, read_arrivals


OLDEST_FILE = "36500d"
BYTES_PER_BATCH = 512 << 20


@dataclass(frozen=True)
class IngestPaths:
    """Where one feed's landing files, bronze table, side tables and progress live."""

    landing_root: str
    store_root: str
    entity: str

    @property
    def landing(self) -> str:
        return entity_folder(self.landing_root, self.entity)

    @property
    def bronze(self) -> str:
        return f"{self.store_root}/bronze/{self.entity}"

    @property
    def quality(self) -> str:
        return f"{self.store_root}/quality/{self.entity}"

    @property
    def quarantine(self) -> str:
        return f"{self.store_root}/quarantine/{self.entity}"

    @property
    def checkpoint(self) -> str:
        return f"{self.store_root}/checkpoints/{self.entity}"

    @property
    def history(self) -> str:
        return f"{self.store_root}/history/{self.entity}"

    @property
    def schema_file(self) -> str:
        return f"{self.store_root}/schemas/{self.entity}.json"


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    fs.mkdirs(p.getParent())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(tmp, p, options)


def stored_schema(spark: SparkSession, paths: IngestPaths, initial: StructType) -> StructType:
    text = _read_text(spark, paths.schema_file)
    return StructType.fromJson(json.loads(text)) if text else initial


def widen_schema(current: StructType, seen: StructType) -> StructType:
    """Append fields of ``seen`` that ``current`` lacks; existing fields keep their type."""
    names = {f.name for f in current.fields}
    extra = [StructField(f.name, f.dataType, True) for f in seen.fields if f.name not in names]
    return StructType(current.fields + extra)


def unseen_files(spark: SparkSession, paths: IngestPaths, fields: list[str] | None = None) -> list[str] | None:
    """Landing files that no committed batch has loaded; None before the first run, when all are new.

    With ``fields``, files are left out, on the first run too, whose record says that they hold no others.
    """
    familiar = None
    if fields:
        others = F.size(F.array_except("fields", F.array(*map(F.lit, fields))))
        familiar = read_arrivals(spark, paths.landing).where(others == 0).select("source_file")
    if not _exists(spark, paths.quality) and (familiar is None or familiar.isEmpty()):
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths.landing)
    relative = file_in(spark, paths.landing).alias("source_file")
    settled = read_quality(spark, paths).select("source_file")
    settled = settled if familiar is None else settled.union(familiar)
    return [r["path"] for r in files.select("path", relative).join(settled, "source_file", "left_anti").collect()]


def evolve_schema(spark: SparkSession, paths: IngestPaths, initial: StructType) -> StructType:
    """Stored schema widened by the fields of landing files that no run has loaded."""
    wider = stored_schema(spark, paths, initial)
    new = unseen_files(spark, paths, wider.names)
    if new != []:
        reader = spark.read.option("recursiveFileLookup", "true").option("dropFieldIfAllNull", "true")
        seen = reader.json(new or paths.landing).schema
        wider = widen_schema(wider, StructType([f for f in seen.fields if not f.name.startswith("_")]))
    _write_text(spark, paths.schema_file, wider.json())
    return wider


def _with_arrival(raw: DataFrame, spark: SparkSession, paths: IngestPaths, schema: StructType) -> DataFrame:
    """Landing rows with their file's relative path and its recorded arrival, or else its modification time."""
    rows = raw.select(
        *[F.col(f.name) for f in schema.fields],
        file_in(spark, paths.landing).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("_modified_at"),
        F.col("_metadata.file_path").alias("_source_file"),
    )
    arrivals = read_arrivals(spark, paths.landing).select("source_file", F.col("landed_at").alias("_recorded_at"))
    landed_at = F.coalesce("_recorded_at", "_modified_at").alias("landed_at")
    return rows.join(arrivals, "source_file", "left").select(*schema.names, "source_file", landed_at, "_source_file")


def read_landed(spark: SparkSession, paths: IngestPaths, schema: StructType) -> DataFrame:
    """All rows of the landing files now present, as ``landing_stream`` would deliver them."""
    raw = spark.read.schema(schema).option("recursiveFileLookup", "true").json(paths.landing)
    return _with_arrival(raw, spark, paths, schema)


def landing_stream(spark: SparkSession, paths: IngestPaths, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landing rows with their file's relative path and arrival time.

    A batch takes ``files_per_batch`` files, or as many as ``BYTES_PER_BATCH`` allows.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    raw = (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("maxFileAge", OLDEST_FILE)
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .json(paths.landing)
    )
    return _with_arrival(raw, spark, paths, schema)


def _batch_writer(spec: FeedSpec, paths: IngestPaths):
    rules = spec.bronze_rules
    first, second = rules[0], rules[1]

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        if all(_exists(batch.sparkSession, f"{t}/{part}/_SUCCESS") for t in (paths.bronze, paths.quality, paths.quarantine)):
            return  # a replay of a batch whose output was already committed
        kept = batch = batch.withColumn("_failed_rules", failed_rules(rules)).persist()
        try:
            # One load time for the whole batch, not before any of its files' arrival.
            loaded_at = batch.agg(F.greatest(F.current_timestamp(), F.max("landed_at"))).first()[0]
            batch = batch.withColumn("_ingested_at", F.lit(loaded_at).cast("timestamp"))
            batch.filter(all_hold(rules)).drop("_failed_rules").write.mode("overwrite").parquet(
                f"{paths.bronze}/{part}"
            )
            (
                batch.groupBy("source_file")
                .agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.count_if(all_hold(rules)).alias("kept"),
                    F.count_if(~all_hold(rules)).alias("dropped"),
                    F.count_if(~holds(first)).alias("failed_first"),
                    F.count_if(~holds(second)).alias("failed_second"),
                )
                .write.mode("overwrite")
                .parquet(f"{paths.quality}/{part}")
            )
            (
                batch.filter(F.size("_failed_rules") > 0)
                .select(
                    F.col(spec.key).cast("string").alias("record_key"),
                    F.col("_failed_rules").alias("failed_rules"),
                    "source_file",
                )
                .write.mode("overwrite")
                .parquet(f"{paths.quarantine}/{part}")
            )
        finally:
            kept.unpersist()

    return write


def run_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
) -> None:
    """Load every landing file not yet recorded in the checkpoint, then stop.

    ``stop_after_batches`` stops the query after that many batches have
    started, possibly in the middle of one, as an operator's stop would.
    """
    spec = BY_ENTITY[paths.entity]
    schema = schema or spec.payload_schema()
    q = (
        landing_stream(spark, paths, schema, files_per_batch)
        .writeStream.foreachBatch(_batch_writer(spec, paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is None:
        q.awaitTermination()
    else:
        import time

        while q.isActive:
            progress = q.lastProgress
            if progress is not None and int(progress["batchId"]) + 1 >= stop_after_batches:
                break
            time.sleep(0.05)
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A batch-id partitioned table written by ingestion, without the batch column.

    Reading with the full schema makes files written before a field was added
    read that field as NULL.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(schema.fields + [StructField("batch_id", IntegerType())])
    return spark.read.schema(full).parquet(path).drop("batch_id")


def bronze_schema(payload: StructType) -> StructType:
    return StructType(
        payload.fields
        + [
            StructField("source_file", StringType()),
            StructField("landed_at", TimestampType()),
            StructField("_source_file", StringType()),
            StructField("_ingested_at", TimestampType()),
        ]
    )


def read_bronze(spark: SparkSession, paths: IngestPaths, payload: StructType | None = None) -> DataFrame:
    spec = BY_ENTITY[paths.entity]
    payload = payload or stored_schema(spark, paths, spec.payload_schema())
    return read_table(spark, paths.bronze, bronze_schema(payload))


QUALITY_SCHEMA = StructType(
    [StructField("source_file", StringType())]
    + [StructField(c, LongType()) for c in ["rows", "kept", "dropped", "failed_first", "failed_second"]]
)


def read_quality(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_table(spark, paths.quality, QUALITY_SCHEMA)
