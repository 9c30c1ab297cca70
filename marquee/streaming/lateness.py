"""Per-file lateness for streams of landing files.

A row is late when its event time is more than an allowance before the
greatest event time among rows of files that landed strictly earlier.  The
threshold of a file therefore depends only on earlier files, never on how
files were grouped into micro-batches.  Each batch records the greatest
event time of each of its files (one row per file) in a small table; the
threshold of every file in the next batches is read from that table plus the
earlier files of the same batch.

Batch outputs are written under ``batch_id=N`` folders; a replayed batch
whose outputs are committed is skipped, so restarts never count a row twice.

What later rows can still change is kept as open state: one folder for each
batch, read by the next one.  It holds no more than the allowance spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from marquee.sources.landing import _fs
from marquee.streaming.ingest import _exists

MAXIMA_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("max_event_us", LongType()),
    ]
)


def committed(spark: SparkSession, *folders: str) -> bool:
    return all(_exists(spark, f"{f}/_SUCCESS") for f in folders)


def keep_on_time(
    spark: SparkSession, batch: DataFrame, event_col: str, allowance_us: int, maxima_root: str, batch_id: int
) -> DataFrame:
    """Rows of ``batch`` that are not late; records this batch's per-file maxima.

    ``batch`` carries ``source_file``, ``landed_at`` and the parsed event time
    ``event_col``; rows with a NULL event time must already be removed.
    """
    ev = F.unix_micros(event_col)
    here = batch.groupBy("source_file", "landed_at").agg(F.max(ev).alias("max_event_us"))
    earlier = (
        spark.read.schema(StructType(MAXIMA_SCHEMA.fields + [StructField("batch_id", LongType())]))
        .parquet(maxima_root)
        .filter(F.col("batch_id") < batch_id)
        .drop("batch_id")
        if _exists(spark, maxima_root)
        else spark.createDataFrame([], MAXIMA_SCHEMA)
    )
    # Files from before this batch count through their maximum alone; the others are few.
    here = here.checkpoint(eager=True)
    begins = F.lit(here.agg(F.min("landed_at")).first()[0])
    past = earlier.where(F.col("landed_at") < begins).agg(F.max("max_event_us").alias("max_event_us"))
    past = past.select(F.lit(None).cast("string").alias("source_file"), F.timestamp_micros(F.lit(0)).alias("landed_at"), "max_event_us")
    files = past.union(earlier.where(F.col("landed_at") >= begins)).union(here)
    w = Window.orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
    thresholds = files.select(
        "source_file", (F.max("max_event_us").over(w) - F.lit(allowance_us)).alias("_min_us")
    )
    judged = batch.join(F.broadcast(thresholds), "source_file", "left")
    on_time = judged.filter(F.col("_min_us").isNull() | (ev >= F.col("_min_us"))).drop("_min_us")
    here.write.mode("overwrite").parquet(f"{maxima_root}/batch_id={batch_id}")
    return on_time


def lateness_writer(
    spark: SparkSession,
    state_root: str,
    event_col: str,
    allowance_us: int,
    outputs: dict[str, Callable[[DataFrame, int], DataFrame]],
    partition_by: dict[str, str] | None = None,
):
    """A ``foreachBatch`` function: drop late rows, then write each named output for the batch.

    ``partition_by`` names, per output, a column to partition that output's
    batch folder by (an event date), so later batches can prune to the dates
    inside their lateness allowance.
    """
    partition_by = partition_by or {}

    def write(batch: DataFrame, batch_id: int) -> None:
        folders = [f"{state_root}/{name}/batch_id={batch_id}" for name in outputs]
        if committed(spark, *folders, f"{state_root}/maxima/batch_id={batch_id}"):
            return
        rows = batch.filter(F.col(event_col).isNotNull()).persist()
        try:
            on_time = keep_on_time(spark, rows, event_col, allowance_us, f"{state_root}/maxima", batch_id).persist()
            for (name, build), folder in zip(outputs.items(), folders):
                w = build(on_time, batch_id).write.mode("overwrite")
                if name in partition_by:
                    w = w.partitionBy(partition_by[name])
                w.parquet(folder)
            on_time.unpersist()
        finally:
            rows.unpersist()

    return write


def read_output(
    spark: SparkSession,
    state_root: str,
    name: str,
    schema: StructType,
    before_batch: int | None = None,
    partition_field: StructField | None = None,
) -> DataFrame:
    """All committed batches of one output (only those before ``before_batch`` when given)."""
    path = f"{state_root}/{name}"
    if partition_field is not None:
        schema = StructType(schema.fields + [partition_field])
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    df = spark.read.schema(full).parquet(path)
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    return df.drop("batch_id")


class OpenState:
    """Rows that later batches can still change, stored anew by every batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema
        self._written: list[str] = []

    def read(self, before: int | None = None) -> DataFrame:
        """What the last batch left open, or the last one before batch ``before``."""
        fs, path = _fs(self.spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        done = [int(n.partition("=")[2]) for n in names if committed(self.spark, f"{self.root}/{n}")]
        last = max((n for n in done if before is None or n < before), default=None)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_id={last}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/batch_id={batch_id}"
        rows.select(self.schema.names).write.mode("overwrite").parquet(folder)
        self._written.append(folder)
        # The one before may be read again if this batch is replayed; earlier ones written here are done with.
        if len(self._written) > 2:
            fs, path = _fs(self.spark, self._written.pop(0))
            fs.delete(path, True)


def latest_event_us(spark: SparkSession, maxima_root: str) -> int:
    """An event time, in microseconds, that files still to come are judged against or a later one."""
    files = spark.read.schema(MAXIMA_SCHEMA).parquet(maxima_root)
    newest = files.agg(F.max("landed_at")).first()[0]
    # Another file may land at the same time as the newest one, which then does not count for it.
    latest = files.where(F.col("landed_at") < F.lit(newest)).agg(F.max("max_event_us")).first()[0] if newest else None
    return -(1 << 62) if latest is None else latest


def closing_writer(
    spark: SparkSession, state_root: str, event_col: str, allowance_us: int, schema: StructType, fold: Callable[[DataFrame, DataFrame], DataFrame], end_col: str
):
    """A ``foreachBatch`` function that emits each row of ``fold`` once, when no later row can change it.

    ``fold`` joins a batch's on-time rows to those still open, both ending at ``end_col``.
    A row closes when its end lies before every on-time event to come.
    """
    still_open = OpenState(spark, f"{state_root}/open", schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = f"{state_root}/closed/batch_id={batch_id}"
        if committed(spark, closed, f"{still_open.root}/batch_id={batch_id}"):
            return
        rows = batch.filter(F.col(event_col).isNotNull()).persist()
        on_time = keep_on_time(spark, rows, event_col, allowance_us, f"{state_root}/maxima", batch_id)
        folded = fold(on_time, still_open.read(before=batch_id)).select(schema.names).persist()
        over = F.unix_micros(end_col) <= latest_event_us(spark, f"{state_root}/maxima") - allowance_us
        folded.filter(over).write.mode("overwrite").parquet(closed)
        still_open.write(folded.filter(~over), batch_id)
        folded.unpersist()
        rows.unpersist()

    return write


def closed_and_open(spark: SparkSession, state_root: str, schema: StructType) -> DataFrame:
    """All rows emitted so far, and those still open when the input ended."""
    return read_output(spark, state_root, "closed", schema).union(OpenState(spark, f"{state_root}/open", schema).read())
