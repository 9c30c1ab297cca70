"""JSON-lines landing files: writing feed tables out as landing files, and
inferring the schema of landing files.

A landing file holds the rows of one ``source_file``; its path under the
entity's landing folder (``<landing_root>/<entity>``) *is* that
``source_file``.  Its arrival (``landed_at``) is recorded in a small table inside
the folder, which readers of the files skip, before the file appears there.  So
arrival times survive a copy to storage that keeps no file times.  The modification
time is set to the arrival as well: it counts for files that were landed by others,
and ingestion takes files in its order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from marquee.schemas import FEEDS, LINEAGE_FIELDS
from marquee.sources.line_files import safe_relative, write_line_files


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as file metadata reports it (``file:/...``)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def entity_folder(landing_root: str, entity: str) -> str:
    return f"{landing_root.rstrip('/')}/{entity}"


ARRIVAL_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("lines", LongType()),
        StructField("checksum", DecimalType(38, 0)),
        StructField("fields", ArrayType(StringType())),
    ]
)


def set_aside(spark: SparkSession, folder: str) -> str | None:
    """Move a folder out of the way of a new one; returns where it is now, or None if there was none."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return None
    aside = f"{folder}-superseded-{uuid.uuid4().hex[:12]}"
    if not fs.rename(path, _fs(spark, aside)[1]):
        raise RuntimeError(f"could not move {folder} aside")
    return aside


def record_arrivals(arrivals: DataFrame, folder: str) -> None:
    """Add landing files, as in ``ARRIVAL_SCHEMA``, to the record that lies in their folder."""
    arrivals.select(ARRIVAL_SCHEMA.names).write.mode("append").parquet(f"{folder}/_arrivals")


def read_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each recorded landing file of a folder; the checksum is null unless the file was copied.

    ``fields`` names all fields that the file's records may hold, or is null where that is not known.
    """
    record = f"{folder}/_arrivals"
    fs, path = _fs(spark, record)
    if not fs.exists(path):
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    # A landing or copy that was repeated has recorded its files twice.
    latest = [F.max(c).alias(c) for c in ARRIVAL_SCHEMA.names[1:-1]]
    fields = F.when(F.bool_and(F.col("fields").isNotNull()), F.array_distinct(F.flatten(F.collect_list("fields"))))
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(record).groupBy("source_file").agg(*latest, fields.alias("fields"))


def file_in(spark: SparkSession, folder: str) -> Column:
    """The path, relative to ``folder``, of the file that a row was read from."""
    # File metadata escapes blanks and the like as URLs do, but leaves plus signs.
    path = F.col("_metadata.file_path")
    path = F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    return F.substring(path, len(qualified(spark, folder)) + 2, 1 << 20)


def storage_uri(spark: SparkSession, folder: str) -> str:
    """The address of a folder, with escapes, by which tasks open it."""
    fs, path = _fs(spark, folder)
    uri = fs.makeQualified(path).toUri().toString()
    return f"s3:{uri.partition(':')[2]}" if uri.startswith(("s3a:", "s3n:")) else uri


def _stamp(spark: SparkSession, files: DataFrame, folder: str) -> None:
    """Set the modification times of files on storage where tasks cannot."""
    for r in files.select("source_file", F.unix_millis("landed_at").alias("ms")).toLocalIterator():
        fs, path = _fs(spark, f"{folder}/{safe_relative(r['source_file'])}")
        fs.setTimes(path, r["ms"], -1)


def write_landing_files(
    spark: SparkSession, feed: DataFrame, entity: str, landing_root: str, staging_dir: str, replace: bool = False
) -> DataFrame:
    """Write ``feed`` as one JSON-lines file per ``source_file`` under ``landing_root/<entity>``.

    Rows are shuffled by ``source_file`` so each file is written by exactly
    one task.  The arrivals are recorded first; then the tasks write each file to
    ``landing_root/<entity>/<source_file>`` with the file's ``landed_at`` as its modification
    time.  With ``replace``, the files are written under ``staging_dir`` and take the place of
    the entity's folder together; what it held before is set aside in a folder beside it.
    Returns the written files: entity, source_file, rows.
    """
    folder = entity_folder(landing_root, entity)
    place = f"{staging_dir.rstrip('/')}/{entity}" if replace else folder
    arrived = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("landed_at"))
    files = arrived.checkpoint(eager=True)
    fields = [c for c in feed.columns if c not in ("source_file", "landed_at")]
    record_arrivals(files.select("*", F.lit(None).cast("decimal(38,0)").alias("checksum"), F.array(*map(F.lit, fields)).alias("fields")), place)
    line = F.to_json(F.struct(*fields)).cast("binary").alias("line")
    written = write_line_files(feed.select("source_file", line, F.unix_micros("landed_at").alias("modified_us")), storage_uri(spark, place))
    expected = tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum("lines"), F.lit(0))).first())
    if written != expected:
        raise RuntimeError(f"{entity}: wrote {written} landing files and lines instead of {expected}")
    if not storage_uri(spark, place).startswith("file:"):
        _stamp(spark, files, place)
    if replace:
        set_aside(spark, folder)
        fs, path = _fs(spark, folder)
        fs.mkdirs(path.getParent())
        if not fs.rename(_fs(spark, place)[1], path):
            raise RuntimeError(f"could not move landing files to {folder}")
    return files.select(F.lit(entity).alias("entity"), "source_file", F.col("lines").alias("rows"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a folder's landing files with its file."""
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return text.select("value", file_in(spark, folder).alias("source_file"), F.col("_metadata.file_modification_time").alias("modified_at"))


def _line_sums(lines: DataFrame) -> DataFrame:
    """Number and checksum of the lines of each file, whatever their order."""
    return lines.groupBy("source_file").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("value").cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"),
    )


def copy_landing_files(spark: SparkSession, source: str, target: str) -> int:
    """Copy the landing files of one folder that another lacks, with the record of their arrivals.

    Each file's lines are counted and summed first and recorded with its arrival, so that
    ``damaged_files`` can tell whether the copy is whole.  Files that ``target`` already
    holds are left alone: copying again adds nothing, and a copy that broke off goes on.
    Lines may change their order within a file.  Returns how many files were copied.
    """
    lines = _lines(spark, source)
    arrivals = read_arrivals(spark, source).select("source_file", "landed_at", "fields")
    held = read_arrivals(spark, target).select("source_file")
    new = _line_sums(lines).join(arrivals, "source_file", "left").join(held, "source_file", "left_anti")
    record_arrivals(new.withColumn("landed_at", F.coalesce("landed_at", "modified_at")), target)

    present = _lines(spark, target).select("source_file").distinct()
    absent = lines.join(present, "source_file", "left_anti")
    copied = absent.select("source_file", F.col("value").cast("binary").alias("line"), F.lit(None).cast("long").alias("modified_us"))
    return write_line_files(copied, storage_uri(spark, target))[0]


def damaged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded landing files (source_file) that are missing or do not hold the lines recorded for them."""
    found = _line_sums(_lines(spark, folder)).select("source_file", F.col("lines").alias("found"), F.col("checksum").alias("found_sum"))
    whole = F.col("found").eqNullSafe(F.col("lines")) & (F.col("checksum").isNull() | F.col("found_sum").eqNullSafe(F.col("checksum")))
    return read_arrivals(spark, folder).join(found, "source_file", "left").where(~whole).select("source_file")


def infer_landing_schema(spark: SparkSession, landing_root: str, entity: str, drop_null_fields: bool = False) -> StructType:
    """The schema Spark infers from an entity's landing files (all of them, in any order)."""
    reader = spark.read.option("recursiveFileLookup", "true").option("primitivesAsString", "false")
    if drop_null_fields:
        reader = reader.option("dropFieldIfAllNull", "true")
    return reader.json(entity_folder(landing_root, entity)).schema


def schema_rows(entity: str, schema: StructType) -> list[tuple[str, str, str]]:
    return [
        (entity, f.name, f.dataType.simpleString())
        for f in schema.fields
        if f.name not in LINEAGE_FIELDS and not f.name.startswith("_")
    ]


def all_entities() -> list[str]:
    return [f.entity for f in FEEDS]
