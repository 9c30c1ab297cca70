"""Ingestion jobs of (spark, feeds_dir): land the feed tables as JSON files,
then run the streaming ingestion over them exactly as a deployment would.

Every job works in a fresh folder under the shared storage root, so runs
never see each other's files, checkpoints or tables.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.versions import version_order
from marquee.plans.refresh import Lakehouse, land_feeds, new_lakehouse
from marquee.schemas import BOOKINGS, BY_ENTITY, FEEDS, FeedSpec
from marquee.sources.feeds import read_feed
from marquee.sources.landing import (
    infer_landing_schema,
    schema_rows,
    write_landing_files,
)
from marquee.streaming.ingest import (
    evolve_schema,
    landing_stream,
    read_bronze,
    read_quality,
    run_ingest,
)
from marquee.streaming.merge import current_rows, merge_batch
from marquee.operators.quality import all_hold
from marquee.session import configure, side_by_side


def _land(spark: SparkSession, feeds_dir: str, lake: Lakehouse, entity: str, where=None, tag: str = "") -> DataFrame:
    df = read_feed(spark, feeds_dir, entity)
    if where is not None:
        df = df.filter(where)
    return write_landing_files(spark, df, entity, lake.landing_root, f"{lake.store_root}/staging{tag}/{entity}")


def bronze_job(entity: str):
    """The bronze ingestion job of one feed as a function of (spark, feeds_dir)."""

    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        lake = new_lakehouse(spark, f"bronze-{entity}")
        _land(spark, feeds_dir, lake, entity)
        paths = lake.paths(entity)
        spec = BY_ENTITY[entity]
        run_ingest(spark, paths, spec.payload_schema())
        return read_bronze(spark, paths, spec.payload_schema()).select(
            *spec.columns, "source_file", "landed_at", "_source_file", "_ingested_at"
        )

    job.__name__ = f"bronze_{entity}_job"
    job.__doc__ = f"Incrementally ingest the {entity} landing files into the bronze {entity} table."
    return job


bronze_theaters_job = bronze_job("theaters")
bronze_movies_job = bronze_job("movies")
bronze_customers_job = bronze_job("customers")
bronze_shows_job = bronze_job("shows")
bronze_bookings_job = bronze_job("bookings")
bronze_payments_job = bronze_job("payments")


def landing_json_write_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write every feed as JSON-lines landing files, one per source_file; the written files."""
    lake = new_lakehouse(spark, "landing")
    return land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging", replace=True)


def _schema_report(spark: SparkSession, feeds_dir: str, drop_null_fields: bool) -> DataFrame:
    lake = new_lakehouse(spark, "schemas")
    land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging")
    rows = []
    schemas = side_by_side(spark, [partial(infer_landing_schema, spark, lake.landing_root, spec.entity, drop_null_fields) for spec in FEEDS])
    for spec, inferred in zip(FEEDS, schemas):
        got = schema_rows(spec.entity, inferred)
        if not drop_null_fields:
            # A declared field that is NULL in every record never appears in a
            # file (NULL fields are omitted); its inferred type is string.
            seen = {r[1] for r in got}
            got += [(spec.entity, c, "string") for c in spec.columns if c not in seen]
        rows += got
    return spark.createDataFrame(rows, "entity string, field string, data_type string")


def json_schema_infer_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Types Spark infers from each feed's JSON landing files."""
    return _schema_report(spark, feeds_dir, drop_null_fields=False)


def json_drop_null_fields_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Inferred landing schemas without the fields that are NULL in every record."""
    return _schema_report(spark, feeds_dir, drop_null_fields=True)


def schema_evolve_add_columns_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Ingest bookings before and after ``referral_code`` first appears, widening the schema.

    The first run sees only files landed before the first file carrying the
    new field and starts from the schema without it; the second run infers
    the field from the newly landed files, stores the wider schema and
    restarts the stream on the same checkpoint.
    """
    lake = new_lakehouse(spark, "evolve")
    feed = read_feed(spark, feeds_dir, "bookings")
    first_new = feed.filter(F.col("referral_code").isNotNull()).agg(F.min("landed_at")).first()[0]
    before = F.col("landed_at") < F.lit(first_new) if first_new is not None else F.lit(True)
    paths = lake.paths("bookings")
    original = BOOKINGS.payload_schema()
    original = type(original)([f for f in original.fields if f.name != "referral_code"])
    _land(spark, feeds_dir, lake, "bookings", before, "-1")
    schema = evolve_schema(spark, paths, original)
    run_ingest(spark, paths, schema)
    _land(spark, feeds_dir, lake, "bookings", ~before, "-2")
    schema = evolve_schema(spark, paths, original)
    run_ingest(spark, paths, schema)
    return read_bronze(spark, paths, schema).select(
        "booking_id", "source_file", F.col("referral_code") if "referral_code" in schema.fieldNames()
        else F.lit(None).cast("string").alias("referral_code")
    )


def ingest_restart_resume_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Ingest bookings with two stops mid-run and restarts on the same checkpoint; rows per file."""
    lake = new_lakehouse(spark, "restart")
    _land(spark, feeds_dir, lake, "bookings")
    paths = lake.paths("bookings")
    schema = BOOKINGS.payload_schema()
    run_ingest(spark, paths, schema, files_per_batch=100, stop_after_batches=2)
    run_ingest(spark, paths, schema, files_per_batch=100, stop_after_batches=4)
    run_ingest(spark, paths, schema)
    return read_bronze(spark, paths, schema).groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def stream_quality_counts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per landing file: rows, kept, dropped and failures of each bronze rule, from the streams."""
    lake = new_lakehouse(spark, "quality-counts")
    land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging")

    def counts(spec: FeedSpec) -> DataFrame:
        paths = lake.paths(spec.entity)
        run_ingest(spark, paths, spec.payload_schema())
        return read_quality(spark, paths).select(F.lit(spec.feed).alias("feed"), "*")

    return reduce(DataFrame.unionByName, side_by_side(spark, [partial(counts, spec) for spec in FEEDS]))


UPSERT_COLUMNS = [
    "booking_id", "customer_id", "show_id", "booked_at", "tickets_count", "net_amount",
    "booking_status", "booking_channel", "updated_at", "source_file", "landed_at",
]


def upsert_stream(spark: SparkSession, lake: Lakehouse, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge each micro-batch of bronze-valid booking rows into ``table`` by booking_id; returns its rows.

    The whole booking row takes part in the version order, so the newest
    version wins whatever batch it arrives in, and a replayed batch leaves the
    table unchanged.
    """
    configure(spark)
    paths = lake.paths("bookings")
    schema = BOOKINGS.payload_schema()
    stream = landing_stream(spark, paths, schema, files_per_batch).filter(all_hold(BOOKINGS.bronze_rules))
    stream = stream.select(*BOOKINGS.columns, "source_file", "landed_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, ["booking_id"], version_order)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{lake.store_root}/checkpoints/upsert")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_rows(spark, table, stream.schema, ["booking_id"], version_order)


def upsert_current_bookings_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stored current-bookings table after merging every landing batch in arrival order."""
    lake = new_lakehouse(spark, "upsert")
    _land(spark, feeds_dir, lake, "bookings")
    table = f"{lake.tables_root}/current_bookings"
    return upsert_stream(spark, lake, table).select(*UPSERT_COLUMNS)


def stream_latest_booking_state_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current status per booking, kept in a stored table that every arriving version updates."""
    lake = new_lakehouse(spark, "latest-state")
    _land(spark, feeds_dir, lake, "bookings")
    table = f"{lake.tables_root}/booking_state"
    return upsert_stream(spark, lake, table).select("booking_id", "booking_status", "updated_at", "source_file")
