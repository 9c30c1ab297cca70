"""Reading the six landing feeds as delivered, and the batch form of bronze.

A feed table holds every row of every landing file, with the file's relative
path in ``source_file`` and its arrival time in ``landed_at``.  The batch
bronze frame applies the bronze drop rules to those rows and adds the two
lineage columns that streaming ingestion would add; it is what silver jobs
read when they run straight from the feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.quality import QualityLedger, expect_all_or_drop
from marquee.schemas import BY_ENTITY, FeedSpec
from marquee.session import configure


def feed_path(feeds_dir: str, spec: FeedSpec) -> str:
    return f"{feeds_dir.rstrip('/')}/{spec.feed}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, entity: str) -> DataFrame:
    """The feed table of ``entity`` with its declared columns and ``landed_at`` as a timestamp."""
    configure(spark)
    spec = BY_ENTITY[entity]
    df = spark.read.parquet(feed_path(feeds_dir, spec))
    cols = []
    for name, dtype in spec.fields:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    cols += [F.col("source_file").cast("string"), F.col("landed_at").cast("timestamp").alias("landed_at")]
    return df.select(*cols)


def with_batch_lineage(df: DataFrame) -> DataFrame:
    """Lineage of a batch load: the row's landing file and one load time for the whole job."""
    return df.withColumn("_source_file", F.col("source_file")).withColumn(
        "_ingested_at", F.greatest(F.current_timestamp(), F.col("landed_at"))
    )


def bronze_batch(spark: SparkSession, feeds_dir: str, entity: str) -> DataFrame:
    """Bronze rows of ``entity`` computed in batch from its feed table."""
    spec = BY_ENTITY[entity]
    return with_batch_lineage(expect_all_or_drop(read_feed(spark, feeds_dir, entity), spec.bronze_rules))


def bronze_frames(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    return {e: bronze_batch(spark, feeds_dir, e) for e in BY_ENTITY}


def bronze_ledgered(spark: SparkSession, feeds_dir: str, entity: str, ledger: QualityLedger) -> DataFrame:
    """Bronze rows of ``entity`` whose rule counts are observed by ``ledger`` when written."""
    spec = BY_ENTITY[entity]
    kept = ledger.expect_all_or_drop(read_feed(spark, feeds_dir, entity), spec.bronze_dataset, spec.bronze_rules)
    return with_batch_lineage(kept)
