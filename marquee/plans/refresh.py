"""Refreshing all 17 datasets: bronze ingestion, then silver and gold in order.

An incremental refresh ingests only landing files the checkpoints have not
seen, then rebuilds every silver and gold table from the bronze tables and
writes each to a new folder.  Each silver table is read back from its folder
before the next wave uses it, which keeps plans short.  Only when all are
written are they published together as one snapshot, so a failed refresh leaves
the previous tables as they were, new silver never stands beside old gold, and a
refresh that went wrong can be undone.  A full refresh starts bronze afresh: a new
progress record and new bronze folders together, so bronze never holds a file's
rows twice.

Rule counts are gathered while the tables are written: bronze counts come
from the per-file counts the ingestion batches write, silver drop counts and
gold warning counts from ``observe`` on the written plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.quality import REPORT_SCHEMA, QualityLedger
from marquee.plans import gold as gd
from marquee.plans import silver as sv
from marquee.plans.catalog import forget_earlier, publish, published, roll_back, stale_versions, store, table_facts
from marquee.schemas import FEEDS, GOLD_RULES, FeedSpec
from marquee.session import configure, new_run_dir, side_by_side
from marquee.sources.feeds import bronze_batch, bronze_ledgered, read_feed
from marquee.sources.landing import _fs, write_landing_files
from marquee.streaming.ingest import IngestPaths, evolve_schema, read_bronze, read_quality, run_ingest

SILVER_ORDER = [
    "silver_theaters",
    "silver_movies",
    "silver_customers",
    "silver_payments",
    "silver_shows",
    "silver_bookings",
]
GOLD_ORDER = list(GOLD_RULES)


@dataclass
class Lakehouse:
    """One deployment: folders of landing files, ingestion state, stored tables and the catalog of its snapshots.

    ``moved`` names the landing and state folders of feeds that have left the common ones.
    """

    spark: SparkSession
    landing_root: str
    store_root: str
    tables_root: str
    catalog_root: str
    moved: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def database(self) -> str:
        """The database of the snapshot published now; ask once to read several tables that belong together."""
        return published(self.spark, self.catalog_root)

    def paths(self, entity: str) -> IngestPaths:
        return IngestPaths(*self.moved.get(entity, (self.landing_root, self.store_root)), entity)


def new_lakehouse(spark: SparkSession, name: str) -> Lakehouse:
    """A deployment with folders and databases that nothing else uses."""
    root = new_run_dir(spark, name)
    return Lakehouse(spark, f"{root}/landing", f"{root}/state", f"{root}/tables", f"{root}/catalog")


def land_feeds(
    spark: SparkSession, feeds_dir: str, landing_root: str, staging: str, where=None, prefix: str = "", replace: bool = False
) -> DataFrame:
    """Write every feed table as landing files and list them; ``where`` selects rows, ``prefix`` starts all file names.

    With ``replace``, the files that were there before are set aside.
    """

    def land(spec: FeedSpec) -> DataFrame:
        df = read_feed(spark, feeds_dir, spec.entity)
        if where is not None:
            df = df.filter(where)
        if prefix:
            df = df.withColumn("source_file", F.concat(F.lit(prefix), "source_file"))
        return write_landing_files(spark, df, spec.entity, landing_root, f"{staging}/{spec.entity}", replace)

    return reduce(DataFrame.unionByName, side_by_side(spark, [partial(land, spec) for spec in FEEDS]))


def ingest_all(lake: Lakehouse, files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Run every bronze stream until no landing file is new; return the bronze tables."""
    spark = lake.spark

    def ingest(spec: FeedSpec) -> DataFrame:
        paths = lake.paths(spec.entity)
        schema = evolve_schema(spark, paths, spec.payload_schema())
        run_ingest(spark, paths, schema, files_per_batch)
        return read_bronze(spark, paths, schema).select(
            *spec.columns, "source_file", "landed_at", "_source_file", "_ingested_at"
        )

    return dict(zip([spec.entity for spec in FEEDS], side_by_side(spark, [partial(ingest, spec) for spec in FEEDS])))


def bronze_rule_rows(lake: Lakehouse) -> list[tuple]:
    """Bronze rule counts summed from the per-file counts the ingestion batches wrote."""
    rows = []
    for spec in FEEDS:
        q = read_quality(lake.spark, lake.paths(spec.entity)).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("failed_first"), F.lit(0)).alias("f1"),
            F.coalesce(F.sum("failed_second"), F.lit(0)).alias("f2"),
        ).first()
        r1, r2 = spec.bronze_rules
        rows.append((spec.bronze_dataset, r1.name, "drop", int(q["rows"] - q["f1"]), int(q["f1"])))
        rows.append((spec.bronze_dataset, r2.name, "drop", int(q["rows"] - q["f2"]), int(q["f2"])))
    return rows


def store_conformed(lake: Lakehouse, bronze: dict[str, DataFrame], ledger: QualityLedger) -> dict[str, tuple[str, str]]:
    """Build and read back the six silver tables, then the five gold tables: (layer, folder) of each, not yet published."""
    spark = lake.spark
    stored: dict[str, tuple[str, str]] = {}

    def put(layer: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
        places = side_by_side(spark, [partial(store, df, name, lake.tables_root) for name, df in tables.items()])
        stored.update({name: (layer, place) for name, place in zip(tables, places)})
        return [spark.read.schema(df.schema).parquet(place) for df, place in zip(tables.values(), places)]

    theaters, movies, customers, payments = put(
        "silver",
        {
            "silver_theaters": sv.silver_theaters(bronze["theaters"], ledger),
            "silver_movies": sv.silver_movies(bronze["movies"], ledger),
            "silver_customers": sv.silver_customers(bronze["customers"], ledger),
            "silver_payments": sv.silver_payments(bronze["payments"], ledger),
        },
    )
    [shows] = put("silver", {"silver_shows": sv.silver_shows(bronze["shows"], theaters, movies, ledger)})
    booked = sv.silver_bookings(bronze["bookings"], payments, shows, customers, ledger)
    [bookings] = put("silver", {"silver_bookings": booked})
    gold = gd.gold_tables(shows, bookings)
    put("gold", {name: ledger.expect_warn(df, name, [GOLD_RULES[name]]) for name, df in gold.items()})
    return stored


def publish_conformed(lake: Lakehouse, bronze: dict[str, DataFrame], ledger: QualityLedger) -> dict[str, DataFrame]:
    """Store the silver and gold tables and publish them as one snapshot."""
    stored = store_conformed(lake, bronze, ledger)
    database = publish(lake.spark, stored, lake.catalog_root)
    return {name: lake.spark.table(f"{database}.{name}") for name in stored}


def row_counts(spark: SparkSession, tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """(dataset, layer, rows) for each table, as one lazy union of counts."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(layer).alias("layer"), "rows"
        )
        for name, (layer, df) in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def refresh(lake: Lakehouse, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One refresh: returns (row counts per dataset, rule report, gold warnings)."""
    spark = configure(lake.spark)
    bronze = ingest_all(lake, files_per_batch)
    ledger = QualityLedger()
    stored = store_conformed(lake, bronze, ledger)
    drop_rows = bronze_rule_rows(lake) + [r for r in ledger.rows() if r[2] == "drop"]
    report = spark.createDataFrame(drop_rows, REPORT_SCHEMA)
    warnings = spark.createDataFrame(
        [(r[0], r[1], r[3] + r[4], r[4]) for r in ledger.rows() if r[2] == "warn"],
        "dataset string, rule string, rows_checked bigint, violations bigint",
    )
    reports = {"quality_rule_report": report, "gold_expectation_warnings": warnings}
    checked = {name: ("quality", store(df, name, lake.tables_root)) for name, df in reports.items()}
    database = publish(spark, stored | checked, lake.catalog_root)
    tables = {f"bronze_{e}": ("bronze", df) for e, df in bronze.items()}
    tables.update({n: (layer, spark.table(f"{database}.{n}")) for n, (layer, _) in stored.items()})
    return row_counts(spark, tables), *(spark.table(f"{database}.{name}") for name in reports)


def rebuild(lake: Lakehouse, landing_root: str | None = None) -> tuple[Lakehouse, DataFrame]:
    """Refresh a deployment from scratch: returns it with its new state, and row counts per dataset.

    Bronze tables and ingest progress start together in a new folder and read every
    landing file now present, those of ``landing_root`` if the source was written anew.
    Silver and gold keep their names and stay readable until each is replaced.  The
    earlier state is left in place; keep the returned deployment for later refreshes.
    """
    state = new_run_dir(lake.spark, "state")
    moved = {} if landing_root else {e: (landing, state) for e, (landing, _) in lake.moved.items()}
    fresh = replace(lake, landing_root=landing_root or lake.landing_root, store_root=state, moved=moved)
    return fresh, refresh(fresh)[0]


def full_rebuild_existing_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rebuild a deployment after its source was written anew: row counts before and after.

    The deployment first holds what had landed by the end of 2025.  Then all feed rows
    land under new file names in place of the earlier files.  Nothing of the earlier load
    is left: its files, bronze tables and table versions, all made by this job, are deleted.
    """
    lake = new_lakehouse(spark, "rebuild")
    land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging", F.col("landed_at") < F.lit("2026-01-01"))
    before = refresh(lake)[0].select("dataset", F.col("rows").alias("rows_before")).checkpoint(eager=True)
    land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging-anew", prefix="anew/", replace=True)
    fresh, counts = rebuild(lake)
    after = counts.withColumnRenamed("rows", "rows_after")
    fs, landing = _fs(spark, lake.landing_root)
    aside = [s.getPath().toString() for s in fs.listStatus(landing) if "-superseded-" in s.getPath().getName()]
    forget_earlier(spark, lake.catalog_root)
    for folder in [lake.store_root, *aside, *stale_versions(spark, lake.tables_root, fresh.database)]:
        fs.delete(_fs(spark, folder)[1], True)
    return after.join(before, "dataset").select("dataset", "layer", "rows_before", "rows_after")


def refresh_incremental_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the feeds, ingest unseen files, rebuild silver and gold; row counts per dataset."""
    lake = new_lakehouse(spark, "refresh")
    land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging")
    counts, _, _ = refresh(lake)
    return counts


def contents(spark: SparkSession, database: str) -> dict[str, tuple]:
    """Rows and a checksum over all rows of each silver and gold table of a snapshot."""

    def content(name: str) -> tuple:
        rows = spark.table(f"{database}.{name}").select(F.xxhash64(F.struct("*")).cast("decimal(20,0)").alias("hash"))
        return tuple(rows.agg(F.count("*"), F.sum("hash")).first())

    names = SILVER_ORDER + GOLD_ORDER
    return dict(zip(names, side_by_side(spark, [partial(content, name) for name in names])))


def refresh_rollback_job(spark: SparkSession, feeds_dir: str, cut: str = "2026-01-01") -> DataFrame:
    """Refresh twice, undo the second refresh, and report the rows of every published table after each step.

    The first refresh sees what had landed before ``cut``.  Bronze tables and ingest
    progress stay when a refresh is undone, so the next one publishes everything again.
    Fails if a restored table differs from what the first refresh published.
    """
    lake = new_lakehouse(spark, "rollback")
    early, seen = F.col("landed_at") < F.lit(cut), []
    for k, landed in enumerate((early, ~early)):
        land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging-{k}", landed)
        refresh(lake)
        seen.append(contents(spark, lake.database))
    roll_back(spark, lake.catalog_root)
    seen.append(contents(spark, lake.database))
    if seen[2] != seen[0]:
        raise RuntimeError("restored tables differ from those first published")
    rows = [(name, *(state[name][0] for state in seen)) for name in seen[0]]
    return spark.createDataFrame(rows, "dataset string, rows_first long, rows_second long, rows_restored long")


def refresh_full_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rebuild everything from the landing files present now, discarding ingest progress.

    Bronze starts from a state folder no run has used (new checkpoints and new
    bronze tables together), so every landing file present is read exactly
    once; silver and gold are then republished under the same table names.
    """
    lake = new_lakehouse(spark, "full-refresh")
    land_feeds(spark, feeds_dir, lake.landing_root, f"{lake.store_root}/staging")
    return rebuild(lake)[1]


def quality_rule_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-rule pass/fail counts observed while bronze and silver are built and published."""
    lake = new_lakehouse(spark, "quality")
    ledger = QualityLedger()
    bronze = {spec.entity: bronze_ledgered(spark, feeds_dir, spec.entity, ledger) for spec in FEEDS}
    store_conformed(lake, bronze, ledger)
    return spark.createDataFrame([r for r in ledger.rows() if r[2] == "drop"], REPORT_SCHEMA)


def materialize_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the silver and gold tables and report their tags, description and rows."""
    lake = new_lakehouse(spark, "publish")
    bronze = {spec.entity: bronze_batch(spark, feeds_dir, spec.entity) for spec in FEEDS}
    published = publish_conformed(lake, bronze, QualityLedger())
    database = lake.database
    facts = [table_facts(spark, n, database) for n in SILVER_ORDER + GOLD_ORDER]
    meta = spark.createDataFrame(facts, "dataset string, quality string, has_comment boolean")
    counts = row_counts(spark, {n: ("", published[n]) for n in SILVER_ORDER + GOLD_ORDER}).drop("layer")
    return meta.join(counts, "dataset").select("dataset", "quality", "has_comment", "rows")
