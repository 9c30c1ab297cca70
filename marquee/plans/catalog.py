"""Publishing results as snapshots: catalog tables with a description and tags, switched together.

Each result is written to a fresh folder.  All tables of a refresh are then registered in
a catalog database of their own, which never changes again, and one small file is replaced
to name that database as the published one.  A reader who asks for the published database
once and reads all tables from it never sees two snapshots side by side, and what it has
begun to read stays as it was.  Going back is naming the database before.

Refreshes of one deployment run one at a time; the file system must replace a file at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.streaming.ingest import _read_text, _write_text

DESCRIPTIONS = {
    "silver_theaters": ("Current validated theaters with seats per screen and market segment", "theaters"),
    "silver_movies": ("Current validated movies with content segment and release window", "movies"),
    "silver_customers": ("Current validated customers with age band and tenure", "customers"),
    "silver_payments": ("Current validated payments with status flags and net collected amount", "payments"),
    "silver_shows": ("Current validated shows with theater and movie context", "shows"),
    "silver_bookings": ("Booking fact joined to payments, shows and customers", "bookings"),
    "gold_revenue_daily": ("Daily revenue by city, genre, language and channel", "revenue"),
    "gold_payment_performance_daily": ("Daily payment quality by gateway, method and channel", "payments"),
    "gold_occupancy_daily": ("Seat fill by show date, theater, movie and day part", "operations"),
    "gold_operational_health_daily": ("Per theater and day: cancellations, empty shows and fill", "operations"),
    "gold_executive_kpis": ("All-time network KPI snapshot", "executive"),
}


def store(df: DataFrame, name: str, tables_root: str) -> str:
    """Write ``df`` to a new folder, which no reader sees before ``publish``."""
    location = f"{tables_root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    return location


def _log(catalog_root: str) -> str:
    return f"{catalog_root}/snapshots.txt"


def snapshots(spark: SparkSession, catalog_root: str) -> list[str]:
    """The databases of all snapshots that can be read, the published one last."""
    return (_read_text(spark, _log(catalog_root)) or "").split()


def published(spark: SparkSession, catalog_root: str) -> str:
    """The database that holds all tables of the published snapshot."""
    known = snapshots(spark, catalog_root)
    if not known:
        raise LookupError(f"nothing has been published under {catalog_root} yet")
    return known[-1]


def publish(spark: SparkSession, stored: dict[str, tuple[str, str]], catalog_root: str) -> str:
    """Publish stored tables, given as (layer, folder) by name, as one snapshot; returns its database."""
    database = f"marquee_{uuid.uuid4().hex[:16]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{catalog_root}/{database}'")
    for name, (layer, location) in stored.items():
        comment, domain = DESCRIPTIONS.get(name, (name.replace("_", " "), layer))
        tags = f"TBLPROPERTIES ('quality' = '{layer}', 'domain' = '{domain}')"
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{location}' COMMENT '{comment}' {tags}")
    _write_text(spark, _log(catalog_root), "\n".join([*snapshots(spark, catalog_root), database]))
    return database


def roll_back(spark: SparkSession, catalog_root: str) -> str:
    """Publish the snapshot before the published one again, with its descriptions and tags; returns its database."""
    earlier = snapshots(spark, catalog_root)[:-1]
    if not earlier:
        raise LookupError(f"no earlier snapshot is left under {catalog_root}")
    _write_text(spark, _log(catalog_root), "\n".join(earlier))
    return earlier[-1]


def forget_earlier(spark: SparkSession, catalog_root: str) -> None:
    """Leave no way back from the published snapshot: earlier tables leave the catalog, their files stay."""
    *earlier, last = snapshots(spark, catalog_root)
    _write_text(spark, _log(catalog_root), last)
    for database in earlier:
        for table in spark.catalog.listTables(database):
            if not table.isTemporary:
                spark.sql(f"DROP TABLE {database}.{table.name}")


def stale_versions(spark: SparkSession, tables_root: str, database: str) -> list[str]:
    """Stored folders under ``tables_root`` that no table of the database points at any more."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stale = []
    for table in fs.listStatus(root):
        name = table.getPath().getName()
        live = [r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {database}.{name}").collect() if r["col_name"] == "Location"]
        stale += [v.getPath().toString() for v in fs.listStatus(table.getPath()) if v.getPath().getName() not in {place.rpartition("/")[2] for place in live}]
    return stale


def table_facts(spark: SparkSession, name: str, database: str) -> tuple[str, str | None, bool]:
    """(name, quality tag, has a non-empty description) of a published table."""
    table = f"{database}.{name}"
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    desc = spark.catalog.getTable(table).description
    return name, props.get("quality"), bool(desc and desc.strip())
