"""The conformed (silver) tables of one feed folder, built lazily and shared.

``Conformed`` wires bronze -> silver in dependency order: theaters, movies,
customers and payments from their own bronze rows, shows from bronze plus
theaters and movies, bookings from bronze plus payments, shows and
customers.  Each table is built once per object and reused by every job that
asks for it, so a job combining shows and bookings plans one copy of each.
With ``landed_before``, the tables are as they were when only earlier files had landed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.quality import QualityLedger
from marquee.plans import silver as sv
from marquee.sources.feeds import bronze_batch, read_feed


class Conformed:
    def __init__(self, spark: SparkSession, feeds_dir: str, ledger: QualityLedger | None = None, landed_before: str | None = None):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.ledger = ledger
        self.landed_before = landed_before
        self._bronze: dict[str, DataFrame] = {}

    def feed(self, entity: str) -> DataFrame:
        return read_feed(self.spark, self.feeds_dir, entity)

    def bronze(self, entity: str) -> DataFrame:
        if entity not in self._bronze:
            rows = bronze_batch(self.spark, self.feeds_dir, entity)
            self._bronze[entity] = rows.where(F.col("landed_at") < F.lit(self.landed_before).cast("timestamp")) if self.landed_before else rows
        return self._bronze[entity]

    @cached_property
    def theaters(self) -> DataFrame:
        return sv.silver_theaters(self.bronze("theaters"), self.ledger)

    @cached_property
    def movies(self) -> DataFrame:
        return sv.silver_movies(self.bronze("movies"), self.ledger)

    @cached_property
    def customers(self) -> DataFrame:
        return sv.silver_customers(self.bronze("customers"), self.ledger)

    @cached_property
    def payments(self) -> DataFrame:
        return sv.silver_payments(self.bronze("payments"), self.ledger)

    @cached_property
    def shows(self) -> DataFrame:
        return sv.silver_shows(self.bronze("shows"), self.theaters, self.movies, self.ledger)

    @cached_property
    def bookings(self) -> DataFrame:
        return sv.silver_bookings(
            self.bronze("bookings"), self.payments, self.shows, self.customers, self.ledger
        )


class StoredTables:
    """The silver tables that a deployment's last refresh published, for jobs that need not rebuild them."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ("theaters", "movies", "customers", "payments", "shows", "bookings"):
            raise AttributeError(name)
        return self.spark.table(f"{self.database}.silver_{name}")


def conformed(spark: SparkSession, source: str | Conformed | StoredTables) -> Conformed | StoredTables:
    """The silver tables behind a job: built from a folder of feeds, or those given."""
    return Conformed(spark, source) if isinstance(source, str) else source
