"""New shows for paid bookings that have no seat, because their show is oversold or cancelled.

Who gets which seat depends on everyone earlier in the queue, so seats are handed out one
booking at a time.  Only oversold shows need that, and each is a queue of its own, as is each
movie in a city for those who are left over.  Queues are read in order of time from sorted
partitions: a task keeps the free seats of one queue's shows in memory, never its bookings.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.conformed import Conformed, StoredTables, conformed
from marquee.session import configure, storage_root


class FreeSeats:
    """The shows of one movie in one city, by start, and their free seats."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.shows: list[str] = []
        self.free: list[int] = []
        self._onward: dict[int, list[int]] = {}

    def add(self, start: int, show: str, free: int) -> None:
        self.starts.append(start)
        self.shows.append(show)
        self.free.append(free)

    def take(self, after: int, tickets: int) -> int | None:
        """Seat a party in the first show that starts later than ``after`` and has room; returns its place."""
        # Free seats only fall, so a show found too full for a party size is never looked at for it again.
        if tickets not in self._onward:
            self._onward[tickets] = list(range(1, len(self.free) + 1))
        onward = self._onward[tickets]
        k, passed = bisect_right(self.starts, after), []
        while k < len(self.free) and self.free[k] < tickets:
            passed.append(k)
            k = onward[k]
        for p in passed:
            onward[p] = k
        if k == len(self.free):
            return None
        self.free[k] -= tickets
        return k


def _turned_away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bookings that no longer fit their show; rows come show by show, in order of the queue."""
    show, free = None, 0
    for batch in batches:
        away = []
        for booking, its_show, seats, tickets in batch.itertuples(index=False):
            if its_show != show:
                show, free = its_show, seats
            if tickets <= free:
                free -= tickets
            else:
                away.append(booking)
        yield pd.DataFrame({"booking_id": away}, dtype="object")


def _moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """New shows of waiting bookings; rows come by movie and city, shows by start before bookings in order."""
    group, seats = None, FreeSeats()
    for batch in batches:
        found = []
        for movie, city, waits, key, start, size in batch.itertuples(index=False):
            if (movie, city) != group:
                group, seats = (movie, city), FreeSeats()
            if not waits:
                seats.add(start, key, size)
            elif (k := seats.take(start, size)) is not None:
                found.append((key, seats.shows[k], seats.starts[k]))
        yield pd.DataFrame(found, columns=["booking_id", "new_show_id", "start_us"])


def rebook(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings without a seat and the later show of the same movie and city that each is moved to.

    ``shows`` holds show_id, movie_id, city, show_start_ts, show_status and available_seats;
    ``bookings`` holds booking_id, customer_id, show_id, booked_at and tickets_count, once each.
    Bookings are served by booked_at (unknown last), then booking_id.  One is seated whole or
    not at all; smaller ones after it may still fit.  A cancelled show has no seats.  Where no
    later show has room, or the city is unknown, the new show is null.
    """
    storage_root(shows.sparkSession)
    seats = F.when(F.col("show_status").eqNullSafe("CANCELLED"), 0).otherwise(F.col("available_seats")).cast("long")
    shows = shows.select("show_id", "movie_id", "city", F.unix_micros("show_start_ts").alias("start_us"), seats.alias("seats"))
    shows = shows.checkpoint(eager=True)
    bookings = bookings.select("booking_id", "customer_id", "show_id", "booked_at", F.col("tickets_count").cast("long").alias("tickets_count"))
    bookings = bookings.checkpoint(eager=True)

    asked = bookings.groupBy("show_id").agg(F.sum("tickets_count").alias("asked"))
    oversold = shows.join(asked, "show_id").where("asked > seats").select("show_id", "seats")
    queue = bookings.join(oversold, "show_id").repartition("show_id").sortWithinPartitions("show_id", F.asc_nulls_last("booked_at"), "booking_id")
    away = queue.select("booking_id", "show_id", "seats", "tickets_count").mapInPandas(_turned_away, "booking_id string")
    waiting = bookings.join(away, "booking_id").checkpoint(eager=True)

    lost = waiting.groupBy("show_id").agg(F.sum("tickets_count").alias("away"))
    left = shows.join(asked, "show_id", "left").join(lost, "show_id", "left").fillna(0, ["asked", "away"])
    left = left.withColumn("size", F.col("seats") - F.col("asked") + F.col("away")).where("size > 0 and city is not null")
    parties = waiting.join(shows, "show_id").where("city is not null")
    places = left.join(parties.select("movie_id", "city").distinct(), ["movie_id", "city"], "left_semi")
    rows = places.select("movie_id", "city", F.lit(False).alias("waits"), F.col("show_id").alias("key"), "start_us", "size", F.col("start_us").alias("at")).unionByName(
        parties.select("movie_id", "city", F.lit(True).alias("waits"), F.col("booking_id").alias("key"), "start_us", F.col("tickets_count").alias("size"), F.unix_micros("booked_at").alias("at"))
    )
    rows = rows.repartition("movie_id", "city").sortWithinPartitions("movie_id", "city", "waits", F.asc_nulls_last("at"), "key").drop("at")
    moved = rows.mapInPandas(_moved, "booking_id string, new_show_id string, start_us long")
    return waiting.join(moved, "booking_id", "left").select(
        "booking_id", "customer_id", "show_id", "tickets_count", "new_show_id", F.timestamp_micros("start_us").alias("new_start_ts")
    )


def oversold_show_rebooking(spark: SparkSession, source: str | Conformed | StoredTables) -> DataFrame:
    """Paid bookings whose show has no seat for them, and the show each can be moved to."""
    tables = conformed(configure(spark), source)
    # A booking with several payments stands in several rows.
    paid = tables.bookings.where("is_successful_booking = 1").dropDuplicates(["booking_id"])
    return rebook(tables.shows, paid)
