"""Rebooking against a plain version that serves one booking after another."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.plans.conformed import Conformed
from marquee.plans.rebooking import oversold_show_rebooking, rebook

SHOWS = "show_id string, movie_id string, city string, show_start_ts timestamp, show_status string, available_seats long"
BOOKINGS = "booking_id string, customer_id string, show_id string, booked_at timestamp, tickets_count long"


def served_in_turn(shows, bookings):
    shows = {s["show_id"]: s for s in shows}
    free = {k: 0 if s["show_status"] == "CANCELLED" else s["available_seats"] for k, s in shows.items()}
    queue = sorted(bookings, key=lambda b: (b["booked_at"] is None, b["booked_at"] or dt.datetime.min, b["booking_id"]))
    waiting, out = [], {}
    for b in queue:
        if b["tickets_count"] <= free[b["show_id"]]:
            free[b["show_id"]] -= b["tickets_count"]
        else:
            waiting.append(b)
    by_start = sorted(shows.values(), key=lambda s: (s["show_start_ts"], s["show_id"]))
    for b in waiting:
        own = shows[b["show_id"]]
        fits = (
            s for s in by_start
            if s["movie_id"] == own["movie_id"] and s["city"] == own["city"] and own["city"] is not None
            and s["show_start_ts"] > own["show_start_ts"] and free[s["show_id"]] >= b["tickets_count"]
        )
        new = next(fits, None)
        if new:
            free[new["show_id"]] -= b["tickets_count"]
        out[b["booking_id"]] = (b["show_id"], b["tickets_count"], new and new["show_id"], new and new["show_start_ts"])
    return out


def found(df):
    return {r["booking_id"]: (r["show_id"], r["tickets_count"], r["new_show_id"], r["new_start_ts"]) for r in df.collect()}


def test_made_up_queues(spark):
    pick = random.Random(5)
    day = dt.datetime(2026, 3, 1)
    shows = [
        (f"S{k:02}", pick.choice("MN"), pick.choice(["Pune", "Agra", None]), day + dt.timedelta(hours=pick.randrange(30)),
         pick.choice(["SCHEDULED", "SCHEDULED", "CANCELLED", None]), pick.randrange(1, 40))
        for k in range(60)
    ]
    # Half of all bookings want one show; times tie and are missing.
    bookings = [
        (f"B{k:04}", None, "S07" if k % 2 else f"S{pick.randrange(60):02}", pick.choice([None, day - dt.timedelta(hours=pick.randrange(50))]), pick.randrange(1, 11))
        for k in range(600)
    ]
    shows, bookings = spark.createDataFrame(shows, SHOWS), spark.createDataFrame(bookings, BOOKINGS)
    want = served_in_turn(shows.collect(), bookings.collect())
    assert any(v[2] for v in want.values()) and not all(v[2] for v in want.values())
    assert found(rebook(shows, bookings)) == want
    assert rebook(shows, bookings.limit(0)).count() == 0


def test_stored_bookings(spark, sf_mid):
    tables = Conformed(spark, sf_mid)
    paid = tables.bookings.groupBy("booking_id", "show_id", "booked_at", "tickets_count").agg(F.max("is_successful_booking").alias("paid")).where("paid = 1")
    want = served_in_turn(tables.shows.collect(), paid.collect())
    assert want and found(oversold_show_rebooking(spark, tables)) == want
