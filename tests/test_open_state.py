"""Streams that stop and go on: pairs whose second half lands late, and hours that are emitted once."""

from __future__ import annotations

import datetime as dt

from feedkit import base, booking, payment, write_feeds
from pyspark.sql import functions as F

from marquee.plans.refresh import land_feeds, new_lakehouse
from marquee.streaming.lateness import read_output
from marquee.streaming.streams import HOURLY, booking_payment_stream, hourly_stream

DAYS = [{"source_file": f"landing/f{k}.json", "landed_at": dt.datetime(2025, 7, 1, 6) + dt.timedelta(days=k)} for k in range(5)]


def paid(pid, bid, day, at, **kw):
    return payment(pid, booking_id=bid, payment_ts=at, transaction_amount=10.0, payment_status="SUCCESS", **DAYS[day], **kw)


def test_state_is_kept_until_no_row_can_need_it(spark):
    payments = [
        paid("PY1", "BK1", 0, "2025-07-01T10:30:00"),
        paid("PY2", "BK2", 1, "2025-07-01T11:00:00"),
        paid("PY3", "BK3", 3, "2025-07-04T09:00:00"),
        paid("PY4", "BK3", 4, "2025-07-04T10:00:00"),
        paid("PY5", "BK1", 4, "2025-07-01T10:40:00"),
    ]
    bookings = [
        booking("BK2", booked_at="2025-07-01T10:15:00", **DAYS[0]),
        booking("BK1", booked_at="2025-07-01T10:00:00", **DAYS[1]),
        booking("BK3", booked_at="2025-07-04T08:30:00", **DAYS[3]),
    ]
    folder = write_feeds(spark, base(bookings=bookings, payments=payments))
    lake = new_lakehouse(spark, "test-open")
    emitted = []
    for k, day in enumerate((DAYS[0], DAYS[1], DAYS[3], DAYS[4])):
        land_feeds(spark, folder, lake.landing_root, f"{lake.store_root}/staging-{k}", F.col("landed_at") == F.lit(day["landed_at"]))
        pairs = booking_payment_stream(spark, lake)
        hours = hourly_stream(spark, lake)
        emitted.append(read_output(spark, f"{lake.store_root}/hourly", "closed", HOURLY).count())
    assert sorted((r["payment_id"], r["minutes_to_pay"]) for r in pairs.collect()) == [("PY1", 30), ("PY2", 45), ("PY3", 30)]
    # The last payment of 1 July came more than two days late, when both of that day's hours were closed.
    assert sorted((r["window_start"].day, r["window_start"].hour, r["rows"]) for r in hours.collect()) == [(1, 10, 1), (1, 11, 1), (4, 9, 1), (4, 10, 1)]
    assert emitted == [0, 0, 0, 2]
    left = spark.read.parquet(f"{lake.store_root}/join/stored/batch_id=3").where("side = 'bookings'").select("booking_id")
    assert [r[0] for r in left.collect()] == ["BK3"]
