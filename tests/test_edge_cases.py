"""Hand-written rows for each semantic trap of the conformed and KPI tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import derivations as d
from marquee.functions.parsing import parse_date, parse_timestamp
from marquee.plans import reports as R

from feedkit import base, show, write_feeds


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parsing_is_strict(spark):
    df = spark.createDataFrame(
        [("2025-06-01T10:00:00",), ("2025-06-01 10:00:00.123456",), ("2025-02-30T10:00:00",), ("",), ("N/A",),
         ("31/12/2025 10:00",), ("2025-06-01",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2025, 6, 1, 10) and got[1] == dt.datetime(2025, 6, 1, 10, 0, 0, 123456)
    assert got[2:] == [None] * 6
    dates = [r[0] for r in df.select(parse_date(F.substring("t", 1, 10))).collect()]
    assert dates[0] == dt.date(2025, 6, 1) and dates[2] is None


def test_bands_have_open_ends(spark):
    ages = spark.createDataFrame([(17,), (24,), (25,), (35,), (45,), (None,)], "a int")
    assert [r[0] for r in ages.select(d.age_band(F.col("a"))).collect()] == [
        "18_to_24", "18_to_24", "25_to_34", "35_to_44", "45_plus", "45_plus",
    ]
    ratings = spark.createDataFrame([(6.4,), (6.5,), (8.0,)], "r double")
    assert [r[0] for r in ratings.select(d.content_segment(F.col("r"))).collect()] == [
        "niche", "mass_market", "high_acclaim",
    ]
    hours = spark.createDataFrame([(f"2025-07-01T{h:02d}:00:00",) for h in (1, 11, 12, 17, 21)], "t string")
    assert [r[0] for r in hours.select(d.day_part(parse_timestamp("t"))).collect()] == [
        "morning", "morning", "afternoon", "prime_time", "late_night",
    ]
    days = spark.createDataFrame([(-1,), (30,), (31,), (120,), (121,)], "n int").select(
        d.release_window(F.date_sub(F.lit("2025-07-01").cast("date"), F.col("n")), F.lit("2025-07-01 00:00:00").cast("timestamp"))
    )
    assert [r[0] for r in days.collect()] == [
        "new_release", "new_release", "recent_release", "recent_release", "catalog_title",
    ]
    cities = spark.createDataFrame([("Mumbai",), ("mumbai",), (None,)], "c string")
    assert [r[0] for r in cities.select(d.city_segment(F.col("c"))).collect()] == [
        "metro", "growth_market", "growth_market",
    ]


def test_screen_conflicts_pairs_once_across_midnight(spark):
    feeds = base(
        shows=[
            show("SH1", show_start_ts="2025-07-05T22:00:00", show_end_ts="2025-07-06T00:40:00"),
            show("SH2", show_start_ts="2025-07-06T00:20:00", show_end_ts="2025-07-06T02:00:00", show_date="2025-07-06"),
            show("SH3", show_start_ts="2025-07-06T02:00:00", show_end_ts="2025-07-06T03:00:00", show_date="2025-07-06"),
            show("SH4", show_start_ts="2025-07-05T23:00:00", show_end_ts="2025-07-06T01:00:00", screen_id="SCR02"),
            show("SH5", show_start_ts="2025-07-05T23:30:00", show_end_ts="2025-07-06T01:00:00", show_status="CANCELLED"),
        ],
        bookings=[],
        payments=[],
    )
    out = R.show_schedule_conflicts(spark, write_feeds(spark, feeds))
    # SH2 ends exactly when SH3 starts (no conflict); SH4 is on another screen; SH5 is cancelled.
    assert rows(out, "show_id_a", "show_id_b", "overlap_minutes") == [("SH1", "SH2", 20)]
