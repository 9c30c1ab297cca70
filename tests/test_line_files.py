"""Landing files written by tasks: names, contents and times; and how many of them a batch takes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans.refresh import new_lakehouse
from marquee.schemas import BY_ENTITY
from marquee.sources import landing
from marquee.sources.feeds import read_feed
from marquee.sources.line_files import write_line_files
from marquee.streaming.ingest import read_bronze, run_ingest

from feedkit import LANDED, base, booking, write_feeds


def test_files_are_whole_and_carry_their_arrival(spark, monkeypatch):
    # No file may cost the driver a step of its own.
    monkeypatch.setattr(landing, "_stamp", None)
    names = [f"landing/bookings/day {k % 3}/f+{k} %.json" for k in range(40)]
    rows = [booking(f"BK{k}-{i}", coupon_code="नया\n\r x" * 9, source_file=name) for k, name in enumerate(names) for i in range(k % 4 + 1)]
    lake = new_lakehouse(spark, "test-line-files")
    feed = read_feed(spark, write_feeds(spark, base(bookings=rows)), "bookings")
    listed = landing.write_landing_files(spark, feed, "bookings", lake.landing_root, f"{lake.store_root}/staging")
    assert {r["source_file"]: r["rows"] for r in listed.collect()} == {name: k % 4 + 1 for k, name in enumerate(names)}
    place = lake.paths("bookings").landing
    assert {os.path.getmtime(f"{place}/{name}") for name in names} == {LANDED.replace(tzinfo=dt.timezone.utc).timestamp()}
    back = spark.read.schema(BY_ENTITY["bookings"].payload_schema()).option("recursiveFileLookup", "true").json(place)
    assert sorted(map(str, back.collect())) == sorted(map(str, feed.select(back.columns).collect()))


def test_names_stay_inside_the_folder(spark, tmp_path):
    line = spark.range(1).select(F.lit("../x").alias("source_file"), F.lit(b"a").alias("line"), F.lit(None).cast("long").alias("modified_us"))
    with pytest.raises(Exception, match="not a safe relative path"):
        write_line_files(line, tmp_path.as_uri())
    assert not os.path.exists(tmp_path.parent / "x")


def test_many_small_files_are_loaded_in_one_batch(spark):
    rows = [booking(f"BK{k}", source_file=f"landing/bookings/f{k}.json") for k in range(130)]
    lake = new_lakehouse(spark, "test-small-files")
    feed = read_feed(spark, write_feeds(spark, base(bookings=rows)), "bookings")
    landing.write_landing_files(spark, feed, "bookings", lake.landing_root, f"{lake.store_root}/staging")
    paths = lake.paths("bookings")
    run_ingest(spark, paths)
    assert read_bronze(spark, paths).count() == 130
    assert [n for n in os.listdir(paths.bronze) if n.startswith("batch_id=")] == ["batch_id=0"]
