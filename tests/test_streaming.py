"""Streaming ingestion laws and stream jobs against their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.operators.quality import all_hold
from marquee.plans import refresh as RF
from marquee.schemas import BOOKINGS, BY_ENTITY
from marquee.sources.feeds import read_feed
from marquee.sources.landing import set_aside, write_landing_files
from marquee.streaming import jobs as J
from marquee.streaming import streams as S
from marquee.streaming import streams_sql as Q
from marquee.streaming.ingest import evolve_schema, read_bronze, run_ingest, unseen_files

from feedkit import base, booking, write_feeds
from oracle import assert_same, duck


def _bronze_counts(spark, folder, entity):
    spec = BY_ENTITY[entity]
    feed = read_feed(spark, folder, entity).filter(all_hold(spec.bronze_rules))
    return {r["source_file"]: r["n"] for r in feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_rerun_adds_nothing_and_new_files_add_only_their_rows(spark, sf_small):
    lake = RF.new_lakehouse(spark, "test-ingest")
    feed = read_feed(spark, sf_small, "bookings")
    cut = feed.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = F.unix_micros("landed_at") < F.lit(cut)
    paths = lake.paths("bookings")
    J._land(spark, sf_small, lake, "bookings", early, "-a")
    run_ingest(spark, paths, BOOKINGS.payload_schema())
    first = read_bronze(spark, paths).count()
    run_ingest(spark, paths, BOOKINGS.payload_schema())
    assert read_bronze(spark, paths).count() == first
    J._land(spark, sf_small, lake, "bookings", ~early, "-b")
    run_ingest(spark, paths, BOOKINGS.payload_schema())
    got = {
        r["source_file"]: r["n"]
        for r in read_bronze(spark, paths).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert got == _bronze_counts(spark, sf_small, "bookings")


def test_file_much_older_than_the_newest_is_loaded(spark, sf_small):
    lake = RF.new_lakehouse(spark, "test-late")
    paths = lake.paths("theaters")
    newest = read_feed(spark, sf_small, "theaters").agg(F.max("landed_at")).first()[0]
    late = F.col("landed_at") < F.lit(newest) - F.expr("INTERVAL 20 DAYS")
    J._land(spark, sf_small, lake, "theaters", ~late, "-a")
    run_ingest(spark, paths)
    J._land(spark, sf_small, lake, "theaters", late, "-b")
    assert len(unseen_files(spark, paths)) > 0
    run_ingest(spark, paths)
    got = read_bronze(spark, paths).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r["source_file"]: r["n"] for r in got} == _bronze_counts(spark, sf_small, "theaters")
    assert unseen_files(spark, paths) == []


def test_bronze_keeps_rows_verbatim_with_lineage(spark, sf_small):
    out = J.bronze_customers_job(spark, sf_small)
    feed = read_feed(spark, sf_small, "customers").filter(all_hold(BY_ENTITY["customers"].bronze_rules))
    cols = BY_ENTITY["customers"].columns + ["source_file", "landed_at"]
    assert sorted(map(tuple, out.select(*cols).collect()), key=str) == sorted(map(tuple, feed.select(*cols).collect()), key=str)
    bad = out.filter(~F.col("_source_file").endswith(F.col("source_file")) | (F.col("_ingested_at") < F.col("landed_at")))
    assert bad.count() == 0


def test_schema_evolution_reads_old_rows_as_null(spark, sf_small):
    out = J.schema_evolve_add_columns_job(spark, sf_small)
    feed = read_feed(spark, sf_small, "bookings").filter(all_hold(BOOKINGS.bronze_rules))
    want = sorted(map(tuple, feed.select("booking_id", "source_file", "referral_code").collect()), key=str)
    assert sorted(map(tuple, out.collect()), key=str) == want


def test_only_files_that_may_hold_new_fields_are_opened_for_their_schema(spark):
    lake = RF.new_lakehouse(spark, "known-fields")
    paths = lake.paths("movies")
    feed = spark.createDataFrame([("M1", "a.json"), ("M2", "b.json")], "movie_id string, source_file string").withColumn("landed_at", F.current_timestamp())
    write_landing_files(spark, feed.where("movie_id = 'M1'"), "movies", lake.landing_root, lake.store_root)
    write_landing_files(spark, feed.where("movie_id = 'M2'").withColumn("subtitle", F.lit("x")), "movies", lake.landing_root, lake.store_root)
    assert [f.rpartition("/")[2] for f in unseen_files(spark, paths, ["movie_id"])] == ["b.json"]
    initial = StructType([StructField("movie_id", StringType())])
    assert evolve_schema(spark, paths, initial).names == ["movie_id", "subtitle"]
    assert unseen_files(spark, paths, ["movie_id", "subtitle"]) == []


def test_restart_loads_every_file_once(spark, sf_small):
    out = {r["source_file"]: r["rows"] for r in J.ingest_restart_resume_job(spark, sf_small).collect()}
    assert out == _bronze_counts(spark, sf_small, "bookings")


def test_incremental_refresh_equals_full_refresh(spark, sf_small):
    lake = RF.new_lakehouse(spark, "test-refresh")
    cut = read_feed(spark, sf_small, "bookings").agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = F.unix_micros("landed_at") < F.lit(cut)
    RF.land_feeds(spark, sf_small, lake.landing_root, f"{lake.store_root}/stage-a", early)
    RF.refresh(lake)
    RF.land_feeds(spark, sf_small, lake.landing_root, f"{lake.store_root}/stage-b", ~early)
    incremental = {r["dataset"]: r["rows"] for r in RF.refresh(lake)[0].collect()}
    gold_inc = sorted(map(tuple, spark.table(f"{lake.database}.gold_revenue_daily").collect()), key=str)
    _, rebuilt = RF.rebuild(lake)
    full = {r["dataset"]: r["rows"] for r in rebuilt.collect()}
    gold_full = sorted(map(tuple, spark.table(f"{lake.database}.gold_revenue_daily").collect()), key=str)
    assert incremental == full and len(incremental) == 17
    assert gold_inc == gold_full


def test_landing_replaces_the_folder_of_an_entity(spark):
    root = RF.new_lakehouse(spark, "test-replace").landing_root
    first = read_feed(spark, write_feeds(spark, base()), "bookings")
    second = first.withColumn("source_file", F.lit("landing/other.json"))
    for k, feed in enumerate((first, second)):
        write_landing_files(spark, feed, "bookings", root, f"{root}-staging-{k}", replace=True)
    held = spark.read.option("recursiveFileLookup", "true").json(f"{root}/bookings").select("_metadata.file_name").distinct().collect()
    assert [r[0] for r in held] == ["other.json"]
    assert set_aside(spark, f"{root}/nothing") is None


def test_landing_types_are_inferred_with_and_without_null_fields(spark):
    folder = write_feeds(spark, base(bookings=[booking("BK1"), booking("BK2", net_amount=960.0)]))
    every = {tuple(r)[:2]: tuple(r)[2] for r in J.json_schema_infer_job(spark, folder).collect()}
    seen = {tuple(r)[:2]: tuple(r)[2] for r in J.json_drop_null_fields_job(spark, folder).collect()}
    assert every["bookings", "tickets_count"] == "bigint" and every["bookings", "net_amount"] == "double"
    assert {name for entity, name in set(every) - set(seen) if entity == "bookings"} == {"coupon_code", "referral_code"}
    assert seen == {k: v for k, v in every.items() if k in seen}


STREAMS = [
    (S.stream_revenue_hourly_windows, Q.STREAM_REVENUE_HOURLY_SQL),
    (S.stream_gateway_failure_alerts, Q.STREAM_GATEWAY_ALERTS_SQL),
    (S.stream_dedup_bookings, Q.STREAM_DEDUP_BOOKINGS_SQL),
    (S.stream_customer_sessions, Q.STREAM_CUSTOMER_SESSIONS_SQL),
    (S.stream_booking_payment_join, Q.STREAM_BOOKING_PAYMENT_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_matches_statement(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)
