"""Stateful streaming jobs over landing files: event-time windows, alerts,
deduplication, sessions and a bounded booking-payment join.

Each job lands the feed tables as files, reads them with a file stream in
arrival order and, per micro-batch, drops late rows (see
``marquee.streaming.lateness``) and writes its per-batch output.  Hours and
sessions are emitted once, when they are complete, and pairs when their second
half arrives.  State read by a batch is limited to the lateness allowance.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from marquee.functions.money import MONEY, pct_plain, to_money
from marquee.functions.parsing import parse_timestamp, whole_minutes_between
from marquee.operators.quality import all_hold
from marquee.plans.refresh import Lakehouse, new_lakehouse
from marquee.schemas import BY_ENTITY
from marquee.session import configure, side_by_side
from marquee.sources.feeds import read_feed
from marquee.sources.landing import write_landing_files
from marquee.streaming.ingest import landing_stream
from marquee.streaming.lateness import OpenState, closed_and_open, closing_writer, committed, keep_on_time, latest_event_us, lateness_writer, read_output

HOUR_US = 3_600_000_000
EVENT_DAY = StructField("event_day", DateType())


def _landed(spark: SparkSession, feeds_dir: str, name: str, entities: list[str]) -> Lakehouse:
    lake = new_lakehouse(spark, name)

    def land(entity: str) -> DataFrame:
        return write_landing_files(spark, read_feed(spark, feeds_dir, entity), entity, lake.landing_root, f"{lake.store_root}/staging/{entity}")

    side_by_side(spark, [partial(land, e) for e in entities])
    return lake


def _events(spark: SparkSession, lake: Lakehouse, entity: str, time_col: str) -> DataFrame:
    """Bronze-valid landing rows with their parsed event time in ``_ev``."""
    spec = BY_ENTITY[entity]
    s = landing_stream(spark, lake.paths(entity), spec.payload_schema())
    return s.filter(all_hold(spec.bronze_rules)).withColumn("_ev", parse_timestamp(time_col))


def _run(stream: DataFrame, lake: Lakehouse, name: str, writer) -> None:
    q = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{lake.store_root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


HOURLY = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("gateway_name", StringType()),
        StructField("rows", LongType()),
        StructField("success_rows", LongType()),
        StructField("success_amount", DecimalType(28, 2)),
    ]
)


def hourly_totals(on_time: DataFrame, still_open: DataFrame) -> DataFrame:
    """Totals per hour and gateway of new payments and of the hours still open."""
    ok = F.col("payment_status") == "SUCCESS"
    hour = F.window("_ev", "1 hour")
    new = on_time.groupBy(hour.start.alias("window_start"), hour.end.alias("window_end"), "gateway_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("success_rows"),
        F.sum(F.when(ok, F.col("transaction_amount").cast(MONEY))).alias("success_amount"),
    )
    sums = [F.sum(c).cast(HOURLY[c].dataType).alias(c) for c in ("rows", "success_rows", "success_amount")]
    return new.union(still_open).groupBy("window_start", "window_end", "gateway_name").agg(*sums)


def stream_revenue_hourly_windows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Hourly payment totals per gateway by event time, rows over 48 hours late excluded."""
    configure(spark)
    return hourly_stream(spark, _landed(spark, feeds_dir, "hourly", ["payments"]))


def hourly_stream(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Count all landing files of payments that no earlier run has read; returns all hours.

    Each hour is emitted once, when no payment to come can be counted in it.
    """
    state = f"{lake.store_root}/hourly"
    writer = closing_writer(spark, state, "_ev", 48 * HOUR_US, HOURLY, hourly_totals, "window_end")
    _run(_events(spark, lake, "payments", "payment_ts"), lake, "hourly", writer)
    found = closed_and_open(spark, state, HOURLY)
    return found.withColumn("success_amount", to_money("success_amount")).drop("window_end")


ALERT_PARTIALS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("gateway_name", StringType()),
        StructField("attempts", LongType()),
        StructField("failures", LongType()),
    ]
)


def stream_gateway_failure_alerts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sliding 15-minute windows (every 5 minutes) where a gateway's failure rate reaches 20 %."""
    configure(spark)
    lake = _landed(spark, feeds_dir, "alerts", ["payments"])
    state = f"{lake.store_root}/alerts"
    st = F.col("payment_status")

    def partials(on_time: DataFrame, _batch_id: int) -> DataFrame:
        w = F.window("_ev", "15 minutes", "5 minutes")
        return (
            on_time.filter(st.isin("SUCCESS", "FAILED"))
            .groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "gateway_name")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(st == "FAILED").alias("failures"))
        )

    _run(_events(spark, lake, "payments", "payment_ts"), lake, "alerts",
         lateness_writer(spark, state, "_ev", 2 * HOUR_US, {"partials": partials}))
    totals = read_output(spark, state, "partials", ALERT_PARTIALS).groupBy(
        "window_start", "window_end", "gateway_name"
    ).agg(F.sum("attempts").cast("bigint").alias("attempts"), F.sum("failures").cast("bigint").alias("failures"))
    alerts = totals.withColumn("failure_pct", pct_plain("failures", "attempts")).filter(
        (F.col("attempts") >= 5) & (F.col("failure_pct") >= 20)
    )
    table = f"{lake.tables_root}/gateway_failure_alerts"
    alerts.write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


VERSION_SCHEMA = StructType(
    [
        StructField("booking_id", StringType()),
        StructField("updated_at", StringType()),
        StructField("booking_status", StringType()),
        StructField("tickets_count", LongType()),
        StructField("net_amount", DoubleType()),
        StructField("source_file", StringType()),
        StructField("_ev", TimestampType()),
    ]
)


def stream_dedup_bookings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each booking version (booking_id, updated_at text) once, from its first arrival.

    A batch compares its versions only with stored versions whose event time
    is within the allowance of the batch's earliest accepted event, which is
    all a later copy of a version can collide with.
    """
    configure(spark)
    lake = _landed(spark, feeds_dir, "dedup", ["bookings"])
    state = f"{lake.store_root}/dedup"
    cols = ["booking_id", "updated_at", "booking_status", "tickets_count", "net_amount", "source_file", "_ev"]

    def versions(on_time: DataFrame, batch_id: int) -> DataFrame:
        w = Window.partitionBy("booking_id", "updated_at").orderBy(
            "landed_at", "source_file", *[F.col(c).asc_nulls_last() for c in ("booking_status", "tickets_count", "net_amount")]
        )
        first = on_time.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*cols)
        low = on_time.agg(F.min("_ev")).first()[0]
        seen = read_output(spark, state, "versions", VERSION_SCHEMA, before_batch=batch_id, partition_field=EVENT_DAY)
        if low is not None:
            # A repeat of a version has the version's event time, so only days
            # from the batch's earliest accepted event on can hold it.
            seen = seen.filter((F.col("event_day") >= F.to_date(F.lit(low))) & (F.col("_ev") >= F.lit(low)))
        new = first.join(seen.select("booking_id", "updated_at"), ["booking_id", "updated_at"], "left_anti")
        return new.withColumn("event_day", F.to_date("_ev"))

    _run(_events(spark, lake, "bookings", "updated_at"), lake, "dedup",
         lateness_writer(spark, state, "_ev", 7 * 24 * HOUR_US, {"versions": versions}, {"versions": "event_day"}))
    out = read_output(spark, state, "versions", VERSION_SCHEMA, partition_field=EVENT_DAY)
    return out.drop("_ev", "event_day")


SESSIONS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("booking_rows", LongType()),
    ]
)
QUIET = "INTERVAL 30 MINUTES"


def merged_sessions(on_time: DataFrame, still_open: DataFrame) -> DataFrame:
    """Sessions of new bookings and of those still open, joined where less than 30 quiet minutes lie between.

    Bookings of one customer and minute are first counted inside each task, so a bulk
    account reaches the merge as one row per minute, however much it books.
    """
    minute = F.date_trunc("minute", "_ev")
    new = on_time.groupBy("customer_id", minute).agg(
        F.min("_ev").alias("session_start"), (F.max("_ev") + F.expr(QUIET)).alias("session_end"), F.count(F.lit(1)).alias("booking_rows")
    )
    parts = new.select(SESSIONS.names).union(still_open)
    customer = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(customer.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("session_start") >= reached), 1).otherwise(0)
    numbered = parts.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(customer))
    return numbered.groupBy("customer_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("booking_rows").alias("booking_rows")
    )


def stream_customer_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Booking sessions per customer: runs of bookings less than 30 minutes apart, each emitted when it is over."""
    configure(spark)
    lake = _landed(spark, feeds_dir, "sessions", ["bookings"])
    state = f"{lake.store_root}/sessions"
    stream = _events(spark, lake, "bookings", "booked_at").filter(F.col("customer_id").isNotNull())
    _run(stream, lake, "sessions", closing_writer(spark, state, "_ev", 24 * HOUR_US, SESSIONS, merged_sessions, "session_end"))
    return closed_and_open(spark, state, SESSIONS)


SIDES = StructType(
    [
        StructField("side", StringType()),
        StructField("booking_id", StringType()),
        StructField("payment_id", StringType()),
        StructField("_ev", TimestampType()),
    ]
)
MATCHES = StructType(
    [
        StructField("booking_id", StringType()),
        StructField("payment_id", StringType()),
        StructField("booked_at", TimestampType()),
        StructField("payment_ts", TimestampType()),
    ]
)


def _paid_within_the_hour(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    b = bookings.select("booking_id", F.col("_ev").alias("booked_at"))
    p = payments.select("booking_id", "payment_id", F.col("_ev").alias("payment_ts"))
    soon = F.col("payment_ts").between(F.col("booked_at"), F.col("booked_at") + F.expr("INTERVAL 60 MINUTES"))
    return b.join(p, "booking_id").filter(soon).select(MATCHES.names)


def payment_join_writer(spark: SparkSession, state: str):
    """A ``foreachBatch`` function that matches new bookings and payments with each other and with stored ones.

    Both sides are stored until no on-time row to come can match them, whichever of a
    pair lands first.
    """
    allowance = 24 * HOUR_US
    stored = OpenState(spark, f"{state}/stored", SIDES)

    def write(batch: DataFrame, batch_id: int) -> None:
        matches = f"{state}/matches/batch_id={batch_id}"
        if committed(spark, matches, f"{stored.root}/batch_id={batch_id}"):
            return
        rows = batch.filter(F.col("_ev").isNotNull()).persist()
        new, old, latest = {}, stored.read(before=batch_id), {}
        for side in ("bookings", "payments"):
            maxima = f"{state}/{side}"
            new[side] = keep_on_time(spark, rows.where(F.col("side") == side), "_ev", allowance, maxima, batch_id).select(SIDES.names).persist()
            latest[side] = latest_event_us(spark, maxima)
        old_bookings, old_payments = (old.where(F.col("side") == side) for side in ("bookings", "payments"))
        found = _paid_within_the_hour(new["bookings"], new["payments"].union(old_payments))
        found.union(_paid_within_the_hour(old_bookings, new["payments"])).write.mode("overwrite").parquet(matches)
        # A payment to come is no older than the allowance, and its booking at most an hour older.
        live = (F.col("side") == "bookings") & (F.unix_micros("_ev") >= latest["payments"] - allowance - HOUR_US)
        live = live | (F.col("side") == "payments") & (F.unix_micros("_ev") >= latest["bookings"] - allowance)
        stored.write(old.union(new["bookings"]).union(new["payments"]).where(live), batch_id)
        for df in (*new.values(), rows):
            df.unpersist()

    return write


def stream_booking_payment_join(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bookings matched with payments made within one hour of booking, each pair once."""
    configure(spark)
    lake = _landed(spark, feeds_dir, "join", ["bookings", "payments"])
    return booking_payment_stream(spark, lake)


def booking_payment_stream(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Match all landing files of bookings and payments that no earlier run has read; returns all pairs."""
    state = f"{lake.store_root}/join"
    arrival = ["_ev", "source_file", "landed_at"]
    bookings = _events(spark, lake, "bookings", "booked_at")
    bookings = bookings.select(F.lit("bookings").alias("side"), "booking_id", F.lit(None).cast("string").alias("payment_id"), *arrival)
    payments = _events(spark, lake, "payments", "payment_ts").select(F.lit("payments").alias("side"), "booking_id", "payment_id", *arrival)
    _run(bookings.union(payments), lake, "join", payment_join_writer(spark, state))
    m = read_output(spark, state, "matches", MATCHES)
    best = m.groupBy("booking_id", "payment_id").agg(F.min(F.struct("payment_ts", "booked_at")).alias("b"))
    return best.select(
        "booking_id",
        "payment_id",
        F.col("b.booked_at").alias("booked_at"),
        F.col("b.payment_ts").alias("payment_ts"),
        whole_minutes_between(F.col("b.booked_at"), F.col("b.payment_ts")).alias("minutes_to_pay"),
    )
