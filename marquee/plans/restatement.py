"""How late data changes closed months, and where collected money is lost on its way to the gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import derivations as d
from marquee.functions.money import money_sum, to_money
from marquee.functions.parsing import parse_date, parse_timestamp
from marquee.operators.quality import all_hold
from marquee.operators.versions import FOREVER, known_versions, latest_per_key
from marquee.plans.conformed import conformed
from marquee.schemas import SILVER_RULES

OUTCOMES = [
    "payment_rejected", "booking_unknown", "show_unknown", "theater_missing", "movie_missing",
    "show_rejected", "booking_rejected", "status_not_exact", "published",
]


def month_close_restatement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each month's revenue and paid tickets as known when it closed and as known today.

    A version counts at a point in time if it was the current one among the rows landed
    until then, so all closings are answered in one pass: each booking is looked up at
    the close of its own month and today, and whatever it joins at the same time.
    """
    c = conformed(spark, feeds_dir)

    def known(entity: str, key: str, parse: dict, *columns: str) -> DataFrame:
        versions = known_versions(c.bronze(entity), key).withColumns(parse)
        return versions.filter(all_hold(SILVER_RULES[f"silver_{entity}"])).select(*columns, "known_from", "known_until")

    def at_the_time(rows: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
        other = other.withColumnRenamed(key, "_key")
        there = (F.col(key) == F.col("_key")) & (F.col("known_from") < F.col("as_of")) & (F.col("as_of") <= F.col("known_until"))
        return rows.join(other, there, how).drop("_key", "known_from", "known_until")

    theaters = known("theaters", "theater_id", {"opened_on": parse_date("opened_on")}, "theater_id")
    movies = known("movies", "movie_id", {"release_date": parse_date("release_date")}, "movie_id")
    times = {t: parse_timestamp(t) for t in ("show_start_ts", "show_end_ts")}
    shows = known("shows", "show_id", {"show_date": parse_date("show_date"), **times}, "show_id", "theater_id", "movie_id")
    payments = known(
        "payments", "payment_id", {"payment_ts": parse_timestamp("payment_ts")}, "booking_id", "payment_status", "transaction_amount", "refund_amount"
    )
    bookings = known("bookings", "booking_id", {"booked_at": parse_timestamp("booked_at")}, "booking_id", "show_id", "booked_at", "booking_status", "tickets_count")

    month, now = F.trunc("booked_at", "month"), F.lit(FOREVER).cast("timestamp")
    dated = bookings.where("booked_at is not null").withColumn("month", month)
    asked = dated.withColumn("as_of", F.explode(F.array(F.add_months("month", 1).cast("timestamp"), now)))
    asked = asked.where("known_from < as_of and as_of <= known_until").drop("known_from", "known_until")
    joined = at_the_time(asked, shows, "show_id")
    joined = at_the_time(at_the_time(joined, theaters, "theater_id"), movies, "movie_id")
    joined = at_the_time(joined, payments, "booking_id", "left")

    revenue = d.realized_revenue(F.col("payment_status"), F.col("transaction_amount"), F.col("refund_amount"))
    tickets = F.when(d.successful_booking(F.col("booking_status"), F.col("payment_status")) == 1, F.col("tickets_count"))
    today = F.col("as_of") == now
    sums = {"revenue_at_close": money_sum(F.when(~today, revenue)), "revenue_now": money_sum(F.when(today, revenue))}
    sums |= {"tickets_at_close": F.sum(F.when(~today, tickets)), "tickets_now": F.sum(F.when(today, tickets))}
    months = joined.groupBy("month").agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()])
    return months.select(
        "month",
        to_money("revenue_at_close").alias("revenue_at_close"),
        to_money("revenue_now").alias("revenue_now"),
        to_money(F.col("revenue_now") - F.col("revenue_at_close")).alias("revenue_change"),
        "tickets_at_close",
        "tickets_now",
    )


def revenue_leakage_waterfall(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Collected payments and their money by the first rule or join that loses them, or as published.

    Every payment meets its booking, show, theater and movie by left joins on keys that
    are unique there, so none is counted twice; one row per outcome, also without payments.
    """
    c = conformed(spark, feeds_dir)

    def passes(entity: str) -> Column:
        return all_hold(SILVER_RULES[f"silver_{entity}"])

    status = F.upper(F.regexp_replace("payment_status", r"^\s+|\s+$", ""))
    payments = latest_per_key(c.bronze("payments"), "payment_id").where(status.isin("SUCCESS", "REFUNDED"))
    payments = payments.withColumn("payment_ts", parse_timestamp("payment_ts")).select(
        F.col("booking_id"),
        passes("payments").alias("payment_valid"),
        F.col("payment_status").isin("SUCCESS", "REFUNDED").alias("exact"),
        d.realized_revenue(status, F.coalesce("transaction_amount", F.lit(0.0)), F.col("refund_amount")).alias("collected"),
    )
    bookings = latest_per_key(c.bronze("bookings"), "booking_id").select("booking_id", "show_id", passes("bookings").alias("booking_valid"))
    times = {t: parse_timestamp(t) for t in ("show_start_ts", "show_end_ts")}
    shows = latest_per_key(c.bronze("shows"), "show_id").withColumns({"show_date": parse_date("show_date"), **times})
    shows = shows.select("show_id", "theater_id", "movie_id", passes("shows").alias("show_valid"))
    theaters = c.theaters.select("theater_id", F.lit(True).alias("theater_known"))
    movies = c.movies.select("movie_id", F.lit(True).alias("movie_known"))

    placed = shows.join(theaters, "theater_id", "left").join(movies, "movie_id", "left").drop("theater_id", "movie_id")
    met = payments.join(bookings, "booking_id", "left").join(placed, "show_id", "left")
    lost = [
        ~F.col("payment_valid"), F.col("booking_valid").isNull(), F.col("show_valid").isNull(), F.col("theater_known").isNull(),
        F.col("movie_known").isNull(), ~F.col("show_valid"), ~F.col("booking_valid"), ~F.col("exact"),
    ]
    step = F.coalesce(*[F.when(reason, F.lit(k)) for k, reason in enumerate(lost, 1)], F.lit(len(OUTCOMES)))
    found = met.groupBy(step.alias("step")).agg(F.count("*").alias("payments"), money_sum("collected").alias("amount"))
    steps = spark.createDataFrame(list(enumerate(OUTCOMES, 1)), "step int, outcome string")
    return steps.join(found, "step", "left").select(
        "step", "outcome", F.coalesce("payments", F.lit(0)).alias("payments"), to_money(F.coalesce("amount", F.lit(0))).alias("collected_amount")
    )
