"""Lists and curves that teams act on: slow gateways, lapsing customers, money owed back, film openings, invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import money_sum, to_money
from marquee.plans.analytics import paid, with_scalars
from marquee.plans.conformed import conformed
from marquee.plans.linkage import customer_identity_clusters

LATENCY_TARGET_MS = 2000


def gateway_daily_sla(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per day and gateway: payments under the latency target, and those that succeed without a retry, in percent."""
    measured = F.count("gateway_latency_ms")
    fast = F.count_if(F.col("gateway_latency_ms") < LATENCY_TARGET_MS)
    clean = F.count_if((F.col("payment_status") == "SUCCESS") & (F.col("retry_count") == 0))
    return conformed(spark, feeds_dir).payments.groupBy("payment_date", "gateway_name").agg(
        F.count("*").alias("payments"),
        measured.alias("measured_payments"),
        F.when(measured > 0, fast / measured * 100).alias("within_target_pct"),
        (clean / F.count("*") * 100).alias("retry_free_success_pct"),
    )


def movie_release_curve(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Paid tickets of each movie by days from its release to the show, with running totals and shares."""
    c = conformed(spark, feeds_dir)
    shows = c.shows.select("show_id", F.col("movie_id").alias("_movie"), F.col("show_date").alias("_shown"))
    movies = c.movies.select(F.col("movie_id").alias("_movie"), "title", "release_date")
    sold = c.bookings.filter(paid()).select("show_id", "tickets_count").join(shows, "show_id").groupBy("_movie", "_shown")
    days = sold.agg(F.sum("tickets_count").alias("tickets")).join(movies, "_movie")
    curve = days.groupBy(F.col("_movie").alias("movie_id"), F.datediff("_shown", "release_date").alias("days_since_release")).agg(
        F.first("title").alias("title"), F.sum("tickets").alias("tickets")
    )
    movie = Window.partitionBy("movie_id")
    so_far = F.sum("tickets").over(movie.orderBy("days_since_release").rowsBetween(Window.unboundedPreceding, 0))
    return curve.select(
        "movie_id", "title", "days_since_release", "tickets",
        so_far.alias("cumulative_tickets"),
        (so_far / F.sum("tickets").over(movie)).alias("cumulative_share"),
    )


def customer_churn_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Paying customers who have been away for longer than the median gap between their paid days."""
    c = conformed(spark, feeds_dir)
    latest = c.bookings.agg(F.max("booking_date").alias("_latest"))
    days = c.bookings.filter(paid() & F.col("booking_date").isNotNull() & F.col("customer_id").isNotNull()).select("customer_id", "booking_date").distinct()
    gap = F.datediff("booking_date", F.lag("booking_date").over(Window.partitionBy("customer_id").orderBy("booking_date")))
    habits = days.withColumn("_gap", gap).groupBy("customer_id").agg(
        F.max("booking_date").alias("last_paid_date"), F.median("_gap").cast("double").alias("typical_gap_days")
    )
    away = with_scalars(habits, latest).withColumn("days_since_last", F.datediff("_latest", "last_paid_date"))
    away = away.filter(F.col("days_since_last") > F.col("typical_gap_days"))
    revenue = c.bookings.groupBy("customer_id").agg(to_money(money_sum("realized_revenue")).alias("realized_revenue"))
    known = c.customers.select("customer_id", "marketing_opt_in")
    return away.join(revenue, "customer_id").join(known, "customer_id", "left").select(
        "customer_id", "last_paid_date", "days_since_last", "typical_gap_days",
        (F.col("days_since_last") / F.col("typical_gap_days")).alias("overdue_ratio"),
        "realized_revenue", "marketing_opt_in",
    )


def refunds_owed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payments still held, in full or part, for bookings or shows that were cancelled."""
    bookings = conformed(spark, feeds_dir).bookings
    latest = bookings.agg(F.max(F.to_date("payment_ts")).alias("_latest"))
    reason = F.when(F.col("show_status") == "CANCELLED", "show_cancelled").when(F.col("booking_status") == "CANCELLED", "booking_cancelled")
    owed = bookings.withColumn("reason", reason).filter("reason is not null and realized_revenue > 0")
    return with_scalars(owed, latest).select(
        "payment_id", "booking_id", "customer_id", "show_id", "payment_ts", "reason",
        F.col("realized_revenue").cast("double").alias("owed_amount"),
        F.datediff("_latest", F.to_date("payment_ts")).alias("days_held"),
    )


def campaign_audience(spark: SparkSession, feeds_dir: str, month: str = "2026-06-01") -> DataFrame:
    """Whom to invite to each movie that opens in ``month``: people who paid for its genre and language before.

    A person may hold several accounts.  One refusal of marketing covers all of them, and
    the invitation goes to the smallest account that agreed.
    """
    c = conformed(spark, feeds_dir)
    opens = F.lit(month).cast("date")
    movies = c.movies.where(F.trunc("release_date", "month") == opens).select("movie_id", "genre", "language")
    person = customer_identity_clusters(spark, c).select("customer_id", F.col("cluster_id").alias("person"))
    accounts = person.join(c.customers.select("customer_id", "marketing_opt_in"), "customer_id")
    invited = accounts.groupBy("person").agg(
        F.min(F.when(F.col("marketing_opt_in"), F.col("customer_id"))).alias("invited"), F.count_if(~F.col("marketing_opt_in")).alias("refusals")
    )
    invited = invited.where("invited is not null and refusals = 0").drop("refusals")
    seen = c.bookings.where(paid() & (F.col("booking_date") < opens)).select("customer_id", "booking_id", "booking_date", "genre", "language")
    # One row per booking first: a booking paid twice counts once, and a busy account is spread over its bookings.
    seen = seen.join(movies.select("genre", "language").distinct(), ["genre", "language"]).groupBy("customer_id", "booking_id", "genre", "language")
    tastes = seen.agg(F.max("booking_date").alias("booking_date")).join(person, "customer_id").groupBy("person", "genre", "language")
    tastes = tastes.agg(F.count("*").alias("paid_bookings"), F.max("booking_date").alias("last_booking_date"))
    return tastes.join(invited, "person").join(movies, ["genre", "language"]).select(
        "movie_id", F.col("invited").alias("customer_id"), "paid_bookings", "last_booking_date"
    )
