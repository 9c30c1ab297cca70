"""Gold datasets: KPI tables at a fixed grain over the silver fact and shows.

*Paid* means ``is_successful_booking = 1``.  Sums run over silver rows, so a
booking with two payments counts its gross, discount and rows twice, while
distinct counts are unaffected.  Money sums are exact decimals rounded half
up at the end; ratios divide the unrounded sums.

All aggregations are ``groupBy().agg()`` with partial aggregation before the
shuffle; occupancy tables total bookings per show first and join the totals
to every show, so capacity is counted once per show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.money import MONEY, exact_mean, money_sum, pct, ratio, to_money


def paid() -> F.Column:
    return F.col("is_successful_booking") == 1


def _when_paid(c: str):
    return F.when(paid(), F.col(c)).otherwise(F.lit(0))


def _count_when(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def gold_revenue_daily(bookings: DataFrame) -> DataFrame:
    keys = ["booking_date", "city", "state", "city_segment", "genre", "language", "booking_channel"]
    agg = bookings.groupBy(*keys).agg(
        F.count_distinct("booking_id").alias("bookings_count"),
        F.sum(_when_paid("tickets_count")).cast("bigint").alias("tickets_sold"),
        F.sum(F.when(F.col("booking_status") == "CONFIRMED", F.col("gross_amount").cast(MONEY)).otherwise(
            F.lit(0).cast(MONEY))).alias("_gross"),
        F.sum(F.when(paid(), F.col("convenience_fee").cast(MONEY)).otherwise(F.lit(0).cast(MONEY))).alias("_fee"),
        money_sum("discount_amount").alias("_discount"),
        money_sum("effective_refund_amount").alias("_refund"),
        money_sum("realized_revenue").alias("_revenue"),
        F.sum("is_successful_booking").cast("bigint").alias("successful_bookings"),
        _count_when(F.col("booking_status") == "CANCELLED").alias("cancelled_bookings"),
    )
    return agg.select(
        *keys,
        "bookings_count",
        "tickets_sold",
        to_money("_gross").alias("gross_booking_value"),
        to_money("_fee").alias("convenience_fee_revenue"),
        to_money("_discount").alias("discount_burn"),
        to_money("_refund").alias("refund_amount"),
        to_money("_revenue").alias("realized_revenue"),
        "successful_bookings",
        "cancelled_bookings",
        ratio("_revenue", "successful_bookings").alias("avg_order_value"),
    )


def gold_payment_performance_daily(bookings: DataFrame) -> DataFrame:
    keys = ["payment_date", "gateway_name", "payment_method", "booking_channel", "city_segment"]
    st = F.col("payment_status")
    agg = (
        bookings.filter(F.col("payment_id").isNotNull())
        .withColumn("payment_date", F.to_date("payment_ts"))
        .groupBy(*keys)
        .agg(
            F.count_distinct("payment_id").alias("payment_attempts"),
            F.sum("is_successful_booking").cast("bigint").alias("successful_payments"),
            _count_when(st == "FAILED").alias("failed_payments"),
            _count_when(st == "PENDING").alias("pending_payments"),
            _count_when(st == "REFUNDED").alias("refunded_payments"),
            exact_mean("gateway_latency_ms").alias("avg_gateway_latency_ms"),
            exact_mean("retry_count").alias("avg_retry_count"),
            money_sum("transaction_amount").alias("_amount"),
            money_sum("effective_refund_amount").alias("_refund"),
            money_sum("realized_revenue").alias("_revenue"),
        )
    )
    return agg.select(
        *keys,
        "payment_attempts",
        "successful_payments",
        "failed_payments",
        "pending_payments",
        "refunded_payments",
        pct("successful_payments", "payment_attempts").alias("payment_success_rate_pct"),
        "avg_gateway_latency_ms",
        "avg_retry_count",
        to_money("_amount").alias("transaction_amount"),
        to_money("_refund").alias("refund_amount"),
        to_money("_revenue").alias("net_collected_revenue"),
    )


def per_show_totals(bookings: DataFrame) -> DataFrame:
    """Paid seats, paid bookings, realized revenue and refunds per show (exact decimals)."""
    return bookings.groupBy("show_id").agg(
        F.sum(_when_paid("tickets_count")).cast("bigint").alias("booked_seats"),
        F.count_distinct(F.when(paid(), F.col("booking_id"))).alias("paid_bookings"),
        money_sum("realized_revenue").alias("realized_revenue"),
        money_sum("effective_refund_amount").alias("refund_amount"),
    )


def shows_with_totals(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every silver show with its booking totals; shows without bookings get zeros."""
    totals = per_show_totals(bookings)
    zero = F.lit(0).cast(MONEY)
    return shows.join(totals, "show_id", "left").select(
        *[F.col(c) for c in shows.columns],
        F.coalesce("booked_seats", F.lit(0).cast("bigint")).alias("booked_seats"),
        F.coalesce("paid_bookings", F.lit(0).cast("bigint")).alias("paid_bookings"),
        F.coalesce("realized_revenue", zero).alias("realized_revenue"),
        F.coalesce("refund_amount", zero).alias("refund_amount"),
    )


def gold_occupancy_daily(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    keys = ["show_date", "theater_id", "theater_name", "city", "state", "movie_id", "movie_title",
            "genre", "language", "day_part"]
    s = shows_with_totals(shows, bookings).withColumnRenamed("title", "movie_title")
    agg = s.groupBy(*keys).agg(
        # show_id is unique among silver shows, so a plain count is the distinct count.
        F.count("show_id").alias("shows_scheduled"),
        _count_when(F.col("show_status") == "CANCELLED").alias("shows_cancelled"),
        F.sum("available_seats").cast("bigint").alias("total_capacity"),
        F.sum("booked_seats").cast("bigint").alias("booked_seats"),
        F.sum("paid_bookings").cast("bigint").alias("paid_bookings"),
        F.sum("realized_revenue").alias("_revenue"),
    )
    return agg.select(
        *keys,
        "shows_scheduled",
        "shows_cancelled",
        "total_capacity",
        "booked_seats",
        "paid_bookings",
        pct("booked_seats", "total_capacity").alias("occupancy_pct"),
        ratio("_revenue", "booked_seats").alias("revenue_per_attendee"),
        to_money("_revenue").alias("realized_revenue"),
    )


def gold_operational_health_daily(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    keys = ["show_date", "theater_id", "theater_name", "city", "state", "city_segment"]
    s = shows_with_totals(shows, bookings).withColumn(
        "_show_occupancy",
        F.round(
            F.col("booked_seats").cast("decimal(30,6)") * F.lit(100)
            / F.greatest(F.col("available_seats").cast("decimal(20,0)"), F.lit(1).cast("decimal(20,0)")),
            2,
        ),
    )
    agg = s.groupBy(*keys).agg(
        F.count("show_id").alias("total_shows"),
        _count_when(F.col("show_status") == "CANCELLED").alias("cancelled_shows"),
        _count_when(F.col("paid_bookings") == 0).alias("shows_without_bookings"),
        F.sum("available_seats").cast("bigint").alias("total_capacity"),
        F.sum("booked_seats").cast("bigint").alias("booked_seats"),
        F.sum("_show_occupancy").alias("_occ_sum"),
        F.count("_show_occupancy").alias("_occ_n"),
        F.sum("realized_revenue").alias("_revenue"),
        F.sum("refund_amount").alias("_refund"),
    )
    return agg.select(
        *keys,
        "total_shows",
        "cancelled_shows",
        "shows_without_bookings",
        "total_capacity",
        "booked_seats",
        pct("booked_seats", "total_capacity").alias("occupancy_pct"),
        pct("cancelled_shows", "total_shows").alias("show_cancellation_rate_pct"),
        F.round(F.col("_occ_sum") / F.col("_occ_n").cast("decimal(20,0)"), 2).cast("double").alias(
            "avg_show_occupancy_pct"
        ),
        to_money("_revenue").alias("realized_revenue"),
        to_money("_refund").alias("refund_amount"),
    )


def gold_executive_kpis(bookings: DataFrame, shows: DataFrame) -> DataFrame:
    """One-row network snapshot in a single aggregate over bookings and shows together.

    Booking rows and show rows are stacked with ``unionByName`` (each side
    NULL in the other's columns) so one global aggregate computes both halves;
    no join is needed to put the two halves side by side.  Empty input still
    gives one row: NULL sums and zero distinct counts.
    """
    b = bookings.select(
        F.lit(True).alias("_is_booking"),
        "booking_date", "booking_id", "customer_id", "tickets_count", "is_successful_booking",
        "realized_revenue", "effective_refund_amount", "payment_id", "payment_status",
        "gateway_latency_ms", "retry_count",
    )
    s = shows.select(
        F.lit(False).alias("_is_booking"),
        F.col("theater_id").alias("_show_theater"),
        F.col("show_id").alias("_show_id"),
        F.col("show_status").alias("_show_status"),
        F.col("available_seats").alias("_seats"),
    )
    u = b.unionByName(s, allowMissingColumns=True)
    is_b = F.col("_is_booking")
    is_s = ~F.col("_is_booking")
    has_payment = is_b & F.col("payment_id").isNotNull()
    agg = u.agg(
        F.max("booking_date").alias("latest_booking_date"),
        F.count_distinct("booking_id").alias("total_bookings"),
        F.sum(F.when(is_b, F.when(paid(), F.col("tickets_count")).otherwise(F.lit(0)))).cast("bigint").alias(
            "tickets_sold"
        ),
        money_sum("realized_revenue").alias("_revenue"),
        money_sum("effective_refund_amount").alias("_refund"),
        F.count_distinct(F.when(is_b & paid(), F.col("customer_id"))).alias("active_customers"),
        F.count_distinct("_show_theater").alias("active_theaters"),
        # show_id is unique among silver shows: counting rows counts distinct shows.
        F.count("_show_id").alias("total_shows"),
        F.sum(F.when(is_s, F.when(F.col("_show_status") == "CANCELLED", F.lit(1)).otherwise(F.lit(0)))).cast(
            "bigint"
        ).alias("cancelled_shows"),
        F.sum("_seats").alias("_seats"),
        F.count_if(has_payment & (F.col("payment_status") == "FAILED")).alias("_failed"),
        F.count_if(has_payment).alias("_attempts"),
        exact_mean(F.when(has_payment, F.col("gateway_latency_ms"))).alias("avg_gateway_latency_ms"),
        exact_mean(F.when(has_payment, F.col("retry_count"))).alias("avg_retry_count"),
    )
    return agg.select(
        "latest_booking_date",
        "total_bookings",
        "tickets_sold",
        to_money("_revenue").alias("realized_revenue"),
        to_money("_refund").alias("refund_amount"),
        "active_customers",
        "active_theaters",
        F.col("total_shows").cast("bigint").alias("total_shows"),
        "cancelled_shows",
        pct("tickets_sold", "_seats").alias("network_occupancy_pct"),
        pct("cancelled_shows", "total_shows").alias("show_cancellation_rate_pct"),
        ratio("total_bookings", "active_customers").alias("bookings_per_active_customer"),
        pct("_failed", "_attempts").alias("payment_failure_rate_pct"),
        "avg_gateway_latency_ms",
        "avg_retry_count",
    )


def gold_tables(shows: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    return {
        "gold_revenue_daily": gold_revenue_daily(bookings),
        "gold_payment_performance_daily": gold_payment_performance_daily(bookings),
        "gold_occupancy_daily": gold_occupancy_daily(shows, bookings),
        "gold_operational_health_daily": gold_operational_health_daily(shows, bookings),
        "gold_executive_kpis": gold_executive_kpis(bookings, shows),
    }
