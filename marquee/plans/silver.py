"""Silver datasets: one validated current record per key, joined and enriched.

Every dataset follows the same order: choose the current version per key
(ordered by the parsed ``updated_at``), parse its text fields, join, derive,
then apply the drop rules.  Rules run
after the version choice on purpose: when the newest version of a key is
invalid the key disappears, an older valid version never stands in for it.

Functions take DataFrames and return DataFrames, so the same code serves the
batch jobs over feed tables, the refresh over stored bronze tables and tests.
``ledger`` (optional) records the per-rule counts while the result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import derivations as d
from marquee.functions.parsing import parse_date, parse_timestamp
from marquee.operators.quality import QualityLedger, expect_all_or_drop
from marquee.operators.versions import latest_per_key
from marquee.schemas import SILVER_RULES

THEATER_COLUMNS = [
    "theater_id", "theater_name", "city", "state", "screens_count", "seat_capacity",
    "avg_seats_per_screen", "opened_on", "theater_is_active", "city_segment", "updated_at",
]
MOVIE_COLUMNS = [
    "movie_id", "title", "genre", "language", "duration_mins", "certification", "release_date",
    "imdb_rating", "movie_format", "distributor", "content_segment", "release_window", "updated_at",
]
CUSTOMER_COLUMNS = [
    "customer_id", "full_name", "email", "phone", "city", "state", "loyalty_tier",
    "marketing_opt_in", "signup_ts", "birth_year", "customer_age", "age_band", "tenure_days",
    "updated_at",
]
PAYMENT_COLUMNS = [
    "payment_id", "booking_id", "payment_ts", "payment_date", "payment_method", "gateway_name",
    "payment_status", "payment_reference", "transaction_amount", "refund_amount",
    "gateway_latency_ms", "retry_count", "is_successful_payment", "is_failed_payment",
    "is_refunded_payment", "net_collected_amount", "updated_at",
]
SHOW_COLUMNS = [
    "show_id", "show_date", "show_start_ts", "show_end_ts", "show_status", "show_format",
    "show_language", "base_price", "available_seats", "theater_id", "theater_name", "city",
    "state", "city_segment", "screens_count", "screen_id", "seat_capacity",
    "avg_seats_per_screen", "movie_id", "title", "genre", "language", "duration_mins",
    "certification", "content_segment", "is_weekend_show", "day_part",
    "scheduled_duration_mins", "updated_at",
]
BOOKING_COLUMNS = [
    "booking_id", "customer_id", "show_id", "theater_id", "movie_id", "booked_at",
    "booking_date", "booking_status", "booking_channel", "coupon_code", "tickets_count",
    "gross_amount", "discount_amount", "convenience_fee", "net_amount", "payment_id",
    "payment_ts", "payment_method", "gateway_name", "payment_status", "transaction_amount",
    "refund_amount", "gateway_latency_ms", "retry_count", "net_collected_amount", "show_date",
    "show_start_ts", "show_end_ts", "show_status", "show_format", "day_part", "base_price",
    "show_capacity", "theater_name", "city", "state", "city_segment", "movie_title", "genre",
    "language", "content_segment", "loyalty_tier", "age_band", "is_successful_booking",
    "effective_refund_amount", "realized_revenue", "occupancy_pct_per_booking", "updated_at",
]


def _current(bronze: DataFrame, key: str, parse: dict) -> DataFrame:
    """Current version per key (chosen on the delivered rows), then its text fields parsed."""
    return latest_per_key(bronze, key).withColumns(parse)


def _validate(df: DataFrame, dataset: str, ledger: QualityLedger | None) -> DataFrame:
    rules = SILVER_RULES[dataset]
    if ledger is None:
        return expect_all_or_drop(df, rules)
    return ledger.expect_all_or_drop(df, dataset, rules)


def theaters_candidates(bronze: DataFrame) -> DataFrame:
    """Current theater versions with derived columns, before the drop rules."""
    cur = _current(
        bronze,
        "theater_id",
        {"opened_on": parse_date("opened_on"), "updated_at": parse_timestamp("updated_at")},
    )
    return cur.select(
        "theater_id", "theater_name", "city", "state", "screens_count", "seat_capacity",
        d.seats_per_screen(F.col("seat_capacity"), F.col("screens_count")).alias("avg_seats_per_screen"),
        "opened_on",
        F.col("is_active").alias("theater_is_active"),
        d.city_segment(F.col("city")).alias("city_segment"),
        "updated_at",
        "source_file",
    )


def silver_theaters(bronze: DataFrame, ledger: QualityLedger | None = None) -> DataFrame:
    return _validate(theaters_candidates(bronze), "silver_theaters", ledger).select(*THEATER_COLUMNS)


def movies_candidates(bronze: DataFrame) -> DataFrame:
    cur = _current(
        bronze,
        "movie_id",
        {"release_date": parse_date("release_date"), "updated_at": parse_timestamp("updated_at")},
    )
    return cur.select(
        "movie_id", "title", "genre", "language", "duration_mins", "certification", "release_date",
        "imdb_rating", "movie_format", "distributor",
        d.content_segment(F.col("imdb_rating")).alias("content_segment"),
        d.release_window(F.col("release_date"), F.col("updated_at")).alias("release_window"),
        "updated_at",
        "source_file",
    )


def silver_movies(bronze: DataFrame, ledger: QualityLedger | None = None) -> DataFrame:
    return _validate(movies_candidates(bronze), "silver_movies", ledger).select(*MOVIE_COLUMNS)


def customers_candidates(bronze: DataFrame) -> DataFrame:
    cur = _current(
        bronze,
        "customer_id",
        {"signup_ts": parse_timestamp("signup_ts"), "updated_at": parse_timestamp("updated_at")},
    )
    age = d.customer_age(F.col("updated_at"), F.col("birth_year"))
    return cur.select(
        "customer_id", "full_name",
        F.lower(F.col("email")).alias("email"),
        "phone", "city", "state", "loyalty_tier", "marketing_opt_in", "signup_ts", "birth_year",
        age.alias("customer_age"),
        d.age_band(age).alias("age_band"),
        d.tenure_days(F.col("signup_ts"), F.col("updated_at")).alias("tenure_days"),
        "updated_at",
        "source_file",
    )


def silver_customers(bronze: DataFrame, ledger: QualityLedger | None = None) -> DataFrame:
    return _validate(customers_candidates(bronze), "silver_customers", ledger).select(*CUSTOMER_COLUMNS)


def payments_candidates(bronze: DataFrame) -> DataFrame:
    cur = _current(
        bronze,
        "payment_id",
        {"payment_ts": parse_timestamp("payment_ts"), "updated_at": parse_timestamp("updated_at")},
    )
    st = F.col("payment_status")
    return cur.select(
        "payment_id", "booking_id", "payment_ts",
        F.to_date("payment_ts").alias("payment_date"),
        "payment_method", "gateway_name", "payment_status", "payment_reference",
        "transaction_amount", "refund_amount", "gateway_latency_ms", "retry_count",
        d.status_flag(st, "SUCCESS").alias("is_successful_payment"),
        d.status_flag(st, "FAILED").alias("is_failed_payment"),
        d.status_flag(st, "REFUNDED").alias("is_refunded_payment"),
        d.net_collected(st, F.col("transaction_amount"), F.col("refund_amount")).alias("net_collected_amount"),
        "updated_at",
        "source_file",
    )


def silver_payments(bronze: DataFrame, ledger: QualityLedger | None = None) -> DataFrame:
    return _validate(payments_candidates(bronze), "silver_payments", ledger).select(*PAYMENT_COLUMNS)


def shows_candidates(bronze: DataFrame, theaters: DataFrame, movies: DataFrame) -> DataFrame:
    """Current shows inner-joined to current theaters and movies, before the drop rules.

    The two dimensions are small and fixed in size; the planner broadcasts
    them when their measured size is under the broadcast threshold and uses a
    sort-merge join otherwise.
    """
    cur = _current(
        bronze,
        "show_id",
        {
            "show_date": parse_date("show_date"),
            "show_start_ts": parse_timestamp("show_start_ts"),
            "show_end_ts": parse_timestamp("show_end_ts"),
            "updated_at": parse_timestamp("updated_at"),
        },
    ).alias("s")
    t = theaters.select(
        "theater_id", "theater_name", "city", "state", "city_segment", "screens_count",
        "seat_capacity", "avg_seats_per_screen",
    ).alias("t")
    m = movies.select(
        "movie_id", "title", "genre", "language", "duration_mins", "certification", "content_segment"
    ).alias("m")
    j = cur.join(t, F.col("s.theater_id") == F.col("t.theater_id"), "inner").join(
        m, F.col("s.movie_id") == F.col("m.movie_id"), "inner"
    )
    return j.select(
        "s.show_id", "s.show_date", "s.show_start_ts", "s.show_end_ts", "s.show_status",
        "s.show_format", "s.show_language", "s.base_price", "s.available_seats",
        F.col("s.theater_id").alias("theater_id"),
        "t.theater_name", "t.city", "t.state", "t.city_segment", "t.screens_count",
        "s.screen_id", "t.seat_capacity", "t.avg_seats_per_screen",
        F.col("s.movie_id").alias("movie_id"),
        "m.title", "m.genre", "m.language", "m.duration_mins", "m.certification", "m.content_segment",
        d.is_weekend(F.col("s.show_date")).alias("is_weekend_show"),
        d.day_part(F.col("s.show_start_ts")).alias("day_part"),
        d.scheduled_minutes(F.col("s.show_start_ts"), F.col("s.show_end_ts")).alias("scheduled_duration_mins"),
        F.col("s.updated_at").alias("updated_at"),
        F.col("s.source_file").alias("source_file"),
    )


def silver_shows(
    bronze: DataFrame, theaters: DataFrame, movies: DataFrame, ledger: QualityLedger | None = None
) -> DataFrame:
    return _validate(shows_candidates(bronze, theaters, movies), "silver_shows", ledger).select(*SHOW_COLUMNS)


def bookings_candidates(
    bronze: DataFrame, payments: DataFrame, shows: DataFrame, customers: DataFrame
) -> DataFrame:
    """Current bookings with their payments, shows and customers, before the drop rules.

    The version choice already partitioned bookings by ``booking_id``, and there the wide
    rows stay: only ids travel to the customers and shows and come back with what
    was looked up.  The payment join fans out (two payments give two rows), the show join
    drops orphans, the customer join keeps unknown customers with NULL attributes.
    A bulk account holding a large share of bookings makes the customer join
    skewed; adaptive execution splits that partition.
    """
    b = _current(
        bronze,
        "booking_id",
        {"booked_at": parse_timestamp("booked_at"), "updated_at": parse_timestamp("updated_at")},
    ).alias("b")
    p = payments.select(
        "booking_id", "payment_id", "payment_ts", "payment_method", "gateway_name", "payment_status",
        "transaction_amount", "refund_amount", "gateway_latency_ms", "retry_count",
        "net_collected_amount",
    ).alias("p")
    s = shows.select(
        "show_id", "show_date", "show_start_ts", "show_end_ts", "show_status", "show_format",
        "day_part", "base_price", "available_seats", "theater_name", "city", "state",
        "city_segment", "title", "genre", "language", "content_segment",
    ).alias("s")
    c = customers.select("customer_id", "loyalty_tier", "age_band").alias("c")
    ids = b.select(F.col("booking_id").alias("_booking_id"), F.col("customer_id").alias("_customer_id"), F.col("show_id").alias("_show_id"))
    found = (
        ids.join(c, F.col("_customer_id") == F.col("c.customer_id"), "left")
        .join(s, F.col("_show_id") == F.col("s.show_id"), "inner")
        .select("_booking_id", "c.loyalty_tier", "c.age_band", *[f"s.{name}" for name in s.columns if name != "show_id"])
        .alias("f")
    )
    j = b.join(p, F.col("b.booking_id") == F.col("p.booking_id"), "left").join(found, F.col("b.booking_id") == F.col("f._booking_id"), "inner")
    pst = F.col("p.payment_status")
    return j.select(
        F.col("b.booking_id").alias("booking_id"),
        F.col("b.customer_id").alias("customer_id"),
        F.col("b.show_id").alias("show_id"),
        "b.theater_id", "b.movie_id", "b.booked_at",
        F.to_date("b.booked_at").alias("booking_date"),
        "b.booking_status", "b.booking_channel", "b.coupon_code", "b.tickets_count",
        "b.gross_amount", "b.discount_amount", "b.convenience_fee", "b.net_amount",
        "p.payment_id", "p.payment_ts", "p.payment_method", "p.gateway_name", "p.payment_status",
        "p.transaction_amount", "p.refund_amount", "p.gateway_latency_ms", "p.retry_count",
        "p.net_collected_amount",
        "f.show_date", "f.show_start_ts", "f.show_end_ts", "f.show_status", "f.show_format",
        "f.day_part", "f.base_price",
        F.col("f.available_seats").alias("show_capacity"),
        "f.theater_name", "f.city", "f.state", "f.city_segment",
        F.col("f.title").alias("movie_title"),
        "f.genre", "f.language", "f.content_segment",
        "f.loyalty_tier", "f.age_band",
        d.successful_booking(F.col("b.booking_status"), pst).alias("is_successful_booking"),
        d.effective_refund(pst, F.col("p.refund_amount")).alias("effective_refund_amount"),
        d.realized_revenue(pst, F.col("p.transaction_amount"), F.col("p.refund_amount")).alias("realized_revenue"),
        d.occupancy_share(F.col("b.tickets_count"), F.col("f.available_seats")).alias("occupancy_pct_per_booking"),
        F.col("b.updated_at").alias("updated_at"),
        F.col("b.source_file").alias("source_file"),
    )


def silver_bookings(
    bronze: DataFrame,
    payments: DataFrame,
    shows: DataFrame,
    customers: DataFrame,
    ledger: QualityLedger | None = None,
) -> DataFrame:
    cand = bookings_candidates(bronze, payments, shows, customers)
    return _validate(cand, "silver_bookings", ledger).select(*BOOKING_COLUMNS)


def current_bookings_as_delivered(bronze: DataFrame) -> DataFrame:
    """Current version of every booking with its feed text verbatim (no rule, no join)."""
    cur = latest_per_key(bronze, "booking_id")
    return cur.select(
        "booking_id", "customer_id", "show_id", "booked_at", "tickets_count", "net_amount",
        "booking_status", "booking_channel", "updated_at", "source_file", "landed_at",
    )
