"""Declared landing schemas, keys and drop rules of the six ticketing feeds.

Every feed row carries ``source_file`` (the landing file it arrived in, a path
relative to the landing root) and ``landed_at`` (when that file arrived).
Date and time fields stay text until the silver layer parses them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()

LINEAGE_FIELDS = ["source_file", "landed_at"]


@dataclass(frozen=True)
class Rule:
    """A named data-quality predicate in Spark SQL; NULL counts as a violation."""

    name: str
    predicate: str


@dataclass(frozen=True)
class FeedSpec:
    entity: str  # landing folder name, e.g. "bookings"
    feed: str  # feed table name, e.g. "booking_feed"
    key: str
    fields: list[tuple[str, object]]
    bronze_rules: list[Rule]
    date_columns: list[str] = field(default_factory=list)
    time_columns: list[str] = field(default_factory=list)

    @property
    def bronze_dataset(self) -> str:
        return f"bronze_{self.entity}"

    def payload_schema(self) -> StructType:
        """Schema of one landing JSON record (no lineage fields)."""
        return StructType([StructField(n, t, True) for n, t in self.fields])

    def feed_schema(self) -> StructType:
        return StructType(
            self.payload_schema().fields
            + [StructField("source_file", S, True), StructField("landed_at", TimestampType(), True)]
        )

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]


def _present(col: str) -> str:
    return f"{col} IS NOT NULL"


THEATERS = FeedSpec(
    "theaters",
    "theater_feed",
    "theater_id",
    [
        ("theater_id", S),
        ("theater_name", S),
        ("city", S),
        ("state", S),
        ("screens_count", L),
        ("seat_capacity", L),
        ("opened_on", S),
        ("is_active", B),
        ("updated_at", S),
    ],
    [Rule("theater_id_present", _present("theater_id")), Rule("theater_name_present", _present("theater_name"))],
    date_columns=["opened_on"],
    time_columns=["updated_at"],
)

MOVIES = FeedSpec(
    "movies",
    "movie_feed",
    "movie_id",
    [
        ("movie_id", S),
        ("title", S),
        ("genre", S),
        ("language", S),
        ("duration_mins", L),
        ("certification", S),
        ("release_date", S),
        ("imdb_rating", D),
        ("movie_format", S),
        ("distributor", S),
        ("updated_at", S),
    ],
    [Rule("movie_id_present", _present("movie_id")), Rule("title_present", _present("title"))],
    date_columns=["release_date"],
    time_columns=["updated_at"],
)

CUSTOMERS = FeedSpec(
    "customers",
    "customer_feed",
    "customer_id",
    [
        ("customer_id", S),
        ("full_name", S),
        ("email", S),
        ("phone", S),
        ("city", S),
        ("state", S),
        ("loyalty_tier", S),
        ("marketing_opt_in", B),
        ("signup_ts", S),
        ("birth_year", L),
        ("updated_at", S),
    ],
    [Rule("customer_id_present", _present("customer_id")), Rule("email_present", _present("email"))],
    time_columns=["signup_ts", "updated_at"],
)

SHOWS = FeedSpec(
    "shows",
    "show_feed",
    "show_id",
    [
        ("show_id", S),
        ("theater_id", S),
        ("screen_id", S),
        ("movie_id", S),
        ("show_date", S),
        ("show_start_ts", S),
        ("show_end_ts", S),
        ("show_format", S),
        ("show_language", S),
        ("base_price", D),
        ("available_seats", L),
        ("show_status", S),
        ("updated_at", S),
    ],
    [Rule("show_id_present", _present("show_id")), Rule("show_start_present", _present("show_start_ts"))],
    date_columns=["show_date"],
    time_columns=["show_start_ts", "show_end_ts", "updated_at"],
)

BOOKINGS = FeedSpec(
    "bookings",
    "booking_feed",
    "booking_id",
    [
        ("booking_id", S),
        ("customer_id", S),
        ("show_id", S),
        ("theater_id", S),
        ("movie_id", S),
        ("booked_at", S),
        ("tickets_count", L),
        ("gross_amount", D),
        ("discount_amount", D),
        ("convenience_fee", D),
        ("net_amount", D),
        ("booking_status", S),
        ("booking_channel", S),
        ("coupon_code", S),
        ("customer_city", S),
        ("movie_genre", S),
        ("updated_at", S),
        ("referral_code", S),
    ],
    [Rule("booking_id_present", _present("booking_id")), Rule("show_id_present", _present("show_id"))],
    time_columns=["booked_at", "updated_at"],
)

PAYMENTS = FeedSpec(
    "payments",
    "payment_feed",
    "payment_id",
    [
        ("payment_id", S),
        ("booking_id", S),
        ("payment_ts", S),
        ("payment_method", S),
        ("gateway_name", S),
        ("payment_status", S),
        ("transaction_amount", D),
        ("refund_amount", D),
        ("gateway_latency_ms", L),
        ("retry_count", L),
        ("payment_reference", S),
        ("updated_at", S),
        ("chargeback_reason", S),
    ],
    [Rule("payment_id_present", _present("payment_id")), Rule("booking_id_present", _present("booking_id"))],
    time_columns=["payment_ts", "updated_at"],
)

FEEDS: list[FeedSpec] = [THEATERS, MOVIES, CUSTOMERS, SHOWS, BOOKINGS, PAYMENTS]
BY_ENTITY = {f.entity: f for f in FEEDS}
BY_FEED = {f.feed: f for f in FEEDS}

# Silver drop rules, in declaration order, per dataset.
SILVER_RULES: dict[str, list[Rule]] = {
    "silver_theaters": [
        Rule("valid_theater_key", "theater_id IS NOT NULL"),
        Rule("valid_screens_count", "screens_count > 0"),
        Rule("valid_seat_capacity", "seat_capacity > 0"),
        Rule("valid_opened_on", "opened_on IS NOT NULL"),
    ],
    "silver_movies": [
        Rule("valid_movie_key", "movie_id IS NOT NULL"),
        Rule("valid_duration", "duration_mins BETWEEN 60 AND 300"),
        Rule("valid_rating", "imdb_rating BETWEEN 0 AND 10"),
        Rule("valid_release_date", "release_date IS NOT NULL"),
    ],
    "silver_customers": [
        Rule("valid_customer_key", "customer_id IS NOT NULL"),
        Rule("valid_email_shape", "email LIKE '%@%'"),
        Rule("valid_phone_shape", "length(phone) >= 10"),
        Rule("valid_signup_ts", "signup_ts IS NOT NULL"),
    ],
    "silver_payments": [
        Rule("valid_payment_key", "payment_id IS NOT NULL"),
        Rule("valid_booking_reference", "booking_id IS NOT NULL"),
        Rule("valid_payment_ts", "payment_ts IS NOT NULL"),
        Rule("valid_transaction_amount", "transaction_amount >= 0"),
    ],
    "silver_shows": [
        Rule("valid_show_key", "show_id IS NOT NULL"),
        Rule("valid_show_date", "show_date IS NOT NULL"),
        Rule("valid_show_window", "show_end_ts > show_start_ts"),
        Rule("valid_available_seats", "available_seats > 0"),
    ],
    "silver_bookings": [
        Rule("valid_booking_key", "booking_id IS NOT NULL"),
        Rule("valid_customer_reference", "customer_id IS NOT NULL"),
        Rule("valid_show_reference", "show_id IS NOT NULL"),
        Rule("valid_tickets_count", "tickets_count BETWEEN 1 AND 10"),
        Rule("valid_net_amount", "net_amount >= 0"),
    ],
}

# Gold warn rules: rows are kept, violations are counted.
GOLD_RULES: dict[str, Rule] = {
    "gold_revenue_daily": Rule("non_negative_realized_revenue", "realized_revenue >= 0"),
    "gold_payment_performance_daily": Rule("valid_attempt_count", "payment_attempts >= successful_payments"),
    "gold_occupancy_daily": Rule("valid_capacity", "total_capacity >= booked_seats"),
    "gold_operational_health_daily": Rule("valid_show_volume", "total_shows >= cancelled_shows"),
    "gold_executive_kpis": Rule("positive_ticket_volume", "tickets_sold >= 0"),
}

SILVER_KEYS = {
    "silver_theaters": "theater_id",
    "silver_movies": "movie_id",
    "silver_customers": "customer_id",
    "silver_payments": "payment_id",
    "silver_shows": "show_id",
    "silver_bookings": "booking_id",
}
