"""Business derivations of the conformed tables, each a pure Column expression.

Branches of a banding are tried in the order written; a NULL input falls to
the final ``otherwise`` branch, so every band has an open end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.money import MONEY, WHOLE

# Cities counted as metros; compared exactly (case and spaces matter).
METRO_CITIES = ["Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata"]


def seats_per_screen(seat_capacity: Column, screens_count: Column) -> Column:
    """Seat capacity over screens, rounded half up to 2 places; NULL when screens is 0."""
    den = F.nullif(screens_count.cast(WHOLE), F.lit(0).cast(WHOLE))
    return F.round(seat_capacity.cast("decimal(30,6)") / den, 2).cast("double")


def city_segment(city: Column) -> Column:
    return F.when(city.isin(*METRO_CITIES), F.lit("metro")).otherwise(F.lit("growth_market"))


def content_segment(imdb_rating: Column) -> Column:
    return (
        F.when(imdb_rating >= 8.0, F.lit("high_acclaim"))
        .when(imdb_rating >= 6.5, F.lit("mass_market"))
        .otherwise(F.lit("niche"))
    )


def release_window(release_date: Column, updated_at: Column) -> Column:
    """Days from release to the record's update: <=30 new, <=120 recent, else catalog."""
    d = F.datediff(F.to_date(updated_at), release_date)
    return (
        F.when(d <= 30, F.lit("new_release"))
        .when(d <= 120, F.lit("recent_release"))
        .otherwise(F.lit("catalog_title"))
    )


def customer_age(updated_at: Column, birth_year: Column) -> Column:
    return (F.year(updated_at).cast("bigint") - birth_year).cast("bigint")


def age_band(age: Column) -> Column:
    return (
        F.when(age < 25, F.lit("18_to_24"))
        .when(age < 35, F.lit("25_to_34"))
        .when(age < 45, F.lit("35_to_44"))
        .otherwise(F.lit("45_plus"))
    )


def tenure_days(signup_ts: Column, updated_at: Column) -> Column:
    return F.datediff(F.to_date(updated_at), F.to_date(signup_ts))


def is_weekend(show_date: Column) -> Column:
    """Saturday or Sunday (Spark's dayofweek: Sunday = 1, Saturday = 7)."""
    return F.dayofweek(show_date).isin(1, 7)


def day_part(show_start_ts: Column) -> Column:
    h = F.hour(show_start_ts)
    return (
        F.when(h < 12, F.lit("morning"))
        .when(h < 17, F.lit("afternoon"))
        .when(h < 21, F.lit("prime_time"))
        .otherwise(F.lit("late_night"))
    )


def scheduled_minutes(start: Column, end: Column) -> Column:
    """Whole seconds from start to end divided by 60, truncated."""
    return ((F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(60)).cast("int")


def status_flag(status: Column, code: str) -> Column:
    return F.when(status == F.lit(code), F.lit(1)).otherwise(F.lit(0))


def net_collected(status: Column, amount: Column, refund: Column) -> Column:
    """SUCCESS keeps the amount; REFUNDED keeps amount - refund (NULL refund gives NULL)."""
    return (
        F.when(status == "SUCCESS", amount)
        .when(status == "REFUNDED", (amount.cast(MONEY) - refund.cast(MONEY)).cast("double"))
        .otherwise(F.lit(0.0))
    )


def successful_booking(booking_status: Column, payment_status: Column) -> Column:
    return F.when((booking_status == "CONFIRMED") & (payment_status == "SUCCESS"), F.lit(1)).otherwise(
        F.lit(0)
    )


def effective_refund(payment_status: Column, refund: Column) -> Column:
    return F.when(payment_status == "REFUNDED", refund).otherwise(F.lit(0.0))


def realized_revenue(payment_status: Column, amount: Column, refund: Column) -> Column:
    """Money kept: amount minus refund (NULL refund as 0), floored at 0, for SUCCESS or REFUNDED."""
    kept = amount.cast(MONEY) - F.coalesce(refund.cast(MONEY), F.lit(0).cast(MONEY))
    floored = F.greatest(kept, F.lit(0).cast(MONEY)).cast("double")
    return F.when(payment_status.isin("SUCCESS", "REFUNDED"), floored).otherwise(F.lit(0.0))


def occupancy_share(tickets: Column, seats: Column) -> Column:
    """round(tickets / seats * 100, 2); NULL when seats is 0 or NULL."""
    den = F.nullif(seats.cast(WHOLE), F.lit(0).cast(WHOLE))
    return F.round(tickets.cast("decimal(30,6)") * F.lit(100) / den, 2).cast("double")
