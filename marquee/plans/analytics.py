"""Business analytics over the conformed tables.

Revenue, customer, show and payment views that the KPI tables do not give
directly.  Every job is a DataFrame plan: aggregates run partial-then-final,
windows are partitioned by a bounded key (a show, a city, a customer-day),
and a value needed by every row (a reference date) is a one-row aggregate
joined on a constant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import MONEY, exact_mean, money_sum, pct, pct_plain, ratio, to_money
from marquee.functions.parsing import hours_between, parse_timestamp, whole_minutes_between
from marquee.operators.versions import latest_per_key
from marquee.plans import gold as gd
from marquee.plans.conformed import conformed


def paid() -> F.Column:
    return F.col("is_successful_booking") == 1


def paid_tickets() -> F.Column:
    return F.sum(F.when(paid(), F.col("tickets_count")).otherwise(F.lit(0))).cast("bigint")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is a global aggregate, so its size is fixed at one row
    and it is broadcast on a constant join key.
    """
    k = "_scalar_key"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


def _distinct_bookings(b: DataFrame, *cols: str) -> DataFrame:
    """One row per booking_id with booking-level columns (equal across its payment rows)."""
    return b.groupBy("booking_id").agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])


# --- customers -------------------------------------------------------------------------------


def customer_lifetime_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per booking customer: bookings, paid bookings, tickets, revenue, first and last dates."""
    c = conformed(spark, feeds_dir)
    agg = c.bookings.groupBy("customer_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct(F.when(paid(), F.col("booking_id"))).alias("paid_bookings"),
        paid_tickets().alias("tickets_sold"),
        money_sum("realized_revenue").alias("_revenue"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    known = c.customers.select(F.col("customer_id").alias("_known"))
    return agg.join(known, agg["customer_id"] == known["_known"], "left").select(
        "customer_id",
        "bookings",
        "paid_bookings",
        "tickets_sold",
        to_money("_revenue").alias("realized_revenue"),
        "first_booking_date",
        "last_booking_date",
        F.col("_known").isNotNull().alias("known_customer"),
    )


def customer_rfm_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of paying customers, and a segment."""
    b = conformed(spark, feeds_dir).bookings
    ref = b.agg(F.max("booking_date").alias("_ref_date"))
    per = (
        b.filter(paid())
        .groupBy("customer_id")
        .agg(
            F.max("booking_date").alias("_last"),
            F.count_distinct("booking_id").alias("frequency"),
            money_sum("realized_revenue").alias("_monetary"),
        )
        .filter(F.col("_last").isNotNull())
    )
    s = with_scalars(per, ref).withColumn("recency_days", F.datediff("_ref_date", "_last"))
    r = F.when(F.col("recency_days") <= 30, 3).when(F.col("recency_days") <= 90, 2).otherwise(1)
    f = F.when(F.col("frequency") >= 10, 3).when(F.col("frequency") >= 3, 2).otherwise(1)
    m = F.when(F.col("_monetary") >= 5000, 3).when(F.col("_monetary") >= 1000, 2).otherwise(1)
    s = s.withColumns({"r_score": r, "f_score": f, "m_score": m})
    seg = (
        F.when((F.col("r_score") == 3) & (F.col("f_score") == 3) & (F.col("m_score") == 3), "champion")
        .when((F.col("r_score") == 1) & (F.col("f_score") >= 2), "at_risk")
        .when((F.col("f_score") == 1) & (F.col("r_score") == 3), "new")
        .otherwise("regular")
    )
    return s.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        "frequency",
        to_money("_monetary").alias("monetary"),
        F.col("r_score").cast("int"),
        F.col("f_score").cast("int"),
        F.col("m_score").cast("int"),
        seg.alias("segment"),
    )


def customer_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of each first-paid-month cohort active in each later month."""
    b = conformed(spark, feeds_dir).bookings
    active = (
        b.filter(paid() & F.col("booking_date").isNotNull())
        .select("customer_id", F.trunc("booking_date", "month").alias("month"))
        .distinct()
    )
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (
        active.join(cohort, "customer_id")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return months.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        pct_plain("active_customers", "cohort_size").alias("retention_pct"),
    )


def customer_booking_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each booking's previous booking by the same customer and the minutes since it.

    A bulk account can hold a large share of all bookings, so the ordering is
    split by booking day: windows run per (customer, day), and a small
    per-(customer, day) summary carries the sequence offset and the last
    booking of the previous active day across day boundaries.
    """
    b = _distinct_bookings(conformed(spark, feeds_dir).bookings, "customer_id", "booked_at").filter(
        F.col("booked_at").isNotNull()
    )
    b = b.withColumn("_day", F.to_date("booked_at"))
    w_in = Window.partitionBy("customer_id", "_day").orderBy("booked_at", "booking_id")
    b = b.withColumns(
        {
            "_seq_in": F.row_number().over(w_in),
            "_prev_id_in": F.lag("booking_id").over(w_in),
            "_prev_at_in": F.lag("booked_at").over(w_in),
        }
    )
    days = b.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("booked_at", "booking_id")).alias("_last"),
    )
    w_days = Window.partitionBy("customer_id").orderBy("_day")
    days = days.select(
        "customer_id",
        "_day",
        F.coalesce(
            F.sum("_n").over(w_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(w_days).alias("_prev_day_last"),
    )
    j = b.join(days, ["customer_id", "_day"])
    first_of_day = F.col("_seq_in") == 1
    prev_id = F.when(first_of_day, F.col("_prev_day_last.booking_id")).otherwise(F.col("_prev_id_in"))
    prev_at = F.when(first_of_day, F.col("_prev_day_last.booked_at")).otherwise(F.col("_prev_at_in"))
    return j.select(
        "customer_id",
        "booking_id",
        "booked_at",
        (F.col("_offset") + F.col("_seq_in")).cast("int").alias("booking_seq"),
        prev_id.alias("previous_booking_id"),
        whole_minutes_between(prev_at, F.col("booked_at")).alias("minutes_since_previous"),
    )


TRACKED = ["email", "phone", "city", "loyalty_tier"]


def customer_versions(bronze_customers: DataFrame) -> DataFrame:
    """One version per customer and parsed update time ``_ts``, the one that landed last, with a small-letter email."""
    v = (
        bronze_customers.filter(F.col("customer_id").isNotNull())
        .withColumn("_ts", parse_timestamp("updated_at"))
        .filter(F.col("_ts").isNotNull())
    )
    payload = [c for c in v.columns if not c.startswith("_") and c not in ("landed_at", "source_file")]
    order = [
        F.col("landed_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in payload],
    ]
    return latest_per_key(v, ["customer_id", "_ts"], order).withColumn("email", F.lower("email"))


def customer_history(bronze_customers: DataFrame) -> DataFrame:
    """Type-2 history of tracked customer attributes from every delivered version."""
    v = customer_versions(bronze_customers)
    w = Window.partitionBy("customer_id").orderBy("_ts")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("_ts").over(w).isNull()
    h = v.withColumn("_open", first | changed).filter("_open")
    return h.select(
        "customer_id",
        F.col("_ts").alias("valid_from"),
        F.lead("_ts").over(w).alias("valid_to"),
        *TRACKED,
        F.lead("_ts").over(w).isNull().alias("is_current"),
    )


def pii_masked_customer_export(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current customers without names, with masked email and the phone's last four digits."""
    c = conformed(spark, feeds_dir).customers
    email = F.regexp_replace("email", r"^\s+|\s+$", "")
    masked = F.when(
        F.instr("_email", "@") > 0,
        F.concat(F.substring("_email", 1, 1), F.lit("***"), F.expr("substring(_email, instr(_email, '@'))")),
    )
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), r"[^0-9]", "")
    return c.withColumn("_email", email).select(
        "customer_id",
        masked.alias("email_masked"),
        F.when(F.length(digits) >= 4, F.substring(digits, -4, 4)).alias("phone_last4"),
        "city",
        "state",
        "loyalty_tier",
        "age_band",
        "marketing_opt_in",
    )


def booking_status_transitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Counts and typical hours of each change of booking status across versions."""
    v = (
        conformed(spark, feeds_dir)
        .feed("bookings")
        .filter(F.col("booking_id").isNotNull() & F.col("show_id").isNotNull())
        .distinct()
        .withColumn("_ts", parse_timestamp("updated_at"))
        .filter(F.col("_ts").isNotNull())
    )
    payload = [c for c in v.columns if not c.startswith("_") and c not in ("landed_at", "source_file")]
    w = Window.partitionBy("booking_id").orderBy(
        "_ts", "landed_at", "source_file", *[F.col(c).asc_nulls_first() for c in payload]
    )
    t = v.select(
        "booking_id",
        F.lag("booking_status").over(w).alias("from_status"),
        F.col("booking_status").alias("to_status"),
        F.lag("_ts").over(w).alias("_prev_ts"),
        "_ts",
    ).filter(F.col("_prev_ts").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return t.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct("booking_id").cast("bigint").alias("bookings"),
        F.avg(hours_between("_prev_ts", "_ts")).alias("avg_hours_between"),
    )


# --- revenue over time -----------------------------------------------------------------------


def daily_kpi_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily network KPIs by booking date with running realized revenue.

    The running total is a window over the per-day table, whose size is the
    number of distinct booking dates, not the number of bookings.
    """
    b = conformed(spark, feeds_dir).bookings.filter(F.col("booking_date").isNotNull())
    has_p = F.col("payment_id").isNotNull()
    d = b.groupBy("booking_date").agg(
        F.count_distinct("booking_id").alias("total_bookings"),
        paid_tickets().alias("tickets_sold"),
        money_sum("realized_revenue").alias("_revenue"),
        money_sum("effective_refund_amount").alias("_refund"),
        F.count_distinct(F.when(paid(), F.col("customer_id"))).alias("active_customers"),
        F.count_if(has_p & (F.col("payment_status") == "FAILED")).alias("_failed"),
        F.count_if(has_p).alias("_attempts"),
    )
    w = Window.orderBy("booking_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select(
        "booking_date",
        "total_bookings",
        "tickets_sold",
        to_money("_revenue").alias("realized_revenue"),
        to_money("_refund").alias("refund_amount"),
        "active_customers",
        pct("_failed", "_attempts").alias("payment_failure_rate_pct"),
        to_money(F.sum(F.coalesce("_revenue", F.lit(0).cast(MONEY))).over(w)).alias("cumulative_realized_revenue"),
    )


def running_revenue_month_to_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily realized revenue per city with a month-to-date running total."""
    b = conformed(spark, feeds_dir).bookings.filter(F.col("booking_date").isNotNull())
    d = b.groupBy("city", "booking_date").agg(money_sum("realized_revenue").alias("_rev"))
    w = (
        Window.partitionBy("city", F.trunc("booking_date", "month"))
        .orderBy("booking_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return d.select(
        "city",
        "booking_date",
        to_money("_rev").alias("daily_revenue"),
        to_money(F.sum("_rev").over(w)).alias("mtd_revenue"),
    )


def rolling_7day_revenue_city(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Realized revenue and paid tickets per city over the trailing seven calendar days."""
    b = conformed(spark, feeds_dir).bookings.filter(F.col("booking_date").isNotNull())
    d = b.groupBy("city", "booking_date").agg(
        money_sum("realized_revenue").alias("_rev"),
        F.sum(F.when(paid(), F.col("tickets_count"))).alias("_tix"),
    )
    day = F.datediff("booking_date", F.lit("1970-01-01"))
    w = Window.partitionBy("city").orderBy(day).rangeBetween(-6, 0)
    return d.select(
        "city",
        "booking_date",
        to_money(F.sum("_rev").over(w)).alias("revenue_7d"),
        F.coalesce(F.sum("_tix").over(w), F.lit(0)).cast("bigint").alias("tickets_7d"),
    )


def daily_revenue_by_theater(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b = conformed(spark, feeds_dir).bookings
    return b.groupBy("booking_date", "theater_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct(F.when(paid(), F.col("booking_id"))).alias("paid_bookings"),
        paid_tickets().alias("tickets_sold"),
        to_money(money_sum("realized_revenue")).alias("realized_revenue"),
        to_money(money_sum("effective_refund_amount")).alias("refund_amount"),
    )


def revenue_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue and paid tickets by city, genre and channel with subtotals and a grand total."""
    b = conformed(spark, feeds_dir).bookings
    r = b.rollup("city", "genre", "booking_channel").agg(
        F.grouping_id().alias("_gid"),
        money_sum("realized_revenue").alias("_rev"),
        paid_tickets().alias("tickets_sold"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return r.select(
        "city",
        "genre",
        "booking_channel",
        level.cast("int").alias("rollup_level"),
        to_money("_rev").alias("realized_revenue"),
        "tickets_sold",
    )


CHANNELS = ["app", "mobile_web", "desktop_web", "partner_wallet"]


def channel_mix_pivot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily current bookings per sales channel, one column per channel."""
    b = _distinct_bookings(conformed(spark, feeds_dir).bookings, "booking_date", "booking_channel")
    ch = F.col("booking_channel")
    bucket = F.when(ch.isin(*CHANNELS), ch).otherwise(F.lit("other_channel"))
    p = (
        b.withColumn("_ch", bucket)
        .groupBy("booking_date")
        .pivot("_ch", CHANNELS + ["other_channel"])
        .agg(F.count(F.lit(1)))
        .fillna(0, subset=CHANNELS + ["other_channel"])
    )
    total = sum((F.col(c) for c in CHANNELS + ["other_channel"]), F.lit(0))
    return p.select(
        "booking_date",
        *[F.col(c).cast("bigint").alias(c) for c in CHANNELS + ["other_channel"]],
        total.cast("bigint").alias("total_bookings"),
        pct("partner_wallet", total).alias("partner_share_pct"),
    )


def coupon_effectiveness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per coupon code: bookings, paid bookings, discount given once per booking, revenue."""
    b = conformed(spark, feeds_dir).bookings
    per = b.groupBy("booking_id").agg(
        F.first("coupon_code").alias("coupon_code"),
        F.first(F.col("discount_amount").cast(MONEY)).alias("_disc"),
        F.max(F.col("is_successful_booking")).alias("_paid"),
        money_sum("realized_revenue").alias("_rev"),
    )
    g = per.groupBy("coupon_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum(F.when(F.col("_paid") == 1, 1).otherwise(0)).cast("bigint").alias("paid_bookings"),
        F.sum("_disc").alias("_disc"),
        F.sum("_rev").alias("_rev"),
    )
    return g.select(
        "coupon_code",
        "bookings",
        "paid_bookings",
        to_money("_disc").alias("discount_given"),
        to_money("_rev").alias("realized_revenue"),
        pct("paid_bookings", "bookings").alias("paid_rate_pct"),
    )


def loyalty_tier_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b = conformed(spark, feeds_dir).bookings
    g = b.groupBy("loyalty_tier").agg(
        F.count_distinct(F.when(paid(), F.col("booking_id"))).alias("paid_bookings"),
        paid_tickets().alias("tickets_sold"),
        F.count_distinct(F.when(paid(), F.col("customer_id"))).alias("active_customers"),
        money_sum("realized_revenue").alias("_rev"),
    )
    return g.select(
        "loyalty_tier",
        "paid_bookings",
        "tickets_sold",
        "active_customers",
        to_money("_rev").alias("realized_revenue"),
        ratio("_rev", "active_customers").alias("revenue_per_active_customer"),
    )


def booking_lead_time_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bookings by how far ahead of the show they were made, per city segment."""
    b = conformed(spark, feeds_dir).bookings
    per = (
        b.groupBy("booking_id")
        .agg(
            F.first("booked_at").alias("booked_at"),
            F.first("show_start_ts").alias("show_start_ts"),
            F.first("city_segment").alias("city_segment"),
            F.max("is_successful_booking").alias("_paid"),
        )
        .filter(F.col("booked_at").isNotNull() & F.col("show_start_ts").isNotNull())
    )
    lead = hours_between("booked_at", "show_start_ts")
    bucket = (
        F.when(lead < 0, "after_start")
        .when(lead < 3, "0_3h")
        .when(lead < 24, "3_24h")
        .when(lead < 72, "1_3d")
        .when(lead < 168, "3_7d")
        .otherwise("7d_plus")
    )
    g = per.groupBy("city_segment", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum(F.when(F.col("_paid") == 1, 1).otherwise(0)).cast("bigint").alias("paid_bookings"),
    )
    seg_total = F.sum("bookings").over(Window.partitionBy("city_segment"))
    return g.select("city_segment", "bucket", "bookings", "paid_bookings", pct_plain("bookings", seg_total).alias("share_pct"))


# --- shows and movies ------------------------------------------------------------------------


def show_fill_curve(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Paid tickets per show by days before the show, and the cumulative fill."""
    b = conformed(spark, feeds_dir).bookings.filter(
        paid() & F.col("booking_date").isNotNull() & F.col("show_date").isNotNull()
    )
    g = b.groupBy("show_id", F.datediff("show_date", "booking_date").alias("days_before")).agg(
        F.sum("tickets_count").cast("bigint").alias("tickets"),
        F.first("show_capacity").alias("_cap"),
    )
    w = Window.partitionBy("show_id").orderBy(F.col("days_before").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = F.sum("tickets").over(w)
    return g.select(
        "show_id",
        F.col("days_before").cast("int"),
        "tickets",
        cum.cast("bigint").alias("cumulative_tickets"),
        pct(cum, "_cap").alias("fill_pct"),
    )


def _shows_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    c = conformed(spark, feeds_dir)
    return gd.shows_with_totals(c.shows, c.bookings)


def weekday_daypart_occupancy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    s = _shows_totals(spark, feeds_dir)
    g = s.groupBy((F.weekday("show_date") + 1).cast("int").alias("weekday"), "day_part").agg(
        F.count("show_id").cast("bigint").alias("shows"),
        F.sum("available_seats").cast("bigint").alias("total_capacity"),
        F.sum("booked_seats").cast("bigint").alias("booked_seats"),
    )
    return g.withColumn("occupancy_pct", pct("booked_seats", "total_capacity"))


def movie_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    s = _shows_totals(spark, feeds_dir)
    g = s.groupBy("movie_id").agg(
        F.max("title").alias("title"),
        F.count("show_id").cast("bigint").alias("shows"),
        F.sum(F.when(F.col("show_status") == "CANCELLED", 1).otherwise(0)).cast("bigint").alias("cancelled_shows"),
        F.sum("available_seats").cast("bigint").alias("total_capacity"),
        F.sum("booked_seats").cast("bigint").alias("booked_seats"),
        F.sum("realized_revenue").alias("_rev"),
        F.min("show_date").alias("first_show_date"),
        F.max("show_date").alias("last_show_date"),
    )
    return g.select(
        "movie_id",
        "title",
        "shows",
        "cancelled_shows",
        "total_capacity",
        "booked_seats",
        pct("booked_seats", "total_capacity").alias("occupancy_pct"),
        to_money("_rev").alias("realized_revenue"),
        "first_show_date",
        "last_show_date",
    )


def top_movies_weekly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five highest-earning movies of each week, ties kept."""
    s = _shows_totals(spark, feeds_dir)
    g = s.groupBy(F.date_trunc("week", "show_date").cast("date").alias("week_start"), "movie_id").agg(
        F.max("title").alias("title"),
        F.sum("realized_revenue").alias("_rev"),
    )
    w = Window.partitionBy("week_start").orderBy(F.col("_rev").desc())
    return (
        g.withColumn("movie_rank", F.rank().over(w))
        .filter(F.col("movie_rank") <= 5)
        .select("week_start", F.col("movie_rank").cast("int"), "movie_id", "title", to_money("_rev").alias("realized_revenue"))
    )


def top_theaters_by_occupancy_city(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The three theaters of each city with the highest seat occupancy, ties kept."""
    s = _shows_totals(spark, feeds_dir)
    g = s.groupBy("city", "theater_id").agg(
        F.max("theater_name").alias("theater_name"),
        F.sum("available_seats").cast("bigint").alias("total_capacity"),
        F.sum("booked_seats").cast("bigint").alias("booked_seats"),
    )
    occ = F.col("booked_seats") / F.greatest(F.col("total_capacity"), F.lit(1)) * 100
    w = Window.partitionBy("city").orderBy(occ.desc())
    return (
        g.withColumn("city_rank", F.rank().over(w))
        .filter(F.col("city_rank") <= 3)
        .select(
            "city",
            F.col("city_rank").cast("int"),
            "theater_id",
            "theater_name",
            "total_capacity",
            "booked_seats",
            pct("booked_seats", "total_capacity").alias("occupancy_pct"),
        )
    )


def cancellation_rates_by_theater_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly show and booking cancellation rates per theater of the show."""
    c = conformed(spark, feeds_dir)
    per_show = c.bookings.groupBy("show_id").agg(
        F.count_distinct("booking_id").alias("_b"),
        F.count_distinct(F.when(F.col("booking_status") == "CANCELLED", F.col("booking_id"))).alias("_cb"),
    )
    s = c.shows.join(per_show, "show_id", "left").withColumn("month", F.trunc("show_date", "month"))
    g = s.groupBy("theater_id", "month").agg(
        F.count("show_id").cast("bigint").alias("total_shows"),
        F.sum(F.when(F.col("show_status") == "CANCELLED", 1).otherwise(0)).cast("bigint").alias("cancelled_shows"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("bigint").alias("cancelled_bookings"),
    )
    return g.select(
        "theater_id",
        "month",
        "total_shows",
        "cancelled_shows",
        "bookings",
        "cancelled_bookings",
        pct("cancelled_shows", "total_shows").alias("show_cancellation_pct"),
        pct("cancelled_bookings", "bookings").alias("booking_cancellation_pct"),
    )


# --- payments --------------------------------------------------------------------------------


def gateway_latency_percentiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact nearest-rank latency percentiles per gateway.

    Latencies are counted per (gateway, value) first; the cumulative counts
    over those distinct values locate each rank, so memory per gateway is
    bounded by its distinct latencies, not its payments.
    """
    p = conformed(spark, feeds_dir).payments.filter(F.col("gateway_latency_ms").isNotNull())
    v = p.groupBy("gateway_name", F.col("gateway_latency_ms").alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("gateway_latency_ms").cast("decimal(30,0)")).alias("_s")
    )
    w_all = Window.partitionBy("gateway_name")
    w_cum = w_all.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = v.withColumns({"_cum": F.sum("n").over(w_cum), "_tot": F.sum("n").over(w_all)})

    def rank_value(q: int) -> F.Column:
        # smallest v with cum >= ceil(q/100 * total), in integers
        return F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * q, F.col("v")))

    return v.groupBy("gateway_name").agg(
        F.sum("n").cast("bigint").alias("payments"),
        rank_value(50).cast("bigint").alias("p50_ms"),
        rank_value(90).cast("bigint").alias("p90_ms"),
        rank_value(99).cast("bigint").alias("p99_ms"),
        F.max("v").cast("bigint").alias("max_ms"),
        F.round(F.sum("_s") / F.sum("n").cast("decimal(20,0)"), 2).cast("double").alias("mean_ms"),
    )


def payment_retry_outcomes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = conformed(spark, feeds_dir).payments
    g = p.groupBy("retry_count").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_if(F.col("payment_status") == "SUCCESS").alias("_s"),
        F.count_if(F.col("payment_status") == "FAILED").alias("_f"),
        exact_mean("gateway_latency_ms").alias("avg_latency_ms"),
    )
    return g.select(
        "retry_count",
        "payments",
        pct_plain("_s", "payments").alias("success_pct"),
        pct_plain("_f", "payments").alias("failure_pct"),
        "avg_latency_ms",
    )


def refund_analysis_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily refunded payments by kind of refund: full, partial, over, zero, missing."""
    p = conformed(spark, feeds_dir).payments.filter(F.col("payment_status") == "REFUNDED")
    r, a = F.col("refund_amount").cast(MONEY), F.col("transaction_amount").cast(MONEY)
    kind = (
        F.when(r.isNull(), "missing")
        .when(r == 0, "zero")
        .when(r == a, "full")
        .when(r > a, "over")
        .otherwise("partial")
    )
    p = p.withColumn("_kind", kind)

    def n(k: str) -> F.Column:
        return F.count_if(F.col("_kind") == k).cast("bigint")

    return p.groupBy("payment_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("refunded_payments"),
        to_money(money_sum("refund_amount")).alias("refund_total"),
        n("full").alias("full_refunds"),
        n("partial").alias("partial_refunds"),
        n("over").alias("over_refunds"),
        n("zero").alias("zero_refunds"),
        n("missing").alias("missing_refund_amount"),
    )
