"""Data-quality reports over the feeds and the conformed tables.

These jobs size problems the silver layer would otherwise hide: text that
will not parse, references to unknown parents, repeated deliveries, late
files, non-standard codes, fan-out and amount mismatches.  Each report is a
handful of aggregates per feed, unioned into one small result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.money import MONEY
from marquee.functions.parsing import (
    date_unparseable,
    parse_timestamp,
    timestamp_unparseable,
    whole_minutes_between,
)
from marquee.operators.quality import quarantine, rule_counts
from marquee.operators.versions import latest_per_key
from marquee.plans import gold as gd
from marquee.plans import silver as sv
from marquee.plans.conformed import conformed
from marquee.schemas import BY_ENTITY, FEEDS, GOLD_RULES, SILVER_RULES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row aggregates (no join needed).

    The frames are stacked with their missing columns NULL and folded with
    ``max``, which picks each column's only non-NULL value.
    """
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return u.agg(*[F.max(c).alias(c) for c in u.columns])


def unparseable_values_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per feed and date/time column: non-null, unparseable and null value counts."""
    c = conformed(spark, feeds_dir)
    frames = []
    for spec in FEEDS:
        df = c.feed(spec.entity)
        checks = [(col, date_unparseable(col)) for col in spec.date_columns] + [
            (col, timestamp_unparseable(col)) for col in spec.time_columns
        ]
        aggs = []
        for col, bad in checks:
            aggs += [
                F.count(col).alias(f"{col}__nn"),
                F.count_if(bad).alias(f"{col}__bad"),
                F.count_if(F.col(col).isNull()).alias(f"{col}__null"),
            ]
        stack = ", ".join(f"'{col}', `{col}__nn`, `{col}__bad`, `{col}__null`" for col, _ in checks)
        frames.append(
            df.agg(*aggs)
            .selectExpr(f"stack({len(checks)}, {stack}) as (column_name, non_null, unparseable, null_values)")
            .select(
                F.lit(spec.feed).alias("feed"),
                "column_name",
                F.col("non_null").cast("bigint"),
                F.col("unparseable").cast("bigint"),
                F.col("null_values").cast("bigint"),
            )
        )
    return _union(frames)


# (child entity, reference column, parent entity) for every reference the joins rely on.
REFERENCES = [
    ("shows", "theater_id", "theaters"),
    ("shows", "movie_id", "movies"),
    ("bookings", "show_id", "shows"),
    ("bookings", "customer_id", "customers"),
    ("bookings", "theater_id", "theaters"),
    ("bookings", "movie_id", "movies"),
    ("payments", "booking_id", "bookings"),
]


def orphan_references_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current child records whose reference is NULL or matches no parent key.

    Child rows are first counted per reference value, so a hot reference
    (a bulk account) becomes one row before the join to the parent keys.
    """
    c = conformed(spark, feeds_dir)
    current = {}
    frames = []
    for child, ref, parent in REFERENCES:
        cspec, pspec = BY_ENTITY[child], BY_ENTITY[parent]
        if child not in current:
            current[child] = latest_per_key(c.feed(child), cspec.key)
        per_ref = current[child].groupBy(ref).agg(F.count(F.lit(1)).alias("n"))
        parents = c.feed(parent).select(F.col(pspec.key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
        joined = per_ref.join(parents, per_ref[ref] == parents["_pk"], "left")
        frames.append(
            joined.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col(ref).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
                F.coalesce(
                    F.sum(F.when(F.col(ref).isNotNull() & F.col("_pk").isNull(), F.col("n"))), F.lit(0)
                ).cast("bigint").alias("unresolved"),
            ).select(
                F.lit(cspec.feed).alias("child_feed"),
                F.lit(ref).alias("ref_column"),
                F.lit(pspec.feed).alias("parent_feed"),
                "child_rows",
                "null_refs",
                "unresolved",
            )
        )
    return _union(frames)


def duplicate_versions_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows, keys, versions, exact repeats and re-deliveries per feed.

    Three aggregation steps, each shrinking the data: distinct rows with
    their multiplicity, distinct payloads with their number of deliveries,
    then versions per key.
    """
    c = conformed(spark, feeds_dir)
    frames = []
    for spec in FEEDS:
        df = c.feed(spec.entity)
        payload = spec.columns
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        payloads = rows.groupBy(*payload).agg(F.count(F.lit(1)).alias("deliveries"))
        keys = payloads.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.count(F.lit(1)).alias("v"))
        a = rows.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col(spec.key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        )
        b = payloads.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_payloads"))
        k = keys.agg(
            F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
            F.count_if(F.col("v") >= 2).cast("bigint").alias("keys_with_versions"),
        )
        one = side_by_side([a, b, k])
        frames.append(
            one.select(
                F.lit(spec.feed).alias("feed"),
                F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                "null_keys",
                "distinct_keys",
                "keys_with_versions",
                (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("exact_duplicate_rows"),
                (F.col("distinct_rows") - F.col("distinct_payloads")).alias("redelivered_rows"),
            )
        )
    return _union(frames)


def late_arrivals_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Late rows (landed over 24 h after their update) and keys receiving older versions late.

    A key is out of order when some version landed strictly later than a
    version with a strictly later ``updated_at``: per key, ordered by update
    time, the latest landing among strictly earlier updates exceeds a row's
    own landing.
    """
    c = conformed(spark, feeds_dir)
    frames = []
    for spec in FEEDS:
        df = c.feed(spec.entity).select(
            F.col(spec.key).alias("k"),
            "landed_at",
            parse_timestamp("updated_at").alias("ts"),
        )
        delay_h = (F.unix_micros("landed_at") - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
        stats = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count("ts").cast("bigint").alias("timed_rows"),
            F.count_if(delay_h > 24).cast("bigint").alias("late_rows"),
            F.max(delay_h).alias("max_delay_hours"),
        )
        w = (
            Window.partitionBy("k")
            .orderBy(F.unix_micros("ts"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        flagged = (
            df.filter(F.col("k").isNotNull() & F.col("ts").isNotNull())
            .withColumn("_prev_landed", F.max("landed_at").over(w))
            .filter(F.col("_prev_landed") > F.col("landed_at"))
        )
        ooo = flagged.agg(F.count_distinct("k").cast("bigint").alias("out_of_order_keys"))
        frames.append(
            side_by_side([stats, ooo]).select(
                F.lit(spec.feed).alias("feed"),
                "rows",
                "timed_rows",
                "late_rows",
                "max_delay_hours",
                "out_of_order_keys",
            )
        )
    return _union(frames)


# Expected code lists per feed and column.
EXPECTED_CODES = [
    ("booking_feed", "bookings", "booking_status", ["CONFIRMED", "PENDING", "CANCELLED"]),
    ("booking_feed", "bookings", "booking_channel", ["app", "mobile_web", "desktop_web", "partner_wallet"]),
    ("payment_feed", "payments", "payment_status", ["SUCCESS", "FAILED", "REFUNDED", "PENDING"]),
    ("show_feed", "shows", "show_status", ["SCHEDULED", "COMPLETED", "CANCELLED"]),
    ("customer_feed", "customers", "loyalty_tier", ["Bronze", "Silver", "Gold", "Platinum"]),
]


def nonstandard_codes_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Code values that are not exactly an expected code, with the code they would mean."""
    c = conformed(spark, feeds_dir)
    frames = []
    for feed, entity, col, codes in EXPECTED_CODES:
        v = F.col(col)
        frames.append(
            c.feed(entity)
            .filter(v.isNotNull() & ~v.isin(*codes))
            .groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(
                F.lit(feed).alias("feed"),
                F.lit(col).alias("column_name"),
                "value",
                "rows",
                canonical_of(F.col("value"), codes).alias("canonical_value"),
            )
        )
    return _union(frames)


def canonical_of(v, codes: list[str]):
    """The expected code equal to ``v`` after trimming white space and ignoring case, else NULL."""
    squeezed = F.lower(F.regexp_replace(v, r"^\s+|\s+$", ""))
    out = F.lit(None).cast("string")
    for code in reversed(codes):
        out = F.when(squeezed == F.lit(code.lower()), F.lit(code)).otherwise(out)
    return out


def multi_payment_bookings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current bookings fanned out over several current payments, and the gross counted twice."""
    b = conformed(spark, feeds_dir).bookings
    g = b.groupBy("booking_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_count"),
        F.array_sort(F.collect_list("payment_id")).alias("payment_ids"),
        F.count_if(F.col("payment_status") == "SUCCESS").cast("bigint").alias("successful_payments"),
        F.max(F.col("gross_amount").cast(MONEY)).alias("_gross"),
    )
    return g.filter(F.col("payment_count") >= 2).select(
        "booking_id",
        "payment_count",
        "payment_ids",
        "successful_payments",
        (F.col("_gross") * (F.col("payment_count") - 1)).cast("double").alias("overcounted_gross"),
    )


def amount_consistency_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver rows whose net disagrees with gross - discount + fee, or whose payment differs from the net."""
    b = conformed(spark, feeds_dir).bookings
    expected = (
        F.col("gross_amount").cast(MONEY) - F.col("discount_amount").cast(MONEY) + F.col("convenience_fee").cast(MONEY)
    )
    net = F.col("net_amount").cast(MONEY)
    net_bad = F.coalesce(F.abs(net - expected) >= F.lit(0.005), F.lit(False))
    pay_bad = F.col("payment_id").isNotNull() & F.coalesce(
        F.abs(F.col("transaction_amount").cast(MONEY) - net) >= F.lit(0.005), F.lit(True)
    )
    return (
        b.withColumn("_net_bad", net_bad)
        .withColumn("_pay_bad", pay_bad)
        .filter(F.col("_net_bad") | F.col("_pay_bad"))
        .select(
            "booking_id",
            "payment_id",
            "net_amount",
            expected.cast("double").alias("expected_net"),
            "transaction_amount",
            F.when(F.col("_net_bad") & F.col("_pay_bad"), F.lit("both"))
            .when(F.col("_net_bad"), F.lit("net"))
            .otherwise(F.lit("payment"))
            .alias("issue"),
        )
    )


def booking_after_show_start(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current bookings made after their show had started, once per booking."""
    b = conformed(spark, feeds_dir).bookings
    return (
        b.select("booking_id", "show_id", "booked_at", "show_start_ts")
        .filter(F.col("booked_at") > F.col("show_start_ts"))
        .dropDuplicates(["booking_id"])
        .select(
            "booking_id",
            "show_id",
            "booked_at",
            "show_start_ts",
            whole_minutes_between("show_start_ts", "booked_at").alias("minutes_after_start"),
        )
    )


BUCKET_MICROS = 3_600_000_000  # one hour


def show_schedule_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of current, not cancelled shows on one screen whose times overlap.

    A range join: each show is listed under every hour its interval touches,
    shows are joined on (theater, screen, hour), and a pair is kept only in
    the hour where its overlap begins, so each pair appears once.  Candidate
    pairs are shows sharing an hour of one screen, so the work stays close to
    the number of real overlaps however many shows a screen has over time.
    """
    s = conformed(spark, feeds_dir).shows.filter(
        F.col("show_status").isNull() | (F.col("show_status") != "CANCELLED")
    )
    s = s.select(
        "theater_id",
        "screen_id",
        "show_id",
        F.unix_micros("show_start_ts").alias("st"),
        F.unix_micros("show_end_ts").alias("en"),
        "show_start_ts",
        "show_end_ts",
    ).withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("st") / BUCKET_MICROS).cast("bigint"),
                F.floor((F.col("en") - 1) / BUCKET_MICROS).cast("bigint"),
            )
        ),
    )
    a, b = s.alias("a"), s.alias("b")
    j = a.join(
        b,
        (F.col("a.theater_id") == F.col("b.theater_id"))
        & (F.col("a.screen_id") == F.col("b.screen_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.show_id") < F.col("b.show_id"))
        & (F.col("a.st") < F.col("b.en"))
        & (F.col("b.st") < F.col("a.en")),
    )
    later_start = F.greatest(F.col("a.st"), F.col("b.st"))
    j = j.filter(F.floor(later_start / BUCKET_MICROS) == F.col("a.bucket"))
    return j.select(
        F.col("a.theater_id").alias("theater_id"),
        F.col("a.screen_id").alias("screen_id"),
        F.col("a.show_id").alias("show_id_a"),
        F.col("b.show_id").alias("show_id_b"),
        ((F.least(F.col("a.en"), F.col("b.en")) - later_start) / F.lit(60_000_000)).cast("bigint").alias(
            "overlap_minutes"
        ),
    )


def _bronze_and_silver_candidates(spark: SparkSession, feeds_dir: str):
    """(dataset, key, frame the rules apply to, rules) for all 12 datasets with drop rules."""
    c = conformed(spark, feeds_dir)
    out = []
    for spec in FEEDS:
        out.append((spec.bronze_dataset, spec.key, c.feed(spec.entity), spec.bronze_rules))
    out += [
        ("silver_theaters", "theater_id", sv.theaters_candidates(c.bronze("theaters")), SILVER_RULES["silver_theaters"]),
        ("silver_movies", "movie_id", sv.movies_candidates(c.bronze("movies")), SILVER_RULES["silver_movies"]),
        (
            "silver_customers",
            "customer_id",
            sv.customers_candidates(c.bronze("customers")),
            SILVER_RULES["silver_customers"],
        ),
        ("silver_payments", "payment_id", sv.payments_candidates(c.bronze("payments")), SILVER_RULES["silver_payments"]),
        (
            "silver_shows",
            "show_id",
            sv.shows_candidates(c.bronze("shows"), c.theaters, c.movies),
            SILVER_RULES["silver_shows"],
        ),
        (
            "silver_bookings",
            "booking_id",
            sv.bookings_candidates(c.bronze("bookings"), c.payments, c.shows, c.customers),
            SILVER_RULES["silver_bookings"],
        ),
    ]
    return out


def rule_count_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Passed and failed counts of every bronze and silver drop rule, as one lazy aggregate per dataset."""
    return _union(
        [rule_counts(df, ds, rules) for ds, _, df, rules in _bronze_and_silver_candidates(spark, feeds_dir)]
    )


def rejected_rows_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every row a bronze or silver drop rule removed, with all the rules it failed."""
    return _union(
        [quarantine(df, ds, key, rules) for ds, key, df, rules in _bronze_and_silver_candidates(spark, feeds_dir)]
    )


def gold_expectation_warnings_of(golds: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for ds, rule in GOLD_RULES.items():
        frames.append(
            golds[ds]
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("rows_checked"),
                F.count_if(~F.coalesce(F.expr(rule.predicate), F.lit(False))).cast("bigint").alias("violations"),
            )
            .select(F.lit(ds).alias("dataset"), F.lit(rule.name).alias("rule"), "rows_checked", "violations")
        )
    return _union(frames)


def gold_expectation_warnings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows of each gold table breaking its warn rule; the rows stay published."""
    c = conformed(spark, feeds_dir)
    return gold_expectation_warnings_of(gd.gold_tables(c.shows, c.bookings))


REVENUE_COLUMN = {
    "gold_revenue_daily": ("realized_revenue", "tickets_sold"),
    "gold_payment_performance_daily": ("net_collected_revenue", None),
    "gold_occupancy_daily": ("realized_revenue", "booked_seats"),
    "gold_operational_health_daily": ("realized_revenue", "booked_seats"),
    "gold_executive_kpis": ("realized_revenue", "tickets_sold"),
}


def revenue_reconciliation_of(golds: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for ds, (rev, tickets) in REVENUE_COLUMN.items():
        t = F.sum(tickets).cast("bigint") if tickets else F.lit(None).cast("bigint")
        frames.append(
            golds[ds]
            .agg(
                F.sum(F.col(rev).cast(MONEY)).cast("double").alias("realized_revenue"),
                t.alias("paid_tickets"),
                F.count(F.lit(1)).cast("bigint").alias("gold_rows"),
            )
            .select(F.lit(ds).alias("dataset"), "realized_revenue", "paid_tickets", "gold_rows")
        )
    return _union(frames)


def revenue_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Realized revenue and paid tickets as each gold table publishes them."""
    c = conformed(spark, feeds_dir)
    return revenue_reconciliation_of(gd.gold_tables(c.shows, c.bookings))
