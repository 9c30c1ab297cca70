"""Linking records: one person's customer records, and bookings to the theater
record as it stood at booking time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_timestamp
from marquee.operators.graph import token_components
from marquee.operators.versions import latest_per_key
from marquee.plans.analytics import with_scalars
from marquee.plans.conformed import conformed
from marquee.session import storage_root


def normalized_email(c) -> F.Column:
    e = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(F.instr(e, "@") > 0, e)


def normalized_phone(c) -> F.Column:
    digits = F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def customer_identity_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current customer records grouped into people through shared email or phone, transitively."""
    storage_root(spark)
    cust = conformed(spark, feeds_dir).customers.select("customer_id", "email", "phone")
    tokens = cust.select(
        F.col("customer_id").alias("node"),
        F.explode(
            F.filter(
                F.array(
                    F.concat(F.lit("e:"), normalized_email(F.col("email"))),
                    F.concat(F.lit("p:"), normalized_phone(F.col("phone"))),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("token"),
    )
    comp = token_components(tokens, cust.select(F.col("customer_id").alias("node")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


DAY_MICROS = 86_400_000_000


def bookings_asof_theater_version(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each current booking with the theater version in force when it was booked.

    An as-of join written as an interval join: each theater version is valid
    from its update time until the next version's, and is listed under every
    day of that interval (clipped to the days bookings span).  Bookings then
    join on (theater, day) and the interval test picks the one version in
    force, so a busy theater's bookings spread over all its days.
    """
    c = conformed(spark, feeds_dir)
    v = c.bronze("theaters").withColumn("_ts", parse_timestamp("updated_at")).filter(F.col("_ts").isNotNull())
    payload = [x for x in v.columns if not x.startswith("_") and x not in ("landed_at", "source_file")]
    order = [
        F.col("landed_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(x).desc_nulls_last() for x in payload],
    ]
    v = latest_per_key(v, ["theater_id", "_ts"], order)
    w = Window.partitionBy("theater_id").orderBy("_ts")
    v = v.select(
        "theater_id", "theater_name", "screens_count", "city",
        F.col("_ts").alias("theater_updated_at"),
        F.lead("_ts").over(w).alias("_valid_to"),
    )
    b = (
        c.bookings.groupBy("booking_id")
        .agg(F.first("theater_id").alias("theater_id"), F.first("booked_at").alias("booked_at"))
    )
    span = b.agg(F.max(F.unix_micros("booked_at")).alias("_last_us"))
    start_day = F.floor(F.unix_micros("theater_updated_at") / DAY_MICROS)
    end_us = F.least(
        F.coalesce(F.unix_micros("_valid_to") - 1, F.col("_last_us")), F.col("_last_us")
    )
    listed = (
        with_scalars(v, span)
        .filter(F.col("_last_us").isNotNull() & (F.unix_micros("theater_updated_at") <= F.col("_last_us")))
        .withColumn("_day", F.explode(F.sequence(start_day, F.floor(end_us / DAY_MICROS))))
        .drop("_last_us")
    )
    bk = b.withColumn("_day", F.floor(F.unix_micros("booked_at") / DAY_MICROS)).alias("b")
    lv = listed.alias("v")
    j = bk.join(
        lv,
        (F.col("b.theater_id") == F.col("v.theater_id"))
        & (F.col("b._day") == F.col("v._day"))
        & (F.col("v.theater_updated_at") <= F.col("b.booked_at"))
        & (F.col("v._valid_to").isNull() | (F.col("b.booked_at") < F.col("v._valid_to"))),
        "left",
    )
    return j.select(
        F.col("b.booking_id").alias("booking_id"),
        F.col("b.theater_id").alias("theater_id"),
        F.col("b.booked_at").alias("booked_at"),
        F.col("v.theater_name").alias("theater_name"),
        F.col("v.screens_count").alias("screens_count"),
        F.col("v.city").alias("city"),
        F.col("v.theater_updated_at").alias("theater_updated_at"),
    )
