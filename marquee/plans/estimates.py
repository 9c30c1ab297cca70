"""Approximate answers with stated error bounds, cheap over the whole history.

* distinct paying customers per day with HyperLogLog++ (``approx_count_distinct``);
* latency percentiles with Spark's quantile summaries (``percentile_approx``);
* heavy-hitter customers with mergeable Misra-Gries summaries, one per task;
* revenue per city from a Bernoulli sample of bookings drawn by key hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.analytics import paid, with_scalars
from marquee.plans.conformed import conformed

# Relative standard deviation of the distinct-count sketch: about 1 %, so the
# 5 % bound holds at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile-summary accuracy: rank error at most 1 / 10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b = conformed(spark, feeds_dir).bookings.filter(paid() & F.col("booking_date").isNotNull())
    g = b.groupBy("booking_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("_est"),
    )
    return g.select("booking_date", "exact_rows", F.least("_est", "exact_rows").cast("double").alias("approx_active_customers"))


def approx_latency_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = conformed(spark, feeds_dir).feed("payments").filter(F.col("gateway_latency_ms").isNotNull())
    g = p.groupBy("gateway_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.percentile_approx("gateway_latency_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select(
        "gateway_name",
        "payments",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


# Misra-Gries counters kept per summary; the estimate of any item is low by
# at most total / (COUNTERS + 1), i.e. 0.25 % of all tickets.
COUNTERS = 399
REPORT_SHARE = 0.0075


def _summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted Misra-Gries summary of one partition: at most COUNTERS (customer, count) rows."""
    totals: dict[str, int] = {}
    for pdf in batches:
        for k, v in pdf.groupby("customer_id", dropna=False)["tickets_count"].sum().items():
            totals[k] = totals.get(k, 0) + int(v)
            if len(totals) > 4 * COUNTERS:
                totals = _shrink(totals)
    totals = _shrink(totals)
    yield pd.DataFrame({"customer_id": list(totals.keys()), "est": list(totals.values())}, columns=["customer_id", "est"]).astype(
        {"est": "int64"}
    )


def _shrink(counts: dict[str, int]) -> dict[str, int]:
    """Keep the COUNTERS largest counts, each lowered by the next largest one."""
    if len(counts) <= COUNTERS:
        return counts
    ordered = sorted(counts.items(), key=lambda kv: kv[1], reverse=True)
    cut = ordered[COUNTERS][1]
    return {k: v - cut for k, v in ordered[:COUNTERS] if v - cut > 0}


def approx_top_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers holding at least 1 % of paid tickets, from mergeable per-task summaries.

    Each task summarizes its rows into at most COUNTERS counters, low by at most
    0.25 % of the task's tickets; the summaries are summed per customer.  So a sum is
    low by at most 0.25 % of all tickets, and reporting sums of at least 0.75 % finds
    every 1 % customer and no customer under 0.5 %.
    """
    b = conformed(spark, feeds_dir).bookings.filter(paid()).select("customer_id", "tickets_count")
    total = b.agg(F.sum("tickets_count").alias("_total"))
    parts = b.mapInPandas(_summarize, "customer_id string, est long")
    merged = parts.groupBy("customer_id").agg(F.sum("est").alias("est"))
    kept = with_scalars(merged, total)
    est = F.col("est").cast("bigint")
    return kept.filter(est >= F.col("_total") * REPORT_SHARE).select(
        "customer_id",
        est.alias("est_tickets"),
        F.round(est.cast("decimal(30,6)") * 100 / F.col("_total").cast("decimal(30,0)"), 2).cast("double").alias("share_pct"),
    )


SAMPLE_RATE = 0.1
SAMPLE_SEED = 17


def in_sample(key: str, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED) -> F.Column:
    """Bernoulli draw per key: a hash of the key mapped to [0, 1) and compared with ``rate``."""
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return u < F.lit(rate)


def sampled_revenue_estimate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Realized revenue per city estimated from a 10 % sample of bookings (all rows of a kept booking)."""
    b = conformed(spark, feeds_dir).bookings.filter(in_sample("booking_id"))
    g = b.groupBy("city").agg(
        F.count_distinct("booking_id").cast("bigint").alias("sampled_bookings"),
        F.sum(F.col("realized_revenue").cast("decimal(18,2)")).alias("_rev"),
    )
    return g.select(
        "city", "sampled_bookings", (F.col("_rev") / F.lit(SAMPLE_RATE)).cast("double").alias("est_realized_revenue")
    )
