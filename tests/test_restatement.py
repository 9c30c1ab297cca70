"""Restated months, lost money and the dashboard, and that trial runs leave published tables alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.quality import QualityLedger
from marquee.plans import analytics, dashboard, refresh, restatement
from marquee.plans import restatement_sql as Q
from marquee.plans import silver as sv
from marquee.plans.conformed import StoredTables
from marquee.sources.feeds import bronze_frames

from oracle import assert_same, duck


def silver_month(bronze, month):
    """Revenue and tickets of a month from silver tables built of some bronze rows."""
    theaters, movies = sv.silver_theaters(bronze["theaters"]), sv.silver_movies(bronze["movies"])
    shows = sv.silver_shows(bronze["shows"], theaters, movies)
    bookings = sv.silver_bookings(bronze["bookings"], sv.silver_payments(bronze["payments"]), shows, sv.silver_customers(bronze["customers"]))
    paid = F.when(F.col("is_successful_booking") == 1, F.col("tickets_count"))
    dated = bookings.where(F.trunc("booking_date", "month") == F.lit(month))
    revenue, tickets = dated.agg(F.sum(F.col("realized_revenue").cast("decimal(18,2)")), F.sum(paid)).first()
    return float(revenue or 0), tickets or 0


def test_closed_months_equal_rebuilt_ones(spark, sf_mid):
    found = {r["month"]: r for r in restatement.month_close_restatement(spark, sf_mid).collect()}
    bronze = bronze_frames(spark, sf_mid)
    assert len(found) >= 12 and any(r["revenue_change"] for r in found.values())
    for month in (dt.date(2025, 8, 1), dt.date(2026, 5, 1)):
        close = (month + dt.timedelta(days=31)).replace(day=1)
        early = {e: df.where(F.col("landed_at") < F.lit(close).cast("timestamp")) for e, df in bronze.items()}
        row = found[month]
        assert (row["revenue_at_close"], row["tickets_at_close"]) == silver_month(early, month)
        assert (row["revenue_now"], row["tickets_now"]) == silver_month(bronze, month)
        assert row["revenue_change"] == pytest.approx(row["revenue_now"] - row["revenue_at_close"], abs=1e-6)


def test_dashboard_reads_gold_and_trials_leave_it_alone(spark, sf_small):
    lake = refresh.new_lakehouse(spark, "test-dashboard")
    refresh.publish_conformed(lake, bronze_frames(spark, sf_small), QualityLedger())
    figures = dashboard.monthly_figures(spark, lake.database)
    assert "booking_feed" not in figures._jdf.queryExecution().toString()
    assert_same(figures, duck(sf_small), Q.EXECUTIVE_DASHBOARD_SQL)

    def places():
        return [spark.table(f"{lake.database}.{n}").inputFiles() for n in refresh.SILVER_ORDER]

    before = places()
    refresh.quality_rule_report(spark, sf_small)
    assert places() == before
    for job in (analytics.customer_lifetime_value, analytics.customer_rfm_segments):
        stored = job(spark, StoredTables(spark, lake.database))
        assert "booking_feed" not in stored._jdf.queryExecution().toString()
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, job(spark, sf_small).collect()))
