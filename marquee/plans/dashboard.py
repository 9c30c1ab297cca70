"""Monthly figures for the executive dashboard, read from the gold tables that the last refresh published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.money import money_sum
from marquee.operators.quality import QualityLedger
from marquee.plans.refresh import new_lakehouse, publish_conformed
from marquee.sources.feeds import bronze_frames


def monthly_figures(spark: SparkSession, database: str) -> DataFrame:
    """One row per month of any gold table: bookings, money, growth over the month before, failures and occupancy.

    The gold tables hold a few rows a day and place, so this reads little however many
    bookings there are.  Figures are null in months that their table does not have.
    """

    def by_month(table: str, day: str, *totals: Column) -> DataFrame:
        dated = spark.table(f"{database}.{table}").where(F.col(day).isNotNull())
        return dated.groupBy(F.trunc(day, "month").alias("month")).agg(*totals)

    revenue = by_month(
        "gold_revenue_daily",
        "booking_date",
        F.sum("bookings_count").alias("bookings"),
        F.sum("tickets_sold").alias("tickets_sold"),
        money_sum("realized_revenue").cast("double").alias("realized_revenue"),
        money_sum("refund_amount").cast("double").alias("refund_amount"),
    )
    failed = F.try_divide(F.sum("failed_payments") * 100.0, F.sum("payment_attempts"))
    payments = by_month("gold_payment_performance_daily", "payment_date", failed.alias("payment_failure_pct"))
    filled = F.try_divide(F.sum("booked_seats") * 100.0, F.sum("total_capacity"))
    seats = by_month("gold_occupancy_daily", "show_date", filled.alias("occupancy_pct"))
    before = revenue.select(F.add_months("month", 1).alias("month"), F.col("realized_revenue").alias("_before"))
    months = revenue.join(payments, "month", "full").join(seats, "month", "full").join(before, "month", "left")
    growth = F.try_divide((F.col("realized_revenue") - F.col("_before")) * 100, F.col("_before"))
    return months.select(
        "month", "bookings", "tickets_sold", "realized_revenue", "refund_amount",
        growth.alias("revenue_change_pct"), "payment_failure_pct", "occupancy_pct",
    )


def executive_dashboard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the tables of a folder of feeds, then read the dashboard's figures from them."""
    lake = new_lakehouse(spark, "dashboard")
    publish_conformed(lake, bronze_frames(spark, feeds_dir), QualityLedger())
    return monthly_figures(spark, lake.database)
