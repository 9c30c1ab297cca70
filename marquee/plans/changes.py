"""What a refresh changed in the booking fact, for downstream systems that load only changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.conformed import Conformed
from marquee.plans.silver import BOOKING_COLUMNS
from marquee.session import new_run_dir

KEYS = ("booking_id", "payment_id")


def booking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that differ between two states of ``silver_bookings``, matched by booking and payment.

    A NULL payment matches NULL, so a booking's first payment is a delete and an insert.
    ``changed_columns`` is in table order and empty but for updates; ``row`` holds the whole
    new row, NULL for deletes.  Two equal states, empty ones included, give no rows.
    Both states lie partitioned by booking, which is never NULL, and are joined where they lie.
    """
    old = before.select(F.col("booking_id").alias("_old_id"), F.struct(*BOOKING_COLUMNS).alias("old"))
    new = after.select(F.col("booking_id").alias("_new_id"), F.struct(*BOOKING_COLUMNS).alias("row"))
    was, now = F.col("old.payment_id"), F.col("row.payment_id")
    # Written so, the payments are compared within a booking and do not deal out the rows anew.
    same = (F.col("_old_id") == F.col("_new_id")) & F.coalesce(was == now, was.isNull() & now.isNull())
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in BOOKING_COLUMNS if c not in KEYS]
    change = F.when(F.col("old").isNull(), "insert").when(F.col("row").isNull(), "delete").when(F.size("differing") > 0, "update")
    found = old.join(new, same, "full").withColumn("differing", F.array_compact(F.array(*differs)))
    return found.withColumn("change_type", change).where("change_type is not null").select(
        *[F.coalesce(f"row.{k}", f"old.{k}").alias(k) for k in KEYS],
        "change_type",
        F.when(F.col("change_type") == "update", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.realized_revenue").alias("revenue_before"),
        F.col("row.realized_revenue").alias("revenue_after"),
        "row",
    )


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of ``silver_bookings`` brought up to date with stored changes."""
    gone = changes.select(*[F.col(k).alias(f"_{k}") for k in KEYS])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
    kept = before.select(*BOOKING_COLUMNS).join(gone, same[0] & same[1], "left_anti")
    return kept.unionByName(changes.where("change_type <> 'delete'").select("row.*"))


def silver_booking_changes(spark: SparkSession, feeds_dir: str, since: str = "2026-06-01") -> DataFrame:
    """How rows landed from ``since`` on changed the booking fact, through whichever feed they came.

    The changes are stored with their whole new rows before they are reported.
    """
    folder = f"{new_run_dir(spark, 'booking-changes')}/changes"
    before, after = Conformed(spark, feeds_dir, landed_before=since), Conformed(spark, feeds_dir)
    booking_changes(before.bookings, after.bookings).write.parquet(folder)
    return spark.read.parquet(folder).drop("row")
