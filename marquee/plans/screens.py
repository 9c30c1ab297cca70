"""How much of its opening time each screen sells, and where its longest idle stretch lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.versions import latest_per_key
from marquee.plans.analytics import paid
from marquee.plans.conformed import conformed
from marquee.session import configure

CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000
SCREEN = ["day", "theater_id", "screen_id"]


def _clock_micros(c: str) -> Column:
    """``HH:mm`` text as microseconds since midnight; any other text gives NULL."""
    parts = [F.substring(c, start, 2).try_cast("long") for start in (1, 4)]
    return F.when(F.col(c).rlike(CLOCK), (parts[0] * 60 + parts[1]) * MINUTE)


def opening_hours(feed: DataFrame) -> DataFrame:
    """Current weekly entries (theater, weekday from 1 for Monday, microseconds since midnight), unreadable ones left out."""
    current = latest_per_key(feed, "hours_id").select("theater_id", "weekday", _clock_micros("opens_at").alias("opens"), _clock_micros("closes_at").alias("closes"))
    # A closing time that is not after the opening is on the next day.
    closes = F.when(F.col("closes") > F.col("opens"), F.col("closes")).otherwise(F.col("closes") + DAY)
    return current.where("opens is not null and closes is not null").withColumn("closes", closes)


def _edges(rows: DataFrame, start: Column, end: Column, kind: str) -> DataFrame:
    """Two rows per interval: +1 of ``kind`` (open or sold) where it starts and -1 where it ends."""
    deltas = [F.struct(at.alias("at"), *[F.lit(n if k == kind else 0).alias(k) for k in ("open", "sold")]) for at, n in ((start, 1), (end, -1))]
    return rows.select(*SCREEN, F.inline(F.array(*deltas)))


def screen_use(opened: DataFrame, sold: DataFrame) -> DataFrame:
    """Open and sold hours of each screen and day, and its longest idle stretch, the earliest if tied.

    Both inputs hold intervals (``starts``, ``ends`` in microseconds) per day, theater and
    screen; overlapping ones count once.  A sweep over each screen's few edges in order of
    time knows at every moment whether the screen is open and sold.  Screens never open that
    day give no row.
    """
    edges = _edges(opened, F.col("starts"), F.col("ends"), "open").unionByName(_edges(sold, F.col("starts"), F.col("ends"), "sold"))
    steps = edges.groupBy(*SCREEN, "at").agg(F.sum("open").alias("open"), F.sum("sold").alias("sold"))
    in_time = Window.partitionBy(*SCREEN).orderBy("at")
    spans = steps.select(
        *SCREEN, "at",
        (F.lead("at").over(in_time) - F.col("at")).alias("length"),
        (F.sum("open").over(in_time) > 0).alias("is_open"),
        (F.sum("sold").over(in_time) > 0).alias("is_sold"),
    )
    idle = F.col("is_open") & ~F.col("is_sold")
    # Idle spans with nothing else between them are one stretch.
    stretches = spans.withColumn("stretch", F.count_if(~idle).over(in_time)).groupBy(*SCREEN, "stretch").agg(
        F.sum(F.when(F.col("is_open"), F.col("length"))).alias("open"),
        F.sum(F.when(F.col("is_open") & F.col("is_sold"), F.col("length"))).alias("sold"),
        F.sum(F.when(idle, F.col("length"))).alias("idle"),
        F.min(F.when(idle, F.col("at"))).alias("idle_from"),
    )
    longest = F.max(F.when(F.col("idle") > 0, F.struct("idle", (-F.col("idle_from")).alias("before"))))
    days = stretches.groupBy(*SCREEN).agg(F.sum("open").alias("open"), F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"), longest.alias("longest"))
    return days.where("open > 0").select(
        *SCREEN,
        (F.col("open") / HOUR).alias("open_hours"),
        (F.col("sold") / HOUR).alias("sold_hours"),
        (F.col("sold") / F.col("open")).alias("utilization"),
        F.timestamp_micros(-F.col("longest.before")).alias("longest_idle_start"),
        F.coalesce(F.col("longest.idle") / HOUR, F.lit(0.0)).alias("longest_idle_hours"),
    )


def screen_utilization_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Hours sold against hours open for every screen on every day with shows anywhere, to find idle slots.

    A show sells its time if it is not cancelled and has a paid booking.
    """
    configure(spark)
    c = conformed(spark, feeds_dir)
    hours = opening_hours(spark.read.parquet(f"{feeds_dir}/hours_feed.parquet"))
    days = c.shows.select(F.col("show_date").alias("day")).distinct().withColumn("weekday", F.weekday("day") + 1)
    screens = c.theaters.select("theater_id", F.explode(F.sequence(F.lit(1), F.col("screens_count").cast("int"))).alias("n"))
    midnight = F.unix_micros(F.col("day").cast("timestamp"))
    opened = hours.join(days, "weekday").join(screens, "theater_id").select(
        "day", "theater_id", F.format_string("SCR%02d", "n").alias("screen_id"), (midnight + F.col("opens")).alias("starts"), (midnight + F.col("closes")).alias("ends")
    )
    running = c.shows.where(~F.col("show_status").eqNullSafe("CANCELLED") & F.col("screen_id").isNotNull())
    sold = running.join(c.bookings.where(paid()).select("show_id"), "show_id", "left_semi").select(
        F.col("show_date").alias("day"), "theater_id", "screen_id", F.unix_micros("show_start_ts").alias("starts"), F.unix_micros("show_end_ts").alias("ends")
    )
    return screen_use(opened, sold)
