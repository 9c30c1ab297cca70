"""Choosing the current version of each record.

Feeds deliver every version of a record, re-deliveries and exact repeats.
The current version of a key is the one with the latest parsed
``updated_at`` (unparseable or missing times lose), then the latest
``landed_at``, then the greatest ``source_file``.  Versions still tied are
ordered by their remaining payload columns (descending, in declared order),
so the answer never depends on file order, batching or partitioning.

The ``row_number() == 1`` form lets Catalyst plan a ``WindowGroupLimit``
before the shuffle as well as after it, so each task forwards at most one row
per key: a key with millions of versions costs one row of shuffle per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_timestamp

VERSION_TIME = "_version_ts"
#: Ends the time in which the last version of a key is current.
FOREVER = "9999-12-31"


def version_order(df: DataFrame, time_col: Column | None = None) -> list[Column]:
    """Sort order that puts the current version first."""
    t = time_col if time_col is not None else parse_timestamp("updated_at")
    payload = [c for c in df.columns if not c.startswith("_") and c not in ("landed_at", "source_file")]
    return [
        t.desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in payload],
    ]


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per non-null key: the first row in ``order`` (default: current version)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order) if order is not None else version_order(df)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def known_versions(df: DataFrame, key: str) -> DataFrame:
    """The versions of each non-null key that were ever current, with the time each was.

    Seen at time t, when only rows landed before t exist, the current version is the one
    with ``known_from`` < t <= ``known_until``; the last has no end but year 9999.  One
    sort by key and landing answers any number of such times.
    """
    by_key = Window.partitionBy(key)
    placed = df.filter(F.col(key).isNotNull()).withColumn("_place", F.row_number().over(by_key.orderBy(*version_order(df))))
    so_far = by_key.orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = placed.withColumn("_best", F.min("_place").over(so_far)).filter("_place = _best")
    until = F.lead("landed_at").over(by_key.orderBy("landed_at"))
    known = {"known_from": F.col("landed_at"), "known_until": F.coalesce(until, F.lit(FOREVER).cast("timestamp"))}
    return current.withColumns(known).drop("_place", "_best")
