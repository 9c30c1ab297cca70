"""Snapshots of published tables: switched together, undone, and read steadily."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators.quality import QualityLedger
from marquee.plans.catalog import forget_earlier, snapshots
from marquee.plans.refresh import SILVER_ORDER, new_lakehouse, publish_conformed, refresh_rollback_job
from marquee.sources.feeds import bronze_frames

from feedkit import base, write_feeds


def test_no_way_back_once_forgotten(spark):
    lake = new_lakehouse(spark, "test-forget")
    bronze = bronze_frames(spark, write_feeds(spark, base()))
    for _ in range(2):
        publish_conformed(lake, bronze, QualityLedger())
    earlier, last = snapshots(spark, lake.catalog_root)
    forget_earlier(spark, lake.catalog_root)
    assert snapshots(spark, lake.catalog_root) == [last]
    assert not spark.catalog.listTables(earlier) and spark.table(f"{last}.silver_bookings").count() == 1
