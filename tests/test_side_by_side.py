"""Steps that do not need each other run at the same time, and listing many folders takes few tasks."""

from __future__ import annotations

from threading import Barrier

import pytest

from marquee.plans import refresh
from marquee.schemas import FEEDS
from marquee.session import side_by_side
from marquee.streaming import jobs


@pytest.fixture
def all_feeds():
    """Called for a feed, it returns only when it was called for every other feed as well."""
    meeting = Barrier(len(FEEDS))
    return lambda *_: meeting.wait(timeout=60)


def test_results_keep_the_order_of_the_steps_and_errors_are_raised(spark):
    assert side_by_side(spark, [lambda k=k: k for k in range(5)]) == [0, 1, 2, 3, 4]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, [lambda: 1, lambda: 1 // 0])


def test_a_refresh_ingests_all_feeds_at_the_same_time(spark, monkeypatch, all_feeds):
    monkeypatch.setattr(refresh, "evolve_schema", lambda spark, paths, initial: initial)
    monkeypatch.setattr(refresh, "run_ingest", all_feeds)
    bronze = refresh.ingest_all(refresh.new_lakehouse(spark, "together"))
    assert {entity: df.columns[0] for entity, df in bronze.items()} == {spec.entity: spec.columns[0] for spec in FEEDS}


def test_quality_counts_ingest_all_feeds_at_the_same_time(spark, monkeypatch, all_feeds):
    monkeypatch.setattr(jobs, "land_feeds", lambda *_: None)
    monkeypatch.setattr(jobs, "run_ingest", all_feeds)
    assert jobs.stream_quality_counts_job(spark, "").count() == 0


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    for k in range(80):
        (tmp_path / f"day-{k}").mkdir()
        (tmp_path / f"day-{k}" / "a.txt").write_text("x\n")
    spark.sparkContext.setJobGroup("listing", "listing")
    found = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 32
    assert found.count() == 80
