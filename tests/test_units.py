"""Small pure checks of schema widening and the heavy-hitter summary."""

from __future__ import annotations

import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.plans import estimates as E
from marquee.streaming.ingest import widen_schema


def test_widening_appends_and_never_retypes():
    current = StructType([StructField("a", StringType()), StructField("b", LongType())])
    seen = StructType([StructField("b", StringType()), StructField("c", StringType())])
    wider = widen_schema(current, seen)
    assert [(f.name, f.dataType) for f in wider.fields] == [("a", StringType()), ("b", LongType()), ("c", StringType())]
    assert widen_schema(wider, StructType([])) == wider


def test_counter_summary_error_is_bounded():
    rng = random.Random(3)
    counts = {f"c{i}": rng.randint(1, 50) for i in range(5000)}
    counts["hot"] = 40_000
    total = sum(counts.values())
    summary = counts
    while len(summary) > E.COUNTERS:
        summary = E._shrink(summary)
    assert len(summary) <= E.COUNTERS
    assert "hot" in summary
    for k, v in summary.items():
        assert 0 <= counts[k] - v <= total / (E.COUNTERS + 1)
