"""Hard negatives against brute force, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, low string"


def plainly(ids, labels, rows, anchors, positives=5, negatives=10):
    rows = np.floor(rows.astype(float) * 256).astype(int)
    out = []
    for a in anchors:
        score = rows @ rows[a]
        order = np.lexsort((ids, -score))
        others = [k for k in order if labels[k] == labels[a] and k != a][:positives]
        for p in others:
            fits = [k for k in order if labels[k] != labels[a] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(ids[a], ids[p], r + 1, ids[k], score[p], score[k]) for r, k in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies"])
def test_negatives_match_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 200)
    draw = np.random.default_rng(8)
    n = 1200
    rows = draw.standard_normal((n, 12)) / 4
    if kind == "clusters":
        rows = draw.standard_normal((15, 12))[draw.integers(0, 15, n)] + 0.02 * rows
    if kind == "copies":
        rows[::3] = rows[0]
    rows = rows.astype(np.float32)
    labels = draw.integers(0, 4, n)
    data = [(k, r.tolist(), int(labels[k]), "x") for k, r in enumerate(rows)]
    # Made-up vectors that take no part, and a row that is given twice.
    data += [(5000, None, 1, ""), (5001, [float("nan")] * 12, 1, ""), (5002, [None] * 12, 1, ""), (5003, [float("inf")] * 12, 1, ""), (5004, [0.5] * 12, None, ""), data[7]]
    table = spark.createDataFrame(data, SCHEMA).repartition(3)
    found = hn.hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == plainly(np.arange(n), labels, rows, range(0, n, 20))


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [1.0], 0, ""), (3, [0.5, 9.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in hn.hard_negatives(few, few.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 32768)]
    none = few.where("false")
    assert hn.hard_negatives(none, none).count() == 0
