"""Vector operators against brute force, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.nearest import nearest_neighbours
from marquee.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"
# Made-up vectors that take no part.
ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]


def vectors(spark, n, near=0.0):
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((n, 16))
    for k in range(0, n, 3):
        rows[k] = rows[k // 7] + near * draw.standard_normal(16)
    rows = np.concatenate([rows, rows[:5], 2 * rows[5:9]]).astype(np.float32)
    data = [(k, r.tolist(), k % 2, "x") for k, r in enumerate(rows)]
    data += [(len(rows) + k, v, 0, "x") for k, v in enumerate(ODD)] + [(len(rows) + len(ODD), rows[0].tolist(), None, "x")]
    return spark.createDataFrame(data, SCHEMA).repartition(3), rows.astype(float)


def test_links_match_brute_force(spark):
    table, rows = vectors(spark, 300, near=0.08)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    assert linked.any()
    for r in link_vectors(table).collect():
        k = r["vec_id"]
        want = (linked[k].sum(), group[k]) if k < len(rows) else (0, k)
        assert (r["n_links"], r["component_id"], r["kept"]) == (*want, want[1] == k)


def test_neighbours_are_found_and_ranked(spark):
    table, rows = vectors(spark, 2500, near=0.3)
    table = table.where("label is not null")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert near == sorted(near, key=lambda x: (x[1], x[0])) and len(near) == 10
        assert all(score == pytest.approx(distance[k], abs=1e-12) for k, score in near)
        hits += len({k for k, _ in near} & set(np.lexsort((np.arange(len(rows)), distance))[:10].tolist()))
    assert len(found) == len(range(0, len(rows), 50)) and hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [1.0, 0.1], 0, "")], SCHEMA)
    assert [(r["query_id"], r["vec_id"]) for r in nearest_neighbours(few, few).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    none = few.where("false")
    assert nearest_neighbours(none, none).count() == 0 and link_vectors(none).count() == 0
