"""Approximate, learned and linkage queries checked against exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marquee.plans import analytics
from marquee.plans import estimates as E
from marquee.plans import linkage as K
from marquee.plans import models as M
from marquee.plans.conformed import conformed

from feedkit import base, customer, write_feeds


def test_distinct_customers_within_bound(spark, sf_mid):
    paid = conformed(spark, sf_mid).bookings.filter("is_successful_booking = 1 AND booking_date IS NOT NULL")
    exact = {r[0]: r[1] for r in paid.groupBy("booking_date").agg(F.count_distinct("customer_id")).collect()}
    for r in E.approx_distinct_customers_daily(spark, sf_mid).collect():
        assert abs(r["approx_active_customers"] - exact[r["booking_date"]]) <= 0.05 * exact[r["booking_date"]]
        assert r["approx_active_customers"] <= r["exact_rows"]
    assert len(exact) == E.approx_distinct_customers_daily(spark, sf_mid).count()


def test_latency_quantiles_rank_error(spark, sf_mid):
    p = conformed(spark, sf_mid).feed("payments").filter(F.col("gateway_latency_ms").isNotNull())
    values = {}
    for r in p.select("gateway_name", "gateway_latency_ms").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in E.approx_latency_quantiles(spark, sf_mid).collect():
        vs = values[r["gateway_name"]]
        n = len(vs)
        assert r["payments"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = r[col]
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf_mid):
    paid = conformed(spark, sf_mid).bookings.filter("is_successful_booking = 1")
    exact = {r[0]: r[1] for r in paid.groupBy("customer_id").agg(F.sum("tickets_count")).collect()}
    total = sum(exact.values())
    got = {r["customer_id"]: r["est_tickets"] for r in E.approx_top_customers(spark, sf_mid).collect()}
    for c, v in exact.items():
        if v >= 0.01 * total:
            assert c in got
        if v < 0.005 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.005 * total
    assert "CU000000001" in got


def test_sampled_revenue_keeps_whole_bookings(spark, sf_mid):
    b = conformed(spark, sf_mid).bookings
    kept = b.filter(E.in_sample("booking_id"))
    k = kept.groupBy("booking_id").agg(F.count(F.lit(1)).alias("k"))
    n = b.groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"))
    assert k.join(n, "booking_id").filter("k <> n").count() == 0
    share = kept.select("booking_id").distinct().count() / b.select("booking_id").distinct().count()
    assert 0.07 < share < 0.13
    est = {r["city"]: r["est_realized_revenue"] for r in E.sampled_revenue_estimate(spark, sf_mid).collect()}
    assert est and all(v >= 0 for v in est.values())


def test_kmeans_is_a_fixed_point(spark, sf_mid):
    out = M.customer_kmeans_segments(spark, sf_mid).collect()
    zc = ["z_frequency", "z_monetary", "z_avg_tickets"]
    groups = {}
    for r in out:
        groups.setdefault(r["segment"], []).append([r[c] for c in zc])
    assert sorted(groups) == [0, 1, 2, 3]
    cents = {s: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for s, vs in groups.items()}
    for r in out:
        z = [r[c] for c in zc]
        own = sum((a - b) ** 2 for a, b in zip(z, cents[r["segment"]]))
        best = min(sum((a - b) ** 2 for a, b in zip(z, c)) for c in cents.values())
        assert own <= best + 1e-6


@pytest.mark.parametrize(
    "job,prob,floor",
    [(M.payment_failure_model, "failure_probability", 0.75), (M.booking_cancellation_model, "cancel_probability", 0.58)],
)
def test_classifiers_rank_held_out_rows(spark, sf_mid, job, prob, floor):
    scored = job(spark, sf_mid)
    assert scored.filter((F.col(prob) < 0) | (F.col(prob) > 1)).count() == 0
    n = scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol=prob, metricName="areaUnderROC").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    if n >= 1000:
        assert auc >= floor, auc


def test_classifier_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = [(k, "2026-03-01" if k % 2 else "2026-05-01", k % 3 // 2, "ab"[k % 5 % 2], float(k % 3)) for k in range(60)]
    columns = "id long, day string, label int, kind string, size double"
    df = spark.createDataFrame(rows, columns).mapInPandas(counted, columns)
    scored = M._classifier(spark, "made-up", df, "id", ["kind"], ["size"], "day", GBTClassifier(maxIter=2, maxDepth=1)).collect()
    assert {r["id"]: r["label"] for r in scored} == {r[0]: r[2] for r in rows if r[0] % 2 == 0}
    assert computed.value == len(rows)


def test_identity_clusters_link_transitively(spark):
    # Made-up customers: A and B share a phone, B and C share an email in another case.
    feeds = base(
        customers=[
            customer("CU1", email="a@example.com", phone="9000000001"),
            customer("CU2", email=" B@Example.com ", phone="+91-9000000001"),
            customer("CU3", email="b@example.com", phone="9111111111"),
            customer("CU4", email="d@example.com", phone="9222222222"),
        ]
    )
    out = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in K.customer_identity_clusters(spark, write_feeds(spark, feeds)).collect()}
    assert out == {"CU1": ("CU1", 3), "CU2": ("CU1", 3), "CU3": ("CU1", 3), "CU4": ("CU4", 1)}


def test_asof_theater_version(spark):
    from feedkit import booking, theater

    feeds = base(
        theaters=[
            theater(theater_name="Old", updated_at="2025-06-01T00:00:00"),
            theater(theater_name="New", updated_at="2025-07-01T10:00:00"),
        ],
        bookings=[
            booking("BK1", booked_at="2025-07-01T09:59:59"),
            booking("BK2", booked_at="2025-07-01T10:00:00"),
            booking("BK3", booked_at="2025-05-01T00:00:00"),
        ],
        payments=[],
    )
    out = {r["booking_id"]: r["theater_name"] for r in K.bookings_asof_theater_version(spark, write_feeds(spark, feeds)).collect()}
    assert out == {"BK1": "Old", "BK2": "New", "BK3": None}


def test_forecast_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pred = M.show_occupancy_forecast(spark, folder)
    assert pred.filter("predicted_seats < 0 or predicted_seats is null").count() == 0
    c = M.conformed(spark, folder)
    shows = M.gd.shows_with_totals(c.shows, c.bookings).filter("coalesce(show_status, '') <> 'CANCELLED'")
    mean = shows.filter(F.col("show_date") < M.CUTOFF).agg(F.avg("booked_seats")).first()[0]
    row = pred.agg(F.count("*"), F.avg(F.abs(F.col("predicted_seats") - F.col("actual_seats"))), F.avg(F.abs(F.lit(mean) - F.col("actual_seats")))).first()
    assert row[0] >= 1000 and row[1] <= 0.9 * row[2]


def test_every_customer_gets_five_new_movies(spark, sf_mid):
    recs = M.movie_recommendations(spark, sf_mid).checkpoint()
    booked = M.conformed(spark, sf_mid).bookings.filter(M.paid()).select("customer_id", "movie_id").distinct().checkpoint()
    assert recs.join(booked, ["customer_id", "movie_id"]).count() == 0
    movies = booked.select("movie_id").distinct().count()
    due = booked.filter("customer_id is not null").groupBy("customer_id").agg(F.least(F.lit(5), F.lit(movies) - F.count("movie_id")).alias("due"))
    got = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert due.join(got, "customer_id", "left").filter("coalesce(n, 0) <> due or last <> n").count() == 0


def test_undated_bookings_count_for_frequency(spark):
    from feedkit import booking, payment

    feeds = base(
        bookings=[booking("BK1"), booking("BK2", booked_at="N/A")],
        payments=[payment("PY1", "BK1"), payment("PY2", "BK2")],
    )
    (row,) = analytics.customer_rfm_segments(spark, write_feeds(spark, feeds)).collect()
    assert row["frequency"] == 2
