"""Learned models over the conformed tables, trained and scored with Spark MLlib.

Each model trains on rows dated before a cut-off and scores every row on or
after it, so no scored row is seen in training.  The fitted pipeline and its
test metric are saved under the shared storage root.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import hours_between
from marquee.plans import gold as gd
from marquee.plans.analytics import paid, with_scalars
from marquee.plans.conformed import conformed
from marquee.session import new_run_dir

CUTOFF = "2026-04-01"
MOST_MOVIES = 100_000


def _save(spark: SparkSession, name: str, model: PipelineModel, metrics: dict) -> str:
    path = new_run_dir(spark, f"model-{name}")
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").json(f"{path}/metrics")
    return path


def _categorical(cols: list[str]) -> list[StringIndexer]:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]


def _classifier(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    key: str,
    cat: list[str],
    num: list[str],
    date_col: str,
    gbt: GBTClassifier | None = None,
):
    """Fit a gradient-boosted classifier on rows before the cut-off, score the rest.

    The few columns it learns from are stored first: fitting reads them many times, and the
    joins behind them would run again each time.
    """
    features = f"{new_run_dir(spark, f'features-{name}')}/rows"
    df = df.select(key, date_col, "label", *cat, *num)
    df.write.parquet(features)
    df = spark.read.schema(df.schema).parquet(features)
    df = df.withColumn("label", F.col("label").cast("double"))
    for c in cat:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
    for c in num:
        df = df.withColumn(c, F.col(c).cast("double"))
    train = df.filter(F.col(date_col) < F.lit(CUTOFF))
    test = df.filter(F.col(date_col) >= F.lit(CUTOFF))
    imputed = [f"{c}_imp" for c in num]
    stages = _categorical(cat) + [
        Imputer(inputCols=num, outputCols=imputed, strategy="median"),
        VectorAssembler(
            inputCols=[f"{c}_ix" for c in cat] + imputed + [f"{c}_isnull" for c in num], outputCol="features"
        ),
        gbt or GBTClassifier(maxIter=40, maxDepth=5, maxBins=64, seed=7),
    ]
    for c in num:
        train = train.withColumn(f"{c}_isnull", F.col(c).isNull().cast("double"))
        test = test.withColumn(f"{c}_isnull", F.col(c).isNull().cast("double"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).select(
        key, vector_to_array("probability")[1].alias("p"), F.col("label").cast("int").alias("label"), "rawPrediction"
    )
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored.withColumn("label", F.col("label").cast("double")))
    _save(spark, name, model, {"test_auc": auc})
    return scored.drop("rawPrediction")


def booking_cancellation_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probability that a booking ends cancelled, from what is known when it is made."""
    b = conformed(spark, feeds_dir).bookings.filter(F.col("booking_date").isNotNull())
    per = b.groupBy("booking_id").agg(
        *[
            F.first(c).alias(c)
            for c in [
                "booking_date", "booking_status", "tickets_count", "booked_at", "show_start_ts",
                "booking_channel", "coupon_code", "city_segment", "day_part", "show_date", "base_price",
                "loyalty_tier",
            ]
        ]
    )
    feats = per.select(
        "booking_id",
        "booking_date",
        F.coalesce(F.col("booking_status") == "CANCELLED", F.lit(False)).cast("int").alias("label"),
        "tickets_count",
        hours_between("booked_at", "show_start_ts").alias("lead_hours"),
        "booking_channel",
        F.col("coupon_code").isNotNull().cast("string").alias("has_coupon"),
        "city_segment",
        "day_part",
        F.weekday("show_date").alias("show_weekday"),
        "base_price",
        "loyalty_tier",
    )
    # Cancellation depends weakly on what is known at booking time: lead time
    # carries most of the signal, channel and price a little.  A shallow model
    # on those generalizes better than a deep one on every allowed feature.
    out = _classifier(
        spark, "cancellation", feats, "booking_id",
        ["booking_channel"],
        ["lead_hours", "base_price"],
        "booking_date",
        GBTClassifier(maxIter=30, maxDepth=2, stepSize=0.1, seed=7),
    )
    return out.select("booking_id", F.col("p").alias("cancel_probability"), "label")


def payment_failure_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Probability that a payment attempt fails, from gateway, method, retries, latency and hour."""
    p = conformed(spark, feeds_dir).payments.filter(F.col("payment_date").isNotNull())
    feats = p.select(
        "payment_id",
        "payment_date",
        F.coalesce(F.col("payment_status") == "FAILED", F.lit(False)).cast("int").alias("label"),
        "gateway_name",
        "payment_method",
        "retry_count",
        "gateway_latency_ms",
        F.hour("payment_ts").alias("pay_hour"),
    )
    out = _classifier(
        spark, "payment-failure", feats, "payment_id",
        ["gateway_name", "payment_method"],
        ["retry_count", "gateway_latency_ms", "pay_hour"],
        "payment_date",
    )
    return out.select("payment_id", F.col("p").alias("failure_probability"), "label")


#: What shows may be grouped by to forecast their seats; the empty grouping is all shows alike.
FORECAST_GROUPS = [[], ["movie_id"], ["theater_id"], ["day_part", "is_weekend_show"], ["movie_id", "is_weekend_show"], ["movie_id", "day_part"]]
VALIDATION_START = "2026-02-01"


def _group_medians(train: DataFrame, groups: list[str]) -> DataFrame:
    """Median seats of each group of shows; the median has the smallest absolute error of any one guess."""
    return train.groupBy(*groups).agg(F.percentile_approx("actual_seats", 0.5, 1000).cast("double").alias("predicted_seats"))


def _forecast(shows: DataFrame, medians: DataFrame, overall: DataFrame, groups: list[str]) -> DataFrame:
    """Each show with its group's median, or that of all shows where its group is new."""
    found = with_scalars(shows, overall.withColumnRenamed("predicted_seats", "_overall"))
    found = found.join(medians, groups, "left") if groups else found.withColumn("predicted_seats", F.col("_overall"))
    return found.withColumn("predicted_seats", F.coalesce("predicted_seats", "_overall", F.lit(0.0))).drop("_overall")


def show_occupancy_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Predicted paid seats of each show on or after the cut-off, from its schedule attributes.

    Few shows sell very many seats, so the forecast is the median of similar earlier
    shows.  Which attributes make shows similar is chosen on the last months before
    the cut-off, after fitting on those before them.
    """
    c = conformed(spark, feeds_dir)
    attributes = sorted({x for groups in FORECAST_GROUPS for x in groups})
    shows = gd.shows_with_totals(c.shows, c.bookings).filter(F.col("show_status").isNull() | (F.col("show_status") != "CANCELLED"))
    shows = shows.select(
        "show_id", "show_date", F.col("booked_seats").alias("actual_seats"),
        *[F.coalesce(F.col(x).cast("string"), F.lit("<null>")).alias(x) for x in attributes],
    ).checkpoint(eager=True)
    train, test = shows.filter(F.col("show_date") < CUTOFF), shows.filter(F.col("show_date") >= CUTOFF)
    early, late = train.filter(F.col("show_date") < VALIDATION_START), train.filter(F.col("show_date") >= VALIDATION_START)
    error = F.avg(F.abs(F.col("predicted_seats") - F.col("actual_seats")))
    trials = [
        _forecast(late, _group_medians(early, g), _group_medians(early, []), g).agg(error.alias("error")).withColumn("k", F.lit(k))
        for k, g in enumerate(FORECAST_GROUPS)
    ]
    best = reduce(DataFrame.union, trials).orderBy(F.col("error").asc_nulls_last(), "k").first()["k"]
    groups = FORECAST_GROUPS[best]
    medians = _group_medians(train, groups)
    predicted = _forecast(test, medians, _group_medians(train, []), groups)
    mean = train.agg(F.avg("actual_seats").alias("_mean"))
    errors = with_scalars(predicted, mean).agg(error.alias("mae"), F.avg(F.abs(F.col("_mean") - F.col("actual_seats"))).alias("mean_mae")).first()
    path = new_run_dir(spark, "model-occupancy")
    medians.write.parquet(f"{path}/medians")
    metrics = {"grouped_by": groups, "test_mae": errors["mae"], "baseline_mae": errors["mean_mae"]}
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.json(f"{path}/metrics")
    return predicted.select("show_id", "predicted_seats", "actual_seats")


def customer_kmeans_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Four behavioral segments of paying customers (frequency, spend, party size), standardized.

    MLlib's k-means runs first; Lloyd steps then continue on the DataFrame
    until no customer changes segment, so the result is an exact fixed point.
    The four centroids (a 4 x 3 table) are the only values brought to the
    driver between steps.
    """
    b = conformed(spark, feeds_dir).bookings.filter(paid())
    per = b.groupBy("customer_id").agg(
        F.count_distinct("booking_id").cast("double").alias("frequency"),
        F.sum(F.col("realized_revenue").cast("decimal(18,2)")).cast("double").alias("monetary"),
        F.avg("tickets_count").alias("avg_tickets"),
    )
    feats = ["frequency", "monetary", "avg_tickets"]
    stats = per.agg(*[F.avg(f).alias(f"_m_{f}") for f in feats], *[F.stddev_pop(f).alias(f"_s_{f}") for f in feats])
    z = with_scalars(per, stats).select(
        "customer_id",
        *[
            F.when(F.col(f"_s_{f}") > 0, (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}")).otherwise(F.lit(0.0)).alias(f"z_{f}")
            for f in feats
        ],
    ).checkpoint(eager=True)
    zc = [f"z_{f}" for f in feats]
    vec = VectorAssembler(inputCols=zc, outputCol="features").transform(z)
    km = KMeans(k=4, seed=11, maxIter=300, tol=0.0).fit(vec)
    assigned = km.transform(vec).select("customer_id", *zc, F.col("prediction").alias("segment")).checkpoint(eager=True)
    # Each step makes the segments strictly tighter, so the steps come to an end.
    while True:
        cents = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in zc]).collect()
        dist = [
            sum((F.col(c) - F.lit(float(r[c]))) ** 2 for c in zc).alias(f"_d{int(r['segment'])}") for r in cents
        ]
        nearest = F.lit(None).cast("int")
        best = F.lit(float("inf"))
        d = assigned.select("customer_id", *zc, "segment", *dist)
        for r in cents:
            s = int(r["segment"])
            better = F.col(f"_d{s}") < best - 1e-12
            nearest = F.when(better, F.lit(s)).otherwise(nearest)
            best = F.when(better, F.col(f"_d{s}")).otherwise(best)
        own = F.lit(None).cast("double")
        for r in cents:
            s = int(r["segment"])
            own = F.when(F.col("segment") == s, F.col(f"_d{s}")).otherwise(own)
        # Move only when another centroid is strictly nearer (ties keep the segment).
        new_seg = F.when(best < own - 1e-12, nearest).otherwise(F.col("segment"))
        nxt = d.select("customer_id", *zc, new_seg.cast("int").alias("segment"), F.col("segment").alias("_old")).checkpoint(eager=True)
        moved = nxt.filter(F.col("segment") != F.col("_old")).limit(1).count()
        assigned = nxt.drop("_old")
        if moved == 0:
            break
    path = new_run_dir(spark, "model-kmeans")
    assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in zc]).write.mode("overwrite").parquet(f"{path}/centroids")
    return assigned.select("customer_id", F.col("segment").cast("int"), *zc)


ID_BLOCKS = 4096


def _integer_ids(values: DataFrame, column: str, name: str) -> DataFrame:
    """A small integer for each distinct value, numbered block by block so that no task sees all of them."""
    block = F.pmod(F.xxhash64(column), F.lit(ID_BLOCKS)).cast("int")
    within = F.row_number().over(Window.partitionBy("_block").orderBy(column)) - 1
    return values.select(column).distinct().withColumn("_block", block).select(column, (within * ID_BLOCKS + F.col("_block")).alias(name))


def movie_recommendations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Top five movies per customer that they have not booked, from implicit-feedback ALS.

    Paid tickets per (customer, movie) are the implicit signal; ALS learns customer and
    movie factors from who books what together.  Every movie that a customer has not
    booked is scored, so each gets five while that many are left.  The catalog's
    factors are sent to all tasks, once their number is known to be small.
    """
    b = conformed(spark, feeds_dir).bookings.filter(paid() & F.col("customer_id").isNotNull() & F.col("movie_id").isNotNull())
    strength = b.groupBy("customer_id", "movie_id").agg(F.sum("tickets_count").cast("float").alias("strength"))
    users, items = _integer_ids(strength, "customer_id", "u"), _integer_ids(strength, "movie_id", "i")
    ratings = strength.join(users, "customer_id").join(items, "movie_id").checkpoint(eager=True)
    columns = "customer_id string, movie_id string, rank int, score double"
    if ratings.isEmpty():
        return spark.createDataFrame([], columns)
    als = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=10, regParam=0.05, alpha=10.0, seed=5)
    model = als.fit(ratings)
    names = ratings.select(F.col("i").alias("id"), "movie_id").distinct()
    catalog = model.itemFactors.join(names, "id").orderBy("movie_id")
    if catalog.count() > MOST_MOVIES:
        raise ValueError(f"more than {MOST_MOVIES} movies to score for each customer")
    rows = catalog.collect()
    movies = np.array([r["movie_id"] for r in rows])
    factors = np.array([r["features"] for r in rows])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.stack(batch["features"]) @ factors.T
            for row, booked in enumerate(batch["booked"]):
                scores[row, np.isin(movies, booked)] = -np.inf
            order = np.argsort(-scores, axis=1, kind="stable")[:, :5]
            row, rank = np.nonzero(np.isfinite(np.take_along_axis(scores, order, axis=1)))
            at = order[row, rank]
            yield pd.DataFrame({"customer_id": batch["customer_id"].to_numpy()[row], "movie_id": movies[at], "rank": rank + 1, "score": scores[row, at]})

    booked = ratings.groupBy(F.col("u").alias("id")).agg(F.first("customer_id").alias("customer_id"), F.collect_set("movie_id").alias("booked"))
    return model.userFactors.join(booked, "id").select("customer_id", "features", "booked").mapInPandas(best, columns)
