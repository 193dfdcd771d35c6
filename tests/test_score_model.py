"""The score model must beat each genre's mean score on apps it never saw."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans.mining import in_training_parts, score_model


def test_error_on_held_out_apps_is_a_fifth_below_the_genre_mean(spark, sf001):
    columns = ["genre", "contentRating", "minInstalls", "ratings", "reviews", "price", "free", "adSupported", "containsAds",
               "ParseReleasedDayYear", "summary", "score"]
    scored, metrics = score_model(jobs.latest(spark, sf001, columns))
    assert metrics["holdout_apps"] > 100
    assert metrics["model_rmse"] <= 0.8 * metrics["baseline_rmse"]
    low, high, apps, rows = scored.agg(F.min("predicted_score"), F.max("predicted_score"), F.count_distinct("appId"), F.count("*")).first()
    assert 0 <= low <= high <= 5 and apps == rows


def test_training_parts_are_bounded_by_rows(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("cast(id AS string) AS appId")
    parts = in_training_parts(rows, rows=100).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) >= 8 and max(r["count"] for r in parts) < 300 and sum(r["count"] for r in parts) == 1000
    assert in_training_parts(rows, rows=1000) is rows
