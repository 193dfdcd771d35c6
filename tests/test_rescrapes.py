"""Score changes between successive scrapes, against a plain-Python pairing."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens import jobs
from storelens.functions.parse import lenient_float
from tests.compare import assert_same_rows

RAW_SCHEMA = "appId string, scrapedAt string, genre string, score string"


def inflation_by_pairing(rows):
    """rows: (appId, scrapedAt, scraped_at, genre, score) with readable time and score."""
    scrapes = {}
    for app, text, t, genre, score in rows:
        scrapes[(app, text)] = (t, text, genre, score)
    per_app = {}
    for (app, _), s in scrapes.items():
        per_app.setdefault(app, []).append(s)
    per_genre = {}
    for seq in per_app.values():
        seq.sort(key=lambda s: (s[0], s[1]))
        for before, after in zip(seq, seq[1:]):
            per_genre.setdefault(after[2], []).append(after[3] - before[3])
    out = []
    for genre, changes in per_genre.items():
        mean = sum(changes) / len(changes)
        if mean > 0:
            out.append((genre, len(changes), mean, sum(c > 0 for c in changes), sum(c < 0 for c in changes)))
    return out


def test_rating_inflation_on_tables(spark, sf0001):
    raw = jobs.raw_listings(spark, sf0001)
    readable = raw.select(
        "appId", "scrapedAt", F.col("scrapedAt").try_cast("timestamp").alias("t"), "genre",
        lenient_float(F.col("score"), "double").alias("s"),
    ).where("t IS NOT NULL AND s IS NOT NULL AND NOT isnan(s)")
    expected = inflation_by_pairing([tuple(r) for r in readable.collect()])
    assert_same_rows(jobs.rating_inflation(spark, sf0001).collect(), expected)
