"""Mining jobs over the current snapshot: segments, a score model and
near-duplicate descriptions.

k-means and the regression model use Spark ML estimators; near-duplicate
search uses MinHash signatures and banded locality-sensitive hashing built
from Spark SQL functions, so candidate pairs come from an equi-join on band
keys and never from comparing all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parse import first_digits, flag_is_true, lenient_float, lenient_int, round_to_int
from storelens.functions.text import alnum_words, shingle_hashes
from storelens.operators.pairs import DEFAULT_BLOCK, pairs_across_groups, pairs_within_groups
from storelens.sources.tables import materialize, materialize_round

# ---- k-means segments -----------------------------------------------------


def segment_features(latest: DataFrame) -> DataFrame:
    installs = first_digits(F.col("minInstalls"), "int")
    ratings = lenient_int(F.col("ratings"), "int")
    score = lenient_float(F.col("score"), "float")
    t = latest.select("appId", installs.alias("i"), ratings.alias("r"), score.cast("double").alias("s"))
    ok = (
        F.col("i").isNotNull() & F.col("r").isNotNull() & F.col("s").isNotNull() & ~F.isnan("s")
        & (F.col("i") >= 0) & (F.col("r") >= 0) & (F.col("s") >= 0)
    )
    return t.where(ok).select(
        "appId",
        F.log10(F.col("i").cast("double") + 1).alias("x"),
        F.log10(F.col("r").cast("double") + 1).alias("y"),
        F.col("s").alias("z"),
    )


def _distances(centers: list[tuple[float, float, float]]):
    return [
        (F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 + (F.col("z") - cz) ** 2
        for cx, cy, cz in centers
    ]


def _refill(assigned: DataFrame, centers: list, empty: list[int]) -> None:
    """Move the centers of ``empty`` segments to the apps farthest from any
    other. Fewer distinct apps than segments leave
    some empty."""
    kept = [c for i, c in enumerate(centers) if i not in empty]
    away = F.least(*_distances(kept)) if len(kept) > 1 else _distances(kept)[0]
    far = assigned.select("x", "y", "z", away.alias("away")).distinct().where("away > 0").orderBy(
        F.desc("away"), "x", "y", "z"
    ).limit(len(empty)).collect()
    for i, row in zip(empty, far):
        centers[i] = (row["x"], row["y"], row["z"])


def _nearest(centers: list[tuple[float, float, float]]):
    """Index of the nearest center, ties to the lower index (a JVM expression)."""
    dists = _distances(centers)
    closest = F.least(*dists) if len(dists) > 1 else dists[0]
    pick = None
    for i, d in enumerate(dists):
        pick = F.when(d == closest, F.lit(i)) if pick is None else pick.when(d == closest, F.lit(i))
    return pick


def app_segments(latest: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means segments at a fixed point of Lloyd's iteration.

    Spark ML's k-means (k-means|| start) gives the first centers; Lloyd rounds
    then continue with the assignment as a JVM expression and the new centers
    as one small aggregate (k rows), until no app changes segment. An app
    only moves to a strictly nearer center, so every round lowers the total
    squared distance and the rounds end. Only the k centers ever reach the
    driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = materialize(segment_features(latest), "segment_features")
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, featuresCol="features").fit(vec)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    assigned, assigned_path = materialize_round(feats.withColumn("segment", _nearest(centers).cast("int")), "segments")
    while True:
        means = assigned.groupBy("segment").agg(F.avg("x"), F.avg("y"), F.avg("z")).collect()
        new_centers = list(centers)
        for row in means:
            new_centers[row[0]] = (row[1], row[2], row[3])
        empty = sorted(set(range(len(centers))) - {row[0] for row in means})
        if empty and means:
            _refill(assigned, new_centers, empty)
        nxt, assigned_path = materialize_round(assigned.withColumn("__prev", F.col("segment")).withColumn(
            "segment", _nearest(new_centers).cast("int")
        ), "segments", assigned_path)
        centers = new_centers
        moved = nxt.where(F.col("segment") != F.col("__prev")).limit(1).count()
        assigned = nxt.drop("__prev")
        if moved == 0:
            break
    return assigned.select("appId", "segment", "x", "y", "z")


# ---- score model ------------------------------------------------------------


def utf8_byte_sum(c) -> F.Column:
    """Sum of the UTF-8 bytes of a string."""
    hexed = F.hex(F.encode(c, "UTF-8"))
    pairs = F.regexp_extract_all(hexed, F.lit("[0-9A-F]{2}"), 0)
    return F.aggregate(pairs, F.lit(0).cast("bigint"),
                       lambda acc, h: acc + F.conv(h, 16, 10).cast("bigint"))


def score_features(latest: DataFrame) -> DataFrame:
    score = lenient_float(F.col("score"), "float").cast("double")
    return latest.select(
        "appId",
        F.coalesce(F.nullif(F.col("genre"), F.lit("")), F.lit("(none)")).alias("genre_text"),
        F.coalesce(F.nullif(F.col("contentRating"), F.lit("")), F.lit("(none)")).alias("rating_text"),
        F.log1p(F.coalesce(first_digits(F.col("minInstalls"), "bigint"), F.lit(0)).cast("double")).alias("f_installs"),
        F.log1p(F.greatest(F.coalesce(lenient_int(F.col("ratings"), "bigint"), F.lit(0)), F.lit(0)).cast("double")).alias("f_ratings"),
        F.log1p(F.greatest(F.coalesce(lenient_int(F.col("reviews"), "bigint"), F.lit(0)), F.lit(0)).cast("double")).alias("f_reviews"),
        (lenient_int(F.col("ratings"), "bigint").isNull()).cast("double").alias("f_ratings_missing"),
        F.coalesce(round_to_int(F.col("price")), F.lit(-1)).cast("double").alias("f_price"),
        F.coalesce(flag_is_true("free"), F.lit(False)).cast("double").alias("f_free"),
        F.coalesce(flag_is_true("adSupported"), F.lit(False)).cast("double").alias("f_ads"),
        F.coalesce(flag_is_true("containsAds"), F.lit(False)).cast("double").alias("f_contains_ads"),
        F.coalesce(F.year(F.col("ParseReleasedDayYear").try_cast("date")), F.lit(0)).cast("double").alias("f_year"),
        F.coalesce(F.length("summary"), F.lit(0)).cast("double").alias("f_summary_len"),
        score.alias("label"),
        (utf8_byte_sum(F.col("appId")) % 5 == 0).alias("in_holdout"),
    ).where(F.col("label").isNotNull() & ~F.isnan("label"))


# Training holds its rows in memory at many times their size on disk, so a
# partition is bounded by rows, not by the bytes it is read from.
TRAINING_ROWS = 100_000


def in_training_parts(train: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``train`` in partitions of about ``rows`` rows; as it is if it fits in one."""
    parts = math.ceil(train.count() / rows)
    return train.repartition(parts, "appId") if parts > 1 else train


def score_model(latest: DataFrame, model_path: str | None = None) -> tuple[DataFrame, dict]:
    """Train a gradient-boosted tree model of the star score on non-holdout
    apps and score every rated app. Returns predictions and a metrics dict
    with the holdout RMSE and the genre-mean baseline RMSE."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = materialize(score_features(latest), "score_features")
    train = data.where(~F.col("in_holdout"))
    numeric = ["f_installs", "f_ratings", "f_reviews", "f_ratings_missing", "f_price", "f_free",
               "f_ads", "f_contains_ads", "f_year", "f_summary_len"]
    stages = [
        StringIndexer(inputCols=["genre_text", "rating_text"], outputCols=["genre_ix", "rating_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["genre_ix", "rating_ix"], outputCols=["genre_oh", "rating_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["genre_oh", "rating_oh"], outputCol="features",
                        handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=11,
                     stepSize=0.1),
    ]
    model = Pipeline(stages=stages).fit(in_training_parts(train))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data).select(
        "appId",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(5.0)).alias("predicted_score"),
        "in_holdout", "label", "genre_text",
    )
    genre_mean = train.groupBy("genre_text").agg(F.avg("label").alias("__gm"))
    overall = train.agg(F.avg("label")).first()[0]
    hold = scored.where("in_holdout").join(genre_mean, "genre_text", "left").withColumn("__om", F.lit(overall))
    metrics_row = hold.agg(
        F.sqrt(F.avg((F.col("predicted_score") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.coalesce(F.col("__gm"), F.col("__om")) - F.col("label")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("holdout_apps"),
    ).first()
    metrics = metrics_row.asDict() if metrics_row else {}
    return scored.select("appId", "predicted_score", "in_holdout"), metrics


# ---- near-duplicate descriptions -------------------------------------------


def _band_keys(sets: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """One row (``key``, ``set_id``) for each set and band; the key is the hash of
    the band's MinHash values.

    The values are plain minimums over the exploded sets, which each task works out
    for its own rows before anything is shuffled.
    """
    n_hash = bands * rows_per_band
    mins = sets.select("set_id", F.explode("sh").alias("s")).groupBy("set_id").agg(
        *[F.min(F.xxhash64(F.lit(i), "s")).alias(f"m{i}") for i in range(n_hash)]
    )
    keys = [
        F.xxhash64(F.lit(b), *[f"m{i}" for i in range(b * rows_per_band, (b + 1) * rows_per_band)]) for b in range(bands)
    ]
    return mins.select("set_id", F.explode(F.array(*keys)).alias("key"))


def _similar_sets(sets: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs (``group_a``, ``group_b``) with a Jaccard index of at least ``threshold``."""
    ids = candidates.select(F.explode(F.array("member_a", "member_b")).alias("set_id")).distinct()
    wanted = sets.join(ids, "set_id", "left_semi").dropDuplicates(["set_id"])
    a = wanted.select(F.col("set_id").alias("group_a"), F.col("sh").alias("sh_a"))
    b = wanted.select(F.col("set_id").alias("group_b"), F.col("sh").alias("sh_b"))
    both = candidates.select(F.col("member_a").alias("group_a"), F.col("member_b").alias("group_b")).join(a, "group_a").join(b, "group_b")
    common = both.select("group_a", "group_b", F.size(F.array_intersect("sh_a", "sh_b")).alias("n"), (F.size("sh_a") + F.size("sh_b")).alias("sizes"))
    return common.select("group_a", "group_b", (F.col("n") / (F.col("sizes") - F.col("n"))).alias("similarity")).where(
        F.col("similarity") >= threshold
    )


def similar_summaries_approx(
    latest: DataFrame, threshold: float = 0.7, bands: int = 12, rows_per_band: int = 4,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Pairs of apps whose description shingle sets have Jaccard >= ``threshold``.

    Each distinct text is cut into shingles once, however many apps share it.
    Distinct shingle sets get ``bands * rows_per_band`` MinHash values (min of
    a seeded 64-bit hash over the set). Sets sharing all hashes of any band
    become candidates through an equi-join on the band's hash; the exact
    Jaccard index is then computed for candidates only. A pair at Jaccard 0.9
    is missed with probability (1 - 0.9**4)**12, about 3e-6. Apps sharing an
    identical set pair with each other at similarity 1. Every pair expansion
    goes through the blocked pair operators, so no task builds the pairs of a
    whole hot group. Texts, shingles and sets are told apart by 64-bit hashes.
    """
    described = materialize(
        latest.where(F.col("summary").isNotNull()).select("appId", "summary", F.xxhash64("summary").alias("text_id")), "summaries"
    )
    # Words become a column first, so that they are extracted once for each text.
    words = described.select("text_id", "summary").distinct().select("text_id", alnum_words(F.col("summary")).alias("words"))
    hashed = words.select("text_id", shingle_hashes(F.col("words")).alias("sh"))
    texts = materialize(
        hashed.select("text_id", "sh", F.when(F.size("sh") > 0, F.xxhash64("sh")).alias("set_id")), "summary_shingles"
    ).where("set_id IS NOT NULL")
    keyed = materialize(_band_keys(texts, bands, rows_per_band), "summary_bands")
    # A band hash that many sets share (one template text with small edits) is
    # cut into blocks of pairs.
    candidates = materialize(
        pairs_within_groups(keyed, ["key"], "set_id", block).select("member_a", "member_b").distinct(), "summary_candidates"
    )
    similar = materialize(_similar_sets(texts, candidates, threshold), "similar_sets")
    # Apps of two similar sets pair across them; apps sharing one set pair
    # with each other. Both expansions are blocked, so a set reused by a huge
    # number of apps spreads its pairs over many tasks.
    members = materialize(described.select("appId", "text_id").join(texts.select("text_id", "set_id"), "text_id").select("set_id", "appId"), "summary_sets")
    in_pairs = similar.select(F.explode(F.array("group_a", "group_b")).alias("set_id")).distinct()
    cross_set = pairs_across_groups(similar, members.join(in_pairs, "set_id", "left_semi"), "set_id", "appId", block)
    same_set = pairs_within_groups(members, ["set_id"], "appId", block).withColumn("similarity", F.lit(1.0))
    pairs = cross_set.select("member_a", "member_b", "similarity").unionByName(same_set.select("member_a", "member_b", "similarity"))
    return pairs.select(
        F.least("member_a", "member_b").alias("appId_a"),
        F.greatest("member_a", "member_b").alias("appId_b"),
        "similarity",
    )
