"""Genre views: mapping raw spellings to the genre catalog, family shares,
top words per genre.

The genre catalog is a lookup list (tens of rows whatever the catalog size);
its spelling lookup is broadcast to every task after a row-count check, and
joined by shuffle should it ever outgrow the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parse import first_digits
from storelens.functions.text import letter_words, strip_ws
from storelens.operators.aggregate import top_n_per_group
from storelens.operators.joins import broadcast_if_small


def genre_lookup(genres: DataFrame) -> DataFrame:
    """Lower-cased, trimmed spelling -> (genre_id, genre, family).

    Each catalog genre is reachable by its own name and by every alias; when
    several genres claim a spelling, the smallest ``genre_id`` wins.
    """
    names = genres.select(
        "genre_id", "genre", "family",
        F.explode(F.array_union(F.array(F.col("genre")), F.coalesce(F.col("aliases"), F.array()))).alias("name"),
    )
    keyed = names.select(F.lower(strip_ws(F.col("name"))).alias("__gkey"), "genre_id", "genre", "family")
    best = keyed.groupBy("__gkey").agg(F.min_by(F.struct("genre_id", "genre", "family"), F.col("genre_id")).alias("g"))
    return best.select("__gkey", "g.genre_id", "g.genre", "g.family")


def with_canonical_genre(df: DataFrame, genres: DataFrame, raw_col: str = "genre") -> DataFrame:
    """Append ``canon_genre_id``, ``canon_genre`` and ``canon_family`` (NULL when unmatched)."""
    lookup = genre_lookup(genres).select(
        "__gkey",
        F.col("genre_id").alias("canon_genre_id"),
        F.col("genre").alias("canon_genre"),
        F.col("family").alias("canon_family"),
    )
    keyed = df.withColumn("__gkey", F.lower(strip_ws(F.col(raw_col))))
    return keyed.join(broadcast_if_small(lookup), "__gkey", "left").drop("__gkey")


def genre_normalization(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw genre with its canonical genre and listing count."""
    counts = raw.where(F.col("genre").isNotNull()).groupBy(F.col("genre").alias("raw_genre")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    mapped = with_canonical_genre(counts, genres, "raw_genre")
    return mapped.select(
        "raw_genre",
        F.col("canon_genre_id").alias("genre_id"),
        F.col("canon_genre").alias("genre"),
        F.col("canon_family").alias("family"),
        "listings",
    )


def family_install_share(prepared: DataFrame, genres: DataFrame) -> DataFrame:
    """Rows, installs and install share per genre family (NULL for unmatched)."""
    per_genre = prepared.groupBy("genre").agg(
        F.count(F.lit(1)).alias("apps"), F.sum(F.col("minInstalls").cast("bigint")).alias("installs")
    )
    mapped = with_canonical_genre(per_genre, genres)
    fam = mapped.groupBy(F.col("canon_family").alias("family")).agg(
        F.sum("apps").cast("bigint").alias("apps"), F.sum("installs").cast("bigint").alias("installs")
    )
    total = F.sum("installs").over(Window.partitionBy())  # at most a handful of family rows
    return fam.withColumn(
        "share", F.when(total != 0, F.col("installs") / total)
    )


def genre_top_words(latest: DataFrame, genres: DataFrame, n: int = 10, min_length: int = 4) -> DataFrame:
    """The ``n`` words found in the most current descriptions of each genre."""
    rows = with_canonical_genre(
        latest.where(F.col("summary").isNotNull()).select("appId", "genre", "summary"), genres
    ).where(F.col("canon_genre").isNotNull())
    words = rows.select(
        F.col("canon_genre").alias("genre"),
        "appId",
        F.explode(F.array_distinct(letter_words(F.col("summary"), min_length))).alias("word"),
    )
    # The snapshot has one row per app and each row's words are distinct, so
    # counting rows counts distinct apps without a distinct-aggregate shuffle.
    counts = words.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("apps"))
    ranked = top_n_per_group(counts, ["genre"], [F.desc("apps"), F.asc("word")], n, "word_rank")
    return ranked.select("genre", F.col("word_rank").cast("int"), "word", "apps")


def paid_price_by_genre(prepared: DataFrame, genres: DataFrame) -> DataFrame:
    """Price profile of paid apps (typed price above 0) per canonical genre.

    Genres are mapped through the genre catalog so spelling variants add up;
    unmatched spellings form the NULL genre.
    """
    paid = prepared.where(F.col("price") > 0).groupBy("genre").agg(
        F.count(F.lit(1)).alias("apps"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.col("price").cast("bigint")).alias("price_total"),
    )
    mapped = with_canonical_genre(paid, genres)
    per_genre = mapped.groupBy(F.col("canon_genre").alias("genre")).agg(
        F.sum("apps").cast("bigint").alias("paid_apps"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum("price_total") / F.sum("apps")).alias("avg_price"),
    )
    return per_genre


def genre_concentration(latest: DataFrame, genres: DataFrame) -> DataFrame:
    """How few publishers hold a genre's installs: their number, the leader's
    share and the Herfindahl index (the sum of squared shares).

    Listings shrink to one row per genre and publisher before genres are
    mapped. Genres outside the catalog are left out; a genre without installs
    has no shares.
    """
    installs = F.coalesce(first_digits("minInstalls", "bigint"), F.lit(0))
    held = latest.groupBy("genre", F.trim("developerId").alias("publisher")).agg(F.sum(installs).alias("held"))
    mapped = with_canonical_genre(held, genres).where("canon_genre IS NOT NULL")
    held = mapped.groupBy(F.col("canon_genre").alias("genre"), "publisher").agg(F.sum("held").alias("held"))
    total = F.sum("held")
    share = F.when(total > 0, total.cast("double"))
    return held.groupBy("genre").agg(
        F.count(F.lit(1)).alias("publishers"), total.alias("installs"), (F.max("held") / share).alias("top_share"),
        (F.sum(F.col("held").cast("double") * F.col("held")) / (share * share)).alias("herfindahl"),
    )


def genre_affinity(latest: DataFrame, genres: DataFrame) -> DataFrame:
    """Pairs of genres in which the same publishers work, and how far their number
    exceeds chance (``lift``; 1 is what chance would give).

    Each publisher becomes its set of catalog genres, and equal sets are counted
    before pairs are formed, so a pair is listed once for each distinct set.
    Listings without a publisher, and genres outside the catalog, are left out.
    """
    works = latest.where("developerId IS NOT NULL").select("genre", F.trim("developerId").alias("publisher")).distinct()
    mapped = with_canonical_genre(works, genres).where("canon_genre IS NOT NULL")
    publishers = mapped.groupBy("publisher").agg(F.array_sort(F.collect_set("canon_genre")).alias("genres"))
    sets = publishers.groupBy("genres").agg(F.count(F.lit(1)).alias("publishers"))
    # A genre paired with itself counts the publishers that work in it.
    pairs = sets.select("genres", "publishers", F.explode("genres").alias("genre_a")).select(
        "genre_a", F.explode("genres").alias("genre_b"), "publishers"
    ).where("genre_a <= genre_b").groupBy("genre_a", "genre_b").agg(F.sum("publishers").alias("publishers_both"))
    single = pairs.where("genre_a = genre_b")
    everyone = sets.agg(F.coalesce(F.sum("publishers"), F.lit(0))).first()[0]
    a = single.select("genre_a", F.col("publishers_both").alias("publishers_a"))
    b = single.select("genre_b", F.col("publishers_both").alias("publishers_b"))
    lift = F.col("publishers_both") * F.lit(float(everyone)) / (F.col("publishers_a").cast("double") * F.col("publishers_b"))
    return pairs.where("genre_a < genre_b").join(a, "genre_a").join(b, "genre_b").select(
        "genre_a", "genre_b", "publishers_a", "publishers_b", "publishers_both", lift.alias("lift")
    )
