"""Reports over the prepared catalog.

The twelve *coded* reports keep the catalog's historical output format: the
grouping keys as raw text, then each measure named after the column it was
computed from (a count of ``appId`` is called ``appId``). The *titled*
reports answer the question each coded report's title asks. Every report is
one partial + final aggregate; top-k variants plan as bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parse import flag_is_false, flag_is_true
from storelens.operators.aggregate import (
    above_share_of_total,
    group_aggregate,
    having_all_above,
    top_n,
    top_n_per_group,
)

INSTALL_BAND_LABELS = ("0-10000", "10001-100000", "100001-1000000", "1000001-10000000", "4.0", "5.0")


def _long_sum(c):
    return F.sum(c.cast("bigint"))


# ---- coded reports --------------------------------------------------------

def free_paid_install_distribution(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["free", "minInstalls_bin"], {"appId": F.count})


def avg_iap_price(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["free"], {"inAppProductPrice": F.avg})


def apps_per_genre(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["genre"], {"appId": F.count})


def genre_install_distribution(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["genre", "minInstalls_bin"], {"appId": F.count})


def genre_avg_score(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["genre"], {"score": lambda c: F.avg(c.cast("double"))})


def genre_by_year_band(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["year_bin", "genre"], {"appId": F.count})


def apps_per_developer(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["developer"], {"appId": F.count})


def consistent_developers(prepared: DataFrame, threshold: int = 10000) -> DataFrame:
    sums = group_aggregate(prepared, ["developer"], {"minInstalls": _long_sum, "ratings": _long_sum})
    return having_all_above(sums, {"minInstalls": threshold, "ratings": threshold})


def installs_by_ad_support(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["adSupported"], {"minInstalls": _long_sum})


def apps_by_ads_and_free(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["adSupported", "free"], {"inAppProductPrice_bin": F.count})


def ad_genre_avg_installs(prepared: DataFrame) -> DataFrame:
    ads = prepared.where(flag_is_true("adSupported"))
    return group_aggregate(ads, ["adSupported", "genre"], {"minInstalls": F.avg})


def ad_support_by_genre(prepared: DataFrame) -> DataFrame:
    return group_aggregate(prepared, ["adSupported", "genre"], {"appId": F.count})


# Coded reports in their historical order, with the folder name each is
# written to (names kept exactly as the catalog team has always used them).
CODED_REPORTS = (
    ("free_vs_paid_installation_distribution", free_paid_install_distribution),
    ("average_price_of_in_app_products", avg_iap_price),
    ("number_of_apps_in_each_genre", apps_per_genre),
    ("genre_vs_total_number_of_app_downloads", genre_install_distribution),
    ("genre_vs_average_review_score", genre_avg_score),
    ("most_prevalent_genre_in_each_year", genre_by_year_band),
    ("top_5_developers_with_highest_number_of_apps", apps_per_developer),
    ("most_consistent_developers", consistent_developers),
    ("effect_of_in_app_advertisment_on_number_of_installs", installs_by_ad_support),
    ("effect_on_the_price_of_in_app_products_of_free_apps", apps_by_ads_and_free),
    ("top_5_genres_by_average_app_installs_for_ad_supported_apps", ad_genre_avg_installs),
    ("disturbution_of_ad_supported_apps_across_genres", ad_support_by_genre),
)


# ---- titled reports -------------------------------------------------------

def genre_total_downloads(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("genre").agg(_long_sum(F.col("minInstalls")).alias("installs"))


def top_genre_per_year(prepared: DataFrame, year_col: str = "year") -> DataFrame:
    counts = prepared.groupBy(year_col, "genre").agg(F.count(F.lit(1)).alias("apps"))
    best = top_n_per_group(counts, [year_col], [F.desc("apps")], 1, "__r", ranking=F.rank)
    return best.select(year_col, "genre", "apps")


def top_developers(prepared: DataFrame, n: int = 5) -> DataFrame:
    counts = prepared.groupBy("developer").agg(F.count(F.lit(1)).alias("apps"))
    return top_n(counts, n, [F.desc("apps"), F.asc("developer")])


def five_star_developers(prepared: DataFrame, threshold: int = 10000) -> DataFrame:
    per_dev = prepared.groupBy("developer").agg(
        _long_sum(F.col("minInstalls")).alias("installs"),
        F.min("score").alias("__min_score"),
    )
    return per_dev.where((F.col("installs") > threshold) & (F.col("__min_score") == 5.0)).select(
        "developer", "installs"
    )


def iap_price_by_ad_support(prepared: DataFrame) -> DataFrame:
    free = prepared.where(flag_is_true("free"))
    return free.groupBy("adSupported").agg(F.avg("inAppProductPrice").alias("avg_price"))


def top_ad_genres(prepared: DataFrame, n: int = 5) -> DataFrame:
    ads = prepared.where(flag_is_true("adSupported"))
    means = ads.groupBy("genre").agg(F.avg("minInstalls").alias("avg_installs"))
    return top_n(means, n, [F.desc("avg_installs"), F.asc("genre")])


# ---- further catalog reports ----------------------------------------------

def major_genres(prepared: DataFrame, share: float = 0.02) -> DataFrame:
    counts = prepared.groupBy("genre").agg(F.count(F.lit(1)).alias("apps"))
    return above_share_of_total(counts, ["apps"], share)


def install_band_rollup(prepared: DataFrame) -> DataFrame:
    return (
        prepared.rollup("free", "minInstalls_bin")
        .agg(F.count(F.lit(1)).alias("apps"))
    )


def genre_flag_cube(prepared: DataFrame) -> DataFrame:
    cube = prepared.cube("genre", "free", "adSupported").agg(
        (F.grouping("genre") * 4 + F.grouping("free") * 2 + F.grouping("adSupported"))
        .cast("int").alias("rollup"),
        F.count(F.lit(1)).alias("apps"),
        _long_sum(F.col("minInstalls")).alias("installs"),
    )
    return cube.select("genre", "free", "adSupported", "rollup", "apps", "installs")


def genre_install_pivot(prepared: DataFrame) -> DataFrame:
    """One row per genre, one count column per install band.

    The band values are listed up front, so the pivot needs no extra job to
    discover them and compiles to one aggregate with conditional counts.
    """
    names = {label: "apps_" + label.replace("-", "_").replace(".", "_") for label in INSTALL_BAND_LABELS}
    pivot = prepared.groupBy("genre").pivot("minInstalls_bin", list(INSTALL_BAND_LABELS)).agg(
        F.count(F.lit(1))
    )
    cols = [F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name)
            for label, name in names.items()]
    out = pivot.select("genre", *cols)
    total = sum((F.col(n) for n in names.values()), F.lit(0)).cast("bigint")
    return out.withColumn("total", total)


def genre_yearly_growth(prepared: DataFrame) -> DataFrame:
    """Apps per genre and year next to the count of the year before.

    The previous row of the small per-(genre, year) counts is used only if it
    is of the year before, so a year gap gives 0.
    """
    counts = prepared.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("apps"))
    by_year = Window.partitionBy("genre").orderBy("year")
    adjacent = F.lag("year").over(by_year) == F.col("year") - 1
    prev_apps = F.when(adjacent, F.lag("apps").over(by_year)).otherwise(F.lit(0)).cast("bigint")
    return counts.select(
        "genre", "year", "apps", prev_apps.alias("prev_apps"), (F.col("apps") - prev_apps).alias("change")
    )


def top_apps_per_genre(prepared: DataFrame, n: int = 3) -> DataFrame:
    per_app = prepared.groupBy("genre", "appId").agg(F.max("minInstalls").alias("minInstalls"))
    ranked = top_n_per_group(per_app, ["genre"], [F.desc("minInstalls"), F.asc("appId")], n)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "appId", "minInstalls")


def ad_install_effect(prepared: DataFrame) -> DataFrame:
    """How many times the installs of comparable apps without ads a genre's apps
    with ads typically have.

    Apps are comparable if they share genre, free flag and release-year band. Only
    sets with both kinds of app count, each as much as it has apps with ads. Rows
    whose flags read as neither true nor false are left out.
    """
    read = {c: F.when(flag_is_true(c), True).when(flag_is_false(c), False) for c in ("adSupported", "free")}
    rows = prepared.select("genre", "year_bin", "minInstalls", *[flag.alias(c) for c, flag in read.items()])
    installs = F.log10(1 + F.col("minInstalls").cast("double"))
    sets = rows.where("adSupported IS NOT NULL AND free IS NOT NULL").groupBy("genre", "free", "year_bin").agg(
        F.count_if("adSupported").alias("with_ads"), F.count_if(~F.col("adSupported")).alias("without_ads"),
        (F.avg(F.when(F.col("adSupported"), installs)) - F.avg(F.when(~F.col("adSupported"), installs))).alias("gap"),
    )
    return sets.where("with_ads > 0 AND without_ads > 0").groupBy("genre").agg(
        F.sum("with_ads").alias("with_ads"), F.sum("without_ads").alias("without_ads"),
        F.pow(F.lit(10.0), F.sum(F.col("gap") * F.col("with_ads")) / F.sum("with_ads")).alias("install_ratio"),
    )
