"""Headline statistics and profiles of the catalog, each one Spark job.

Global statistics are single-row aggregates: every task reduces its rows to
one partial result, and only those partial rows meet in the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.parse import flag_is_false, flag_is_true, lenient_int
from storelens.plans.catalog import (
    NUMERIC_COLUMNS,
    REQUIRED_RAW_COLUMNS,
    typed_expressions,
)


def total_apps(prepared: DataFrame) -> DataFrame:
    return prepared.agg(F.count(F.lit(1)).alias("total_apps"))


def max_reviews(prepared: DataFrame) -> DataFrame:
    return prepared.agg(F.max(lenient_int("reviews", "bigint")).alias("max_reviews"))


def avg_ratings(prepared: DataFrame) -> DataFrame:
    return prepared.agg(F.round(F.avg("ratings"), 2).alias("avg_ratings"))


def most_downloaded_app(prepared: DataFrame) -> DataFrame:
    """The row with the most installs, ties to the smallest ``appId``.

    ``max_by`` on ``(installs, -appId order)`` would need a reversible string
    order; a bounded top-1 (``TakeOrderedAndProject``) gives the same answer
    without a global sort.
    """
    return (
        prepared.where(F.col("minInstalls").isNotNull())
        .orderBy(F.desc("minInstalls"), F.asc("appId"))
        .limit(1)
        .select("appId", "minInstalls")
    )


def numeric_profile(prepared: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Max, min and two-decimal mean of each numeric column, one job in all."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.max(v).alias(f"{c}__max"), F.min(v).alias(f"{c}__min"),
                 F.round(F.avg(v), 2).alias(f"{c}__mean")]
    wide = prepared.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__max").alias("max"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__mean").alias("mean"))
        for c in columns
    ])
    return wide.select(F.inline(rows))


def mean_stddev(prepared: DataFrame) -> DataFrame:
    return prepared.agg(
        F.round(F.avg("minInstalls"), 2).alias("mean_num_of_installs"),
        F.stddev_samp(F.col("minInstalls").cast("double")).alias("standard_deviation_num_of_installs"),
        F.round(F.avg("inAppProductPrice"), 2).alias("mean_inAppProductPrice"),
        F.stddev_samp(F.col("inAppProductPrice").cast("double")).alias(
            "standard_deviation_inAppProductPrice"),
    )


def flag_counts(prepared: DataFrame) -> DataFrame:
    return prepared.agg(
        F.count_if(flag_is_true("free")).alias("free_count"),
        F.count_if(flag_is_false("free")).alias("paid_count"),
        F.count_if(flag_is_true("adSupported")).alias("ad_supported_count"),
        F.count_if(flag_is_true("containsAds")).alias("contains_ads_count"),
    )


# Raw column -> typed column name, for the columns that are parsed.
_PARSED = {
    "inAppProductPrice": "inAppProductPrice",
    "minInstalls": "minInstalls",
    "ratings": "ratings",
    "score": "score",
    "price": "price",
    "maxprice": "maxprice",
    "minprice": "minprice",
    "ParseReleasedDayYear": "newParseReleasedDayYear",
}


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Missing, blank and unparseable counts for each required raw column.

    All 19 columns are profiled in one aggregate over one scan; the wide
    result row is turned into one row per column with ``inline``.
    """
    by_name = typed_expressions()
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in REQUIRED_RAW_COLUMNS:
        raw_c = F.col(c)
        aggs.append(F.count_if(raw_c.isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(raw_c.isNotNull() & (F.trim(raw_c) == "")).alias(f"{c}__blanks"))
        if c in _PARSED:
            parsed = by_name[_PARSED[c]]
            bad = parsed.isNull()
            if c in ("inAppProductPrice", "score"):
                bad = bad | F.isnan(parsed)
            aggs.append(F.count_if(raw_c.isNotNull() & bad).alias(f"{c}__bad"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"),
                 F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__blanks").alias("blanks"),
                 F.col(f"{c}__bad").alias("unparseable"))
        for c in REQUIRED_RAW_COLUMNS
    ])
    return wide.select(F.inline(rows))
