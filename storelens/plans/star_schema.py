"""The current catalog as a star schema: a listing fact table with a publisher
and a genre dimension.

Each dimension has one unknown member, with key -1, that stands for whatever a
listing names but the dimension lacks. So every fact joins exactly one row of
each dimension, and totals over a join are totals over the catalog.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parse import first_digits, flag_is_false, flag_is_true, lenient_date, lenient_float
from storelens.operators.joins import broadcast_if_small
from storelens.plans.developers import unknown_publishers
from storelens.plans.genres import with_canonical_genre
from storelens.sources.tables import write_table

UNKNOWN = -1


class StarSchema(NamedTuple):
    listings: DataFrame
    publishers: DataFrame
    genres: DataFrame


def _flag(name: str) -> Column:
    return F.when(flag_is_true(name), F.lit(True)).when(flag_is_false(name), F.lit(False))


def listing_facts(latest: DataFrame, accounts: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per app of the snapshot ``latest``, with the keys of both dimensions."""
    key = F.trim("developerId")
    # Listings meet the few publishers without an account, not all accounts, so
    # a publisher with a large share of the catalog doesn't gather in one task.
    unknown = broadcast_if_small(unknown_publishers(latest, accounts).withColumn("is_unknown", F.lit(True)))
    rows = with_canonical_genre(latest.withColumn("publisher", key).join(unknown, "publisher", "left"), genres)
    score = lenient_float("score")
    return rows.select(
        "appId",
        F.when(F.col("publisher").isNotNull() & F.col("is_unknown").isNull(), key.try_cast("bigint"))
        .otherwise(UNKNOWN).cast("bigint").alias("developer_id"),
        F.coalesce("canon_genre_id", F.lit(UNKNOWN)).cast("int").alias("genre_id"),
        lenient_date("ParseReleasedDayYear").alias("released"),
        _flag("free").alias("is_free"), _flag("adSupported").alias("ad_supported"),
        first_digits("minInstalls", "bigint").alias("installs"),
        F.when(~F.isnan(score), score).alias("score"),
    )


def with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension and one more row with key -1 and no other value."""
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in dimension.schema if f.name != key]
    kind = dimension.schema[key].dataType
    # An aggregate of no rows is one row, also where the dimension is empty.
    unknown = dimension.limit(0).agg(F.count(F.lit(1))).select(F.lit(UNKNOWN).cast(kind).alias(key), *others)
    return dimension.unionByName(unknown)


def check_keys(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise ValueError if a fact's key is missing from the dimension or is there twice."""
    used = facts.select(key).distinct()
    members = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
    bad = used.join(members, key, "left").where("members IS NULL OR members > 1").head(3)
    if bad:
        raise ValueError(f"{key} of the facts without exactly one row in its dimension: {[row[key] for row in bad]}")


def load_star_schema(latest: DataFrame, accounts: DataFrame, genres: DataFrame, out_dir: str) -> StarSchema:
    """Write the fact table and both dimensions under ``out_dir``, replacing
    those of an earlier run, and check that they fit together."""
    publishers = write_table(with_unknown_member(accounts, "developer_id"), os.path.join(out_dir, "publishers"))
    kinds = write_table(with_unknown_member(genres, "genre_id"), os.path.join(out_dir, "genres"))
    facts = write_table(listing_facts(latest, accounts, genres), os.path.join(out_dir, "listings"))
    check_keys(facts, publishers, "developer_id")
    check_keys(facts, kinds, "genre_id")
    return StarSchema(facts, publishers, kinds)
