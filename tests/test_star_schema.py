"""The star schema and the repaired snapshot as tables: what joins to what."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.plans import developers
from storelens.plans.star_schema import check_keys, load_star_schema
from storelens.sources.tables import read_table, run_dir
from tests.compare import assert_same_rows


def test_joining_all_three_keeps_every_listing_once(spark, sf0001):
    inputs = jobs.latest(spark, sf0001), read_table(spark, sf0001, "developer_accounts"), read_table(spark, sf0001, "genre_catalog")
    folder = run_dir(spark, "star")
    for _ in range(2):  # the second run replaces the tables of the first
        star = load_star_schema(*inputs, folder)
    assert star.publishers.count() == inputs[1].count() + 1 and star.genres.count() == inputs[2].count() + 1
    joined = star.listings.join(star.publishers, "developer_id").join(star.genres, "genre_id")
    assert_same_rows(joined.select("appId").collect(), inputs[0].select("appId").collect())
    assert star.listings.where("developer_id = -1").count() > 0


def test_a_key_without_its_member_is_refused(spark):
    facts = spark.createDataFrame([(1,), (2,), (2,)], "genre_id int")
    check_keys(facts, spark.createDataFrame([(1,), (2,), (3,)], "genre_id int"), "genre_id")
    for members in ([(1,)], [(1,), (2,), (2,)]):
        with pytest.raises(ValueError, match="genre_id"):
            check_keys(facts, spark.createDataFrame(members, "genre_id int"), "genre_id")


# Publishers made up for the test: one clear match, two equal accounts, a match
# by name only, and an app that has its account already.
LISTINGS = [
    ("a", "99", " Moon  Forge ", "https://moon.example/apps"), ("b", "98", "Twins", "http://twins.example"),
    ("c", "97", "Moon Forge", "https://other.example"), ("d", " 1 ", "Moon Forge", "https://moon.example"), ("e", "96", None, None),
]
ACCOUNTS = [
    (1, "moon forge", "HTTP://MOON.example/", "NL"), (2, "Twins", "http://twins.example/a", None),
    (3, "twins", "http://twins.example/b", "DE"), (4, None, None, None),
]


def test_only_orphans_with_one_match_are_repaired(spark):
    latest = spark.createDataFrame(LISTINGS, "appId string, developerId string, developer string, developerWebsite string")
    accounts = spark.createDataFrame(ACCOUNTS, "developer_id bigint, developer string, website string, country string")
    repairs = developers.repair_orphan_listings(latest, accounts)
    assert_same_rows(repairs.collect(), [("a", "99", 1, 1), ("b", "98", 2, None), ("c", "97", 0, None), ("e", "96", 0, None)])
    corrected = developers.with_repaired_publishers(latest, repairs)
    assert_same_rows(corrected.collect(), [("a", "1", *LISTINGS[0][2:]), *LISTINGS[1:]])
    publishers = developers.app_publishers(corrected, accounts).where("appId IN ('a', 'b', 'd')")
    assert_same_rows(publishers.collect(), [("a", "1", "moon forge", "NL"), ("b", "98", None, None), ("d", " 1 ", "moon forge", "NL")])


def test_concentration_of_known_shares(spark, sf0001):
    genre = read_table(spark, sf0001, "genre_catalog").first().genre
    rows = [(genre, "1", "600+"), (genre.upper(), " 1", "150"), (genre, "2", "250"), (genre, "3", None), ("nowhere", "1", "5")]
    latest = spark.createDataFrame(rows, "genre string, developerId string, minInstalls string")
    found = jobs.genres.genre_concentration(latest, read_table(spark, sf0001, "genre_catalog")).collect()
    assert_same_rows(found, [(genre, 3, 1000, 0.75, 0.625)])
    none = jobs.genres.genre_concentration(latest.withColumn("minInstalls", F.lit("n/a")), read_table(spark, sf0001, "genre_catalog"))
    assert_same_rows(none.collect(), [(genre, 3, 0, None, None)])
