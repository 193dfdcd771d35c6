"""Merged sightings, genres of one publisher, and the effect of ads, on rows made up
for the test with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.plans.changes import STATE_COLUMNS
from storelens.plans.feed_reports import reconciled_catalog
from storelens.plans.genres import genre_affinity
from storelens.plans.reports import ad_install_effect


def at(hour):
    return dt.datetime(2024, 3, 1, hour)


def test_each_field_comes_from_its_last_sighting(spark):
    def row(app, when, title=None, price=None):
        return (app, when, *[{"title": title, "price": price}.get(c) for c in STATE_COLUMNS])

    fields = ", ".join(f"{c} string" for c in STATE_COLUMNS)
    scrapes = [
        row("a", "2024-03-01 02:00:00.000000", "scraped", "1"), row("a", "2024-03-01 02:00:00.000000", "scraped", "1"),
        row("b", "2024-03-01 05:00:00.000000", "back", None), row("c", "2024-03-01 01:00:00.000000", "C", "3"),
        row("d", "2024-03-01 04:00:00.000000", "same time", "4"), row("e", None, "no time", "5"),
    ]
    events = [
        (1, "I", *row("a", at(1), "older", "9")), (2, "update", *row("a", at(3), None, "2")), (2, "update", *row("a", at(3), None, "2")),
        (3, "I", *row("b", at(1), "B", "7")), (4, "D", *row("b", at(4))), (5, "D", *row("c", at(2))),
        (6, "U", *row("d", at(4), "", None)), (7, "upsert", *row("d", at(9), "ignored", "0")), (8, "D", *row("never", at(1))),
    ]
    got = reconciled_catalog(
        spark.createDataFrame(scrapes, f"appId string, scrapedAt string, {fields}"),
        spark.createDataFrame(events, f"change_id long, op string, appId string, changed_at timestamp_ntz, {fields}"),
    ).collect()
    assert {r.appId: (r.title, r.price, r.last_seen_at, r.last_source) for r in got} == {
        "a": ("scraped", "2", at(3), "feed"), "b": ("back", None, at(5), "scrape"), "d": ("", "4", at(4), "feed"),
        "e": ("no time", "5", None, "scrape"),
    }
    assert len(got) == 4


def test_publishers_shared_by_genres(spark):
    genres = spark.createDataFrame(
        [(1, "Art", "App", ["ART"]), (2, "Board", "Game", None), (3, "Cards", "Game", [])],
        "genre_id int, genre string, family string, aliases array<string>",
    )
    rows = [("art ", "1"), ("Art", " 1"), ("board", "1"), ("Art", "2"), ("Board", "2"), ("Cards", "2"), ("Cards", "3"), ("Art", "4"), ("other", "5"), ("Art", None)]
    got = genre_affinity(spark.createDataFrame(rows, "genre string, developerId string"), genres).collect()
    # Four publishers; Art has three of them, Board and Cards two each.
    assert {tuple(r)[:5]: r.lift for r in got} == {
        ("Art", "Board", 3, 2, 2): pytest.approx(4 / 3), ("Art", "Cards", 3, 2, 1): pytest.approx(2 / 3),
        ("Board", "Cards", 2, 2, 1): pytest.approx(1.0),
    }


def test_ads_are_compared_within_comparable_apps(spark):
    rows = [
        ("G", "1", "x", "1", 999), ("G", "true", "x", "Yes", 999), ("G", "1", "x", "0", 99),  # ten times
        ("G", "0", "x", "1", 9), ("G", "0", "x", "false", 9999),  # a thousandth
        ("G", "1", "y", "1", 10**9), ("G", "1", "x", "maybe", 10**9), ("H", "1", "x", "1", 5),  # nothing to compare with
    ]
    got = ad_install_effect(spark.createDataFrame(rows, "genre string, free string, year_bin string, adSupported string, minInstalls int"))
    assert [tuple(r) for r in got.collect()] == [("G", 3, 2, pytest.approx(10 ** ((1 + 1 - 3) / 3)))]
