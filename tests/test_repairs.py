"""Cases with results worked out by hand: odd numbers and dates, CSV files of
different column orders, late events, and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storelens.functions.parse import lenient_date, round_to_int
from storelens.operators.aggregate import above_share_of_total
from storelens.plans.mining import app_segments
from storelens.plans.reports import genre_yearly_growth
from storelens.sources.csv import scan_csv
from storelens.streaming import feed


def test_only_plain_numbers_and_years_parse(spark):
    rows = spark.createDataFrame([("5f",), ("5d",), ("12345",), ("2018",), ("2018-3",), ("2.5",), (None,)], "v string")
    got = rows.select(round_to_int("v"), lenient_date("v")).collect()
    assert [r[0] for r in got] == [None, None, 12345, 2018, None, 3, None]
    assert [r[1] for r in got] == [None, None, None, dt.date(2018, 1, 1), dt.date(2018, 3, 1), None, None]


def test_csv_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,extra,x\n4,0,3\n")
    got = scan_csv(spark, str(tmp_path), columns=["x", "y"]).collect()
    assert sorted(map(tuple, got)) == [("1", "2"), ("3", "4")]


def test_events_of_any_lateness_count(spark, tmp_path):
    def event(number, at):
        return (number, "a.b", "U", at, at, None, None, None, None, None, None, None)

    columns = (
        "change_id long, appId string, op string, changed_at timestamp_ntz, received_at timestamp_ntz, minInstalls string,"
        "score string, price string, free string, adSupported string, genre string, title string"
    )
    source = str(tmp_path / "feed")
    now = dt.datetime(2024, 3, 10, 12, 30)
    for number, hours in enumerate((0, 1, 100, 1000)):
        spark.createDataFrame([event(number, now - dt.timedelta(hours=hours))], columns).write.mode("append").parquet(source)
    got = feed.hourly_change_counts(spark, source, str(tmp_path / "out"), files_per_batch=1)
    assert got.agg(F.sum("changes")).first()[0] == 4


def test_segments_take_the_largest_install_count_and_are_never_empty(spark):
    rows = [(f"app{i}", str(10 ** (i % 10)), str(i * i), f"{i % 5}.5") for i in range(200)]
    rows.append(("huge", "2147483647", "2147483647", "5.0"))
    latest = spark.createDataFrame(rows, "appId string, minInstalls string, ratings string, score string")
    got = app_segments(latest).groupBy("segment").count().collect()
    assert len(got) == 8 and sum(r["count"] for r in got) == len(rows)


def test_growth_counts_only_the_year_before(spark):
    rows = [("a", 2000)] * 2 + [("a", 2001)] * 3 + [("a", 2003), (None, 2003), (None, 2004)]
    got = genre_yearly_growth(spark.createDataFrame(rows, "genre string, year int")).collect()
    assert {(r.genre, r.year): (r.apps, r.prev_apps, r.change) for r in got} == {
        ("a", 2000): (2, 0, 2), ("a", 2001): (3, 2, 1), ("a", 2003): (1, 0, 1), (None, 2003): (1, 0, 1), (None, 2004): (1, 1, 0),
    }


def test_share_of_total_is_strict(spark):
    groups = spark.createDataFrame([("a", 1), ("b", 49), ("c", 50)], "g string, n long")
    assert [r.g for r in above_share_of_total(groups, ["n"], 0.49).collect()] == ["c"]
    assert above_share_of_total(groups.limit(0), ["n"], 0.1).count() == 0
