"""The steps of preparation on rows worked out by hand. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.operators.aggregate import group_aggregate
from storelens.plans.catalog import RAW_COLUMNS, drop_duplicates, drop_incomplete, typed_catalog
from storelens.sources.tables import run_dir
from storelens.streaming.catalog import stream_genre_counts
from tests.compare import assert_same_rows

GOOD = {c: "x" for c in RAW_COLUMNS} | {
    "inAppProductPrice": "$0.99", "minInstalls": "100", "ratings": "5", "score": "4.5", "ParseReleasedDayYear": "2020-01-02",
    "price": "1.4", "maxprice": "2", "minprice": None, "scrapedAt": "2024-01-01 00:00:00",
}


def rows(spark, *changes):
    made = [{**GOOD, "appId": f"app{i}", **change} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in made], ", ".join(f"{c} string" for c in RAW_COLUMNS))


def ids(df):
    return sorted(r.appId for r in df.collect())


def test_incomplete_rows_are_dropped(spark):
    typed = typed_catalog(rows(
        spark, {}, {"title": None}, {"title": ""}, {"score": "NaN"}, {"score": "junk"}, {"ratings": "1e3"}, {"minInstalls": None},
        {"minInstalls": "5000000000"}, {"inAppProductPrice": None}, {"inAppProductPrice": "n/a"},
        {"ParseReleasedDayYear": "2020-02-30"}, {"developerId": None, "currency": None},
    ))
    # Empty text is a value; missing installs and prices read as 0; the columns
    # beyond the typed ones don't count.
    assert ids(drop_incomplete(typed)) == ["app0", "app11", "app2", "app6", "app8"]


def test_rows_that_type_alike_are_one(spark):
    same = {"appId": "a"}
    typed = typed_catalog(rows(
        spark, same, same, same | {"price": "1.2"}, same | {"scrapedAt": "later"}, same | {"score": "4.50"},
        same | {"price": "1.6"}, same | {"title": "X"}, same | {"title": "x "}, {"appId": "b"},
    ))
    assert ids(drop_duplicates(typed)) == ["a", "a", "a", "a", "b"]


def test_groups_name_measures_after_their_columns(spark):
    df = spark.createDataFrame(
        [("g", "1", 2.0, 5), ("g", "1", 4.0, None), ("g", None, None, 7), (None, "1", 1.0, 1)],
        "genre string, free string, score double, minInstalls int",
    )
    grouped = group_aggregate(df, ["genre", "free"], {"score": F.avg, "minInstalls": F.sum})
    assert grouped.columns == ["genre", "free", "score", "minInstalls"]
    assert_same_rows(grouped.collect(), [("g", "1", 3.0, 5), ("g", None, None, 7), (None, "1", 1.0, 1)])
    assert_same_rows(group_aggregate(df, [], {"score": F.count}).collect(), [(3,)])


def test_streamed_counts_hold_minus_zero_and_zero_for_one(spark):
    source = run_dir(spark, "exports")
    raw = rows(spark, {"appId": "a", "score": "-0"}, {"appId": "a", "score": "0"}, {"appId": "b", "score": "0.0"})
    raw.write.parquet(source)
    counted = stream_genre_counts(spark, source, run_dir(spark, "counts"))
    assert_same_rows(counted.collect(), [("x", 2)])
