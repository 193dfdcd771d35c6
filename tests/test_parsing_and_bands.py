"""Edge cases of the lenient parsers, flags and bands, with ANSI mode on."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from storelens.functions import parse
from storelens.operators.binning import (
    CLOSED_BANDS,
    INSTALL_BANDS,
    YEAR_BANDS,
    IAP_PRICE_BANDS,
    band_index,
    closed_band,
    half_open_band,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_first_digits(spark):
    values = [None, "n/a", "$0.99 - $9.99", "$4.99", "1,000+", "-5", "5000000000", ""]
    assert one_column(spark, values, lambda c: parse.first_digits(c, "int")) == [0, None, 0, 4, 1, 5, None, None]


def test_lenient_int(spark):
    values = ["12", "12.7", "-12.7", "1e3", "many", None, " 7 ", "3.5K", "99999999999"]
    assert one_column(spark, values, parse.lenient_int) == [12, 12, -12, None, None, None, 7, None, None]


def test_lenient_float(spark):
    got = one_column(spark, ["4.5", "junk", None, "NaN", "", " 4.25 ", "1e0"], parse.lenient_float)
    assert got[0] == 4.5 and got[1] is None and got[2] is None and math.isnan(got[3])
    assert got[4] is None and got[5] == 4.25 and got[6] == 1.0


def test_round_to_int(spark):
    assert one_column(spark, ["0.49", "0.5", "2.5", "-2.5", "$1", "free", "1e12"], parse.round_to_int) == [
        0, 1, 3, -3, None, None, None]


def test_lenient_date(spark):
    values = ["2020-03-05", "2020-03-05 10:00:00", "Mar 5, 2020", "2018", "2020-02-30", "2019/03/05", "2016-7"]
    assert one_column(spark, values, parse.lenient_date) == [
        dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, dt.date(2018, 1, 1), None, None, dt.date(2016, 7, 1)]


def test_flags(spark):
    values = ["1", "true", "0", "false", "junk", None, " TRUE ", "Y", "no"]
    assert one_column(spark, values, parse.flag_is_true) == [True, True, False, False, False, None, True, True, False]
    assert one_column(spark, values, parse.flag_is_false) == [False, False, True, True, False, None, False, False, True]


def test_normalized_op(spark):
    values = ["I", " insert", "UPDATE", "d", "Delete ", "upsert", "X", "", None]
    assert one_column(spark, values, parse.normalized_op) == ["I", "I", "U", "D", "D", None, None, None, None]


def test_install_bands_put_range_ends_in_the_next_band(spark):
    values = [9999, 10000, 10000000, 1000000000, None]
    got = one_column(spark, values, lambda c: half_open_band(c, INSTALL_BANDS), "int")
    assert got == ["0-10000", "10001-100000", "4.0", "5.0", None]


def test_year_bands(spark):
    got = one_column(spark, [1998, 1999, 2020, 2025], lambda c: half_open_band(c, YEAR_BANDS), "int")
    assert got == ["1900-1999", "2000-2005", "2021-2025", "6.0"]


def test_price_bands_and_nan(spark):
    got = one_column(spark, [0.5, 1.0, 999.0, 1000.0, float("nan")],
                     lambda c: half_open_band(c, IAP_PRICE_BANDS), "double")
    assert got == ["0-1", "2-10", "201-1000", "5.0", None]


def test_closed_bands(spark):
    spec = CLOSED_BANDS[0]
    assert one_column(spark, [1.0, 1.5, 10.0, 1001.0], lambda c: closed_band(c, spec), "double") == [
        "0-1", None, "2-10", None]


def test_half_open_band_matches_bucketizer_edges(spark):
    from pyspark.ml.feature import Bucketizer

    values = [float(v) for v in (0, 1, 9999, 10000, 10001, 99999, 100000, 5e6, 1e7, 1e9 - 1, 1e9, 5e9)]
    splits = [-float("inf")] + [float(e) for _, e in INSTALL_BANDS.ranges] + [float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    idx = Bucketizer(splits=splits, inputCol="v", outputCol="i").transform(df)
    labels = list(INSTALL_BANDS.labels) + ["4.0", "5.0"]
    rows = idx.select("i", half_open_band(F.col("v"), INSTALL_BANDS).alias("b"),
                      band_index(F.col("v"), INSTALL_BANDS).alias("j")).collect()
    assert all(labels[int(r.i)] == r.b and int(r.i) == r.j for r in rows)
