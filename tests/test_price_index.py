"""The price index against whole snapshots at each month's end."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from storelens import jobs
from storelens.plans.changes import merge_state
from storelens.plans.feed_reports import app_price_index
from tests.test_change_feed import EVENT_SCHEMA, START_SCHEMA, ev, start_row

# Made up for the test: a quiet month, a removed and a returning app, prices that
# are no number, and a change at the very start of a month.
STARTS = [start_row("a", price="2"), start_row("b", price="4.5"), start_row("c", price="free"), start_row("d", price="1")]
EVENTS = [
    ev(1, "a", "U", dt.datetime(2023, 12, 5), price="3"), ev(1, "a", "U", dt.datetime(2023, 12, 5), price="3"),
    ev(2, "a", "U", dt.datetime(2023, 12, 6), price="4"), ev(3, "b", "D", dt.datetime(2024, 1, 9)), ev(4, "b", "I", dt.datetime(2024, 1, 20), price="9"),
    ev(5, "c", "U", dt.datetime(2024, 1, 2), price="7"), ev(6, "d", "D", dt.datetime(2024, 1, 31)), ev(7, "d", "I", dt.datetime(2024, 3, 1), price="5"),
    ev(8, "a", "U", dt.datetime(2024, 4, 1), price="NaN"), ev(9, "e", "I", dt.datetime(2024, 4, 2), price="0"),
    ev(10, "c", "U", dt.datetime(2024, 4, 30, 23, 59), price="3.5"), ev(11, "c", "x", dt.datetime(2024, 5, 1), price="1"),
]


def price(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if 0 < value < math.inf else None


@pytest.mark.parametrize("source", ["made up", "tables"])
def test_index_matches_snapshots(spark, sf0001, source):
    if source == "tables":
        start, events = jobs.start_snapshot(spark, sf0001), jobs.updates(spark, sf0001)
    else:
        start, events = spark.createDataFrame(STARTS, START_SCHEMA), spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    times = [r.changed_at for r in events.select("changed_at").collect()]
    before, index, expected = {r.appId: price(r.price) for r in start.collect()}, 100.0, []
    month = min(times).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while month <= max(times):
        following = (month + dt.timedelta(days=32)).replace(day=1)
        now = {r.appId: price(r.price) for r in merge_state(start, events.where(events.changed_at < following)).collect()}
        ratios = [now[a] / before[a] for a in now if now[a] and before.get(a)]
        change = math.exp(sum(map(math.log, ratios)) / len(ratios)) if ratios else None
        index *= change or 1
        expected.append((month.date(), len(ratios), pytest.approx(change) if ratios else None, pytest.approx(index)))
        before, month = now, following
    assert [tuple(r) for r in app_price_index(start, events).orderBy("month").collect()] == expected


def test_no_events_no_months(spark):
    assert app_price_index(spark.createDataFrame(STARTS, START_SCHEMA), spark.createDataFrame([], EVENT_SCHEMA)).count() == 0
