"""Reports on the feed against plain event-by-event replays.

Each test runs on a feed made up for the test, with awkward cases and one very
busy app, and on the sf0.001 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens import jobs
from storelens.plans import changes, feed_reports
from storelens.plans.changes import STATE_COLUMNS
from tests.compare import assert_same_rows
from tests.test_change_feed import EVENT_SCHEMA, HAND_EVENTS, HAND_START, OPS, START_SCHEMA, T, ev, replay


def day(n, hour=0):
    return dt.datetime(2024, 3, n, hour)


# Repeated deletes, a delete of an unknown app, a return within the same instant,
# quiet days, and an app with most of all events.
EVENTS = HAND_EVENTS + [
    ev(30, "b", "D", day(3)), ev(31, "b", "D", day(4)), ev(32, "b", "I", day(7, 12), title="B3"),
    ev(33, "never", "D", day(5)), ev(34, "a", "D", day(5, 1)), ev(35, "a", "U", day(5, 1), title="A2"),
    ev(36, "b", "D", day(12)),
] + [ev(100 + i, "hot", "IUUDDUI"[i % 7], T(0, i // 60, i % 60) + dt.timedelta(hours=3 * i), title=f"t{i // 3}") for i in range(90)]
SCRAPED = [
    ("a", "2024-03-01 01:00:00.000000", "A", None, "4.5"), ("a", "2024-03-01 01:00:00.000000", "A", None, "4.5"),
    ("a", "2024-03-01 00:59:59.999999", "x", "y", "z"), ("a", "2024-03-06 00:00:00.000000", " A2", "T", None),
    ("b", "2024-03-05 00:00:00.000000", "B", "T", "1"), ("quiet", "2024-03-05 00:00:00.000000", "Q", "T", "1"),
] + [("hot", f"2024-03-{n:02d} 06:00:00.000000", f"t{n}", None, None) for n in range(1, 15)]


@pytest.fixture(scope="module", params=["made up", "tables"])
def inputs(request, spark, sf0001):
    """Scrapes, start snapshot and feed as DataFrames."""
    if request.param == "tables":
        return jobs.raw_listings(spark, sf0001), jobs.start_snapshot(spark, sf0001), jobs.updates(spark, sf0001)
    raw = spark.createDataFrame(SCRAPED, "appId string, scrapedAt string, title string, genre string, score string")
    raw = raw.selectExpr("*", *[f"CAST(NULL AS STRING) {c}" for c in STATE_COLUMNS if c not in raw.columns])
    return raw, spark.createDataFrame(HAND_START, START_SCHEMA), spark.createDataFrame(EVENTS, EVENT_SCHEMA)


def applied(events):
    """The feed's events in order, once each, those with unknown operations left out."""
    once = {e.change_id: e for e in events.collect() if e.op.strip().upper() in OPS}
    return [(OPS[e.op.strip().upper()], e) for e in sorted(once.values(), key=lambda e: (e.changed_at, e.change_id))]


def test_audit_matches_replay(inputs):
    raw, _, events = inputs
    scrapes = {(r.appId, dt.datetime.fromisoformat(r.scrapedAt)): r for r in raw.collect()}
    feed, expected = {}, []
    moments = [((e.changed_at, 0, i), op, e) for i, (op, e) in enumerate(applied(events))]
    moments += [((at, 1, i), None, r) for i, ((_, at), r) in enumerate(scrapes.items())]
    for (at, _, _), op, row in sorted(moments, key=lambda m: m[0]):
        if op == "D":
            feed.pop(row.appId, None)
        elif op:
            feed.setdefault(row.appId, {}).update({c: (row[c], at) for c in STATE_COLUMNS if row[c] is not None})
        else:
            said = feed.get(row.appId, {})
            expected += [(row.appId, at, c, row[c], *said[c]) for c in STATE_COLUMNS if c in said and said[c][0] != row[c]]
    assert expected
    assert_same_rows(feed_reports.feed_scrape_audit(raw, events).collect(), expected)


def test_daily_size_matches_replay(inputs):
    _, start, events = inputs
    order = applied(events)
    days = sorted({e.changed_at.date() for e in events.collect()})
    live, expected, today = {r.appId for r in start.collect()}, [], days[0]
    while today <= days[-1]:
        before = set(live)
        for op, e in order:
            if e.changed_at.date() == today:
                (live.discard if op == "D" else live.add)(e.appId)
        expected.append((today, len(live), len(live - before), len(before - live)))
        today += dt.timedelta(days=1)
    assert_same_rows(feed_reports.daily_catalog_size(start, events).collect(), expected)
    assert expected[-1][1] == changes.merge_state(start, events).count()


def test_outages_match_replay(inputs):
    _, start, events = inputs
    live, gone, expected = {r.appId for r in start.collect()}, {}, []
    for op, e in applied(events):
        if op == "D" and e.appId in live:
            live.remove(e.appId)
            gone[e.appId] = e
        elif op != "D":
            live.add(e.appId)
            if removal := gone.pop(e.appId, None):
                hours = (e.changed_at - removal.changed_at).total_seconds() / 3600
                expected.append((removal.change_id, e.appId, removal.changed_at, e.changed_at, hours))
    expected += [(e.change_id, e.appId, e.changed_at, None, None) for e in gone.values()]
    assert_same_rows(feed_reports.app_outages(start, events).collect(), expected)


@pytest.mark.parametrize("since, until", [("2024-03-02 00:00:00", "2024-04-09 00:00:00"), ("2024-03-05 00:30:00", "2024-03-05 01:00:00")])
def test_diff_matches_two_replays(inputs, since, until):
    _, start, events = inputs
    rows = [tuple(r) for r in start.collect()], [tuple(r) for r in events.collect()]
    old, new = ({r[0]: r[1:-1] for r in replay(*rows, as_of=dt.datetime.fromisoformat(at))} for at in (since, until))
    expected = [(app, "added", None, None, None) for app in new.keys() - old.keys()]
    expected += [(app, "removed", None, None, None) for app in old.keys() - new.keys()]
    expected += [
        (app, "changed", c, a, b)
        for app in old.keys() & new.keys() for c, a, b in zip(STATE_COLUMNS, old[app], new[app]) if a != b
    ]
    assert_same_rows(feed_reports.catalog_diff(start, events, since, until).collect(), expected)
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    back = feed_reports.catalog_diff(start, events, until, since).collect()
    assert_same_rows([(r[0], turned[r[1]], r[2], r[4], r[3]) for r in back], expected)


def test_no_events(inputs):
    raw, start, events = inputs
    none = events.limit(0)
    assert feed_reports.feed_scrape_audit(raw, none).count() == 0
    assert feed_reports.daily_catalog_size(start, none).count() == 0
    assert feed_reports.app_outages(start, none).count() == 0
    assert feed_reports.catalog_diff(start, none, "2024-01-01", "2025-01-01").count() == 0
