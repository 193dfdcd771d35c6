"""Change-feed merging, history and sessions against plain-Python replays.

Each test runs the Spark plan and a straightforward event-by-event replay of
the same rules over (a) small hand-built feeds with the awkward cases and
(b) the sf0.001 tables.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storelens import jobs
from storelens.plans import changes
from storelens.plans.changes import STATE_COLUMNS
from tests.compare import assert_same_rows

EVENT_SCHEMA = (
    "change_id bigint, appId string, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    "minInstalls string, score string, price string, free string, adSupported string, genre string, title string"
)
START_SCHEMA = "appId string, " + ", ".join(f"{c} string" for c in STATE_COLUMNS)
OPS = {"I": "I", "INSERT": "I", "U": "U", "UPDATE": "U", "D": "D", "DELETE": "D"}
VALUE_ORDER = ("minInstalls", "score", "price", "free", "adSupported", "genre", "title")


def T(h, m=0, s=0):
    return dt.datetime(2024, 3, 1, h, m, s)


def ev(cid, app, op, t, **vals):
    return (cid, app, op, t, t + dt.timedelta(seconds=30), *[vals.get(c) for c in VALUE_ORDER])


def start_row(app, **vals):
    return (app, *[vals.get(c) for c in STATE_COLUMNS])


# Made-up feed for the test: deletes and re-creation, repeats, unknown ops,
# same-instant events, late arrivals and updates that set nothing.
HAND_START = [
    start_row("a", title="A", genre="Tools", score="4.0"),
    start_row("b", title="B", genre="Games"),
    start_row("c", title="C"),
]
HAND_EVENTS = [
    ev(1, "a", "U", T(1), score="4.5"),
    ev(1, "a", "U", T(1), score="4.5"),  # delivered twice
    ev(2, "a", "delete", T(2)),
    ev(3, "a", " i ", T(3), title="A2"),
    ev(4, "b", "upsert", T(1), title="nope"),  # unknown op
    ev(5, "b", "U", T(5)),  # sets nothing
    ev(7, "c", "U", T(4), genre="X"),
    ev(6, "c", "U", T(4), genre="Y"),  # same instant: id 7 wins
    ev(8, "d", "I", T(6), title="D", price="1"),
    ev(9, "d", "D", T(6)),  # same instant, later id: deleted
    ev(10, "e", "U", T(7), genre="New"),
    ev(11, "c", "D", T(0)),  # late arrival of an early delete
]


def replay(start, events, as_of=None):
    """Event-by-event replay: returns {appId: (fields..., last_changed_at)}."""
    state = {r[0]: dict(zip(STATE_COLUMNS, r[1:])) for r in start}
    last = {}
    seen = {}
    for e in events:
        seen[e[0]] = e
    applicable = []
    for e in seen.values():
        op = OPS.get((e[2] or "").strip().upper())
        if op is None or (as_of is not None and e[3] > as_of):
            continue
        applicable.append((e[3], e[0], op, e))
    for t, _, op, e in sorted(applicable, key=lambda x: (x[0], x[1])):
        app = e[1]
        last[app] = t
        if op == "D":
            state.pop(app, None)
            continue
        cur = state.setdefault(app, {c: None for c in STATE_COLUMNS})
        vals = dict(zip(VALUE_ORDER, e[5:]))
        for c in STATE_COLUMNS:
            if vals[c] is not None:
                cur[c] = vals[c]
    return [(app, *[s[c] for c in STATE_COLUMNS], last.get(app)) for app, s in state.items()]


def replay_history(start, events):
    seen = {e[0]: e for e in events}
    per_app = {}
    for e in seen.values():
        op = OPS.get((e[2] or "").strip().upper())
        if op:
            per_app.setdefault(e[1], []).append((e[3], e[0], op, e))
    apps = set(per_app) | {r[0] for r in start}
    start_by_app = {r[0]: dict(zip(STATE_COLUMNS, r[1:])) for r in start}
    out = []
    for app in apps:
        versions = []
        cur = start_by_app.get(app)
        if cur is not None:
            versions.append([None, None, None, dict(cur)])
        for t, cid, op, e in sorted(per_app.get(app, []), key=lambda x: (x[0], x[1])):
            if versions and versions[-1][2] is None and cur is not None:
                versions[-1][2] = t
            if op == "D":
                cur = None
                continue
            cur = dict(cur) if cur is not None else {c: None for c in STATE_COLUMNS}
            vals = dict(zip(VALUE_ORDER, e[5:]))
            for c in STATE_COLUMNS:
                if vals[c] is not None:
                    cur[c] = vals[c]
            versions.append([cid, t, None, dict(cur)])
        for cid, vf, vt, s in versions:
            out.append((app, cid, vf, vt, *[s[c] for c in STATE_COLUMNS], vt is None))
    return out


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND_START, START_SCHEMA), spark.createDataFrame(HAND_EVENTS, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def small(spark, sf0001):
    start = changes.start_state(jobs.latest(spark, sf0001))
    events = jobs.updates(spark, sf0001)
    return start, events


def test_merge_hand_built(hand):
    start, events = hand
    got = changes.merge_state(start, events).collect()
    assert_same_rows(got, replay(HAND_START, HAND_EVENTS))
    names = {r.appId: r for r in got}
    assert "d" not in names and names["a"].title == "A2" and names["a"].score is None
    assert names["c"].genre == "X" and names["c"].title is None and names["e"].genre == "New"


def test_snapshot_as_of_hand_built(hand):
    start, events = hand
    got = changes.snapshot_as_of(start, events, "2024-03-01 02:30:00").collect()
    assert_same_rows(got, replay(HAND_START, HAND_EVENTS, as_of=T(2, 30)))


def test_history_hand_built(hand):
    start, events = hand
    got = changes.listing_history(start, events).collect()
    assert_same_rows(got, replay_history(HAND_START, HAND_EVENTS))


def test_merge_on_tables(small):
    start, events = small
    got = changes.merge_state(start, events).collect()
    assert_same_rows(got, replay([tuple(r) for r in start.collect()], [tuple(r) for r in events.collect()]))


def test_history_on_tables(small):
    start, events = small
    got = changes.listing_history(start, events)
    expected = replay_history([tuple(r) for r in start.collect()], [tuple(r) for r in events.collect()])
    assert_same_rows(got.collect(), expected)
    current = got.where("is_current").select("appId", *STATE_COLUMNS)
    merged = changes.merge_state(start, events).select("appId", *STATE_COLUMNS)
    assert_same_rows(current.collect(), merged.collect())


def test_snapshot_after_last_change_equals_merge(small):
    start, events = small
    late = changes.snapshot_as_of(start, events, "2030-01-01 00:00:00").collect()
    assert_same_rows(late, changes.merge_state(start, events).collect())


def test_change_sessions(spark, small):
    _, events = small
    got = changes.change_sessions(events).collect()
    uniq = {r.change_id: r for r in events.collect()}
    per_app = {}
    for r in uniq.values():
        per_app.setdefault(r.appId, []).append((r.changed_at, r.change_id))
    expected = []
    for app, evs in per_app.items():
        evs.sort()
        start = prev = evs[0][0]
        n = 1
        for t, _ in evs[1:]:
            if t - prev >= dt.timedelta(minutes=30):
                expected.append((app, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((app, start, prev, n))
    assert_same_rows(got, expected)


def test_rejected_updates_reasons(spark):
    rows = [
        ev(1, "a", "X", T(1), title="t"),
        ev(2, "  ", "U", T(1), title="t"),
        (3, "b", "U", T(2), T(1), None, None, None, None, None, None, "t"),
        ev(4, "c", "U", T(1)),
        ev(5, "d", "D", T(1)),
        ev(5, "d", "D", T(1)),
    ]
    got = changes.rejected_updates(spark.createDataFrame(rows, EVENT_SCHEMA)).select("change_id", "reason")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "bad_op"), (2, "blank_app"), (3, "arrived_early"), (4, "empty_change")]


def test_busiest_apps_per_day_ties(spark):
    rows = [ev(i, app, "U", T(1, i), title="x") for i, app in enumerate(["b", "a", "c", "d", "d"])]
    got = changes.busiest_apps_per_day(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [(r.day_rank, r.appId, r.changes) for r in got] == [(1, "d", 2), (2, "a", 1), (3, "b", 1)]


def test_late_arrivals(spark):
    rows = [
        (1, "a", "U", T(1), T(1) + dt.timedelta(hours=2), None, None, None, None, None, None, "t"),
        (2, "a", "U", T(2), T(2) + dt.timedelta(seconds=90, microseconds=500), None, None, None, None, None, None, "t"),
    ]
    r = changes.late_arrivals(spark.createDataFrame(rows, EVENT_SCHEMA)).first()
    assert (r.changes, r.late_changes, r.max_delay_seconds) == (2, 1, 7200.0)


def churn_by_replay(owners, start, events):
    """Per-publisher (before, after) live app counts from the replayed feed."""
    live = {r[0] for r in replay(start, events)}
    counts = {}
    for app, dev in owners:
        if dev is None:
            continue
        before, after = counts.get(dev, (0, 0))
        counts[dev] = (before + 1, after + (app in live))
    return [(d, b, a, b - a) for d, (b, a) in counts.items() if a < b]


def test_developer_churn_hand_built(spark):
    # Made-up publishers for the test: "p1" loses "b", "p2" keeps "c" (deleted
    # early, then updated), "p3" loses "g" (deleted twice), and an app with no
    # publisher is not counted.
    start = HAND_START + [start_row("g", title="G"), start_row("x", title="X")]
    events = HAND_EVENTS + [ev(12, "b", "D", T(8)), ev(13, "g", "D", T(8)), ev(14, "g", "DELETE", T(9))]
    owners = [("a", "p1"), ("b", "p1"), ("c", "p2"), ("g", "p3"), ("x", None)]
    merged = changes.merge_state(spark.createDataFrame(start, START_SCHEMA), spark.createDataFrame(events, EVENT_SCHEMA))
    got = changes.developer_churn(spark.createDataFrame(owners, "appId string, developerId string"), merged)
    assert sorted(tuple(r) for r in got.collect()) == [("p1", 2, 1, 1), ("p3", 1, 0, 1)]
    assert sorted(churn_by_replay(owners, start, events)) == [("p1", 2, 1, 1), ("p3", 1, 0, 1)]


def test_developer_churn_on_tables(spark, sf0001):
    got = jobs.developer_churn(spark, sf0001).collect()
    latest = jobs.latest(spark, sf0001, [*STATE_COLUMNS, "developerId"])
    start = [tuple(r) for r in changes.start_state(latest).collect()]
    owners = [tuple(r) for r in latest.select("appId", "developerId").collect()]
    events = [tuple(r) for r in jobs.updates(spark, sf0001).collect()]
    assert_same_rows(got, churn_by_replay(owners, start, events))
