"""Lasting tables: runs add up, repeats change nothing, and a stop does no harm.

The feed and the catalog are made up for the test (see test_change_feed)."""

from __future__ import annotations

import os
import random

import pytest

from storelens.plans import changes
from storelens.sources import lasting
from storelens.sources.tables import run_dir
from storelens.streaming import feed
from tests.compare import assert_same_rows
from tests.test_change_feed import EVENT_SCHEMA, HAND_EVENTS, HAND_START, START_SCHEMA, T, ev, replay, replay_history

EVENTS = HAND_EVENTS + [ev(20 + i, "abcdefgh"[i % 8], "IUUDU"[i % 5], T(i % 23, i), title=f"t{i}") for i in range(60)]


def slices(seed):
    """The feed in four overlapping deliveries, in no order of time."""
    draw = random.Random(seed)
    mixed = draw.sample(EVENTS, len(EVENTS))
    return [mixed[:30], mixed[20:45], mixed[40:], mixed[:5]]


@pytest.fixture
def start(spark):
    return spark.createDataFrame(HAND_START, START_SCHEMA)


def files_of(folder):
    """The table's own files, without those written beside it."""
    found = (os.path.join(base, f) for base, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))
    return sorted(path for path in found if ".update/" not in path)


def test_runs_add_up_to_the_replayed_feed(spark, start):
    catalog, history = run_dir(spark, "catalog"), run_dir(spark, "history")
    for part in slices(1):
        events = spark.createDataFrame(part, EVENT_SCHEMA)
        states = changes.update_catalog(start, events, catalog)
        versions = changes.update_history(start, events, history)
    assert_same_rows(states.collect(), replay(HAND_START, EVENTS))
    assert_same_rows(versions.collect(), replay_history(HAND_START, EVENTS))
    assert_same_rows(changes.read_catalog(spark, catalog).collect(), replay(HAND_START, EVENTS))
    assert [r.change_id for r in changes.read_unknown_ops(spark, catalog).collect()] == [4]


def test_a_repeated_run_writes_nothing(spark, start):
    catalog, history = run_dir(spark, "catalog"), run_dir(spark, "history")
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    before = []
    for _ in range(2):
        changes.update_catalog(start, events, catalog)
        changes.update_history(start, events, history)
        before.append(files_of(catalog) + files_of(history))
    assert before[0] == before[1]


def test_only_changed_parts_are_replaced(spark, start):
    catalog = run_dir(spark, "catalog")
    changes.update_catalog(start, spark.createDataFrame(EVENTS, EVENT_SCHEMA), catalog)
    before = set(files_of(catalog))
    changes.update_catalog(start, spark.createDataFrame([ev(900, "a", "U", T(23, 59), title="new")], EVENT_SCHEMA), catalog)
    assert len(before - set(files_of(catalog))) == 1


def test_the_catalog_is_not_read_again_to_find_what_changed(spark, start, monkeypatch):
    catalog, compare, compared = run_dir(spark, "catalog"), lasting._fingerprints, []
    monkeypatch.setattr(lasting, "_fingerprints", lambda parts: compared.extend(parts.inputFiles()) or compare(parts))
    for part in slices(3):
        changes.update_catalog(start, spark.createDataFrame(part, EVENT_SCHEMA), catalog)
    assert_same_rows(changes.read_catalog(spark, catalog).collect(), replay(HAND_START, EVENTS))
    assert not [path for path in compared if "/unknown_ops" not in path]


def test_apps_without_id_and_repeated_events_change_the_catalog_once(spark, start):
    catalog = run_dir(spark, "catalog")
    odd = [ev(901, None, "I", T(1), title="no id"), ev(902, "a", "U", T(23, 58)), ev(903, "", "D", T(2))]
    files, rows = [], []
    for events in (EVENTS, odd, odd + odd):
        changes.update_catalog(start, spark.createDataFrame(events, EVENT_SCHEMA), catalog)
        files.append(files_of(catalog))
        rows.append(sorted(map(str, changes.read_catalog(spark, catalog).collect())))
    assert files[0] != files[1] == files[2]
    assert rows[0] != rows[1] == rows[2]
    assert [r.title for r in changes.read_catalog(spark, catalog).where("appId IS NULL").collect()] == ["no id"]


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])  # every write that the two runs make
def test_a_stopped_run_is_made_good_by_the_next(spark, start, monkeypatch, stop_at):
    catalog = run_dir(spark, "catalog")
    first, second = (spark.createDataFrame(part, EVENT_SCHEMA) for part in (EVENTS[:40], EVENTS[40:]))
    write, calls = lasting._write_parts, []

    def broken(rows, path, others):
        calls.append(path)
        if len(calls) == stop_at:
            if others == "dynamic":  # some parts are already replaced when it stops
                write(rows.where("substr(part, 1, 1) < '2'"), path, others)
            raise ConnectionError("stopped by the test")
        write(rows, path, others)

    monkeypatch.setattr(lasting, "_write_parts", broken)
    for events in (first, second):
        try:
            changes.update_catalog(start, events, catalog)
        except ConnectionError:
            changes.update_catalog(start, events, catalog)
    assert len(calls) >= stop_at
    assert_same_rows(changes.read_catalog(spark, catalog).collect(), replay(HAND_START, EVENTS))


def test_a_stopped_stream_goes_on_where_it_ended(spark, start, monkeypatch):
    source, out = run_dir(spark, "feed"), run_dir(spark, "catalog")
    for part in slices(2):
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    update, batches = feed.update_catalog, []

    def broken(*args):
        update(*args)
        batches.append(1)
        if len(batches) == 2:  # the batch is merged, but the stream hasn't noted it yet
            raise ConnectionError("stopped by the test")

    monkeypatch.setattr(feed, "update_catalog", broken)
    with pytest.raises(Exception, match="stopped by the test"):
        feed.stream_listing_upserts(spark, start, source, out, files_per_batch=1)
    assert_same_rows(feed.stream_listing_upserts(spark, start, source, out, files_per_batch=1).collect(), replay(HAND_START, EVENTS))
    assert len(batches) == 5


def test_no_rows_make_an_empty_catalog(spark, start):
    nothing = spark.createDataFrame([], EVENT_SCHEMA)
    assert changes.update_catalog(start.limit(0), nothing, run_dir(spark, "catalog")).count() == 0
    assert changes.update_history(start.limit(0), nothing, run_dir(spark, "history")).count() == 0
