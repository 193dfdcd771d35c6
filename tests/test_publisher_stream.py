"""The enriched change stream appends each event once, also when it is stopped midway."""

from __future__ import annotations

import os
import shutil

import pytest

from storelens import jobs
from storelens.plans.developers import app_publishers
from storelens.sources.tables import read_table, run_dir
from storelens.streaming.feed import publisher_change_stream
from tests.compare import assert_same_rows


def write_file(rows, folder, name):
    """``rows`` as one Parquet file called ``name`` in ``folder``."""
    part = run_dir(rows.sparkSession, "part")
    rows.coalesce(1).write.parquet(part)
    [file] = [f for f in os.listdir(part) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(part, file), os.path.join(folder, name))


def test_a_stopped_stream_appends_each_event_once(spark, sf0001):
    feed = jobs.updates(spark, sf0001)
    publishers = app_publishers(jobs.latest(spark, sf0001, ["developerId"]), read_table(spark, sf0001, "developer_accounts"))
    source, out = run_dir(spark, "feed"), run_dir(spark, "enriched")
    write_file(feed.where("change_id % 3 = 0"), source, "a.parquet")
    write_file(feed.where("change_id % 3 < 2"), source, "b.parquet")  # repeats the first file
    with open(os.path.join(source, "c.parquet"), "wb") as broken:
        broken.write(b"cut short by the test")
    with pytest.raises(Exception):
        publisher_change_stream(spark, publishers, source, out, files_per_batch=1)
    os.remove(os.path.join(source, "c.parquet"))
    write_file(feed, source, "c.parquet")
    # The saved publishers count, not those that a later start brings.
    result = publisher_change_stream(spark, publishers.limit(0), source, out, files_per_batch=1)

    expected = feed.dropDuplicates(["change_id"]).join(publishers, "appId", "left").select(*result.columns)
    assert_same_rows(result.collect(), expected.collect())
    assert 0 < result.where("developerId IS NULL").count() < result.count()
