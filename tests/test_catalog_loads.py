"""The lasting prepared catalog: loads add up, and reports read it."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from storelens import __main__ as command_line
from storelens import jobs
from storelens.plans import catalog
from storelens.plans.loads import load_listings, read_prepared_catalog
from storelens.sources.tables import run_dir
from tests.compare import assert_same_rows


def expected_log(raw):
    """Month by month in plain Python, over the typed rows."""
    typed = catalog.typed_catalog(raw, raw.scrapedAt.substr(1, 7).alias("month"))
    months = defaultdict(list)
    for row in typed.collect():
        months[row.month].append(tuple(row)[:-1])
    held, log = set(), []
    for month, rows in sorted(months.items()):
        complete = [r for r in rows if all(v is not None and v == v for v in r)]
        added = set(complete) - held
        held |= added
        log.append((month, len(rows), len(rows) - len(complete), len(complete) - len(added), len(added), len(held)))
    return log


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return jobs.raw_listings(spark, sf0001)


def read(log):
    return [(r.month.strftime("%Y-%m"), *r[1:]) for r in log.orderBy("month").collect()]


def test_loading_at_once_twice_or_by_month_gives_one_catalog(spark, raw):
    expected, months = expected_log(raw), sorted({r[0] for r in expected_log(raw)})
    at_once, by_month = run_dir(spark, "catalog"), run_dir(spark, "catalog")
    for _ in range(2):
        assert read(load_listings(raw, at_once)) == expected
    for month in [*months[:2], months[0], *months[2:]]:
        log = load_listings(raw.where(raw.scrapedAt.startswith(month)), by_month)
    assert read(log) == expected
    for place in (at_once, by_month):
        assert_same_rows(read_prepared_catalog(spark, place).collect(), catalog.prepare_catalog(raw).collect())


def test_reports_read_the_saved_catalog(spark, sf0001, capsys, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    place, out = run_dir(spark, "catalog"), run_dir(spark, "report")
    command_line.main(["load", "--tables", sf0001, "--catalog", place])
    assert "catalog_rows" in capsys.readouterr().out
    command_line.main(["report", "apps_per_genre", "--catalog", place, "--out", out])
    assert_same_rows(spark.read.parquet(out).collect(), jobs.apps_per_genre(spark, sf0001).collect())
    assert {"apps_per_genre", "total_apps"} <= set(command_line.report_names())
    assert "column_quality_profile" not in command_line.report_names()


def test_all_reports_are_written_from_the_saved_catalog(spark, sf0001):
    log = jobs.incremental_catalog_load(spark, sf0001)
    assert log.columns == ["month", "raw_rows", "incomplete", "repeated", "added", "catalog_rows"]
    reports = os.path.join(os.path.dirname(log.inputFiles()[0]), "..", "reports").removeprefix("file:")
    assert len([name for name in os.listdir(reports) if not name.startswith("_")]) == 12
