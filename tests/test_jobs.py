"""Every runnable job plans and runs end to end over the smallest tables.

The plan tests exercise the ``DataFrame -> DataFrame`` functions directly;
this one goes through the job layer a scheduler calls, so wiring mistakes
(a wrong helper, a column a job forgets to carry) surface here.
"""

from __future__ import annotations

import pytest

from storelens import jobs
from storelens.__main__ import job_names


@pytest.mark.parametrize("name", job_names())
def test_job_runs(spark, sf0001, name):
    out = getattr(jobs, name)(spark, sf0001)
    assert len(out.columns) > 0
    assert out.count() >= 0


def test_change_feed_jobs_agree(spark, sf0001):
    merged = jobs.apply_listing_updates(spark, sf0001)
    per_genre = jobs.current_apps_per_genre(spark, sf0001)
    assert per_genre.agg({"apps": "sum"}).first()[0] == merged.count()
    assert merged.select("appId").distinct().count() == merged.count()
