"""Approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.functions.parse import normalized_op, seconds_between
from storelens.plans import changes


@pytest.fixture(scope="module")
def prepared_rows(spark, sf001):
    return jobs.prepared(spark, sf001).select("genre", "minInstalls_bin", "appId", "developer", "score",
                                               "minInstalls").collect()


def rank_ok(values, v, p, tol):
    """Some rank of v in sorted values lies within tol*n (plus one rank step) of p*n."""
    s = sorted(values)
    n = len(s)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    target = p * n
    return v in s and (lo - 1 - tol * n <= target <= hi + tol * n)


def test_delay_quantiles_rank_bound(spark, sf001):
    ev = changes.unique_events(jobs.updates(spark, sf001)).select(
        normalized_op("op").alias("op"), seconds_between("changed_at", "received_at").alias("d")
    ).where(F.col("op").isNotNull()).collect()
    per_op = defaultdict(list)
    for r in ev:
        per_op[r.op].append(r.d)
    got = changes.update_delay_quantiles_approx(jobs.updates(spark, sf001)).collect()
    assert {r.op for r in got} == set(per_op)
    for r in got:
        vals = per_op[r.op]
        assert r.events == len(vals)
        for p, v in ((0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds), (0.99, r.p99_delay_seconds)):
            assert rank_ok(vals, v, p, 0.01)
