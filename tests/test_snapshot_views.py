"""Snapshot, publisher and mining views against brute-force Python versions
on the sf0.001 tables."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import pytest

from storelens import jobs
from storelens.operators.sequence import sequence_within_groups
from storelens.plans import developers, mining
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def latest_rows(spark, sf0001):
    return jobs.latest(spark, sf0001).collect()


def test_latest_listing_is_latest_scrape(spark, sf0001, latest_rows):
    raw = jobs.raw_listings(spark, sf0001).collect()
    best = {}
    for r in raw:
        if r.appId not in best or r.scrapedAt > best[r.appId].scrapedAt:
            best[r.appId] = r
    assert_same_rows(latest_rows, [tuple(r) for r in best.values()])


def test_sequence_within_groups_matches_sorting(spark):
    # Made-up rows: one hot group spread over many range partitions.
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", 5, 1), ("cold", 5, 2), ("x", None, 9)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(7)
    got = sequence_within_groups(
        df, ["g"], ["k", "v"], prev=["v"], running_sums=["v"], fill_forward=["k"], next_=["v"]
    )
    by_group = defaultdict(list)
    for g, k, v in rows:
        by_group[g].append((k, v))
    expected = []
    for g, items in by_group.items():
        items.sort(key=lambda kv: (kv[0] is not None, kv[0] if kv[0] is not None else 0, kv[1]))
        total, last_k, prev = 0, None, None
        for pos, (k, v) in enumerate(items, 1):
            total += v
            last_k = k if k is not None else last_k
            nxt = items[pos][1] if pos < len(items) else None
            expected.append((g, k, v, pos, prev, nxt, total, last_k))
            prev = v
    assert_same_rows(got.collect(), expected)


def test_linked_groups_are_connected_components(spark, sf0001):
    accounts = jobs.read_table(spark, sf0001, jobs.ACCOUNTS)
    got = {r.developer_id: (r.group_id, r.group_size) for r in developers.linked_developer_groups(accounts).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def host(url):
        m = re.search(r"://([^/:]*)", url or "")
        return m.group(1).lower() if m and m.group(1) else None

    def domain(mail):
        m = re.search(r"@([^@]*)$", mail or "")
        return m.group(1).lower() if m and m.group(1) else None

    rows = accounts.collect()
    for r in rows:
        find(("a", r.developer_id))
        for key in (("h", host(r.website)), ("m", domain(r.email))):
            if key[1]:
                parent[find(("a", r.developer_id))] = find(key)
    comps = defaultdict(list)
    for r in rows:
        comps[find(("a", r.developer_id))].append(r.developer_id)
    for members in comps.values():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_similar_summaries_recall_and_exactness(spark, sf0001, latest_rows):
    got = mining.similar_summaries_approx(jobs.latest(spark, sf0001)).collect()

    def shingles(text):
        words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
        return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}

    sets = {r.appId: shingles(r.summary) for r in latest_rows if r.summary is not None}
    sets = {a: s for a, s in sets.items() if s}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            truth[(a, b)] = j
    returned = {(r.appId_a, r.appId_b): r.similarity for r in got}
    assert len(returned) == len(got)
    for pair, sim in returned.items():
        assert sim >= 0.7 and abs(sim - truth[pair]) < 1e-12
    high = [p for p, j in truth.items() if j >= 0.9]
    assert sum(1 for p in high if p in returned) >= 0.95 * len(high)


def test_segments_are_a_fixed_point(spark, sf0001):
    rows = mining.app_segments(jobs.latest(spark, sf0001)).collect()
    cent = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for r in rows:
        c = cent[r.segment]
        c[0] += r.x
        c[1] += r.y
        c[2] += r.z
        c[3] += 1
    means = {s: (c[0] / c[3], c[1] / c[3], c[2] / c[3]) for s, c in cent.items()}
    for r in rows:
        d = {s: (r.x - m[0]) ** 2 + (r.y - m[1]) ** 2 + (r.z - m[2]) ** 2 for s, m in means.items()}
        best = min(d.values())
        assert d[r.segment] <= best * (1 + 1e-9) + 1e-12
    distinct_points = len({(r.x, r.y, r.z) for r in rows})
    assert len(means) == min(8, distinct_points)
