"""Connected components against a plain union-find, and linked accounts
chained far beyond a handful of links."""

from __future__ import annotations

import random

from storelens.operators.graph import connected_components
from storelens.plans.developers import linked_developer_groups


def components_by_union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: min(ms) for ms in members.values() for x in ms}


def test_long_chain_is_one_component(spark):
    ids = list(range(1000, 1150))
    random.Random(7).shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    got = connected_components(spark.createDataFrame(edges, "x bigint, y bigint"), "x", "y").collect()
    assert {r.node: r.component for r in got} == {i: 1000 for i in ids}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += edges[:20] + [(5, 5), (9, 9)]  # repeats and self-loops
    got = connected_components(spark.createDataFrame(edges, "x bigint, y bigint"), "x", "y").collect()
    expected = components_by_union_find([(a, b) for a, b in edges if a != b])
    assert {r.node: r.component for r in got} == expected


def test_accounts_chained_through_alternating_keys(spark):
    # Made-up accounts for the test: an odd id shares a mail domain with the
    # next id and an even id shares a website host with it, so the 150
    # accounts form one chain of 149 links; two more stand alone.
    rows = []
    for i in range(150):
        host = f"https://site{(i + 1) // 2}.example/app"
        mail = f"dev{i}@mail{i // 2}.example"
        rows.append((i + 1, host, mail))
    rows += [(500, None, None), (501, "not a url", "nobody")]
    accounts = spark.createDataFrame(rows, "developer_id bigint, website string, email string")
    got = {r.developer_id: (r.group_id, r.group_size) for r in linked_developer_groups(accounts).collect()}
    assert got == {**{i + 1: (1, 150) for i in range(150)}, 500: (500, 1), 501: (501, 1)}
