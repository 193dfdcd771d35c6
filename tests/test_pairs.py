"""Blocked pair operators against plain Python pair enumeration, with a hot
group far larger than the block size."""

from __future__ import annotations

import itertools
import time
from storelens.operators.pairs import pairs_across_groups, pairs_within_groups, with_blocks
from storelens.plans import mining


def _members(spark):
    rows = [("hot", f"m{i:03d}") for i in range(40)]
    rows += [("small", "x1"), ("small", "x2"), ("single", "y1"), (None, "z1"), (None, "z2")]
    return spark.createDataFrame(rows, "grp string, member string")


def test_pairs_within_groups_match_enumeration(spark):
    df = _members(spark)
    got = pairs_within_groups(df, ["grp"], "member", block=3).collect()
    want = set()
    by_group = {}
    for g, m in df.collect():
        if g is not None:
            by_group.setdefault(g, []).append(m)
    for g, ms in by_group.items():
        for a, b in itertools.combinations(sorted(ms), 2):
            want.add((g, a, b))
    got_set = {(r.grp, r.member_a, r.member_b) for r in got}
    assert len(got) == len(got_set)
    assert got_set == want


def test_pairs_across_groups_match_enumeration(spark):
    members = _members(spark).where("grp IS NOT NULL").withColumnRenamed("grp", "g")
    group_pairs = spark.createDataFrame(
        [("hot", "small", 0.8), ("small", "single", 0.75), ("hot", "single", 0.9)],
        "group_a string, group_b string, similarity double",
    )
    got = pairs_across_groups(group_pairs, members, "g", "member", block=4).collect()
    by_group = {}
    for g, m in members.collect():
        by_group.setdefault(g, []).append(m)
    want = set()
    for ga, gb, sim in group_pairs.collect():
        for a in by_group[ga]:
            for b in by_group[gb]:
                want.add((ga, gb, sim, a, b))
    got_set = {(r.group_a, r.group_b, r.similarity, r.member_a, r.member_b) for r in got}
    assert len(got) == len(got_set)
    assert got_set == want


def test_similar_summaries_with_one_hot_description(spark):
    # Made-up listings: thirty apps reuse one text, a few near copies, odd rows.
    text = "a simple puzzle game with many levels and bright colours for all ages"
    rows = [(f"app{i:02d}", text) for i in range(30)]
    rows += [
        ("near1", text + " today"),
        ("other", "a weather forecast app that shows rain radar maps"),
        ("short", "two words"),
        ("blank", None),
    ]
    latest = spark.createDataFrame(rows, "appId string, summary string")
    got = mining.similar_summaries_approx(latest, block=4).collect()
    returned = {(r.appId_a, r.appId_b): r.similarity for r in got}
    assert len(returned) == len(got)
    same = list(itertools.combinations(sorted(f"app{i:02d}" for i in range(30)), 2))
    for pair in same:
        assert returned[pair] == 1.0
    # The near copy adds one shingle to the text's 11: Jaccard 11/12.
    for i in range(30):
        assert abs(returned[(f"app{i:02d}", "near1")] - 11 / 12) < 1e-12
    assert len(returned) == len(same) + 30


def test_a_lone_member_goes_into_no_pair_join(spark):
    rows = [(f"g{i}", f"m{i}") for i in range(50)] + [("two", "a"), ("two", "b")]
    df = spark.createDataFrame(rows, "grp string, member string")
    assert {r.grp for r in with_blocks(df, ["grp"], "member", least=2).collect()} == {"two"}


def test_texts_with_the_same_shingles_are_one_set(spark):
    rows = [("a", "One two three four"), ("b", "one, two; three: FOUR!"), ("c", "one two three five"), ("d", "one two"), ("e", "")]
    latest = spark.createDataFrame(rows, "appId string, summary string")
    assert [tuple(r) for r in mining.similar_summaries_approx(latest).collect()] == [("a", "b", 1.0)]
