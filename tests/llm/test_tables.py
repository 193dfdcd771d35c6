"""Operators that compare or weigh documents, against brute force. All texts
and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from storelens.llm.decontamination import find_contamination
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import near_duplicates
from storelens.llm.url_filter import RULES, filter_urls


def words(count, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(100_000)}" for _ in range(count)]


def edited(text, changes, seed):
    draw, text = random.Random(seed), list(text)
    for _ in range(changes):
        text[draw.randrange(len(text))] = f"new{draw.randrange(1_000_000)}"
    return text


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_groups_match_brute_force(spark):
    texts = [" ".join(words(120, seed)) for seed in range(20)]
    for base in range(4):
        texts += [" ".join(edited(words(120, base), changes, 100 * base + changes)) for changes in range(8)]
    texts += [texts[0].upper(), texts[0], None, "", " \n", "short one", "Short one", "a b c d", "a b c d e"]
    draw = random.Random(1)
    ids = draw.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, 1, "c") for i, t in zip(ids, texts)], "doc_id long, text string, size long, component string")
    sets = {i: shingles(t) for i, t in zip(ids, texts)}
    group = {i: i for i in ids}
    for _ in ids:  # labels settle after as many steps as the longest chain has links
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in ids):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in ids}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_hits_match_brute_force(spark):
    item, short = words(25, 1), ["only", "three", "words"]
    benchmark = [("b", " ".join(item)), ("a", "Only, three WORDS"), ("c", None), (None, "")]
    texts = [
        " ".join(words(30, 2) + item[3:18] + words(5, 3)), " ".join(item[:9] + words(9, 4)), "x " + "-".join(short).upper() + " only three words",
        None, "", " ".join(item * 40),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(benchmark, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in found.collect()}
    assert got == {
        0: (50, 15, ["b"], True), 1: (18, 0, [], False), 2: (7, 6, ["a"], True), 3: (0, 0, [], False), 4: (0, 0, [], False), 5: (1000, 1000, ["b"], True),
    }


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["word"] * draw.randrange(0, 80)), draw.choice(["a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = mix_sources(docs).collect(), mix_sources(docs.repartition(3)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(first) == len(rows)
    taken, targets, sizes = {}, {}, {}
    source = {i: s for i, _, s in rows}
    for r in first:
        key = source[r.doc_id]
        taken[key], targets[key], sizes[key] = taken.get(key, 0) + r.taken, r.target, r.source_size
        assert r.taken <= 2 * r.size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert targets["a"] == 2 * sizes["a"]
    assert all(abs(taken[key] - targets[key]) <= 80 for key in taken)
    assert mix_sources(docs.limit(0)).count() == 0


def test_verdicts_follow_rules_and_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://shop.example.com/en/1", ""), (2, "https://www.example.com/en/1?x#y", None), (3, "HTTP://A.Example.NET/es/2", ""),
        (4, "http://other.org/2", link("http://a.example.net/es/2")), (5, "http://other.org/3", ""), (6, None, None), (7, "no address", ""),
        (8, "http://example.com", ""),
    ]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("shop.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("a.example.net", "/es/2", "net/es/", "block"), 4: ("other.org", "/2", None, "block"), 5: ("other.org", "/3", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("example.com", "", None, "allow"),
    }


def test_verdicts_follow_links_to_addresses_that_are_no_pages(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://other.org/1", link("http://a.example.net/es/9")), (2, "http://other.org/2", link("//b.example.net/fr/9?a=1&amp;b=2")),
        (3, "http://other.org/a/3", link("../moved")), (4, "https://www.other.org/moved/", link("http://c.example.net/es/1")),
        (5, "http://other.org/5", link("/elsewhere")), (6, "http://other.org/6", link("http://[broken/es/")), (7, "http://other.org/7", link("mailto:a@b.net")),
    ]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(i, "block" if i < 5 else "allow") for i in range(1, 8)]


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns and 0.5 * rows < left.count() <= rows, name
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.where("copies NOT IN (1, 2)").count() == 0
