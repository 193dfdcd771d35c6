"""Spelling variants against brute force. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from storelens.llm.spelling import group_variants, words_of


def neighbours(word, known, letters):
    near = {word[:i] + word[i + 1 :] for i in range(len(word))}
    near |= {word[:i] + x + word[i:] for i in range(len(word) + 1) for x in letters}
    near |= {word[:i] + x + word[i + 1 :] for i in range(len(word)) for x in letters}
    return [w for w in near if w in known and w != word]


def brute_force(occurrences, least_length, least_count, times):
    counts = Counter(w for w in occurrences if w and len(w) >= least_length)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    letters = {x for w in counts for x in w}
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = neighbours(word, counts, letters)
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= times * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_brute_force(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(3, 7))) for _ in range(400)]
    occurrences = [w for w in words for _ in range(draw.choice([1, 2, 3, 9, 40, 200]))] + [None, "", "aa"]
    rows = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, prefix string")
    got = group_variants(rows, least_length=4, least_count=2, times=2)
    expected = brute_force(occurrences, 4, 2, 2)
    assert {tuple(r) for r in got.collect()} == expected
    assert any(r[1] and r[2] != r[1] for r in expected)  # some forms have forms of their own


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = ["a" * 7 + "b" * i for i in range(7)]
    rows = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(2 * 3**i)], "word string")
    assert {r.root for r in group_variants(rows, times=3).collect()} == {chain[-1]}


def test_very_long_words(spark):
    draw = random.Random(5)
    long = "".join(draw.choice("abcdefgh") for _ in range(5000))
    rows = [long] * 20 + [long[:2000] + long[2001:]] * 2 + [long[:64] + "x"] * 2 + [long[:64]] * 30
    got = group_variants(spark.createDataFrame([(w,) for w in rows], "word string")).collect()
    assert {(len(r.word), len(r.root), r.n_near) for r in got} == {(5000, 5000, 1), (4999, 5000, 1), (65, 64, 1), (64, 64, 1)}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Straßen-ÉCOLIERS, abcdefg1abcdefgh short"), (2, None), (3, ""), (None, "x" * 100_000)],
        "doc_id long, text string",
    )
    assert {tuple(r) for r in words_of(docs).collect()} == {
        (1, "straßen"), (1, "Écoliers"), (1, "abcdefg"), (1, "abcdefgh"), (None, "x" * 100_000)
    }
