"""Operators on single texts against plain versions of the same rules. All
texts, insults and credentials here are made up for the tests."""

from __future__ import annotations

import base64
import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm.language import identify_languages, train_language_model
from storelens.llm.language_model import score_against_target
from storelens.llm.repetition import measure_repetition, suffix_array
from storelens.llm.secrets import best_tags, decode, find_secrets, fit_field, mask_secrets, train_secret_model
from storelens.llm.token_counts import count_section_tokens, lines, load_encoding
from storelens.llm.toxicity import score_toxicity, train_toxicity

ODD = [None, "", " \n\t ", "é", "x" * 50_000, "one two three " * 2_000, "a b c\na b c\n\nd e f"]


def table(spark, texts, **columns):
    """Documents with these texts, and columns whose names operators use themselves."""
    rows = [(i, text, i, "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, component string").repartition(2)


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(3)
    for _ in range(100):
        runs = [rng.integers(0, rng.integers(1, 4), rng.integers(0, 12)) for _ in range(4)]
        values = np.concatenate(runs).astype(np.uint64)
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)
        want = [p for a, b in zip(bounds, bounds[1:]) for p in sorted(range(a, b), key=lambda p: values[p:b].tolist())]
        assert suffix_array(values, bounds).tolist() == want


def test_repetition_counts_match_a_plain_count(spark):
    texts = [*ODD, " ".join(f"w{i}" for i in range(120)), " ".join(f"w{i % 60}" for i in range(120))]
    got = {r.doc_id: r for r in measure_repetition(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        filled = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\v\f")]
        assert got[i][1:6] == (len(words), sum(map(len, words)), 0, len(filled) - len(set(filled)), len(again))
    assert got[7].kept and not got[8].kept and got[8].longest_repeat == sum(len(f"w{i}") for i in range(60))
    assert measure_repetition(table(spark, texts).limit(0)).count() == 0


def test_languages_of_unseen_words(spark):
    # Made-up words in two alphabets of syllables.
    rng = np.random.default_rng(5)
    north = [" ".join("".join(rng.choice(["ska", "vik", "bjo", "len"], 3)) for _ in range(30)) for _ in range(60)]
    south = [" ".join("".join(rng.choice(["mao", "tui", "kea", "rapo"], 3)) for _ in range(30)) for _ in range(60)]
    rows = [(i, t, "n" if i < 60 else "s") for i, t in enumerate(north + south)] + [(200, None, "n"), (201, "mao", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 != 0"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held_out = [r for r in rows[:120] if r[0] % 4 == 0]
    assert all(found[i].lang_pred == lang for i, _, lang in held_out)
    odd = identify_languages(table(spark, [*ODD, "123 !?"]), model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, 7}
    assert all(0 <= r.score <= 1 for r in odd)
    untaught = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, untaught).collect()} == {"und"}


def test_insults_are_found_with_inserted_characters(spark):
    rng = np.random.default_rng(6)
    plain = ["table", "window", "garden", "river", "yellow", "paper", "morning", "little", "walking", "bread"]
    rows = []
    for i in range(400):
        words = list(rng.choice(plain, 20))
        if i % 4 == 0:
            words[7] = ["blorfhead", "snizzlewit"][i // 4 % 2]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = train_toxicity(docs.where("doc_id % 3 != 1"), labels)
    scored = {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect()}
    assert all(scored[i] == toxic for i, _, toxic in rows if i % 3 == 1)
    tries = ["you blorfhead", "b l o r f h e a d", "bl-orf-head!", "a bloxrfhead", "the yellow river", *ODD]
    found = {r.doc_id: r for r in score_toxicity(table(spark, tries), model).collect()}
    assert [found[i].predicted for i in range(len(tries))] == [1, 1, 1, 1] + [0] * (1 + len(ODD))
    assert train_toxicity(docs, labels.limit(0)) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_insults_in_any_script_and_form_are_found(spark):
    # Made-up insults: a fixed word, one in many forms, and one in Cyrillic letters.
    rng = np.random.default_rng(7)
    plain = ["table", "window", "garden", "river", "книга", "дорога", "вечер", "молоко", "письмо", "bread", "météo", "αυτός"]
    ends = ["a", "ung", "isch", "elte", "orum", "ib", "antz", "ywo", "ule", "ek"]
    rows = []
    for i in range(900):
        words = list(rng.choice(plain, 40))
        if i % 3 == 0:
            for at in (7, 21, 30):
                words[at] = ["blorfhead", "grömpf" + rng.choice(ends), "жмурдяк"][i // 3 % 3]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.where("doc_id % 4 != 1"), docs)
    scored = {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect()}
    assert all(scored[i] == toxic for i, _, toxic in rows if i % 4 == 1)


def test_pruned_decoding_finds_the_best_path():
    rng = np.random.default_rng(8)
    moves = np.array([[0.5, -0.4, -1e6], [-0.3, -0.5, 0.4], [-0.5, -0.5, 0.2]])
    for _ in range(100):
        bounds = np.array([0, 7, 7, 20])
        scores = rng.normal(0, 3, (20, 3))
        scores[:, 0] += 2
        whole = [best_tags(scores[a:b], moves.tolist()) for a, b in zip(bounds, bounds[1:]) if a < b]
        assert decode(scores, moves, bounds).tolist() == [tag for path in whole for tag in path]


def test_secrets_and_their_masks(spark):
    # Invented credentials.
    texts = [
        'é password = "abcdefghijkl" end', "token: secret: abcdefghijklmnop", "AKIA" + "Q" * 14, "AKIA" + "Q" * 13,
        "x 0123456789abcdef y", "api-key=abcdefghijklmnop", *ODD,
    ]
    docs = table(spark, texts)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs, None).collect()}
    assert found[0] == [("assign", 2, 26)] and found[1] == [] and found[2] == [("access", 0, 18)]
    assert found[4] == [("hex", 2, 18)] and not any(found[i] for i in (3, 5, 6, 7, 8, 9, 10, 11, 12))
    masked = {r.doc_id: r.text for r in mask_secrets(docs, None).collect()}
    assert masked[0] == 'é [secret]" end' and masked[4] == "x [secret] y" and masked[6] is None and masked[3] == texts[3]
    rng = np.random.default_rng(9)
    taught = [f'the value of token = "{rng.bytes(20).hex()}" was used by the worker again' for _ in range(60)]
    taught += ["nothing to see in this plain text about the old garden wall and its many flowers"] * 60
    model = train_secret_model(table(spark, taught))
    new = find_secrets(table(spark, ['the value of login = "9f8a7s6d5f4g3h2j1k0l9z8x7c6v5b4n3m2q1w0e" was used']), model).first()
    assert [s.kind for s in new.spans] == ["learned"]
    assert find_secrets(table(spark, taught[60:]), model).where(F.size("spans") > 0).count() == 0
    assert train_secret_model(docs.limit(0)) is None
    assert fit_field(np.zeros((2, 3, 1), int), np.zeros((2, 3), int), steps=2).moves.shape == (3, 3)


def test_masks_cover_secrets_inside_secrets(spark):
    # Invented credentials.
    run, key = "0123456789abcdef" * 2, "AKIA" + "Q" * 16
    texts = [f"a token={run}XYZ-9 b", f"a token=xyz-{run}-{key}/Z b", f"password={run} secret={key}.z", f"{run}{key}"]
    masked = {r.doc_id: r.text for r in mask_secrets(table(spark, texts), None).collect()}
    assert masked == {0: "a [secret] b", 1: "a [secret] b", 2: "[secret] [secret]", 3: "[secret][secret]"}


def test_copies_of_a_text_teach_once(spark, monkeypatch):
    # Invented credentials.
    sizes = []
    monkeypatch.setattr("storelens.llm.secrets.fit_field", lambda features, tags: sizes.append(len(tags)))
    text = "the value of token = 0123456789abcdef0123 was used by the worker again and again in this long line of plain words"
    train_secret_model(table(spark, [text]))
    train_secret_model(table(spark, [text] * 500))
    assert sizes[0] == sizes[1] > 0


def test_section_tokens_add_up(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding, _ = load_encoding(ranks)
    texts = [*ODD, "First line\n\n  second, naïve line\nthird"]
    docs = table(spark, texts)
    total = {r.doc_id: r.n for r in count_section_tokens(docs, lines(F.col("text")), ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert total == {i: len(encoding.encode_ordinary(t)) for i, t in enumerate(texts) if t}
    # "hello" is one token; its larger part decides.
    parts = F.array(F.lit("hel"), F.lit(None).cast("string"), F.lit("lo"))
    got = count_section_tokens(docs.limit(1), parts, ranks).orderBy("section").collect()
    assert [(r.section, r.n_bytes, r.n_tokens) for r in got] == [(1, 3, 1), (2, 2, 0)]
    assert count_section_tokens(docs.limit(0), lines(F.col("text")), ranks).count() == 0
    assert base64.b64decode(ranks.split()[0])


def test_texts_like_the_target_score_lower(spark):
    texts = ["red green blue " * 20] * 10 + ["up down left right " * 20] * 10 + ODD
    docs = table(spark, texts)
    got = {r.doc_id: r for r in score_against_target(docs, docs.where("doc_id < 5").select("doc_id")).collect()}
    assert max(got[i].difference for i in range(10)) < min(got[i].difference for i in range(10, 20))
    assert got[20].n_tokens == 0 and got[20].difference is None and len(got) == len(texts)
    assert score_against_target(docs.limit(0), docs.select("doc_id")).count() == 0


def test_rare_words_tell_topics_apart(spark):
    # 3,000 common words in all texts, and one rare word of either topic.
    rng = np.random.default_rng(11)
    names = ["".join(rng.choice(list("abcdefghij"), 9)) for _ in range(3_000)]
    texts = [" ".join([*names, ["zebra", "quark"][i % 2]]) for i in range(20)]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in score_against_target(docs, docs.where("doc_id % 2 = 0 AND doc_id < 16").select("doc_id")).collect()}
    assert got[18].difference < got[19].difference and got[19].n_tokens == 3_001


@pytest.mark.parametrize("operator", [measure_repetition, lambda d: find_secrets(d, None), lambda d: score_toxicity(d, None)])
def test_repeated_rows_get_equal_results(spark, operator):
    once = table(spark, ODD)
    got = collections.Counter(map(str, operator(once.unionByName(once)).collect()))
    assert len(got) == len(ODD) and set(got.values()) == {2}
