"""Language model losses against plain models that never saw the text. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from storelens.llm import language_model
from storelens.llm.language_model import SMOOTHING, score_against_target


def tokens(text):
    """Only A-Z are lower-cased, so É is another letter than é."""
    return [re.sub("[A-Z]", lambda x: x[0].lower(), word) for word in re.findall("[A-Za-zéÉ]+", text or "")]


def plain_loss(text, others, vocabulary):
    """The mean loss of ``text`` under a model of ``others``."""
    pairs, before, single = Counter(), Counter(), Counter()
    for other in others:
        pairs.update(zip([None, *other], other))
        before.update([None, *other] if other else [])
        single.update(other)
    size = sum(single.values()) + 0.5 * vocabulary
    chances = [
        (pairs[b, w] + SMOOTHING * (single[w] + 0.5) / size) / (before[b] + SMOOTHING) for b, w in zip([None, *text], text)
    ]
    return -sum(math.log(c) for c in chances) / len(text)


@pytest.mark.parametrize("piece_bytes", [100, 2_000_000])
def test_losses_match_models_without_the_text(spark, piece_bytes):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("one two three four fivé six-seven".split()) for _ in range(draw.randint(1, 40))) for _ in range(25)]
    texts += [texts[0], texts[0].upper(), "lonely", None, "", " 1 2 ", "word " * 20_000]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, row int, word int").repartition(3)
    target = set(range(0, 32, 3))
    targets = spark.createDataFrame([(i,) for i in [*target, 0, None, 999]], "doc_id long")
    got = {r.doc_id: r for r in score_against_target(docs, targets, piece_bytes).collect()}
    split = [tokens(t) for t in texts]
    vocabulary = len({w for t in split for w in t})
    assert len(got) == len(texts)
    for i, text in enumerate(split):
        assert got[i].n_tokens == len(text)
        if not text:
            assert got[i].target_loss is None and got[i].difference is None
            continue
        others = [t for j, t in enumerate(split) if j != i]
        chosen = [t for j, t in enumerate(split) if j != i and j in target]
        assert got[i].background_loss == pytest.approx(plain_loss(text, others, vocabulary))
        assert got[i].target_loss == pytest.approx(plain_loss(text, chosen, vocabulary))
        assert got[i].difference == pytest.approx(got[i].target_loss - got[i].background_loss)


def test_texts_are_shuffled_once(spark, monkeypatch):
    plans, write = [], language_model.materialize

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args, **options)

    monkeypatch.setattr(language_model, "materialize", noted)
    docs = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    assert score_against_target(docs, docs.limit(1).select("doc_id")).count() == 2
    assert sum(plan.count("CoGroups") for plan in plans) == 1


def test_pieces_read_in_several_runs_give_the_same_losses(spark, monkeypatch):
    draw = random.Random(7)
    texts = [" ".join(draw.choice("one two three four five six".split()) for _ in range(draw.randint(0, 9))) for _ in range(40)]
    # Repeated and missing ids, missing texts.
    rows = [*enumerate(texts), (3, texts[3]), (None, "one two"), (None, None), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    targets = spark.createDataFrame([(i,) for i in range(0, 40, 3)], "doc_id long")
    send = language_model._send

    def in_runs(batches, **options):
        return send((batch.slice(i, 7) for batch in batches for i in range(0, len(batch), 7)), **options)

    def losses():
        found = score_against_target(docs, targets).collect()
        return sorted((str(r.doc_id), r.n_tokens, *(x and round(x, 9) for x in r[2:])) for r in found)

    whole = losses()
    monkeypatch.setattr(language_model, "_send", in_runs)
    runs = losses()
    assert len(whole) == len(rows)
    assert str(runs) == str(whole)
