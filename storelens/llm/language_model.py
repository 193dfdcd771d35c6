"""Scoring texts by the difference of two language models' losses.

A target model learns from chosen texts, a background model from all. Both
are bigram models with the same words and the same smoothing, so their losses
on a token can be compared. The mean difference tells how much more a text
resembles the target than the corpus at large (Moore and Lewis, 2010).

A text is always judged by models that never saw it: all its own counts are
taken off first. The chance of word ``w`` after word ``b`` is then

    (count(b, w) + S * p(w)) / (count(b) + S),    p(w) = (count(w) + 1/2) / (tokens + words / 2).

A text's start counts as a word before its first one. ``count(b)`` includes the
times that a text ends after ``b``.

Every word and pair counts, so the counts grow with the corpus and stay
distributed. Texts are cut into pieces of a few megabytes. Each piece counts its
own words and pairs and sends the counts, packed by ranges of hashed keys, to be
totalled. It gets back only the totals of keys that other pieces have too: many
pairs are found in one piece, which then knows their total already. A key that
is everywhere costs one entry for each piece, however often it occurs there.
Totals come back in the order in which the keys were sent, so without the keys.

The logarithm of a chance is a part for ``b`` less one for ``w`` and its pair. Words
are therefore totalled in a few shares, one after another, each with the pairs that
end in them: this takes more passes over the texts and less disk. The texts then
meet the totals of all shares at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import NOT_LETTER, PIECE_BYTES, Words, mix, split_words, text_pieces
from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize

# Weight of the single-word frequencies in a bigram's, in words.
SMOOTHING = 50.0
SHARES = 3
# One share of the keys of so many pieces is totalled at a time, about a million.
PIECES_PER_RANGE = 6
# The last bits of a key tell what it counts.
WORD, START, PAIR = range(3)


def _cut(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Name each text's piece by the number of the piece's first row."""
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for first, end, _, _ in text_pieces(batch.column("text"), piece_bytes):
            piece = pa.array(np.full(end - first, rows[first]))
            yield pa.RecordBatch.from_arrays([piece, *batch.slice(first, end - first).columns], ["piece", *batch.schema.names])


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    _, _, data, bounds = next(text_pieces(texts, texts.nbytes))
    return split_words(data, bounds, lower=True, gaps=NOT_LETTER)


class Counts(NamedTuple):
    """What a piece counts: its distinct keys in order, and how often each occurs in
    all its texts and in the chosen ones; then the text and the key of everything
    counted, and the places there of words before others, of words, and of pairs."""

    keys: np.ndarray
    counts: np.ndarray
    text: np.ndarray
    key: np.ndarray
    before: np.ndarray
    word: np.ndarray
    pair: np.ndarray


def _count(words: Words, chosen: np.ndarray, share: int | None) -> Counts:
    """Count a share of the words, with the pairs that end in them; or, without a
    share, all words and no pairs."""
    text = np.repeat(np.arange(len(chosen)), np.diff(words.bounds))
    starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    text = np.insert(text, starts, text[starts])
    in_order = np.insert(words.hashes & ~np.uint64(3), starts, START)
    is_word = in_order != START
    mine = np.ones(len(in_order), bool) if share is None else mix(in_order) % np.uint64(SHARES) == share
    place = np.cumsum(mine) - 1
    before = np.flatnonzero(mine[:-1] & is_word[1:])
    word = np.flatnonzero(mine & is_word & (share is not None))
    pairs = mix(mix(in_order[word - 1]) * np.uint64(3) + in_order[word]) & ~np.uint64(3) | np.uint64(PAIR)
    keys, key = np.unique(np.concatenate([in_order[mine], pairs]), return_inverse=True)
    text = np.concatenate([text[mine], text[word]])
    counts = np.stack([np.bincount(k, minlength=len(keys)) for k in (key, key[chosen[text]])], axis=1)
    return Counts(keys, counts, text, key, place[before], place[word], mine.sum() + np.arange(len(word)))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of rows. The first bytes of all its numbers
    come first, then the second ones: the high bytes are mostly 0 and compress well."""
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    rows = np.frombuffer(values.tobytes(), np.uint8).reshape(-1, width)
    return pa.array([rows[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _unpacked(column: pa.ChunkedArray, dtype: type, numbers: int = 1) -> list[np.ndarray]:
    width = np.dtype(dtype).itemsize * numbers
    return [np.ascontiguousarray(np.frombuffer(v, np.uint8).reshape(width, -1).T).view(dtype) for v in column.to_pylist()]


def _packed_keys(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of ascending keys, as steps from each to the next."""
    steps = np.diff(keys, prepend=np.uint64(0))
    first = bounds[:-1][np.diff(bounds) > 0]
    steps[first] = keys[first]
    return _packed(steps, bounds)


def _unpacked_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(column, np.uint64)]


def _send(batches: Iterator[pa.RecordBatch], ranges: int, share: int | None) -> Iterator[pa.RecordBatch]:
    """The counts of each piece, one row for each range of keys. A piece that is read in
    several runs of rows sends the counts of each run, named by its ``first`` row."""
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    for batch in batches:
        pieces, rows = batch.column("piece").to_numpy(), batch.column("row").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(pieces)) + 1), len(pieces)]
        for first, end in zip(edges[:-1], edges[1:]):
            part = batch.slice(first, end - first)
            keys, counts, *_ = _count(_words(part.column("text")), part.column("chosen").to_numpy(zero_copy_only=False), share)
            bounds = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
            filled = np.flatnonzero(np.diff(bounds))
            bounds = np.append(bounds[filled], len(keys))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled), pa.array(np.full(len(filled), pieces[first])), pa.array(np.full(len(filled), rows[first])),
                    _packed_keys(keys, bounds), _packed(counts.astype(np.uint32), bounds),
                ],
                ["range", "piece", "first", "keys", "counts"],
            )


def _total(sent: pa.Table) -> pa.Table:
    """Total one range of keys. Each piece learns which of its keys were sent more than
    once, and their totals; the first row also has the range's words and tokens."""
    sent_keys = _unpacked_keys(sent["keys"])
    keys, counts = np.concatenate(sent_keys), np.concatenate(_unpacked(sent["counts"], np.uint32, 2))
    found, entry = np.unique(keys, return_inverse=True)
    totals = np.stack([np.bincount(entry, c, len(found)).astype(np.int64) for c in counts.T], axis=1)
    shared = np.bincount(entry)[entry] > 1
    sent_bounds = np.cumsum([0, *map(len, sent_keys)])
    bounds = np.concatenate([[0], np.cumsum(shared)])[sent_bounds]
    words = found & np.uint64(3) == WORD
    sums_of_range = np.zeros((len(sent), 3), np.int64)
    sums_of_range[0] = words.sum(), *totals[words].sum(axis=0)
    return pa.table(
        {c: sent[c] for c in ("range", "piece", "first")}
        | {"shared": _packed(shared, sent_bounds), "counts": _packed(totals[entry[shared]], bounds)}
        | dict(zip(("words", "tokens", "target_tokens"), sums_of_range.T.copy()))
    )


def _share_of_losses(
    texts: pa.Table, totals: pa.Table, share: int, words_known: int, tokens_known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each text, and one share's part in its losses by both models."""
    words, chosen = _words(texts["text"]), texts["chosen"].to_numpy()
    own = _count(words, chosen, share)
    sent = 0
    for shared, counts in zip(_unpacked(totals["shared"], bool), _unpacked(totals["counts"], np.int64, 2)):
        own.counts[sent : sent + len(shared)][shared[:, 0]] = counts
        sent += len(shared)

    _, same, n = np.unique(own.text * len(own.keys) + own.key, return_inverse=True, return_counts=True)
    seen_by = np.stack([np.ones(len(chosen), np.int64), chosen.astype(np.int64)], axis=1)
    others = own.counts[own.key] - n[same][:, None] * seen_by[own.text]
    length = np.diff(words.bounds)
    tokens = (tokens_known - length[:, None] * seen_by)[own.text[own.word]]
    chance = SMOOTHING * (others[own.word] + 0.5) / (tokens + 0.5 * words_known)
    before, after = np.log(others[own.before] + SMOOTHING), np.log(others[own.pair] + chance)
    parts = [
        np.bincount(own.text[own.before], before[:, m], len(chosen)) - np.bincount(own.text[own.word], after[:, m], len(chosen))
        for m in range(2)
    ]
    return length, np.stack(parts, axis=1)


def _losses(texts: pa.Table, totals: pa.Table, words_known: int, tokens_known: np.ndarray) -> pa.Table:
    """The losses of a piece's texts, each by models without that text."""
    texts, totals = texts.sort_by("row"), totals.sort_by("range")
    length, losses = np.zeros(len(texts), np.int64), np.zeros((len(texts), 2))
    for share in range(SHARES):
        told = totals.filter(pc.equal(totals["share"], share))
        # A run without a key in this share is told nothing and can join the one before.
        firsts = np.unique(told["first"].to_numpy())
        edges = [0, *np.searchsorted(texts["row"].to_numpy(), firsts[1:]), len(texts)]
        for first, a, b in zip(firsts if len(firsts) else [0], edges[:-1], edges[1:]):
            run = told.filter(pc.equal(told["first"], first))
            length[a:b], part = _share_of_losses(texts.slice(a, b - a), run, share, words_known, tokens_known)
            losses[a:b] += part
    return pa.table({"doc_id": texts["doc_id"], "n_tokens": length, "target": losses[:, 1], "background": losses[:, 0]})


def score_against_target(docs: DataFrame, targets: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Score every text by its likeness to the texts whose ids ``targets`` has.

    Returns, for every row: ``doc_id``, ``n_tokens``, ``target_loss`` and
    ``background_loss`` (means over the tokens, in nats) and ``difference``,
    the first less the second: the lower, the more like the target.

    A NULL text, or one without a word, has no tokens and NULL losses. With no
    target text, the target model gives all words the same chance. Repeated
    rows are texts of their own and each other's neighbours. Other columns are
    ignored, and an empty table gives no rows. ``piece_bytes`` is the size of a
    piece; it changes no result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = targets.select(F.col("doc_id").alias("__target")).where("__target IS NOT NULL").distinct()
    marked = docs.join(broadcast_if_small(chosen), F.col("doc_id") == F.col("__target"), "left").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("__target").isNotNull().alias("chosen"),
        docs["text"].cast("string").alias("text"),
    )
    columns = f"piece long, row long, doc_id {kind}, chosen boolean, text string"
    texts = materialize(marked.mapInArrow(partial(_cut, piece_bytes=piece_bytes), columns), "text-pieces", free_shuffles=True)
    ranges = -(-texts.select("piece").distinct().count() // PIECES_PER_RANGE) or 1

    def totals_of(share: int | None) -> DataFrame:
        sent = texts.mapInArrow(partial(_send, ranges=ranges, share=share), "range long, piece long, first long, keys binary, counts binary")
        return sent.groupBy("range").applyInArrow(
            _total, "range long, piece long, first long, shared binary, counts binary, words long, tokens long, target_tokens long"
        )

    size = totals_of(None).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "tokens", "target_tokens"))).first()
    known = np.array(size[1:], np.int64)

    def told_of(share: int) -> DataFrame:
        told = totals_of(share).select("range", "piece", "first", "shared", "counts", F.lit(share).alias("share"))
        return materialize(told, "totals-of-a-share", free_shuffles=True)

    told = reduce(DataFrame.unionByName, [told_of(share) for share in range(SHARES)])
    # So many partitions that each has a few pieces, however many there are.
    parts = texts.repartition(2 * ranges, "piece").groupBy("piece").cogroup(
        told.repartition(2 * ranges, "piece").groupBy("piece")
    ).applyInArrow(
        lambda piece, totals: _losses(piece, totals, size[0], known),
        f"doc_id {kind}, n_tokens long, target double, background double",
    )
    losses = materialize(parts, "losses", free_shuffles=True)
    means = (F.when(F.col("n_tokens") > 0, F.col(c) / F.col("n_tokens")).alias(f"{c}_loss") for c in ("target", "background"))
    return losses.select("doc_id", "n_tokens", *means).withColumn("difference", F.col("target_loss") - F.col("background_loss"))
