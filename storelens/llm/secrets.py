"""Secrets in texts: known patterns, and a conditional random field for others.

The patterns find assignments to names like ``password``, access keys and long
hexadecimal strings. A linear-chain conditional random field learns from their
finds in a sample of texts what a secret and its surroundings look like: the
token's shape, the mark before it, the words next to it and the kind of file.
It tags every token as the beginning of a secret, as inside one or as outside,
and so finds secrets that no pattern names.

Viterbi decoding runs only where a secret is possible at all. A token whose
scores speak against one by more than any change of the tags around it could
make up for is outside on the best path, and such tokens separate the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import Words, split_words, text_pieces

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Assigned and learned secrets have at least so many characters.
LEAST_CHARACTERS = 12

MOST_TEXTS = 4_000
# Tokens of a training sequence, and such sequences without a secret for each text.
SEQUENCE = 16
PLAIN_SEQUENCES = 1
WORD_BUCKETS = 512
OUTSIDE, BEGIN, INSIDE = range(3)
# Added to the scores of both secret tags: a missed secret costs more than a false one.
LEANING = 2.5
# Texts are masked in pieces of about this size.
MASKED_BYTES = 500_000
MASK = "[secret]"
SPANS = "array<struct<kind:string,start:int,end:int>>"

_GAP = np.array([b < 128 and not (chr(b).isalnum() or chr(b) in "+/_.-") for b in range(256)])
_KIND = np.zeros((4, 256), np.int64)  # digit, upper case, lower case, hexadecimal
_KIND[0, 48:58] = _KIND[1, 65:91] = _KIND[2, 97:123] = 1
_KIND[3, list(b"0123456789abcdef")] = 1
_MARK = np.zeros(256, np.int64)
_MARK[list(b"=:\"'`<>@")] = np.arange(1, 9)
_LENGTHS = np.array([3, 6, 9, 12, 16, 20, 28, 36, 48, 80])
# Values of each feature; a feature's weights follow those of the one before.
_VALUES = [len(_LENGTHS) + 1, 32, 9, 9, WORD_BUCKETS, WORD_BUCKETS, WORD_BUCKETS, 11, 5, 1]
_OFFSETS = np.concatenate([[0], np.cumsum(_VALUES)[:-1]])


class SecretModel(NamedTuple):
    """Scores of the three tags for each feature value, and of one tag after another."""

    weights: np.ndarray
    moves: np.ndarray


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Finds of the patterns as start, place in ``KINDS`` and end."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_CHARACTERS]
    spans += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(spans)


def read_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Tokens of the texts, and one row of feature numbers for each."""
    words = split_words(data, bounds, gaps=_GAP)
    starts, ends = words.starts, words.ends
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
    length = ends - starts
    runs = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in _KIND]
    digit, upper, lower, hexed = [run[ends] - run[starts] for run in runs]
    # Changes between digits and letters: many in random strings, few in words.
    change = np.concatenate([[0, 0], np.cumsum(np.diff(_KIND[0][data]) != 0)])[: len(data) + 1]
    changes = np.where(length > 0, change[ends] - change[np.minimum(starts + 1, ends)], 0)
    shape = (digit > 0) + 2 * (upper > 0) + 4 * (lower > 0) + 8 * (hexed == length) + 16 * (2 * digit > length)
    sizes = np.searchsorted(_LENGTHS, length)
    bucket = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    # A long token is its own kind of neighbour, whatever it says.
    bucket = np.where(length > 12, 0, bucket)

    def neighbour(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros(len(values), np.int64)
        if len(values) > abs(by):
            here, there = (slice(by, None), slice(None, -by)) if by > 0 else (slice(None, by), slice(-by, None))
            out[here] = np.where(text[here] == text[there], values[there], 0)
        return out

    before, further = data[np.maximum(starts - 1, 0)], data[np.maximum(starts - 2, 0)]
    mark = np.where(starts > 0, _MARK[np.where(before == 32, further, before)], 0)
    marks = np.bincount(text, mark > 0, len(bounds) - 1)
    share = np.minimum(5 * marks / np.maximum(np.diff(words.bounds), 1), 4).astype(np.int64)
    features = [
        sizes, shape, np.minimum(changes, 8), mark,
        neighbour(bucket, 1), neighbour(bucket, 2), neighbour(bucket, -1), neighbour(sizes, 1), share[text], np.zeros(len(text), np.int64),
    ]
    return words, np.stack(features, axis=1) + _OFFSETS


def _character_places(data: np.ndarray) -> np.ndarray:
    """The code point in which each byte place falls."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _training_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token windows around the finds of the patterns, and a few others."""
    for batch in batches:
        for _, _, data, bounds in text_pieces(batch.column(0)):
            words, features = read_tokens(data, bounds)
            tags = np.zeros(len(features), np.int64)
            centres = []
            for row in range(len(bounds) - 1):
                own = data[bounds[row] : bounds[row + 1]]
                low, high = words.bounds[row], words.bounds[row + 1]
                text = own.tobytes().decode()
                values = [m.span(2) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_CHARACTERS]
                values += [(start, end) for start, kind, end in base_spans(text) if kind]
                if values:
                    places = _character_places(own)
                    starts, ends = places[words.starts[low:high] - bounds[row]], places[words.ends[low:high] - bounds[row]]
                    for start, end in values:
                        inside = low + np.flatnonzero((starts < end) & (ends > start))
                        tags[inside[1:]] = INSIDE
                        tags[inside[:1]] = np.where(tags[inside[:1]] == OUTSIDE, BEGIN, tags[inside[:1]])
                        centres += inside[:1].tolist()
                centres += [low + (high - low) * (2 * k + 1) // (2 * PLAIN_SEQUENCES) for k in range(PLAIN_SEQUENCES)]
            if len(features) >= SEQUENCE:
                firsts = np.unique(np.clip(np.array(centres) - SEQUENCE // 2, 0, len(features) - SEQUENCE))
                at = firsts[:, None] + np.arange(SEQUENCE)
                # A tag inside a secret needs its beginning in the window.
                chosen = tags[at]
                chosen[:, 0] = np.where(chosen[:, 0] == INSIDE, BEGIN, chosen[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(features[at].reshape(len(at), -1)), pa.list_(pa.int64())), pa.array(list(chosen), pa.list_(pa.int64()))],
                    ["features", "tags"],
                )


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(values - most).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_field(features: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 0.5) -> SecretModel:
    """Maximum-likelihood weights from sequences of equal length, by
    forward-backward sums and adaptive gradient steps."""
    count, length = tags.shape
    weights, moves = np.zeros((sum(_VALUES), 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -1e6
    seen = np.eye(3)[tags]
    steady = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    flat = features.reshape(-1)
    for _ in range(steps):
        scores = weights[features].sum(axis=2)
        scores[:, 0, INSIDE] = -1e6
        step = moves + forbidden
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        error = seen - np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(
            ahead[:, :-1, :, None] + step + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        ).sum(axis=(0, 1))
        each = np.repeat(error.reshape(-1, 3), features.shape[2], axis=0)
        slopes = [
            np.stack([np.bincount(flat, each[:, tag], len(weights)) for tag in range(3)], axis=1) / count - 1e-4 * weights,
            (np.einsum("ntx,nty->xy", seen[:, :-1], seen[:, 1:]) - pairs) / count - 1e-4 * moves,
        ]
        for value, slope, past in zip((weights, moves), slopes, steady):
            past += slope**2
            value += rate * slope / np.sqrt(past)
    return SecretModel(weights, moves + forbidden)


def train_secret_model(docs: DataFrame, most_texts: int = MOST_TEXTS) -> SecretModel | None:
    """Learn from the patterns' finds in about ``most_texts`` texts; without
    any find there is no model."""
    rows = docs.where("text IS NOT NULL").count()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # All copies of a text have the same place, so one stands for them.
    sample = docs.where(F.col("text").isNotNull() & (place < most_texts / max(rows, 1))).select("text").distinct()
    found = sample.mapInArrow(_training_sequences, "features array<long>, tags array<long>").toArrow()
    tags = np.array(found["tags"].to_pylist(), np.int64).reshape(-1, SEQUENCE)
    if not tags.any():
        return None
    return fit_field(np.array(found["features"].to_pylist(), np.int64).reshape(len(tags), SEQUENCE, len(_VALUES)), tags)


def best_tags(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The Viterbi path between two outside tokens."""
    best, back = [0.0, -np.inf, -np.inf], []
    for own in scores.tolist():
        steps = [max((best[a] + moves[a][b], a) for a in range(3)) for b in range(3)]
        best = [steps[b][0] + own[b] for b in range(3)]
        back.append([steps[b][1] for b in range(3)])
    tag = max(range(3), key=lambda a: best[a] + moves[a][OUTSIDE])
    path = []
    for step in reversed(back):
        path.append(tag)
        tag = step[tag]
    return path[::-1]


def decode(scores: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Best tags of all tokens, text by text; texts begin and end outside."""
    tags = np.zeros(len(scores), np.int64)
    if not len(scores):
        return tags
    # The most that a tag other than outside can gain in moves, if the next
    # token then begins a secret where it was inside one.
    most = max(
        moves[a, x] + moves[x, b] - moves[a, OUTSIDE] - moves[OUTSIDE, BEGIN if b == INSIDE else b]
        for a in range(3) for x in (BEGIN, INSIDE) for b in range(3) if moves[a, x] > -1e5
    )
    gain = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + most
    gain[:-1] += np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0)
    possible = np.flatnonzero(gain > 0)
    text = np.searchsorted(bounds, possible, "right")
    rows = moves.tolist()
    for run in np.split(possible, np.flatnonzero((np.diff(possible) > 1) | (np.diff(text) > 0)) + 1):
        tags[run] = best_tags(scores[run], rows)
    return tags


def find_spans(data: np.ndarray, bounds: np.ndarray, model: SecretModel | None) -> list[list[tuple[int, int, int]]]:
    """For each text its secrets as start, place in ``KINDS`` and end, in code points."""
    raw = data.tobytes()
    spans = [base_spans(raw[a:b].decode()) for a, b in zip(bounds[:-1], bounds[1:])]
    if model is None:
        return spans
    words, features = read_tokens(data, bounds)
    scores = np.zeros((len(features), 3))
    for column in features.T:
        scores += model.weights[column]
    scores[:, 1:] += LEANING
    tags = decode(scores, model.moves, words.bounds)
    begins = np.flatnonzero(tags == BEGIN)
    texts = np.searchsorted(words.bounds, begins, "right") - 1
    for text in np.unique(texts):
        places = _character_places(data[bounds[text] : bounds[text + 1]])
        known = spans[text]
        learned = []
        for first in begins[texts == text]:
            last = first
            while last + 1 < words.bounds[text + 1] and tags[last + 1] == INSIDE:
                last += 1
            start, end = (int(places[place - bounds[text]]) for place in (words.starts[first], words.ends[last]))
            if end - start >= LEAST_CHARACTERS and all(end <= a or start >= b for a, _, b in known):
                learned.append((start, 3, end))
        spans[text] = sorted(known + learned)
    return spans


def _find(batches: Iterator[pa.RecordBatch], model: SecretModel | None) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for first, end, data, bounds in text_pieces(batch.column(1)):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in find_spans(data, bounds, model)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(spans, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """The secrets of every whole text: ``doc_id`` and ``spans``, each with
    ``kind``, ``start`` and ``end`` in code points (end exclusive), ordered by
    start and then by kind as in ``KINDS``.

    Spans of different patterns may overlap; ``learned`` ones overlap no
    other. A NULL or empty text has none. Repeated rows get equal results.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(partial(_find, model=model), f"doc_id {kind}, spans {SPANS}")


def _united(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the spans in order, those that overlap joined into one."""
    out: list[tuple[int, int]] = []
    for start, _, end in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    # From the end, so that places before stay right.
    for start, end in reversed(_united(spans)):
        text = text[:start] + MASK + text[end:]
    return text


def _mask(batches: Iterator[pa.RecordBatch], model: SecretModel | None) -> Iterator[pa.RecordBatch]:
    """Each piece leaves as soon as it is masked; only texts with a secret become Python strings."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for first, end, data, bounds in text_pieces(batch.column(at), MASKED_BYTES):
            piece = batch.slice(first, end - first)
            texts = piece.column(at)
            found = {row: spans for row, spans in enumerate(find_spans(data, bounds, model)) if spans}
            if found:
                changed = np.zeros(len(texts), bool)
                changed[list(found)] = True
                masked = pa.array([_masked(texts[row].as_py(), spans) for row, spans in found.items()], texts.type)
                texts = pc.replace_with_mask(texts, pa.array(changed), masked)
            yield piece.set_column(at, batch.schema.field(at), texts)


def mask_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all
    rows and other columns stay as they are."""
    return docs.mapInArrow(partial(_mask, model=model), docs.schema)
