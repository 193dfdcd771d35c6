"""Toxicity of texts, by a support vector machine on a subsequence kernel.

The kernel of two words counts the letter triples that both hold in order,
with up to two letters in between, at less weight the wider they are spread.
An insult therefore stays close to itself with characters inserted, dropped
or separated. Its cube keeps unrelated words apart, and the kernel of two
sentences is the sum over their distinct words.

Two machines work on Nystroem features: kernels with landmark words, chosen
from the labelled texts. Each decision is then a sum of one number for each
word, so a text costs one kernel row for each distinct word. One machine judges
a text by its worst sentence. The other weighs the share of suspicious words in
the whole text, since words that mean little alone tell much when they recur.
The more certain of the two counts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.samples import sample_per_label
from storelens.llm.words import SpanHashes, mix, ranges, split_words, text_pieces
from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize

MOST_TEXTS = 2_000
# Letters of a landmark, at least.
LEAST_LETTERS = 4
# How much more frequent landmarks are in toxic texts than in clean ones: the
# logarithm of the ratio, less this many standard errors, is at least so much.
ERRORS, LEAST_EXCESS = 2.0, 1.5
# A beginning this much like a surer one is no landmark of its own.
SAME_GROUP = 0.6
# Words less alike than this count as unrelated.
LEAST_KERNEL = 0.6
SENTENCE_WORDS = 32
WORD_LETTERS = 32
DECAY = 0.7
# Added to the words of a text when shares are taken: short texts prove less.
SHARE_WORDS = 32
THRESHOLD = 0.7
# Texts are scored in pieces of about this size: a word's triples take far more room than its letters.
SCORED_BYTES = 500_000

# No letter, a to z, and classes that the letters of other scripts fall into.
SYMBOLS = 64
# Offsets of the second and third letter of a triple.
_TRIPLES = [(a, b) for b in range(2, 5) for a in range(1, b)]

_LETTER = np.zeros(256, np.int64)
_LETTER[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = np.arange(1, 27)
_LETTER[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = np.arange(1, 27)
# Digits that stand for letters.
_LETTER[np.frombuffer(b"013457", np.uint8)] = _LETTER[np.frombuffer(b"oieast", np.uint8)]
_STOP = np.zeros(256, np.int64)
_STOP[list(b".!?\n")] = 1


class Sentences(NamedTuple):
    """Words of some texts as letters: ``letters[starts[i]:ends[i]]``, the
    number of each word's sentence, and each sentence's text."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


class Landmarks(NamedTuple):
    """The triples of some words, sorted, each one's weight in each word, and
    the words' lengths."""

    triples: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray


class Machine(NamedTuple):
    """Each landmark's weight in a decision, its offset, and how a decision
    becomes a probability."""

    weights: np.ndarray
    offset: float
    slope: float
    intercept: float


class ToxicityModel(NamedTuple):
    """The landmarks, and the machines for sentences and for whole texts."""

    landmarks: Landmarks
    sentence: Machine
    text: Machine


@cache
def _letter_classes() -> np.ndarray:
    """For each code point its letter without accents, as in ``_LETTER``."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(128, sys.maxunicode + 1):
        character = chr(point)
        if character.isalpha():
            parts = [c for c in unicodedata.normalize("NFKD", character.lower()) if not unicodedata.combining(c)]
            plain = ord(parts[0]) if len(parts) == 1 else point
            table[point] = _LETTER[plain] if plain < 128 else 27 + plain * 0x9E3779B1 % 2**32 * (SYMBOLS - 27) // 2**32
    return table


def read_letters(data: np.ndarray) -> np.ndarray:
    """The letter that starts at each byte, 0 for none."""
    codes = _LETTER[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        lead = data[at].astype(np.int64)
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        points = lead & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            points[more] = points[more] << 6 | data[at[more] + k] & 0x3F
        codes[at] = _letter_classes()[points]
    return codes


def read_sentences(data: np.ndarray, text_bounds: np.ndarray) -> Sentences:
    """Split texts into sentences of at most ``SENTENCE_WORDS`` words.

    Only letters count, so marks inside a word vanish, and letters that stand
    alone one after another are read as one word.
    """
    words = split_words(data, text_bounds)
    codes = read_letters(data)
    places = np.concatenate([[0], np.cumsum(codes > 0)])
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    text = np.repeat(np.arange(len(text_bounds) - 1), np.diff(words.bounds))
    starts, ends = places[words.starts], places[words.ends]
    # A sentence ends with the word before, or the line does.
    opens = np.ones(len(text), bool)
    opens[1:] = (text[1:] != text[:-1]) | (stops[words.starts[1:]] > stops[words.ends[:-1] - 1])
    single = ends - starts == 1
    joined = np.zeros(len(text), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    sentence = np.cumsum(opens)
    first = np.flatnonzero(~joined)
    starts, ends = starts[first], ends[np.append(first[1:], len(text)) - 1] if len(first) else ends
    sentence, text = sentence[first], text[first]
    # Very long words are read in parts.
    parts = -(-(ends - starts) // WORD_LETTERS)
    begin = np.repeat(starts, parts) + WORD_LETTERS * ranges(np.zeros(len(parts), np.int64), parts)
    ends = np.minimum(begin + WORD_LETTERS, np.repeat(ends, parts))
    sentence, text = np.repeat(sentence, parts), np.repeat(text, parts)
    place = np.arange(len(sentence))
    new = np.ones(len(sentence), bool)
    new[1:] = sentence[1:] != sentence[:-1]
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % SENTENCE_WORDS == 0
    return Sentences(codes[codes > 0], begin, ends, np.cumsum(new) - 1, text[new])


def _triples(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each spread: the triples, their words and their weight."""
    for second, third in _TRIPLES:
        counts = np.maximum(ends - starts - third, 0)
        at = ranges(starts, counts)
        triple = (letters[at] * SYMBOLS + letters[at + second]) * SYMBOLS + letters[at + third]
        yield triple, np.repeat(np.arange(len(starts)), counts), DECAY ** (third - 2)


def _sizes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The square root of each word's kernel with itself."""
    keys, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
    for triple, word, weight in _triples(letters, starts, ends):
        keys.append(word * SYMBOLS**3 + triple)
        weights.append(np.full(len(word), weight))
    keys, weights = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(keys)
    begins = np.flatnonzero(np.diff(keys[order], prepend=-1))
    if not len(begins):
        return np.ones(len(starts))
    squares = np.add.reduceat(weights[order], begins) ** 2
    return np.sqrt(np.maximum(np.bincount(keys[order][begins] // SYMBOLS**3, squares, len(starts)), 1e-9))


def read_landmarks(words: list[bytes]) -> Landmarks:
    """Landmarks from words that are spelled in letter numbers."""
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    ends = np.cumsum([len(word) for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    found = list(_triples(letters, starts, ends))
    triples, row = np.unique(np.concatenate([triple for triple, _, _ in found]), return_inverse=True)
    weights = np.zeros((len(triples), len(words)), np.float32)
    np.add.at(weights, (row, np.concatenate([word for _, word, _ in found])), np.concatenate([np.full(len(t), w) for t, _, w in found]))
    return Landmarks(triples, weights / _sizes(letters, starts, ends).astype(np.float32), ends - starts)


def _least_size(letters: int) -> float:
    """The least that ``_sizes`` gives for so many letters."""
    return sum(max(letters - third, 0) * DECAY ** (2 * third - 4) for _, third in _TRIPLES) ** 0.5


def kernels(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, landmarks: Landmarks) -> tuple[np.ndarray, np.ndarray]:
    """The words that may resemble a landmark, and their kernels with all of
    them, 1 for equal words. Of a word and its beginning of the landmark's
    length, the one that is more like the landmark counts.

    The largest weight of each triple bounds a word's kernels, so the few
    words that may resemble a landmark are found first.
    """
    row = np.zeros(SYMBOLS**3, np.int32)
    row[landmarks.triples] = np.arange(1, len(landmarks.triples) + 1)
    weights = np.concatenate([np.zeros((1, landmarks.weights.shape[1]), np.float32), landmarks.weights])

    def products(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        out = np.zeros((len(starts), weights.shape[1]), np.float32)
        for triple, word, weight in _triples(letters, starts, ends):
            if len(word):
                begins = np.flatnonzero(np.diff(word, prepend=-1))
                out[word[begins]] += weight * np.add.reduceat(weights[row[triple]], begins)
        return out

    largest, bound = weights.max(axis=1)[row], np.zeros(len(starts))
    for triple, word, weight in _triples(letters, starts, ends):
        bound += weight * np.bincount(word, largest[triple], len(starts))
    near = np.flatnonzero(bound >= LEAST_KERNEL * _least_size(LEAST_LETTERS))
    starts, ends = starts[near], ends[near]
    whole = products(starts, ends, weights)
    out = whole / _sizes(letters, starts, ends)[:, None]
    for length in np.unique(landmarks.lengths):
        own = np.flatnonzero(landmarks.lengths == length)
        longer = np.flatnonzero((ends - starts > length) & (whole[:, own].max(axis=1) >= LEAST_KERNEL * _least_size(length)))
        first, last = starts[longer], starts[longer] + length
        alike = products(first, last, weights[:, own]) / _sizes(letters, first, last)[:, None]
        out[np.ix_(longer, own)] = np.maximum(out[np.ix_(longer, own)], alike)
    return near, np.where(out >= LEAST_KERNEL, out, 0)


def _distinct(read: Sentences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place for each distinct word, and the distinct words of each
    sentence as pairs of sentence and word."""
    hashes = SpanHashes(mix(read.letters.astype(np.uint64) + np.uint64(1)))(read.starts, read.ends)
    _, place, word = np.unique(hashes, return_index=True, return_inverse=True)
    pairs = np.sort(read.sentence * max(len(place), 1) + word)
    sentence, word = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(place), 1))
    return place, sentence, word


def _share_weights(read: Sentences, texts: int) -> np.ndarray:
    """What one word adds to a share of its text."""
    return SHARE_WORDS / (np.bincount(read.text[read.sentence], minlength=texts) + SHARE_WORDS)


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words of ``LEAST_LETTERS`` or more, in letter numbers."""
    for batch in batches:
        for first, end, data, bounds in text_pieces(batch.column("text")):
            read = read_sentences(data, bounds)
            place, text, word = _distinct(read._replace(sentence=read.text[read.sentence]))
            spelled = read.letters.astype(np.uint8).tobytes()
            names = np.array([spelled[a:b] for a, b in zip(read.starts[place], read.ends[place])], object)
            long = (read.ends - read.starts)[place][word] >= LEAST_LETTERS
            toxic = batch.column("toxic").to_numpy()[first:end][text[long]]
            yield pa.RecordBatch.from_arrays([pa.array(names[word[long]], pa.binary()), pa.array(toxic, pa.int32())], ["word", "toxic"])


def _text_rows(batches: Iterator[pa.RecordBatch], landmarks: Landmarks, suspicion: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Kernels of each text's most suspicious sentence, and its share of words like each landmark."""
    size = len(suspicion)
    for batch in batches:
        for first, end, data, bounds in text_pieces(batch.column("text")):
            read = read_sentences(data, bounds)
            place, sentence, word = _distinct(read)
            near, rows = kernels(read.letters, read.starts[place], read.ends[place], landmarks)
            row = np.full(len(place), -1)
            row[near] = np.arange(len(near))
            sentence, row = sentence[row[word] >= 0], row[word][row[word] >= 0]
            worst, whole = np.zeros((2, end - first, size))
            if len(row):
                begins = np.flatnonzero(np.diff(sentence, prepend=-1))
                sums = np.add.reduceat(rows[row], begins)
                text = read.text[sentence[begins]]
                order = np.lexsort((-(sums @ suspicion), text))
                chosen = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
                worst[text[chosen]] = sums[chosen]
                np.add.at(whole, text, sums)
            whole *= _share_weights(read, end - first)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic")[first:end], *(pa.array(list(x), pa.list_(pa.float64())) for x in (worst, whole))],
                ["toxic", "worst", "whole"],
            )


def fit_machine(rows: np.ndarray, labels: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss, by Newton steps."""
    x, y = np.column_stack([rows, np.ones(len(rows))]), np.where(labels > 0, 1.0, -1.0)
    ridge = np.diag([1.0] * rows.shape[1] + [1e-6])
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(50):
        w = np.linalg.solve(ridge + cost * x[inside].T @ x[inside], cost * x[inside].T @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w[:-1], float(w[-1])


def fit_probability(decisions: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through the labels."""
    x, y, w = np.column_stack([decisions, np.ones(len(decisions))]), labels > 0, np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - y) + 0.01 * w)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def choose_landmarks(words: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Words and beginnings of words that surely tell toxic texts from clean
    ones, and how surely. ``words`` has ``word`` and its ``bad`` and ``fine``
    texts. Beginnings gather the forms of a word, each of which may be rare."""
    lengths = F.sequence(F.lit(LEAST_LETTERS), F.length("word"))
    stems = words.select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "word", "bad", "fine")
    # A beginning that toxic texts have in one word only says no more than that word.
    own = (F.max("bad") < F.sum("bad")) | F.max(F.col("stem") == F.col("word"))
    stems = stems.groupBy("stem").agg(F.sum("bad").alias("bad"), (F.sum("fine") + 0.5).alias("fine"), own.alias("own")).where("own AND bad > 0")
    bad, fine = words.agg(F.sum("bad"), F.sum("fine") + 0.5).first()
    excess = F.log(F.col("bad") / F.col("fine") * (fine / max(bad, 1))) - ERRORS * F.sqrt(1 / F.col("bad") + 1 / F.col("fine"))
    found = stems.withColumn("excess", excess).where(F.col("excess") >= LEAST_EXCESS).collect()
    left = sorted(((row["excess"], len(row["stem"]), bytes(row["stem"])) for row in found), reverse=True)
    chosen = []
    while left:
        chosen.append(left[0])
        alike = _among([stem for _, _, stem in left], read_landmarks([left[0][2]]))[:, 0] >= SAME_GROUP
        alike[0] = True
        left = [row for row, same in zip(left, alike) if not same]
    return [stem for _, _, stem in chosen], np.array([excess for excess, _, _ in chosen])


def _among(words: list[bytes], landmarks: Landmarks) -> np.ndarray:
    """Kernels of words in letter numbers with all landmarks."""
    ends = np.cumsum([len(word) for word in words])
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    out = np.zeros((len(words), landmarks.weights.shape[1]))
    near, rows = kernels(letters, np.concatenate([[0], ends[:-1]]), ends, landmarks)
    out[near] = rows
    return out


def _train_machine(rows: np.ndarray, toxic: np.ndarray, root: np.ndarray) -> Machine:
    weights, offset = fit_machine(rows @ root, toxic)
    weights = root @ weights
    return Machine(weights, offset, *fit_probability(rows @ weights + offset, toxic))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TEXTS) -> ToxicityModel | None:
    """Learn from about ``most_texts`` texts of each ``toxic`` label (0 or 1).

    For the machine that judges sentences, a text's label goes to the one that
    most resembles the landmarks. Without texts of both labels, or words that
    tell them apart, there is no model.
    """
    known = docs.where("text IS NOT NULL").select("doc_id").join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic").distinct(), "doc_id")
    chosen = materialize(sample_per_label(known, "doc_id", "toxic", most_texts), "toxicity-sample")
    sample = materialize(docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select(F.col("toxic").cast("int"), "text"), "toxicity-texts")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return None
    words = sample.mapInArrow(_spelled, "word binary, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("fine")
    )
    names, suspicion = choose_landmarks(materialize(words, "toxicity-words"))
    if not names:
        return None
    landmarks = read_landmarks(names)
    rows = sample.mapInArrow(
        partial(_text_rows, landmarks=landmarks, suspicion=suspicion), "toxic int, worst array<double>, whole array<double>"
    ).toArrow()
    among = _among(names, landmarks)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    machines = [
        _train_machine(np.array(rows[name].to_pylist()).reshape(len(rows), -1), rows["toxic"].to_numpy(), root) for name in ("worst", "whole")
    ]
    return ToxicityModel(landmarks, *machines)


def _probability(machine: Machine, evidence: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(machine.slope * (evidence + machine.offset) + machine.intercept, -30, 30)))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_pieces(batch.column(1), SCORED_BYTES):
            scores = np.zeros(end - first)
            if model is not None:
                worst, whole = np.zeros((2, end - first))
                read = read_sentences(data, bounds)
                if len(read.starts):
                    place, sentence, word = _distinct(read)
                    near, rows = kernels(read.letters, read.starts[place], read.ends[place], model.landmarks)
                    own = np.zeros((2, len(place)))
                    own[:, near] = (rows @ np.stack([model.sentence.weights, model.text.weights], axis=1)).T
                    begins = np.flatnonzero(np.diff(read.text, prepend=-1))
                    worst[read.text[begins]] = np.maximum.reduceat(np.bincount(sentence, own[0][word]), begins)
                    whole = np.bincount(read.text[sentence], own[1][word], end - first) * _share_weights(read, end - first)
                scores = np.maximum(_probability(model.sentence, worst), _probability(model.text, whole))
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(scores)], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and
    ``predicted``, 1 from ``threshold`` on.

    A NULL or empty text scores as one without any known word. Without a
    model all scores are 0. Repeated rows get equal scores.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        partial(_score, model=model), f"doc_id {kind}, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
