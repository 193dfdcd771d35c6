"""Quality rules on texts that repeat themselves, by suffix arrays.

A suffix array sorts the positions of a text by what follows them, so every
repeat lies between neighbours of the array, and the longest common prefix of
neighbours is its length. Texts are read as words. The spans of all maximal
repeats are united; a text is dropped if they cover too much of it, or if one
repeat is too long.

Many texts are sorted at once as one array in which no suffix runs past its
text. Sorting doubles the compared length in each pass and only touches
suffixes that are still tied, which in ordinary prose are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.words import SPACE, SpanHashes, Words, span_hashes, sums, word_pieces

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A repeat of fewer words is ordinary language.
REPEAT_WORDS = 8
MOST_COVERED = 0.5
MOST_LONGEST = 0.3

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def suffix_array(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of all runs ``values[bounds[i]:bounds[i + 1]]``, each run's
    together, ordered by the values that follow them in the run."""
    count = len(values)
    run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stops = bounds[1:][run]
    codes = np.unique(values, return_inverse=True)[1]
    # The rank of a position is the place of the first one it is tied with.
    order = np.argsort(run * count + codes)
    rank = np.empty(count, np.int64)
    tied, keys, base = order, (run * count + codes)[order], np.zeros(count, np.int64)
    length = 1
    while len(tied):
        place = np.arange(len(tied))
        new = np.ones(len(tied), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.maximum.accumulate(np.where(new, place, 0))
        # ``base`` is the place in the whole order minus that among the tied.
        rank[tied] = first + base
        alone = new & np.append(new[1:], True)
        tied, base = tied[~alone], (place + base)[~alone]
        after = tied + length
        following = np.where(after < stops[tied], rank[np.minimum(after, count - 1)] + 1, 0)
        keys = rank[tied] * (count + 1) + following
        sort = np.argsort(keys, kind="stable")
        tied, keys = tied[sort], keys[sort]
        base = base - np.arange(len(tied))
        length *= 2
    out = np.empty(count, np.int64)
    out[rank] = np.arange(count)
    return out


def repeat_lengths(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there on that
    also starts at another position of the same text."""
    order = suffix_array(values, bounds)
    stops = np.repeat(bounds[1:], np.diff(bounds))
    longest = np.zeros(len(values), np.int64)
    left, right = order[:-1], order[1:]
    same = (values[left] == values[right]) & (stops[left] == stops[right])
    left, right = left[same], right[same]
    if not len(left):
        return longest
    hashed = SpanHashes(values)
    low, high = np.ones(len(left), np.int64), stops[left] - np.maximum(left, right)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashed(left, left + middle) == hashed(right, right + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    np.maximum.at(longest, left, low)
    np.maximum.at(longest, right, low)
    return longest


def covered(lengths: np.ndarray, least: int, length: int | None = None) -> np.ndarray:
    """Positions inside the repeats of at least ``least`` that start anywhere
    (or inside their first ``length``)."""
    starts = np.flatnonzero(lengths >= least)
    ends = starts + (lengths[starts] if length is None else length)
    change = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(ends, minlength=len(lengths) + 1)
    return np.cumsum(change)[:-1] > 0


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    data, texts = words.data, words.text_bounds
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(texts[:-1][texts[:-1] < texts[1:]], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)).astype(np.int64)
    ends = np.where(data[ends - 1] == 10, ends - 1, ends)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(texts, starts, "right") - 1
    hashes = span_hashes(data, starts, ends)
    order = np.lexsort((hashes, text))
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][again], minlength=len(texts) - 1)


def _measure(batches: Iterator[pa.RecordBatch], repeat_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in word_pieces(batch.column(1)):
            character = (words.data & 0xC0) != 0x80
            inside = (character & ~SPACE[words.data]).astype(np.int64)
            sizes = sums(inside, np.stack([words.starts, words.ends], 1).ravel())[::2] if len(words.starts) else np.zeros(0, np.int64)
            repeats = repeat_lengths(words.hashes, words.bounds)
            spans = covered(repeats, repeat_words)
            starts = np.flatnonzero(repeats >= repeat_words)
            running = np.concatenate([[0], np.cumsum(sizes)])
            longest = np.zeros(end - first, np.int64)
            text = np.searchsorted(words.bounds, starts, "right") - 1
            np.maximum.at(longest, text, running[starts + repeats[starts]] - running[starts])
            columns = {
                "n_words": np.diff(words.bounds),
                "word_chars": sums(inside, words.text_bounds),
                "n_symbols": sums(SYMBOL[words.data].astype(np.int64), words.text_bounds),
                "n_dup_lines": _repeated_lines(words),
                "n_repeat_words": sums(covered(repeats, 3, 3).astype(np.int64), words.bounds),
                "covered_chars": sums(np.where(spans, sizes, 0), words.bounds),
                "longest_repeat": longest,
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], *(pa.array(c, pa.int64()) for c in columns.values())], ["doc_id", *columns]
            )


def measure_repetition(
    docs: DataFrame,
    repeat_words: int = REPEAT_WORDS,
    most_covered: float = MOST_COVERED,
    most_longest: float = MOST_LONGEST,
) -> DataFrame:
    """How much each text repeats itself, and whether it should be kept.

    Returns, for every row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in runs of three
    that occur again), ``covered_chars`` (characters of words inside repeats of
    ``repeat_words`` words or more), ``longest_repeat`` (characters of the
    longest one), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of
    their words in repeated runs of three. Other texts are kept unless repeats
    cover over ``most_covered`` of them, or one takes over ``most_longest``. A
    NULL or blank text has no words and fails. Each repeated row gets the same
    result.
    """
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, covered_chars long, longest_repeat long"
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        partial(_measure, repeat_words=repeat_words), f"doc_id {kind}, {counts}"
    )
    failed = (measured["n_words"] < LEAST_WORDS) | (100 * measured["n_repeat_words"] > MOST_REPEATED_PERCENT * measured["n_words"])
    fine = (measured["covered_chars"] <= most_covered * measured["word_chars"]) & (
        measured["longest_repeat"] <= most_longest * measured["word_chars"]
    )
    return measured.withColumns({"base_failed": failed, "kept": ~failed & fine})
