"""Language identification by known words, backing off to character n-grams.

A word that the training texts hold is scored by its frequency in each
language. Any other word is scored by its longest character n-grams that are
known: first those of ``LONGEST`` characters, then shorter ones. Word starts
and ends count as characters.

The model is a table of hashed words and n-grams, at most ``MOST_ENTRIES`` of
them, and travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.samples import sample_per_label
from storelens.llm.words import SpanHashes, letter_words, mix, ranges, sums, text_pieces

LONGEST = 5
MOST_ENTRIES = 100_000
MOST_TEXTS = 300
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log frequencies, one column for each language, of the entries with
    these hashes."""

    languages: list[str]
    hashes: np.ndarray
    scores: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each hash, and whether there is one."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


class _Spelling:
    """Hashes of words and of their character n-grams."""

    def __init__(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self._hashed = SpanHashes(mix(points.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)))
        self.starts, self.ends = starts, ends
        self.words = self._hashed(starts, ends)

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of the chosen words, and how many each has."""
        # One place more on each side stands for the word's start and end.
        counts = np.maximum(self.ends[words] - self.starts[words] + 3 - n, 0)
        begins = ranges(self.starts[words] - 1, counts)
        low, high = np.repeat(self.starts[words], counts), np.repeat(self.ends[words], counts)
        hashes = self._hashed(np.maximum(begins, low), np.minimum(begins + n, high))
        edge = (begins < low) * 2 + (begins + n > high)
        return mix(hashes + (edge * 16 + n).astype(np.uint64)), counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_pieces(batch.column("text")):
            points, starts, ends, word_bounds = letter_words(data, bounds)
            spelling = _Spelling(points, starts, ends)
            labels = batch.column("lang")[first:end].dictionary_encode()
            label = np.repeat(labels.indices.to_numpy(), np.diff(word_bounds))
            for code, language in enumerate(labels.dictionary.to_pylist()):
                own = np.flatnonzero(label == code)
                for n in range(LONGEST + 1):
                    found = spelling.grams(own, n)[0] if n else spelling.words[own]
                    hashes, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([language] * len(hashes), pa.string()), pa.array(np.full(len(hashes), n), pa.int32()),
                            pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64()),
                        ],
                        ["lang", "n", "hash", "count"],
                    )


def train_language_model(
    docs: DataFrame, most_texts: int = MOST_TEXTS, most_entries: int = MOST_ENTRIES
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``most_texts`` rows of each
    language; rows without either are left out."""
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sample = sample_per_label(labelled, "doc_id", "lang", most_texts)
    counts = sample.select("text", "lang").mapInArrow(_count, "lang string, n int, hash long, count long")
    counts = counts.groupBy("n", "hash").agg(
        F.sum("count").alias("total"), F.collect_list(F.struct("lang", "count")).alias("counts")
    )
    # Entries seen once say little; the most frequent ones fill the table.
    top = counts.where("total > 1").orderBy(F.desc("total"), "n", "hash").limit(most_entries)
    rows = top.select("n", "hash", F.inline("counts")).toArrow()
    seen = rows["lang"].combine_chunks().dictionary_encode()
    languages = sorted(seen.dictionary.to_pylist())
    column = np.array([languages.index(name) for name in seen.dictionary.to_pylist()], int)[seen.indices.to_numpy()]
    entries, first, entry = np.unique(rows["hash"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    table = np.zeros((len(entries), len(languages)))
    np.add.at(table, (entry, column), rows["count"].to_numpy())
    kinds = rows["n"].to_numpy()[first]
    for n in np.unique(kinds):
        totals = table[kinds == n].sum(axis=0) + 0.5 * (kinds == n).sum()
        table[kinds == n] = np.log((table[kinds == n] + 0.5) / totals)
    return LanguageModel(languages, entries, table.astype(np.float32))


def word_scores(model: LanguageModel, spelling: _Spelling, words: np.ndarray) -> np.ndarray:
    """The log frequencies of each chosen word, one column for each language."""
    at, known = model.find(spelling.words[words])
    scores = np.where(known[:, None], model.scores[at], 0)
    left = np.flatnonzero(~known)
    for n in range(LONGEST, 0, -1):
        if not len(left):
            break
        hashes, counts = spelling.grams(words[left], n)
        at, known = model.find(hashes)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        found = sums(known.astype(np.int64), bounds)
        total = sums(np.where(known[:, None], model.scores[at], 0).astype(np.float64), bounds)
        some = found > 0
        scores[left[some]] = total[some] / found[some, None]
        left = left[~some]
    return scores


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        for first, end, data, bounds in text_pieces(batch.column(1)):
            best, chance = np.full(end - first, len(names) - 1), np.zeros(end - first)
            points, starts, ends, word_bounds = letter_words(data, bounds)
            if model.languages and len(starts):
                spelling = _Spelling(points, starts, ends)
                _, distinct, word = np.unique(spelling.words, return_index=True, return_inverse=True)
                totals = sums(word_scores(model, spelling, distinct)[word].astype(np.float64), word_bounds)
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                lettered = np.diff(word_bounds) > 0
                best[lettered] = odds.argmax(axis=1)[lettered]
                chance[lettered] = (1 / odds.sum(axis=1))[lettered]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], pa.array(names[best], pa.string()), pa.array(chance)],
                ["doc_id", "lang_pred", "score"],
            )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred`` and ``score``,
    the probability of that language under the model.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the model has learnt no language. Of equally likely
    languages the first by name is taken. Repeated rows get equal results.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        partial(_predict, model=model), f"doc_id {kind}, lang_pred string, score double"
    )
