"""Token counts of a document's fields or sections.

Tokenizing each section alone gives wrong sums, since tokens cross the
borders. Here a whole document is encoded once. The byte span of every token
follows from its length, and the spans are joined with those of the sections:
a token belongs to the section that holds most of its bytes, the earlier one
if several hold as many. The counts of all sections thus add up to the
document's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import ranges

# How the byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoding from the contents of a rank file, and its tokens' lengths in bytes."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), lengths


def allot_tokens(ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section, both given by the places where they end."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, ends, "left")
    owner = first.copy()
    for token in np.flatnonzero(first < last):
        borders = np.clip(section_ends[first[token] : last[token] + 1], None, ends[token])
        owner[token] += np.diff(borders, prepend=starts[token]).argmax()
    return np.bincount(owner, minlength=len(section_ends))


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    encoding, lengths = load_encoding(ranks)
    for batch in batches:
        column = batch.column(1)
        rows = np.diff(column.offsets.to_numpy())
        parts = column.flatten().cast(pa.large_binary())
        _, offsets, data = parts.buffers()
        # The parts of a document lie side by side, so their bytes are its text.
        ends = np.frombuffer(offsets, np.int64)[parts.offset : parts.offset + len(parts) + 1]
        first, counts = 0, [np.zeros(0, np.int64)]
        for size in rows[rows > 0]:
            bounds = ends[first : first + size + 1]
            tokens = encoding.encode_ordinary(data[bounds[0] : bounds[-1]].to_pybytes().decode())
            counts.append(allot_tokens(np.cumsum(lengths[np.array(tokens, np.int64)]), bounds[1:] - bounds[0]))
            first += size
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), rows))),
                pa.array(ranges(np.ones(len(rows), np.int64), rows)),
                pa.array(np.diff(ends)), pa.array(np.concatenate(counts)),
            ],
            ["doc_id", "section", "n_bytes", "n_tokens"],
        )


def lines(text: Column) -> Column:
    """The lines of a text, each with its line break."""
    return F.regexp_extract_all(text, F.lit(r"[^\n]*\n|[^\n]+"), F.lit(0))


def count_section_tokens(docs: DataFrame, sections: Column, ranks: bytes) -> DataFrame:
    """Tokens of every section of every document.

    ``sections`` is an array of strings that make up the document when joined:
    several columns, or parts of one. ``ranks`` holds the contents of a
    byte-level rank file. Returns ``doc_id``, ``section`` (from 1),
    ``n_bytes`` and ``n_tokens``.

    NULL and empty sections are left out before numbering, and so are
    documents without any other. Repeated rows are each counted.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    filled = F.filter(sections, lambda part: F.length(part) > 0)
    return docs.select("doc_id", filled.alias("sections")).mapInArrow(
        partial(_count, ranks=ranks), f"doc_id {kind}, section long, n_bytes long, n_tokens long"
    )
