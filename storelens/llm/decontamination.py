"""Finding benchmark passages in training texts.

Every run of ``WINDOW`` consecutive words of a benchmark item is hashed. The
distinct windows form the lookup side of a hash join, which the windows of
all training texts pass through, so only hits leave the scan. All steps are
built-in functions evaluated in the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _word_arrays(rows: DataFrame, keep: Column, text: Column) -> DataFrame:
    """``keep`` and the text's words as 64-bit hashes (``words``).

    The one-element explode keeps the optimizer from copying the extraction
    into later lambdas, where it would run once for every word.
    """
    words = F.transform(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return rows.select(keep, F.explode(F.array(F.coalesce(words, F.array().cast("array<bigint>")))).alias("words"))


def _windows(arrays: DataFrame, keep: str, length: int) -> DataFrame:
    """Every run of ``length`` words: its position from 0 and two hashes."""
    runs = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - (length - 1)))
    hashed = F.transform(
        runs,
        lambda at: F.struct(
            F.xxhash64(F.slice("words", at, length)).alias("hash"),
            F.hash(F.slice("words", at, length)).alias("check"),
        ),
    )
    return arrays.select(keep, F.posexplode(hashed).alias("start", "window")).select(
        keep, "start", F.lit(length).alias("length"), "window.hash", "window.check"
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items, each with the items that hold it.

    An item of fewer than ``window`` words, but not none, is one window.
    """
    item = F.col("item_id").cast("string").alias("__item")
    arrays = materialize(_word_arrays(benchmark, item, F.col("text")), "benchmark-words")
    parts = _windows(arrays, "__item", window)
    for length in range(1, window):
        parts = parts.unionByName(_windows(arrays.where(F.size("words") == length), "__item", length))
    return parts.groupBy("length", "hash", "check").agg(F.collect_set("__item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each text repeats passages of the benchmark.

    Returns, for every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``n_items`` (items with
    occurring windows), ``items`` (their ids as text, sorted) and
    ``contaminated``.

    A hit needs both hashes of a window to agree. A NULL or empty text has no
    words. Repeated rows each get the same result; items without an id hit
    words but are not listed. With an empty benchmark nothing is hit.
    """
    lookup = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(row["length"] for row in lookup.select("length").distinct().collect())
    key = F.xxhash64("doc_id", "text").alias("__row")
    arrays = _word_arrays(docs, key, F.col("text"))
    counts = docs.select(
        "doc_id", key,
        F.coalesce(F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    known = broadcast_if_small(lookup)
    found = None
    for length in lengths or [window]:
        part = _windows(arrays, "__row", length).join(known, ["length", "hash", "check"]).select(
            "__row", "start", (F.col("start") + length).alias("end"), "items"
        )
        found = part if found is None else found.unionByName(part)
    # Words that a hit adds to those of the hits before it.
    before = Window.partitionBy("__row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (
        found.withColumn("added", F.greatest(F.col("end") - reached, F.lit(0)))
        .groupBy("__row")
        .agg(
            F.sum("added").alias("__hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("__items"),
        )
    )
    items = F.coalesce("__items", F.array().cast("array<string>"))
    n_hit = F.coalesce("__hit", F.lit(0)).cast("long")
    return counts.join(hits, "__row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        items.alias("items"), (n_hit > 0).alias("contaminated"),
    )
