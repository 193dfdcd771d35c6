"""Near-duplicate texts by a multi-index Hamming join of MinHash signatures.

A text is the set of its distinct word shingles. Its signature has
``POSITIONS`` min-hashes of 16 bits; two texts of similarity s agree in about
a share s of them. Cut into ``CHUNKS`` chunks, two signatures that differ in
fewer than ``CHUNKS * (ERRORS + 1)`` positions have a chunk with at most
``ERRORS`` differing positions (pigeonhole). Every chunk is therefore indexed
once for each way to leave ``ERRORS`` positions out, and no pair below that
distance is missed. At similarity 0.75 a pair exceeds it about once in 50,000.

Pairs are never listed. Texts that share an index key form families (connected
components), each family is cut by set size and, if large, into blocks, and a
task links the texts of two blocks by their full sets, leaving out pairs that
are connected already. What a task returns is linear in its input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import mix, ranges, sums, window_hashes, word_pieces
from storelens.operators.graph import connected_components
from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize

SHINGLE = 5
SIMILAR_PERCENT = 75
POSITIONS = 64
CHUNKS = 16
ERRORS = 1
MOST_DIFFERENT = CHUNKS * (ERRORS + 1) - 1
# Shingles of one block of a large family: 16 MB.
BLOCK_SHINGLES = 2_000_000

_FACTORS = np.random.default_rng(11).integers(1, 2**62, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, in runs of whole texts: first
    row, end row, hashes sorted within each text, and each text's bounds."""
    for first, end, words in word_pieces(texts, lower=True):
        hashes, bounds = window_hashes(words, SHINGLE)
        text = np.repeat(np.arange(end - first), np.diff(bounds))
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        sizes = np.bincount(text[new], minlength=end - first)
        yield first, end, hashes[new], np.concatenate([[0], np.cumsum(sizes)])


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit min-hashes for each set; zeros for an empty one."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, POSITIONS), np.uint16)
    if len(filled):
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(hashes * factor, bounds[filled])
            out[filled, k] = (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """One row of 64-bit keys for each signature: every chunk, with every
    choice of ``ERRORS`` of its positions left out."""
    width = POSITIONS // CHUNKS
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(width), width - ERRORS):
            key = np.full(len(signature), len(keys) + 1, np.uint64)
            for position in kept:
                key = mix(key * np.uint64(1 << 16) + signature[:, chunk * width + position])
            keys.append(key)
    return np.stack(keys, axis=1)


def _list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, hashes, bounds in shingle_sets(batch.column(1)):
            sizes = np.diff(bounds)
            # Two sums over a set identify it.
            one, two = [pa.array(sums(mix(hashes ^ np.uint64(seed)), bounds).view(np.int64)) for seed in (1, 2)]
            keys = index_keys(signatures(hashes, bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[first:end], pa.array(sizes, pa.int64()), one, two,
                    _list_column(keys.ravel(), np.arange(end - first + 1) * keys.shape[1]),
                ],
                ["id", "size", "set_a", "set_b", "keys"],
            )


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, hashes, bounds in shingle_sets(batch.column("text")):
            signature = signatures(hashes, bounds)
            packed = pa.array([row.tobytes() for row in signature], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id")[first:end], batch.column("family")[first:end],
                    pa.array(np.diff(bounds), pa.int64()), packed, _list_column(hashes, bounds),
                ],
                ["id", "family", "size", "signature", "shingles"],
            )


def spanning_links(signature: np.ndarray, shingles: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect.

    Sets are visited along links found so far, each compared with those not
    reached yet: first by signature distance, then by exact similarity.
    """
    ids = np.unique(shingles, return_inverse=True)[1]
    marked = np.zeros(len(shingles) + 1, bool)
    sizes = np.diff(bounds)
    waiting = np.arange(len(sizes))
    reached: list[int] = []
    links = []
    while len(waiting) or reached:
        if not reached:
            reached.append(int(waiting[0]))
            waiting = waiting[1:]
        at = reached.pop()
        if not len(waiting):
            break
        near = waiting[(signature[waiting] != signature[at]).sum(axis=1) <= MOST_DIFFERENT]
        if not len(near):
            continue
        own = ids[bounds[at] : bounds[at + 1]]
        marked[own] = True
        shared = marked[ids[ranges(bounds[near], sizes[near])]].astype(np.int64)
        marked[own] = False
        common = sums(shared, np.concatenate([[0], np.cumsum(sizes[near])]))
        similar = near[100 * common >= SIMILAR_PERCENT * (sizes[near] + sizes[at] - common)]
        links += [(at, int(other)) for other in similar]
        reached += similar.tolist()
        waiting = np.setdiff1d(waiting, similar, assume_unique=True)
    return links


def _link(group: pa.Table) -> pa.Table:
    links = []
    if len(group) > 1:
        group = group.combine_chunks()
        column = group.column("shingles").chunk(0)
        bounds = column.offsets.to_numpy().astype(np.int64)
        signature = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint16).reshape(-1, POSITIONS)
        links = spanning_links(signature, column.flatten().to_numpy(), bounds - bounds[0])
    ends = np.array(links, np.int64).reshape(-1, 2)
    ids = group.column("id")
    return pa.table({"a": ids.take(pa.array(ends[:, 0])), "b": ids.take(pa.array(ends[:, 1]))})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each text belongs to.

    Returns, for every row: ``doc_id``, ``n_shingles`` (distinct runs of five
    words; a shorter text is one run), ``component_id`` (the smallest
    ``doc_id`` reachable over pairs of similarity 0.75 or more) and ``kept``,
    true for the row with that id.

    A NULL or blank text has no shingles and is linked with nothing. Repeated
    rows have one id, hence one verdict. A row without an id is grouped by its
    text, and kept only if no row with an id is in its group.
    """
    signed = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _sign, "id long, size long, set_a long, set_b long, keys array<long>"
        ),
        "text-signatures",
    )
    same_set = ["set_a", "set_b", "size"]
    # Copies of one set are grouped first; what follows sees each set once.
    sets = materialize(
        signed.where("size > 0").groupBy(*same_set).agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")),
        "text-sets",
    )
    keys = sets.where(F.col("id").isNotNull()).select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    edges = keys.join(shared.select("key", "least"), "key").where("id > least").select("id", "least").distinct()
    families = materialize(connected_components(edges, "id", "least", "text-families"), "text-families")

    members = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(broadcast_if_small(members), "id")
    texts = texts.select("id", "family", "text").mapInArrow(
        _member_sets, "id long, family long, size long, signature binary, shingles array<long>"
    )
    # Similar sets differ by a third in size at most, so by one class.
    own = F.floor(F.log("size") / F.log(F.lit(1.34)))
    texts = materialize(texts.withColumn("class", own), "family-texts")
    placed = texts.withColumn("class", F.explode(F.array(F.col("class"), F.col("class") + 1)))
    blocks = placed.groupBy("family", "class").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("texts")
    ).where("texts > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    paired = placed.join(blocks.drop("texts"), ["family", "class"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    links = paired.withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    ).groupBy("family", "class", "first", "second").applyInArrow(_link, "a long, b long")
    groups = connected_components(links, "a", "b", "near-duplicates")

    grouped = materialize(
        sets.drop("keys").join(groups, F.col("id") == F.col("node"), "left").select(
            *same_set, F.coalesce("component", "id").alias("component")
        ),
        "text-groups",
    )
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return signed.drop("keys").join(grouped, same_set, "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
