"""k-means over whole-number vectors held as bit planes.

A vector of 64 integers is stored as a few 64-bit words: word ``k`` holds bit
``k`` of every component. The dot product of two vectors is then a weighted
sum of the ones that their planes share,

    x . y = sum over planes j, k of weight(j) * weight(k) * ones(x[j] AND y[k]),

which is exact, and so are squared distances. The highest plane is the sign
and weighs negatively (two's complement).

Vectors stay spread over the cluster; each round sends one row for each centroid
and component, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.sources.tables import materialize

COMPONENTS = 64
# Squared distances of larger components would not fit a 64-bit number.
MOST_BITS = 27
PIECE_ROWS = 4096


def weights(planes: int) -> np.ndarray:
    """What a one in each plane is worth; the last plane is the sign."""
    worth = np.int64(1) << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def to_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers as rows of ``planes`` 64-bit words."""
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def from_planes(words: np.ndarray) -> np.ndarray:
    """The rows of 64 integers that ``to_planes`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(words)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("rpc,p->rc", bits, weights(words.shape[1]), dtype=np.int64)


def dot_products(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The dot product of every packed row with one packed vector (or, row by
    row, with as many)."""
    worth = weights(words.shape[1])
    total = np.zeros(len(words), np.int64)
    for j, own in enumerate(worth):
        for k, theirs in enumerate(worth):
            total += own * theirs * np.bitwise_count(words[:, j] & other[..., k]).astype(np.int64)
    return total


def nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each packed row the nearest packed centroid, the first of several
    equally near, and its squared distance."""
    own = dot_products(words, words)
    apart = np.stack([own - 2 * dot_products(words, c) + dot_products(c[None], c) for c in centroids])
    cluster = apart.argmin(axis=0)
    return cluster, apart[cluster, np.arange(len(words))]


def _pieces(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, PIECE_ROWS):
            piece = batch.slice(first, PIECE_ROWS)
            words = piece.column("planes").flatten().to_numpy(zero_copy_only=False)
            yield piece, words.view(np.uint64).reshape(-1, planes)


def whole_number_vectors(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vectors`` that have exactly 64 components, none NULL or non-finite, with
    each component ``x`` as the integer ``floor(scale * x)`` in column ``components``."""
    values = F.col(vector).cast("array<double>")
    sound = (F.size(values) == COMPONENTS) & F.forall(
        values, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))
    )
    return vectors.where(sound).withColumn("components", F.transform(values, lambda x: F.floor(x * scale)))


def pack(rows: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and the bit planes of ``components``, written out, with the number of planes."""
    size = F.greatest(F.array_max("components"), -F.array_min("components"))
    planes = int(rows.agg(F.max(size)).first()[0] or 0).bit_length() + 1
    if planes > MOST_BITS + 1:
        raise ValueError(f"components need {planes - 1} bits; squared distances are exact up to {MOST_BITS}")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("components").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            words = [to_planes(numbers[i : i + PIECE_ROWS], planes) for i in range(0, len(numbers), PIECE_ROWS)]
            flat = pa.array(np.concatenate(words or [np.zeros((0, planes), np.uint64)]).view(np.int64).ravel())
            bounds = pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * planes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(bounds, flat)], names=["vec_id", "planes"]
            )

    ids = rows.schema["vec_id"].dataType.simpleString()
    table = rows.select("vec_id", "components").mapInArrow(packed, f"vec_id {ids}, planes array<bigint>")
    return materialize(table, "bit-planes"), planes


def _component_sums(packed: DataFrame, planes: int, centroids: np.ndarray) -> list:
    """Vectors of each centroid and the exact sum of each of their components."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        for _, words in _pieces(batches, planes):
            cluster, _ = nearest(words, centroids)
            numbers = from_planes(words)
            for number in range(len(centroids)):
                counts[number] += (cluster == number).sum()
                sums[number] += numbers[cluster == number].sum(axis=0)
        number, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c.ravel()) for c in (number, place, np.broadcast_to(counts[:, None], sums.shape), sums)],
            names=["cluster", "place", "vectors", "total"],
        )

    rows = packed.select("planes").mapInArrow(partial, "cluster bigint, place bigint, vectors bigint, total bigint")
    return rows.groupBy("cluster", "place").agg(F.sum("vectors").alias("vectors"), F.sum("total").alias("total")).collect()


def cluster_vectors(
    vectors: DataFrame, order: Column, clusters: int = 8, rounds: int = 10, vector: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, between the scaled
    whole-number vectors), ``cluster_inertia``, ``inertia`` (distances summed
    over the cluster and over all) and ``centroid`` (its components).

    The first vectors by ``order`` are the starting centroids, numbered in that
    order. In a round each vector goes to its nearest centroid (of several, the
    lowest number), which then moves to the floor of its vectors' mean; one
    without vectors stays. All arithmetic is in whole numbers, so neither the
    partitioning nor the order of rows matters.

    Vectors that are NULL, are not 64 long or hold a NULL, NaN or infinity are
    left out. Repeated rows count each time. With fewer vectors than
    ``clusters``, each is a centroid. An empty table gives no rows. Other
    columns are ignored. A component over 2**27 after scaling is an error.
    """
    rows = whole_number_vectors(vectors, vector, scale)
    first = rows.orderBy(order.asc_nulls_last(), "components").select("components").limit(clusters).collect()
    packed, planes = pack(rows)
    centers = np.array([row["components"] for row in first] or [[0] * COMPONENTS], np.int64)
    for _ in range(rounds if first else 0):
        for row in _component_sums(packed, planes, to_planes(centers, planes)):
            if row["vectors"]:
                centers[row["cluster"], row["place"]] = row["total"] // row["vectors"]
    centroids = to_planes(centers, planes)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in _pieces(batches, planes):
            cluster, distance = nearest(words, centroids)
            yield pa.RecordBatch.from_arrays(
                [piece.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    ids = packed.schema["vec_id"].dataType.simpleString()
    result = materialize(packed.mapInArrow(assigned, f"vec_id {ids}, cluster int, distance bigint"), "nearest-centroids")
    inertia = {row["cluster"]: row["total"] for row in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    # One row for each centroid: as many as asked for, whatever the number of vectors.
    about = result.sparkSession.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), center.tolist()) for number, center in enumerate(centers)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return result.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
