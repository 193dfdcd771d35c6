"""Connected components of a large undirected graph held as an edge table.

Label propagation needs one shuffle round per link of the longest path, so a
long chain of linked nodes costs as many rounds as it has links. Here the
edge set is rewritten by alternating "large-star" and "small-star" steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):
every step points nodes at smaller neighbours' minimum, the number of edges
never grows beyond the input's, and the rounds needed grow with the
logarithm of the component size. At the fixpoint every component is a star
around its smallest node.

Each step is a per-node ``min`` (combined in each task before the shuffle,
so a node with a huge degree is one partial row per task) and an equi-join
of the edges with that one-row-per-node result, which AQE splits when one
node holds a large share of the edges. Every round is written to the shared
folder, so lineage stays one round long and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.tables import materialize_round, remove_own_folder


def _normalized(df: DataFrame, x: str, y: str) -> DataFrame:
    """Undirected edges as distinct (a, b) with a < b; self-loops dropped."""
    return (
        df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the minimum of its closed
    neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u"))
    return _normalized(out, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of
    them."""
    low = edges.groupBy("b").agg(F.min("a").alias("m"))
    neighbours = edges.join(low, "b").select(F.col("a").alias("v"), "m")
    itself = low.select(F.col("b").alias("v"), "m")
    return _normalized(neighbours.unionByName(itself), "v", "m")


def connected_components(edges: DataFrame, x: str, y: str, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node on an edge between columns ``x``
    and ``y``; ``component`` is the smallest node of its component.

    Runs until a round leaves the edge set unchanged, however long the
    paths; nodes of no edge are not in the result.
    """
    current, path = materialize_round(_normalized(edges, x, y), name)
    while True:
        nxt, nxt_path = materialize_round(_small_star(_large_star(current)), name)
        same = nxt.count() == current.count() and nxt.join(current, ["a", "b"], "left_anti").limit(1).count() == 0
        remove_own_folder(edges.sparkSession, path)
        current, path = nxt, nxt_path
        if same:
            break
    pairs = current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    )
    return pairs.groupBy("node").agg(F.min("component").alias("component"))
