"""Grouping operators: ad-hoc aggregation, share filters and top-k.

Everything here is a plain ``groupBy().agg()`` or a window ranking, so Spark
plans a partial aggregate before the shuffle (map-side combine absorbs hot
keys) and a ``WindowGroupLimit`` before the exchange for per-group top-k.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AggFn = Callable[[Column], Column]


def group_aggregate(df: DataFrame, keys: Sequence[str], measures: Mapping[str, AggFn]) -> DataFrame:
    """Group by ``keys`` and apply one aggregate per measure column.

    Each result keeps its *input* column's name, so counting ``appId`` yields
    a column called ``appId``. Output columns are the keys, then the measures.
    """
    aggs = [fn(F.col(name)).alias(name) for name, fn in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def having_all_above(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Keep rows whose every named column is strictly above its threshold."""
    cond = F.lit(True)
    for name, t in thresholds.items():
        cond = cond & (F.col(name) > F.lit(t))
    return df.where(cond)


def above_share_of_total(df: DataFrame, measures: Sequence[str], share: float = 0.02) -> DataFrame:
    """Keep groups whose every measure is strictly above ``share`` of its total.

    Each total is a scalar subquery over the same groups, whose shuffle Spark
    reuses, so the groups are computed once and filtered without a join.
    """
    cond = F.lit(True)
    for m in measures:
        cond = cond & (F.col(m) > F.lit(share) * df.agg(F.sum(m)).scalar())
    return df.where(cond)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    ranking: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Rows ranked ``1..n`` within each partition by ``order``.

    ``row_number`` gives exactly ``n`` rows; pass ``F.rank`` to keep ties.
    Spark inserts a per-partition group limit below the shuffle, so each task
    ships at most ``n`` rows per key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, ranking().over(w)).where(F.col(rank_col) <= n)
