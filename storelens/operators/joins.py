"""Joins with a lookup side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) sent whole to every task; above it the join
# shuffles both sides on the key instead.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` hinted for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    lookup of any size; a larger lookup is returned unhinted and joins by
    shuffle (AQE may still broadcast it from measured sizes).
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
