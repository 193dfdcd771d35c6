"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task, so a publisher or an app owning a third of the rows would own a
third of the work. ``sequence_within_groups`` instead range-partitions on
``(group, order)``, so a hot group is spread over many tasks in order, runs
the window per (task, group) slice, and then stitches slices together with
a small per-slice summary (row counts, running sums and each slice's last
row). The summary has at most one row per (task, group) slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.sources.tables import materialize


def sequence_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    prev: Sequence[str] = (),
    running_sums: Sequence[str] = (),
    position_col: str = "position",
    fill_forward: Sequence[str] = (),
    next_: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based position, the previous row's ``prev`` columns (as
    ``prev_<name>``), the next row's ``next_`` columns (as ``next_<name>``),
    inclusive running sums (as ``cum_<name>``) and the last non-NULL value so
    far of ``fill_forward`` columns (as ``fill_<name>``) within each group, in
    ``order`` (which must make rows unique within a group).
    """
    pid = "__slice"
    # The group as one struct key: never NULL itself, and equal when all its
    # fields are equal (NULLs included), so slices join back with a plain
    # equi-join that reuses the window's hash partitioning.
    gkey = "__group"
    # Written once: a range shuffle run again may draw other boundaries, and
    # the rows and their summary must agree on the slices.
    ranged = df.repartitionByRange(*[F.col(c) for c in list(group) + list(order)]).withColumn(
        pid, F.spark_partition_id()
    ).withColumn(gkey, F.struct(*[F.col(c) for c in group]))
    ranged = materialize(ranged, "ordered-slices")
    slice_keys = [pid, gkey]
    w = Window.partitionBy(*slice_keys).orderBy(*order)
    local = ranged.withColumn("__pos", F.row_number().over(w))
    for c in prev:
        local = local.withColumn(f"__prev_{c}", F.lag(c).over(w))
    for c in next_:
        local = local.withColumn(f"__next_{c}", F.lead(c).over(w))
    for c in running_sums:
        local = local.withColumn(
            f"__cum_{c}", F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )

    for c in fill_forward:
        local = local.withColumn(
            f"__fill_{c}",
            F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )

    last_row = F.max_by(F.struct(*[F.col(c) for c in prev] or [F.lit(None)]), F.struct(*order))
    summary = ranged.groupBy(*slice_keys).agg(
        F.count(F.lit(1)).alias("__n"),
        last_row.alias("__last"),
        F.min_by(F.struct(*[F.col(c) for c in next_] or [F.lit(None)]), F.struct(*order)).alias("__first"),
        *[F.sum(c).alias(f"__tot_{c}") for c in running_sums],
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"__lastnn_{c}")
          for c in fill_forward],
    )
    sw = Window.partitionBy(gkey).orderBy(pid)
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *slice_keys,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        F.lag("__last").over(sw).alias("__prev_last"),
        F.lead("__first").over(sw).alias("__next_first"),
        F.col("__n").alias("__slice_n"),
        *[F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in running_sums],
        *[F.last(f"__lastnn_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}") for c in fill_forward],
    )
    joined = local.join(offsets, slice_keys, "left")
    out_cols: list[Column] = [F.col(c) for c in df.columns]
    out_cols.append((F.col("__pos") + F.col("__off_n")).alias(position_col))
    for c in prev:
        out_cols.append(
            F.when(F.col("__pos") == 1, F.col(f"__prev_last.{c}")).otherwise(F.col(f"__prev_{c}")).alias(f"prev_{c}")
        )
    for c in next_:
        out_cols.append(
            F.when(F.col("__pos") == F.col("__slice_n"), F.col(f"__next_first.{c}"))
            .otherwise(F.col(f"__next_{c}")).alias(f"next_{c}")
        )
    for c in running_sums:
        out_cols.append((F.col(f"__cum_{c}") + F.col(f"__off_{c}")).alias(f"cum_{c}"))
    for c in fill_forward:
        out_cols.append(F.coalesce(F.col(f"__fill_{c}"), F.col(f"__carry_{c}")).alias(f"fill_{c}"))
    return joined.select(*out_cols)
