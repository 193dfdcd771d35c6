"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document's expected number of
copies follows from its source's target; the whole part of it is certain and
the rest is an inclusion probability. Pareto sampling (Rosen, 1997) ranks the
documents of a source by random odds over inclusion odds and takes them in
that order until the source's target is reached.

Ranking never sorts a source: a histogram of the ranking value finds the cell
in which the target falls, a second one looks inside that cell, and only the
few documents left there are ordered. A source that holds most of the corpus
is thus counted by all tasks, each sending at most one row for a cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
CELLS = 4096


def share_out(rows: DataFrame, within: Sequence[str], weight: str, most: str, budget: str, into: str) -> DataFrame:
    """Share each group's ``budget`` by ``weight``; no row gets over ``most``.

    What a full row cannot take is shared again among the others, until none
    is above its limit. With rows ordered by ``most / weight``, the full ones
    come first, so one running sum finds the common level of the others.
    """
    ratio = F.when(F.col(weight) > 0, F.col(most) / F.col(weight)).otherwise(F.lit(0.0))
    group = Window.partitionBy(*within)
    ordered = group.orderBy("__ratio", weight)
    rows = rows.withColumn("__ratio", ratio)
    full = F.coalesce(F.sum(most).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("__level", F.when(rest > 0, (F.col(budget) - full) / rest))
    level = F.max(F.when(F.col("__ratio") >= F.col("__level"), F.col("__level"))).over(group)
    share = F.least(F.col(most), F.coalesce(level * F.col(weight), F.col(most)))
    return rows.withColumn(into, share).drop("__ratio", "__level")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: float) -> DataFrame:
    """One row per source: its words and its target.

    Sources in code-point order, NULL last, take the weights in turn.
    """
    sources = sizes.groupBy("__source").agg(
        F.sum("size").alias("source_size"), F.min("__has_source").alias("__has_source")
    )
    everything = Window.partitionBy()
    turn = (F.row_number().over(everything.orderBy(F.desc("__has_source"), "__source")) - 1) % len(weights)
    sources = sources.select(
        "__source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("__weight"),
        (F.col("source_size") * most_copies).cast("double").alias("__most"),
        (F.sum("source_size").over(everything) * total_share).alias("__budget"),
    )
    return share_out(sources, [], "__weight", "__most", "__budget", "target").select("__source", "source_size", "target")


def _digit(level: int) -> Column:
    """The cell of a ranking value between 0 and 1 at one level of the histogram."""
    return F.floor(F.col("__rank") * float(CELLS ** (level + 1))) % CELLS


def _cut(drawn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the last rank that its budget covers and the words left over."""
    cells = budgets.select("__source", F.col("__left"))
    inside = drawn
    for level in range(2):
        digit = f"__digit{level}"
        inside = inside.withColumn(digit, _digit(level))
        running = Window.partitionBy("__source").orderBy(digit)
        counted = inside.groupBy("__source", digit).agg(F.sum("size").alias("__size"))
        sums = counted.withColumn("__before", F.sum("__size").over(running) - F.col("__size"))
        cells = (
            sums.join(broadcast_if_small(cells), "__source")
            .where(F.col("__before") <= F.col("__left"))
            .groupBy("__source")
            .agg(F.max(F.struct(digit, (F.col("__left") - F.col("__before")).alias("__left"))).alias("__cell"))
            .select("__source", F.col(f"__cell.{digit}").alias(digit), F.col("__cell.__left").alias("__left"))
        )
        cells = materialize(cells, "mix-cells")
        inside = inside.join(broadcast_if_small(cells.drop("__left")), ["__source", digit])
    running = Window.partitionBy("__source").orderBy("__rank", "doc_id")
    inside = inside.withColumn("__sum", F.sum("size").over(running)).join(broadcast_if_small(cells.select("__source", "__left")), "__source")
    fits = F.col("__sum") <= F.col("__left")
    return inside.groupBy("__source").agg(
        F.max(F.when(fits, F.col("__rank"))).alias("__last"),
        F.min(F.when(~fits, F.col("__rank"))).alias("__first_out"),
        (F.first("__left") - F.coalesce(F.max(F.when(fits, F.col("__sum"))), F.lit(0))).alias("__gap"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = 1.5,
    most_copies: float = 2.0,
    length_power: float = -0.25,
    seed: int = 1,
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    its source shall give), ``copies`` and ``taken`` (``size * copies``).

    ``total_share`` times all words are shared among the sources by weight, at
    most ``most_copies`` times a source's own words. Within a source, expected
    copies follow a document's length to the power ``length_power``, so a few
    very long texts don't fill a small source's share. After the documents in
    Pareto order, one more may be taken: the one that best fits the words
    still missing.

    A NULL or empty text has size 0 and no influence. A NULL source is a
    source of its own. Repeated rows are separate documents of equal rank. An
    empty table gives an empty result.
    """
    has_source = F.col("source").isNotNull()
    sizes = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("__name"),
        has_source.cast("int").alias("__has_source"),
        F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).select(
        "doc_id", "size", "__has_source",
        F.concat(F.col("__has_source").cast("string"), "__name").alias("__source"),
        F.floor(F.log2(F.col("size") + 1)).alias("__length"),
    )
    sizes = materialize(sizes, "mix-sizes")
    targets = materialize(source_targets(sizes, weights, total_share, most_copies), "mix-targets")

    lengths = sizes.groupBy("__source", "__length").agg(F.sum("size").alias("__words")).join(
        broadcast_if_small(targets), "__source"
    )
    lengths = lengths.withColumns({
        "__weight": F.col("__words") * F.pow(F.lit(2.0), F.col("__length") * length_power),
        "__most": F.col("__words") * float(most_copies),
    })
    lengths = share_out(lengths, ["__source"], "__weight", "__most", "target", "__share")
    expected = F.when(F.col("__words") > 0, F.col("__share") / F.col("__words")).otherwise(F.lit(0.0))
    lengths = materialize(
        lengths.select("__source", "__length", "source_size", "target", F.round(expected, 12).alias("__expected")),
        "mix-lengths",
    )

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rest = F.col("__expected") - F.floor("__expected")
    odds = (F.col("__chance") / (1 - F.col("__chance"))) / (F.col("__rest") / (1 - F.col("__rest")))
    drawn = (
        sizes.join(broadcast_if_small(lengths), ["__source", "__length"])
        .withColumns({"__chance": chance, "__whole": F.floor("__expected"), "__rest": rest})
        .withColumn("__odds", F.when((F.col("__rest") > 0) & (F.col("size") > 0), odds))
        .select(
            "doc_id", "size", "source_size", "target", "__source", "__whole",
            (F.col("__odds") / (1 + F.col("__odds"))).alias("__rank"),
        )
    )
    drawn = materialize(drawn, "mix-ranks")
    budgets = drawn.groupBy("__source").agg(
        (F.first("target") - F.sum(F.col("size") * F.col("__whole"))).alias("__left")
    )
    ranked = drawn.where(F.col("__rank").isNotNull())
    cuts = materialize(_cut(ranked, budgets), "mix-cuts")

    out = F.col("__rank") > F.coalesce(F.col("__last"), F.lit(-1.0))
    # Ranks below the cell in which the target falls are all taken.
    out = out & (F.col("__rank") >= F.coalesce(F.col("__first_out"), F.lit(2.0)))
    off = F.abs(F.col("size") - F.col("__gap"))
    closing = (
        ranked.join(broadcast_if_small(cuts), "__source")
        .where(out & (off < F.col("__gap")))
        .groupBy("__source")
        .agg(F.min(F.struct(off.alias("off"), F.col("__rank").alias("rank"), F.col("doc_id").alias("id"))).alias("__closing"))
    )
    cuts = materialize(cuts.join(closing, "__source", "left"), "mix-closing")
    closes = F.coalesce(
        (F.col("__rank") == F.col("__closing.rank")) & F.col("doc_id").eqNullSafe(F.col("__closing.id")), F.lit(False)
    )
    taken = F.when(F.col("__rank").isNotNull() & (~out | closes), F.lit(1)).otherwise(F.lit(0))
    copies = (F.col("__whole") + taken).cast("long")
    return drawn.join(broadcast_if_small(cuts), "__source", "left").select(
        "doc_id", "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"),
    )
