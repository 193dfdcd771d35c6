"""Pair generation that stays spread over many tasks when groups are huge.

A self-join on a group key puts every member of a group into one task, so a
group holding a third of all rows makes that task build a third squared of
pairs on its own. Here each group is cut into blocks of about ``block``
members (the number of blocks grows with the group), and the join key is
(group, block i, block j): every task builds at most about ``block`` squared
pairs, whatever the size of the group. A member is copied once per block of
its group, so the rows shuffled stay a factor ``block`` below the number of
pairs produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def block_counts(df: DataFrame, groups: Sequence[str], block: int = DEFAULT_BLOCK, least: int = 1) -> DataFrame:
    """One row per group of at least ``least`` members with ``__nb``, the number of
    blocks it is cut into."""
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__m")).where(F.col("__m") >= least)
    return sizes.select(*groups, F.greatest(F.lit(1), F.ceil(F.col("__m") / F.lit(block))).cast("int").alias("__nb"))


def with_blocks(df: DataFrame, groups: Sequence[str], member: str, block: int = DEFAULT_BLOCK, least: int = 1) -> DataFrame:
    """Append ``__nb`` (blocks of the member's group) and ``__blk`` (its block).
    Groups with fewer than ``least`` members are left out."""
    counts = block_counts(df, groups, block, least)
    return df.join(counts, list(groups)).withColumn(
        "__blk", F.pmod(F.xxhash64(F.col(member)), F.col("__nb")).cast("int")
    )


def pairs_within_groups(
    df: DataFrame, groups: Sequence[str], member: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Every unordered pair of distinct members sharing a group, once per group.

    Returns the group columns plus ``member_a`` < ``member_b``. Members are
    expected to be distinct within a group.
    """
    keys = list(groups)
    # A member alone in its group has no pairs and goes no further.
    b = with_blocks(df.select(*keys, member), keys, member, block, least=2)
    left = b.select(
        *keys, F.col(member).alias("__a"), F.col("__blk").alias("__i"),
        F.explode(F.sequence(F.col("__blk"), F.col("__nb") - 1)).alias("__j"),
    )
    right = b.select(
        *keys, F.col(member).alias("__b"), F.col("__blk").alias("__j"),
        F.explode(F.sequence(F.lit(0), F.col("__blk"))).alias("__i"),
    )
    joined = left.join(right, keys + ["__i", "__j"]).where(
        (F.col("__i") < F.col("__j")) | (F.col("__a") < F.col("__b"))
    )
    return joined.select(
        *keys,
        F.least("__a", "__b").alias("member_a"),
        F.greatest("__a", "__b").alias("member_b"),
    )


def pairs_across_groups(
    group_pairs: DataFrame,
    members: DataFrame,
    group: str,
    member: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Expand pairs of groups into pairs of their members.

    ``group_pairs`` holds ``group_a``, ``group_b`` and any payload columns;
    ``members`` holds ``group`` and ``member``. Each row of ``group_pairs``
    yields every (member of group_a, member of group_b), as ``member_a`` and
    ``member_b`` next to the payload. Both sides are cut into blocks, and the
    final join key is (group_a, block, group_b, block), so no task builds more
    than about ``block`` squared pairs.
    """
    payload = [c for c in group_pairs.columns if c not in ("group_a", "group_b")]
    blocked = with_blocks(members.select(group, member), [group], member, block)
    nb = blocked.select(group, "__nb").dropDuplicates([group])
    nb_a = nb.select(F.col(group).alias("group_a"), F.col("__nb").alias("__nba"))
    nb_b = nb.select(F.col(group).alias("group_b"), F.col("__nb").alias("__nbb"))
    expanded = group_pairs.join(nb_a, "group_a").join(nb_b, "group_b").select(
        "group_a", "group_b", *payload,
        F.explode(F.sequence(F.lit(0), F.col("__nba") - 1)).alias("__ba"),
        "__nbb",
    ).select(
        "group_a", "group_b", *payload, "__ba",
        F.explode(F.sequence(F.lit(0), F.col("__nbb") - 1)).alias("__bb"),
    )
    side_a = blocked.select(F.col(group).alias("group_a"), F.col("__blk").alias("__ba"), F.col(member).alias("member_a"))
    side_b = blocked.select(F.col(group).alias("group_b"), F.col("__blk").alias("__bb"), F.col(member).alias("member_b"))
    block_key = ["group_a", "__ba", "group_b", "__bb"]
    left = expanded.join(side_a, ["group_a", "__ba"])
    right = expanded.select(*block_key).join(side_b, ["group_b", "__bb"])
    return left.join(right, block_key).select("group_a", "group_b", *payload, "member_a", "member_b")
