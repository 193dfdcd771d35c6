"""Tables that stay in one place and are brought up to date by every run.

A lasting table is a Parquet folder, readable by any tool, that is split into
parts by a hash of its key. An update reads only the parts that hold keys of
the new rows and replaces only those whose rows really changed, so its cost
follows the changes, not the table, and repeating an update writes nothing.

An update can stop anywhere. A table counts as created once all its first parts
are written. Later, new parts are first written in full beside the table
(``<path>.update``); only then are its own parts replaced. If that is cut short,
the next update or read replaces them again from the same files. A table takes
one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storelens.sources.tables import matching_paths

PART = "part"
PARTS = 16
STORED_HASH = "stored_hash"


def _part_of(key: str, parts: int) -> Column:
    """The part of a key. Its name tells the number of parts, which a table keeps."""
    return F.concat(F.pmod(F.xxhash64(key), F.lit(parts)).cast("string"), F.lit(f"of{parts}"))


def _stored_parts(spark: SparkSession, path: str) -> list[str]:
    """The parts of a completely written table; none where there is no table."""
    folders = matching_paths(spark, f"{path}/{PART}=*") if matching_paths(spark, f"{path}/_SUCCESS") else []
    return [folder.rsplit("=", 1)[1] for folder in folders]


def _fingerprints(parts: DataFrame) -> dict[str, tuple]:
    """For each part, figures that differ when its rows do; one row for each part is collected."""
    columns = sorted(c for c in parts.columns if c != PART)
    rows = parts.groupBy(PART).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns)), F.sum(F.hash(*columns).cast("bigint"))
    )
    return {row[0]: tuple(row[1:]) for row in rows.collect()}


def _in_parts(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Add each row's part. Rebalancing gives each part few files, and a large part several."""
    return rows.withColumn(PART, _part_of(key, parts)).hint("rebalance", PART)


def _write_parts(rows: DataFrame, path: str, others: str) -> None:
    """Write ``rows`` as parts of ``path``; ``others`` says what becomes of the
    parts that they don't belong to: "dynamic" keeps them, "static" doesn't."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", others).partitionBy(
        PART
    ).parquet(path)


def finish_update(spark: SparkSession, path: str, changed: list[str] | None = None) -> None:
    """Move a completely written update into the table, if there is one. Old and new
    parts are read and compared first, unless the ``changed`` ones are known."""
    update = f"{path}.update"
    if not _stored_parts(spark, update):
        return
    new = spark.read.parquet(update)
    if changed is None:
        prints = _fingerprints(new)
        old = _fingerprints(spark.read.parquet(path).where(F.col(PART).isin(list(prints))))
        changed = [part for part in prints if old.get(part) != prints[part]]
    if changed:
        # The update's files are balanced already, so their rows aren't dealt out again.
        _write_parts(new.where(F.col(PART).isin(changed)), path, others="dynamic")
    new.limit(0).write.mode("overwrite").parquet(update)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the lasting table at ``path`` holds rows."""
    finish_update(spark, path)
    return bool(_stored_parts(spark, path))


def read_lasting(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the lasting table at ``path``, which must hold some."""
    finish_update(spark, path)
    return spark.read.parquet(path).drop(PART)


def merge_into(
    rows: DataFrame, path: str, key: str, combine: Callable[[DataFrame], DataFrame], parts: int = PARTS,
    keeps_hash: bool = False,
) -> DataFrame:
    """Merge ``rows`` into the lasting table at ``path`` and return the table.

    ``combine`` gets the new rows together with the stored rows of the same
    parts and returns those to store. It must keep at least one row for each
    key. The first rows create the table, in ``parts`` parts; let each hold a
    gigabyte or so in the end, as their number stays.

    With ``keeps_hash`` the merge itself tells which parts change, so they aren't read
    again to be compared. Stored rows then have a column ``STORED_HASH``, NULL in new
    rows, which ``combine`` must hand on in the one row that it makes of each.
    """
    spark = rows.sparkSession
    if not table_exists(spark, path):
        created = combine(rows)
        _write_parts(_in_parts(created, key, parts), path, others="static")
        return read_lasting(spark, path) if table_exists(spark, path) else created.limit(0)
    parts = int(_stored_parts(spark, path)[0].split("of")[1])
    touched = [row[0] for row in rows.select(_part_of(key, parts)).distinct().collect()]
    if not touched:
        return read_lasting(spark, path)
    stored = spark.read.parquet(path).where(F.col(PART).isin(touched)).drop(PART)
    row_hash, seen = F.xxhash64(*stored.columns), Observation()
    if keeps_hash:
        stored = stored.withColumn(STORED_HASH, row_hash)
    merged = combine(stored.unionByName(rows, allowMissingColumns=True))
    if keeps_hash:
        changed_part = F.when(~F.col(STORED_HASH).eqNullSafe(row_hash), _part_of(key, parts))
        merged = merged.observe(seen, F.collect_set(changed_part).alias("changed")).drop(STORED_HASH)
    _write_parts(_in_parts(merged, key, parts), f"{path}.update", others="static")
    finish_update(spark, path, seen.get["changed"] if keeps_hash else None)
    return read_lasting(spark, path)
