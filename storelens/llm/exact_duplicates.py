"""Exact duplicates, found by a stream that remembers every text it has read.

The stream keeps one entry for each distinct text in a state store on disk and
never forgets one, however far apart its copies arrive. An entry holds the
text's digest, the smallest document id that had it, and where that document
lies (file and row), but not the text. A digest met again is only a candidate:
the full texts behind it are compared before any row counts as a copy.

Digests, grouping and comparison are built-in functions evaluated in the JVM.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Save what a batch changed, not whole stores, and reserve no disk ahead.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# A store's entries take about a tenth of a kilobyte each.
ENTRIES_PER_STORE = 2_000_000
LEAST_STORES = 8


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a NULL is empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _read_rows(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``text``, its ``digest``, and ``place``: the document's id and where its
    row lies. Places are ordered by id, rows without an id last."""
    text = normalized_text(F.col("text"))
    place = F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    return docs.select(text.alias("text"), digest(text).alias("digest"), place.alias("place"))


def remember_texts(
    spark: SparkSession, documents: str, out_dir: str,
    files_per_batch: int | None = None, digest: Callable[[Column], Column] = sha256, stores: int | None = None,
) -> DataFrame:
    """Read what is new among the Parquet files at ``documents`` and return all
    texts known so far: ``digest``, ``place`` of the copy that stays, ``copies``.

    ``out_dir`` keeps the state and the progress, so a later run, or one after
    a stop, goes on where the last one ended. Each batch of files writes the
    entries it changed into a folder of its own, which a repeated batch replaces.
    The entries are spread over ``stores`` state stores. Their number is fixed by
    the first run, which takes it from the number of documents unless told; name
    it where far more documents are still to come.
    """
    # The state store is chosen in a session of its own; the caller's is left alone.
    session = spark.newSession()
    present = session.read.parquet(documents)
    stores = stores or max(LEAST_STORES, present.count() // ENTRIES_PER_STORE)
    for name, value in (STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(stores)}).items():
        session.conf.set(name, value)
    files = session.readStream.schema(present.schema)
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a folder or a pattern, but not a file: this pattern fits
    # the path itself, which may be either.
    exactly = f"{documents.rstrip('/')[:-1]}[{documents.rstrip('/')[-1]}]"
    known = _read_rows(files.parquet(exactly), digest).groupBy("digest").agg(
        F.min("place").alias("place"), F.count(F.lit(1)).alias("copies")
    )
    log = os.path.join(out_dir, "known")
    (
        known.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "progress"))
        .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(os.path.join(log, f"batch={number}")))
        .trigger(availableNow=True).start().awaitTermination()
    )
    entries = spark.read.parquet(log)
    latest = entries.groupBy("digest").agg(F.max_by(F.struct("place", "copies"), "batch").alias("entry"))
    return latest.select("digest", "entry.place", "entry.copies")


def find_exact_duplicates(
    spark: SparkSession, documents: str, out_dir: str,
    files_per_batch: int | None = None, digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """The group of equal texts of every document at the path ``documents``.

    Returns ``doc_id``, ``keep_id`` (the smallest id of the group), ``group_size``,
    ``kept`` and ``digest``. Texts are equal when their normalized forms are; a
    NULL counts as empty. Rows that repeat an id are documents of their own, and
    exactly one row of a group is kept: the first in its file among those with
    the smallest id. Rows without an id rank last. Other columns are ignored,
    and an empty table gives no rows.
    """
    known = remember_texts(spark, documents, out_dir, files_per_batch, digest)
    met_again = materialize(known.where("copies > 1"), "texts-met-again")
    lookup = broadcast_if_small(met_again)
    rows = _read_rows(spark.read.parquet(documents), digest)

    # Copies of one text are combined in each task, before any of them is sent.
    texts = rows.join(lookup.select("digest"), "digest", "left_semi").groupBy("digest", "text").agg(
        F.min("place").alias("place"), F.count(F.lit(1)).alias("copies")
    )
    key = ["digest"]
    if not texts.groupBy("digest").count().where("count > 1").isEmpty():
        # Different texts share a digest, so the texts themselves decide.
        lookup, key = texts, ["digest", "text"]

    groups = lookup.withColumnsRenamed({"place": "first"})
    place = F.coalesce("first", "place")
    return rows.join(groups, key, "left").select(
        F.col("place.doc_id").alias("doc_id"), place["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (place == F.col("place")).alias("kept"), "digest",
    )
