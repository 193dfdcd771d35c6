"""Streaming jobs over the listing change feed.

The feed is read as a file stream (new Parquet files landing in a folder).
Every job keeps its progress and state in its own checkpoint folder, so a
stopped job restarts where it left off. Results that a job rewrites per
micro-batch are written into a folder named after the batch id, replacing
it, so a micro-batch replayed after a failure overwrites its own output
instead of adding to it.

* ``land_clean_events``: exactly-once landing of unique events (streaming
  de-duplication on ``change_id`` into a Parquet file sink).
* ``hourly_change_counts`` / ``sliding_change_activity``: watermarked
  de-duplication in the state store, then per-batch window deltas; the
  report sums the deltas.
* ``publisher_change_stream``: the same landing, with each app's publisher.
* ``stream_listing_upserts``: every micro-batch is merged into the lasting
  catalog table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.parse import instant_of, normalized_op, wall_clock_of
from storelens.plans.changes import read_catalog, update_catalog
from storelens.sources.tables import matching_paths


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed as an unbounded stream of Parquet files under ``source_dir``."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def land_clean_events(spark: SparkSession, source_dir: str, out_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct change event once to the clean event table.

    De-duplication is not bounded by a watermark, so a copy arriving at any
    distance in time is still recognized; the state store holds one key per
    event id. The file sink's commit log makes the landing exactly-once.
    """
    stream = read_feed_stream(spark, source_dir, files_per_batch).dropDuplicates(["change_id"])
    _run(
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .option("path", os.path.join(out_dir, "events"))
    )
    return spark.read.parquet(os.path.join(out_dir, "events"))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def _window_deltas(spark, source_dir, out_dir, files_per_batch, to_delta):
    """Run a de-duplicated stream whose micro-batches each write a delta table
    produced by ``to_delta``; return the deltas folder.

    Without a watermark no event is too late to count; the state store holds
    one key for each event id."""
    deltas = os.path.join(out_dir, "deltas")
    stream = (
        read_feed_stream(spark, source_dir, files_per_batch)
        .withColumn("event_time", instant_of("changed_at"))
        .dropDuplicates(["change_id"])
    )
    _run(
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(lambda df, bid: _write_batch(to_delta(df), deltas, bid))
    )
    return deltas


def hourly_change_counts(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Changes per tumbling UTC hour of change time and normalized op."""
    def to_delta(df: DataFrame) -> DataFrame:
        ev = df.select(normalized_op(F.col("op")).alias("op"), "event_time").where(F.col("op").isNotNull())
        return ev.groupBy(F.window("event_time", "1 hour").alias("w"), "op").agg(F.count(F.lit(1)).alias("n"))

    deltas = _window_deltas(spark, source_dir, out_dir, files_per_batch, to_delta)
    return spark.read.parquet(deltas).groupBy(
        wall_clock_of("w.start").alias("window_start"), wall_clock_of("w.end").alias("window_end"), "op"
    ).agg(F.sum("n").cast("bigint").alias("changes"))


def sliding_change_activity(spark: SparkSession, source_dir: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Distinct events and apps in one-hour windows sliding every 15 minutes."""
    def to_delta(df: DataFrame) -> DataFrame:
        return df.groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w"), "appId").agg(
            F.count(F.lit(1)).alias("n")
        )

    deltas = _window_deltas(spark, source_dir, out_dir, files_per_batch, to_delta)
    per_app = spark.read.parquet(deltas).groupBy("w", "appId").agg(F.sum("n").alias("n"))
    return per_app.groupBy(
        wall_clock_of("w.start").alias("window_start"), wall_clock_of("w.end").alias("window_end")
    ).agg(F.sum("n").cast("bigint").alias("changes"), F.count(F.lit(1)).alias("apps"))


# ---- catalog upserts --------------------------------------------------------


def stream_listing_upserts(spark: SparkSession, start: DataFrame, source_dir: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep the lasting catalog under ``out_dir`` current from the feed read as a stream.

    Every micro-batch is merged into the catalog (``update_catalog``), which is
    up to date as soon as the batch ends. Merging a batch again changes nothing,
    so a batch repeated after a stop does no harm, and the stream itself needs no
    state. Returns the catalog.
    """
    feed = read_feed_stream(spark, source_dir, files_per_batch)
    _run(
        feed.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(lambda events, _: update_catalog(start, events, out_dir))
    )
    return read_catalog(spark, out_dir)


# ---- enrichment ---------------------------------------------------------------


def publisher_change_stream(spark: SparkSession, publishers: DataFrame, source_dir: str, out_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct change event once, with its app's publisher, to a table.

    ``publishers`` has one row per ``appId``. It is saved when the stream first
    starts and read from there on, so a restarted run enriches as the stopped
    one did. Events of apps it lacks keep NULLs. Repeats are recognized at any
    distance in time; the file sink's log keeps a restart from adding rows twice.
    """
    saved = os.path.join(out_dir, "publishers")
    if not matching_paths(spark, os.path.join(saved, "_SUCCESS")):
        publishers.write.mode("overwrite").parquet(saved)
    events = read_feed_stream(spark, source_dir, files_per_batch).dropDuplicates(["change_id"])
    enriched = events.join(spark.read.parquet(saved), "appId", "left").select(
        *events.columns, *[c for c in publishers.columns if c != "appId"]
    )
    _run(
        enriched.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .option("path", os.path.join(out_dir, "events"))
    )
    return spark.read.parquet(os.path.join(out_dir, "events"))
