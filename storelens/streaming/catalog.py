"""Streaming jobs over catalog export files.

``stream_genre_counts`` keeps the apps-per-genre report current while new
export files land. Typing and cleaning are stateless; the whole-row
de-duplication runs in the state store across all micro-batches (a row
repeated in a later file is recognized); each micro-batch then writes the
genre counts of its *new* distinct rows as a delta folder named after its
batch id, and the report is rewritten as the sum of all deltas. The deltas
hold one row per genre per batch, so the rewrite stays small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.catalog import FLOAT_COLUMNS, TYPED_COLUMNS, drop_incomplete, typed_catalog
from storelens.sources.keyvalue import write_key_value


def read_export_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Catalog export files (Parquet, all strings) landing under ``source_dir``."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_genre_counts(spark: SparkSession, source_dir: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the stream to the end of the available files; return the report."""
    deltas = os.path.join(out_dir, "deltas")
    report_table = os.path.join(out_dir, "report")
    rows = drop_incomplete(typed_catalog(read_export_stream(spark, source_dir, files_per_batch)))
    # The state keeps a digest of each row, not the row. Adding 0 makes -0 and 0
    # one value, as they are to ``distinct``.
    plain = [(F.col(c) + F.lit(0).cast("float")).alias(c) if c in FLOAT_COLUMNS else F.col(c) for c in TYPED_COLUMNS]
    whole = F.to_json(F.struct(*plain), {"ignoreNullFields": "false"})
    distinct_rows = rows.select("genre", F.sha2(whole, 256).alias("digest")).dropDuplicates(["digest"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
        delta.write.mode("overwrite").parquet(os.path.join(deltas, f"batch_id={batch_id}"))
        report = batch.sparkSession.read.parquet(deltas).groupBy("genre").agg(
            F.sum("n").cast("bigint").alias("appId")
        )
        report.write.mode("overwrite").parquet(report_table)
        write_key_value(batch.sparkSession.read.parquet(report_table), os.path.join(out_dir, "report_text"))

    query = (
        distinct_rows.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(report_table)
