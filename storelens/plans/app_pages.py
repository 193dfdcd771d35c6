"""One nested document per live app, for the store's app pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.functions.parse import normalized_op
from storelens.operators.joins import broadcast_if_small
from storelens.plans.changes import unique_events
from storelens.plans.genres import with_canonical_genre

# Text keeps times to the microsecond.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def change_logs(events: DataFrame) -> DataFrame:
    """Each app's events in the order they happened, repeats and unknown operations left out."""
    known = unique_events(events.withColumn("op", normalized_op("op")).where("op IS NOT NULL"))
    in_order = F.array_sort(F.collect_list(F.struct("changed_at", "change_id", "op")))
    return known.groupBy("appId").agg(
        F.transform(in_order, lambda e: F.struct(e.change_id.alias("change_id"), e.op.alias("op"), e.changed_at.alias("changed_at"))).alias("changes")
    )


def app_page_documents(catalog: DataFrame, latest: DataFrame, events: DataFrame, accounts: DataFrame, genres: DataFrame) -> DataFrame:
    """One document for each row of ``catalog``, the live apps after the feed.

    The summary and the publisher come from the app's row in ``latest``, if it has
    one; the publisher is NULL if no account has that id. Of several accounts with
    one id the smallest by value counts, so no app is lost or doubled. ``changes``
    is the app's whole log, empty for an app without events.
    """
    fields = ("developer_id", "developer", "website", "country")
    publishers = accounts.where("developer_id IS NOT NULL").groupBy(F.col("developer_id").cast("string").alias("account")).agg(
        F.min(F.struct(*fields)).alias("publisher")
    )
    # Only ids are dealt out by account; the long summaries stay where their apps are.
    owners = latest.select("appId", F.trim("developerId").alias("account")).join(broadcast_if_small(publishers), "account").drop("account")
    described = latest.select("appId", "summary").join(owners, "appId", "left")
    logs = change_logs(events)
    apps = with_canonical_genre(catalog, genres).join(described, "appId", "left").join(logs, "appId", "left")
    return apps.select(
        "appId", "title", "minInstalls", "score", "price", F.col("canon_genre").alias("genre"), F.col("canon_family").alias("family"),
        "summary", "publisher", F.coalesce("changes", F.array().cast(logs.schema["changes"].dataType)).alias("changes"),
    )


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line to the folder ``path``, replacing its contents, and read them back."""
    documents.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return read_documents(documents.sparkSession, path, documents.schema)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
