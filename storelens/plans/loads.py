"""Loading raw exports, as they come in, into one lasting prepared catalog.

Every stored row notes the first month that brought it. Merging keeps the
earliest, so loading a month again changes nothing, and what each load added
can be read from the catalog itself at any time, also after a stopped run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.binning import CATALOG_BANDS, add_half_open_bands
from storelens.plans.catalog import TYPED_COLUMNS, drop_incomplete, typed_catalog
from storelens.sources.lasting import merge_into, read_lasting
from storelens.sources.tables import write_table


def _first_loads(rows: DataFrame) -> DataFrame:
    """Distinct rows, compared on all typed columns, with the first month of each."""
    return rows.groupBy(*TYPED_COLUMNS).agg(F.min("month").alias("month"))


def load_listings(raw: DataFrame, catalog_dir: str) -> DataFrame:
    """Add the new rows of ``raw`` to the catalog under ``catalog_dir``; return the load log.

    ``raw`` holds whole months of scrapes, one or several. The log has a row for
    each month loaded so far: ``raw_rows``, those ``incomplete``, those ``repeated``
    (in the month or from an earlier one), those ``added``, and ``catalog_rows``,
    the catalog's size after that month. It is also written to ``load_log``.
    """
    month = F.trunc(F.col("scrapedAt").try_cast("timestamp_ntz").cast("date"), "month").alias("month")
    typed = typed_catalog(raw, month)
    complete = drop_incomplete(typed)
    catalog = merge_into(complete, os.path.join(catalog_dir, "catalog"), "appId", _first_loads)

    counts = typed.groupBy("month").agg(F.count(F.lit(1)).alias("raw_rows")).join(
        complete.groupBy(F.col("month").alias("m")).agg(F.count(F.lit(1)).alias("complete")),
        F.col("month").eqNullSafe(F.col("m")), "left",
    ).select("month", "raw_rows", F.coalesce("complete", F.lit(0)).alias("complete"))
    counts = merge_into(
        counts, os.path.join(catalog_dir, "months"), "month",
        lambda rows: rows.groupBy("month").agg(F.max("raw_rows").alias("raw_rows"), F.max("complete").alias("complete")), parts=1,
    )
    added = catalog.groupBy(F.col("month").alias("m")).agg(F.count(F.lit(1)).alias("added"))
    # One row a month from here on.
    so_far = Window.partitionBy().orderBy("month")
    log = counts.join(added, F.col("month").eqNullSafe(F.col("m")), "left").na.fill(0, ["added"]).select(
        "month", "raw_rows", (F.col("raw_rows") - F.col("complete")).alias("incomplete"),
        (F.col("complete") - F.col("added")).alias("repeated"), "added", F.sum("added").over(so_far).alias("catalog_rows"),
    )
    return write_table(log, os.path.join(catalog_dir, "load_log"))


def read_prepared_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The prepared catalog that ``load_listings`` keeps, ready for every report."""
    stored = read_lasting(spark, os.path.join(catalog_dir, "catalog")).select(*TYPED_COLUMNS)
    return add_half_open_bands(stored, CATALOG_BANDS)
