"""Bounded training samples and held-out folds, chosen by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; -1 for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def sample_per_label(rows: DataFrame, doc_id: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, where there are fewer).

    A row stays if the hash of its id is below its label's sampling rate, so
    the choice needs no sort and is the same in every run. The counts, one
    row per label, are all that reaches the driver.
    """
    counts = rows.groupBy(label).count().collect()
    rate = F.lit(0.0)
    for row in counts:
        rate = F.when(F.col(label) == F.lit(row[label]), F.lit(min(1.0, most / row["count"]))).otherwise(rate)
    place = F.pmod(F.xxhash64(F.col(doc_id), F.lit("training sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < rate)
