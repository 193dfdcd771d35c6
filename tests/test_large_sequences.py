"""Ordered scans agree with a plain window when shuffles draw many slices."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.sequence import sequence_within_groups


@pytest.mark.parametrize("partitions", [8, 23])
def test_positions_match_a_plain_window_with_a_hot_group(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        # A third of the rows share one group; the text column is not part of the order.
        rows = spark.range(3_000_000).select(
            F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("g"),
            F.xxhash64("id").alias("t"),
            F.sha2(F.col("id").cast("string"), 256).alias("text"),
        )
        got = sequence_within_groups(rows, ["g"], ["t"], prev=["t"])
        plain = Window.partitionBy("g").orderBy("t")
        checked = got.withColumns({"want": F.row_number().over(plain), "before": F.lag("t").over(plain)})
        wrong = (F.col("position") != F.col("want")) | ~F.col("prev_t").eqNullSafe(F.col("before")) | F.col("position").isNull()
        assert checked.agg(F.count("*"), F.count_if(wrong)).first()[:] == (3_000_000, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
