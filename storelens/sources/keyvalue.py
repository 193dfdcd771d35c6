"""The ``column=value`` text report format.

Each row becomes one line: its columns in order as ``name=value`` joined by
commas, with no header, quoting or escaping; NULL renders as ``None``. Lines
are rendered by a JVM expression and written by the executors as text part
files, so no report row passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value_line(df: DataFrame) -> Column:
    """The ``c1=v1,c2=v2`` line of each row."""
    pairs = [
        F.concat(F.lit(f"{name}="), F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("None")))
        for name in df.columns
    ]
    return F.concat_ws(",", *pairs)


def render_key_value(df: DataFrame) -> DataFrame:
    """One ``line`` column per row."""
    return df.select(key_value_line(df).alias("line"))


def write_key_value(df: DataFrame, path: str) -> None:
    """Write the report's lines to the folder ``path``, replacing its contents."""
    render_key_value(df).write.mode("overwrite").text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Read a text folder back as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
