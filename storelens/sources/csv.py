"""Reading headered CSV exports of the catalog.

Columns are matched by header name, never by position, in every file: files
with the same header are read together, as strings (no inference pass over the
data), and the required columns are selected by name, so extra or reordered
columns are harmless and a missing one fails before any job runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.catalog import REQUIRED_RAW_COLUMNS, require_columns

# Options for exports whose fields may hold commas, doubled quotes and line
# breaks inside quotes. multiLine lets a record span lines; Spark then splits
# work per file rather than per byte range, so large exports should arrive
# as many files.
EXPORT_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path`` (a file, a folder or a pattern), those with the
    same first line together. Only that line is read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    groups: dict[str, list[str]] = {}
    for found in fs.globStatus(root) or []:
        for status in fs.listStatus(found.getPath()):
            file = status.getPath()
            if status.isDirectory() or file.getName().startswith(("_", ".")) or not status.getLen():
                continue
            codec, stream = codecs.getCodec(file), fs.open(file)
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            )
            groups.setdefault(reader.readLine(), []).append(file.toString())
            reader.close()
    return [groups[header] for header in sorted(groups)]


def scan_csv(spark: SparkSession, path: str, options: dict | None = None,
             columns=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Read CSV files under ``path`` as strings; return the required columns.

    Empty fields read as NULL. White space, case and Unicode are kept.
    """
    opts = dict(EXPORT_OPTIONS, **(options or {}))
    reader = spark.read.options(**opts).option("inferSchema", "false")
    parts = []
    for files in _files_by_header(spark, path) or [path]:
        df = reader.csv(files)
        require_columns(df, columns)
        # A quoted empty field reads as "", an unquoted one as NULL; both mean NULL.
        parts.append(df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)
