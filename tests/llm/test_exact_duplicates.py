"""Exact duplicates against a plain grouping. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from storelens.llm.exact_duplicates import find_exact_duplicates
from storelens.sources.tables import run_dir

TEXTS = ["a b", "a\t\n b", "a  b ", "a b", None, "", "x", " ", "long " * 30_000, "long\n" * 30_000, "a b", "x y"]
ROWS = [(40 - i if i != 7 else None, text, "digest", "place", i) for i, text in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, digest string, place string, copies int"


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    return sorted(
        (
            (id_, min((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items()
            for id_ in ids
        ),
        key=str,
    )


def found(result):
    rows = result.withColumn("hex", F.lower(F.hex("digest"))).collect()
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.hex) for r in rows), key=str)


def test_groups_match_plain_grouping(spark):
    folder = run_dir(spark, "documents")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(folder)
    assert found(find_exact_duplicates(spark, folder, run_dir(spark, "seen"))) == expected(ROWS)


def test_a_later_run_remembers_earlier_files(spark):
    folder, seen = run_dir(spark, "documents"), run_dir(spark, "seen")
    for part in (ROWS[:5], ROWS[5:8], ROWS[8:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        result = find_exact_duplicates(spark, folder, seen, files_per_batch=1)
    assert found(result) == expected(ROWS)


def test_texts_that_share_a_digest_stay_apart(spark):
    folder = run_dir(spark, "documents")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(folder)
    weak = find_exact_duplicates(
        spark, folder, run_dir(spark, "seen"), digest=lambda text: (F.length(text) % 3).cast("string").cast("binary")
    )
    assert [r[:3] for r in found(weak)] == [r[:3] for r in expected(ROWS)]


def test_one_of_several_rows_with_one_id_is_kept(spark):
    folder = run_dir(spark, "documents")
    spark.createDataFrame([(1, "same")] * 4, "doc_id long, text string").write.parquet(folder)
    rows = find_exact_duplicates(spark, folder, run_dir(spark, "seen")).collect()
    assert [r.group_size for r in rows] == [4] * 4 and sum(r.kept for r in rows) == 1


def test_an_empty_table_gives_no_rows(spark):
    folder = run_dir(spark, "documents")
    spark.createDataFrame([], SCHEMA).write.parquet(folder)
    assert find_exact_duplicates(spark, folder, run_dir(spark, "seen")).count() == 0
