"""From raw documents to a training mix, in stages that are each written out.

Every stage takes the documents that the one before it left, so a run that
breaks off can resume after the last table written. All stages but the last
return the columns of ``documents``; the last adds the copies to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import find_contamination
from storelens.llm.jobs import TOXICITY_FOLDS, TOXICITY_HELD_OUT
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import near_duplicates
from storelens.llm.samples import fold
from storelens.llm.secrets import mask_secrets, train_secret_model
from storelens.llm.toxicity import score_toxicity, train_toxicity
from storelens.sources.tables import materialize, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose id ``rejected`` lists; rows without an id stay."""
    ids = materialize(rejected.select(F.col("doc_id").alias("__rejected")), "rejected-documents")
    return docs.join(ids, F.col("doc_id") == F.col("__rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    learnt = docs.where(fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT)
    model = train_toxicity(learnt, read_table(spark, tables_dir, "labels"))
    return _without(docs, score_toxicity(docs, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets masked and their length counted anew."""
    masked = mask_secrets(docs, train_secret_model(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with their number of ``copies``."""
    taken = materialize(
        mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("__taken"), "copies").distinct(), "mix-taken"
    )
    return docs.join(taken, F.col("doc_id") == F.col("__taken")).drop("__taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
