"""Corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.clustering import cluster_vectors
from storelens.llm.decontamination import find_contamination
from storelens.llm.exact_duplicates import find_exact_duplicates
from storelens.llm.language import identify_languages, train_language_model
from storelens.llm.language_model import score_against_target
from storelens.llm.mixing import mix_sources
from storelens.llm.near_duplicates import near_duplicates as group_near_duplicates
from storelens.llm.repetition import measure_repetition
from storelens.llm.samples import fold
from storelens.llm.secrets import find_secrets, train_secret_model
from storelens.llm.token_counts import count_section_tokens, lines
from storelens.llm.toxicity import score_toxicity, train_toxicity
from storelens.llm.url_filter import RULES, filter_urls
from storelens.sources.tables import read_table, run_dir

# One fold of documents is kept from training, to measure a classifier on.
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix of the sources takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    part = fold("doc_id", TOXICITY_FOLDS)
    model = train_toxicity(docs.where(part != TOXICITY_HELD_OUT), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (part == TOXICITY_HELD_OUT).alias("held_out"), "score", "predicted"
    )


def likeness_to_good_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles texts of good quality than the whole corpus."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_against_target(read_table(spark, tables_dir, "documents"), good)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whose."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    part = fold("doc_id", LANGUAGE_FOLDS)
    model = train_language_model(docs.where(part != LANGUAGE_HELD_OUT))
    return identify_languages(docs, model).select(
        "doc_id", (part == LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score"
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document, with a digest of those that patterns find."""
    docs = read_table(spark, tables_dir, "documents")
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return find_secrets(docs, train_secret_model(docs)).select(
        "doc_id", _count_of("assign"), _count_of("access"), _count_of("hex"),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def line_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each line of each document. ``tokenizers`` is the folder of
    the rank file, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return count_section_tokens(read_table(spark, tables_dir, "documents"), lines(F.col("text")), ranks)


def repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it is kept."""
    return measure_repetition(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one kept of it."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, under the standing rules."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, tables_dir, "pages"), rules)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document, and the one kept of it."""
    documents = os.path.join(tables_dir, "documents.parquet")
    return find_exact_duplicates(spark, documents, run_dir(spark, "exact-duplicates")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for each embedding. A hash of the ids picks
    the starting vectors, so reruns agree."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), order).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(components.cast("binary"), 256).alias("centroid_sha256"),
    )
