"""Build a tokenized training mix from raw documents: classify, apply quality rules, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the corpus tables. All stages except the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.importance import keep_resampled
from claimloom.llm.jaccard import drop_near_duplicates
from claimloom.llm.mixing import apply_mix
from claimloom.llm.quality_rules import keep_quality
from claimloom.llm.queries import (
    sample_positive_documents,
    read_corpus_table,
    compute_token_digests,
    training_mix,
)
from claimloom.session import store


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to the positively labelled examples using importance resampling."""
    return keep_resampled(
        docs,
        sample_positive_documents(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears as two rows."""
    return apply_mix(docs, training_mix())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row of the mix, and return its token count and digests."""
    return compute_token_digests(docs)


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", apply_rules),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
