"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target text and one on the raw corpus.
A document's log weight is its log-likelihood ratio under the two models. Adding Gumbel noise and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    WORD_AND_SYMBOL_BYTES,
    limit_arrow_batch_size,
    iter_slices,
    hash_tokens,
)
from claimloom.llm.expressions import uniform
from claimloom.llm.rows import join_annotations, document_key
from claimloom.operators.ordering import with_position
from claimloom.session import materialize_and_measure


@dataclass(frozen=True)
class ResamplingConfig:
    """Sample size and n-gram model settings for importance resampling."""

    # Sample size. None uses the number of documents with weight >= ``plausible_weight``, dropping only clear outliers.
    k: int | None = None
    plausible_weight: float = 0.01
    # Number of hash buckets per model, which bounds the size of everything collected or broadcast.
    buckets: int = 10_000
    # Shrink each target count by this many standard errors towards its expected value under the raw model. Otherwise
    # sampling noise in a small target would accumulate and penalize every long document outside the target.
    shrinkage: float = 2.0
    seed: int = 0


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Add each document's ``log_weight``, 1-based sampling order (``draw``) and ``kept`` flag.

    ``docs`` has ``doc_id`` and ``text``; ``target`` has the ``text`` of high-quality documents. Both are counted in
    full. Null or empty text has log weight 0, as does all text if the target has no words. Duplicate rows are treated
    as one document and get the same result. Ties are broken by ascending id, nulls first. Empty input returns an
    empty DataFrame.
    """
    log_weight = _log_weight(docs, compute_log_ratios(docs, target, config))
    return join_annotations(
        docs, document_key("text"), _draw_sample(docs, log_weight, config).drop("rank")
    )


def keep_resampled(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that ``resample`` keeps, unchanged.

    Each row is rescored map-side and compared with the last sampled row, so text is never shuffled at any scale.
    """
    log_weight = _log_weight(docs, compute_log_ratios(docs, target, config))
    ranks = _draw_sample(docs, log_weight, config).filter("kept").select("rank")
    max_rank = ranks.agg(F.max("rank")).first()[0]
    if max_rank is None:
        return docs.limit(0)
    cutoff = F.struct(F.lit(max_rank.score), F.struct(*map(F.lit, max_rank.key))).cast(
        ranks.dtypes[0][1]
    )
    return limit_arrow_batch_size(docs).filter(
        _sampling_key(log_weight, document_key("text"), config) <= cutoff
    )


def _sampling_key(log_weight: Column, key: Column, config: ResamplingConfig) -> Column:
    """Build the Gumbel top-k sort key. Documents are sampled in ascending order of this key."""
    gumbel = -F.log(-F.log(uniform("resampling", config.seed, key)))
    return F.struct((-(log_weight + gumbel)).alias("score"), key.alias("key"))


def _draw_sample(
    docs: DataFrame, log_weight: Column, config: ResamplingConfig
) -> DataFrame:
    weights = limit_arrow_batch_size(docs).select(
        document_key("text").alias("key"), log_weight.alias("log_weight")
    )
    weights, metrics = materialize_and_measure(
        weights.groupBy("key").agg(F.max("log_weight").alias("log_weight")),
        plausible=F.count_if(F.col("log_weight") >= log(config.plausible_weight)),
    )
    k = metrics["plausible"] if config.k is None else config.k
    ranked = weights.withColumn(
        "rank", _sampling_key(F.col("log_weight"), F.col("key"), config)
    )
    numbered = with_position(ranked, [], ["rank.score", "key"])
    return numbered.select(
        *ranked.columns,
        F.col("position").alias("draw"),
        (F.col("position") <= k).alias("kept"),
    )


def compute_log_ratios(
    raw: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket."""
    raw_counts, target_counts = (
        _bucket_counts(df, config.buckets) for df in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    expected = raw_probs * target_counts.sum()
    margin = config.shrinkage * np.sqrt(expected)
    # Add as many pseudocounts as buckets, distributed according to the raw model, to keep every probability positive.
    smoothed = (
        np.clip(expected, target_counts - margin, target_counts + margin)
        + config.buckets * raw_probs
    )
    return np.log(smoothed / smoothed.sum() / raw_probs).round(12)


def _ngram_buckets(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source document index of every unigram and bigram.

    Tokens are case-sensitive runs of alphanumerics or of symbols. A bigram's hash is the difference of its token
    hashes, so all bigrams of two identical tokens share a bucket, and repetition is detected regardless of the word.
    """
    token_hashes, offsets = hash_tokens(texts, WORD_AND_SYMBOL_BYTES)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    ngrams = np.concatenate([token_hashes, np.diff(token_hashes)[is_same_doc]])
    return (ngrams % np.uint64(num_buckets)).astype(np.int64), np.concatenate(
        [doc_indices, doc_indices[1:][is_same_doc]]
    )


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                counts += np.bincount(
                    _ngram_buckets(batch["text"][row_slice], num_buckets)[0],
                    minlength=num_buckets,
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_buckets, counts[nonzero_buckets]], ["bucket", "ngrams"]
        )

    partial_counts = (
        limit_arrow_batch_size(docs)
        .select("text")
        .mapInArrow(count_partition, "bucket long, ngrams long")
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), num_buckets
    )


def _log_weight(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_slice(texts: pa.Array) -> np.ndarray:
        buckets, doc_indices = _ngram_buckets(texts, len(log_ratios_bc.value))
        return np.bincount(doc_indices, log_ratios_bc.value[buckets], len(texts))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [score_slice(texts[row_slice]) for row_slice in iter_slices(texts)]
            ),
            pa.float64(),
        )

    return F.arrow_udf(score_batch, "double")("text")
