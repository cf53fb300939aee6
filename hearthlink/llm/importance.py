"""Select text that resembles a target corpus by importance resampling with hashed n-grams.

Two generative models, each a bag of hashed unigrams and bigrams, are fitted to the target and raw
corpora. A document's importance weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights (Xie et al., 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.batches import (
    map_in_batches,
    hash_bigrams,
    iter_batch_slices,
    split_words,
)
from hearthlink.llm.columns import nest_row, lot, unnest_row
from hearthlink.llm.ranking import kth_largest
from hearthlink.storage.scratch import materialize


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, n_buckets: int = 1 << 16
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each n-gram hash bucket.

    Both DataFrames are counted in full. The target model is smoothed towards the raw model with
    ``n_buckets`` pseudocounts in total, so an empty target gives all-zero log ratios.
    """
    raw_counts = _count_ngrams_by_bucket(raw, n_buckets)
    target_counts = _count_ngrams_by_bucket(target, n_buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of the log ratios of all n-grams in ``text``.

    Null or empty text has weight 1 (log weight 0), and long text is not truncated. Rows are scored
    independently, including duplicates, and empty input gives empty output. Other columns are
    preserved, nulls included, but an existing ``log_weight`` column is replaced.
    """

    def sum_log_ratios(texts: pa.Array) -> pa.Array:
        row_indices, buckets = _hash_ngrams(texts, len(log_ratios))
        return pa.array(
            np.bincount(row_indices, log_ratios[buckets], len(texts)), pa.float64()
        )

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return map_in_batches(sum_log_ratios, texts)

    return docs.withColumn("log_weight", log_weight("text"))


def gumbel_top_k(weighted_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sampling_key`` (``log_weight`` plus Gumbel noise) and flag the top k keys as ``kept``.

    The noise depends only on the seed and ``doc_id``, so reruns are reproducible. The k-th key is
    found exactly, without a sort. Rows with the same id (including null) and weight tie, and are
    selected or rejected together. Rows with a null weight are never selected; with fewer than k
    rows, all others are. Empty input gives empty output.

    Other columns are preserved unless an output column has the same name. They are materialized to
    shared storage once, so drop the text first unless you need it.
    """
    noise = -F.log(-F.log(lot(seed, "doc_id")))
    keyed = materialize(
        nest_row(weighted_docs, sampling_key=F.col("log_weight") + noise),
        "sampling-keys",
    )
    threshold = kth_largest(keyed.dropna(subset="sampling_key"), "sampling_key", k)
    is_selected = F.coalesce(F.col("sampling_key") >= threshold, F.lit(False))
    return unnest_row(keyed.withColumn("kept", is_selected), "sampling_key", "kept")


def estimate_high_quality_count(weighted_docs: DataFrame, labels: DataFrame) -> int:
    """Count the documents above a weight threshold calibrated on the ``quality`` labels.

    The threshold is set so that as many labelled documents exceed it as are labelled 1. Using the
    result as k makes resampling act as a quality filter. If no label is 0, all documents count.
    """
    labelled = weighted_docs.select("doc_id", "log_weight").join(labels, "doc_id")
    labelled = materialize(
        labelled.select("log_weight", "quality").dropna(), "labelled-weights"
    )
    n_positive = labelled.filter(F.col("quality") == 1).count()
    upper, lower = (
        kth_largest(labelled, "log_weight", n_positive + offset) for offset in (0, 1)
    )
    threshold = (upper + lower) / 2 if n_positive else lower
    return weighted_docs.filter(F.col("log_weight") > threshold).count()


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each unigram and bigram.

    Punctuation is tokenized separately, and case is preserved.
    """
    tokens = split_words(texts).refined(
        lambda words: pc.replace_substring_regex(words, r"[^\pL\pM\pN]+", r" \0 ")
    )
    hashes = tokens.hashes()[tokens.codes.values]
    row_indices = tokens.codes.owners
    same_row = row_indices[1:] == row_indices[:-1]
    ngram_hashes = np.append(hashes, hash_bigrams(hashes[:-1], hashes[1:])[same_row])
    return np.append(row_indices, row_indices[1:][same_row]), ngram_hashes % n_buckets


def _count_ngrams_by_bucket(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                _, buckets = _hash_ngrams(batch["text"][batch_slice], n_buckets)
                histogram += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            [np.flatnonzero(histogram), histogram[histogram > 0]], ["bucket", "n"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(n_buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts
