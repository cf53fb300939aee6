"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated before the search, so any number of copies costs a single row. The
distinct fingerprints are linked by Golay keys and grouped by connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.batches import lengths_to_offsets
from hearthlink.llm.columns import (
    nest_row,
    pushdown_barrier,
    let,
    lower_ascii,
    text_or_empty,
    unnest_row,
    map_sliding_windows,
    extract_words,
)
from hearthlink.llm.components import connected_components
from hearthlink.llm.hamming_links import build_hamming_edges
from hearthlink.relational import lookup_join
from hearthlink.session import eager_shuffle_cleanup
from hearthlink.storage.scratch import materialize


def add_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Add ``fingerprint``: the bits set in more than half of the shingles' XXH64 hashes (seed 42).

    Shingles are space-joined, ASCII-lowercased word n-grams, duplicates included. A text with fewer
    than ``shingle_size`` words is a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_shingles(words: Column) -> Column:
        full_text_hash = F.array(F.xxhash64(F.concat_ws(" ", words)))
        ngram_hashes = map_sliding_windows(
            words, shingle_size, lambda ngram, _: F.xxhash64(F.concat_ws(" ", *ngram))
        )
        return F.when(
            F.size(words).between(1, shingle_size - 1), full_text_hash
        ).otherwise(ngram_hashes)

    shingle_hashes = let(extract_words(lower_ascii(text_or_empty())), hash_shingles)
    hashed = docs.withColumn("fingerprint", pushdown_barrier(shingle_hashes))
    return hashed.withColumn(
        "fingerprint", F.arrow_udf(_majority_bits, "long")("fingerprint")
    )


def _majority_bits(lists: pa.Array) -> pa.Array:
    hashes = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    non_empty = lengths > 0
    result = np.zeros(len(lists), np.uint64)
    for byte_index in range(8):
        byte_values = (
            hashes.astype("<i8", copy=False).view(np.uint8)[byte_index::8].copy()
        )
        for bit in range(8):
            n_set = np.add.reduceat(
                byte_values >> bit & 1, starts[non_empty], dtype=np.int32
            )
            result[non_empty] |= (2 * n_set > lengths[non_empty]).astype(
                np.uint64
            ) << 8 * byte_index + bit
    return pa.array(result.view(np.int64))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance`` (at most
    2). ``component_id`` is the smallest id in the connected component, including the document's own.

    A bit set in exactly half of the hashes is 0. Null and empty texts have fingerprint zero and
    are linked like any other; long texts are not truncated. Duplicate rows are preserved. Null ids
    sort last. Empty input gives empty output. Other columns are ignored.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_size, max_distance)
    clustered = lookup_join(fingerprints, clusters, ["fingerprint"])
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, once even if it is duplicated. Rows are selected without
    their text, so the corpus passes through a single join whose skewed partitions Spark can split.
    Only retained rows that have duplicates go through an additional aggregation.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_size, max_distance)
    canonical_keys = clusters.filter(F.col("first") == F.col("leader")).select(
        F.col("leader").alias("key")
    )
    canonical_counts = (
        fingerprints.groupBy("key").count().join(canonical_keys, "key", "left_semi")
    )
    canonical_counts = materialize(canonical_counts, "staying")
    keyed_docs = nest_row(docs, key=_document_key())
    has_duplicates = F.col("count") > 1
    deduplicated = keyed_docs.join(
        canonical_counts.filter(~has_duplicates), "key", "left_semi"
    )
    if not (duplicate_keys := canonical_counts.filter(has_duplicates)).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return unnest_row(deduplicated)


def _document_key() -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to disambiguate equal or null ids."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint and each distinct fingerprint's cluster assignment.

    ``first`` is the smallest document key for the fingerprint, and ``leader`` is the smallest key
    in its cluster.
    """
    keyed_docs = docs.select(_document_key().alias("key"), "text")
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprints = materialize(
            add_fingerprints(keyed_docs, shingle_size).drop("text"), "fingerprints"
        )
        distinct = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
        distinct = materialize(distinct, "distinct-fingerprints")
        roots = connected_components(build_hamming_edges(distinct, max_distance))
        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        canonical_keys = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
        return fingerprints, materialize(
            lookup_join(with_roots, canonical_keys, ["root"]).drop("root"), "leaders"
        )
