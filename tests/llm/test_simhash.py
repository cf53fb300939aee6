"""Tests for SimHash deduplication, Golay blocking keys and connected components."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthlink.llm import queries
from hearthlink.llm.components import connected_components
from hearthlink.llm.golay import nearby_codewords
from hearthlink.llm.hamming_links import build_hamming_edges
from hearthlink.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    lower_ascii,
    words_in,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows


def reference_fingerprint(text: str | None) -> int:
    words = words_in(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def test_job_matches_brute_force_pairwise_comparison(spark, texts, corpus_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_words_one_bit_apart_share_a_codeword_for_every_syndrome(spark):
    words = spark.range(2048).select((F.col("id") + (0xA5C << 11)).alias("word"))
    flipped = F.explode(
        F.array(*(F.col("word").bitwiseXOR(1 << bit) for bit in range(23)))
    )
    keys = nearby_codewords(F.col("word"))
    flipped_keys = nearby_codewords(F.col("other"))
    pairs = words.withColumn("other", flipped).select(
        F.size(keys), F.array_contains(flipped_keys, keys[0])
    )
    assert Counter(map(tuple, pairs.collect())) == {
        (1, True): 277 * 23,
        (6, True): 1771 * 23,
    }


@pytest.mark.parametrize(
    ("max_distance", "max_residents"), [(2, 10**6), (2, 2), (1, 0), (0, 32)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, max_residents
):
    rng, fingerprints = random.Random(0), set()
    for bits in [*combinations(range(64), 2), *zip(range(64)), (1, 30, 60), (1, 2, 3)]:
        base = rng.getrandbits(64)
        fingerprints |= {base, base ^ sum(1 << bit for bit in bits)}
    fingerprints |= {
        base ^ sum(1 << b for b in rng.sample(range(0, 64, 3), 4)) for _ in range(200)
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = build_hamming_edges(fingerprints_df, max_distance, max_residents).collect()
    assert all(0 < distance(*edge) <= max_distance for edge in edges)

    bits = np.array(fingerprints).view(np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    expected = reference_connected_components(
        fingerprints, [(fingerprints[a], fingerprints[b]) for a, b in near_pairs]
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 3000))]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(edges_df),
        [pair for pair in roots.items() if len({*pair}) > 1],
    )


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    docs = make_edge_case_documents(spark, "some words to hash")
    groups = find_near_duplicate_groups(docs, 3, 2).drop("fingerprint")
    assert_rows(groups, [(1, 1), (1, 1), (None, 1), (2, 2), (None, 2)])
    deduped = drop_near_duplicates(docs, 3, 2).collect()
    assert sorted(row.doc_id for row in deduped) == [1, 2]
    assert_columns_preserved(deduped)


def test_deduplication_shuffles_text_only_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(
        session, ["some words to hash", "Some  WORDS to hash", None, "", "others"] * 9
    )
    deduped_df = drop_near_duplicates(docs, 3, 2)
    deduped_df.explain("formatted")
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", capsys.readouterr().out)
        )
        == 1
    )
    assert_rows(deduped_df, docs.filter("doc_id IN (0, 2, 4)"))
