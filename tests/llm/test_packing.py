"""Tests for tokenization, document splitting and sequence packing."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthlink.llm import queries, tokens
from hearthlink.llm.packing import assemble_sequences, pack_pieces
from hearthlink.llm.packing_plan import (
    best_fit_decreasing,
    count_sequences,
    plan_sequences,
)
from hearthlink.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, cut_into_pieces
from tests.llm.corpus import assert_columns_preserved, make_edge_case_documents
from tests.support.builders import make_df
from tests.support.compare import assert_rows

FRAGMENTS = [*" \n\t\r\xa0 \x85\x1cé😀<'.", "  ", "the", "'s", "12", "<|endoftext|>"]


@cache
def loaded(name: str) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_to_lists(
    texts: list[str | None], name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    ids = loaded(name)[1].encode(pa.array(["skipped", *texts])[1:])
    return [part.tolist() for part in np.split(ids.values, ids.offsets[1:-1])]


def min_sequences_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a bin-packing lower bound on the number of sequences (Martello and Toth, 1990)."""

    def bound_for_min_length(min_length: int) -> int:
        mid_lengths = lengths[
            (lengths >= min_length) & (lengths <= capacity - min_length)
        ]
        n_bins = max(
            np.sum(2 * mid_lengths > capacity), -(-mid_lengths.sum() // capacity)
        )
        return np.sum(lengths > capacity - min_length) + n_bins

    return max(map(bound_for_min_length, range(1, capacity // 2 + 1)))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encode_to_lists(texts, name) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_FRAGMENTS", 2)
    for text in ("one two three", "three two four"):
        assert encode_to_lists([text]) == [reference_token_ids(text)]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.just(10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    plan = plan_sequences(counts, 40)
    assigned = Counter()
    for pattern in plan:
        assert pattern.n_sequences > 0 and 0 < sum(pattern.pieces.elements()) <= 40
        assigned.update(
            {length: n * pattern.n_sequences for length, n in pattern.pieces.items()}
        )
    assert assigned == counts and count_sequences(plan) <= count_sequences(
        best_fit_decreasing(counts, 40)
    )


def test_exact_fit_packing_beats_best_fit_decreasing():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert count_sequences(best_fit_decreasing(counts, 100)) == 11
    assert count_sequences(plan_sequences(counts, 100)) == 9


def test_plan_is_near_optimal_for_long_tailed_lengths():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    plan = plan_sequences(Counter(lengths.tolist()), 2048)
    assert count_sequences(plan) <= 1.0005 * lengths.sum() / 2048


def test_job_splits_only_long_documents_and_packs_contiguously(
    spark, texts, corpus_dir
):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        ends = range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.sequence_packing(spark, corpus_dir).toArrow()
    assert_rows(packed.drop_columns(["sequence_id", "offset"]), expected)

    pieces = packed.to_pandas().sort_values("offset")
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert ends.equals(pieces["offset"] + pieces["length"]) and ends.max() <= 2048
    assert (
        pieces["sequence_id"].nunique()
        <= min_sequences_bound(pieces["length"].to_numpy(), 2048) + 1
    )


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(50)]
    pieces = cut_into_pieces(
        make_df(spark, enumerate(texts), "doc_id int, text string"), 16, 7
    )
    parts = []
    for sequence in assemble_sequences(pack_pieces(pieces, 16)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        parts += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    restored = [token for *_, ids in sorted(parts) for token in ids]
    assert restored == [
        token for text in texts for token in (*reference_token_ids(text), 7)
    ]


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    docs = make_edge_case_documents(spark, "the the the")
    lengths = [(1, 4), (1, 4), (None, 4), (2, 1), (None, 1)]
    assert_rows(cut_into_pieces(docs, 8, 0).select("doc_id", "length"), lengths)
    pieces = docs.drop("length").selectExpr("*", "0 AS piece", "4 AS length")
    rows = pack_pieces(pieces, 8).collect()
    positions = sorted((row.sequence_id, row.offset) for row in rows)
    assert positions == [(0, 0), (0, 4), (1, 0), (1, 4), (2, 0)]
    assert_columns_preserved(rows, "length", "offset")
    with pytest.raises(ValueError, match="5 pieces"):
        pack_pieces(pieces, 3)
