"""Tokenize documents and split them into pieces that fit the maximum sequence length."""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hearthlink.llm.batches import (
    Ragged,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_FIELDS = "piece int, start long, length long, ids binary"

MAX_CACHED_FRAGMENTS = 1_000_000
# UTF-8 leading bytes of ASCII control characters and all whitespace characters.
_BLANK_LEADS = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level BPE never merges across the last whitespace character before a word, so texts are
    split into fragments there and each fragment's ids are cached. Other tokenizer types fall back
    to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._may_cut = _splits_before_words(json.loads(tokenizer_json))
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_BLANK_LEADS, *(t.content.encode()[0] for t in added_tokens.values())]
        ] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids without adding special tokens. Null text yields no ids."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._may_cut:
            id_lists = self._ids_of(texts.to_pylist(), is_pretokenized=False)
            ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
            return Ragged(ids, lengths_to_offsets(np.array(list(map(len, id_lists)))))
        if len(self._known) > MAX_CACHED_FRAGMENTS:
            self._forget()
        fragments, offsets = self._fragments(texts)
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        self._learn(encoded.dictionary[n_cached:])
        self._known = encoded.dictionary
        return Ragged(encoded.indices[n_cached:].to_numpy(), offsets).substitute(
            self._known_ids
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = Ragged(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        text_offsets = _byte_offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        is_boundary = np.zeros(len(data) + 2, bool)
        is_whitespace = (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        is_boundary[: len(is_whitespace)] = is_whitespace & self._starts_word[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), boundaries.searchsorted(text_offsets)

    def _learn(self, fragments: pa.Array) -> None:
        batches = batched(fragments.to_numpy(zero_copy_only=False), 512)
        id_lists = (self._ids_of([batch], is_pretokenized=True)[0] for batch in batches)
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        byte_offsets = _byte_offsets(fragments)
        ends = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            byte_offsets[1:] - byte_offsets[0]
        )
        cached_ids = self._known_ids
        offsets = np.append(cached_ids.offsets, len(cached_ids.values) + ends)
        self._known_ids = Ragged(np.append(cached_ids.values, ids), offsets)

    def _ids_of(self, inputs: list, is_pretokenized: bool) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _byte_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    spans_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    return byte_level.items() <= pre_tokenizer.items() and not (
        config["normalizer"] or spans_whitespace
    )


def cut_into_pieces(
    docs: DataFrame, max_tokens: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into pieces of at most ``max_tokens``.

    Only documents over the limit are split, and every piece but the first is full-length. Returns
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). ``tokenizer_file`` is a JSON file for the tokenizers library and
    defaults to the byte-level BPE in ``TOKENIZER_DIR``; it only needs to exist on the driver.

    Null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id each yield their own pieces. Empty input gives empty output. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    schema = StructType(
        [*docs.select("doc_id").schema, *StructType.fromDDL(PIECE_FIELDS)]
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json)
            for row_slice in iter_batch_slices(batch["text"]):
                doc_indices, columns = _split_token_ids(
                    encoder.encode(batch["text"][row_slice]), max_tokens, end_id
                )
                yield pa.record_batch(
                    [batch["doc_id"][row_slice].take(doc_indices), *columns],
                    schema.names,
                )

    return docs.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


def _split_token_ids(
    encoded: Ragged, max_tokens: int, end_id: int
) -> tuple[np.ndarray, list]:
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = encoded.lengths + 1
    n_pieces = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    byte_offsets = pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32))
    blobs = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, byte_offsets, pa.py_buffer(ids)]
    )
    return doc_indices, [piece_indices.astype(np.int32), ends - lengths, lengths, blobs]
