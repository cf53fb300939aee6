"""Tokenize a corpus once into dictionary-encoded chunks used for both training and scoring."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.llm import blocks
from hearthlink.llm.batches import hash_bigrams, iter_batch_slices, split_words
from hearthlink.llm.ranking import get_shuffle_partitions
from hearthlink.storage.scratch import materialize_bucketed

CHUNK_BYTES = 8 << 20
# Hash of the end-of-document token, which is also the context of a document's first word.
END = 0


class Bigrams(NamedTuple):
    """Distinct bigrams sorted by hash. ``of_token`` maps each token to the index of its bigram."""

    keys: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    of_token: np.ndarray


class Chunk(NamedTuple):
    """A batch of whole documents. ``tokens`` index into ``hashes``, the sorted unique word hashes."""

    doc_ids: np.ndarray
    unnamed: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    tokens: np.ndarray

    def training_tokens(self) -> np.ndarray:
        """Return the tokens of the documents that aren't held out."""
        return self.tokens[np.repeat(self.held_out == 0, self.lengths)]

    def pairs(self, tokens: np.ndarray) -> Bigrams:
        """Pair each token with its predecessor. ``tokens`` must consist of whole documents."""
        contexts = np.roll(tokens, 1)
        keys = hash_bigrams(self.hashes[contexts], self.hashes[tokens])
        keys, bigram_indices = np.unique(keys, return_inverse=True)
        token_positions = np.zeros(len(keys), np.int64)
        token_positions[bigram_indices] = np.arange(len(tokens))
        return Bigrams(
            keys, contexts[token_positions], tokens[token_positions], bigram_indices
        )


def chunk_documents(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Tokenize each full ``text`` into ASCII-lowercased words followed by an end token.

    Documents for which ``held_out`` is true are scored but excluded from training. Words are
    identified by a 64-bit hash. Chunks are materialized to shared storage so that their boundaries
    stay stable across later task retries.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], CHUNK_BYTES):
                block = blocks.make_block(
                    "chunk", next(chunk_ids), 0, *_build_chunk(batch[row_slice])
                )
                yield from blocks.serialize_blocks([block]).to_batches()

    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"), is_held_out.alias("held_out"), "text"
    )
    chunks = input_df.mapInArrow(chunk_partition, blocks.FIELDS)
    return materialize_bucketed(
        chunks, "chunks", "shard", get_shuffle_partitions(docs.sparkSession)
    )


def _build_chunk(docs: pa.RecordBatch) -> Chunk:
    words = split_words(pc.ascii_lower(docs["text"]))
    hashes, hash_indices = np.unique(
        np.append(words.hashes(), END), return_inverse=True
    )
    return Chunk(
        doc_ids=docs["doc_id"].fill_null(0).to_numpy(),
        unnamed=docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
        held_out=docs["held_out"].to_numpy(zero_copy_only=False),
        lengths=words.codes.lengths + 1,
        hashes=hashes,
        tokens=np.insert(
            hash_indices[words.codes.values], words.codes.offsets[1:], hash_indices[-1]
        ),
    )
