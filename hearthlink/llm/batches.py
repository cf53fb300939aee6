"""Vectorized tokenization of Arrow text batches into token ID arrays for NumPy-based operators."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time. A single text above this limit is not split.
MAX_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def substitute(self, replacements: "Ragged") -> "Ragged":
        """Replace each value ``v`` with all elements of list ``v`` in ``replacements``."""
        lengths = replacements.lengths[self.values]
        values = replacements.values[
            concat_ranges(replacements.offsets[self.values], lengths)
        ]
        return Ragged(values, lengths_to_offsets(lengths)[self.offsets])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: each text is a list of indices into a distinct ``vocabulary``."""

    vocabulary: pa.Array
    codes: Ragged

    def refined(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Retokenize after applying ``transform``, which processes each distinct token only once."""
        subtokens = split_words(transform(self.vocabulary))
        return Words(subtokens.vocabulary, self.codes.substitute(subtokens.codes))

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each token in the vocabulary."""
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh64_intdigest, token_bytes), np.uint64).view(
            np.int64
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of token hashes into a 64-bit hash."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(
        np.uint64
    )
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each limited to roughly ``max_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_in_batches(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Compute one value per text, applying ``func`` in batches to limit memory use."""
    return pa.concat_arrays(
        [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))
