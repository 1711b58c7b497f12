"""Hash text shingles to 64 bits and compute exact Jaccard similarity between shingle sets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tenderlake.llm.arrays import (
    balanced_slices,
    from_blobs,
    lengths_to_offsets,
    owners,
    find_run_offsets,
)

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# Arrays with this many elements stay in the CPU cache between operations.
CACHE_CHUNK_SIZE = 1 << 15


class Shingles(NamedTuple):
    """Shingle hashes for a batch, in order and including duplicates, with per-text offsets."""

    offsets: np.ndarray
    hashes: np.ndarray


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix uint64 values in place so that every output bit depends on all input bits."""
    hashes ^= hashes >> 32
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(unique_words, categorize=False)[
        encoded.indices.to_numpy()
    ]


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over the texts in chunks of about `CACHE_CHUNK_SIZE` bytes."""
    return (
        texts[chunk]
        for chunk in balanced_slices(from_blobs(texts)[0], CACHE_CHUNK_SIZE)
    )


def character_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash every sliding window of `width` code points.

    A text shorter than `width` produces one shingle, and an empty text produces none.
    """
    utf32_bytes = from_blobs(texts)[1].tobytes().decode().encode("utf-32-le")
    values = np.frombuffer(utf32_bytes, "<u4") + np.uint64(1)
    return _hash_windows(pc.utf8_length(texts).to_numpy(), values, width)


def word_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash windows of lowercased, whitespace-separated words, as in `character_shingles`."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.binary_length(words.values).to_numpy() > 0
    lengths = np.diff(lengths_to_offsets(is_word)[words.offsets.to_numpy()])
    return _hash_windows(lengths, hash_words(words.values)[is_word], width)


class ShingleSets:
    """Deduplicated shingle sets for a batch of texts. Every set must be non-empty."""

    def __init__(self, shingles: Shingles):
        codes, unique_hashes = pd.factorize(shingles.hashes)
        entries = np.sort(owners(shingles.offsets) << 32 | codes)
        entries = entries[find_run_offsets(entries)[:-1]]
        offsets = find_run_offsets(entries >> 32)
        self._sizes = np.diff(offsets)
        self._sets = np.split(entries & 0xFFFFFFFF, offsets[1:-1])
        self._marked = np.zeros(len(unique_hashes), bool)

    def similar(
        self, query_idx: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the candidates with Jaccard similarity >= `threshold` to set `query_idx`."""
        size = self._sizes[query_idx]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) / np.maximum(size, sizes) >= threshold
        ]
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        self._marked[self._sets[query_idx]] = True
        is_shared = self._marked.take(
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        )
        self._marked[self._sets[query_idx]] = False
        intersection_sizes = np.add.reduceat(is_shared, sizes.cumsum() - sizes)
        return candidates[
            intersection_sizes / (size + sizes - intersection_sizes) >= threshold
        ]


def _hash_windows(lengths: np.ndarray, values: np.ndarray, width: int) -> Shingles:
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        values = np.insert(values, np.repeat(lengths.cumsum(), padding), 0)
        lengths = lengths + padding
    hashes = values * _ROLLING_HASH_MULTIPLIER
    is_full_window = np.ones(len(values), bool)
    ends = lengths[lengths > 0].cumsum()
    for step in range(1, width):
        hashes[:-step] += values[step:]
        hashes *= _ROLLING_HASH_MULTIPLIER
        is_full_window[ends - step] = False
    return Shingles(
        lengths_to_offsets(np.maximum(lengths - width + 1, 0)),
        mix_hashes(hashes[is_full_window]),
    )
