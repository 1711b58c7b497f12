"""MinHash signatures and locality-sensitive hashing (LSH) banding for shingle sets."""

from dataclasses import dataclass

import numpy as np

from tenderlake.llm.arrays import balanced_slices
from tenderlake.llm.shingles import CACHE_CHUNK_SIZE, Shingles, mix_hashes

_EMPTY_BIN = np.uint32(0xFFFFFFFF)
# Bucket ids store the band index in their high bits, starting at this bit.
BAND_SHIFT = 57


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if their signatures match on all `rows` of any band."""

    bands: int
    rows: int

    def __post_init__(self):
        if not 0 < self.bands <= 1 << (63 - BAND_SHIFT) or self.rows < 1:
            raise ValueError("there must be 1 to 64 bands, of at least one row")

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a non-negative bucket id per signature and band, prefixed with the band index."""
        values = signatures.reshape(-1, self.bands, self.rows)
        keys = np.zeros(values.shape[:2], np.uint64)
        for row in range(self.rows):
            keys = mix_hashes(keys + values[:, :, row])
        return (keys >> (64 - BAND_SHIFT)).astype(np.int64) | np.arange(
            self.bands
        ) << BAND_SHIFT


def independent_signatures(
    shingles: Shingles, num_hashes: int, seed: int
) -> np.ndarray:
    """Compute each set's MinHash signature using `num_hashes` independent hash functions."""
    rng = np.random.default_rng(seed)
    multipliers, masks = rng.integers(1 << 32, size=(2, num_hashes), dtype=np.uint32)
    signatures = np.full((len(shingles.offsets) - 1, num_hashes), _EMPTY_BIN)
    for chunk in balanced_slices(shingles.offsets, 2 * CACHE_CHUNK_SIZE):
        offsets = shingles.offsets[chunk.start : chunk.stop + 1]
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes = shingles.hashes[offsets[0] : offsets[-1]].astype(np.uint32)
        starts = offsets[non_empty] - offsets[0]
        minima = [
            np.minimum.reduceat((hashes ^ mask) * multiplier, starts)
            for multiplier, mask in zip(multipliers | 1, masks, strict=True)
        ]
        signatures[chunk.start + non_empty] = np.transpose(minima)
    return signatures


def binned_minima(shingles: Shingles, num_bins: int) -> np.ndarray:
    """Compute the minimum shingle hash per bin (one-permutation MinHash). See `densify`."""
    minima = np.full((len(shingles.offsets) - 1) * num_bins, _EMPTY_BIN)
    bins = ((shingles.hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
    bins += np.repeat(np.arange(0, len(minima), num_bins), np.diff(shingles.offsets))
    np.minimum.at(minima, bins, shingles.hashes.astype(np.uint32))
    return minima.reshape(-1, num_bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Convert `binned_minima` output to signatures with standard MinHash collision probability.

    Each empty bin probes the bins in its own random order and copies the first non-empty one
    (Shrivastava, 2017).
    """
    num_bins = minima.shape[1]
    probe_orders = np.random.default_rng(0).permuted(
        np.tile(np.arange(num_bins), (num_bins, 1)), axis=1
    )
    flat_minima = minima.ravel()
    signatures = minima.flatten()
    empty = np.flatnonzero(flat_minima == _EMPTY_BIN)
    bins = empty % num_bins
    for probe_offsets in probe_orders.T - np.arange(num_bins):
        signatures[empty] = fill_values = flat_minima[empty + probe_offsets[bins]]
        still_empty = np.flatnonzero(fill_values == _EMPTY_BIN)
        empty = empty[still_empty]
        bins = bins[still_empty]
    return signatures.reshape(minima.shape)
