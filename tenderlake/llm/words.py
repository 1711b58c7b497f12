"""Encode texts word by word, with a per-task cache to avoid re-encoding repeated words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlake.llm.arrays import (
    balanced_slices,
    from_blobs,
    lengths_to_offsets,
    to_blobs,
    to_lists,
)
from tenderlake.llm.batches import BATCH_BYTES

WORD_CACHE_BYTES = 24 << 20
# Encoders use about 100 times their input size in memory.
_ENCODE_BATCH_BYTES = 128 << 10


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """Split texts at boundaries no token can span; return each text's word offsets and the words.

    A boundary lies between a visible character and a following space or line feed, or between an
    ASCII letter and a following comma or full stop. Concatenating the words restores the exact text.
    """
    offsets, data = from_blobs(texts)
    # A character's UTF-8 lead byte determines whether it could be Unicode whitespace.
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= data[:-2] >= 0xC3
    after_visible[3:] |= data[:-3] >= 0xE4
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = after_visible & ((data == ord(" ")) | (data == ord("\n")))
    is_boundary[1:-1] |= after_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), to_blobs(boundaries, data).view(
        pa.string()
    )


class WordEncoder:
    """Encodes texts as lists of ids, using a function that encodes a batch of words.

    Words are processed in batches of similar byte size, which may end inside a long text. The
    function is called only for cache misses, and the cache size is bounded by `cache_bytes`.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        cache_bytes: int = WORD_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._memo_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the encoded ids of each text."""
        offsets, words = split_words(texts)
        batches = [ids.take(indices) for ids, indices in self._batches(words)]
        ids = pa.concat_arrays(batches or [self._ids[:0]])
        return to_lists(ids.offsets.to_numpy()[offsets], ids.values)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the ids in each text without materializing the full id lists."""
        offsets, words = split_words(texts)
        lengths = [
            ids.value_lengths().take(indices) for ids, indices in self._batches(words)
        ]
        return np.diff(
            lengths_to_offsets(pa.chunked_array(lengths, pa.int32()).to_numpy())[
                offsets
            ]
        )

    def _batches(
        self, words: pa.StringArray
    ) -> Iterator[tuple[pa.ListArray, pa.Array]]:
        for batch_slice in balanced_slices(from_blobs(words)[0], BATCH_BYTES):
            dict_encoded = words[batch_slice].dictionary_encode()
            yield self._recall(dict_encoded.dictionary), dict_encoded.indices

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            # Evict the newer half of the cache, since frequent words tend to appear first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            new_ids = [
                self._encode_words(
                    new_words[batch_slice].to_numpy(zero_copy_only=False).tolist()
                )
                for batch_slice in balanced_slices(
                    from_blobs(new_words)[0], _ENCODE_BATCH_BYTES
                )
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)
