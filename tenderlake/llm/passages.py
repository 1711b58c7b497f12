"""Split texts into passages and extract language-independent features from each."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tenderlake.llm.arrays import from_blobs, lengths_to_offsets, owners
from tenderlake.llm.shingles import hash_words, mix_hashes
from tenderlake.llm.words import split_words

PASSAGE_WORDS = 96
# Character classes whose frequencies are used as features. All other bytes share one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n\r\t",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}_=",
    "#$%&*+@^`~",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 12
WORD_BUCKETS = 128
NUM_FEATURES = len(_CHARACTER_CLASSES) + 1 + _WORD_LENGTH_BINS + 5 + WORD_BUCKETS


class Passages(NamedTuple):
    """Passage features and byte spans for a batch, with offsets to each text's first passage."""

    offsets: np.ndarray
    features: np.ndarray
    start_bytes: np.ndarray
    n_bytes: np.ndarray


def extract_passage_features(texts: pa.Array) -> Passages:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and compute features.

    The features are, in order: character class and word length frequencies, four repetition rates,
    passage length, and a bag of words hashed into `WORD_BUCKETS`. Empty texts have no passages.
    """
    word_offsets, words = split_words(texts)
    byte_offsets, data = from_blobs(words)
    word_counts = np.diff(word_offsets)
    offsets = lengths_to_offsets(-(-word_counts // PASSAGE_WORDS))
    text_idx = owners(offsets)
    passage_idx = np.arange(len(text_idx)) - offsets[text_idx]
    first_word = (
        word_offsets[text_idx]
        + passage_idx * word_counts[text_idx] // np.diff(offsets)[text_idx]
    )
    bounds = np.append(first_word, len(words))

    hashes = hash_words(words)
    prev_word = _lag_within_runs(hashes, bounds)
    bigrams = hashes + mix_hashes(prev_word.copy())
    prev_bigram = _lag_within_runs(bigrams, bounds)
    trigrams = hashes + mix_hashes(prev_bigram.copy())
    repeat_masks = [
        (hashes == prev_word) | (bigrams == _lag_within_runs(prev_bigram, bounds)),
        _flag_repeats(hashes, bounds),
        _flag_repeats(bigrams, bounds),
        _flag_repeats(trigrams, word_offsets),
    ]
    feature_groups = [
        _relative_frequencies(
            _BYTE_TO_CLASS[data], byte_offsets[bounds], len(_CHARACTER_CLASSES) + 1
        ),
        _relative_frequencies(
            np.minimum(np.diff(byte_offsets), _WORD_LENGTH_BINS) - 1,
            bounds,
            _WORD_LENGTH_BINS,
        ),
        *(_relative_frequencies(mask, bounds, 2)[:, 1:] for mask in repeat_masks),
        np.diff(bounds)[:, None] / PASSAGE_WORDS,
        _relative_frequencies(
            (hashes % WORD_BUCKETS).astype(np.uint8), bounds, WORD_BUCKETS
        ),
    ]
    features = np.sqrt(np.hstack(feature_groups), dtype=np.float32)
    start_bytes = byte_offsets[first_word] - byte_offsets[word_offsets[text_idx]]
    return Passages(offsets, features, start_bytes, np.diff(byte_offsets[bounds]))


def _relative_frequencies(
    bin_ids: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(sizes)) * num_bins, sizes)
    flat_idx += bin_ids
    return (
        np.bincount(flat_idx, minlength=len(sizes) * num_bins).reshape(-1, num_bins)
        / sizes[:, None]
    )


def _lag_within_runs(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous value within each run, or 0 at the start of a run."""
    shifted = np.roll(hashes, 1)
    shifted[offsets[:-1]] = 0
    return shifted


def _flag_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occurred earlier in the same run."""
    return pd.Series(hashes + owners(offsets).view(np.uint64)).duplicated().to_numpy()
