"""Vectorized byte-pair encoding (BPE) using greedy tokenization followed by verification.

A token sequence is the BPE encoding of its symbols if and only if each token is the encoding of its
own symbols, and no merge applies across two adjacent tokens before both are complete (Berglund and
van der Merwe, 2023). A candidate tokenization can therefore be verified one pair at a time.

Words are passed as offsets into a flat array of symbols (character ids) and must be non-empty.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tenderlake.llm.arrays import lengths_to_offsets, owners, concat_ranges

NO_TOKEN = -1


class MergeRules:
    """A tokenizer's BPE merge rules, given as (left, right, merged) ids in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], vocabulary_size: int):
        self._size = vocabulary_size
        self._never = len(merges)
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._left * self._size + self._right)
        ranks = np.arange(len(merges))
        self._made_by = np.full(vocabulary_size, -1)
        self._made_by[self._merged] = ranks
        max_input_ranks = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if (self._made_by[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge, which follows its parts' own"
            )
        self._build_trie(merges)

    def encode(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the token id starting at each symbol position, or `NO_TOKEN` inside a token."""
        tokens = self.propose(offsets, symbols)
        starts = np.flatnonzero(tokens != NO_TOKEN)
        word_idx = owners(offsets)[starts]
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = self.compatible(
            tokens[starts[pair_idx]], tokens[starts[pair_idx + 1]]
        )
        invalid_words = np.flatnonzero(np.bincount(word_idx[pair_idx[~is_valid]]))
        lengths = np.diff(offsets)[invalid_words]
        fallback_idx = concat_ranges(offsets[invalid_words], lengths)
        tokens[fallback_idx] = self.merge(
            lengths_to_offsets(lengths), symbols[fallback_idx]
        )
        return tokens

    def propose(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Approximate `encode` with greedy left-to-right longest-match tokenization."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(symbols))
        longest, token_end = symbols.copy(), start + 1
        node, depth = symbols, 1
        while len(start):
            in_word = start + depth < word_end[start]
            start, node = start[in_word], node[in_word]
            edge = self._trie_edges.get_indexer(
                node * self._size + symbols[start + depth]
            )
            start = start[edge >= 0]
            edge = edge[edge >= 0]
            depth = depth + 1
            node = edge + self._size
            token = self._trie_tokens[edge]
            matched = start[token != NO_TOKEN]
            longest[matched], token_end[matched] = (
                token[token != NO_TOKEN],
                matched + depth,
            )

        tokens = np.full(len(symbols), NO_TOKEN)
        cursors = offsets[:-1]
        while len(cursors):
            tokens[cursors] = longest[cursors]
            cursors = token_end[cursors[token_end[cursors] < word_end[cursors]]]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether re-encoding the symbols of each token pair reproduces that pair.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible
        if, at any step, the tokens at the boundary have a merge that would have applied earlier.
        """
        is_valid, pair_idx = np.ones(len(left), bool), np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pair_idx):
            has_conflict = self._ranks(left, right) < rank_limit
            is_valid[pair_idx[has_conflict]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            undo_left = left_rank > right_rank
            # Ties apply leftmost first, so a cross-boundary merge precedes the right token's merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
            active = ~has_conflict & ((left_rank >= 0) | (right_rank >= 0))
            pair_idx, left, right, rank_limit = (
                x[active] for x in (pair_idx, left, right, rank_limit)
            )
        return is_valid

    def merge(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Apply each word's highest-priority merge until none remain. Output matches `encode`."""
        result = np.full(len(symbols), NO_TOKEN)
        tokens = symbols.copy()
        starts = np.arange(len(symbols))
        lengths = np.diff(offsets)
        ranks = np.empty(len(symbols), np.int64)
        stale = np.arange(len(symbols) - 1)
        while len(tokens):
            word_offsets = lengths_to_offsets(lengths)
            ranks[stale] = self._ranks(tokens[stale], tokens[stale + 1])
            ranks[word_offsets[1:] - 1] = self._never
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), lengths
            )
            active = min_ranks < self._never
            result[starts[~active]] = tokens[~active]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            tokens[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active[merge_idx + 1] = False
            lengths = np.add.reduceat(active, word_offsets[:-1])
            lengths = lengths[lengths > 0]
            tokens = tokens[active]
            starts = starts[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks[:-1] < 0)
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _build_trie(self, merges: Sequence[tuple[int, int, int]]) -> None:
        """Build a trie of the tokens BPE can produce, using symbol ids as first-level node ids."""
        token_symbols: dict[int, tuple[int, ...]] = {}
        for left, right, merged in merges:
            token_symbols[merged] = token_symbols.get(
                left, (left,)
            ) + token_symbols.get(right, (right,))
        offsets = lengths_to_offsets(
            np.array([len(seq) for seq in token_symbols.values()])
        )
        symbols = np.array([symbol for seq in token_symbols.values() for symbol in seq])
        reachable = self._merged[
            self.merge(offsets, symbols)[offsets[:-1]] == self._merged
        ]

        edges: dict[int, int] = {}
        self._trie_tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        for token in reachable.tolist():
            node, *suffix = token_symbols[token]
            for symbol in suffix:
                node = self._size + edges.setdefault(
                    node * self._size + symbol, len(edges)
                )
            self._trie_tokens[node - self._size] = token
        self._trie_edges = pd.Index(list(edges), np.int64)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each run of consecutive positions, as in "aaaa"."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    run_start = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_start) % 2 == 0]
