"""Pre-tokenize words into units: the byte-symbol strings within which BPE merges are applied."""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenderlake.llm.arrays import lengths_to_offsets, to_lists

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip", "normalized")
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Maps units and their offsets in the concatenated symbols to token start offsets and token ids.
MergeFunction = Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]]


def is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE with no unsupported model options or added-token matching rules."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and (config["decoder"] or {}).get("type") in (None, "ByteLevel")
        and not any(model[option] for option in _UNSUPPORTED_OPTIONS)
        and not any(
            token[rule]
            for token in config["added_tokens"]
            for rule in _UNSUPPORTED_MATCHING
        )
    )


class PreTokenizer:
    """Runs a byte-level BPE tokenizer's pre-merge steps with its own normalizer and pre-tokenizer.

    These steps cost more than merging. As a fast path, a word of Latin letters skips them and is
    translated per character into a single unit, provided they treat the whole alphabet that way.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        alphabet = " " + "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
        char_map = {ord(letter): "".join(self._units(letter)) for letter in alphabet}
        self._spelling = (
            char_map if self._units(alphabet) == [alphabet.translate(char_map)] else {}
        )

    def encode(self, words: list[str], merge: MergeFunction) -> pa.ListArray:
        """Return the token ids of each word."""
        units: list[str] = []
        special_ids_by_unit: dict[int, int] = {}
        word_offsets = [0]
        for word in words:
            if (
                self._spelling
                and _PLAIN_WORD.fullmatch(word)
                and not self._at_special.search(word)
            ):
                units.append(word.translate(self._spelling))
            else:
                for part in self._at_special.split(word):
                    if part in self._special:
                        # A special token gets a one-symbol placeholder unit, which cannot be merged.
                        special_ids_by_unit[len(units)] = self._special[part]
                    units += ["!"] if part in self._special else self._units(part)
            word_offsets.append(len(units))

        offsets = lengths_to_offsets(np.fromiter(map(len, units), np.int64, len(units)))
        token_starts, ids = merge(units, offsets)
        ids[token_starts.searchsorted(offsets[list(special_ids_by_unit)])] = list(
            special_ids_by_unit.values()
        )
        return to_lists(
            token_starts.searchsorted(offsets[word_offsets]), ids.astype(np.int32)
        )

    def _units(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [unit for unit, _ in self._splitter.pre_tokenize_str(normalized)]
