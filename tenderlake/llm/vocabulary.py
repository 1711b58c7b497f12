"""Load Hugging Face `tokenizers` files for use in Spark tasks."""

import os
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tenderlake.llm.arrays import lengths_to_offsets
from tenderlake.llm.units import PreTokenizer, is_byte_level_bpe
from tenderlake.llm.words import WordEncoder

_UNITS_PER_INPUT = 256
_SPLIT_PROBE_TEXT = "It's one,two.  Three.\n\nof the 1234 é 漢字 ,x .y!\n a\t b  c.d "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a `.json` tokenizer with truncation and padding disabled.

    Raises `ValueError` if a probe text shows that its tokens span `split_words` boundaries.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wordwise_ids = WordEncoder(partial(_encode_batch, tokenizer)).encode(
        pa.array([_SPLIT_PROBE_TEXT])
    )
    if wordwise_ids != _encode_batch(tokenizer, [_SPLIT_PROBE_TEXT]):
        raise ValueError(
            f"the tokens of {path} span words, so texts cannot be split safely"
        )
    return tokenizer


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer shipped with each task, so executors need no copy of its file."""

    definition: str
    size: int
    # For byte-level BPE, the number of symbols in each token.
    token_symbols: np.ndarray | None = None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Build a vocabulary from the file at `path`, using `load_tokenizer`."""
        tokenizer = load_tokenizer(path)
        size = tokenizer.get_vocab_size()
        if not is_byte_level_bpe(tokenizer):
            return cls(tokenizer.to_str(), size)
        suffix = tokenizer.model.end_of_word_suffix or ""
        tokens = (tokenizer.id_to_token(token_id) for token_id in range(size))
        symbol_counts = np.array(
            [len(token.removesuffix(suffix)) for token in tokens], np.int32
        )
        return cls(tokenizer.to_str(), size, symbol_counts)

    def encoder(self) -> WordEncoder:
        """Create a per-task encoder whose ids match `tokenizers` with `add_special_tokens=False`."""
        tokenizer = Tokenizer.from_str(self.definition)
        if self.token_symbols is None:
            return WordEncoder(partial(_encode_batch, tokenizer))
        merge_tokenizer = Tokenizer(tokenizer.model)
        merge_tokenizer.pre_tokenizer = WhitespaceSplit()

        def merge(
            units: list[str], offsets: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            # Join units into larger inputs to amortize the library's per-input overhead.
            inputs = [" ".join(chunk) for chunk in batched(units, _UNITS_PER_INPUT)]
            ids = np.array(_encode_batch(merge_tokenizer, inputs).values)
            return lengths_to_offsets(self.token_symbols[ids])[:-1], ids

        return WordEncoder(partial(PreTokenizer(tokenizer).encode, merge=merge))


def _encode_batch(tokenizer: Tokenizer, inputs: list[str]) -> pa.ListArray:
    # Disable tokenizer parallelism by default, since each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encodings = tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
