"""Encode and decode documents with a byte-pair encoding (BPE) vocabulary."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tenderlake.llm.arrays import lengths_to_offsets, to_lists
from tenderlake.llm.batches import Batches, map_batches, map_text_batches, select_texts
from tenderlake.llm.merges import NO_TOKEN, MergeRules
from tenderlake.llm.units import PreTokenizer, is_byte_level_bpe
from tenderlake.llm.vocabulary import load_tokenizer
from tenderlake.llm.words import WordEncoder

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points 256+.
_PRINTABLE_BYTES = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, start=256)
)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` per row, matching the tokenizers library, without a shuffle.

    Text is split into words by the tokenizer's own normalizer and pre-tokenizer. Greedy longest
    matching proposes tokens, all adjacent pairs are validated at once, and only words that fail
    validation fall back to iterative merging (see `merges`). If `decode` is set, the same pass adds
    the `decoded` column described in `decode_documents`.

    Null or empty text produces no ids, and text is never truncated. Duplicate rows and rows with a
    null `doc_id` are encoded normally, extra columns are ignored, and empty input returns no rows.
    """
    codec = BpeCodec(load_tokenizer(tokenizer_path))

    def encode_batches(batches: Batches) -> Batches:
        encoder = WordEncoder(codec.encode_words)
        for batch in batches:
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    if not decode:
        return map_text_batches(
            select_texts(documents), encode_batches, "doc_id long, ids array<int>"
        )
    encoded = map_text_batches(
        select_texts(documents),
        encode_batches,
        "doc_id long, ids array<int>, decoded binary",
    )
    return _cast_decoded_to_string(encoded)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and the `decoded` text of each row's `ids`, including special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    codec = BpeCodec(load_tokenizer(tokenizer_path))

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = codec.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    typed_df = encoded.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return _cast_decoded_to_string(
        map_batches(typed_df, decode_batches, "doc_id long, decoded binary")
    )


class BpeCodec:
    """Byte-level BPE encoder and decoder whose lookup table size depends only on the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        if not is_byte_level_bpe(tokenizer):
            raise ValueError(
                "the tokenizer must be byte-level BPE, without dropout or token rules"
            )
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        vocab = tokenizer.get_vocab()
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self.rules = MergeRules(merges, len(vocab))
        self._splitter = PreTokenizer(tokenizer)
        characters = [chr(code) for code in range(max(_CODE_POINT_TO_BYTE) + 1)]
        self._inner_symbols, self._final_symbols = (
            np.array(
                [vocab.get(character + suffix, NO_TOKEN) for character in characters]
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._spellings = pa.array(
            [to_bytes(token) for token in sorted(vocab, key=vocab.get)]
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids for each word."""
        return self._splitter.encode(words, self._merge)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(NO_TOKEN).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.flatnonzero(~in_vocab).searchsorted(offsets)
        return pc.binary_join(
            to_lists(offsets, self._spellings.take(flat_ids[in_vocab])), self._separator
        )

    def _merge(
        self, pre_tokens: list[str], offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_symbols[code_points[last_indices]]
        tokens = self.rules.encode(offsets, symbols)
        starts = np.flatnonzero(tokens != NO_TOKEN)
        return starts, tokens[starts]


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def _token_to_bytes(token: str) -> bytes:
    if all(ord(character) in _CODE_POINT_TO_BYTE for character in token):
        return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
    return token.encode()
