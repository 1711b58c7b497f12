import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tenderlake.llm.arrays import balanced_slices, lengths_to_offsets
from tenderlake.llm.batches import BATCH_BYTES
from tenderlake.llm.bpe import BpeCodec, decode_documents, encode_documents
from tenderlake.llm.merges import NO_TOKEN, MergeRules
from tenderlake.llm.token_counts import count_tokens
from tenderlake.llm.vocabulary import Vocabulary, load_tokenizer
from tenderlake.llm.words import WordEncoder, split_words
from tenderlake.sources.scratch import create_local_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *"aZé ß\n\t\r.,'!1\x1c\x85\xa0́ 　Σİ漢🙂",
    "  ",
    "'s",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)


@pytest.fixture(scope="module")
def codec(library):
    return BpeCodec(library)


@pytest.fixture(scope="module")
def encoders(tokenizer_path, codec):
    return [
        Vocabulary.load(tokenizer_path).encoder(),
        WordEncoder(codec.encode_words, 400),
    ]


@given(TEXTS)
def test_split_words_is_lossless(texts):
    offsets, words = split_words(pa.array(["before", *texts], pa.string())[1:])
    assert [
        "".join(words[start:stop].to_pylist())
        for start, stop in zip(offsets, offsets[1:])
    ] == texts


@settings(max_examples=300)
@given(texts=TEXTS)
def test_both_encoders_match_reference_tokenizer(library, encoders, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
        assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_cover_all_segments_within_size_limit(lengths, size):
    parts = [
        lengths[part]
        for part in balanced_slices(lengths_to_offsets(np.array(lengths, int)), size)
    ]
    assert sum(parts, []) == lengths
    assert all(sum(part) <= size + max(part) for part in parts)


def reference_bpe_merge(merges, word):
    word = list(word)
    for left, right, merged in merges:
        index = 0
        while index < len(word) - 1:
            if word[index : index + 2] == [left, right]:
                word[index : index + 2] = [merged]
            index += 1
    return word


@pytest.mark.parametrize("seed", range(20))
def test_verification_accepts_correct_proposals_and_rejects_others(seed):
    rng, merges = random.Random(seed), []
    for token in range(2, 14):
        unused_pairs = set(product(range(token), repeat=2)) - {
            merge[:2] for merge in merges
        }
        merges.append((*rng.choice(sorted(unused_pairs, key=max)[:12]), token))
    rules = MergeRules(merges, 14)
    words = list(product(range(2), repeat=8))
    offsets = np.arange(len(words) + 1) * 8
    symbols = np.ravel(words)

    def group_by_word(tokens):
        return [row[row != NO_TOKEN] for row in tokens.reshape(-1, 8)]

    expected = [reference_bpe_merge(merges, word) for word in words]
    assert [
        row.tolist() for row in group_by_word(rules.encode(offsets, symbols))
    ] == expected
    for proposal, expected_ids in zip(
        group_by_word(rules.propose(offsets, symbols)), expected
    ):
        assert rules.compatible(proposal[:-1], proposal[1:]).all() == (
            proposal.tolist() == expected_ids
        )


def test_edge_case_rows_are_encoded_and_decoded(odd_documents, tokenizer_path, library):
    def encode_and_decode(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return tuple(ids), library.decode(ids, skip_special_tokens=False)

    rows = encode_documents(odd_documents, tokenizer_path, decode=True).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in rows
    ) == Counter((doc_id, *encode_and_decode(text)) for doc_id, text in EDGE_CASE_ROWS)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, tokenizer_path, library
):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(limit) for _ in range(30)] for limit in [256, 60_000] * 20
    ]
    rows = [*enumerate(id_lists), (40, None), (41, [None, -1, 70])]
    encoded_df = create_local_df(spark, rows, "doc_id long, ids array<int>")
    decoded = dict(decode_documents(encoded_df, tokenizer_path).collect())
    expected = library.decode_batch([*id_lists, [], [70]], skip_special_tokens=False)
    assert decoded == dict(enumerate(expected))


def test_counts_tokens_in_edge_case_rows(odd_documents, tokenizer_path, library):
    assert Counter(
        map(tuple, count_tokens(odd_documents, tokenizer_path).collect())
    ) == Counter(
        (doc_id, len((text or "").encode()), len(library.encode(text or "").ids))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_counts_all_tokens_in_text_exceeding_batch_size(spark, tokenizer_path, library):
    sentence = f" {generate_text(1, 50)}."
    repeats = 2 * BATCH_BYTES // len(sentence)
    (row,) = count_tokens(
        documents(spark, [(1, sentence * repeats)]), tokenizer_path
    ).collect()
    assert row.n_tokens == repeats * len(library.encode(sentence).ids)


def test_empty_input_returns_no_rows(no_documents, tokenizer_path):
    assert count_tokens(no_documents, tokenizer_path).collect() == []
    encoded_df = encode_documents(no_documents, tokenizer_path)
    assert decode_documents(encoded_df, tokenizer_path).collect() == []


def test_non_bpe_tokenizers_are_supported_unless_tokens_span_words(tmp_path):
    path = str(tmp_path / "tokenizer.json")
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "one": 1}, unk_token="?"))
    tokenizer.save(path)
    with pytest.raises(ValueError, match="span words"):
        load_tokenizer(path)

    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(path)
    assert Vocabulary.load(path).encoder().encode(
        pa.array(["one, one"])
    ).to_pylist() == [[1, 0, 1]]
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(tokenizer)
