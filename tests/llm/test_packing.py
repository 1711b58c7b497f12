from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlake.llm import corpus, queries
from tenderlake.llm.packing import best_two_fit, pack_documents, explode_pieces
from tenderlake.llm.vocabulary import tokenizer_file
from tests.llm.made_up import EDGE_CASE_ROWS, documents


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                [*(Counter(remaining) - Counter(pair)).elements(), current_bin.pop()],
                reverse=True,
            )
            current_bin += pair
        bins.append(current_bin)
    return bins


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    assert best_two_fit(lengths, 10) == [[0, 2, 3], [1, 4, 5]]


@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_reference(lengths):
    bins = best_two_fit(lengths, 30)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    sizes = [[lengths[item] for item in members] for members in bins]
    assert sizes == reference_best_two_fit(lengths, 30)


@pytest.mark.parametrize("pool_documents", [4, 1000])
def test_edge_case_rows_are_fully_packed_without_gaps(odd_documents, pool_documents):
    path = tokenizer_file(corpus.WORD_TOKENIZER)
    sequences_df = pack_documents(
        odd_documents, path, 0, capacity=64, pool_documents=pool_documents
    )
    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        offsets = list(accumulate((piece.length for piece in row.pieces), initial=0))
        assert [piece.offset for piece in row.pieces] == offsets[:-1]
        assert len(row.ids) // 4 == row.n_tokens == offsets[-1] <= 64

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            expected[doc_id, piece, start, ids[start : start + 64].tobytes()] += 1
    pieces = (
        explode_pieces(sequences_df).select("doc_id", "piece", "start", "ids").collect()
    )
    assert Counter(map(tuple, pieces)) == expected


def test_packing_is_independent_of_input_partitioning(odd_documents):
    path = tokenizer_file(corpus.WORD_TOKENIZER)
    coalesced, repartitioned = (
        pack_documents(df, path, 0, pool_documents=5).collect()
        for df in (odd_documents.coalesce(1), odd_documents.repartition(2))
    )
    assert coalesced == repartitioned


def test_many_duplicate_rows_are_fully_packed(spark):
    path = tokenizer_file(corpus.WORD_TOKENIZER)
    docs_df = documents(spark, [(1, "a b c")] * 25_000)
    sequences_df = pack_documents(docs_df, path, 0, capacity=40, pool_documents=5000)
    assert sequences_df.groupBy("n_tokens").count().collect() == [(40, 2500)]


def test_empty_input_returns_no_sequences(no_documents):
    assert corpus.build_packing_report(no_documents).collect() == []


def test_corpus_packing_is_near_optimal(spark, small_dir):
    pieces_pdf = queries.packed_pieces(spark, small_dir).toPandas()
    assert (
        pieces_pdf.doc_id.nunique()
        == corpus.read_table(spark, small_dir, "documents").count()
    )
    assert pieces_pdf.sequence_id.nunique() <= 1.01 * pieces_pdf.length.sum() / 2048 + 1
