from itertools import islice

import duckdb
import numpy as np
import pytest

from tenderlake.llm import exact_search, queries
from tenderlake.llm.corpus import read_table
from tenderlake.llm.exact_search import exact_top_k
from tenderlake.llm.multiprobe import (
    ProbeSettings,
    approximate_top_k,
    fit_lsh,
    generate_perturbations,
    recall,
)
from tenderlake.llm.vectors import SearchGrid, VectorTable
from tenderlake.sources.scratch import create_local_df
from tests.compare import assert_same_rows, assert_same_table

SMALL_GRID = SearchGrid(shard_rows=40, block_queries=8, fan_in=2)
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [float("nan"), 1.0]),
    (93, [float("-inf"), 1.0]),
]


def create_vectors_df(spark, rows, element_type="double"):
    df = create_local_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)
    return df.selectExpr(
        "*", "'mine' AS score", "'mine' AS shard", "'mine' AS query_id"
    )


def reference_top_k(query_rows, corpus_rows, k):
    matches = []
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
        ]
        neighbours = [
            (vec_id, -score) for score, vec_id in sorted(scores) if vec_id != query_id
        ]
        matches += [
            (query_id, rank, *match)
            for rank, match in enumerate(neighbours[:k], start=1)
        ]
    return matches


def test_tie_order_is_preserved_across_tiles_shards_and_merges(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "_TILE_ROWS", 16)
    monkeypatch.setattr(exact_search, "_TILE_QUERIES", 3)
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-1, 2, (200, 3)).tolist(), start=-50
        )
    )
    query_df = create_vectors_df(spark, rows[::10], "int")
    corpus_df = create_vectors_df(spark, rows, "int")
    actual = exact_top_k(query_df, corpus_df, 7, SMALL_GRID).collect()
    assert_same_rows(actual, reference_top_k(rows[::10], rows, 7))


def test_integer_scores_beyond_double_precision_are_exact(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    corpus_df = create_vectors_df(spark, rows, "long")
    assert_same_rows(
        exact_top_k(corpus_df, corpus_df, 5).collect(), reference_top_k(rows, rows, 5)
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_search_handles_edge_case_vectors(spark, search):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-2.0, 5.0]), (4, [3.0])]
    zero_rows = [(5, [0.0, 0.0]), (6, [])]
    duplicate_id_rows = [(1, [1.0, 0.0]), (3, [-9.0, 0.0])]
    corpus_df = create_vectors_df(
        spark,
        [*rows, *zero_rows, *duplicate_id_rows, *INVALID_VECTORS, (None, [1.0, 1.0])],
    )
    valid_rows = rows + zero_rows * (search is exact_top_k)
    expected = [
        (*match[:3], float(match[3]))
        for match in reference_top_k(valid_rows, valid_rows, 20)
    ]
    assert_same_rows(search(corpus_df, corpus_df, 20).collect(), expected)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_search_returns_no_rows_without_queries_or_neighbours(spark, search):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    for query_df, corpus_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(query_df, corpus_df, 3).collect() == []


def test_quantized_matches_agree_with_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries.QUANTIZED_TOP_MATCHES_SQL).to_arrow_table()
    assert_same_table(queries.quantized_top_matches(spark, sample_dir), expected)


def test_perturbations_are_unique_and_ordered_by_boundary_distance():
    perturbations = list(generate_perturbations(3))
    assert len(set(perturbations)) == len(perturbations) == 3**3
    assert list(islice(generate_perturbations(12), 5)) == [(), (0,), (1,), (0, 1), (2,)]


def test_recall_holds_for_out_of_sample_queries_and_varying_norms(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 2, (3000, 1))
    matrix[:1000] = matrix[0]
    corpus_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    query_df = corpus_df.where("vec_id % 5 = 0")
    settings = ProbeSettings(sample_queries=60)
    matches_df = approximate_top_k(
        query_df, corpus_df, 10, settings, SearchGrid(shard_rows=1000)
    )
    assert recall(matches_df, exact_top_k(query_df, corpus_df, 10)) >= 0.9

    matches_pdf = matches_df.toPandas().sort_values(["query_id", "rank"])
    assert np.allclose(
        matches_pdf.score,
        (matrix[matches_pdf.query_id] * matrix[matches_pdf.vec_id]).sum(axis=1),
    )
    by_score_pdf = matches_pdf.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert by_score_pdf["rank"].tolist() == list(range(1, 11)) * 600


def test_lsh_finds_clustered_vectors_with_few_candidates(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(100, 32)).repeat(30, axis=0) + rng.normal(
        0, 0.2, (3000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    table = VectorTable.of(create_vectors_df(spark, enumerate(matrix.tolist())))
    lsh = fit_lsh(table, table, 10, ProbeSettings(), SearchGrid())
    keys = lsh.row_keys(matrix)
    is_candidate = np.array(
        [
            np.isin(keys, query_keys).any(axis=1)
            for query_keys in lsh.probe_keys(matrix[::30])
        ]
    )
    assert is_candidate.reshape(100, 100, 30).diagonal().mean() > 0.8
    assert is_candidate.mean() < 0.03


def test_nearest_neighbours_meet_recall_target(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    exact_df = exact_top_k(embeddings_df.where("vec_id % 20 = 0"), embeddings_df, 20)
    assert recall(queries.nearest_neighbours(spark, sample_dir), exact_df) >= 0.9
