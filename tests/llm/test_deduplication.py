import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderlake.llm import line_dedup, queries
from tenderlake.llm.buckets import TaskLimits
from tenderlake.llm.components import EDGE_SCHEMA, connected_components
from tenderlake.llm.jaccard_join import (
    BayesianPruning,
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
    posterior_tails,
)
from tenderlake.llm.line_dedup import LineDedupSettings, deduplicate_lines
from tenderlake.llm.minhash import (
    Banding,
    binned_minima,
    densify,
    independent_signatures,
)
from tenderlake.llm.shingles import Shingles, character_shingles, word_shingles
from tenderlake.sources.scratch import create_local_df
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)

SMALL_TASK_BOUNDS = TaskLimits(slot_entries=500, block_items=8)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([roots[src], roots[dst]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def reference_similar_pairs(sequences):
    sets = [
        {tuple(seq[start : start + 5]) for start in range(max(len(seq) - 4, 1))}
        for seq in sequences
    ]
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if sequences[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8
    ]


def reference_line_deduplication(rows):
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    normalized = [line.strip(" \t\r").lower() for _, line in lines]
    roots = reference_connected_components(
        range(len(lines)), reference_similar_pairs(normalized)
    )
    unique_lines = [entry for index, entry in enumerate(lines) if roots[index] == index]
    return {
        row_id: "\n".join(line for doc_id, line in unique_lines if doc_id == row_id)
        for row_id, _ in rows
    }


def reference_duplicate_clusters(rows):
    ids = [doc_id for doc_id, _ in rows]
    edges = [
        (ids[i], ids[j])
        for i, j in reference_similar_pairs([text.lower().split() for _, text in rows])
    ]
    roots = reference_connected_components(ids, edges)
    degrees = Counter(np.ravel(edges).tolist())
    return sorted((doc_id, roots[doc_id], degrees[doc_id]) for doc_id in ids)


def generate_similar_pairs(n_shared, n_unique, n_pairs=2000):
    """Generate pairs of random sets with `n_shared` common shingles and `n_unique` more per set."""
    hashes = np.random.default_rng(1).integers(
        1 << 64, size=(n_pairs, 2, n_shared + n_unique), dtype="u8"
    )
    hashes[:, 1, :n_shared] = hashes[:, 0, :n_shared]
    return Shingles(np.arange(2 * n_pairs + 1) * (n_shared + n_unique), hashes.ravel())


def generate_near_duplicate_corpus(words, changes):
    """Generate a near-duplicate cluster, a chain of edits, exact duplicates and unrelated texts."""
    cluster = [
        replace_words(generate_text("crowd", words), seed, seed % (changes + 1))
        for seed in range(60)
    ]
    chain = [generate_text("chain", words)]
    for seed in range(25):
        chain.append(replace_words(chain[-1], seed, 1))
    texts = [
        *cluster,
        *chain,
        *chain[:3] * 4,
        *(generate_text(seed, words) for seed in range(20)),
    ]
    return random.Random(1).sample(texts, len(texts))


def test_shingles_cover_each_text_without_crossing_boundaries():
    texts = pa.array(["", "ab", "ñbcdéf", "ab", "bcdéf"])
    offsets, hashes = character_shingles(texts, 5)
    assert np.diff(offsets).tolist() == [0, 1, 2, 1, 1]
    assert hashes[0] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes)) == 3
    offsets, hashes = word_shingles(
        pa.array([" A b\nc  d e f ", " ", "a b c d e", "b a c d e"]), 5
    )
    assert np.diff(offsets).tolist() == [2, 0, 1, 1]
    assert hashes[0] == hashes[2] and len(set(hashes)) == 3


@pytest.mark.parametrize("scale", [1, 10, 100])
def test_minhash_signatures_estimate_jaccard_similarity(scale):
    shingles = generate_similar_pairs(8 * scale, scale)
    banding = LineDedupSettings().banding
    for signatures in (
        densify(binned_minima(shingles, banding.length)),
        independent_signatures(shingles, banding.length, seed=1),
    ):
        assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
            0.8, abs=0.01
        )
        buckets = banding.buckets(signatures)
        observed_recall = (buckets[::2] == buckets[1::2]).any(axis=1).mean()
        assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.005)


def test_posterior_uses_uniform_prior():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**25 * (1 - similarity) ** 7
    expected = density[similarity >= 0.8].sum() / density.sum()
    assert posterior_tails(32, 0.8)[25] == pytest.approx(expected)


@pytest.mark.parametrize(("shared", "own", "share"), [(80, 10, 1.0), (30, 35, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, share
):
    signatures = independent_signatures(
        generate_similar_pairs(shared, own), 128, seed=2
    )
    pruning = BayesianPruning(JoinSettings())
    candidates = [
        pruning.survivors(signatures, i, np.array([i + 1])) for i in range(0, 4000, 2)
    ]
    assert np.mean(list(map(len, candidates))) == share


@pytest.mark.parametrize("part_links", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, part_links):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:250]),
    ]
    edges += [tuple(rng.sample(nodes[250:], 2)) for _ in range(90)] * 2
    actual = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), part_links
    ).collect()
    roots = reference_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "settings",
    [
        LineDedupSettings(),
        LineDedupSettings(banding=Banding(bands=8, rows=1), bounds=SMALL_TASK_BOUNDS),
    ],
)
def test_line_dedup_keeps_one_line_per_component(spark, settings):
    lines = generate_near_duplicate_corpus(words=25, changes=4)
    rows = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    deduped_df = deduplicate_lines(documents(spark, rows), settings).select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == reference_line_deduplication(rows)


def test_near_duplicate_cluster_is_merged_without_cross_block_comparisons(
    spark, monkeypatch
):
    monkeypatch.delattr(line_dedup, "against_buckets")
    # Repeating a line's prefix adds no new shingles, so these distinct lines share a signature.
    rows = [(repeats, "abcde" * repeats) for repeats in range(2, 60)]
    settings = LineDedupSettings(
        banding=Banding(bands=1, rows=4), bounds=SMALL_TASK_BOUNDS
    )
    deduped_df = deduplicate_lines(documents(spark, rows), settings).filter(
        "text <> ''"
    )
    assert [row.doc_id for row in deduped_df.collect()] == [2]


def test_edge_case_rows_preserve_columns_and_blank_lines(spark):
    extra_rows = [
        (10, "New.\n\n  TWICE the same row.\r\n \nnew.\n"),
        (11, "One id,"),
        (None, "new."),
    ]
    rows = deduplicate_lines(documents(spark, EDGE_CASE_ROWS + extra_rows)).collect()
    expected_extra_rows = [(10, "New.\n\n \n"), (11, ""), (None, "")]
    assert Counter(row[:2] for row in rows) == Counter(
        EDGE_CASE_ROWS + expected_extra_rows
    )
    assert {row[2:] for row in rows} == {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }


def test_text_with_many_lines_can_be_filtered_after_dedup(spark):
    lines = [generate_text(seed, 4) for seed in range(50_000)]
    deduped_df = deduplicate_lines(documents(spark, [(1, "\n".join(lines * 2))]))
    assert deduped_df.filter("text <> ''").first().text.split("\n") == lines


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(bounds=SMALL_TASK_BOUNDS)]
)
def test_clusters_and_edge_counts_match_reference(spark, settings):
    threshold_pair = [generate_text("tie", 8), generate_text("tie", 9)]
    rows = list(
        enumerate(generate_near_duplicate_corpus(words=100, changes=3) + threshold_pair)
    )
    actual = sorted(jaccard_classes(documents(spark, rows), settings).collect())
    assert actual == reference_duplicate_clusters(rows) and actual[-1].n_links == 1


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    extra_rows = [
        (10, "twice THE  same\nrow."),
        (None, "one id,"),
        (11, replace_words(generate_text(8, 30_000), 1, 9)),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + extra_rows)
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 6, None, 7, 9, -(2**63))
    ]
    clustered = [
        (5, 5, 2),
        (5, 5, 2),
        (10, 5, 2),
        (6, 6, 1),
        (None, 6, 1),
        (8, 8, 1),
        (11, 8, 1),
    ]
    assert Counter(map(tuple, jaccard_classes(docs_df).collect())) == Counter(
        singletons + clustered
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        set(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("operator", [deduplicate_lines, jaccard_classes])
def test_empty_input_returns_no_rows(no_documents, operator):
    assert operator(no_documents).collect() == []


def test_corpus_clusters_match_all_pairs_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = reference_duplicate_clusters(list(zip(*table.to_pydict().values())))
    assert (
        sorted(queries.near_duplicate_classes(spark, small_dir).collect()) == expected
    )


def test_deduplicated_corpus_has_no_duplicate_lines(spark, small_dir):
    rows = queries.deduplicated_lines(spark, small_dir).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines))
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    assert sum(len(row.text) + row.removed_chars for row in rows) == sum(
        map(len, texts)
    )
