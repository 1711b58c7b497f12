"""Find near-duplicate documents with a Jaccard similarity self-join on word n-grams."""

import hashlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tenderlake.llm import arrays
from tenderlake.llm.batches import (
    Batches,
    document_key,
    map_text_batches,
    store,
    sanitized_text,
)
from tenderlake.llm.buckets import (
    TaskLimits,
    map_cells,
    meetings,
    merge_buckets,
    find_shared_buckets,
    assign_all_pairs_cells,
)
from tenderlake.llm.components import connected_components, with_component
from tenderlake.llm.minhash import Banding, independent_signatures
from tenderlake.llm.shingles import Shingles, ShingleSets, word_shingles
from tenderlake.operators.joins import lookup_join

# Pruning uses separate hash functions to avoid selection bias: candidates already match on a band.
_BANDING_SEED, _PRUNING_SEED = 1, 2


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, LSH banding and candidate pruning settings for the join.

    The default banding misses three in a million pairs at similarity 0.8, and far fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    banding: Banding = Banding(bands=32, rows=5)
    pruning_steps: int = 4
    step_hashes: int = 32
    tolerance: float = 1e-6
    bounds: TaskLimits = TaskLimits()


class BayesianPruning:
    """Uses MinHash values to prune pairs unlikely to reach the threshold (Satuluri et al., 2012).

    With a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
    posterior. Its mass above the threshold grows with m, so each step has a minimum match count.
    """

    def __init__(self, settings: JoinSettings):
        self._step = settings.step_hashes
        hash_counts = self._step * np.arange(1, settings.pruning_steps + 1)
        tails = (posterior_tails(count, settings.threshold) for count in hash_counts)
        self.least_matches = [
            int(tail.searchsorted(settings.tolerance)) for tail in tails
        ]

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` that pass every pruning step when compared with `row`."""
        matches = np.zeros(len(candidates), np.int64)
        for step, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            hash_slice = slice(step * self._step, (step + 1) * self._step)
            matches += (
                signatures[candidates, hash_slice] == signatures[row, hash_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates


def posterior_tails(num_hashes: int, threshold: float) -> np.ndarray:
    """Return P(similarity >= `threshold`) for each match count from 0 to `num_hashes`."""
    # The Beta tail equals the binomial CDF: at most m successes in n + 1 trials with p = threshold.
    binomial_pmf = np.polynomial.polynomial.polypow(
        [1 - threshold, threshold], num_hashes + 1
    )
    return binomial_pmf.cumsum()[:-1]


def jaccard_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and `n_links` (the number of other rows linked to it).

    Two rows are linked if the Jaccard similarity of their lowercased word shingle sets reaches the
    threshold. A class is a connected component, identified by its minimum `doc_id`. Identical sets
    are deduplicated first. The rest are compared within MinHash buckets, where Bayesian pruning
    drops unlikely pairs and the remaining ones are verified exactly. Pairs exist only inside tasks,
    which return counts and spanning trees.

    Text is never truncated, and text shorter than a shingle is treated as one shingle. Null, empty
    or blank text has no links. Duplicate rows are linked to each other, and a class with only null
    ids has a null `class_id`. Extra columns are ignored, and empty input returns no rows.
    """
    classified = _assign_duplicate_classes(documents, settings)
    return classified.select(
        "document.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the first row by `doc_id` in each `jaccard_classes` class, preserving all columns."""
    classified = _assign_duplicate_classes(documents, settings)
    representatives = classified.filter(col("document") == col("leader")).select(
        "document"
    )
    keyed_rows = documents.select(
        struct("*").alias("row"), document_key().alias("document")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = keyed_rows.withColumn("repeat", row_number).filter(
        col("repeat") == 1
    )
    return deduplicated.join(representatives, "document", "left_semi").select("row.*")


def _assign_duplicate_classes(
    documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each row's `document` key, its class representative's key (`leader`) and `n_links`."""
    keyed_texts = documents.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    schema = f"document {dict(keyed_texts.dtypes)['document']}, content binary, buckets binary"
    sketches = store(
        map_text_batches(
            keyed_texts, partial(_compute_sketches, settings=settings), schema
        )
    )
    content_groups = sketches.filter(col("content").isNotNull()).groupBy(
        "content", "buckets"
    )
    deduplicated = content_groups.agg(
        F.min("document").alias("document"), F.count("*").alias("copies")
    )
    distinct_sets = store(deduplicated.withColumn("id", monotonically_increasing_id()))

    edges = _find_verified_edges(distinct_sets, keyed_texts, settings)
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    clustered = with_component(
        distinct_sets.drop("buckets"), connected_components(edges)
    )
    representatives = clustered.groupBy("component").agg(
        F.min("document").alias("leader")
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    classes = lookup_join(
        clustered.join(link_counts, "id", "left"), representatives, ["component"]
    )
    class_lookup = classes.select("content", "leader", n_links.alias("n_links"))
    return lookup_join(sketches.drop("buckets"), class_lookup, ["content"]).select(
        "document",
        coalesce("leader", "document").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_verified_edges(
    distinct_sets: DataFrame, keyed_texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each linked set's `id`, matched row count (`links`) and local `root`, per cell."""
    limits = settings.bounds
    members = find_shared_buckets(
        distinct_sets.select("id", "buckets"),
        lambda batch: arrays.rows_from_blobs(batch["buckets"], "i8"),
        settings.banding.bands,
        limits,
    )
    candidate_sets = distinct_sets.join(
        members.select("id").distinct(), "id", "left_semi"
    ).drop("content")
    with_text = (
        candidate_sets.join(keyed_texts, "document")
        .dropDuplicates(["id"])
        .drop("document")
    )
    schema = "id long, copies long, buckets binary, shingles binary, signature binary"
    payloads = store(
        map_text_batches(
            with_text, partial(_build_verification_payloads, settings=settings), schema
        )
    )
    weights = payloads.select("id", limits.weight("shingles").alias("weight"))
    assignments = assign_all_pairs_cells(merge_buckets(members, weights, limits))
    verify = partial(_verify_candidate_pairs, settings=settings)
    schema = "id long, root long, links long"
    return store(map_cells(assignments, payloads, verify, schema, limits))


def _build_shingle_sets(texts: pa.Array, settings: JoinSettings) -> Shingles:
    """Return each text's distinct shingle hashes in ascending order."""
    offsets, hashes = word_shingles(texts, settings.shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    unique_indices = arrays.find_run_offsets(arrays.owners(offsets), hashes)[:-1]
    return Shingles(unique_indices.searchsorted(offsets), hashes[unique_indices])


def _compute_sketches(batches: Batches, settings: JoinSettings) -> Batches:
    for batch in batches:
        shingle_sets = _build_shingle_sets(batch["text"], settings)
        signatures = independent_signatures(
            shingle_sets, settings.banding.length, _BANDING_SEED
        )
        content_hashes = [
            (
                hashlib.blake2b(shingles, digest_size=16).digest()
                if len(shingles)
                else None
            )
            for shingles in np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "content": pa.array(content_hashes, pa.binary()),
                "buckets": arrays.rows_to_blobs(settings.banding.buckets(signatures)),
            }
        )


def _build_verification_payloads(batches: Batches, settings: JoinSettings) -> Batches:
    num_hashes = settings.pruning_steps * settings.step_hashes
    for batch in batches:
        shingle_sets = _build_shingle_sets(batch["text"], settings)
        # Truncating hashes to 16 bits can only add matches, so it never causes a false negative.
        signatures = independent_signatures(
            shingle_sets, num_hashes, _PRUNING_SEED
        ).astype(np.uint16)
        yield pa.record_batch(
            {name: batch[name] for name in ("id", "copies", "buckets")}
            | {
                "shingles": arrays.to_blobs(*shingle_sets),
                "signature": arrays.rows_to_blobs(signatures),
            }
        )


def _verify_candidate_pairs(batches: Batches, settings: JoinSettings) -> Batches:
    pruning = BayesianPruning(settings)
    for cells in batches:
        shingle_sets = ShingleSets(
            Shingles(*arrays.from_blobs(cells["shingles"], "u8"))
        )
        signatures = arrays.rows_from_blobs(cells["signature"], "u2")
        bucket_keys = arrays.rows_from_blobs(cells["buckets"], "i8")
        ids, row_counts, band_masks = (
            cells[name].to_numpy() for name in ("id", "copies", "bands")
        )
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for row, candidates, cell in meetings(cells):
            # Count each pair only once, in the bucket that holds its first matching band.
            band_matches = bucket_keys[candidates] == bucket_keys[row]
            owns_pair = band_matches.any(axis=1) & (
                (band_masks[row] >> band_matches.argmax(axis=1)) % 2 == 1
            )
            to_verify = pruning.survivors(signatures, row, candidates[owns_pair])
            if len(to_verify) and len(
                matches := shingle_sets.similar(row, to_verify, settings.threshold)
            ):
                link_counts[row] += row_counts[matches].sum()
                link_counts[matches] += row_counts[row]
                for other_root in set(roots[matches].tolist()) - {roots[row]}:
                    roots[cell][roots[cell] == other_root] = roots[row]
        has_links = link_counts > 0
        yield pa.record_batch(
            {
                "id": ids[has_links],
                "root": roots[has_links],
                "links": link_counts[has_links],
            }
        )
