"""Remove exact and near-duplicate lines across a corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tenderlake.llm.batches import Batches, document_key, store, sanitized_text
from tenderlake.llm.buckets import (
    TaskLimits,
    against_buckets,
    map_cells,
    meetings,
    merge_buckets,
    find_shared_buckets,
    assign_block_cells,
)
from tenderlake.llm.components import EDGE_SCHEMA, connected_components, with_component
from tenderlake.llm.minhash import Banding, binned_minima, densify
from tenderlake.llm.shingles import ShingleSets, iter_text_chunks, character_shingles
from tenderlake.operators.joins import lookup_join


@dataclass(frozen=True)
class LineDedupSettings:
    """Line similarity settings. Default LSH recall is 99.93% at similarity 0.8, 99.999% at 0.85."""

    threshold: float = 0.8
    shingle_characters: int = 5
    banding: Banding = Banding(bands=24, rows=6)
    # Keep blocks small because each character expands to an 8-byte shingle hash in the task.
    bounds: TaskLimits = TaskLimits(block_bytes=512 << 10)


def deduplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Keep one line per cluster of similar lines in the corpus, preserving all rows and columns.

    Text is split on line feeds, and lines are compared after lowercasing and trimming spaces, tabs
    and carriage returns. Exact duplicates are removed first. Distinct lines get MinHash signatures
    of their character shingles. Lines that share a band are linked if their exact Jaccard
    similarity reaches the threshold, and union-find groups them into connected components. The
    first line of each component is kept, ordered by `doc_id` and then by position in the text.

    Blank lines and null text are preserved, and text with every line removed becomes empty. Lines
    are never truncated. Rows with a null `doc_id` sort last. Rows with the same id and text are
    treated as one document and get the same result. Other columns pass through unchanged regardless
    of their names, and empty input returns no rows.
    """
    lines = _distinct_lines(documents)
    members = find_shared_buckets(
        lines.select("id", "line"),
        partial(_band_buckets, settings=settings),
        settings.banding.bands,
        settings.bounds,
    )
    candidates = store(lines.join(members.select("id").distinct(), "id", "left_semi"))
    clustered = with_component(
        candidates, _find_line_components(members, candidates, settings)
    )
    representatives = clustered.groupBy("component").agg(
        min_by("id", "first").alias("id")
    )
    near_duplicates = candidates.select("id").join(representatives, "id", "left_anti")
    retained_by_doc = lines.join(near_duplicates, "id", "left_anti").groupBy(
        "first.document"
    )
    return _rewrite_documents(
        documents, retained_by_doc.agg(collect_list("first.place").alias("kept"))
    )


def _trim_line(line: Column) -> Column:
    # Trimming by a character set decodes the whole line, so only do it when needed.
    has_tab_or_cr = line.contains("\t") | line.contains("\r")
    return when(has_tab_or_cr, btrim(line, lit(" \t\r"))).otherwise(trim(line))


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct normalized `line` with an `id` and its `first` occurrence."""
    keyed_texts = documents.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    lines = keyed_texts.select(
        "document", posexplode(split("text", "\n")).alias("place", "line")
    )
    normalized = lines.withColumn("line", lower(_trim_line(col("line"))))
    # Put the hash first so sorting compares numbers. Partial aggregation removes duplicates before
    # the shuffle.
    line_groups = normalized.groupBy(xxhash64("line"), "line")
    # A filter on `line` would be pushed below the aggregate and normalize every line twice.
    first_occurrence = F.min(when(col("line") != "", struct("document", "place")))
    deduplicated = line_groups.agg(first_occurrence.alias("first")).filter(
        col("first").isNotNull()
    )
    return store(
        deduplicated.select(monotonically_increasing_id().alias("id"), "first", "line")
    )


def _band_buckets(lines: pa.RecordBatch, settings: LineDedupSettings) -> np.ndarray:
    banding = settings.banding
    shingle_size = settings.shingle_characters
    minima = [
        binned_minima(character_shingles(chunk, shingle_size), banding.length)
        for chunk in iter_text_chunks(lines["line"])
    ]
    return banding.buckets(densify(np.concatenate(minima)))


def _find_line_components(
    members: DataFrame, candidates: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Find connected components of similar lines, first within blocks and then across blocks.

    All blocks of a bucket share one line, so the first pass connects a large cluster of near
    duplicates at linear cost. For multi-block buckets, the second pass compares the lines outside
    the largest component with every other line in the bucket.
    """
    limits = settings.bounds
    payloads = candidates.select("id", "line")
    weights = candidates.select("id", limits.weight("line").alias("weight"))
    members = merge_buckets(members, weights, limits)

    def find_edges(assignments: DataFrame) -> DataFrame:
        return map_cells(
            assignments,
            payloads,
            partial(_link_similar_lines, settings=settings),
            EDGE_SCHEMA,
            limits,
        )

    singletons = members.withColumn("component", col("id"))
    components = connected_components(find_edges(assign_block_cells(singletons)))

    multi_block_members = with_component(members.filter(col("blocks") > 1), components)
    component_weights = multi_block_members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        limits.blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
    )
    unresolved_buckets = store(unresolved_buckets.filter(col("stray_blocks") > 0))
    if unresolved_buckets.isEmpty():
        return components
    unresolved_members = lookup_join(
        multi_block_members, unresolved_buckets, ["bucket"], "inner"
    )
    probes = unresolved_members.filter(col("component") != col("main"))
    cross_block_edges = find_edges(
        against_buckets(probes, unresolved_members, "stray_blocks")
    )
    return connected_components(components.unionByName(cross_block_edges))


def _link_similar_lines(batches: Batches, settings: LineDedupSettings) -> Batches:
    """Yield spanning edges for each cell's similar lines, skipping already connected pairs."""
    for cells in batches:
        shingle_sets = ShingleSets(
            character_shingles(cells["line"], settings.shingle_characters)
        )
        component_ids = cells["component"].to_numpy().copy()
        edges = []
        band_masks = cells["bands"].to_numpy()
        for row, candidates, cell in meetings(cells):
            own_component = component_ids[row]
            shares_band = (band_masks[candidates] & band_masks[row]) != 0
            to_verify = candidates[
                shares_band & (component_ids[candidates] != own_component)
            ]
            if len(to_verify) and len(
                matches := shingle_sets.similar(row, to_verify, settings.threshold)
            ):
                for other_component in set(component_ids[matches].tolist()):
                    edges.append((other_component, own_component))
                    component_ids[cell][
                        component_ids[cell] == other_component
                    ] = own_component
        ids, roots = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"id": ids, "root": roots})


def _rewrite_documents(
    documents: DataFrame, retained_positions: DataFrame
) -> DataFrame:
    def join_retained_lines(lines: Column) -> Column:
        blank_positions = transform(
            lines, lambda line, pos: when(_trim_line(line) == "", pos)
        )
        positions = concat(
            array_compact(blank_positions), coalesce("kept", array().cast("array<int>"))
        )
        return array_join(
            transform(sort_array(positions), lambda pos: lines[pos]), "\n"
        )

    # Bind the split to a lambda argument so it runs once. If it were a column, a downstream filter
    # would inline the split into every element lookup.
    text = transform(array(split("row.text", "\n")), join_retained_lines)[0]
    keyed_rows = documents.select(
        struct("*").alias("row"), document_key().alias("document")
    )
    rewritten = col("row").withField("text", text).alias("row")
    return (
        keyed_rows.join(retained_positions, "document", "left")
        .select(rewritten)
        .select("row.*")
    )
