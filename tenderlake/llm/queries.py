"""Entry points that run each operator on a full table in a corpus directory.

The directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Token ids and
decoded texts are reported as digests; the operators themselves return them in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tenderlake.llm.batches import spread
from tenderlake.llm.bpe import encode_documents
from tenderlake.llm.corpus import (
    BYTE_TOKENIZER,
    FILE_END_ID,
    QUALITY_LABELS,
    TOXICITY_LABELS,
    WORD_TOKENIZER,
    build_packing_report,
    read_table,
)
from tenderlake.llm.exact_search import exact_top_k
from tenderlake.llm.jaccard_join import jaccard_classes
from tenderlake.llm.line_dedup import deduplicate_lines
from tenderlake.llm.multiprobe import approximate_top_k
from tenderlake.llm.quality import fit_quality
from tenderlake.llm.token_counts import count_tokens
from tenderlake.llm.token_files import read_token_files, write_token_files
from tenderlake.llm.toxicity import fit_toxicity
from tenderlake.llm.vocabulary import tokenizer_file
from tenderlake.sources.scratch import new_scratch_path

TOKEN_LIMIT = 512
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTIZATION_STEPS = 64

# DuckDB SQL equivalent of `quantized_top_matches`.
QUANTIZED_TOP_MATCHES_SQL = f"""
WITH quantized AS (
    SELECT vec_id, [floor({QUANTIZATION_STEPS} * CAST(x AS DOUBLE)) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, held.vec_id,
        CAST(list_inner_product(asked.steps, held.steps) AS BIGINT) AS score
    FROM quantized asked JOIN quantized held ON held.vec_id <> asked.vec_id
    WHERE asked.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, TOXICITY_LABELS.training_labels(spark, data_dir))
    return TOXICITY_LABELS.report(model.score(spread(documents)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, QUALITY_LABELS.training_labels(spark, data_dir))
    return QUALITY_LABELS.report(model.score(spread(documents)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    documents = read_table(spark, data_dir, "documents")
    deduped_df = deduplicate_lines(
        documents.select("doc_id", "text", length("text").alias("before"))
    )
    removed_chars = coalesce(col("before") - length("text"), lit(0)).cast("long")
    return deduped_df.select("doc_id", "text", removed_chars.alias("removed_chars"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_classes(spread(read_table(spark, data_dir, "documents")))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    documents = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(documents, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read them back to index each document."""
    documents = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_path(spark)
    write_token_files(
        documents,
        output_path,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        FILE_END_ID,
    )
    stored_df = read_token_files(spark, output_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    encoded_df = encode_documents(
        documents, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), decode=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    return build_packing_report(read_table(spark, data_dir, "documents"), tokenizer_dir)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(
        _select_query_vectors(embeddings), embeddings, NUM_NEIGHBOURS
    )


def quantized_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to integers and return the exact top matches for every twentieth one."""
    quantized_col = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(QUANTIZATION_STEPS * x)),
    )
    quantized_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized_col.alias("embedding")
    )
    return exact_top_k(
        _select_query_vectors(quantized_df), quantized_df, NUM_NEIGHBOURS
    )


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
