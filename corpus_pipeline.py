"""Pipeline that turns raw documents into packed training sequences using `tenderlake.llm`.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing
`documents.parquet` and `labels.parquet`. All stages but the last preserve the columns of `docs`,
regardless of their names. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tenderlake.llm.batches import store
from tenderlake.llm.corpus import (
    QUALITY_LABELS,
    TOXICITY_LABELS,
    build_packing_report,
    read_table,
)
from tenderlake.llm.jaccard_join import drop_near_duplicates
from tenderlake.llm.line_dedup import deduplicate_lines
from tenderlake.llm.quality import fit_quality
from tenderlake.llm.toxicity import fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.5. Null, empty and duplicate texts may remain."""
    labels = TOXICITY_LABELS.training_labels(spark, sf_dir)
    return fit_toxicity(docs, labels).keep(docs, label=0)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score < 0.5, including null and empty texts. Duplicates remain."""
    labels = QUALITY_LABELS.training_labels(spark, sf_dir)
    return fit_quality(docs, labels).keep(docs, label=1)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars` if present.

    Rows left with null, empty or blank text are dropped. Duplicate rows are handled identically.
    """
    deduped_df = deduplicate_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each cluster of exact or near duplicates.

    Null and empty texts never match other texts and are kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows and return each chunk's position. Null or empty text yields only an EOS id."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
