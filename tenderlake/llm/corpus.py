"""Corpus directory conventions: tables, tokenizers and train/holdout label splits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tenderlake.llm.classifier import THRESHOLD
from tenderlake.llm.packing import pack_documents, explode_pieces
from tenderlake.llm.vocabulary import tokenizer_file
from tenderlake.session import configure

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class LabelSplit:
    """Train/holdout split for one column of the `labels` table.

    Rows where `crc32(doc_id) % modulus == remainder` are held out for evaluation.
    """

    column: str
    modulus: int
    remainder: int

    def is_held_out(self) -> Column:
        """Return a predicate for rows whose labels must be excluded from training."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return `doc_id` and `label` for the training split."""
        labels = read_table(spark, data_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scored: DataFrame) -> DataFrame:
        """Return each document's holdout flag, score and predicted label."""
        predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY_LABELS = LabelSplit("quality", modulus=3, remainder=1)
TOXICITY_LABELS = LabelSplit("toxic", modulus=5, remainder=0)


def build_packing_report(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token id checksum."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    pieces = explode_pieces(pack_documents(documents, tokenizer_path, SEQUENCE_END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
