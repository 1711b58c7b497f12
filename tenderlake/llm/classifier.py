"""Shared scoring, filtering and training-data sampling for document classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from tenderlake.llm.batches import (
    limit_arrow_batch_size,
    store,
    select_texts,
    sanitized_text,
)
from tenderlake.operators.joins import union_by_name

THRESHOLD = 0.5
# A single text may use at most 1 / _MIN_TEXTS of the sample's byte budget.
_MIN_TEXTS = 16


class Classifier(ABC):
    """A fitted model that gives text a `score` from 0 to 1; higher means label 1 is more likely.

    The score depends only on the text, which is never truncated. Duplicate rows and rows with a
    null `doc_id` are scored normally, and empty input returns no rows. Neither `score` nor `keep`
    triggers a shuffle.
    """

    schema: str

    @abstractmethod
    def assess(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Yield predictions matching `schema` for each batch of texts in a task."""

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and the `schema` columns for every row, ignoring extra input columns."""
        prediction = self._assessment(documents).alias("found")
        return documents.select(col("doc_id").cast("long"), prediction).select(
            "doc_id", "found.*"
        )

    def keep(self, documents: DataFrame, label: int) -> DataFrame:
        """Filter to rows predicted as `label`, keeping all columns. A score of 0.5 predicts 1."""
        return documents.filter(
            (self._assessment(documents)["score"] >= THRESHOLD) == bool(label)
        )

    def _assessment(self, documents: DataFrame) -> Column:
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.assess(batches)

        limit_arrow_batch_size(documents.sparkSession)
        return arrow_udf(predict_batches, self.schema)(sanitized_text())


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample, regardless of how many documents are labelled."""

    documents_per_label: int = 1500
    total_bytes: int = 32 << 20


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample full texts by `doc_id` hash, with `label` and an inverse sampling rate `weight`.

    `labels` must have `doc_id` and `label` columns. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Duplicate ids count once, using the maximum label and text.
    """
    texts = select_texts(documents)
    sample_order = [xxhash64("doc_id"), "doc_id"]
    typed_labels = labels.select(
        col("doc_id").cast("long"), col("label").try_cast("int")
    )
    labels_by_doc = typed_labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    matched_labels = labels_by_doc.agg(F.max("label").alias("label")).join(
        texts, "doc_id", "left_semi"
    )
    label_counts = dict(matched_labels.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        ordered = matched_labels.filter(col("label") == label).orderBy(*sample_order)
        weight = max(1.0, label_counts.get(label, 0) / limits.documents_per_label)
        return ordered.limit(limits.documents_per_label).withColumn(
            "weight", lit(weight)
        )

    sampled_texts = texts.join(
        broadcast(union_by_name([sample_label(0), sample_label(1)])), "doc_id"
    )
    within_size_limit = sampled_texts.filter(
        octet_length("text") <= limits.total_bytes // _MIN_TEXTS
    )
    sample = store(
        within_size_limit.groupBy("doc_id", "label", "weight").agg(
            F.max("text").alias("text")
        )
    )
    lengths = sample.select("doc_id", octet_length("text").alias("bytes"))
    running_totals = lengths.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*sample_order))
    )
    within_budget = running_totals.filter(col("bytes") <= limits.total_bytes)
    return sample.join(broadcast(within_budget), "doc_id", "left_semi")
