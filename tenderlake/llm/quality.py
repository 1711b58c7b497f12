"""Score document quality using attention pooling over passages."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenderlake.llm.arrays import (
    balanced_slices,
    from_blobs,
    to_blobs,
    to_lists,
    to_structs,
)
from tenderlake.llm.attention import GatedAttention, TrainingSettings, train
from tenderlake.llm.batches import Batches, map_text_batches
from tenderlake.llm.classifier import Classifier, SampleLimits, sample_labelled_texts
from tenderlake.llm.passages import NUM_FEATURES, WORD_BUCKETS, extract_passage_features

# Prevents standardisation from amplifying features with near-zero variance in the sample.
_MIN_FEATURE_SCALE = 0.02
# Feature extraction uses about 30 times as much memory as the input text.
_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class QualityModel(Classifier):
    """Scores a text by encoding its passages and pooling them with gated attention.

    `passages` holds each passage's `start_byte`, `n_bytes` and `attention` weight, which shows its
    influence on the score. Null or empty text has no passages and scores 0.
    """

    network: GatedAttention
    centre: np.ndarray
    spread: np.ndarray

    schema = "score double, passages array<struct<start_byte long, n_bytes long, attention double>>"

    def assess(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Yield the `score` and `passages` of each text, one array per batch."""
        for texts in batches:
            chunks = balanced_slices(from_blobs(texts)[0], _SLICE_BYTES)
            yield pa.concat_arrays([self._assess(texts[chunk]) for chunk in chunks])

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        offsets, features, start_bytes, n_bytes = extract_passage_features(texts)
        output = self.network.forward(
            np.unique(offsets), (features - self.centre) / self.spread
        )
        scores = np.zeros(len(texts))
        scores[np.diff(offsets) > 0] = output.scores
        spans = to_structs(
            start_byte=start_bytes, n_bytes=n_bytes, attention=output.attention
        )
        return to_structs(score=scores, passages=to_lists(offsets, spans))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train a quality model on the output of `sample_labelled_texts`, where label 1 means good.

    An empty sample produces an untrained model that scores every non-empty text 0.5.
    """
    sample_df = sample_labelled_texts(documents, labels, limits).filter(
        col("text") != ""
    )
    features_df = map_text_batches(
        sample_df,
        _build_feature_bags,
        "doc_id long, label int, weight double, bag binary",
    )
    bags = features_df.toArrow().sort_by("doc_id")
    if not len(bags):
        untrained = GatedAttention.untrained(NUM_FEATURES, settings)
        return QualityModel(untrained, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    offsets, values = from_blobs(bags["bag"].combine_chunks(), "f4")
    features = values.reshape(-1, NUM_FEATURES)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    # Leave the many noisy word buckets unscaled so they only gain weight given strong evidence.
    scale[-WORD_BUCKETS:] = 1
    targets = bags["label"].to_numpy()
    weights = bags["weight"].to_numpy()
    network = train(
        offsets // NUM_FEATURES, (features - mean) / scale, targets, weights, settings
    )
    return QualityModel(network, mean, scale)


def _build_feature_bags(batches: Batches) -> Batches:
    for batch in batches:
        offsets, features, *_ = extract_passage_features(batch["text"])
        bags = to_blobs(offsets * NUM_FEATURES, features.ravel())
        yield batch.select(["doc_id", "label", "weight"]).append_column("bag", bags)
